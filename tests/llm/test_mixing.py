import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.llm import mixing, queries
from isotherm.llm.frames import create_local_dataframe, uniform
from tests.helpers import count_rows_by_value
from tests.llm.corpora import with_conflicting_columns

DOCUMENT_METRICS_SCHEMA = "doc_id bigint, source string, tokens bigint, quality double"


def run_mix_sources(docs_df, weights, volume):
    return mixing.mix_sources(
        docs_df, weights, F.col("tokens"), F.col("quality"), volume
    )


def test_redistributes_excess_until_no_source_exceeds_cap():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0}
    weights = {"a": 5, "b": 2, "c": 1, "d": 9}
    assert mixing.capped_targets(sizes, weights, Fraction(600), 2) == {
        "a": 20,
        "b": 200,
        "c": 380,
        "d": 0,
    }
    assert mixing.capped_targets(sizes, weights, Fraction(9000), 2)["c"] == 1780


def test_assigns_weights_in_code_point_order_with_nulls_last():
    weights = mixing.cyclic_weights(
        [None, "😀", "\uffff", "src2", "src10", ""], (5, 2, 1)
    )
    assert weights == {"": 5, "src10": 2, "src2": 1, "\uffff": 5, "😀": 2, None: 1}


def test_sampling_matches_full_sort_and_prefix_sum(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "b", "c", None], [10, 3, 3, 1], k=3000)
    rows = [
        (n, source, rng.randrange(200), rng.uniform(0.01, 1))
        for n, source in enumerate(sources)
    ]
    docs_df = create_local_dataframe(spark, DOCUMENT_METRICS_SCHEMA, rows)
    weights = {"hot": 2, "b": 1, "c": 5, None: 0.1}
    sort_key = -F.log(uniform(F.lit(0), "doc_id", "tokens")) / F.col("quality")
    mixed_df = run_mix_sources(docs_df, weights, 1.2).withColumn("key", sort_key)

    for _, group in (
        mixed_df.toPandas().sort_values("key").groupby("source", dropna=False)
    ):
        epochs, budget = divmod(group["target"].iat[0], group["tokens"].sum())
        is_sampled = (group["tokens"].cumsum() - group["tokens"] / 2 <= budget) & (
            budget > 0
        )
        assert list(group["copies"]) == list(epochs + is_sampled)
    assert count_rows_by_value(
        run_mix_sources(docs_df.repartition(7), weights, 1.2)
    ) == count_rows_by_value(mixed_df.drop("key"))


def test_higher_quality_documents_are_sampled_more_often(spark):
    rows = [(n, "a", 1, [0.0, 1.0, 4.0][n % 3]) for n in range(9000)]
    sample_counts = count_rows_by_value(
        mixing.explode_copies(
            run_mix_sources(
                create_local_dataframe(spark, DOCUMENT_METRICS_SCHEMA, rows),
                {"a": 1},
                0.2,
            )
        ),
        "quality",
    )
    rates = [-np.log(1 - sample_counts[quality,] / 3000) for quality in (1.0, 4.0)]
    assert (sample_counts.total(), sample_counts[0.0,]) == (1800, 0)
    assert rates[1] / rates[0] == pytest.approx(4, rel=0.15)


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [
        (None, None, 10, None),
        (1, None, None, float("nan")),
        (2, "unweighted", 10, 1.0),
    ]
    rows += [(3, "twice", 5, -1.0), (3, "twice", 5, -1.0), (4, "empty", 0, 1.0)]
    docs_df = with_conflicting_columns(
        create_local_dataframe(spark, DOCUMENT_METRICS_SCHEMA, rows)
    )
    mixed_df = run_mix_sources(docs_df, {None: 2, "twice": 1, "empty": 1}, 1.0)
    assert count_rows_by_value(
        mixed_df, "doc_id", "size", "source_size", "target", "copies", "key"
    ) == Counter(
        [
            (None, 10, 10, 20.0, 2, "extra"),
            (1, 0, 10, 20.0, 2, "extra"),
            (2, 10, 10, 0.0, 0, "extra"),
        ]
        + [(3, 5, 10, 10.0, 1, "extra")] * 2
        + [(4, 0, 0, 0.0, 0, "extra")]
    )


def test_default_mix_is_within_tolerance_of_each_source_target(spark, sample_dir):
    mixed_pdf = queries.source_mix(spark, sample_dir).toPandas()
    source_stats = mixed_pdf.groupby("source").agg(
        {"size": "max", "taken": "sum", "target": "first"}
    )
    assert source_stats["target"].sum() == pytest.approx(1.5 * mixed_pdf["size"].sum())
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()
    assert (mixed_pdf["taken"] <= 2 * mixed_pdf["size"]).all()
