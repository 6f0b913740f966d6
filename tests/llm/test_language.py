import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from isotherm.llm import queries
from isotherm.llm.frames import create_local_dataframe
from isotherm.llm.language import LanguageModel
from isotherm.llm.sampling import sample_by_label
from isotherm.sources.data_folder import read_table
from tests.helpers import count_rows_by_value
from tests.llm.corpora import make_documents_df, prose, with_conflicting_columns

LABELLED_TEXT_SCHEMA = "lang string, text string"

# Syllables for the synthetic languages. Language "two" is written in two scripts.
ONE = "ka lo mi su te"
TWO_LATIN = "dzh yx qwo bjé fö"
TWO_CYRILLIC = "да же щу ры бо"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    variants = (
        [("one", ONE)] * 20
        + [("two", TWO_LATIN), ("two", TWO_CYRILLIC)] * 9
        + [("two", ONE)]
    )
    rows = [
        (lang, prose(rng, 60, syllables=syllables)) for lang, syllables in variants * 5
    ]
    rows += [(None, "unlabelled"), ("three", None), ("four", "123"), rows[0]]
    return LanguageModel.fit(
        with_conflicting_columns(
            create_local_dataframe(spark, LABELLED_TEXT_SCHEMA, rows)
        )
    )


def test_detects_language_in_each_script_despite_label_noise(spark, model):
    rng = random.Random(1)
    variants = enumerate([ONE, TWO_LATIN, TWO_CYRILLIC])
    rows = [
        (n, prose(rng, 80, syllables=syllables))
        for n, syllables in variants
        for _ in range(20)
    ]
    actual = count_rows_by_value(
        model.predict(make_documents_df(spark, rows)), "doc_id", "lang_pred"
    )
    assert actual == Counter({(0, "one"): 20, (1, "two"): 20, (2, "two"): 20})
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)


def test_rejects_unknown_script(spark, model):
    rows = [
        (1, "αβγ δεζ ηθικ λμν " * 20),
        (2, prose(random.Random(2), 300, syllables=ONE)),
    ]
    predictions_df = model.predict(make_documents_df(spark, rows))
    assert count_rows_by_value(predictions_df, "doc_id", "rejected") == Counter(
        [(1, True), (2, False)]
    )


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(3)
    text = "12345 " * 100_000 + prose(rng, 50_000, syllables=TWO_CYRILLIC)
    assert count_rows_by_value(
        model.predict(make_documents_df(spark, [(1, text)])), "lang_pred"
    ) == Counter([("two",)])


def test_marks_text_without_letters_undetermined_and_preserves_rows(spark, model):
    rows = [(1, None), (2, ""), (None, "12 + 3 = ¾ \u0301"), (4, "kalo"), (4, "kalo")]
    predictions_df = model.predict(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert count_rows_by_value(
        predictions_df, "doc_id", "lang_pred", F.col("score") == 0, "label"
    ) == Counter(
        [
            (1, "und", True, "extra"),
            (2, "und", True, "extra"),
            (None, "und", True, "extra"),
        ]
        + [(4, "one", False, "extra")] * 2
    )


def test_prediction_is_independent_of_other_texts_in_batch(model):
    single, batched = (
        model._judge(pa.array(texts)) for texts in (["kalo"], ["да", "", "kalo"])
    )
    assert single[1][0] == batched[1][2]


def test_fit_and_predict_handle_empty_input(spark, model):
    assert model.predict(make_documents_df(spark, [])).collect() == []
    untrained_model = LanguageModel.fit(
        create_local_dataframe(spark, LABELLED_TEXT_SCHEMA, [])
    )
    predictions_df = untrained_model.predict(make_documents_df(spark, [(1, "word")]))
    assert count_rows_by_value(
        predictions_df, "lang_pred", "score", "rejected"
    ) == Counter([("und", 0.0, True)])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    rng = random.Random(4)
    rows = [("many", prose(rng, 20)) for _ in range(500)] + [("few", "same")] * 50
    examples_df = create_local_dataframe(spark, "label string, text string", rows)
    sample = sample_by_label(examples_df, max_bytes=20_000)
    assert sample == sample_by_label(examples_df.repartition(3), max_bytes=20_000)
    assert sample["few"].to_pylist() == ["same"]
    assert 5000 < sum(map(len, sample["many"].to_pylist())) <= 10_000


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    predictions_pdf = (
        queries.document_languages(spark, sample_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    held_out_pdf = predictions_pdf[predictions_pdf["held_out"]]
    assert len(predictions_pdf) == labels_df.count()
    assert (held_out_pdf["lang_pred"] == held_out_pdf["lang"]).mean() > 0.97
    assert predictions_pdf["score"].between(0, 1).all()
