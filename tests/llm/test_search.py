import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.llm.frames import create_local_dataframe
from isotherm.llm.search import SortedBlock, quantize, top_inner_products
from tests.helpers import count_rows_by_value
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        candidates = (
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("block_numbers", [200, 1 << 21])
def test_search_matches_brute_force_with_ties_and_edge_cases(spark, block_numbers):
    rng = np.random.default_rng(0)
    rows = list(enumerate(rng.integers(-2, 3, (600, 5)).tolist()))
    rows += [
        (600, [0] * 5),
        (610, []),
        (620, [7]),
        (630, [2**30] * 5),
        (631, [2**30] * 4 + [2**30 - 1]),
    ]
    rows += [(701, [3] * 5)] * 9
    invalid_rows = [(None, [9] * 5), (640, None), (650, [9, None]), (660, [2**40] * 5)]
    vectors_df = with_conflicting_columns(
        create_local_dataframe(spark, VECTORS_SCHEMA, rows + invalid_rows)
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 4, block_numbers
    )
    assert count_rows_by_value(result_df) == Counter(
        brute_force_top_k([row for row in rows if row[0] % 10 == 0], rows, 4)
    )


def test_pruning_skips_most_inner_products_without_changing_results():
    rng = np.random.default_rng(1)
    correlated_vectors = (
        rng.normal(size=(8000, 24)) * 0.8 ** np.arange(24) @ rng.normal(size=(24, 24))
    )
    vectors = (correlated_vectors * rng.lognormal(3, 0.5, (8000, 1))).astype(np.int64)
    block = SortedBlock(np.arange(8000), vectors)
    actual = block.search(np.arange(20), vectors[:20], k=5)
    rows = list(enumerate(vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[:20], rows, 5)
    ]
    assert list(map(tuple, actual.T.tolist())) == expected
    assert block.scored < 0.1 * 20 * 8000


def test_handles_fewer_than_k_or_no_candidates(spark):
    vectors_df = create_local_dataframe(
        spark, VECTORS_SCHEMA, [(1, [1, 2]), (2, [-3, -4])]
    )
    assert count_rows_by_value(
        top_inner_products(vectors_df, vectors_df, 5)
    ) == Counter([(1, 1, 2, -11), (2, 1, 1, -11)])
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).collect() == []


def test_quantize_rounds_down_and_returns_null_for_unrepresentable_values(spark):
    vector_df = create_local_dataframe(
        spark, "x array<float>", [([-0.001, 0.5, math.nan, math.inf, 1e30, None],)]
    )
    assert vector_df.select(quantize(F.col("x"), 256)).first()[0] == [
        -1,
        128,
        None,
        None,
        None,
        None,
    ]
