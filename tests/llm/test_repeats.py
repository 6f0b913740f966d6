import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isotherm.llm import queries
from isotherm.llm.burrows_wheeler import common_prefixes, suffix_array
from isotherm.llm.repeats import remove_repeats
from tests.helpers import count_rows_by_value
from tests.llm.corpora import make_documents_df, prose, with_conflicting_columns


def brute_force_remove_repeats(rows, min_length):
    """Yield (doc_id, removed spans, kept bytes) for each row."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_substring = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_by_substring.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in encoded_rows:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_by_substring[data[start : start + min_length]] < doc_id
            ):
                removed_mask[start : start + min_length] = True
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        )
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        yield doc_id, spans, np.frombuffer(data, np.uint8)[~removed_mask].tobytes()


def collect_result_counts(result_df):
    rows = result_df.select("doc_id", "removed_spans", "kept_bytes").collect()
    return Counter(
        (doc_id, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in rows
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=80), st.integers(1, 12)
)
def test_interval_expansion_computes_lcp_array_up_to_limit(symbols, limit):
    block = np.array(symbols, np.uint8)
    suffix_order = suffix_array(block, limit)
    prefixes = [
        (bytes(symbols) * (limit + 1))[start : start + limit] for start in suffix_order
    ]
    expected = [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert prefixes == sorted(prefixes)
    assert common_prefixes(block[suffix_order - 1], limit).tolist() == expected


def make_edge_case_corpus():
    rng = random.Random(1)
    passage = prose(rng, 30)
    long_text = prose(rng, 60_000)
    rows = [
        (n, f"{prose(rng, 200)} {passage} {prose(rng, n % 7)}") for n in range(100, 400)
    ]
    return rows + [
        (1, None),
        (2, ""),
        (3, "x" * 49),
        (4, "x" * 50),
        (5, "x" * 5000),
        (6, "ä" * 40 + "é"),
        (7, "ö" + "ä" * 40 + "è"),
        (8, long_text),
        (9, long_text[70_000:210_000] + "\0"),
        (10, "same id and text " * 9),
        (10, "same id and text " * 9),
        (10, "same id and text " * 5),
        (None, passage),
        (-(2**63), passage[20:90]),
        (2**63 - 1, passage),
    ]


@pytest.mark.parametrize("options", [{}, {"crowd_size": 5, "anchor_length": 7}])
def test_removal_matches_brute_force(spark, options):
    rows = make_edge_case_corpus()
    result_df = remove_repeats(make_documents_df(spark, rows), **options)
    assert collect_result_counts(result_df) == Counter(
        brute_force_remove_repeats(rows, 50)
    )


@pytest.mark.parametrize("length", [1, 6])
def test_handles_short_strings_over_small_alphabet(spark, length):
    rng = random.Random(2)
    rows = [(n, "".join(rng.choices("abc", k=rng.randrange(30)))) for n in range(60)]
    result_df = remove_repeats(
        make_documents_df(spark, rows), min_length=length, anchor_length=3
    )
    assert collect_result_counts(result_df) == Counter(
        brute_force_remove_repeats(rows, length)
    )


def test_matches_do_not_cross_document_boundaries(spark):
    left = "l" * 20 + "abcdefghij"
    right = "klmnopqrst" + "r" * 20
    result_df = remove_repeats(
        make_documents_df(spark, [(1, left), (2, right), (3, left + right)])
    )
    assert count_rows_by_value(result_df, "kept_text") == Counter(
        [(left,), (right,), (left + right,)]
    )


def test_drops_partial_utf8_characters_and_preserves_other_columns(spark):
    rows = [(1, "a" * 50 + "é"), (2, "a" * 50 + "è!"), (3, None)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = remove_repeats(docs_df)
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert count_rows_by_value(
        result_df, "text", "n_bytes", "kept_text", "row", "target"
    ) == Counter(
        [
            (rows[0][1], 52, rows[0][1], "extra", "extra"),
            (rows[1][1], 53, "!", "extra", "extra"),
            (None, 0, None, "extra", "extra"),
        ]
    )


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = Counter(
        (
            doc_id,
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force_remove_repeats(
            list(zip(table["doc_id"], table["text"])), 50
        )
    )
    result_df = queries.repeated_passages(spark, sample_dir)
    assert (
        count_rows_by_value(result_df, "doc_id", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
