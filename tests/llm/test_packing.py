import math
import random
import zlib
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from isotherm.llm import queries, tokens
from isotherm.llm.frames import create_local_dataframe
from isotherm.llm.packing import max_subset_sum, minimum_slack_bins, pack_sequences
from tests.helpers import count_rows_by_value
from tests.llm.corpora import make_documents_df, prose, with_conflicting_columns

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000aZ1.,'é😀\0«",
    "'s",
    "'re",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokens.default_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(Path(tokens.default_tokenizer()).read_text("utf-8"))


def compute_expected_chunks(tokenizer, rows, max_length):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range((len(ids) - 1) % max_length + 1, len(ids) + 1, max_length)
        for chunk_index, end in enumerate(ends):
            start = max(end - max_length, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def assert_contiguous_packing(packed_pdf, capacity):
    packed_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    ends = packed_pdf.groupby("sequence_id")["length"].cumsum()
    assert (ends - packed_pdf["length"] == packed_pdf["offset"]).all()
    assert ends.max() <= capacity


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
@example(texts=["a\n\n", "b"])
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    batches = [texts, [""], texts[::-1]]
    for batch in batches:
        encoder.add(pa.array(batch))
    for batch, (ids, offsets) in zip(batches, encoder.flush(), strict=True):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(tokens.default_tokenizer()).with_name("word_bpe_49k.json")
    text = "Two  Words, here."
    encoder = tokens.Encoder(path.read_text("utf-8"))
    encoder.add(pa.array([text]))
    ids, _ = next(encoder.flush())
    assert (
        list(ids)
        == Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    )


def test_chunks_edge_case_rows_across_flushes(spark, configure, monkeypatch, tokenizer):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    monkeypatch.setattr(tokens, "_BYTES_PER_FLUSH", 30)
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, " a" * 7),
        (3, " a" * 7),
        (4, " a" * 8),
    ]
    rows.append((5, prose(random.Random(0), 5000)))
    docs_df = with_conflicting_columns(make_documents_df(spark, rows)).coalesce(1)
    chunks_df = tokens.tokenize_and_split(
        docs_df, tokens.default_tokenizer(), max_length=8, end_id=2
    )
    assert count_rows_by_value(chunks_df) == Counter(
        compute_expected_chunks(tokenizer, rows, 8)
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=4),
    st.integers(0, 70),
)
def test_max_subset_sum_matches_brute_force(length_counts, capacity):
    choices = product(*(range(count + 1) for count in length_counts.values()))
    sums = (
        sum(length * count for length, count in zip(length_counts, choice))
        for choice in choices
    )
    subset = max_subset_sum(length_counts, capacity)
    assert subset <= Counter(length_counts)
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)


def test_fills_bins_where_greedy_packing_would_leave_gaps():
    plan = list(minimum_slack_bins({4: 2 * 10**12, 3: 4 * 10**12}, 10))
    assert plan == [(Counter({4: 1, 3: 2}), 2 * 10**12)]


def test_packs_all_valid_chunks_when_lengths_are_skewed(spark):
    rng = random.Random(1)
    rows = [(7,)] * 3000 + [(rng.randint(1, 50),) for _ in range(1000)]
    chunks_df = create_local_dataframe(
        spark, "length bigint", rows + [(None,), (0,), (51,)]
    )
    packed_pdf = pack_sequences(with_conflicting_columns(chunks_df), 50).toPandas()
    assigned_pdf = packed_pdf.dropna(subset="sequence_id")
    assert (len(packed_pdf), len(assigned_pdf), set(packed_pdf["rank"])) == (
        4003,
        4000,
        {"extra"},
    )
    assert_contiguous_packing(assigned_pdf, 50)


def test_query_packs_all_tokens_with_minimal_padding(spark, tokenizer, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected_chunks = compute_expected_chunks(
        tokenizer, zip(table["doc_id"], table["text"]), 1024
    )
    packed_pdf = queries.packed_sequences(spark, sample_dir).toPandas()
    actual_chunks = packed_pdf[
        ["doc_id", "piece", "start", "length", "ids_crc32"]
    ].itertuples(index=False)
    assert Counter(map(tuple, actual_chunks)) == Counter(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_chunks
    )
    assert_contiguous_packing(packed_pdf, 1024)
    assert packed_pdf["sequence_id"].nunique() <= 1.01 * math.ceil(
        packed_pdf["length"].sum() / 1024
    )
