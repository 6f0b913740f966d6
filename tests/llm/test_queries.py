"""End-to-end tests of the built-in queries and the corpus pipeline on full data directories."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from isotherm.llm import packing, queries, statements, tokens
from isotherm.sources.data_folder import read_table
from isotherm.workspace import stored
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import make_documents_df, prose, with_conflicting_columns
from tests.llm.test_toxicity import insulting

SHARED_PASSAGE = " ".join(f"shared{n}" for n in range(60))
TOXIC, ORIGINAL, COPY, NEAR_COPY, FIRST_HOLDER, LATER_HOLDER = range(1000, 1006)


@pytest.fixture(scope="module")
def tables():
    """Build synthetic tables with known toxic and duplicate documents, plus edge-case rows."""
    rng = random.Random(0)
    texts = {n: (insulting if n % 4 == 0 else prose)(rng, 100) for n in range(120)}
    original = prose(rng, 300)
    texts |= {
        TOXIC: insulting(rng, 80),
        ORIGINAL: original,
        COPY: original,
        NEAR_COPY: f"{original} end",
    }
    texts |= {
        FIRST_HOLDER: f"{prose(rng, 99)} {SHARED_PASSAGE}",
        LATER_HOLDER: f"é{SHARED_PASSAGE}!{prose(rng, 99)}",
    }
    rows = [
        *texts.items(),
        (2000, None),
        (2001, ""),
        (None, "CC BY-NC and cc_by_nc, under the MIT license"),
    ]
    rows += [(2002, "Apache License, Version 2.0")] * 2 + [(2003, prose(rng, 40_000))]
    vectors = [[rng.choice([-1, 0, 0.3, 1]) for _ in range(3)] for _ in range(120)]
    vectors[7:10] = [None, [1, None, 1], [math.nan, math.inf, 1]]
    return {
        "documents": {
            "doc_id": [doc_id for doc_id, _ in rows],
            "text": [text for _, text in rows],
            "lang": [rng.choice(["xx", None]) for _ in rows],
            "source": [rng.choice(["a", "b", "c", None]) for _ in rows],
            "n_chars": [None if text is None else len(text) for _, text in rows],
        },
        "labels": {
            "doc_id": list(range(120)),
            "toxic": [int(n % 4 == 0) for n in range(120)],
        },
        "embeddings": {
            "vec_id": range(120),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
        "pages": {"page_id": [1], "url": ["http://example.com/"], "html": ["<p>"]},
    }


def write_data_dir(folder, tables, rows=None):
    for name, columns in tables.items():
        pq.write_table(pa.table(columns).slice(0, rows), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS, id="embeddings"
        ),
        pytest.param(
            queries.license_notices, statements.LICENSE_MENTIONS, id="licenses"
        ),
    ],
)
def test_query_matches_reference_sql(
    spark, tables, tmp_path, sample_dir, query, statement
):
    for data_dir in (sample_dir, write_data_dir(tmp_path, tables)):
        expected = run_sql(statement, data_dir)
        assert_same_rows(
            query(spark, data_dir).select(expected.column_names).toArrow(), expected
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.nearest_embeddings,
        queries.license_notices,
        queries.source_mix,
        queries.archived_pages,
        queries.document_fingerprints,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_result(spark, tables, tmp_path, query):
    assert query(spark, write_data_dir(tmp_path, tables, rows=0)).collect() == []


def test_each_pipeline_stage_changes_only_expected_rows(spark, tables, tmp_path):
    data_dir = write_data_dir(tmp_path, tables)
    stage_dfs = [with_conflicting_columns(read_table(spark, data_dir, "documents"))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, trimmed, mixed, packed = (
        df.fillna(-1, "doc_id").toPandas().set_index("doc_id").sort_index()
        for df in stage_dfs
    )

    assert set(raw.index) - set(filtered.index) == {TOXIC, *range(0, 120, 4)}
    assert list(deduplicated.index) == sorted(set(filtered.index) - {COPY, NEAR_COPY})
    assert trimmed.drop(LATER_HOLDER).equals(deduplicated.drop(LATER_HOLDER))
    expected_text = deduplicated.loc[LATER_HOLDER, "text"].replace(SHARED_PASSAGE, "")
    assert list(trimmed.loc[LATER_HOLDER, ["text", "n_chars"]]) == [
        expected_text,
        len(expected_text),
    ]
    assert mixed.index.value_counts().max() == 2
    assert list(packed[packed["piece"] == 0].index) == list(mixed.index)


def test_assembled_sequences_concatenate_chunk_token_ids(spark):
    docs_df = make_documents_df(spark, [(1, " a" * 4), (2, " b" * 2), (3, None)])
    chunks_df = tokens.tokenize_and_split(
        docs_df, tokens.default_tokenizer(), max_length=8, end_id=2
    )
    sequences_df = packing.assemble_sequences(
        packing.pack_sequences(chunks_df, capacity=8)
    )
    token_ids = dict(chunks_df.select("doc_id", "ids").collect())
    assert sorted(map(tuple, sequences_df.collect())) == [
        (0, token_ids[1] + token_ids[2], [1, 2], [0, 5]),
        (1, token_ids[3], [3], [0]),
    ]
