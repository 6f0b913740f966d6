import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from isotherm.llm import minhash, near_duplicates, queries
from isotherm.llm.near_duplicates import drop_near_duplicates
from tests.helpers import count_rows_by_value
from tests.llm.corpora import make_documents_df, prose, with_conflicting_columns, words


def brute_force_near_duplicates(rows, threshold_percent):
    """Return a Counter of (doc_id, shingle count, component ID, kept flag), one tuple per row."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row_index, (doc_id, text) in enumerate(rows):
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[n : n + 5])
                for n in range(max(len(tokens) - 4, bool(tokens)))
            }
        )
        for shingle in shingle_sets[-1] if doc_id is not None else ():
            inverted_index[shingle].append(row_index)
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    candidate_groups = set(map(tuple, inverted_index.values()))
    for i, j in {pair for group in candidate_groups for pair in combinations(group, 2)}:
        if 100 * len(shingle_sets[i] & shingle_sets[j]) >= threshold_percent * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            low, high = sorted((component_ids[rows[i][0]], component_ids[rows[j][0]]))
            if low != high:
                component_ids = {
                    key: low if value == high else value
                    for key, value in component_ids.items()
                }
    return Counter(
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    )


def apply_random_edits(rng, tokens, num_edits):
    edit_positions = set(rng.sample(range(len(tokens)), num_edits))
    return " ".join(
        f"edit{n}x{rng.randrange(2)}" if n in edit_positions else t
        for n, t in enumerate(tokens)
    )


def make_edge_case_corpus():
    rng = random.Random(0)
    template = words(rng, 120)
    chain = words(rng, 400)
    long_text = words(rng, 70_000)
    boilerplate = prose(rng, 60)
    borderline = [f"w{n}" for n in range(24)]
    texts = [
        apply_random_edits(rng, template, rng.choice([1, 2, 2, 2, 3, 4]))
        for _ in range(300)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 5)]
    texts += [f"{boilerplate} {prose(rng, rng.randint(3, 20))}" for _ in range(200)]
    texts += [
        " ".join(long_text),
        apply_random_edits(rng, long_text, 100),
        apply_random_edits(rng, long_text, 9000),
    ]
    texts += [" ".join(borderline), " ".join(borderline[:21]), " ".join(borderline[4:])]
    texts += [
        "Two words",
        "two\t\x0bWORDS ",
        "words two",
        "É",
        "é",
        "a\u00a0b",
        "a b",
        "",
        " ",
        None,
        None,
    ]
    rng.shuffle(texts)
    duplicate_id_rows = [
        (5000, "one id, first text"),
        (5000, "two words"),
        (5000, "two words"),
    ]
    return [*enumerate(texts, -100), *duplicate_id_rows, (None, "two words")]


@pytest.mark.parametrize("block_sets", [64, 6])
def test_groups_match_brute_force_regardless_of_block_size(
    spark, monkeypatch, block_sets
):
    monkeypatch.setattr(near_duplicates, "_BLOCK_SETS", block_sets)
    rows = make_edge_case_corpus()
    result_df = near_duplicates.find_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows)), 0.85
    )
    assert count_rows_by_value(result_df) == brute_force_near_duplicates(rows, 85)


def test_signature_is_minimum_under_each_circular_shift():
    hasher = minhash.CirculantMinHash(16)
    first_permutation, second_permutation = hasher.permutations
    shingles = minhash.shingle_set(prose(random.Random(1), 3000).encode(), 5)
    positions = first_permutation[shingles >> np.uint64(44)]
    assert list(hasher.signature(shingles)) == [
        np.roll(second_permutation, -k)[positions].min() for k in range(16)
    ]


def test_signature_agreement_estimates_jaccard_similarity():
    hasher = minhash.CirculantMinHash(4000)
    tokens = [f"w{n}".encode() for n in range(1000)]
    left, right = (
        minhash.shingle_set(b" ".join(part), 1) for part in (tokens[:800], tokens[200:])
    )
    assert np.mean(hasher.signature(left) == hasher.signature(right)) == pytest.approx(
        0.6, abs=0.03
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (3, None),
        (4, None),
        (None, "a b"),
        (None, "a b"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert count_rows_by_value(deduplicated_df, "doc_id", "kept") == Counter(
        (n, "extra") for n in (1, 3, 4, None, None)
    )


def test_query_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = brute_force_near_duplicates(
        list(zip(table["doc_id"], table["text"])), 85
    )
    assert (
        count_rows_by_value(queries.near_duplicate_groups(spark, sample_dir))
        == expected
    )
