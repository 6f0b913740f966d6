import random
import re
from collections import Counter
from itertools import combinations, zip_longest

import pytest
from xxhash import xxh64_intdigest

from isotherm.llm import simhash
from isotherm.llm.frames import create_local_dataframe
from tests.helpers import count_rows_by_value
from tests.llm.corpora import make_documents_df, prose, with_conflicting_columns, words


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def compute_simhash(text):
    tokens = (text or "").lower().encode().split()
    weights = Counter()
    for token, next_token in zip_longest(tokens, tokens[1:], fillvalue=b""):
        term_hash = xxh64_intdigest(token, 42)
        weights[
            xxh64_intdigest(next_token, term_hash) if next_token else term_hash
        ] += len(token + next_token)
    bit_sums = (
        sum(w if term_hash >> bit & 1 else -w for term_hash, w in weights.items())
        for bit in range(64)
    )
    return to_signed_int64(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


def test_fingerprints_match_reference_implementation(spark, capsys):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n",
        "One",
        "ä b ä b",
        "ab a",
        prose(rng, 100),
        prose(rng, 30_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "same id, other text")]
    fingerprints_df = simhash.compute_fingerprints(
        with_conflicting_columns(make_documents_df(spark, rows + rows[:5]))
    )
    assert count_rows_by_value(fingerprints_df) == Counter(
        (doc_id, compute_simhash(text)) for doc_id, text in rows
    )
    fingerprints_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_small_edits_flip_few_bits_with_or_without_whitespace(spark):
    rng = random.Random(1)
    spaced_text = " ".join(words(rng, 800))
    cjk_text = "".join(chr(rng.randint(0x4E00, 0x5E00)) for _ in range(800))
    texts = [spaced_text, f"New {spaced_text}", cjk_text, f"新{cjk_text}"]
    fingerprints = dict(
        simhash.compute_fingerprints(
            make_documents_df(spark, list(enumerate(texts)))
        ).collect()
    )
    assert (
        max(
            hamming_distance(fingerprints[0], fingerprints[1]),
            hamming_distance(fingerprints[2], fingerprints[3]),
        )
        <= 3
    )
    assert hamming_distance(fingerprints[0], fingerprints[2]) > 20


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_hamming_radius_search_matches_brute_force(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash, "_PAGE_SIZE", 16)
    rng = random.Random(2)
    cluster_centres = [rng.getrandbits(64) for _ in range(3)] + [0, 2**64 - 1]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(400)
    )
    rows = [
        (n, to_signed_int64(rng.choice(cluster_centres) ^ mask))
        for n, mask in enumerate(flip_masks)
    ]
    fingerprints_df = create_local_dataframe(
        spark, "doc_id bigint, fingerprint bigint", rows + [(-1, None)]
    )

    neighbour_ids = {
        n: [m for m, other in rows if hamming_distance(fingerprint, other) <= radius]
        for n, fingerprint in rows
    }
    counts_df = simhash.count_near_duplicates(
        with_conflicting_columns(fingerprints_df), radius
    )
    assert count_rows_by_value(
        counts_df, "doc_id", "n_near", "first_near_id"
    ) == Counter(
        [(n, len(ids) - 1, min(ids)) for n, ids in neighbour_ids.items()]
        + [(-1, None, None)]
    )
    pairs = (
        (a, b, hamming_distance(a, b))
        for a, b in combinations(sorted({fingerprint for _, fingerprint in rows}), 2)
    )
    assert count_rows_by_value(
        simhash.find_near_pairs(fingerprints_df, radius)
    ) == Counter(p for p in pairs if p[2] <= radius)
