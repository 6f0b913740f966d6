"""Nearest-centroid language identification with multiple centroids per language.

Each text is an L2-normalized TF-IDF vector of character n-grams, hashed to a fixed dimension.
Each language's examples are clustered with spherical k-means, so that different scripts and styles
get their own centroids. A text that is too far from its nearest centroid is rejected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm import arrays
from isotherm.llm.frames import (
    TEXT_BATCH_BYTES,
    apply_text_udf,
    set_default_arrow_batch_size,
    with_struct_fields,
)
from isotherm.llm.sampling import sample_by_label

UNDETERMINED = "und"

_MAX_ORDER = 4
_SLOT_BITS = 16
_SLOTS = 1 << _SLOT_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
_BLANK = ord(" ")

# Unicode blocks of the alphabetic scripts, whose vowel signs and accents count as word characters.
_SCRIPT_BLOCKS = range(0x300, 0x2000)

_MAX_ITERATIONS = 12
_MIN_CLUSTER_SHARE = 0.05
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


class _Vector(NamedTuple):
    slots: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights per hash slot, and each centroid's unit vector, language and cosine threshold."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    min_cosines: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        centroids_per_language: int = 4,
        rejected_share: float = 0.01,
        sample_bytes: int = 12 << 20,
    ) -> "LanguageModel":
        """Train on the ``text`` of the rows that have a ``lang`` label.

        Document frequencies are computed over all labeled rows. The centroids are fitted on a
        sample of at most ``sample_bytes``, and each language's threshold is set to reject the
        least similar ``rejected_share`` of its sampled texts.
        """
        examples = docs.select(
            F.col("lang").alias("label"), F.col("text").cast("string")
        ).dropna()
        idf = _inverse_document_frequencies(examples.select("text"))
        sample = sample_by_label(examples, sample_bytes)
        return cls._from_sample(sample, idf, centroids_per_language, rejected_share)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the nearest centroid's ``lang_pred``, the cosine ``score``, and a ``rejected`` flag.

        Every row is returned, and each prediction depends only on that row's full text. A text that
        is null or has no letters is rejected as ``und`` with score 0, as is every text if the model
        had no training examples. Ties go to the language whose name sorts first.
        """
        return with_struct_fields(docs, apply_text_udf(self._judge, _PREDICTION_SCHEMA))

    @classmethod
    def _from_sample(
        cls,
        sample: dict[str, pa.Array],
        idf: np.ndarray,
        num_clusters: int,
        rejected_share: float,
    ) -> "LanguageModel":
        vectors, labels, centroids, languages = [], [], [], []
        for language, texts in sample.items():
            language_vectors = [
                vector for vector in _vectors(texts, idf) if len(vector.slots)
            ]
            vectors += language_vectors
            labels += [language] * len(language_vectors)
            for centroid in (
                _cluster(language_vectors, num_clusters) if language_vectors else ()
            ):
                centroids.append(centroid)
                languages.append(language)
        if not centroids:
            return cls(
                idf,
                np.zeros((_SLOTS, 1), np.float32),
                np.array([UNDETERMINED]),
                np.ones(1),
            )

        # Prune centroids that mostly match other languages, due to label noise or shared boilerplate.
        centroids, languages = np.column_stack(centroids), np.array(languages)
        cosines = _cosines(vectors, centroids)
        nearest = cosines.argmax(axis=1)
        is_correct = languages[nearest] == labels
        keep_mask = np.bincount(nearest, is_correct - 0.5, len(languages)) > 0
        keep_mask |= ~np.isin(languages, languages[keep_mask])
        max_cosines, labels = cosines[:, keep_mask].max(axis=1), np.array(labels)
        thresholds = [
            np.quantile(max_cosines[labels == lang], rejected_share)
            for lang in languages[keep_mask]
        ]
        return cls(
            idf,
            centroids.compress(keep_mask, axis=1),
            languages[keep_mask],
            np.array(thresholds),
        )

    def _judge(self, texts: pa.Array) -> list[np.ndarray]:
        vectors = list(_vectors(texts, self.idf))
        has_letters = np.array([len(vector.slots) > 0 for vector in vectors])
        cosines = _cosines(vectors, self.centroids)
        nearest = cosines.argmax(axis=1)
        score = cosines.max(axis=1).astype(float).clip(0, 1)
        language = np.where(has_letters, self.languages[nearest], UNDETERMINED)
        return [language, score, ~has_letters | (score < self.min_cosines[nearest])]


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram counts in CSR layout: hash slots, counts and per-text offsets.

    Separators between words are collapsed to a single space. A text without letters has no n-grams.
    """
    codes, offsets = arrays.code_points(texts)
    is_letter = np.strings.isalpha(codes.view("<U1"))
    in_word = is_letter | (
        (codes >= _SCRIPT_BLOCKS.start) & (codes < _SCRIPT_BLOCKS.stop)
    )
    in_word &= np.logical_or.reduceat(is_letter, offsets[:-1]).repeat(np.diff(offsets))
    keep_mask = in_word | np.roll(in_word, 1)
    codes = np.where(in_word, codes, _BLANK)[keep_mask]
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    text_starts = arrays.lengths_to_offsets(lengths)[:-1][lengths > 0]

    row_keys = np.arange(len(texts) + 1) << _SLOT_BITS
    row_keys = row_keys.astype(np.min_scalar_type(row_keys[-1]))
    char_row_keys = row_keys[:-1].repeat(lengths)
    keys = []
    hashes = np.zeros_like(codes)
    padding_hash = np.zeros(1, np.uint32)
    for _ in range(_MAX_ORDER):
        # Each n-gram hash extends the preceding (n-1)-gram's; texts are left-padded with spaces.
        hashes = np.roll(hashes, 1)
        hashes[text_starts] = padding_hash
        hashes = _extend(hashes, codes)
        padding_hash = _extend(padding_hash, _BLANK)
        keys.append(char_row_keys | hashes >> (32 - _SLOT_BITS))
    keys = np.sort(np.concatenate(keys))
    runs = arrays.run_offsets(keys)
    keys = keys[runs[:-1]]
    return keys.astype(np.uint16), np.diff(runs), np.searchsorted(keys, row_keys)


def _extend(hashes: np.ndarray, codes: np.ndarray | int) -> np.ndarray:
    return (hashes ^ hashes >> 15 ^ codes) * _MULTIPLIER


def _vectors(texts: pa.Array, idf: np.ndarray) -> Iterator[_Vector]:
    for chunk in arrays.text_batch_slices(texts, TEXT_BATCH_BYTES):
        slots, counts, offsets = _count_ngrams(texts[chunk])
        weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(slots)
        for start, end in pairwise(offsets.tolist()):
            text_weights = weights[start:end]
            yield _Vector(
                slots[start:end], text_weights / np.sqrt(text_weights @ text_weights)
            )


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF per hash slot, using an extra slot to count the documents."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SLOTS + 1, np.int64)
        for batch in batches:
            counts[-1] += batch.num_rows
            for chunk in arrays.text_batch_slices(batch["text"], TEXT_BATCH_BYTES):
                counts[:-1] += np.bincount(
                    _count_ngrams(batch["text"][chunk])[0], minlength=_SLOTS
                )
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    set_default_arrow_batch_size(texts.sparkSession)
    partial_counts = texts.mapInArrow(
        count_document_frequencies, "slot bigint, texts bigint"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros(_SLOTS + 1)
    counts[totals["slot"].to_numpy()] = totals["texts"].to_numpy()
    return np.log1p((1 + counts[-1]) / (1 + counts[:-1])).astype(np.float32)


def _cosines(vectors: list[_Vector], centroids: np.ndarray) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(slots, axis=0) for slots, weights in vectors]
    )


def _cluster(vectors: list[_Vector], num_clusters: int) -> np.ndarray:
    """Run spherical k-means and return unit centroids as rows, dropping small outlier clusters.

    Clusters are initialized as equal-sized groups ordered by distance to the mean, which separates
    typical texts from unusual ones and is deterministic.
    """
    slots, weights = map(np.concatenate, zip(*vectors))
    nonzero_counts = [len(vector.slots) for vector in vectors]

    def compute_centroids(assignments: np.ndarray) -> np.ndarray:
        cluster_sizes = np.bincount(assignments)
        sums = np.bincount(
            (assignments * _SLOTS).repeat(nonzero_counts) + slots,
            weights,
            len(cluster_sizes) * _SLOTS,
        )
        sums = sums.reshape(-1, _SLOTS)[
            cluster_sizes >= _MIN_CLUSTER_SHARE * cluster_sizes.max()
        ]
        return (sums / np.linalg.norm(sums, axis=1, keepdims=True)).T.astype(
            np.float32, order="C"
        )

    similarity_to_mean = _cosines(
        vectors, compute_centroids(np.zeros(len(vectors), int))
    )[:, 0]
    assignments = (
        np.argsort(np.argsort(similarity_to_mean, kind="stable"))
        * num_clusters
        // len(vectors)
    )
    for _ in range(_MAX_ITERATIONS):
        prev_assignments, assignments = assignments, _cosines(
            vectors, compute_centroids(assignments)
        ).argmax(axis=1)
        if np.array_equal(prev_assignments, assignments):
            break
    return compute_centroids(assignments).T
