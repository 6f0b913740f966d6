"""Toxic span detection and document scoring with a conditional random field (CRF).

The tagger is trained on token labels. If only document labels are available, weak labels are
derived: a token is toxic if it occurs in a toxic document and its word, or a prefix of it, is far
more frequent in toxic documents than in clean ones. A document's score increases with the expected
number of toxic tokens under the CRF marginals, normalized by the square root of its length, and is
calibrated on held-out documents.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm import arrays
from isotherm.llm.chain import ChainModel, Tokens
from isotherm.llm.frames import TEXT_BATCH_BYTES, apply_text_udf, with_struct_fields
from isotherm.llm.sampling import sample_by_label
from isotherm.workspace import interim_tables

# A word's features are the word itself and its proper prefixes of these lengths.
_PREFIX_LENGTHS = (3, 4, 5, 6, 7)

# Minimum toxic-to-clean frequency ratio for a feature to count as a toxicity cue.
_CUE_RATIO = 15.0

_BATCH_TOKENS = 1 << 14
_FOLDS = 3
_PREDICTION_SCHEMA = "score double, toxic_tokens double, toxic_spans array<struct<start: bigint, end: bigint>>"

# Calibration prior: a score of 0.5 at one expected toxic token in 300 words, and the prior slope.
_NEUTRAL_EVIDENCE = -3.0
_PRIOR_CALIBRATION = (3.0, 0.0)
_PRIOR_PRECISION = 8.0


class _TokenizedTexts(NamedTuple):
    """Each token's word index and character span, and each distinct word's feature hashes."""

    offsets: np.ndarray
    word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.arange(len(self.offsets) - 1).repeat(np.diff(self.offsets))


@dataclass(frozen=True)
class _Tagger:
    vocabulary: pd.Index
    chain: ChainModel

    @classmethod
    def fit(
        cls, tokenized: _TokenizedTexts, tags: np.ndarray, train_mask: np.ndarray
    ) -> "_Tagger":
        """Fit the tagger on the token tags of the texts selected by ``train_mask``.

        The vocabulary holds the features of toxic words, plus any word that shares one of them.
        """
        toxic_features = tokenized.features[
            tokenized.word[tags & train_mask[tokenized.rows()]]
        ]
        toxic_features = arrays.distinct(toxic_features[toxic_features != 0])
        has_toxic_feature = (
            _feature_indices(pd.Index(toxic_features), tokenized) >= 0
        ).any(axis=1)
        vocabulary = pd.Index(
            np.union1d(toxic_features, tokenized.features[has_toxic_feature, 0])
        )
        feature_idx = _feature_indices(vocabulary, tokenized)

        text_idx = np.random.RandomState(0).permutation(np.flatnonzero(train_mask))
        starts = tokenized.offsets[text_idx]
        lengths = np.diff(tokenized.offsets)[text_idx]
        batches = []
        for start, stop in arrays.batch_ranges(
            arrays.lengths_to_offsets(lengths), _BATCH_TOKENS
        ):
            token_idx = arrays.concat_ranges(starts[start:stop], lengths[start:stop])
            is_first = arrays.concat_ranges(0, lengths[start:stop]) == 0
            batches.append(
                (
                    Tokens(feature_idx[tokenized.word[token_idx]], is_first),
                    tags[token_idx],
                )
            )
        return cls(vocabulary, ChainModel.fit(batches, len(vocabulary)))

    def marginals(self, tokenized: _TokenizedTexts) -> np.ndarray:
        """Return the marginal probability that each token is toxic."""
        feature_idx = _feature_indices(self.vocabulary, tokenized)
        token_probs = np.empty(len(tokenized.word))
        for start, stop in arrays.batch_ranges(tokenized.offsets, _BATCH_TOKENS):
            token_slice = slice(tokenized.offsets[start], tokenized.offsets[stop])
            is_first = (
                arrays.concat_ranges(0, np.diff(tokenized.offsets[start : stop + 1]))
                == 0
            )
            token_probs[token_slice], _ = self.chain.marginals(
                Tokens(feature_idx[tokenized.word[token_slice]], is_first)
            )
        return token_probs


@dataclass(frozen=True)
class ToxicityModel:
    """A toxic token tagger, with the slope and intercept that calibrate its document scores."""

    tagger: _Tagger
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_docs: int = 8000,
        sample_bytes: int = 10 << 20,
    ) -> "ToxicityModel":
        """Fit the model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

        The training sample is capped at ``sample_docs`` documents and ``sample_bytes``, half per
        label. Null labels are ignored, and a document with both labels is treated as toxic.
        """
        labels_df = (
            labels.where(F.col("toxic").cast("int").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max(F.col("toxic").cast("int")).alias("label"))
            .join(docs.select("doc_id").distinct(), "doc_id")
        )
        with interim_tables(docs.sparkSession) as materialize:
            labels_df = materialize(labels_df)
            clean, toxic = (
                labels_df.where(F.col("label") == label)
                .orderBy(F.xxhash64("doc_id"))
                .limit(sample_docs // 2)
                for label in (0, 1)
            )
            sampled_df = docs.select("doc_id", "text").join(
                F.broadcast(clean.union(toxic)), "doc_id"
            )
            texts_by_label = sample_by_label(materialize(sampled_df), sample_bytes)
        clean, toxic = (
            texts_by_label.get(label, pa.array([], pa.string())) for label in "01"
        )
        is_toxic = np.repeat([False, True], [len(clean), len(toxic)])
        return cls.from_labels(pa.concat_arrays([clean, toxic]), is_toxic)

    @classmethod
    def from_labels(
        cls, texts: Sequence[str], is_toxic: Sequence[bool]
    ) -> "ToxicityModel":
        """Fit the model on in-memory texts with document-level labels."""
        tokenized, is_toxic = _tokenize_in_batches(
            pa.array(texts, pa.string())
        ), np.asarray(is_toxic, bool)
        return cls._calibrated(
            tokenized,
            is_toxic,
            lambda train_mask: _derive_token_labels(tokenized, is_toxic, train_mask),
        )

    @classmethod
    def from_spans(
        cls, texts: Sequence[str], spans: Sequence[Sequence[tuple[int, int]]]
    ) -> "ToxicityModel":
        """Fit the model on in-memory texts with toxic spans annotated as character offsets."""
        tokenized = _tokenize_in_batches(pa.array(texts, pa.string()))
        tags = np.zeros(len(tokenized.word), bool)
        for token_start, token_stop, text_spans in zip(
            tokenized.offsets, tokenized.offsets[1:], spans
        ):
            token_slice = slice(token_start, token_stop)
            for start, end in text_spans:
                tags[token_slice] |= (tokenized.starts[token_slice] < end) & (
                    tokenized.ends[token_slice] > start
                )
        return cls._calibrated(
            tokenized,
            np.array([len(text_spans) > 0 for text_spans in spans], bool),
            lambda _: tags,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1), ``toxic_tokens`` (expected count) and ``toxic_spans`` columns.

        A span is a run of tokens with a toxic probability above 0.5, given as character offsets.
        Every row is returned, and its result depends only on its full text. A text that is null or
        has no words scores 0. A model trained without toxic examples scores everything close to 0.
        """
        return with_struct_fields(docs, apply_text_udf(self._judge, _PREDICTION_SCHEMA))

    @classmethod
    def _calibrated(
        cls,
        tokenized: _TokenizedTexts,
        is_toxic: np.ndarray,
        get_tags: Callable[[np.ndarray], np.ndarray],
    ) -> "ToxicityModel":
        dedup_mask = _near_dedup_mask(tokenized, is_toxic)
        fold_ids = np.arange(len(is_toxic)) % _FOLDS
        evidence = np.zeros(len(is_toxic))
        for held_out in (fold_ids == fold for fold in range(_FOLDS)):
            tagger = _Tagger.fit(
                tokenized, get_tags(dedup_mask & ~held_out), dedup_mask & ~held_out
            )
            evidence[held_out] = _evidence(tokenized, tagger.marginals(tokenized))[
                held_out
            ]
        calibration = _calibrate(evidence[dedup_mask], is_toxic[dedup_mask])
        return cls(
            _Tagger.fit(tokenized, get_tags(dedup_mask), dedup_mask), calibration
        )

    def _judge(self, texts: pa.Array) -> list:
        tokenized = _tokenize_in_batches(texts)
        token_probs = self.tagger.marginals(tokenized)
        rows = tokenized.rows()
        scores = _logistic(
            np.polyval(self.calibration, _evidence(tokenized, token_probs))
        )
        toxic_idx = np.flatnonzero(token_probs > 0.5)
        run_offsets = arrays.run_offsets(
            toxic_idx + rows[toxic_idx] - np.arange(len(toxic_idx))
        )
        first_tokens = toxic_idx[run_offsets[:-1]]
        last_tokens = toxic_idx[run_offsets[1:] - 1]
        spans = pa.StructArray.from_arrays(
            [tokenized.starts[first_tokens], tokenized.ends[last_tokens]],
            ["start", "end"],
        )
        return [
            np.where(np.diff(tokenized.offsets) > 0, scores, 0.0),
            np.bincount(rows, token_probs, len(texts)),
            arrays.list_array(spans, np.searchsorted(first_tokens, tokenized.offsets)),
        ]


def _tokenize_in_batches(texts: pa.Array) -> _TokenizedTexts:
    batches = [
        _tokenize(texts[row_slice])
        for row_slice in arrays.text_batch_slices(texts, TEXT_BATCH_BYTES)
    ]
    if len(batches) <= 1:
        return batches[0] if batches else _tokenize(texts)
    features = np.concatenate([batch.features for batch in batches])
    _, unique_idx, inverse_idx = np.unique(
        features[:, 0], return_index=True, return_inverse=True
    )
    batch_offsets = arrays.lengths_to_offsets(
        [len(batch.features) for batch in batches]
    )
    return _TokenizedTexts(
        arrays.lengths_to_offsets(
            np.concatenate([np.diff(batch.offsets) for batch in batches])
        ),
        np.concatenate(
            [
                inverse_idx[batch.word + offset]
                for batch, offset in zip(batches, batch_offsets)
            ]
        ),
        np.concatenate([batch.starts for batch in batches]),
        np.concatenate([batch.ends for batch in batches]),
        features[unique_idx],
    )


def _tokenize(texts: pa.Array) -> _TokenizedTexts:
    """Split texts into alphanumeric tokens and hash word features. A missing prefix hashes to 0."""
    code_points, offsets = arrays.code_points(texts)
    is_alnum = np.strings.isalnum(code_points.view("<U1"))
    starts, ends = np.flatnonzero(is_alnum != np.roll(is_alnum, 1)).reshape(-1, 2).T
    token_offsets = np.searchsorted(starts, offsets)
    tokens = arrays.binary_array(
        code_points[is_alnum],
        arrays.lengths_to_offsets(ends - starts) * code_points.itemsize,
    )
    encoded = tokens.dictionary_encode()

    word_bytes, word_offsets = arrays.flat_bytes(encoded.dictionary)
    word_starts = word_offsets[:-1] // code_points.itemsize
    lengths = np.diff(word_offsets) // code_points.itemsize
    positional_codes = (
        arrays.concat_ranges(0, lengths) << 32 | word_bytes.view(code_points.dtype)
    ).view(np.uint64)
    hash_cumsum = np.insert(np.cumsum(arrays.mix64(positional_codes)), 0, 0)
    prefix_lengths = np.where(lengths[:, None] > _PREFIX_LENGTHS, _PREFIX_LENGTHS, 0)
    features = (
        hash_cumsum[word_starts[:, None] + np.column_stack([lengths, prefix_lengths])]
        - hash_cumsum[word_starts, None]
    )
    features[:, 0] = ~features[:, 0]
    text_starts = offsets[:-1].repeat(np.diff(token_offsets))
    word_idx = encoded.indices.to_numpy()
    return _TokenizedTexts(
        token_offsets, word_idx, starts - text_starts, ends - text_starts, features
    )


def _feature_indices(vocabulary: pd.Index, tokenized: _TokenizedTexts) -> np.ndarray:
    indices = vocabulary.get_indexer(tokenized.features.ravel())
    return indices.astype(np.int32).reshape(tokenized.features.shape)


def _near_dedup_mask(tokenized: _TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask that keeps one text per label and MinHash signature of word trigrams.

    Without deduplication, every word of a heavily duplicated toxic text would look like a cue.
    """
    hashes = tokenized.features[tokenized.word, 0]
    trigram_hashes = arrays.mix64(
        hashes + 3 * np.roll(hashes, 1) + 5 * np.roll(hashes, 2)
    )
    signatures = ~np.arange(len(is_toxic), dtype=np.uint64)
    np.minimum.at(signatures, tokenized.rows(), trigram_hashes)
    return ~pd.MultiIndex.from_arrays([signatures, is_toxic]).duplicated()


def _derive_token_labels(
    tokenized: _TokenizedTexts, is_toxic: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Derive weak token labels from the document labels of the training texts.

    Each word counts once per text. A feature is a cue if it is significantly overrepresented in
    toxic texts, corrected for the number of features tested. A toxic text without a cue falls back
    to its highest-scoring candidate.
    """
    rows = tokenized.rows()
    word_count = max(len(tokenized.features), 1)
    text_idx, word_idx = np.divmod(
        arrays.distinct((rows * word_count + tokenized.word)[train_mask[rows]]),
        word_count,
    )
    toxic_fraction = is_toxic[text_idx].sum() / max(len(text_idx), 1)
    if not 0 < toxic_fraction < 1:
        return np.zeros(len(rows), bool)

    feature_idx, hashes = pd.factorize(tokenized.features.ravel())
    toxic_counts, clean_counts = (
        np.bincount(
            feature_idx,
            np.bincount(class_words, minlength=word_count).repeat(
                tokenized.features.shape[1]
            ),
        )
        for class_words in (word_idx[is_toxic[text_idx]], word_idx[~is_toxic[text_idx]])
    )
    feature_idx = feature_idx.reshape(tokenized.features.shape)
    is_overrepresented = toxic_counts / toxic_fraction >= _CUE_RATIO * clean_counts / (
        1 - toxic_fraction
    )
    candidates = np.flatnonzero(
        is_overrepresented & (toxic_counts >= 2) & (hashes != 0)
    )
    toxic_counts, clean_counts = toxic_counts[candidates], clean_counts[candidates]
    log_likelihood_ratio = np.zeros(len(hashes))
    log_likelihood_ratio[candidates] = sum(
        count
        * np.log(np.maximum(count, 1) / ((toxic_counts + clean_counts) * fraction))
        for count, fraction in (
            (toxic_counts, toxic_fraction),
            (clean_counts, 1 - toxic_fraction),
        )
    )

    token_scores = (
        log_likelihood_ratio[feature_idx].max(axis=1)
        * is_overrepresented[feature_idx[:, 0]]
    )[tokenized.word]
    max_scores = np.zeros(len(is_toxic))
    np.maximum.at(max_scores, rows, token_scores)
    thresholds = np.minimum(max_scores, np.log(len(hashes)))
    return is_toxic[rows] & (token_scores > 0) & (token_scores >= thresholds[rows])


def _evidence(tokenized: _TokenizedTexts, token_probs: np.ndarray) -> np.ndarray:
    """Return each text's uncalibrated score: log(expected toxic tokens / sqrt(smoothed length))."""
    lengths = np.diff(tokenized.offsets)
    expected_counts = np.bincount(tokenized.rows(), token_probs, len(lengths))
    return np.log(expected_counts / np.sqrt(lengths + 100) + 1e-3) - _NEUTRAL_EVIDENCE


def _calibrate(evidence: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression (Platt scaling) and return its slope and intercept.

    A Gaussian prior regularizes small samples. Each step uses a fixed bound on the Hessian instead
    of the Hessian itself, so the iteration can't diverge.
    """
    design_matrix = np.column_stack([evidence, np.ones_like(evidence)])
    inv_hessian_bound = np.linalg.inv(
        design_matrix.T @ design_matrix / 4 + _PRIOR_PRECISION * np.eye(2)
    )
    coefs = np.array(_PRIOR_CALIBRATION)
    for _ in range(1000):
        prior_gradient = _PRIOR_PRECISION * (_PRIOR_CALIBRATION - coefs)
        coefs += inv_hessian_bound @ (
            design_matrix.T @ (is_toxic - _logistic(design_matrix @ coefs))
            + prior_gradient
        )
    return coefs


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
