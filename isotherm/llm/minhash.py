"""Word shingling, circulant MinHash signatures and exact Jaccard similarity."""

from collections.abc import Sequence
from fractions import Fraction
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from isotherm.llm import arrays

_UNIVERSE_BITS = 20
_SHINGLES_PER_STEP = 1024
_CELLS_PER_STEP = 1 << 20


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's ``width``-word shingles.

    The text is split on ASCII whitespace, and only A to Z are lowercased. Text shorter than
    ``width`` words yields a single shingle of all its words; text with no words yields none.
    """
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
    )
    hashes = word_hashes[: max(len(word_hashes) - width + 1, 1)]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = (
            hashes * arrays.GOLDEN_RATIO + word_hashes[offset : offset + len(hashes)]
        )
    return arrays.distinct(hashes)


class CirculantMinHash:
    """MinHash signatures using only two permutations (Li and Li, "C-MinHash", 2022).

    The first permutation shuffles the shingle universe once. The second assigns ranks and is
    circularly shifted by one position for each signature element, so all ranks of a shingle are
    contiguous in a single lookup table.
    """

    def __init__(self, num_hashes: int, seed: int = 0):
        self._length, self._seed = num_hashes, seed

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The two permutations, built lazily to avoid serializing large arrays to executors."""
        rng = np.random.RandomState(self._seed)
        first, second = (rng.permutation(1 << _UNIVERSE_BITS) for _ in range(2))
        return first.astype(np.int32), second.astype(np.int32)

    @cached_property
    def _shifted_ranks(self) -> np.ndarray:
        ranks = self.permutations[1]
        return sliding_window_view(
            np.concatenate([ranks, ranks[: self._length - 1]]), self._length
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: the minimum shingle rank for each circular shift."""
        indices = self.permutations[0][shingles >> np.uint64(64 - _UNIVERSE_BITS)]
        min_ranks = np.full(self._length, 1 << _UNIVERSE_BITS, np.int32)
        for start in range(0, len(indices), _SHINGLES_PER_STEP):
            ranks = self._shifted_ranks[indices[start : start + _SHINGLES_PER_STEP]]
            np.minimum(min_ranks, ranks.min(axis=0), out=min_ranks)
        return min_ranks


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature into one 64-bit LSH bucket key per band."""
    bands = signatures.astype(np.uint64).reshape(len(signatures), num_bands, -1)
    keys = np.arange(num_bands, dtype=np.uint64) << np.uint64(32)
    for row in range(bands.shape[2]):
        keys = arrays.mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def first_connected(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets share an edge if their Jaccard similarity is at least ``threshold``. All pairs are
    compared, so this is intended for a small number of sets.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _intersection_sizes(sets, sizes)
    unions = sizes[:, None] + sizes - intersections
    adjacency = intersections * threshold.denominator >= unions * threshold.numerator
    labels = np.arange(len(sets))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(sets)).min(axis=1)
        )
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]


def _intersection_sizes(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes using batched incidence matrix products.

    Only off-diagonal entries are meaningful.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    counts = np.diff(arrays.run_offsets(shingles[order]))
    set_idx = np.arange(len(sets)).repeat(sizes)[order][(counts > 1).repeat(counts)]
    counts = counts[counts > 1]
    offsets = arrays.lengths_to_offsets(counts)
    batch_size = _CELLS_PER_STEP // len(sets) + 1
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(counts), batch_size):
        batch = counts[start : start + batch_size]
        incidence = np.zeros((len(batch), len(sets)), np.float32)
        incidence[
            np.arange(len(batch)).repeat(batch),
            set_idx[offsets[start] :][: batch.sum()],
        ] = 1
        intersections += (incidence.T @ incidence).astype(np.int64)
    return intersections
