"""Small numpy and Arrow helpers for the work that is done inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def release_memory() -> None:
    """Hand back what Arrow has freed. It keeps that for itself, where numpy can't reuse it."""
    pa.default_memory_pool().release_unused()


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit numbers one to one onto well-mixed ones, by the finalizer of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive items of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    is_border = np.ones(len(values) + 1, bool)
    is_border[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_border)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order. Sorting them is faster than ``numpy.unique``."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def batch_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into ranges of at most ``limit`` in total length; a longer item stands alone."""
    cuts = [0]
    while cuts[-1] < len(offsets) - 1:
        fitting = int(np.searchsorted(offsets, offsets[cuts[-1]] + limit, "right")) - 1
        cuts.append(max(fitting, cuts[-1] + 1))
    return pairwise(cuts)


def text_batch_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Slices of texts that have at most ``limit`` bytes together; a longer text stands alone."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        slice(start, end)
        for start, end in batch_ranges(lengths_to_offsets(lengths), limit)
    )


def flat_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binary values, end to end, and their offsets. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased characters of texts, each text followed by a blank, and their offsets."""
    lowered = pc.utf8_lower(texts.fill_null("")).to_pylist()
    codes = np.frombuffer(" ".join([*lowered, ""]).encode("utf-32-le"), "<u4")
    return codes, lengths_to_offsets([len(text) + 1 for text in lowered])


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The reverse of :func:`flat_bytes`, without copying."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Values cut into lists at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The numbers in a column of lists, one list after the other."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The length of each list in a column without nulls."""
    return pc.list_value_length(lists).to_numpy()
