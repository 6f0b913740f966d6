"""Find duplicate substrings in a block of bytes using its Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values are computed in increasing order, by breadth-first backward
extension of intervals (Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common
prefix array based on the Burrows-Wheeler transform", 2013). Both sorting and extension stop at the
target substring length. The block is treated as cyclic, so it needs no terminator.
"""

import numpy as np

from isotherm.llm.arrays import concat_ranges

# Two ranks and a position have to fit into one 64-bit sort key.
MAX_BLOCK_BYTES = 1 << 21


def suffix_array(block: np.ndarray, depth: int) -> np.ndarray:
    """Return the block's suffix array, sorted by at least the first ``depth`` bytes."""
    size = len(block)
    if size > MAX_BLOCK_BYTES:
        raise ValueError(f"A block has at most {MAX_BLOCK_BYTES} bytes, not {size}.")
    position_bits = max(size - 1, 1).bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = block.astype(np.uint64)
    rank_bits = 8
    sorted_depth = 1
    while True:
        ranks_per_key = min(
            (64 - position_bits) // rank_bits, -(-depth // sorted_depth)
        )
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = (keys << rank_bits) | np.roll(ranks, -i * sorted_depth)
        keys = np.sort((keys << position_bits) | positions)
        order = (keys & ((1 << position_bits) - 1)).view(np.int64)
        sorted_depth *= ranks_per_key
        if sorted_depth >= depth:
            return order
        keys >>= position_bits
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint64)
        rank_bits = position_bits


def common_prefixes(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Compute the LCP array from a BWT, with values capped at ``max_length``.

    The interval of a string of ``n + 1`` bytes ends at a row that shares at most ``n`` bytes with
    the previous row. The first interval to end at a row therefore determines its LCP value, and
    only those intervals need to be extended further.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    last_to_first = np.empty(size, np.int32)
    last_to_first[symbol_order] = np.arange(size, dtype=np.int32)
    is_same_symbol = np.diff(bwt[symbol_order]) == 0
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[symbol_order[1:]] = np.where(is_same_symbol, symbol_order[:-1], -1)
    next_occurrence[symbol_order[:-1]] = np.where(
        is_same_symbol, symbol_order[1:], size
    )

    lcp = np.full(size + 1, max_length, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_length):
        # A symbol's first and last row in an interval map to the bounds of the extended interval.
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_rows = rows.compress(prev_occurrence[rows] < starts.repeat(widths))
        last_rows = rows.compress(next_occurrence[rows] >= ends.repeat(widths))
        starts = np.sort(last_to_first[first_rows])
        ends = np.sort(last_to_first[last_rows]) + 1
        is_new = lcp.take(ends) == max_length
        starts = starts.compress(is_new)
        ends = ends.compress(is_new)
        lcp[ends] = length
    return lcp[:-1]


def min_doc_ids_per_window(
    block: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return each position's minimum doc ID over all occurrences of its ``length``-byte window."""
    order = suffix_array(block, length)
    group_starts = np.flatnonzero(common_prefixes(block[order - 1], length) < length)
    min_doc_ids = np.empty_like(doc_ids)
    group_sizes = np.diff(group_starts, append=len(block))
    min_doc_ids[order] = np.minimum.reduceat(doc_ids[order], group_starts).repeat(
        group_sizes
    )
    return min_doc_ids
