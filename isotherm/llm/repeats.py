"""Exact substring deduplication: remove passages that also occur in an earlier document.

A *window* is a substring of the minimum match length. The corpus is too large to index in one task,
so it is partitioned in a way that co-locates equal windows: a window's *anchor* (minimizer) is the
smallest hash of its shorter substrings, and consecutive windows with one anchor form a *segment*.

1. Documents are hash-partitioned into shards, and anchors are counted across the corpus.
2. Segments whose anchor occurs in multiple documents are deduplicated within their shard and
   shuffled by anchor. Hot anchors are split into individual windows, so every group fits in a task.
3. Each group is indexed with a suffix array and its Burrows-Wheeler transform to find the earliest
   document containing each window. Hashes are only used for partitioning; matching compares bytes.
4. The duplicate spans are shuffled back to their shards and removed.

Each intermediate row batches all records from one shard to another in array columns.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isotherm.llm import arrays
from isotherm.llm.burrows_wheeler import MAX_BLOCK_BYTES, min_doc_ids_per_window
from isotherm.llm.frames import shuffle_partitions, with_struct_fields

_MIN_SHARD_BYTES = 1 << 18
_MAX_SHARDS_PER_TASK = 32
_BLOCK_BYTES = 1 << 16
_MAX_SEGMENT_WINDOWS = 64
_NO_DOCUMENT = np.iinfo(np.int64).max

# An anchor's high 32 bits identify the shard that counts it; the low 32 bits are a hash tag.
_SEGMENT_DTYPE = np.dtype(
    [("start", "i8"), ("length", "i4"), ("anchor", "i8"), ("doc_id", "i8")]
)

_COUNTS_SCHEMA = (
    "target int, shard int, tags array<int>, counts array<int>, shared array<boolean>"
)
_SHARED_SCHEMA = "target int, origin int, tags array<int>, crowded array<boolean>"
_SPANS_SCHEMA = "target int, starts array<bigint>, lengths array<int>"
_SEGMENTS_SCHEMA = f"{_SPANS_SCHEMA}, shard int, tags array<int>, doc_ids array<bigint>, content binary"
_RESULT_SCHEMA = (
    "n_bytes: bigint, removed_spans: array<struct<start: bigint, end: bigint>>, "
    "kept_bytes: binary, kept_text: string"
)


@dataclass(frozen=True)
class _Layout:
    window: int
    anchor: int
    crowd: int
    shards: int


def remove_repeats(
    docs: DataFrame,
    min_length: int = 50,
    anchor_length: int = 24,
    crowd_size: int = 8192,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs under a smaller ``doc_id``.

    Adds ``n_bytes``, the merged ``removed_spans`` as UTF-8 byte offsets, the remaining
    ``kept_bytes``, and ``kept_text``, which decodes them and drops any partially removed characters.
    Matches are computed on the original input and never span a document boundary.

    Every input row is returned. Null text is treated as empty and yields a null ``kept_text``. Rows
    with the same ``doc_id`` are not deduplicated against each other, and rows with a null
    ``doc_id`` are excluded from matching.

    The other parameters only affect performance. ``crowd_size`` is the count above which an anchor
    is considered hot and is split. A task needs about 20 times ``shard_bytes`` of memory; larger
    shards shuffle fewer rows, which matters at multi-terabyte scale.
    """
    if min(min_length, anchor_length, crowd_size, shard_bytes) < 1:
        raise ValueError("Lengths and sizes must be positive.")
    text = F.col("text").cast("string")
    total_bytes = docs.agg(F.sum(F.octet_length(text) + 64)).first()[0] or 1
    parallelism = min(
        shuffle_partitions(docs), math.ceil(total_bytes / _MIN_SHARD_BYTES)
    )
    layout = _Layout(
        window=min_length,
        anchor=min(anchor_length, min_length),
        crowd=min(
            crowd_size, MAX_BLOCK_BYTES // 2 // (min_length + _MAX_SEGMENT_WINDOWS)
        ),
        shards=max(parallelism, math.ceil(total_bytes / shard_bytes)),
    )
    num_partitions = max(parallelism, math.ceil(layout.shards / _MAX_SHARDS_PER_TASK))

    def shuffle_by_target(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_partitions, "target").groupBy("target")

    passthrough = docs.drop("text")

    def shard_docs() -> GroupedData:
        """Build an identical plan for each step that reads the text, so Spark reuses the shuffle."""
        shard = F.pmod(F.xxhash64("doc_id", text), F.lit(layout.shards)).cast("int")
        row = F.struct("*").dropFields("text")
        projected = docs.select(shard, F.col("doc_id").cast("long"), text, row)
        return shuffle_by_target(projected.toDF("target", "doc_id", "text", "row"))

    counts = shard_docs().applyInArrow(
        lambda key, rows: _count_anchors(layout, key, rows), _COUNTS_SCHEMA
    )
    shared_anchors = shuffle_by_target(counts).applyInArrow(
        lambda rows: _find_shared_anchors(layout, rows), _SHARED_SCHEMA
    )
    segments = (
        shard_docs()
        .cogroup(shuffle_by_target(shared_anchors))
        .applyInArrow(
            lambda key, rows, anchors: _extract_candidate_segments(
                layout, key, rows, anchors
            ),
            _SEGMENTS_SCHEMA,
        )
    )
    spans = shuffle_by_target(segments).applyInArrow(
        lambda rows: _find_repeats(layout, rows), _SPANS_SCHEMA
    )
    schema = StructType.fromDDL(f"text string, result struct<{_RESULT_SCHEMA}>").add(
        "row", passthrough.schema
    )
    arrow_schema = to_arrow_schema(schema)
    cleaned = (
        shard_docs()
        .cogroup(shuffle_by_target(spans))
        .applyInArrow(
            lambda rows, shard_spans: _remove_spans(rows, shard_spans).cast(
                arrow_schema
            ),
            schema,
        )
    )
    columns = (
        F.col("row")[name].alias(name) if name != "text" else name
        for name in docs.columns
    )
    return with_struct_fields(cleaned, F.col("result"), keep=columns)


def _count_anchors(layout: _Layout, key: tuple, rows: pa.Table) -> pa.Table:
    """Count each distinct anchor in a shard and flag those that occur in multiple documents."""
    _, segments = _segment_shard(layout, rows)
    order = np.argsort(segments["anchor"])
    anchors = segments["anchor"][order]
    doc_ids = segments["doc_id"][order]
    runs = arrays.run_offsets(anchors)
    run_starts = runs[:-1]
    return _group_by_target(
        anchors[run_starts] >> 32,
        shard=key[0],
        tags=anchors[run_starts].astype(np.int32),
        counts=np.diff(runs).astype(np.int32),
        shared=np.minimum.reduceat(doc_ids, run_starts)
        < np.maximum.reduceat(doc_ids, run_starts),
    )


def _find_shared_anchors(layout: _Layout, anchor_counts: pa.Table) -> pa.Table:
    """Return each shard's anchors that occur in multiple documents, flagging the hot ones."""
    tags = arrays.flat_values(anchor_counts["tags"])
    _, anchor_idx, shard_count = np.unique(
        tags, return_inverse=True, return_counts=True
    )
    is_shared = (shard_count > 1)[anchor_idx] | arrays.flat_values(
        anchor_counts["shared"]
    )
    is_hot = (
        np.bincount(anchor_idx, arrays.flat_values(anchor_counts["counts"]))
        > layout.crowd
    )
    shards = (
        anchor_counts["shard"]
        .to_numpy()
        .repeat(arrays.list_lengths(anchor_counts["tags"]))
    )
    return _group_by_target(
        shards[is_shared],
        origin=anchor_counts["target"][0],
        tags=tags[is_shared],
        crowded=is_hot[anchor_idx[is_shared]],
    )


def _extract_candidate_segments(
    layout: _Layout, key: tuple, rows: pa.Table, shared_anchors: pa.Table
) -> pa.Table:
    """Return a shard's segments to index, plus a row of duplicate spans resolved locally."""
    data, segments = _segment_shard(layout, rows)
    origins = (
        shared_anchors["origin"]
        .to_numpy()
        .repeat(arrays.list_lengths(shared_anchors["tags"]))
    )
    anchors = origins.astype(np.int64) << 32 | arrays.flat_values(
        shared_anchors["tags"]
    ).view(np.uint32)
    segments, duplicates = _split_duplicate_segments(
        data, segments[_is_in(segments["anchor"], anchors)]
    )

    is_hot = _is_in(
        segments["anchor"], anchors[arrays.flat_values(shared_anchors["crowded"])]
    )
    windows = _split_long_segments(segments[is_hot], 1, layout.window)
    windows["anchor"] = _as_anchors(
        layout, _hashes(data, layout.window, windows["start"])
    )
    windows, duplicate_windows = _split_duplicate_segments(data, windows)

    segments = np.concatenate([segments[~is_hot], windows])
    segments = segments[np.argsort(segments["anchor"] >> 32, kind="stable")]
    batches = _group_by_target(
        segments["anchor"] >> 32,
        starts=segments["start"],
        lengths=segments["length"],
        shard=key[0],
        tags=segments["anchor"].astype(np.int32),
        doc_ids=segments["doc_id"],
    )
    content, offsets = arrays.flat_bytes(_segment_bytes(data, segments))
    batch_offsets = offsets[
        arrays.lengths_to_offsets(arrays.list_lengths(batches["tags"]))
    ]
    compress = partial(pa.compress, codec="zstd", asbytes=True)
    compressed = pa.array(
        [compress(content[start:end]) for start, end in pairwise(batch_offsets)],
        pa.binary(),
    )

    duplicates = np.concatenate([duplicates, duplicate_windows])
    # Adjacent spans may belong to different documents, so merge only those that overlap.
    starts, inclusive_ends = _merge_spans(
        duplicates["start"], duplicates["start"] + duplicates["length"] - 1
    )
    resolved_spans = _group_spans_by_shard(
        np.full(len(starts), key[0].as_py()), starts, inclusive_ends - starts + 1
    )
    tables = [batches.append_column("content", compressed), resolved_spans]
    return pa.concat_tables(tables, promote_options="default")


def _find_repeats(layout: _Layout, batches: pa.Table) -> pa.Table:
    """Index the segments and return each shard's spans that occur in an earlier document."""
    resolved_spans = batches.filter(batches["content"].is_null()).select(
        ["target", "starts", "lengths"]
    )
    batches = batches.filter(batches["content"].is_valid())
    arrays.release_memory()
    if not batches.num_rows:
        return resolved_spans
    tags, doc_ids, starts, lengths = (
        arrays.flat_values(batches[name])
        for name in ("tags", "doc_ids", "starts", "lengths")
    )
    counts = arrays.list_lengths(batches["tags"])
    offsets = arrays.lengths_to_offsets(lengths)
    sizes = np.diff(offsets[arrays.lengths_to_offsets(counts)])
    content = b"".join(
        pa.decompress(compressed.as_buffer(), size, "zstd")
        for compressed, size in zip(batches["content"], sizes)
    )
    order = np.argsort(tags)
    encoded = arrays.binary_array(content, offsets).take(order).dictionary_encode()
    distinct_bytes, distinct_offsets = arrays.flat_bytes(encoded.dictionary)
    segment_starts = distinct_offsets[encoded.indices.to_numpy()]
    tag_runs = arrays.run_offsets(tags[order])
    group_offsets = np.append(segment_starts[tag_runs[:-1]], len(distinct_bytes))

    matches = []
    for first, last in arrays.batch_ranges(group_offsets, _BLOCK_BYTES):
        block_idx = order[tag_runs[first] : tag_runs[last]]
        segment_idx, span_offsets, span_lengths = _repeats_in_block(
            distinct_bytes[group_offsets[first] : group_offsets[last]],
            segment_starts[tag_runs[first] : tag_runs[last]] - group_offsets[first],
            lengths[block_idx],
            doc_ids[block_idx],
            layout.window,
        )
        matches.append((block_idx[segment_idx], span_offsets, span_lengths))
    segment_idx, span_offsets, span_lengths = map(np.concatenate, zip(*matches))
    shards = batches["shard"].to_numpy().repeat(counts)
    return pa.concat_tables(
        [
            resolved_spans,
            _group_spans_by_shard(
                shards[segment_idx], starts[segment_idx] + span_offsets, span_lengths
            ),
        ]
    )


def _repeats_in_block(
    block: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    doc_ids: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's duplicate spans as (segment index, offset in segment, length) arrays."""
    window_counts = lengths - window + 1
    positions = arrays.concat_ranges(starts, window_counts)
    window_doc_ids = doc_ids.repeat(window_counts)
    min_doc_ids = np.full(len(block), _NO_DOCUMENT)
    np.minimum.at(min_doc_ids, positions, window_doc_ids)
    repeated = np.flatnonzero(
        min_doc_ids_per_window(block, min_doc_ids, window)[positions] < window_doc_ids
    )
    window_segments = np.arange(len(starts)).repeat(window_counts)[repeated]
    runs = arrays.run_offsets(repeated + window_segments - np.arange(len(repeated)))
    segment_idx = window_segments[runs[:-1]]
    return (
        segment_idx,
        positions[repeated[runs[:-1]]] - starts[segment_idx],
        np.diff(runs) + window - 1,
    )


def _remove_spans(rows: pa.Table, spans: pa.Table) -> pa.Table:
    """Remove the given byte spans from a shard's texts."""
    rows = _sort_shard(rows)
    data, offsets = arrays.flat_bytes(rows["text"])
    starts = arrays.flat_values(spans["starts"])
    # Pad the offsets by one byte per text so that spans in adjacent texts don't merge.
    padded_offsets = offsets + np.arange(len(offsets))
    starts = starts + np.searchsorted(offsets, starts, "right") - 1
    starts, ends = _merge_spans(starts, starts + arrays.flat_values(spans["lengths"]))
    row_idx = np.searchsorted(padded_offsets, starts, "right") - 1
    span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
    removed = pa.StructArray.from_arrays(
        [starts - padded_offsets[row_idx], ends - padded_offsets[row_idx]],
        ["start", "end"],
    )

    boundaries = np.concatenate(
        [[0], np.column_stack([starts - row_idx, ends - row_idx]).ravel(), [len(data)]]
    )
    keep_mask = (np.arange(len(boundaries) - 1) % 2 == 0).repeat(np.diff(boundaries))
    kept_offsets = offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
    kept_bytes = arrays.binary_array(data[keep_mask], kept_offsets).cast(pa.binary())
    texts = [value.decode(errors="ignore") for value in kept_bytes.to_pylist()]
    result = {
        "n_bytes": np.diff(offsets),
        "removed_spans": arrays.list_array(removed, span_offsets),
        "kept_bytes": kept_bytes,
        "kept_text": pa.array(
            texts, pa.string(), mask=rows["text"].is_null().to_numpy()
        ),
    }
    result = pa.record_batch(result).to_struct_array()
    return pa.table({"text": rows["text"], "result": result, "row": rows["row"]})


def _sort_shard(rows: pa.Table) -> pa.Table:
    """Sort a shard so that byte offsets are deterministic regardless of input row order."""
    arrays.release_memory()
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _segment_shard(layout: _Layout, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's bytes and segments. Rows with a null ``doc_id`` sort last and are dropped."""
    rows = _sort_shard(rows.select(["doc_id", "text"]))
    rows = rows.slice(0, rows.num_rows - rows["doc_id"].null_count)
    data, offsets = arrays.flat_bytes(rows["text"])
    doc_ids = rows["doc_id"].to_numpy()
    chunks = [np.empty(0, _SEGMENT_DTYPE)]
    for first, last in arrays.batch_ranges(offsets, _BLOCK_BYTES):
        for start in range(
            offsets[first], offsets[last] - layout.window + 1, _BLOCK_BYTES
        ):
            end = min(start + _BLOCK_BYTES + layout.window - 1, offsets[last])
            minima = _window_minima(layout, data[start:end])
            text_starts = np.clip(offsets[first:last] - start, 0, len(minima))
            runs = (
                np.sort(np.concatenate([arrays.run_offsets(minima), text_starts]))
                + start
            )
            row_idx = (
                np.searchsorted(offsets[first:last], runs[:-1], "right") + first - 1
            )
            chunk = np.empty(len(row_idx), _SEGMENT_DTYPE)
            chunk["start"], chunk["doc_id"] = runs[:-1], doc_ids[row_idx]
            chunk["length"] = (
                np.minimum(runs[1:] + layout.window - 1, offsets[row_idx + 1])
                - runs[:-1]
            )
            chunk = chunk.compress(chunk["length"] >= layout.window)
            chunk["anchor"] = _as_anchors(layout, minima[chunk["start"] - start])
            chunks.append(
                _split_long_segments(chunk, _MAX_SEGMENT_WINDOWS, layout.window)
            )
    return data, np.concatenate(chunks)


def _window_minima(layout: _Layout, data: np.ndarray) -> np.ndarray:
    """Return each window's minimizer: the smallest hash of its anchor-length substrings."""
    minima = _hashes(data, layout.anchor, slice(None))
    covered = layout.anchor
    while covered < layout.window:
        step = min(covered - layout.anchor + 1, layout.window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima


def _hashes(data: np.ndarray, length: int, starts: np.ndarray | slice) -> np.ndarray:
    """Hash the ``length``-byte substrings at ``starts``, 8 bytes at a time where possible."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    width = 8 if length >= 8 else 1
    hashes = np.uint64(length)
    for offset in (*range(0, length - width, width), length - width):
        words = np.ndarray(len(data) - length + 1, f"<u{width}", data, offset, (1,))[
            starts
        ]
        hashes = (hashes ^ (hashes >> np.uint64(29)) ^ words) * arrays.GOLDEN_RATIO
    return hashes


def _as_anchors(layout: _Layout, hashes: np.ndarray) -> np.ndarray:
    return (arrays.mix64(hashes) % np.uint64(layout.shards << 32)).view(np.int64)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _split_long_segments(
    segments: np.ndarray, max_windows: int, window: int
) -> np.ndarray:
    """Split segments into overlapping segments of at most ``max_windows`` windows each."""
    counts = (segments["length"] - window) // max_windows + 1
    parts = segments.repeat(counts)
    offsets = arrays.concat_ranges(0, counts) * max_windows
    parts["start"] += offsets
    parts["length"] = np.minimum(parts["length"] - offsets, max_windows + window - 1)
    return parts


def _segment_bytes(data: np.ndarray, segments: np.ndarray) -> pa.Array:
    """Gather each segment's bytes into a binary array."""
    offsets = arrays.lengths_to_offsets(segments["length"])
    content = np.empty(offsets[-1], np.uint8)
    for first, last in arrays.batch_ranges(offsets, _BLOCK_BYTES):
        batch = segments[first:last]
        content[offsets[first] : offsets[last]] = data[
            arrays.concat_ranges(batch["start"], batch["length"])
        ]
    return arrays.binary_array(content, offsets)


def _split_duplicate_segments(
    data: np.ndarray, segments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split segments into originals and duplicates of a segment in an earlier document of the shard."""
    content_ids = _segment_bytes(data, segments).dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(segments), _NO_DOCUMENT)
    np.minimum.at(min_doc_ids, content_ids, segments["doc_id"].copy())
    is_duplicate = min_doc_ids[content_ids] < segments["doc_id"]
    return segments.compress(~is_duplicate), segments.compress(is_duplicate)


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _group_spans_by_shard(
    shards: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    return _group_by_target(shards, starts=starts, lengths=lengths.astype(np.int32))


def _group_by_target(
    targets: np.ndarray, **columns: np.ndarray | pa.Scalar
) -> pa.Table:
    """Build one row per target, collecting array values into lists and repeating scalars."""
    order = np.argsort(targets, kind="stable")
    offsets = arrays.run_offsets(targets[order])
    table = {"target": targets[order[offsets[:-1]]].astype(np.int32)}
    for name, values in columns.items():
        if isinstance(values, pa.Scalar):
            table[name] = pa.repeat(values, len(offsets) - 1)
        else:
            table[name] = arrays.list_array(values[order], offsets)
    return pa.table(table)
