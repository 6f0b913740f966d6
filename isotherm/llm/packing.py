"""Pack document chunks into training sequences using the minimum bin slack heuristic.

Each sequence gets the combination of remaining chunk lengths with the least slack (Gupta and Ho, "A
new heuristic algorithm for the one-dimensional bin-packing problem", 1999). Chunks of equal length
are interchangeable, so the packing is planned for the whole corpus at once from a length histogram.
The sizes of the histogram and the plan are bounded by the capacity, not by the corpus size. Spark
then ranks the chunks within each length, and a chunk's rank determines its sequence and offset.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.frames import (
    nested_literal,
    create_local_dataframe,
    with_struct_fields,
)
from isotherm.workspace import stored

_SLOTS_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, "
    "first_sequence bigint, per_sequence bigint, first_offset bigint"
)


def pack_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within the sequence.

    Sequences are numbered from 0, filled contiguously and no longer than ``capacity``. All rows are
    returned, and duplicate rows are packed separately. Both columns are null if the length is null,
    non-positive or greater than the capacity.
    """
    length = F.col("length").cast("long")
    df = stored(
        chunks.select(
            F.when(length.between(1, capacity), length).otherwise(0).alias("length"),
            F.xxhash64(F.monotonically_increasing_id()).alias("ticket"),
            F.struct("*").alias("row"),
        )
    )
    counts = dict(df.groupBy("length").count().collect())
    slots = _slots({size: count for size, count in counts.items() if size}, capacity)
    slots = create_local_dataframe(chunks.sparkSession, _SLOTS_SCHEMA, slots)

    ranked = _rank_within_lengths(df, counts)
    index = F.col("rank") - F.col("first_rank")
    in_range = (index >= 0) & (F.col("rank") < F.col("end_rank"))
    cond = (ranked["length"] == slots["length"]) & in_range
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", index, F.col("per_sequence")
    )
    offset = F.col("first_offset") + index % F.col("per_sequence") * slots["length"]
    fields = F.struct(sequence_id.alias("sequence_id"), offset.alias("offset"))
    return with_struct_fields(
        ranked.join(F.broadcast(slots), cond, "left"), fields, keep=["row.*"]
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate chunk ``ids`` per ``sequence_id``, and collect ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_chunks.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def minimum_slack_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (length combination, number of bins) pairs that pack all chunks in ``counts``.

    Each bin starts with the longest remaining chunk, saving short chunks for filling gaps. The best
    combination remains optimal until its chunks run out, so it is repeated as often as possible.
    """
    available = dict(sorted(counts.items(), reverse=True))
    while available:
        longest = next(iter(available))
        candidates = {**available, longest: available[longest] - 1}
        combination = max_subset_sum(candidates, capacity - longest) + Counter(
            [longest]
        )
        num_bins = min(
            available[length] // count for length, count in combination.items()
        )
        yield combination, num_bins
        for length, count in combination.items():
            available[length] -= count * num_bins
            if not available[length]:
                del available[length]


def max_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Select the lengths with the largest sum up to ``capacity``, preferring those listed first.

    Uses bitset dynamic programming: bit ``n`` is set if a subset of the chunks seen so far sums to
    ``n``. Each length's count is split into groups of 1, 2, 4 and so on (binary decomposition),
    which can be combined to form any count.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if reachable >> capacity:
            break
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            count = count - group_size
            group_size = 2 * group_size
    total = reachable.bit_length() - 1
    combination = Counter()
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            combination[length] += group_size
            total -= length * group_size
    return combination


def _slots(counts: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and sequence placement for each length in each combination."""
    sequence_id, used = 0, Counter()
    for combination, num_bins in minimum_slack_bins(counts, capacity):
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            yield length, used[length], used[
                length
            ] + count * num_bins, sequence_id, count, offset
            used[length] += count * num_bins
            offset += count * length
        sequence_id += num_bins


def _rank_within_lengths(df: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` per length, salting to keep window partitions at O(sqrt(n)) rows."""
    salts = [
        math.isqrt(counts.get(size, 0)) // 4 + 1
        for size in range(max(counts, default=0) + 1)
    ]
    salts = nested_literal(salts, "array<bigint>")
    df = df.withColumn(
        "salt", F.pmod("ticket", F.get(salts, F.col("length").cast("int")))
    )
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col(
        "count"
    )
    groups = (
        df.groupBy("length", "salt")
        .count()
        .select("length", "salt", offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("ticket")
    )
    return df.join(groups, ["length", "salt"]).withColumn(
        "rank", F.col("before") + row_number - 1
    )
