"""Skew-tolerant lag, lead and running aggregates over ordered rows.

A window partitioned by station or log partition sorts all rows of a key in a single task. These
operators split a hot key into *chunks* by sort order, process each chunk separately, and combine
them through a summary of one row per chunk. Results are exact regardless of chunk boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.functions.numbers import floor_div
from isotherm.operators.skew import Chunks, HotKeys, repartition_if_large, join_facts
from isotherm.workspace import materialize

PRECEDING_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

_BUCKETS_PER_CHUNK = 4096


class MergeableAggregate(NamedTuple):
    """A window aggregate that can also merge its own partial results, such as ``F.sum``."""

    combine: Callable[[str], Column]
    value: Column
    frame: tuple[int, int] = CUMULATIVE_FRAME


class KeyedSeries:
    """An ordered series per key, deduplicated on the ``order`` column.

    Among duplicates, the row with the highest ``newest`` value is kept; without that column,
    duplicates must be identical. Rows of non-hot keys are shuffled once. Results have a ``chunk``
    column, null for keys that were not split, and are partitioned and sorted by ``window``.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: str,
        newest: str | None = None,
    ):
        self.keys = list(keys)
        self.order = order
        self.newest = newest or order
        self.window = Window.partitionBy(*keys, "chunk").orderBy(order)
        self._values = [name for name in rows.columns if name not in (*keys, order)]

        hot_keys = HotKeys(rows, keys)
        self.is_cut = bool(hot_keys)
        self._row_count = hot_keys.total
        self._rows = rows.filter(~hot_keys.test).withColumn(
            "chunk", F.lit(None).cast("int")
        )
        if hot_keys:
            self._cut = hot_keys.chunks(order).assign(
                self._merge_repeats(rows.filter(hot_keys.test))
            )
            self._rows = self._rows.unionByName(self._cut)

    def standing(self) -> DataFrame:
        """Return the deduplicated rows."""
        return self._skip_repeats(self._rows)

    def with_neighbours(self, *value_cols: str) -> DataFrame:
        """Deduplicate and add ``previous_<name>`` and ``next_<name>`` for order and value columns."""
        rows = self._rows.withColumn("own", F.lit(True))
        if self.is_cut:
            rows = rows.unionByName(
                self._just_outside_chunks().withColumn("own", F.lit(False))
            )
        neighbours = {
            f"{prefix}_{name}": shift_fn(name).over(self.window)
            for prefix, shift_fn in (("previous", F.lag), ("next", F.lead))
            for name in (self.order, *value_cols)
        }
        return (
            self._skip_repeats(rows).withColumns(neighbours).filter("own").drop("own")
        )

    def _merge_repeats(self, rows: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, self.newest).alias(name) for name in self._values
        ]
        return (
            rows.groupBy(*self.keys, self.order).agg(*latest_values)
            if latest_values
            else rows.distinct()
        )

    def _skip_repeats(self, rows: DataFrame) -> DataFrame:
        # Spark drops constant columns from a window's partition keys, so repartitioning by a
        # constant chunk would cause a second shuffle.
        keys = [*self.keys, "chunk"] if self.is_cut else self.keys
        rows = repartition_if_large(rows, keys, self._row_count)
        next_order = F.lead(self.order).over(
            self.window.orderBy(self.order, self.newest)
        )
        flagged = rows.withColumn("repeated", next_order.eqNullSafe(F.col(self.order)))
        return flagged.filter(~F.col("repeated")).drop("repeated")

    def _just_outside_chunks(self) -> DataFrame:
        """Return, for each chunk, the previous chunk's last row and the next chunk's first row."""

        def boundary_row(agg_fn: Callable[[str, str], Column]) -> Column:
            columns = (self.order, *self._values)
            return F.struct(*(agg_fn(name, self.order).alias(name) for name in columns))

        chunk_window = Window.partitionBy(*self.keys).orderBy("chunk")
        adjacent_rows = F.array(
            F.lag("last").over(chunk_window), F.lead("first").over(chunk_window)
        )
        return (
            self._cut.groupBy(*self.keys, "chunk")
            .agg(
                boundary_row(F.min_by).alias("first"),
                boundary_row(F.max_by).alias("last"),
            )
            .withColumn("outside", F.array_compact(adjacent_rows))
            .select(*self.keys, "chunk", F.inline("outside"))
        )


def with_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    chunks: Chunks | None,
    totals: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Add ordered window aggregates per key, over a preceding, cumulative or unbounded frame.

    Each chunk gets a summary row at either end that aggregates all chunks on that side. Pass
    ``chunks=None`` only if every key is known to be small.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg.combine(name).over(window.rowsBetween(*agg.frame))
            for name, agg in totals.items()
        }

    def summary_row(side: int, chunk_order: Column) -> Column:
        window = (
            Window.partitionBy(*keys).orderBy(chunk_order).rowsBetween(*PRECEDING_FRAME)
        )
        partials = (
            agg.combine(name).over(window).alias(name) for name, agg in totals.items()
        )
        return F.struct(F.lit(side).alias("side"), *partials)

    rows = rows.withColumns({name: agg.value for name, agg in totals.items()})
    if chunks is None:
        return rows.withColumns(
            aggregate_over(Window.partitionBy(*keys).orderBy(*order))
        )

    chunked = chunks.assign(rows).withColumn("side", F.lit(0))
    summary_rows = (
        chunked.filter(chunks.is_cut)
        .groupBy(*keys, "chunk")
        .agg(*(agg.combine(name).alias(name) for name, agg in totals.items()))
        .withColumn(
            "ends",
            F.array(summary_row(-1, F.asc("chunk")), summary_row(1, F.desc("chunk"))),
        )
        .select(*keys, "chunk", F.inline("ends"))
    )
    return (
        chunked.unionByName(summary_rows, allowMissingColumns=True)
        .withColumns(
            aggregate_over(Window.partitionBy(*keys, "chunk").orderBy("side", *order))
        )
        .filter(F.col("side") == 0)
        .drop("chunk", "side")
    )


def with_as_of_totals(
    events: DataFrame,
    probes: DataFrame,
    key: str,
    totals: Mapping[str, MergeableAggregate],
    cell_width: int,
) -> DataFrame:
    """Add to each probe the aggregates of its key's events at or below its integer ``position``.

    Equivalent to a range join followed by an aggregation, but without the row explosion. Positions
    are bucketed by ``cell_width``, and each event is rounded up to the next probe in its bucket, or
    to the bucket's end. This preserves the result and lets events be pre-aggregated to one row per
    probe and bucket before sorting.
    """
    position = F.col("position")
    bucket = floor_div(position, cell_width).alias("cell")
    probe_positions = probes.select(key, "position").distinct()
    probes_by_bucket = probe_positions.groupBy(key, bucket).agg(
        F.collect_list("position").alias("marks")
    )
    next_probe = F.array_min(F.filter("marks", lambda probe: probe >= position))
    bucket_end = (F.col("cell") + 1) * cell_width - 1
    partials = materialize(
        events.select(
            key,
            "position",
            bucket,
            *(agg.value.alias(name) for name, agg in totals.items()),
        )
        .transform(join_facts, probes_by_bucket, [key, "cell"], "left")
        .select(key, F.coalesce(next_probe, bucket_end).alias("position"), *totals)
        .unionByName(probe_positions, allowMissingColumns=True)
        .groupBy(key, "position")
        .agg(*(agg.combine(name).alias(name) for name, agg in totals.items()))
    )
    running_totals = with_totals(
        partials,
        [key],
        ["position"],
        Chunks.by(floor_div(position, cell_width * _BUCKETS_PER_CHUNK)),
        {
            name: MergeableAggregate(agg.combine, F.col(name))
            for name, agg in totals.items()
        },
    )
    return probes.join(running_totals, [key, "position"])
