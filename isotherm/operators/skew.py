"""Data skew handling: detect hot keys and distribute their rows across multiple tasks."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from isotherm.settings import MAX_BROADCAST_BYTES, MAX_ROWS_PER_KEY, MAX_ROWS_PER_TASK
from isotherm.workspace import materialize

# Keys outside the top N by row count hold too small a share of the rows to cause stragglers.
MAX_HOT_KEYS = 4096

MAX_CHUNKS = 16_384
_CHUNKS_PER_LIMIT = 4
_SAMPLES_PER_CHUNK = 16


class Chunks(NamedTuple):
    """A range partitioning of each key's rows, with chunk IDs non-decreasing in the sort order.

    ``is_cut`` is true for rows whose key is split. Each expression in ``steps`` overwrites the
    ``chunk`` column and may reference its previous value. If the boundaries were sampled,
    ``starts`` holds the sort key values, as strings, at which chunks 1, 2 and so on begin.
    """

    is_cut: Column
    steps: Sequence[Column]
    starts: Sequence[tuple[str, ...]] = ()

    @classmethod
    def by(cls, chunk_id: Column) -> "Chunks":
        """Split every key into chunks using the given expression."""
        return cls(F.lit(True), [chunk_id])

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the ``chunk`` column."""
        for step in self.steps:
            rows = rows.withColumn("chunk", step)
        return rows

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition by ``chunk`` with a few chunks per task, so parallelism scales with size."""
        num_partitions = math.ceil((len(self.starts) + 1) / _CHUNKS_PER_LIMIT)
        return rows.repartitionById(
            max(num_partitions, _get_shuffle_partitions(rows)), "chunk"
        )


class HotKeys:
    """The keys of a DataFrame with too many rows for one task, detected with one count query.

    An instance is falsy if there are no hot keys. ``test`` is a predicate matching rows with a hot
    key, in this DataFrame or any other with the same key column types. ``total`` is the row count
    across all keys, or 0 if that count is within the per-key limit.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        key_hash = F.xxhash64(*keys)
        is_hot = F.col("count") > MAX_ROWS_PER_KEY.of(rows.sparkSession)
        hot_keys_df = (
            rows.select(key_hash.alias("key")).rollup("key").count().filter(is_hot)
        )
        key_counts = dict(hot_keys_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS + 1))
        self.total = key_counts.pop(None, 0)
        self.test = key_hash.isin(list(key_counts)) if key_counts else F.lit(False)
        self._rows = rows
        self._row_count = sum(key_counts.values())

    def __bool__(self) -> bool:
        return self._row_count > 0

    def chunks(self, *order_by: str) -> Chunks | None:
        """Build range chunks for the hot keys, or return None if there are no hot keys."""
        return (
            build_range_chunks(self._rows, order_by, self.test, self._row_count)
            if self
            else None
        )

    def reduced(
        self, rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Pre-aggregate hot-key rows to collapse duplicates, which range chunks cannot split."""
        return (
            rows.filter(~self.test).unionByName(aggregate(rows.filter(self.test)))
            if self
            else rows
        )


def build_range_chunks(
    rows: DataFrame, order_by: Sequence[str], is_cut: Column, row_count: int
) -> Chunks:
    """Split the ``row_count`` rows matching ``is_cut`` into similar-sized chunks; others get null.

    As in range partitioning, the boundaries come from a small sample. They are inlined as literals,
    so a row gets the same chunk in every branch of a plan and on every task retry. The binary
    search over the boundaries is unrolled to keep it in generated code. The ``order_by`` columns
    must be numeric or temporal.
    """
    required_chunks = math.ceil(
        row_count * _CHUNKS_PER_LIMIT / MAX_ROWS_PER_KEY.of(rows.sparkSession)
    )
    sample_size = (
        min(max(required_chunks, _get_shuffle_partitions(rows)), MAX_CHUNKS)
        * _SAMPLES_PER_CHUNK
    )
    sorted_sample = F.sort_array(F.collect_list(F.struct(*order_by)))
    boundaries = (
        rows.filter(is_cut)
        .select(*order_by)
        .dropna()
        .sample(sample_size / max(row_count, sample_size), seed=0)
        .agg(
            F.filter(
                sorted_sample, lambda _, index: index % _SAMPLES_PER_CHUNK == 0
            ).alias("cuts")
        )
        .select(
            *(
                F.col("cuts")[name].cast("array<string>").alias(name)
                for name in order_by
            )
        )
        .first()
    )

    def bisect_ranges(half_width: int) -> Column:
        """Split each current range of ``2 * half_width`` chunks at its middle boundary."""
        in_upper_half = F.lit(True)
        for name in reversed(order_by):
            midpoints = F.split(
                F.lit(",".join(boundaries[name][half_width - 1 :: 2 * half_width])), ","
            )
            boundary = F.get(
                midpoints.cast(ArrayType(rows.schema[name].dataType)), "chunk"
            )
            in_upper_half = (F.col(name) > boundary) | (
                (F.col(name) == boundary) & in_upper_half
            )
        return F.col("chunk") * 2 + F.when(in_upper_half, 1).otherwise(0)

    half_widths = (
        2**power for power in reversed(range(len(boundaries[0]).bit_length()))
    )
    return Chunks(
        is_cut,
        [F.when(is_cut, 0), *map(bisect_ranges, half_widths)],
        list(zip(*boundaries)),
    )


def join_facts(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    stored: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``facts``, which has one row per key. ``how`` is inner or a left join type.

    ``facts`` is broadcast if its measured size is small enough. Otherwise both sides are shuffled,
    with hot keys salted in ``rows`` and replicated in ``facts`` to spread them across tasks.
    ``facts`` is checkpointed to avoid recomputation, unless it is already ``stored``.
    """
    key_casts = {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    facts = (facts if stored else materialize(facts)).withColumns(key_casts)
    size_bytes = (
        facts.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= MAX_BROADCAST_BYTES.of(rows.sparkSession):
        joined = rows.join(F.broadcast(facts), list(keys), how)
    else:
        num_salts = F.when(
            HotKeys(rows, keys).test, _get_shuffle_partitions(rows)
        ).otherwise(1)
        # Salt by partition ID: unlike a row hash, it also distributes identical rows.
        salted = rows.withColumn("salt", F.spark_partition_id() % num_salts)
        replicated = facts.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        joined = salted.join(without_broadcast(replicated), [*keys, "salt"], how).drop(
            "salt"
        )
    return joined.select(*dict.fromkeys(rows.columns + joined.columns))


def semi_join_with_pushdown(table: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Semi-join a stored table to ``lookup_df`` on all of the lookup's columns.

    Each join key's min/max range is pushed down to the scan, which skips files outside it.
    """
    keys_df = materialize(lookup_df.distinct())
    ranges = (
        F.array(F.min(name), F.max(name)).cast("array<string>")
        for name in keys_df.columns
    )
    for (name, dtype), bounds in zip(keys_df.dtypes, keys_df.agg(*ranges).first()):
        table = table.filter(
            F.col(name).between(*(F.lit(bound).cast(dtype) for bound in bounds))
        )
    return join_facts(table, keys_df, keys_df.columns, "left_semi", stored=True)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with a fixed partition count ahead of compute-intensive work.

    Adaptive query execution sizes partitions by bytes and would coalesce a small shuffle into a
    single task.
    """
    return rows.repartition(_get_shuffle_partitions(rows), *keys)


def repartition_if_large(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys`` if ``row_count`` needs more shuffle partitions than configured."""
    num_partitions = math.ceil(row_count / MAX_ROWS_PER_TASK.of(rows.sparkSession))
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > _get_shuffle_partitions(rows)
        else rows
    )


def without_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the join is broadcast.

    Spark broadcasts any table whose compressed files look small, and collects it again for every
    query. In a loop, this repeatedly sends the whole table through the driver.
    """
    return rows.hint("merge")


def repartition_small_scan(
    rows: DataFrame, key: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition if the compressed input has so few splits that half the cores would be idle.

    For a streaming DataFrame, pass a batch ``scan`` of the same files.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_splits = (rows if scan is None else scan).rdd.getNumPartitions()
    return rows.repartition(num_cores, key) if 2 * num_splits <= num_cores else rows


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
