"""Data quality checks: coverage, gaps, stuck sensors, spikes, drift and duplicate stations."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.fingerprints import set_fingerprint
from isotherm.functions.numbers import ceil_div, floor_div, normalize_negative_zero
from isotherm.functions.times import (
    epoch_micros,
    from_epoch_micros,
    interval,
    to_micros,
    micros_between,
    month_label,
    month_of,
)
from isotherm.operators.graph import connected_components
from isotherm.operators.ordered import (
    CUMULATIVE_FRAME,
    KeyedSeries,
    MergeableAggregate,
    with_totals,
)
from isotherm.operators.readings import (
    STATION_TIME_KEY,
    build_clean_series,
    latest_deliveries,
    filter_plausible_readings,
    filter_valid_readings,
)
from isotherm.operators.skew import Chunks, build_range_chunks, join_facts
from isotherm.operators.statistics import build_monthly_histogram, summarize_months
from isotherm.schemas import MEASUREMENT_COLUMNS, STATION_MONTH_KEY
from isotherm.workspace import materialize, stored

# A spike differs by more than this many degrees from both neighbours, each within the maximum gap.
SPIKE_THRESHOLD = 10.0
SPIKE_MAX_NEIGHBOUR_GAP = timedelta(hours=24)

_NEIGHBOUR_COLUMNS = ("previous_temperature", "next_temperature")
_INTERVALS_PER_ROW = 4096


def compute_monthly_coverage(readings: DataFrame) -> DataFrame:
    """Count distinct timestamps and days with data for each month from a station's first to last."""
    time = F.col("measured_at")
    day_bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth(time) - 1)
    next_month = F.lead("month").over(Window.partitionBy("station_id").orderBy("month"))
    # Each month with data also generates rows for the empty months before the next one.
    months = F.sequence("month", "last_empty", F.expr("INTERVAL 1 MONTH"))

    def zero_if_empty(name: str) -> Column:
        return (
            F.when(F.col("covered") == F.col("month"), F.col(name))
            .otherwise(0)
            .alias(name)
        )

    return (
        filter_valid_readings(readings)
        .select(*STATION_TIME_KEY)
        .distinct()
        .groupBy("station_id", month_of(time).alias("month"))
        .agg(
            F.count("*").alias("times"),
            F.bit_count(F.bit_or(day_bit)).alias("days_with_data"),
        )
        .withColumn("last_empty", F.coalesce(F.add_months(next_month, -1), "month"))
        .withColumn("covered", F.explode(months))
        .select(
            "station_id",
            month_label("covered"),
            zero_if_empty("times"),
            zero_if_empty("days_with_data"),
            F.dayofmonth(F.last_day("covered")).alias("days_in_month"),
        )
        .withColumn("complete", F.col("days_with_data") == F.col("days_in_month"))
    )


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps of at least twice a station's step, its most frequent interval between readings.

    The step is known only after all intervals are computed. To avoid a second sort, the start times
    of equal-length intervals are packed into arrays and materialized.
    """
    series = KeyedSeries(
        filter_valid_readings(readings).select(*STATION_TIME_KEY),
        ["station_id"],
        "measured_at",
    )
    intervals = materialize(
        series.with_neighbours()
        .withColumn(
            "pause", micros_between(F.col("measured_at"), F.col("next_measured_at"))
        )
        .filter(F.col("next_measured_at").isNotNull())
        .withColumn(
            "pack", floor_div(F.monotonically_increasing_id(), _INTERVALS_PER_ROW)
        )
        .groupBy("pack", "station_id", "chunk", "pause")
        .agg(F.collect_list("measured_at").alias("starts"))
    )
    steps = (
        intervals.groupBy("station_id", "pause")
        .agg(F.sum(-F.array_size("starts")).alias("rarity"))
        .groupBy("station_id")
        .agg(F.min(F.struct("rarity", "pause"))["pause"].alias("step"))
    )
    return (
        join_facts(intervals, steps, ["station_id"])
        .filter(F.col("pause") >= 2 * F.col("step"))
        .withColumn("gap_start", F.explode("starts"))
        .select(
            "station_id",
            "gap_start",
            from_epoch_micros(epoch_micros(F.col("gap_start")) + F.col("pause")).alias(
                "gap_end"
            ),
            (F.col("step") / 1e6).alias("step_seconds"),
            (floor_div(F.col("pause"), F.col("step")) - 1).alias("missed"),
        )
    )


def find_stuck_runs(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive readings with the same temperature.

    Runs are found within chunks first. Only a chunk's first and last runs can cross a chunk
    boundary, so only those are merged across a station's chunks.
    """
    series = build_clean_series(readings)
    runs = _find_runs_within_chunks(series, keep_single=min_readings <= 1)
    is_long = F.col("readings") >= min_readings
    if series.is_cut:
        is_open = F.col("open_start") | F.col("open_end")
        candidates = runs.filter(is_long | is_open).withColumn(
            "chunk", F.when(~is_open, F.col("chunk"))
        )
        runs = _merge_equal_runs(candidates)
    return runs.filter(is_long).drop("chunk", "open_start", "open_end")


def detect_spikes(readings: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Return readings more than ``threshold`` degrees above, or below, both nearby neighbours."""
    return (
        build_clean_series(readings)
        .with_neighbours("temperature")
        .filter(is_spike(threshold))
        .select("reading_id", *MEASUREMENT_COLUMNS, *_NEIGHBOUR_COLUMNS)
    )


def compute_cleaned_monthly_statistics(
    readings: DataFrame, threshold: float = SPIKE_THRESHOLD
) -> DataFrame:
    """Compute monthly statistics per station, excluding duplicates, sentinel values and spikes."""
    cleaned = (
        build_clean_series(readings)
        .with_neighbours("temperature")
        .filter(~is_spike(threshold))
    )
    return summarize_months(materialize(build_monthly_histogram(cleaned)))


def resample(
    readings: DataFrame,
    step: timedelta = timedelta(hours=1),
    max_gap: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Resample each series to a ``step`` grid, interpolating linearly over gaps up to ``max_gap``.

    Each reading yields the grid points from its own time (inclusive) to the next one's (exclusive).
    """
    step_micros = to_micros(step)
    start, end = F.col("start"), F.col("end")
    covered_until = F.when(end - start <= to_micros(max_gap), end - 1).otherwise(start)
    first_point = ceil_div(start, step_micros)
    last_point = floor_div(covered_until, step_micros)
    elapsed = F.col("point") * step_micros - start
    start_value, end_value = (
        F.col(name).cast("double") for name in ("temperature", "next_temperature")
    )
    interpolated = start_value + (end_value - start_value) * F.try_divide(
        elapsed, end - start
    )
    return (
        build_clean_series(readings)
        .with_neighbours("temperature")
        .withColumn("start", epoch_micros(F.col("measured_at")))
        .withColumn("end", epoch_micros(F.col("next_measured_at")))
        .withColumn(
            "point",
            F.explode(
                F.when(first_point <= last_point, F.sequence(first_point, last_point))
            ),
        )
        .select(
            "station_id",
            from_epoch_micros(F.col("point") * step_micros).alias("grid_at"),
            F.when(elapsed == 0, start_value)
            .otherwise(interpolated)
            .alias("temperature"),
            (elapsed != 0).alias("interpolated"),
        )
    )


def compute_reference_bias(
    readings: DataFrame, max_age: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Compute each station's monthly mean difference from the station with the most readings.

    Each reading is paired with the latest reference reading that is at most ``max_age`` older. This
    as-of join is a running aggregate over one timeline of all stations, split into chunks of
    similar size. Duplicates land in the same chunk, so deduplication and pairing share one shuffle
    and one sort.
    """
    rows = filter_plausible_readings(readings).select(
        "reading_id", *MEASUREMENT_COLUMNS
    )
    delivery_counts = stored(rows.groupBy("station_id").count())
    row_count = delivery_counts.agg(F.sum("count")).first()[0] or 0
    reference_id, reference_series = _select_reference_station(rows, delivery_counts)

    time = F.col("measured_at")
    is_other = F.col("is_other")
    temperature = F.col("temperature").cast("double")
    latest_reference = {
        "paired_at": MergeableAggregate(F.max, F.when(~is_other, time)),
        "paired": MergeableAggregate(
            lambda name: F.max_by(name, "paired_at"), F.when(~is_other, temperature)
        ),
    }
    # Within a timestamp the reference sorts first; the salt lets other stations split across chunks.
    salt = F.pmod(F.hash("station_id"), F.lit(1 << 30))
    salt = F.when(F.col("station_id") != reference_id, salt).otherwise(-1)
    timeline = rows.withColumn("turn", salt)
    chunks = build_range_chunks(
        timeline, ["measured_at", "turn"], F.lit(True), row_count
    )
    chunked = chunks.assign(
        _deduplicate_hot_timestamps(rows, chunks).withColumn("turn", salt)
    )
    carried_forward = _carry_forward_last_reading(
        chunks.assign(reference_series.withColumn("turn", salt)), chunks
    )
    is_fresh = time - F.col("paired_at") <= interval(max_age)
    return (
        chunked.unionByName(carried_forward)
        .drop("turn")
        .transform(chunks.deal)
        .withColumn("is_other", F.col("station_id") != reference_id)
        .transform(latest_deliveries, ["chunk", "measured_at", "is_other"])
        .transform(with_totals, ["chunk"], [time, is_other], None, latest_reference)
        .filter(is_other)
        .withColumn("difference", F.when(is_fresh, temperature - F.col("paired")))
        .groupBy("station_id", month_of(time).alias("month"))
        .agg(
            F.count("*").alias("readings"),
            F.count("difference").alias("pairs"),
            F.avg("difference").alias("bias"),
        )
        .withColumn("reference_id", reference_id)
        .select(
            "station_id", month_label(), "reference_id", "readings", "pairs", "bias"
        )
    )


def copied_station_groups(readings: DataFrame, min_readings: int = 20) -> DataFrame:
    """Group stations that share a whole month of identical readings, directly or transitively.

    Stations with an identical month are linked to the lowest station ID among them, not pairwise.
    """
    fingerprints = materialize(
        filter_plausible_readings(readings)
        .groupBy(*MEASUREMENT_COLUMNS)
        .agg(F.min("month").alias("month"))
        .groupBy(*STATION_MONTH_KEY)
        .agg(
            F.count("*").alias("readings"),
            set_fingerprint("measured_at", "temperature").alias("content"),
        )
    )
    join_keys = ["month", "readings", "content"]
    eligible_months = fingerprints.filter(F.col("readings") >= min_readings)
    duplicate_months = (
        eligible_months.groupBy(*join_keys)
        .agg(F.min("station_id").alias("smallest"), F.count("*").alias("stations"))
        .filter(F.col("stations") > 1)
    )
    edges = join_facts(eligible_months, duplicate_months, join_keys).select(
        "station_id", "smallest"
    )
    members = connected_components(edges).toDF("station_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        fingerprints.select("station_id")
        .distinct()
        .join(join_facts(members, group_sizes, ["group_id"]), "station_id", "left")
        .select(
            "station_id",
            F.coalesce("group_id", "station_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def is_spike(threshold: float = SPIKE_THRESHOLD) -> Column:
    """Return whether a reading is a spike relative to both of its neighbours; never null."""
    deltas = [
        F.col("temperature").cast("double") - F.col(name).cast("double")
        for name in _NEIGHBOUR_COLUMNS
    ]
    is_outlier = ((deltas[0] > threshold) & (deltas[1] > threshold)) | (
        (deltas[0] < -threshold) & (deltas[1] < -threshold)
    )
    time = F.col("measured_at")
    longest_gap = F.greatest(
        time - F.col("previous_measured_at"), F.col("next_measured_at") - time
    )
    return F.coalesce(
        is_outlier & (longest_gap <= interval(SPIKE_MAX_NEIGHBOUR_GAP)), F.lit(False)
    )


def _select_reference_station(
    rows: DataFrame, delivery_counts: DataFrame
) -> tuple[Column, DataFrame]:
    """Return the station with the most distinct timestamps (lowest ID on ties) and its series.

    A station's delivery ``count`` is an upper bound on its distinct timestamps. These are therefore
    counted first for the station with the most deliveries, and then only for stations whose
    delivery count reaches that number.
    """

    def get_top_station(counts: DataFrame) -> tuple[Column, DataFrame]:
        top_row = counts.orderBy(F.desc("count"), "station_id").first()
        station_id = F.lit(top_row.station_id if top_row else None).cast(
            rows.schema["station_id"].dataType
        )
        series = latest_deliveries(rows.filter(F.col("station_id") == station_id))
        return station_id, stored(series.select(*MEASUREMENT_COLUMNS))

    top_station_id, series = get_top_station(delivery_counts)
    candidates = delivery_counts.filter(
        F.col("count") >= series.dropna().count()
    ).select("station_id")
    if candidates.count() <= 1:
        return top_station_id, series
    timestamps = rows.filter(F.col("reading_id").isNotNull()).select(*STATION_TIME_KEY)
    timestamps = join_facts(
        timestamps, candidates, ["station_id"], "left_semi", stored=True
    )
    return get_top_station(timestamps.distinct().groupBy("station_id").count())


def _deduplicate_hot_timestamps(rows: DataFrame, chunks: Chunks) -> DataFrame:
    """Deduplicate before the shuffle where duplicates fill whole chunks, as they cannot be split."""
    hot_timestamps = {
        start[0] for start, next_start in pairwise(chunks.starts) if start == next_start
    }
    if not hot_timestamps:
        return rows
    time_type = rows.schema["measured_at"].dataType
    is_hot = F.col("measured_at").isin(
        [F.lit(time).cast(time_type) for time in hot_timestamps]
    )
    deduplicated = latest_deliveries(rows.filter(is_hot)).select(rows.columns)
    return rows.filter(~is_hot).unionByName(deduplicated)


def _carry_forward_last_reading(series: DataFrame, chunks: Chunks) -> DataFrame:
    """Return, for each chunk, a copy of a single station's last reading from any earlier chunk.

    The copy has no duplicates in its new chunk, so its ``reading_id`` is an arbitrary placeholder.
    """
    chunk = F.col("chunk")
    columns = series.drop("chunk").columns
    return (
        series.groupBy(chunk)
        .agg(*(F.max_by(name, "measured_at").alias(name) for name in columns))
        .withColumn(
            "until",
            F.lead(chunk, default=len(chunks.starts)).over(Window.orderBy(chunk)),
        )
        .filter(chunk < F.col("until"))
        .select(*columns, F.explode(F.sequence(chunk + 1, "until")).alias("chunk"))
        .withColumn("reading_id", F.lit(0))
    )


def _find_runs_within_chunks(series: KeyedSeries, keep_single: bool) -> DataFrame:
    """Find runs of equal temperature within each chunk.

    Unless ``keep_single`` is set, single-reading runs are kept only at chunk boundaries. Nearly
    every reading is its own run, so grouping by run would hold the whole series in memory. Each run
    is instead derived from its first and last rows while streaming through the sorted data.
    """
    window = series.window
    temperature = F.col("temperature")
    previous_value = F.lag(temperature).over(window)
    next_value = F.lead(temperature).over(window)
    boundary_columns = {
        "place": F.row_number().over(window).cast("bigint"),
        "starts": ~previous_value.eqNullSafe(temperature),
        "ends": ~next_value.eqNullSafe(temperature),
        "open_start": previous_value.isNull(),
        "open_end": next_value.isNull(),
    }
    is_run_start = F.col("starts")
    is_run_end = F.col("ends")
    keep_if_single = F.col("open_start") | F.col("open_end") | F.lit(keep_single)

    def value_at_run_start(name: str) -> Column:
        return F.when(is_run_start, F.col(name)).otherwise(F.lag(name).over(window))

    return (
        series.standing()
        .withColumns(boundary_columns)
        .filter((is_run_start != is_run_end) | (is_run_start & keep_if_single))
        .select(
            "station_id",
            "chunk",
            value_at_run_start("measured_at").alias("first_at"),
            F.col("measured_at").alias("last_at"),
            (F.col("place") - value_at_run_start("place") + 1).alias("readings"),
            normalize_negative_zero(temperature).alias("temperature"),
            value_at_run_start("open_start").alias("open_start"),
            "open_end",
            "ends",
        )
        .filter(is_run_end)
        .drop("ends")
    )


def _merge_equal_runs(runs: DataFrame) -> DataFrame:
    """Per station and chunk, merge each open-start run into a preceding run of equal temperature."""
    window = Window.partitionBy("station_id", "chunk").orderBy("first_at")
    previous_value = F.lag("temperature").over(window)
    next_value = F.lead("temperature").over(window)
    boundary_columns = {
        "changes": ~(
            F.col("open_start") & previous_value.eqNullSafe(F.col("temperature"))
        ),
        "is_first": previous_value.isNull(),
        "is_last": next_value.isNull(),
    }
    return (
        runs.withColumns(boundary_columns)
        .withColumn(
            "run", F.count_if("changes").over(window.rowsBetween(*CUMULATIVE_FRAME))
        )
        .groupBy("station_id", "chunk", "run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("readings").alias("readings"),
            F.max("temperature").alias("temperature"),
            F.bool_or("is_first").alias("open_start"),
            F.bool_or("is_last").alias("open_end"),
        )
        .drop("run")
    )
