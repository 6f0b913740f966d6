"""Climate reports over plausible readings.

Each report first aggregates the readings to one row per station and day, or month, with a map-side
combine. The size of later window partitions is therefore bounded by the date range, regardless of
how often a station reports.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.functions.numbers import ceil_div, normalize_negative_zero
from isotherm.functions.times import month_label
from isotherm.operators.ordered import PRECEDING_FRAME, UNBOUNDED_FRAME
from isotherm.operators.readings import (
    compute_daily_summary,
    compute_monthly_summary,
    filter_plausible_readings,
)
from isotherm.schemas import STATION_MONTH_KEY

# Thresholds, in degrees Celsius, for the standard climatological day counts.
FREEZING_POINT = 0
SUMMER_DAY_THRESHOLD = 25
HOT_DAY_THRESHOLD = 30


def with_anomalies(monthly: DataFrame) -> DataFrame:
    """Add ``normal``, ``normal_years`` and ``anomaly``, per station and calendar month."""
    all_years_window = _calendar_month_window().rowsBetween(*UNBOUNDED_FRAME)
    normals = {
        "normal": F.avg("mean").over(all_years_window),
        "normal_years": F.count("*").over(all_years_window).cast("int"),
    }
    return (
        monthly.withColumn("month_of_year", F.month("month"))
        .withColumns(normals)
        .withColumn("anomaly", F.col("mean") - F.col("normal"))
    )


def compute_monthly_anomalies(readings: DataFrame) -> DataFrame:
    """Compute each station-month's anomaly from the normal and its year-over-year change."""
    window = _calendar_month_window()
    has_previous_year = F.lag("month").over(window) == F.add_months("month", -12)
    yoy_change = F.when(has_previous_year, F.col("mean") - F.lag("mean").over(window))
    return with_anomalies(compute_monthly_summary(readings)).select(
        "station_id",
        month_label(),
        F.col("mean").alias("average_temperature"),
        "normal",
        "normal_years",
        "anomaly",
        yoy_change.alias("change_on_year"),
    )


def count_threshold_days(readings: DataFrame) -> DataFrame:
    """Count frost, ice, summer and hot days per station and year."""
    low, high = F.col("low"), F.col("high")
    conditions = {
        "days": F.lit(True),
        "frost_days": low < FREEZING_POINT,
        "ice_days": high < FREEZING_POINT,
        "summer_days": high >= SUMMER_DAY_THRESHOLD,
        "hot_days": high >= HOT_DAY_THRESHOLD,
    }
    return (
        compute_daily_summary(readings)
        .groupBy("station_id", F.year("day").alias("year"))
        .agg(
            *(
                F.count_if(condition).cast("int").alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def find_heat_spells(
    readings: DataFrame, quantile: Fraction = Fraction(9, 10), min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days with highs above ``quantile`` of the station's daily highs."""
    rank_window = Window.partitionBy("station_id").orderBy("high")
    all_days_window = rank_window.rowsBetween(*UNBOUNDED_FRAME)
    quantile_rank = ceil_div(
        F.count("*").over(all_days_window) * quantile.numerator, quantile.denominator
    )
    # Gaps and islands: the date minus the row number is constant across consecutive warm days.
    run_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("station_id").orderBy("day")
    )
    return (
        compute_daily_summary(readings)
        .withColumn(
            "threshold",
            F.when(F.row_number().over(rank_window) == quantile_rank, F.col("high")),
        )
        .withColumn("threshold", F.max("threshold").over(all_days_window))
        .filter(F.col("high") > F.col("threshold"))
        .withColumn("run", run_id)
        .groupBy("station_id", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.max("high").alias("peak_temperature"),
            F.max("threshold").alias("threshold"),
        )
        .filter(F.col("days") >= min_days)
        .drop("run")
    )


def find_record_months(readings: DataFrame) -> DataFrame:
    """Find months that broke the station's record high or low for that calendar month."""
    prior_years_window = _calendar_month_window().rowsBetween(*PRECEDING_FRAME)

    def compare_to_record(kind: str, sign: int) -> Column:
        """Compare the month's extreme to the previous record, held by the earliest year on ties."""
        extreme = F.col(kind)
        candidate = F.struct(
            (extreme * -sign).alias("rank"),
            F.year("month").alias("previous_year"),
            extreme.alias("previous_record"),
        )
        previous_record = F.min(candidate).over(prior_years_window)
        return F.struct(
            F.lit(kind).alias("kind"),
            extreme.alias("temperature"),
            previous_record["previous_record"].alias("previous_record"),
            previous_record["previous_year"].alias("previous_year"),
            (extreme * -sign < previous_record["rank"]).alias("broken"),
        )

    return (
        compute_monthly_summary(readings)
        .withColumn("month_of_year", F.month("month"))
        .withColumn(
            "challenges",
            F.array(compare_to_record("high", 1), compare_to_record("low", -1)),
        )
        .select("station_id", month_label(), F.inline("challenges"))
        .filter("broken")
        .drop("broken")
    )


def rank_extreme_stations(readings: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank each month's warmest and coldest stations, with when each first reached its extreme."""
    temperature = normalize_negative_zero(F.col("temperature"))

    def select_extreme(kind: str, sort_key: Column) -> Column:
        candidate = F.struct(
            sort_key.alias("rank"), "measured_at", temperature.alias("temperature")
        )
        return F.min(candidate).withField("kind", F.lit(kind))

    rank_window = Window.partitionBy("month", "kind").orderBy("rank", "station_id")
    return (
        filter_plausible_readings(readings)
        .groupBy(*STATION_MONTH_KEY)
        .agg(
            F.array(
                select_extreme("warmest", -temperature),
                select_extreme("coldest", temperature),
            ).alias("extremes")
        )
        .select(*STATION_MONTH_KEY, F.inline("extremes"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            month_label(), "kind", "place", "station_id", "temperature", "measured_at"
        )
    )


def compute_rolling_statistics(readings: DataFrame, days: int = 30) -> DataFrame:
    """Compute the trailing mean and median of daily means, and the trailing range of readings."""
    window = (
        Window.partitionBy("station_id").orderBy("day_number").rangeBetween(1 - days, 0)
    )
    sorted_means = F.sort_array(F.collect_list("mean").over(window))
    median_index = F.shiftright(F.count("*").over(window) - 1, 1).cast("int")
    return (
        compute_daily_summary(readings)
        .withColumn("day_number", F.unix_date("day"))
        .select(
            "station_id",
            "day",
            F.col("mean").alias("daily_mean"),
            F.count("*").over(window).cast("int").alias("days"),
            F.avg("mean").over(window).alias("rolling_mean"),
            F.get(sorted_means, median_index).alias("rolling_median"),
            (F.max("high").over(window) - F.min("low").over(window)).alias(
                "rolling_range"
            ),
        )
    )


def compute_diurnal_cycle(readings: DataFrame) -> DataFrame:
    """Compute hourly means per station and calendar month, and departures from the all-day mean."""
    measured_at = F.col("measured_at")
    hourly_mean = F.col("average_temperature")
    all_day_mean = F.avg(hourly_mean).over(Window.partitionBy("station_id", "month"))
    return (
        filter_plausible_readings(readings)
        .groupBy(
            "station_id",
            F.month(measured_at).alias("month"),
            F.hour(measured_at).alias("hour"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.avg("temperature").alias("average_temperature"),
        )
        .withColumn("departure", hourly_mean - all_day_mean)
    )


def _calendar_month_window() -> WindowSpec:
    return Window.partitionBy("station_id", "month_of_year").orderBy("month")
