"""Per-station least-squares fits, solved in closed form from covariances aggregated by Spark."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.times import count_calendar_months
from isotherm.operators.readings import compute_daily_summary, compute_monthly_summary

DAYS_PER_YEAR = 365.25


def with_season(daily: DataFrame) -> DataFrame:
    """Add ``cos`` and ``sin`` columns encoding the position of ``day`` in the annual cycle."""
    angle = 2 * math.pi * F.dayofyear("day") / DAYS_PER_YEAR
    return daily.withColumns({"cos": F.cos(angle), "sin": F.sin(angle)})


def warming_trends(readings: DataFrame) -> DataFrame:
    """Fit each station's warming per decade, with one slope and an intercept per calendar month.

    Centring within calendar months eliminates the intercepts, so the slope is the pooled covariance
    of year and temperature divided by the pooled variance of the year.
    """
    row_count = F.count("*")
    monthly_moments = (
        compute_monthly_summary(readings)
        .withColumn("year", F.year("month"))
        .groupBy("station_id", F.month("month"))
        .agg(
            row_count.alias("months"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            (F.var_pop("year") * row_count).alias("xx"),
            (F.covar_pop("year", "mean") * row_count).alias("xy"),
            (F.var_pop("mean") * row_count).alias("yy"),
        )
    )
    xx, xy, yy = F.sum("xx"), F.sum("xy"), F.sum("yy")
    slope = F.try_divide(xy, xx)
    residual_dof = F.sum("months") - row_count - 1
    residual_ss = F.greatest(yy - slope * xy, F.lit(0.0))
    slope_stderr = F.when(
        residual_dof >= 1, F.sqrt(F.try_divide(residual_ss, residual_dof * xx))
    )
    return monthly_moments.groupBy("station_id").agg(
        F.sum("months").cast("int").alias("months"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        (10 * slope).alias("degrees_per_decade"),
        (10 * slope_stderr).alias("standard_error"),
    )


def seasonal_curves(readings: DataFrame) -> DataFrame:
    """Fit an intercept and one annual harmonic to each station's daily means.

    Only stations with data in all 12 calendar months are included.
    """
    moments = (
        with_season(compute_daily_summary(readings))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("days"),
            count_calendar_months(F.month("day")).alias("calendar_months"),
            *(F.avg(name).alias(name) for name in ("mean", "cos", "sin")),
            F.var_pop("cos").alias("cc"),
            F.var_pop("sin").alias("ss"),
            F.var_pop("mean").alias("yy"),
            F.covar_pop("cos", "sin").alias("cs"),
            F.covar_pop("cos", "mean").alias("cy"),
            F.covar_pop("sin", "mean").alias("sy"),
        )
        .filter(F.col("calendar_months") == 12)
    )
    cc, ss, yy, cs, cy, sy = map(F.col, ("cc", "ss", "yy", "cs", "cy", "sy"))
    determinant = cc * ss - cs * cs
    cos_weight = (cy * ss - sy * cs) / determinant
    sin_weight = (sy * cc - cy * cs) / determinant
    return moments.select(
        "station_id",
        "days",
        (F.col("mean") - cos_weight * F.col("cos") - sin_weight * F.col("sin")).alias(
            "level"
        ),
        cos_weight.alias("cos_weight"),
        sin_weight.alias("sin_weight"),
        F.sqrt(F.greatest(yy - cos_weight * cy - sin_weight * sy, F.lit(0.0))).alias(
            "rmse"
        ),
    )
