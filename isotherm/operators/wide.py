"""Operators on wide tables: a string timestamp column and one temperature column per station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.numbers import is_plausible
from isotherm.functions.text import parse_timestamp

TIME_COLUMN = "mess_datum"
STATION_PREFIX = "st_"


def get_station_columns(wide_df: DataFrame) -> dict[str, int]:
    """Map each station column name to its station ID, in ascending ID order."""
    names = (name for name in wide_df.columns if name != TIME_COLUMN)
    name_id_pairs = ((name, int(name.removeprefix(STATION_PREFIX))) for name in names)
    return dict(sorted(name_id_pairs, key=lambda pair: pair[1]))


def unpivot(wide_df: DataFrame) -> DataFrame:
    """Unpivot to long format without a shuffle, dropping empty timestamps and null/NaN values."""
    station_cols = get_station_columns(wide_df)
    time_col = F.col(TIME_COLUMN)
    temperature = F.col("temperature")
    station_ids = F.lit(list(station_cols.values())).cast("array<bigint>")
    return (
        wide_df.filter(time_col != "")
        .withColumn("measured_at", parse_timestamp(time_col))
        .select(
            time_col,
            "measured_at",
            F.posexplode(F.array(*station_cols)).alias("index", "temperature"),
        )
        .filter(temperature.isNotNull() & ~F.isnan(temperature))
        .select(
            time_col,
            "measured_at",
            station_ids[F.col("index")].alias("station_id"),
            temperature,
        )
    )


def build_time_vectors(wide_df: DataFrame) -> DataFrame:
    """Build a ``values`` array of station temperatures for each valid ``measured_at``.

    Implausible values are treated as null and duplicate timestamps are averaged. Elements follow
    the order of :func:`get_station_columns`.
    """
    means = (
        F.avg(F.when(is_plausible(col), col))
        for col in map(F.col, get_station_columns(wide_df))
    )
    return (
        wide_df.groupBy(parse_timestamp(F.col(TIME_COLUMN)).alias("measured_at"))
        .agg(F.array(*means).alias("values"))
        .filter(F.col("measured_at").isNotNull())
    )
