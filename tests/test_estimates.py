"""Tests that approximate results stay within their stated error bounds of the exact results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.operators import sketches
from isotherm.plans import statistics
from isotherm.sources.data_folder import read_table, table_path
from tests.helpers import count_rows_by_value, run_sql_as_pandas


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    """Write readings whose groups are too large and high-cardinality for a sketch to hold exactly."""
    folder = str(tmp_path_factory.mktemp("large"))
    row_id = F.col("id")
    spark.range(150_000).select(
        row_id.alias("reading_id"),
        (row_id % 2).alias("station_id"),
        F.make_timestamp_ntz(*map(F.lit, (2016, row_id % 3 + 1, 1, 0, 0, 0))).alias(
            "measured_at"
        ),
        F.when(row_id % 100 == 0, 4.5)
        .otherwise(F.randn(0) * 8)
        .cast("float")
        .alias("temperature"),
    ).write.parquet(table_path(folder, "readings"))
    return folder


@pytest.fixture(params=["sample_dir", "odd_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_sorted_values_by_group(folder, *group_keys, value_column="temperature"):
    readings = run_sql_as_pandas("FROM usable_readings", folder)
    return {
        key: np.sort(group[value_column])
        for key, group in readings.groupby(list(group_keys))
    }


def rank_error(sorted_values, value, target_rank):
    """Return the distance from a 1-based target rank to the nearest rank of ``value``."""
    (indices,) = np.nonzero(sorted_values == np.float32(value))
    return np.abs(indices + 1 - target_rank).min()


def test_approximate_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = run_sql_as_pandas(
        """
        SELECT coalesce(year::VARCHAR, 'all') AS period, count(*) AS messages,
               count(DISTINCT station_id) AS stations,
               count(DISTINCT (station_id, measured_at)) AS measurements
        FROM usable_messages GROUP BY ROLLUP (year) ORDER BY period
        """,
        data_dir,
    )
    estimated = (
        statistics.approx_distinct_counts(spark, data_dir).orderBy("period").toPandas()
    )
    assert estimated[["period", "messages"]].equals(exact[["period", "messages"]])
    for column in ("stations", "measurements"):
        assert list(estimated[column]) == pytest.approx(
            list(exact[column]), rel=0.02, abs=1
        )


def test_sample_depends_on_seed_but_not_row_order(spark, odd_dir):
    readings_df = read_table(spark, odd_dir, "readings")
    sample = count_rows_by_value(sketches.sample_months(readings_df))
    assert (
        count_rows_by_value(sketches.sample_months(readings_df.repartition(5)))
        == sample
    )
    assert count_rows_by_value(sketches.sample_months(readings_df, seed=1)) != sample
