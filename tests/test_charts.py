"""Tests for chart CSV exports, PNG rendering and confidence bands."""

import struct
import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pandas as pd
import pytest

from isotherm import schemas
from isotherm.jobs.charts import draw_images, export_series, write_series
from isotherm.operators.charts import TITLE, compute_confidence_bands
from isotherm.operators.store import to_typed_rows
from isotherm.plans import charts
from isotherm.plans.sql import load_expected_sql
from isotherm.rendering import chart
from isotherm.rendering.style import COLORS, HEIGHT, CHART_LINES, WIDTH
from isotherm.sources.data_folder import read_table
from isotherm.sources.result_store import ResultStore
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import count_rows_by_value, read_file_contents, frame


def pixels(png):
    """Validate the signature and chunk CRCs of a 4-bit palette PNG and return its RGB array."""
    assert png[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, remaining = {}, png[8:]
    while remaining:
        end = 8 + int.from_bytes(remaining[:4])
        assert zlib.crc32(remaining[4:end]) == int.from_bytes(remaining[end : end + 4])
        chunks[remaining[4:8]], remaining = remaining[8:end], remaining[end + 4 :]
    width, height = struct.unpack(">II", chunks[b"IHDR"][:8])
    packed = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )[:, 1:]
    palette = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)
    return palette[np.stack([packed >> 4, packed & 15], axis=2).reshape(height, width)]


def stored(spark, *lines):
    return frame(
        spark, schemas.STORE_STRING_FIELDS, [line.split(",") for line in lines]
    )


def test_export_sorts_points_by_month_and_overwrites_on_rerun(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path / "store"))
    output_dir = tmp_path / "my charts"
    store.append(
        stored(spark, "164,2016,2016-10,0.35,9,NaN,0.25", "164,2016,2016-02,1.04,9,2,3")
    )
    export_series(store, str(output_dir))
    store.append(stored(spark, "164,2016,2016-02,1.26,9,2,3", "7,2015,2015-01,1,1,1,1"))
    export_series(store, str(output_dir))

    expected_paths = [
        "164/2016/temperature_metrics.csv",
        "7/2015/temperature_metrics.csv",
    ]
    assert sorted(read_file_contents(output_dir)) == expected_paths
    exported = pd.read_csv(output_dir / expected_paths[0])[
        ["year_month", "label", "seq", "value"]
    ]
    assert list(exported.itertuples(index=False)) == [
        ("2016-02", "Average Temperature", 1, 1.15),
        ("2016-02", "Median Temperature", 1, 2.0),
        ("2016-02", "Mode Temperature", 1, 3.0),
        ("2016-10", "Average Temperature", 2, 0.4),
        ("2016-10", "Mode Temperature", 2, 0.2),
    ]


def test_export_clears_stale_points_when_no_valid_values_remain(spark, tmp_path):
    for cells in ("1,1,1,1", "NaN,1,,junk"):
        points_df = write_series(
            to_typed_rows(stored(spark, f"7,2016,2016-01,{cells}")), str(tmp_path)
        )
    assert points_df.isEmpty()
    assert pd.read_csv(tmp_path / "7/2016/temperature_metrics.csv").empty


def test_very_large_values_are_drawn_to_scale():
    def render_chart(*values):
        points = [
            {
                "metric": CHART_LINES[0].metric,
                "month": month,
                "value": v,
                "band_low": v,
                "band_high": v,
            }
            for month, v in enumerate(values, 1)
        ]
        return chart.draw_chart(chart.blank_chart(0), TITLE % (0, 0), points)

    assert (
        len(
            {
                render_chart(1e20, 5e20),
                render_chart(3e20, 5e20),
                render_chart(1e30, 5e30),
            }
        )
        == 3
    )


@pytest.mark.parametrize("job", [export_series, draw_images])
def test_missing_store_produces_no_charts(spark, tmp_path, job):
    assert job(
        ResultStore(spark, str(tmp_path / "missing")), str(tmp_path / "charts")
    ).isEmpty()
    assert read_file_contents(tmp_path) == {}


def test_points_are_drawn_in_their_line_color(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path / "store"))
    store.append(
        stored(spark, "164,2016,2016-01,-5,0,0,5", "164,2016,2016-07,10,0,15,20")
    )
    draw_images(store, str(tmp_path))

    image = pixels((tmp_path / "164/2016/temperature_metrics.png").read_bytes())
    assert image.shape == (HEIGHT, WIDTH, 3)
    ticks = chart.compute_value_ticks(np.array([-5, 20]))
    x_coords = chart.months_to_x(np.array([1, 7]))
    for color, values in {"b": [-5, 10], "g": [0, 15], "r": [5, 20]}.items():
        assert (
            image[chart.values_to_y(np.array(values), ticks), x_coords] == COLORS[color]
        ).all()


def test_band_is_drawn_only_where_stored_values_differ(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path / "store"))
    store.append(stored(spark, "7,2016,2016-01,0,0,1,2", "7,2016,2016-02,0,0,1,2"))
    store.append(stored(spark, "7,2016,2016-02,-8,0,1,2"))
    draw_images(store, str(tmp_path))

    image = pixels((tmp_path / "7/2016/temperature_metrics.png").read_bytes())
    used_colors = {
        name for name, color in COLORS.items() if (image == color).all(axis=2).any()
    }
    assert set(COLORS) - used_colors == {"pale r", "pale g"}


@pytest.mark.parametrize(
    "values", [[], [0.0], [-999.0, 30.5], [1e308, -1e308], [1e15, 1e15]]
)
def test_edge_case_values_render_with_legend(values):
    points = [
        {
            "metric": CHART_LINES[0].metric,
            "month": month,
            "value": v,
            "band_low": v - 1,
            "band_high": v,
        }
        for month, v in enumerate(values, 1)
    ]
    image = pixels(chart.draw_chart(chart.blank_chart(0), TITLE % (0, -1), points))
    legend_colors = set(map(tuple, image[: chart.TOP].reshape(-1, 3)))
    assert {COLORS[line.color] for line in CHART_LINES} <= legend_colors


def test_chart_images_match_chart_index(spark, data_dir):
    columns = ("station_id", "year", "title", "path")
    expected = count_rows_by_value(charts.chart_index(spark, data_dir), *columns)
    assert (
        count_rows_by_value(charts.chart_images(spark, data_dir), *columns) == expected
    )


def test_bands_exist_only_for_points_averaging_multiple_rows(spark, data_dir):
    bands_df = charts.chart_confidence_bands(spark, data_dir).drop(
        "band_low", "band_high"
    )
    points_sql = load_expected_sql("chart_series_export")
    expected_sql = f"SELECT {', '.join(bands_df.columns)} FROM ({points_sql}) WHERE stored_rows > 1"
    assert_same_rows(bands_df.toArrow(), run_sql(expected_sql, data_dir))


def test_bands_approximate_exact_bootstrap_quantiles(spark):
    rng = np.random.default_rng(0)
    samples = [
        rng.integers(0, rng.choice([1, 4, 80]), size) for size in [*range(2, 40), 300]
    ]
    rows = [
        (n, 2016, "2016-01", k / 10, *[None] * 3)
        for n, sample in enumerate(samples)
        for k in sample
    ]
    schema = schemas.MONTHLY_RESULT_SCHEMA.replace("float", "double")

    bands = (
        compute_confidence_bands(frame(spark, schema, rows))
        .orderBy("station_id")
        .collect()
    )
    for band, tenths in zip(bands, samples, strict=True):
        sum_pmf = reduce(np.convolve, [np.bincount(tenths) / len(tenths)] * len(tenths))
        sum_quantiles = np.searchsorted(sum_pmf.cumsum(), [0.002, 0.08, 0.92, 0.998])
        bounds = sum_quantiles / (10 * len(tenths)) + [-1e-9, 1e-9, -1e-9, 1e-9]
        assert bounds[0] <= band.band_low <= bounds[1]
        assert bounds[2] <= band.band_high <= bounds[3]


def test_bands_are_independent_of_partitioning(spark, configure, odd_dir):
    def collect_bands(df) -> Counter:
        return count_rows_by_value(
            compute_confidence_bands(to_typed_rows(df)).drop("value")
        )

    stored_df = read_table(spark, odd_dir, "stored_months")
    expected = collect_bands(stored_df)
    configure("spark.sql.shuffle.partitions", 3)
    assert collect_bands(stored_df.repartition(5)) == expected
