"""Test fitted models against brute-force solutions, synthetic ground truth and holdout data."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.jobs import reports
from isotherm.models import (
    clusters,
    covariance,
    forecast,
    homogenization,
    network,
    peers,
)
from isotherm.operators.readings import compute_monthly_summary
from isotherm.plans import models
from isotherm.sources.data_folder import read_table
from tests.helpers import count_rows_by_value, frame, run_sql_as_pandas

WIDE_CELLS_SQL = """
    SELECT measured_at, station_id, avg(temperature) AS value FROM wide_cells
    WHERE measured_at IS NOT NULL AND temperature BETWEEN -90 AND 60 GROUP BY ALL
"""


def rmse(estimates, actual):
    return np.sqrt(np.nanmean((estimates - actual) ** 2))


def make_monthly_readings_df(spark, means):
    """Build readings from a station-by-month matrix starting in January 2000; NaN means missing."""
    rows = [
        (station, datetime(2000 + month // 12, month % 12 + 1, 15), float(mean))
        for (station, month), mean in np.ndenumerate(means)
    ]
    return frame(spark, schemas.MEASUREMENTS_SCHEMA, rows)


def test_network_index_solves_without_in_memory_month_matrix(spark):
    means = np.array([[0, 1, 2, np.nan], [np.nan, 11, 12, 13]])
    levels_df, _ = network.network_index(
        make_monthly_readings_df(spark, means), max_months_in_memory=0
    )
    assert_allclose(levels_df.orderBy("year_month").toPandas()["level"], [5, 6, 7, 8])


def test_cluster_count_is_capped_at_distinct_curve_count(spark):
    means = np.repeat([[1.0], [1], [1], [1], [1], [2], [9]], 12, axis=1)
    clusters_pdf = clusters.climate_clusters(make_monthly_readings_df(spark, means))[
        0
    ].toPandas()
    assert sorted(clusters_pdf["cluster"].value_counts()) == [1, 1, 5]
    assert set(clusters_pdf["cluster"]) == {0, 1, 2}
    assert (clusters_pdf["distance"] == 0).all()


def test_forecast_does_not_leak_same_day_or_future_data(spark, odd_dir):
    readings_df = read_table(spark, odd_dir, "readings")
    forecast_day = date(2017, 2, 1)
    is_future = F.col("measured_at").cast("date") >= forecast_day
    perturbed_temperature = F.when(is_future, -F.col("temperature") / 2).otherwise(
        F.col("temperature")
    )

    def fit_and_predict(df):
        examples_df = forecast.build_examples(df)
        model = forecast.NextDayModel.fit(examples_df, before=date(2017, 1, 1))
        return (
            model.predict(examples_df)
            .where(F.col("station_id") == 20)
            .where(F.col("day") == forecast_day)
        )

    original_row = fit_and_predict(readings_df).first()
    perturbed_df = fit_and_predict(
        readings_df.withColumn("temperature", perturbed_temperature)
    )
    assert perturbed_df.first().actual != original_row.actual
    assert perturbed_df.first().predicted == pytest.approx(
        original_row.predicted, abs=1e-9
    )


def test_untrained_forecast_falls_back_to_previous_day(spark, odd_dir):
    examples_df = forecast.build_examples(read_table(spark, odd_dir, "readings"))
    model = forecast.NextDayModel.fit(examples_df, before=date(1900, 1, 1))
    predictions_pdf = model.predict(examples_df).toPandas()
    assert len(predictions_pdf) > 0
    assert predictions_pdf["predicted"].equals(predictions_pdf["previous"])


def test_gap_imputation_beats_mean_anomaly_baseline(spark, data_dir):
    cells_pdf = run_sql_as_pandas(WIDE_CELLS_SQL, data_dir)
    is_holdout = (cells_pdf["measured_at"].dt.day + cells_pdf["station_id"]) % 10 == 0
    train_pdf = cells_pdf[~is_holdout].pivot(
        index="measured_at", columns="station_id", values="value"
    )
    is_gap = train_pdf.isna().stack()
    key_cols = ["measured_at", "station_id"]

    imputed_pdf = (
        models.fill_wide_gaps(spark, data_dir)
        .toPandas()
        .set_index(key_cols)
        .sort_index()
    )
    assert list(imputed_pdf.index) == list(is_gap[is_gap].index)
    assert_allclose(
        imputed_pdf["actual"],
        cells_pdf[is_holdout].set_index(key_cols)["value"].reindex(imputed_pdf.index),
    )
    assert np.isfinite(imputed_pdf["estimate"]).all()

    timestamps, stations = map(imputed_pdf.index.get_level_values, key_cols)
    mean_anomalies = (train_pdf - train_pdf.mean()).mean(axis=1)
    baseline = (
        train_pdf.mean()[stations].to_numpy() + mean_anomalies[timestamps].to_numpy()
    )
    assert rmse(imputed_pdf["estimate"], imputed_pdf["actual"]) < rmse(
        baseline, imputed_pdf["actual"]
    )


def test_holdout_values_do_not_leak_into_estimates(spark, odd_dir, tmp_path):
    wide_df = read_table(spark, odd_dir, "wide_readings")
    is_holdout = F.col("mess_datum").rlike("-[012]6 ") & F.col("st_164").isNotNull()
    perturbed_df = wide_df.withColumn(
        "st_164", F.when(is_holdout, 55).otherwise(F.col("st_164"))
    )
    original_pdf, perturbed_pdf = (
        reports.fill_and_score_gaps(df, str(tmp_path / name)).orderBy(1, 2).toPandas()
        for name, df in (("true", wide_df), ("changed", perturbed_df))
    )
    assert (perturbed_pdf["actual"] == 55).any()
    assert_allclose(perturbed_pdf["estimate"], original_pdf["estimate"], atol=1e-7)


def test_anomaly_principal_components_match_svd(spark, data_dir):
    cells_pdf = run_sql_as_pandas(WIDE_CELLS_SQL, data_dir)
    matrix = cells_pdf.pivot(index="measured_at", columns="station_id", values="value")
    anomalies = (matrix - matrix.groupby(matrix.index.month).transform("mean")).fillna(
        0
    )
    _, singular_values, components = np.linalg.svd(anomalies, full_matrices=False)
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    expected = [
        (
            i + 1,
            station,
            loading * np.sign(max(components[i], key=abs)),
            variance_ratios[i],
        )
        for i in range(3)
        for station, loading in zip(matrix.columns, components[i])
    ]
    assert_allclose(
        sorted(models.weather_patterns(spark, data_dir).collect()), expected, atol=1e-7
    )


@pytest.fixture(scope="module")
def regional_means():
    """Generate 12 years of monthly means for 30 stations, with shared weather per station ID mod 3."""
    rng = np.random.default_rng(0)
    seasonal_cycle = 9 - 9 * np.cos(np.arange(144) * np.pi / 6)
    weather = rng.normal(0, 1, 144) + np.tile(rng.normal(0, 1.5, (3, 144)), (10, 1))
    return (
        seasonal_cycle
        + weather
        + rng.normal(0, 2, (30, 1))
        + rng.normal(0, 0.2, (30, 144))
    )


def test_peers_share_region_and_have_exact_correlations(spark, regional_means):
    means_by_year = regional_means.reshape(30, 12, 12)
    exact_corr = np.corrcoef(
        np.diff(
            (means_by_year - means_by_year.mean(axis=1, keepdims=True)).reshape(30, 144)
        )
    )
    peers_pdf = peers.find_best_peers(
        compute_monthly_summary(make_monthly_readings_df(spark, regional_means))
    ).toPandas()
    station_ids = peers_pdf["station_id"]
    peer_ids = peers_pdf["peer_id"]
    assert list(station_ids.value_counts()) == [7] * 30
    assert ((station_ids % 3 == peer_ids % 3) & (station_ids != peer_ids)).all()
    assert_allclose(
        peers_pdf["correlation"], exact_corr[station_ids, peer_ids], atol=1e-5
    )
    seventh_best_corr = np.sort(exact_corr, axis=1)[:, -8]
    assert (
        np.mean(exact_corr[station_ids, peer_ids] >= seventh_best_corr[station_ids])
        > 0.9
    )


def test_peer_correlation_aligns_months_despite_gaps_and_different_starts(
    spark, regional_means
):
    means = regional_means[:12:3].copy()
    means[0, :31] = means[1, 100:] = means[2, 40:47] = means[3, 5::9] = np.nan
    means_by_year = means.reshape(4, 12, 12)
    anomaly_diffs = np.diff(
        (means_by_year - np.nanmean(means_by_year, axis=1, keepdims=True)).reshape(
            4, 144
        )
    )
    observed_mask = (~np.isnan(anomaly_diffs)).astype(int)
    exact_corr = pd.DataFrame(anomaly_diffs.T).corr().to_numpy()
    peers_pdf = peers.find_best_peers(
        compute_monthly_summary(make_monthly_readings_df(spark, means))
    ).toPandas()
    pairs = peers_pdf["station_id"], peers_pdf["peer_id"]
    assert len(peers_pdf) == 4 * 3
    assert list(peers_pdf["common_months"]) == list(
        (observed_mask @ observed_mask.T)[pairs]
    )
    assert_allclose(peers_pdf["correlation"], exact_corr[pairs], atol=1e-5)


def test_homogenization_removes_only_injected_step_changes(spark, regional_means):
    expected_adjustments = np.zeros((31, 144))
    (
        expected_adjustments[0, :60],
        expected_adjustments[1, :100],
        expected_adjustments[3, :40],
        expected_adjustments[3, 40:90],
    ) = (2, -1.5, 3, 1)
    shared_warming = np.where(np.arange(144) >= 72, 2.0, 0.0)
    new_station_means = np.where(np.arange(144) >= 140, 5.0, np.nan)
    measured = (
        np.vstack([regional_means + shared_warming, new_station_means])
        - expected_adjustments
    )
    measured[0, 10:15] = np.nan

    result_df = homogenization.homogenize(make_monthly_readings_df(spark, measured))
    result_pdf = result_df.orderBy("station_id", "year_month").toPandas()
    is_observed = ~np.isnan(measured)
    assert_allclose(
        result_pdf["adjustment"], expected_adjustments[is_observed], atol=0.25
    )
    assert_allclose(
        result_pdf["homogenized_temperature"],
        (measured + expected_adjustments)[is_observed],
        atol=0.25,
    )
    assert set(
        count_rows_by_value(result_df.where(F.col("adjustment") != 0), "station_id")
    ) == {(0,), (1,), (3,)}
    assert set(
        count_rows_by_value(result_df.where(F.col("peers") == 0), "station_id")
    ) == {(30,)}


def test_peer_search_has_high_recall_with_hundreds_of_stations(spark):
    rng = np.random.default_rng(1)
    station_coords = rng.random((300, 1, 2))
    source_coords = rng.random((60, 2))
    weights = np.exp(-((station_coords - source_coords) ** 2).sum(axis=2) / 0.03)
    means = weights @ rng.normal(0, 1, (60, 60)) + rng.normal(0, 0.4, (300, 60))
    means_by_year = means.reshape(300, 5, 12)
    exact_corr = np.corrcoef(
        np.diff(
            (means_by_year - means_by_year.mean(axis=1, keepdims=True)).reshape(300, 60)
        )
    )
    np.fill_diagonal(exact_corr, -1)
    is_top_peer = exact_corr >= np.sort(exact_corr, axis=1)[:, [-7]].clip(
        peers.MIN_CORRELATION
    )
    peers_pdf = peers.find_best_peers(
        compute_monthly_summary(make_monthly_readings_df(spark, means))
    ).toPandas()
    assert (
        is_top_peer[peers_pdf["station_id"], peers_pdf["peer_id"]].sum()
        >= 0.95 * is_top_peer.sum()
    )


def test_homogenization_iterates_until_convergence(spark):
    """Each station's peers are the previous two, so a shared step is detected one station at a time."""
    means = np.random.default_rng(2).normal(0, 0.05, (9, 72))
    means[2:, :36] += 2
    rows = [
        (station, month, float(mean))
        for (station, month), mean in np.ndenumerate(means)
    ]
    monthly_df = frame(spark, "station_id bigint, month_number int, mean double", rows)
    peer_pairs = [(station, station - lag) for station in range(2, 9) for lag in (1, 2)]
    peer_pairs = frame(spark, "station_id bigint, peer_id bigint", peer_pairs)

    *earlier_iterations, final_df = homogenization.iterate_until_converged(
        monthly_df, peer_pairs
    )
    assert len(earlier_iterations) > 4
    first_month_pdf = final_df.where("month_number = 0 AND station_id >= 2").toPandas()
    assert_allclose(first_month_pdf["adjustment"], -2, atol=0.15)
    extra_iteration_df = homogenization.compare_with_peers(
        final_df.withColumn("patience", F.lit(1)), peer_pairs
    )
    assert extra_iteration_df.where("moved").isEmpty()


def test_correlation_is_numerically_stable_for_near_constant_series(spark):
    num_rows = 220_000
    values = np.full((num_rows, 3), [55.3, 41.7, 0.1])
    values[5, :2] += 0.1
    values[9, 0] += 0.1
    wide_pdf = pd.DataFrame(values, columns=["st_1", "st_2", "st_3"])
    wide_pdf["mess_datum"] = pd.date_range(
        "1996-01-01", periods=num_rows, freq="h"
    ).astype(str)
    correlations = sorted(
        covariance.station_correlations(
            spark.createDataFrame(pa.table(wide_pdf))
        ).collect()
    )
    assert correlations[0].correlation == pytest.approx(
        np.corrcoef(values[:, :2].T)[0, 1], abs=1e-9
    )
    assert [row.correlation for row in correlations[1:]] == [None, None]
