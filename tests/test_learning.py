"""Tests that fitted models match brute-force reference results or beat baselines on held-out hours."""

from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from spokeflow.functions.clock import LOCAL_ZONE, timestamp_literal, utc
from spokeflow.learning import prediction, profiles, queries, regression
from spokeflow.sources.catalog import FolderCatalog
from spokeflow.sources.schemas import WEATHER_MEASURES
from tests.comparison import connect_duckdb
from tests.frames import (
    make_forecast_row,
    make_df,
    collect_sorted_rows,
    make_status_row,
)

SAMPLE_KEY = ["station_id", "snapshot_hour"]


@dataclass(frozen=True)
class PerturbedFutureCatalog(FolderCatalog):
    """Catalog that perturbs bike counts and precipitation in rows ingested at or after `moment`."""

    moment: datetime

    def read(self, name):
        column = {"station_status": "num_bikes_available", "weather": "precipitation"}[
            name
        ]
        offset = when(
            col("ingested_at") >= timestamp_literal(self.moment), 7
        ).otherwise(0)
        return super().read(name).withColumn(column, col(column) + offset)


def load_levels(source):
    status = connect_duckdb(source).sql(
        "SELECT station_id, ingested_at, num_bikes_available FROM station_status"
    )
    readings = status.to_arrow_table().drop_null().to_pandas()
    readings["snapshot_hour"] = readings.ingested_at.dt.tz_convert("UTC").dt.floor("h")
    levels = (
        readings.groupby(SAMPLE_KEY)
        .num_bikes_available.mean()
        .rename("level")
        .reset_index()
    )
    return levels.assign(local=levels.snapshot_hour.dt.tz_convert(LOCAL_ZONE))


def load_train_test_samples(source, hours_ahead):
    levels = load_levels(source)
    lagged = levels.assign(
        snapshot_hour=levels.snapshot_hour + timedelta(hours=hours_ahead),
        previous=levels.level,
    )
    samples = levels.merge(lagged[[*SAMPLE_KEY, "previous"]], on=SAMPLE_KEY)
    is_test = samples.snapshot_hour >= queries.TRAINED_UNTIL
    return samples[~is_test], samples[is_test]


def align_to_test_samples(result, test_samples):
    sorted_result = result.toArrow().to_pandas().sort_values(SAMPLE_KEY)
    assert (
        sorted_result[SAMPLE_KEY].values.tolist()
        == test_samples[SAMPLE_KEY].values.tolist()
    )
    return sorted_result


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_next_hour_predictions_beat_persistence_baseline(
    spark, request, warehouse, tables
):
    source = request.getfixturevalue(tables)
    _, test_samples = load_train_test_samples(source, 1)
    result = align_to_test_samples(
        queries.predict_next_hour_bikes(spark, source, warehouse.path), test_samples
    )
    np.testing.assert_allclose(
        result[["previous", "actual"]], test_samples[["previous", "level"]]
    )
    assert np.isfinite(result.predicted).all() and (result.predicted >= 0).all()
    mae, baseline_mae = (
        (result[name] - result.actual).abs().mean()
        for name in ("predicted", "previous")
    )
    assert mae <= 0.9 * baseline_mae
    metrics = (
        warehouse.store("next_hour_model")
        .snapshot()
        .notes[prediction.QUALITY_METRICS_KEY]
    )
    assert metrics == pytest.approx(
        {"mean_absolute_error": mae, "error_of_no_change": baseline_mae}
    )


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_empty_station_probabilities_have_high_auc_and_beat_base_rate(
    spark, request, warehouse, tables
):
    source = request.getfixturevalue(tables)
    train_samples, test_samples = load_train_test_samples(source, 3)
    result = align_to_test_samples(
        queries.predict_empty_stations(spark, source, warehouse.path), test_samples
    )
    assert result.is_empty.tolist() == (test_samples.level < 1).tolist()
    assert result.probability.between(0, 1).all()
    n_pos = result.is_empty.sum()
    n_neg = (~result.is_empty).sum()
    auc = (
        result.probability.rank()[result.is_empty].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    base_rate = (train_samples.level < 1).mean()
    mse, baseline_mse = (
        ((probability - result.is_empty) ** 2).mean()
        for probability in (result.probability, base_rate)
    )
    assert auc >= 0.85 and mse <= 0.9 * baseline_mse
    metrics = (
        warehouse.store("empty_station_model")
        .snapshot()
        .notes[prediction.QUALITY_METRICS_KEY]
    )
    expected_metrics = {
        "area_under_roc": auc,
        "mean_squared_error": mse,
        "error_of_usual_share": baseline_mse,
    }
    assert metrics == pytest.approx(expected_metrics, rel=1e-3)


@pytest.mark.parametrize(
    ("query", "column", "hours_blind"),
    [
        (queries.predict_next_hour_bikes, "predicted", 0),
        (queries.predict_empty_stations, "probability", 2),
    ],
)
def test_predictions_have_no_future_data_leakage(
    spark, small, query, column, hours_blind
):
    cutoff = queries.TRAINED_UNTIL
    is_unaffected = col("snapshot_hour") <= timestamp_literal(
        cutoff + timedelta(hours=hours_blind)
    )
    original, perturbed = (
        [
            row[-1]
            for row in collect_sorted_rows(
                query(spark, source).where(is_unaffected), *SAMPLE_KEY, column
            )
        ]
        for source in (small, PerturbedFutureCatalog(spark, small, cutoff))
    )
    assert original and perturbed == pytest.approx(original, abs=1e-4)


def test_saved_model_scores_unseen_station(spark, small, warehouse):
    queries.predict_next_hour_bikes(spark, small, warehouse.path)
    status_df = make_df(
        spark,
        "station_status",
        [make_status_row(5, f"2027-03-01T0{hour}:00", 8) for hour in (7, 8)],
    )
    samples_df = prediction.cases(
        status_df, make_df(spark, "weather", []), hours_ahead=1
    )
    scored_df = prediction.score(
        warehouse.store("next_hour_model").snapshot(),
        prediction.NEXT_HOUR_CHANGE,
        samples_df,
    )
    assert collect_sorted_rows(scored_df, "score") == [pytest.approx((0,), abs=0.5)]


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_weather_coefficients_match_ols_with_station_and_hour_dummies(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    first_forecast_sql = "SELECT * FROM weather QUALIFY row_number() OVER (PARTITION BY time ORDER BY ingested_at) = 1"
    forecasts = (
        connect_duckdb(source)
        .sql(first_forecast_sql)
        .to_arrow_table()
        .drop_null()
        .to_pandas()
    )
    samples = load_levels(source).merge(
        forecasts, left_on="snapshot_hour", right_on="time"
    )
    dummies = [
        pd.get_dummies(samples.station_id),
        pd.get_dummies(samples.local.dt.strftime("%a %H")),
    ]
    design_matrix = np.hstack([samples[list(WEATHER_MEASURES)], *dummies]).astype(float)
    coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, samples.level)
    is_identifiable = rank == np.linalg.matrix_rank(design_matrix[:, 3:]) + 3
    expected = {
        term: pytest.approx(coefficients[n], rel=1e-7)
        for n, term in enumerate(WEATHER_MEASURES)
    }
    result = queries.weather_effect_net_of_routine(spark, source)
    assert dict(collect_sorted_rows(result, "term", "coefficient")) == (
        expected if is_identifiable else dict.fromkeys(expected)
    )
    assert collect_sorted_rows(result, "cases") == [(len(samples),)] * 3


def test_coefficients_are_null_when_weather_is_collinear_with_hour_of_week(spark):
    hours = [utc("2026-11-02") + timedelta(hours=n) for n in range(400)]
    status_rows = [
        make_status_row(station_id, str(hour), n * station_id % 7)
        for n, hour in enumerate(hours)
        for station_id in (1, 2)
    ]
    weather_rows = [
        make_forecast_row(str(hour), "2026-11-01", hour.hour / 3)
        | {"windspeed_10m": n % 5, "precipitation": n % 11}
        for n, hour in enumerate(hours)
    ]
    result = regression.fit_fixed_effects(
        make_df(spark, "station_status", status_rows),
        make_df(spark, "weather", weather_rows),
    )
    assert collect_sorted_rows(result, "coefficient", "cases") == [(None, 800)] * 3


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_clusters_are_compact_and_stations_are_assigned_to_nearest_centroid(
    spark, request, warehouse, tables
):
    source = request.getfixturevalue(tables)
    levels = load_levels(source)
    means = (
        levels.groupby(["station_id", levels.local.dt.hour])["level"]
        .mean()
        .unstack()
        .dropna()
    )
    means = means[means.max(axis=1) > means.min(axis=1)]
    centred = means.values - means.values.mean(axis=1, keepdims=True)
    normalised = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    result = (
        queries.cluster_station_profiles(spark, source, warehouse.path)
        .orderBy("station_id")
        .toPandas()
    )
    assert result.station_id.tolist() == means.index.tolist()
    assert result.peak_hour.tolist() == means.values.argmax(axis=1).tolist()
    centroids = np.array(
        [
            normalised[result.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in range(4)
        ]
    )
    distances = np.linalg.norm(normalised[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.distance,
        distances[np.arange(len(normalised)), result.cluster_id],
        atol=1e-7,
    )
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-7)
    assert (result.distance**2).sum() <= 0.15 * (
        (normalised - normalised.mean(axis=0)) ** 2
    ).sum()
    stored_profiles = collect_sorted_rows(
        warehouse.store("station_types").read(profiles.MEAN_PROFILES)
    )
    np.testing.assert_allclose(
        [profile for _, profile in stored_profiles], centroids, atol=1e-7
    )
