"""Entry points that train the models on a source's tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokeflow.functions.clock import utc
from spokeflow.learning import prediction, profiles, regression
from spokeflow.sources.catalog import Source, read_table, read_tables
from spokeflow.warehouse import Warehouse

TRAINED_UNTIL = utc("2026-12-20T00:00")


def station_weather_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a linear regression of level on temperature and precipitation for each station."""
    return regression.fit_station_regressions(
        *read_tables(spark, source, "station_status", "weather")
    )


def weather_effect_net_of_routine(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the effect of weather on levels, controlling for station and hour-of-week fixed effects."""
    return regression.fit_fixed_effects(
        *read_tables(spark, source, "station_status", "weather")
    )


def predict_next_hour_bikes(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    trained_until: datetime = TRAINED_UNTIL,
) -> DataFrame:
    """Train and store the next-hour model; return its predictions for the held-out hours."""
    store = Warehouse(spark, destination).store("next_hour_model")
    status, weather = read_tables(spark, source, "station_status", "weather")
    return prediction.backtest_next_hour(store, status, weather, trained_until)


def predict_empty_stations(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    trained_until: datetime = TRAINED_UNTIL,
) -> DataFrame:
    """Train and store the empty-station model; return its probabilities for the held-out hours."""
    store = Warehouse(spark, destination).store("empty_station_model")
    status, weather = read_tables(spark, source, "station_status", "weather")
    return prediction.backtest_empty_stations(store, status, weather, trained_until)


def cluster_station_profiles(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Group the stations into four clusters by daily profile and store each cluster's centroid."""
    store = Warehouse(spark, destination).store("station_types")
    return profiles.station_types(store, read_table(spark, source, "station_status"))
