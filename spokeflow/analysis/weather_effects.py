"""Effects of weather on bike availability and turnover."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    lag,
    lit,
    regr_count,
    struct,
    when,
)

from spokeflow.functions import clock
from spokeflow.functions.aggregates import pearson
from spokeflow.models.forecasts import with_first_forecast
from spokeflow.models.readings import hourly_levels, levels_with_weather

_MEASURES = ("temperature_2m", "precipitation")


def compute_network_correlation(mart: DataFrame) -> DataFrame:
    """Correlate available bikes with temperature and precipitation over all snapshots in a single pass."""
    bikes = col("num_bikes_available")
    correlation_structs = (
        struct(
            lit(name).alias("variable"),
            regr_count(bikes, name).alias("pairs"),
            pearson(col(name), bikes).alias("correlation"),
        )
        for name in _MEASURES
    )
    return mart.agg(array(*correlation_structs).alias("figures")).select(
        inline("figures")
    )


def compute_station_correlations(status: DataFrame, weather: DataFrame) -> DataFrame:
    """Correlate each station's hourly availability with temperature and precipitation.

    Rain raises availability at some stations and lowers it at others, so the effect cancels out network-wide.
    """
    return (
        levels_with_weather(status, weather, _MEASURES)
        .groupBy("station_id")
        .agg(
            count("*").alias("n_hours"),
            pearson(col("temperature_2m"), col("level")).alias("temperature_corr"),
            pearson(col("precipitation"), col("level")).alias("precipitation_corr"),
        )
    )


def compute_turnover_by_weather(status: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the mean absolute hourly change in availability by weekend flag, local hour and weather condition."""
    station_window = Window.partitionBy("station_id").orderBy("snapshot_hour")
    is_consecutive_hour = (
        clock.micros_between(lag("snapshot_hour").over(station_window), "snapshot_hour")
        == clock.MICROS_PER_HOUR
    )
    abs_change = when(
        is_consecutive_hour, F.abs(col("level") - lag("level").over(station_window))
    )
    changes = (
        hourly_levels(status).withColumn("move", abs_change).filter("move is not null")
    )
    hourly = changes.groupBy("snapshot_hour").agg(
        count("*").alias("n"), F.sum("move").alias("moved")
    )
    local_time = clock.to_local_time("snapshot_hour")
    weather_condition = (
        when(isnull("precipitation"), "unknown")
        .when(col("precipitation") > 0, "wet")
        .otherwise("dry")
    )
    return (
        with_first_forecast(hourly, weather, "snapshot_hour")
        .groupBy(
            clock.is_weekend(local_time).alias("est_weekend"),
            clock.hour_of_day(local_time).alias("heure"),
            weather_condition.alias("sky"),
        )
        .agg(
            F.sum("n").alias("moves"), (F.sum("moved") / F.sum("n")).alias("mean_move")
        )
    )
