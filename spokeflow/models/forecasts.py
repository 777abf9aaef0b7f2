"""Select and join the forecast that represents each hour's weather."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from spokeflow.functions.clock import truncate_to_utc_hour
from spokeflow.operators.joins import lookup_join
from spokeflow.operators.rows import collect_distinct_days, keep_first
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Transaction
from spokeflow.sinks.table import Table
from spokeflow.sources.schemas import WEATHER_MEASURES

FIRST_FORECASTS = Table("first_forecasts")

_COLUMNS = ("time", *WEATHER_MEASURES, "ingested_at")


def first_forecasts(weather: DataFrame) -> DataFrame:
    """Return the earliest ingested forecast row for each hour, preserving any null measures.

    The first forecast is the closest to what riders saw when they made their plans, and later fetches
    never change it, so marts built on it are stable.
    """
    valid = weather.filter(col("time").isNotNull()).select(*_COLUMNS)
    tiebreakers = map(
        asc_nulls_last, ("temperature_2m", "precipitation", "windspeed_10m")
    )
    return keep_first(valid, ["time"], ["ingested_at", *tiebreakers])


def merge_first_forecasts(txn: Transaction, weather: DataFrame) -> list[date]:
    """Merge newly fetched weather into the first forecasts table, and return the days that changed."""
    incoming = weather.select(*_COLUMNS)
    existing = txn.read_like(FIRST_FORECASTS, incoming)
    txn.replace(FIRST_FORECASTS, first_forecasts(existing.unionByName(incoming)))
    return collect_distinct_days(txn.read(FIRST_FORECASTS).subtract(existing), "time")


def with_forecast(
    df: DataFrame, forecasts: DataFrame, timestamp_column: str = "ingested_at"
) -> DataFrame:
    """Left join the measures and `forecast_at` on the hour of `timestamp_column`. Expects one forecast per hour."""
    hourly = forecasts.select(
        col("time").alias("_hour"),
        col("ingested_at").alias("forecast_at"),
        *WEATHER_MEASURES
    )
    return lookup_join(
        df.withColumn("_hour", truncate_to_utc_hour(timestamp_column)), hourly, "_hour"
    ).drop("_hour")


def with_first_forecast(
    df: DataFrame, weather: DataFrame, timestamp_column: str = "ingested_at"
) -> DataFrame:
    """Join each hour's first forecast, materialized so size estimation and the join share one scan of `weather`."""
    return with_forecast(df, materialize(first_forecasts(weather)), timestamp_column)
