"""Backfill weather data for mart rows that were built while the weather feed was down."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokeflow.functions.clock import is_on_days
from spokeflow.models.marts import WEATHER_USAGE_MART, weather_usage
from spokeflow.sinks.store import Store
from spokeflow.sinks.table import Table

LATEST_RETRIES = Table("latest_weather_retries")


def fill_missing_weather(store: Store, weather: DataFrame) -> DataFrame:
    """Retry the lookup for mart rows without a forecast, and rewrite the day partitions that have new matches.

    Returns all retried rows, with a `filled` flag marking those that now have a forecast.
    """
    has_forecast = col("forecast_at").isNotNull()
    with store.change() as txn:
        txn.replace(
            LATEST_RETRIES,
            weather_usage(txn.read(WEATHER_USAGE_MART).filter(~has_forecast), weather),
        )
        retried = txn.read(LATEST_RETRIES)
        if days := WEATHER_USAGE_MART.days_in(retried.filter(has_forecast)):
            already_matched = txn.read_like(WEATHER_USAGE_MART, retried, days).filter(
                has_forecast
            )
            backfilled = already_matched.unionByName(
                retried.filter(is_on_days("ingested_at", days))
            )
            txn.replace_days(WEATHER_USAGE_MART, backfilled, days)
    return retried.withColumn("filled", has_forecast)
