"""Entry points that build individual models from a source's tables. Persisted models are returned as stored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from spokeflow.models.forecasts import first_forecasts
from spokeflow.models.variation import snapshot_variation
from spokeflow.sources.catalog import Source, as_catalog, read_table, read_tables
from spokeflow.warehouse import Warehouse


def station_variation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the change in bike count between consecutive snapshots, ordered by station and time."""
    variation = snapshot_variation(read_table(spark, source, "station_status"))
    return variation.orderBy(
        "station_id", "snapshot_hour", "ingested_at", spark_partition_id()
    )


def weather_first_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest ingested forecast for each hour."""
    return first_forecasts(read_table(spark, source, "weather"))
