"""Per-source reliability metrics, based on the same validation rules as ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from spokeflow.ingestion.stations import inspect_attempts, validate_attempts


def build_source_scorecard(
    discovery_docs: DataFrame, station_docs: DataFrame
) -> DataFrame:
    """Count attempts, failures and scheduled hours with no successful attempt for each source.

    A failure recovered by a retry loses no data, so `hours_lost` is the metric to raise with a publisher.
    """
    attempts = validate_attempts(*inspect_attempts(discovery_docs, station_docs))
    hourly_counts = attempts.groupBy("source_id", "scheduled_at").agg(
        count("*").alias("tries"), count("reason").alias("failures")
    )
    all_failed = col("failures") == col("tries")
    return hourly_counts.groupBy("source_id").agg(
        count("*").alias("hours_polled"),
        F.sum("tries").alias("attempts"),
        F.sum("failures").alias("failed_attempts"),
        count_if(all_failed).alias("hours_lost"),
        F.max(when(~all_failed, col("scheduled_at"))).alias("last_loaded_hour"),
    )
