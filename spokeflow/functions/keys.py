"""Deterministic surrogate keys. They depend only on the data, so they are stable across reruns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, md5

from spokeflow.functions.clock import format_utc_timestamp


def snapshot_key() -> Column:
    """Return the surrogate key for a station and ingestion run, or null if `station_id` is null."""
    return concat(
        col("station_id").cast("string"), lit("_"), format_utc_timestamp("ingested_at")
    )


def version_key() -> Column:
    """Return the surrogate key for a station version as a 32-character MD5 hex digest."""
    return md5(
        concat(
            col("station_id").cast("string"),
            lit("|"),
            format_utc_timestamp("valid_from"),
        )
    )
