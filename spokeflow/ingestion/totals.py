"""Control totals that let an operator sanity-check an ingestion run."""

import json
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json

from spokeflow.operators.rows import combine_totals


def compute_station_totals(
    stations: DataFrame, status: DataFrame, recent_status: DataFrame | None = None
) -> DataFrame:
    """Return one row with the station count, the status row count and the bikes available in the latest run.

    If `recent_status` is a subset of `status` containing that run, the rest is only counted, using file footers.
    """
    recent_status = status if recent_status is None else recent_status
    latest_run = recent_status.filter(
        col("ingested_at") == recent_status.agg(F.max("ingested_at")).scalar()
    )
    return combine_totals(
        stations.agg(count("*").alias("known_stations")),
        status.agg(count("*").alias("status_rows")),
        latest_run.agg(
            F.max("ingested_at").alias("last_run"),
            F.sum("num_bikes_available").alias("bikes_last_run"),
        ),
    )


def compute_weather_totals(weather: DataFrame) -> DataFrame:
    """Return one row with the number of stored forecasts and the first and last hour they cover."""
    return weather.agg(
        count("*").alias("weather_rows"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
    )


def as_report(totals: DataFrame) -> dict[str, Any]:
    """Convert a row of totals to a dict, formatting timestamps as UTC strings."""
    options = {"timeZone": "UTC", "ignoreNullFields": "false"}
    return json.loads(totals.select(to_json(struct("*"), options)).first()[0])
