"""Two cleaned views of the status history, used as inputs to the reports and fitted models.

A *reading* is a non-null bike count for one identified station in one run. A *level* is a station's mean count
over one hour, which weights stations equally regardless of how often they report.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from spokeflow.functions.clock import truncate_to_utc_hour
from spokeflow.models.forecasts import with_first_forecast
from spokeflow.models.variation import station_timeline


def counted(status: DataFrame) -> DataFrame:
    """Return the status rows with a non-null station ID and bike count."""
    return status.filter(
        col("station_id").isNotNull() & col("num_bikes_available").isNotNull()
    )


def readings(status: DataFrame) -> DataFrame:
    """Deduplicate to one row per station and run, keeping the lowest bike count."""
    min_bikes = F.min("num_bikes_available").alias("num_bikes_available")
    return counted(status).groupBy("station_id", "ingested_at").agg(min_bikes)


def with_reading_changes(status: DataFrame) -> DataFrame:
    """Return readings with `previous_at`, `previous_bikes` and `variation`, all null for a station's first reading."""
    valid = counted(status).select("station_id", "ingested_at", "num_bikes_available")
    timeline = station_timeline(status).keeping_first_by("num_bikes_available")
    lagged = timeline.with_previous(valid, ["ingested_at", "num_bikes_available"])
    previous_bikes = col("previous.num_bikes_available")
    return lagged.withColumns(
        {
            "previous_at": col("previous.ingested_at"),
            "previous_bikes": previous_bikes,
            "variation": col("num_bikes_available") - previous_bikes,
        }
    ).drop("previous")


def hourly_levels(status: DataFrame) -> DataFrame:
    """Return the mean bike count per station and hour as `level`. One row per station and hour limits skew."""
    hour = truncate_to_utc_hour("ingested_at").alias("snapshot_hour")
    return (
        counted(status)
        .groupBy("station_id", hour)
        .agg(avg("num_bikes_available").alias("level"))
    )


def levels_with_weather(
    status: DataFrame, weather: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Join hourly levels to the given measures of each hour's first forecast, dropping rows with a null measure."""
    joined = with_first_forecast(hourly_levels(status), weather, "snapshot_hour")
    return joined.dropna(subset=list(measures)).select(
        "station_id", "snapshot_hour", "level", *measures
    )
