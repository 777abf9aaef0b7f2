"""Common queries on the stored weather and usage mart, written to scan as few files as possible."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, desc

from spokeflow.models.marts import WEATHER_USAGE_MART
from spokeflow.sinks.store import Snapshot


def read_daily_usage(models: Snapshot, first_day: date, last_day: date) -> DataFrame:
    """Aggregate usage per day and station over an inclusive UTC date range."""
    days = [
        day for day in models.days(WEATHER_USAGE_MART) if first_day <= day <= last_day
    ]
    valid_rows = models.read(WEATHER_USAGE_MART, days).filter(
        col("station_id").isNotNull()
    )
    return valid_rows.groupBy("ingested_day", "station_id").agg(
        count("*").alias("snapshots"),
        avg("num_bikes_available").alias("mean_bikes"),
        count_if(col("precipitation") > 0).alias("wet_snapshots"),
    )


def read_station_day(models: Snapshot, station_id: int, day: date) -> DataFrame:
    """Read a station's snapshots for one UTC day. Clustering lets the scan skip other stations' row groups."""
    station_rows = models.read(WEATHER_USAGE_MART, [day]).filter(
        col("station_id") == station_id
    )
    return station_rows.select(
        "station_id",
        "ingested_at",
        "num_bikes_available",
        "temperature_2m",
        "precipitation",
    )


def get_most_reported_station(status: DataFrame) -> int | None:
    """Return the ID of the station with the most status rows, breaking ties by lowest ID."""
    row_counts = (
        status.filter(col("station_id").isNotNull()).groupBy("station_id").count()
    )
    top_station = row_counts.orderBy(desc("count"), "station_id").first()
    return top_station.station_id if top_station else None
