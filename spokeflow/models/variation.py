"""Compute the change in each station's bike count between consecutive snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokeflow.functions.clock import MICROS_PER_DAY, truncate_to_utc_hour
from spokeflow.operators.timeline import Timeline

VARIATION_VIEW = "station_variation"


def station_timeline(status: DataFrame) -> Timeline:
    """Build the partitioning plan for window functions over each station's status rows."""
    return Timeline.measure(status, "station_id", "ingested_at")


def snapshot_variation(
    status: DataFrame, timeline: Timeline | None = None
) -> DataFrame:
    """Return every status row with the station's previous bike count and the difference from it.

    Ties within a station and run are broken by the bike and dock counts, so the result does not depend
    on storage order.
    """
    count_columns = ["num_bikes_available", "num_docks_available"]
    snapshots = status.select("station_id", "ingested_at", *count_columns)
    previous_bikes = col("previous.num_bikes_available")
    return (
        (timeline or station_timeline(status))
        .with_previous(snapshots, ["num_bikes_available"], ties=count_columns)
        .select(
            "station_id",
            truncate_to_utc_hour("ingested_at").alias("snapshot_hour"),
            "ingested_at",
            *count_columns,
            previous_bikes.alias("bikes_snapshot_precedent"),
            (col("num_bikes_available") - previous_bikes).alias("variation"),
        )
    )


def variation_view_sql(staging_view: str) -> str:
    """Return the SQL for a view equivalent to `snapshot_variation` over a staging view.

    A view cannot measure skew in advance, so every station's history is partitioned by day. Only each day's closing
    count enters the station-wide window. No filter depends on a window result, and the join key is never null, so
    a query that selects neither derived column is optimized to a plain scan.
    """
    columns = "station_id, snapshot_hour, ingested_at, num_bikes_available, num_docks_available"
    sort_columns = "ingested_at, num_bikes_available, num_docks_available"
    station_key = "station, is_unknown"
    status_subquery = f"""(
        SELECT {columns}, coalesce(station_id, 0) AS station, station_id IS NULL AS is_unknown,
               unix_micros(ingested_at) DIV {MICROS_PER_DAY} AS day
        FROM {staging_view}
    )"""
    return f"""
        WITH in_day AS (
            SELECT *, lag(num_bikes_available) OVER own_day AS earlier, lag(day) OVER own_day IS NULL AS is_first
            FROM {status_subquery}
            WINDOW own_day AS (PARTITION BY {station_key}, day ORDER BY {sort_columns})
        ), closings AS (
            SELECT {station_key}, day, max(struct(ingested_at, num_bikes_available)).num_bikes_available AS closing
            FROM {status_subquery}
            GROUP BY {station_key}, day
        ), openings AS (
            SELECT {station_key}, day, lag(closing) OVER (PARTITION BY {station_key} ORDER BY day) AS opening
            FROM closings
        )
        SELECT {columns}, previous AS bikes_snapshot_precedent, num_bikes_available - previous AS variation
        FROM (
            SELECT {columns}, if(is_first, opening, earlier) AS previous
            FROM in_day LEFT JOIN openings USING ({station_key}, day)
        )"""
