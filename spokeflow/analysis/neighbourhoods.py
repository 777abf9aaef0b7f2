"""Nearest-neighbour search and spatial clustering of stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from spokeflow.functions.clock import local_date
from spokeflow.functions.geo import is_valid_position
from spokeflow.models.readings import hourly_levels, readings
from spokeflow.operators.joins import lookup_join
from spokeflow.operators.proximity import cluster_by_distance, find_nearest_within
from spokeflow.operators.rows import keep_first
from spokeflow.sinks.scratch import materialize


def get_station_positions(stations: DataFrame) -> DataFrame:
    """Return one valid position per station, omitting stations that have none."""
    valid_stations = stations.filter(
        col("station_id").isNotNull() & is_valid_position(col("lat"), col("lon"))
    )
    return keep_first(
        valid_stations.select("station_id", "lat", "lon"),
        ["station_id"],
        ["lat", "lon"],
    )


def find_nearest_stocked_stations(
    status: DataFrame, stations: DataFrame, radius_m: float = 1_000
) -> DataFrame:
    """For each empty-station reading, find the nearest station within `radius_m` with bikes in the same run, if any."""
    positions = get_station_positions(stations)
    located_readings = lookup_join(
        materialize(readings(status)), positions, "station_id", "inner"
    )
    empty_readings = located_readings.filter("num_bikes_available = 0").drop(
        "num_bikes_available"
    )
    candidates = located_readings.filter("num_bikes_available > 0").withColumnRenamed(
        "station_id", "target_id"
    )
    nearest = find_nearest_within(
        empty_readings,
        candidates,
        radius_m=radius_m,
        same=["ingested_at"],
        sites=positions,
    )
    return empty_readings.join(
        nearest.drop("lat", "lon"), ["station_id", "ingested_at"], "left"
    ).select(
        "station_id",
        "ingested_at",
        col("target_id").alias("nearest_id"),
        "distance_m",
        col("num_bikes_available").alias("nearest_bikes"),
    )


def find_walkable_groups(stations: DataFrame, max_walk_m: float = 400) -> DataFrame:
    """Assign each station to a walkable group: a connected component linking stations within `max_walk_m`."""
    members = cluster_by_distance(
        get_station_positions(stations), "station_id", max_walk_m
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(members, group_sizes, "group_id", "inner").select(
        "station_id", "group_id", "group_size"
    )


def compute_availability_by_group(
    status: DataFrame, stations: DataFrame, max_walk_m: float = 400
) -> DataFrame:
    """Compute mean bikes and count hours with any or all stations empty, per walkable group and local day.

    Riders can walk to a nearby station, so a group is only unavailable when all its reporting stations are empty.
    """
    members = cluster_by_distance(
        get_station_positions(stations), "station_id", max_walk_m
    ).select("station_id", "group_id")
    levels = lookup_join(hourly_levels(status), members, "station_id", "inner")
    hourly = levels.groupBy("group_id", "snapshot_hour").agg(
        F.sum("level").alias("bikes"),
        F.min("level").alias("lowest"),
        F.max("level").alias("highest"),
    )
    return hourly.groupBy(
        "group_id", local_date("snapshot_hour").alias("local_date")
    ).agg(
        count("*").alias("hours_reported"),
        avg("bikes").alias("mean_bikes"),
        count_if(col("lowest") < 1).alias("hours_any_empty"),
        count_if(col("highest") < 1).alias("hours_all_empty"),
    )
