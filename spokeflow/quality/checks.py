"""Data quality checks that return the violating rows, for debugging data test failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    nullif,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from spokeflow.functions.clock import MICROS_PER_HOUR, micros_between
from spokeflow.models.star import (
    DEFAULT_HOURS,
    HourRange,
    join_valid_versions,
    station_dimension,
)
from spokeflow.models.variation import station_timeline
from spokeflow.operators.joins import lookup_join
from spokeflow.operators.rows import count_copies
from spokeflow.operators.tallies import Members
from spokeflow.operators.timeline import Timeline
from spokeflow.sinks.scratch import materialize
from spokeflow.sources.schemas import STATUS_VALUES

_MAX_LONG = 2**63 - 1


def outside_capacity(capacity: Column | None = None) -> Column:
    """Return whether `num_bikes_available` is negative or exceeds a non-null `capacity`."""
    bikes = col("num_bikes_available")
    return (bikes < 0) | (bikes > (col("capacity") if capacity is None else capacity))


def capacity_violations(stations: DataFrame, status: DataFrame) -> DataFrame:
    """Return each (station row, status row) pair whose bike count is negative or exceeds the current capacity.

    Status is pre-filtered against each station's minimum capacity, so duplicate station rows only cause
    join fan-out for status rows that appear in the result.
    """
    candidates = _outside_min_capacity(status, stations)
    joined = lookup_join(
        candidates,
        stations.select("station_id", "name", "capacity"),
        "station_id",
        "inner",
    )
    return joined.filter(outside_capacity()).select(
        "station_id", "name", "ingested_at", "num_bikes_available", "capacity"
    )


def capacity_violations_as_of(status: DataFrame, versions: DataFrame) -> DataFrame:
    """Return status rows whose bike count is negative or exceeds the station's capacity as of ingestion.

    Rows within the station's minimum historical capacity are filtered out before the point-in-time join.
    """
    candidates = _outside_min_capacity(status, versions)
    joined = join_valid_versions(
        candidates, station_dimension(versions), "scd_id", "capacity", how="inner"
    )
    problem = when(col("num_bikes_available") < 0, "negative").otherwise(
        "over_capacity"
    )
    return joined.filter(outside_capacity()).select(
        "station_id",
        "ingested_at",
        "scd_id",
        "num_bikes_available",
        "capacity",
        problem.alias("problem"),
    )


def multiple_open_versions(versions: DataFrame) -> DataFrame:
    """Return stations with more than one current version, which would duplicate all their new fact rows."""
    per_station = versions.filter(col("valid_to").isNull()).groupBy("station_id")
    return per_station.agg(count("*").alias("nb_lignes_courantes")).filter(
        "nb_lignes_courantes > 1"
    )


def interval_gaps_and_overlaps(versions: DataFrame) -> DataFrame:
    """Return versions whose `valid_from` differs from the latest `valid_to` of the station's earlier versions."""
    end_us = coalesce(unix_micros("valid_to"), lit(_MAX_LONG)).alias("ends")
    intervals = versions.filter(col("station_id").isNotNull()).select(
        "station_id", "scd_id", "valid_from", end_us
    )
    timeline = Timeline.measure(intervals, "station_id", "valid_from")
    covered_until_us = col("covered")
    start_us = unix_micros("valid_from")
    return (
        timeline.with_earlier_max(intervals, "ends", "covered", ties=["ends", "scd_id"])
        .filter(covered_until_us != start_us)
        .select(
            "station_id",
            "scd_id",
            "valid_from",
            timestamp_micros(nullif(covered_until_us, lit(_MAX_LONG))).alias(
                "covered_until"
            ),
            when(covered_until_us > start_us, "overlap")
            .otherwise("gap")
            .alias("issue"),
        )
    )


def duplicate_snapshots(status: DataFrame) -> DataFrame:
    """Return stations stored more than once in a run. `variants` is 1 for exact duplicates, higher for conflicts.

    Duplicate keys are found first so that only their rows are shuffled and compared.
    """
    stations = Members.of(status, "station_id")
    duplicate_keys = materialize(
        stations.repeated(status.select("station_id", "ingested_at"), ["ingested_at"])
    )
    snapshots = status.select("station_id", "ingested_at", *STATUS_VALUES, "loaded_at")
    return (
        stations.mark(snapshots, duplicate_keys, ["ingested_at"], "is_repeated")
        .filter("is_repeated")
        .groupBy("station_id", "ingested_at")
        .agg(
            count("*").alias("copies"),
            count_distinct(struct(*STATUS_VALUES)).alias("variants"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter("copies > 1")
    )


def double_loaded_runs(status: DataFrame) -> DataFrame:
    """Return runs with duplicate stations. `whole_run` suggests a repeated append rather than a faulty feed."""
    key_counts = count_copies(
        status.filter(col("station_id").isNotNull()).select("ingested_at", "station_id")
    )
    runs = key_counts.groupBy("ingested_at").agg(
        F.sum("copies").alias("stored_rows"),
        count("*").alias("stations"),
        count_if(col("copies") > 1).alias("repeated_stations"),
    )
    return runs.filter("repeated_stations > 0").withColumns(
        {
            "surplus_rows": col("stored_rows") - col("stations"),
            "whole_run": col("repeated_stations") == col("stations"),
        }
    )


def frozen_counts(status: DataFrame, hours: int = 24) -> DataFrame:
    """Return periods of at least `hours` in which a station reported identical counts, as a stuck terminal does.

    Completeness monitors cannot detect these stations. `moved_at` is null while the counts are still frozen.
    """
    count_columns = ["num_bikes_available", "num_docks_available"]
    non_null_status = status.dropna(subset=["station_id", *count_columns])
    readings = non_null_status.select(
        "station_id", "ingested_at", struct(*count_columns).alias("counts")
    )
    periods = (
        station_timeline(status).keeping_first_by("counts").spells(readings, "counts")
    )
    return periods.filter(
        micros_between("started_at", "last_at") >= hours * MICROS_PER_HOUR
    ).select(
        "station_id",
        col("started_at").alias("frozen_from"),
        col("last_at").alias("frozen_until"),
        col("ended_at").alias("moved_at"),
        "counts.*",
        col("length").alias("readings"),
    )


def orphan_stations(
    status: DataFrame, stations: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return reporting stations missing from the station list. `in_history` separates retired from unknown ones."""
    reporting = (
        status.filter(col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            count("*").alias("snapshots"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )
    orphans = reporting.join(
        stations.select("station_id").distinct(), "station_id", "left_anti"
    )
    historical_stations = versions.select(
        "station_id", lit(True).alias("in_history")
    ).distinct()
    return orphans.join(historical_stations, "station_id", "left").fillna(
        {"in_history": False}
    )


def missing_fact_keys(
    status: DataFrame, versions: DataFrame, hours: HourRange = DEFAULT_HOURS
) -> DataFrame:
    """Return status rows that would produce a fact row with a null key, flagging which keys are missing."""
    stations = station_dimension(versions)
    flagged = status.select(
        "station_id",
        "ingested_at",
        (~hours.covers(col("ingested_at"))).alias("no_hour"),
    )
    missing_version = join_valid_versions(
        flagged, stations, how="left_anti"
    ).withColumn("no_version", lit(True))
    missing_hour_only = join_valid_versions(
        flagged.filter("no_hour"), stations, how="left_semi"
    )
    return missing_version.unionByName(
        missing_hour_only.withColumn("no_version", lit(False))
    ).select(
        "station_id",
        "ingested_at",
        isnull("station_id").alias("no_station_id"),
        "no_version",
        "no_hour",
    )


def _outside_min_capacity(status: DataFrame, capacities: DataFrame) -> DataFrame:
    min_capacities = capacities.groupBy("station_id").agg(
        F.min("capacity").alias("capacity")
    )
    counts = status.select("station_id", "ingested_at", "num_bikes_available")
    return (
        lookup_join(counts, min_capacities, "station_id", "inner")
        .filter(outside_capacity())
        .drop("capacity")
    )
