"""Entry points that run the history jobs and reports against source tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokeflow.functions.clock import MICROS_PER_HOUR, micros_between, utc
from spokeflow.history import jobs, reports, versions
from spokeflow.sources.catalog import Source, as_catalog, read_table, read_tables
from spokeflow.warehouse import STATION_VERSIONS, Warehouse

SNAPSHOT_TIME = utc("2027-01-03T00:00")


def snapshot_station_history(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Merge the current station list into the history at `run_time` and return the full history."""
    warehouse = Warehouse(spark, destination)
    warehouse.adopt(as_catalog(spark, source), "station_versions")
    jobs.take_snapshot(
        warehouse.history, read_table(spark, source, "station_information"), run_time
    )
    return warehouse.history.read(STATION_VERSIONS).drop(*versions.MERGE_FLAG_COLUMNS)


def catch_up_station_history(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Apply the backlog of archived loads and return the history with inserted versions flagged as `is_new`."""
    warehouse = Warehouse(spark, destination)
    warehouse.adopt(as_catalog(spark, source), "station_versions")
    jobs.apply_pending_loads(
        warehouse.history, read_table(spark, source, "station_loads")
    )
    is_new = col("merged_here").isNotNull().alias("is_new")
    history_df = warehouse.history.read(STATION_VERSIONS)
    return history_df.select(
        "station_id", *versions.TRACKED_COLUMNS, "valid_from", "valid_to", is_new
    )


def replay_station_history(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Rebuild the history using only the archived loads."""
    store = Warehouse(spark, destination).history
    jobs.rebuild_history(store, read_table(spark, source, "station_loads"))
    return store.read(STATION_VERSIONS).drop(
        "rental_methods", *versions.MERGE_FLAG_COLUMNS
    )


def repair_history_late_loads(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    late_after_hours: int = 24,
) -> DataFrame:
    """Apply late-arriving loads to a history built from on-time loads and return the corrections."""
    store = Warehouse(spark, destination).history
    loads_df = read_table(spark, source, "station_loads")
    is_late = (
        micros_between("captured_at", "loaded_at") > late_after_hours * MICROS_PER_HOUR
    )
    if not store.snapshot().has(STATION_VERSIONS):
        store.replace(
            STATION_VERSIONS,
            versions.build_versions(
                loads_df.filter(~is_late), versions.TRACKED_COLUMNS
            ),
        )
    return jobs.repair(store, loads_df, loads_df.filter(is_late))


def station_list_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each station in the current list with its open version."""
    return reports.find_pending_changes(
        *read_tables(spark, source, "station_information", "station_versions")
    )


def station_change_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return every name and capacity change in the history."""
    return reports.build_change_log(read_table(spark, source, "station_versions"))


def network_capacity_by_day(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2026, 10, 19),
    last_day: date = date(2027, 1, 2),
) -> DataFrame:
    """Return the station count and total capacity at the start of each day."""
    return reports.compute_capacity_by_day(
        read_table(spark, source, "station_versions"), first_day, last_day
    )
