"""Entry points that run the maintenance jobs on a source's tables.

Maintenance operates on persisted tables. If a table does not exist in the destination yet, it is first
initialized from the source as of the given timestamp.
"""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, lit

from spokeflow.functions.clock import hour_of_day, timestamp_literal, utc
from spokeflow.ingestion.records import (
    append_records,
    replace_records,
    list_table_and_children,
)
from spokeflow.maintenance import duplicates
from spokeflow.maintenance.compaction import compact
from spokeflow.maintenance.retention import RETENTION_DAYS, expire_status, reclaim
from spokeflow.maintenance.variation_table import (
    LATEST_CHANGES,
    VARIATION,
    refresh_variation,
)
from spokeflow.maintenance.weather_backfill import fill_missing_weather
from spokeflow.operators.rows import create_report_dataframe
from spokeflow.session import run_concurrently
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Store
from spokeflow.sinks.table import Table
from spokeflow.sources.catalog import Source, as_catalog, read_table, read_tables
from spokeflow.sources.schemas import STATUS_VALUES
from spokeflow.warehouse import (
    SOURCE_TABLES,
    STATION_INFORMATION,
    STATION_STATUS,
    Warehouse,
)

TARGET_COPIED_AT = utc("2026-12-01T00:00")
VARIATION_BUILT_AT = utc("2026-12-27T00:00")
MART_BUILT_AT = utc("2026-10-31T00:00")


def repair_double_loads(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Write the status history deduplicated by station and run; return it with each key's original row count."""
    store = Warehouse(spark, destination).stations
    if store.snapshot().has(STATION_STATUS):
        duplicates.deduplicate_history(store)
    else:
        with store.change() as txn:
            duplicates.write_deduplicated(
                txn, read_table(spark, source, "station_status")
            )
    status = store.read(STATION_STATUS).select(
        *duplicates.KEY, *STATUS_VALUES, "loaded_at"
    )
    template = status.select(*duplicates.KEY, lit(0).alias("copies"))
    return duplicates.with_original_copy_counts(
        status, store.snapshot().read_like(duplicates.REMOVED_ROWS, template)
    )


def expire_raw_status(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    run_day: date | None = None,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Apply the retention period to the raw status table; return daily row counts before and after."""
    warehouse = Warehouse(spark, destination)
    warehouse.adopt(as_catalog(spark, source), "station_status")

    def count_daily_rows(alias: str) -> DataFrame:
        return (
            warehouse.read("station_status")
            .groupBy("ingested_day")
            .agg(count("*").alias(alias))
        )

    counts_before = materialize(count_daily_rows("rows_before"))
    expired_days = expire_status(warehouse.stations, run_day, retention_days)
    counts = counts_before.join(
        count_daily_rows("rows_after"), "ingested_day", "left"
    ).fillna({"rows_after": 0})
    return counts.withColumn("expired", col("ingested_day").isin(expired_days))


def reclaim_warehouse_storage(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    run_day: date | None = None,
    retention_days: int = RETENTION_DAYS,
    remove: bool = True,
) -> DataFrame:
    """Delete expired or replaced data; return each raw table's row counts (before, after, on disk) and bytes freed.

    A new destination is first loaded from the source, and its station list is refreshed once.
    """
    catalog = as_catalog(spark, source)
    initial_warehouse = Warehouse(spark, destination)
    is_new = not initial_warehouse.stations.snapshot().has(STATION_INFORMATION)
    initial_warehouse.adopt(catalog, *SOURCE_TABLES)
    if is_new:
        with initial_warehouse.stations.change() as txn:
            replace_records(
                txn, STATION_INFORMATION, catalog.read("station_information")
            )

    warehouse = Warehouse(spark, initial_warehouse.path)
    locations = map(warehouse.home_of, SOURCE_TABLES)
    tables = [
        (store, table)
        for store, parent in locations
        for table in list_table_and_children(store.snapshot(), parent)
    ]

    def count_rows(read: Callable[[Store, Table], DataFrame]) -> list[int]:
        return run_concurrently(
            spark, *(read(store, table).count for store, table in tables)
        )

    counts_before = count_rows(Store.read)
    removed = [
        folder
        for folder, deleted in reclaim(
            warehouse, run_day, retention_days, remove
        ).items()
        if deleted
    ]
    names = [table.name for _, table in tables]
    bytes_freed = [
        sum(folder.bytes for folder in removed if folder.table == name)
        for name in names
    ]
    return create_report_dataframe(
        spark,
        list(
            zip(
                names,
                counts_before,
                count_rows(Store.read),
                count_rows(Store.read_all_files),
                bytes_freed,
                strict=True,
            )
        ),
        "table_name string, rows_before bigint, rows_after bigint, rows_on_disk bigint, bytes_freed bigint",
    )


def compact_status_days(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    appends_per_day: int = 4,
) -> DataFrame:
    """Compact the completed day partitions of the raw status table; return daily statistics after compaction."""
    store = Warehouse(spark, destination).stations
    status = read_table(spark, source, "station_status")
    with store.change() as txn:
        if not txn.has(STATION_STATUS):
            batch_index = floor(hour_of_day("loaded_at") * appends_per_day / 24)
            batches = (
                status.filter(batch_index == index) for index in range(appends_per_day)
            )
            run_concurrently(
                spark,
                *(partial(txn.append, STATION_STATUS, batch) for batch in batches)
            )
    compact(store, STATION_STATUS)
    snapshot = store.snapshot()
    latest_day = max(snapshot.days(STATION_STATUS), default=None)
    return (
        snapshot.read(STATION_STATUS)
        .groupBy("ingested_day", (col("ingested_day") < latest_day).alias("compacted"))
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("station_id").alias("stations"),
            F.sum("num_bikes_available").alias("bikes"),
        )
    )


def incremental_variation_refresh(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    built_at: datetime = VARIATION_BUILT_AT,
) -> DataFrame:
    """Update the variation table with the status rows loaded since `built_at`; return the change log."""
    store = Warehouse(spark, destination).store("variation")
    status = read_table(spark, source, "station_status")
    is_new = col("loaded_at") >= timestamp_literal(built_at)
    with store.change() as txn:
        if not txn.has(VARIATION):
            refresh_variation(txn, status.filter(~is_new))
    with store.change() as txn:
        txn.replace(LATEST_CHANGES, refresh_variation(txn, status.filter(is_new)))
    return txn.read(LATEST_CHANGES)
