"""Operator commands that run jobs against a warehouse. Function parameters become command-line options."""

import json
from datetime import UTC, date, datetime, timedelta

from spokeflow import settings
from spokeflow.history.jobs import take_snapshot
from spokeflow.ingestion import intake
from spokeflow.ingestion.records import read_original_records
from spokeflow.maintenance import compaction, replication, retention
from spokeflow.maintenance.duplicates import deduplicate_history
from spokeflow.maintenance.retention import RETENTION_DAYS
from spokeflow.models.star import DEFAULT_HOURS
from spokeflow.plans.build import build_all, model_graph, published_models
from spokeflow.plans.hourly import RunPolicy, run_hourly
from spokeflow.plans.publish import publish_models
from spokeflow.quality.data_tests import SuiteResult, run_tests
from spokeflow.sources.catalog import Catalog, DatabaseCatalog, FolderCatalog
from spokeflow.sources.landing import LandingZone
from spokeflow.streaming import live_tables
from spokeflow.warehouse import SOURCE_TABLES, Warehouse


class UsageError(ValueError):
    """Raised when a command's arguments are missing or invalid."""


class DataTestsFailed(RuntimeError):
    """Raised when error-severity data tests fail. The tables are still written."""


def run(
    warehouse: Warehouse,
    landing: str | None = None,
    run_time: datetime | None = None,
    retries: int = 2,
    retry_delay_seconds: int = 300,
    incremental: bool = False,
) -> None:
    """Run the hourly pipeline: ingest both feeds, snapshot the stations, rebuild the models, and test them.

    An incremental run only rebuilds the days affected by new data. Its test results still cover all days.
    """
    run_time = run_time or datetime.now(UTC)
    zone = _resolve_landing_zone(warehouse, landing)
    policy = RunPolicy(retries, timedelta(seconds=retry_delay_seconds))
    # Extend the hour dimension a year at a time, because every change to it triggers a retest of existing facts.
    hours = DEFAULT_HOURS.including(
        run_time, datetime(run_time.year, 12, 31, 23, tzinfo=UTC)
    )
    _raise_on_test_failure(
        run_hourly(warehouse, zone, run_time, policy, hours, incremental)
    )


def ingest_stations(
    warehouse: Warehouse, landing: str | None = None, run_time: datetime | None = None
) -> None:
    """Load new station documents into the raw tables, and print the control totals."""
    zone = _resolve_landing_zone(warehouse, landing)
    print(
        json.dumps(
            intake.ingest_stations(
                warehouse.stations, zone, run_time or datetime.now(UTC)
            )
        )
    )


def ingest_weather(warehouse: Warehouse, landing: str | None = None) -> None:
    """Load new weather documents into the raw table, and print the control totals."""
    print(
        json.dumps(
            intake.ingest_weather(
                warehouse.weather, _resolve_landing_zone(warehouse, landing)
            )
        )
    )


def snapshot(
    warehouse: Warehouse, landing: str | None = None, run_time: datetime | None = None
) -> None:
    """Merge the current station list into the history, and forward it to the streams if a landing zone is set."""
    landing_path = landing or warehouse.spark.conf.get(settings.LANDING, None)
    zone = LandingZone(warehouse.spark, landing_path) if landing_path else None
    take_snapshot(
        warehouse.history,
        warehouse.read("station_information"),
        run_time or datetime.now(UTC),
        zone,
    )


def build(
    warehouse: Warehouse, source: str | None = None, database: str | None = None
) -> None:
    """Rebuild all models, with an hour dimension that covers every reading."""
    catalog = resolve_source_catalog(warehouse, source, database)
    hours = DEFAULT_HOURS.widened_for(catalog.read("station_status"))
    build_all(warehouse.models, model_graph(catalog, hours)).sizes(
        warehouse.spark
    ).show(truncate=False)


def test(
    warehouse: Warehouse, source: str | None = None, database: str | None = None
) -> None:
    """Run the data tests against the latest build of the models."""
    models = published_models(
        resolve_source_catalog(warehouse, source, database), warehouse.models
    )
    _raise_on_test_failure(run_tests(warehouse.quality, models))


def publish(warehouse: Warehouse, database: str | None = None) -> None:
    """Register the latest build of the models in a database. The registered names track subsequent builds."""
    publish_models(warehouse, database or settings.database(warehouse.spark))


def stream(
    warehouse: Warehouse,
    table: str,
    landing: str | None = None,
    every: str | None = None,
) -> None:
    """Update a live table once, or continuously if given a trigger interval such as '1 minute'."""
    if table not in live_tables.LIVE_TABLES_BY_NAME:
        raise UsageError(
            f"there is no live table {table}; choose from {', '.join(live_tables.LIVE_TABLES_BY_NAME)}"
        )
    live_table = live_tables.LIVE_TABLES_BY_NAME[table]
    job = live_table.job(_resolve_landing_zone(warehouse, landing), warehouse)
    store = live_table.store_in(warehouse)
    if every:
        job.start(store, processingTime=every).awaitTermination()
    else:
        job.drain(store)


def adopt(warehouse: Warehouse, source: str) -> None:
    """Bootstrap the warehouse from a directory of existing raw tables."""
    warehouse.adopt(FolderCatalog(warehouse.spark, source), *SOURCE_TABLES)


def backfill(warehouse: Warehouse, origin: str) -> None:
    """Backfill missing status and weather history from another warehouse, and reconcile the two."""
    source_warehouse = Warehouse(warehouse.spark, origin)
    for name in ("station_status", "weather"):
        (target_store, table), (source_store, _) = warehouse.home_of(
            name
        ), source_warehouse.home_of(name)
        added_by_day = replication.backfill(
            target_store, table, read_original_records(source_store.snapshot(), table)
        )
        print(
            f"{table.name}: {sum(added_by_day.values())} rows added on {len(added_by_day)} days"
        )


def repair(warehouse: Warehouse) -> None:
    """Deduplicate raw status rows by station and run, and quarantine the duplicates."""
    print(f"{len(deduplicate_history(warehouse.stations))} days repaired")


def compact(warehouse: Warehouse) -> None:
    """Compact and cluster the completed daily partitions of the raw tables, their ledgers and the live tables."""
    for store in (
        store for store in warehouse.stores() if store is not warehouse.models
    ):
        for name, days in compaction.compact_store(store).items():
            print(
                f"{store.path.removeprefix(f'{warehouse.path}/')}/{name}: {len(days)} days compacted"
            )


def expire(
    warehouse: Warehouse,
    run_day: date | None = None,
    retention_days: int = RETENTION_DAYS,
) -> None:
    """Expire raw status partitions older than the retention period, as of today by default."""
    expired_days = retention.expire_status(
        warehouse.stations, run_day or datetime.now(UTC).date(), retention_days
    )
    print(f"{len(expired_days)} days expired")
    for orphan_dir in warehouse.stations.leftovers():
        print(f"still on disk: {orphan_dir.path}")


def reclaim(
    warehouse: Warehouse,
    run_day: date | None = None,
    retention_days: int = RETENTION_DAYS,
    remove: bool = False,
) -> None:
    """List expired or replaced directories with their size in bytes. With --remove, expire and delete eligible ones.

    A process only deletes directories that it wrote itself. Those listed as kept are left for storage-level cleanup.
    """
    results = retention.reclaim(
        warehouse, run_day or datetime.now(UTC).date(), retention_days, remove
    )
    for orphan_dir, is_removed in results.items():
        print(
            f"{'removed' if is_removed else 'kept':7} {orphan_dir.bytes:>14} {orphan_dir.path}"
        )


def unused(warehouse: Warehouse) -> None:
    """List directories that are no longer referenced by any table, for storage-level cleanup."""
    for store in warehouse.stores():
        for orphan_dir in store.leftovers():
            print(orphan_dir.path)


def resolve_source_catalog(
    warehouse: Warehouse, source: str | None, database: str | None
) -> Catalog:
    """Return the catalog for a Parquet directory or session database, defaulting to the warehouse's raw tables."""
    if source and database:
        raise UsageError("give either --source or --database")
    if database:
        return DatabaseCatalog(warehouse.spark, database)
    return FolderCatalog(warehouse.spark, source) if source else warehouse


def _resolve_landing_zone(warehouse: Warehouse, landing: str | None) -> LandingZone:
    landing_path = landing or warehouse.spark.conf.get(settings.LANDING, None)
    if not landing_path:
        raise UsageError(f"give --landing or set {settings.LANDING}")
    return LandingZone(warehouse.spark, landing_path)


def _raise_on_test_failure(result: SuiteResult) -> None:
    for outcome in result.outcomes:
        print(f"{outcome.status:5} {outcome.failures:>12} {outcome.name}")
    if not result.passed:
        raise DataTestsFailed(
            f"{sum(outcome.fails_run for outcome in result.outcomes)} data tests failed"
        )


COMMANDS = (
    run,
    ingest_stations,
    ingest_weather,
    snapshot,
    build,
    test,
    publish,
    stream,
    adopt,
    backfill,
    repair,
    compact,
    expire,
    reclaim,
    unused,
)
