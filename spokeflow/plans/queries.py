"""Multi-step jobs run against a source's tables."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokeflow import settings
from spokeflow.functions.clock import timestamp_literal, utc
from spokeflow.ingestion.queries import RUN_TIME
from spokeflow.ingestion.records import append_records
from spokeflow.operators.rows import union_all
from spokeflow.plans.hourly import RunPolicy, run_hourly
from spokeflow.plans.mending import repair_version_history, rebuild_star
from spokeflow.plans.refresh import DAILY_MODELS, refresh_models
from spokeflow.quality.data_tests import run_tests
from spokeflow.session import run_concurrently
from spokeflow.sinks.scratch import materialize, temporary_scratch
from spokeflow.sinks.store import Store
from spokeflow.sinks.table import Table
from spokeflow.sources.catalog import Catalog, Source, as_catalog
from spokeflow.sources.landing import LandingZone
from spokeflow.warehouse import STATION_STATUS, WEATHER, Warehouse

MODELS_BUILT_AT = utc("2026-12-27T00:00")


def _appended_tables(warehouse: Warehouse) -> list[tuple[Store, Table, str]]:
    """Return each append-only raw table with its store and load timestamp column."""
    return [
        (warehouse.stations, STATION_STATUS, "loaded_at"),
        (warehouse.weather, WEATHER, "ingested_at"),
    ]


def _initialize_as_of(warehouse: Warehouse, archive: Catalog, cutoff: datetime) -> None:
    for store, table, load_time_column in _appended_tables(warehouse):
        with store.change() as txn:
            initial_df = archive.read(table.name).filter(
                col(load_time_column) < timestamp_literal(cutoff)
            )
            append_records(txn, table, table.in_spans(initial_df))
    warehouse.adopt(archive, "station_information", "station_versions")
