"""Ingestion jobs that run on a source's archived documents."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from spokeflow.functions.clock import timestamp_literal, utc
from spokeflow.ingestion import (
    audit,
    drift,
    intake,
    records,
    reliability,
    slots,
    station_list,
    totals,
)
from spokeflow.ingestion.stations import load_status_documents
from spokeflow.ingestion.weather import ingest_weather
from spokeflow.operators.rows import combine_totals, union_all
from spokeflow.session import run_concurrently
from spokeflow.sinks.scratch import temporary_scratch
from spokeflow.sinks.store import Transaction, Snapshot, Store
from spokeflow.sources.catalog import Source, as_catalog, read_table, read_tables
from spokeflow.sources.discovery import feed_urls, inspect_discovery
from spokeflow.sources.landing import LandingZone
from spokeflow.sources.schemas import (
    STATION_ATTRIBUTES,
    STATUS_VALUES,
    WEATHER_MEASURES,
)
from spokeflow.warehouse import (
    BIKE_TYPES,
    RENTAL_METHODS,
    STATION_INFORMATION,
    STATION_STATUS,
    WEATHER,
    Warehouse,
)

RUN_TIME = utc("2027-01-04T06:00")
FIRST_LOAD_UNTIL = utc("2027-01-03T12:00")


def ingest_station_feeds(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Land and ingest the station documents; return the stored status rows."""
    status = _ingest_station_documents(spark, source, destination, run_time).read(
        STATION_STATUS
    )
    return status.select(
        "source_id", "attempt_id", "station_id", *STATUS_VALUES, "ingested_at"
    )


def ingest_every_field(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Land and ingest the station documents; return the stored values of fields not declared in any schema."""
    snapshot = _ingest_station_documents(spark, source, destination, run_time)
    return union_all(
        records.read_field_values(snapshot, table)
        for table in (STATION_STATUS, STATION_INFORMATION)
    )


def unnest_every_list(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Land and ingest the station documents; return the array element values from all child tables."""
    snapshot = _ingest_station_documents(spark, source, destination, run_time)
    return union_all(
        records.read_element_values(snapshot, table)
        for table in (STATION_STATUS, STATION_INFORMATION)
    )


def ingest_weather_feed(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Land and ingest the weather documents; return the stored forecasts."""
    store = Warehouse(spark, destination).weather
    with temporary_scratch(spark):
        zone = LandingZone.from_archive(as_catalog(spark, source), "weather_docs")
        intake.ingest_weather(store, zone)
    return store.read(WEATHER).select(
        "doc_id", "hour_index", "time", *WEATHER_MEASURES, "ingested_at"
    )


def refresh_station_list(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Fully refresh the station list from each source's latest valid document."""
    store = Warehouse(spark, destination).stations
    station_list.refresh_stations(store, read_table(spark, source, "station_docs"))
    return store.read(STATION_INFORMATION).select(
        "source_id", "fetched_at", "station_id", *STATION_ATTRIBUTES
    )


def resume_interrupted_ingestion(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    stopped_at: datetime = FIRST_LOAD_UNTIL,
) -> DataFrame:
    """Load documents scheduled before `stopped_at`, rerun with all documents, and count stored documents and rows.

    The two loads share only the destination, whose ledger tells the second load which documents to skip.
    """
    path = Warehouse(spark, destination).path
    for predicate in (col("scheduled_at") < timestamp_literal(stopped_at), lit(True)):
        _load_both_feeds(Warehouse(spark, path), source, predicate)
    target_dfs = (
        Warehouse(spark, path)
        .read(name)
        .select(lit(name).alias("target"), "scheduled_at", "doc_id")
        for name in (STATION_STATUS.name, WEATHER.name)
    )
    per_hour = union_all(target_dfs).groupBy("target", "scheduled_at")
    return per_hour.agg(
        count_distinct("doc_id").alias("documents"), count("*").alias("stored_rows")
    )


def ingestion_control_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the station and weather ingestion control totals as a single row."""
    stations, status, weather = read_tables(
        spark, source, "station_information", "station_status", "weather"
    )
    return combine_totals(
        totals.compute_station_totals(stations, status),
        totals.compute_weather_totals(weather),
    )


def discover_feed_urls(spark: SparkSession, source: Source) -> DataFrame:
    """Return the feed URLs listed in each attempt's discovery document."""
    return feed_urls(inspect_discovery(read_table(spark, source, "discovery_docs")))


def audit_feed_documents(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Return the validation result for every landed document and quarantine the invalid ones."""
    documents = read_tables(
        spark, source, "discovery_docs", "station_docs", "weather_docs"
    )
    return audit.audit_documents(Warehouse(spark, destination).quality, *documents)


def source_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Count attempts, failures and scheduled hours with no successful attempt for each source."""
    return reliability.build_source_scorecard(
        *read_tables(spark, source, "discovery_docs", "station_docs")
    )


def infer_feed_schema(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fields and JSON types observed in the station feeds."""
    return drift.build_field_inventory(read_table(spark, source, "station_docs"))


def append_with_new_fields(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    second_load_from: datetime = FIRST_LOAD_UNTIL,
) -> DataFrame:
    """Append all feed records in two batches with schema evolution; return the resulting table."""
    store = Warehouse(spark, destination).store("raw_records")
    documents = read_table(spark, source, "station_docs")
    in_first_batch = col("scheduled_at") < timestamp_literal(second_load_from)
    for predicate in (in_first_batch, ~in_first_batch):
        with store.change() as change:
            drift.append_records(change, documents.filter(predicate))
    return store.read(drift.FEED_RECORDS)


def bike_type_child_rows(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Rebuild the bike types child table from the status history."""
    key = ["station_id", "ingested_at"]
    status = read_table(spark, source, "station_status").select(
        *key, "num_bikes_available_types"
    )
    with Warehouse(spark, destination).stations.change() as change:
        records.rebuild_child_tables(
            change, STATION_STATUS, status, change.days(BIKE_TYPES)
        )
    counts = (col(bike_type).cast("int") for bike_type in ("mechanical", "ebike"))
    return change.read(BIKE_TYPES).select(*key, "list_index", *counts)


def rental_method_child_rows(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Write the station list and its rental methods child table; return the child table."""
    with Warehouse(spark, destination).stations.change() as change:
        records.replace_records(
            change,
            STATION_INFORMATION,
            read_table(spark, source, "station_information"),
        )
    return change.read(RENTAL_METHODS).select(
        "station_id", "list_index", col("value").alias("rental_method")
    )


def reload_scheduled_slots(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Load first attempts, overwrite slots with their retries, and return the table."""
    store = _load_first_attempts_then_retries(
        Warehouse(spark, destination), source, slots.replace_slots
    )
    return store.read(slots.SLOT_STATUS).select(
        *slots.SLOT_KEY, "station_id", *slots.READING_COLUMNS
    )


def merge_status_by_slot(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Load first attempts, upsert retries per station, and return the table."""
    store = _load_first_attempts_then_retries(
        Warehouse(spark, destination), source, slots.merge_readings
    )
    return store.read(slots.MERGED_STATUS).select(
        "station_id", "scheduled_at", *slots.READING_COLUMNS
    )


def _ingest_station_documents(
    spark: SparkSession, source: Source, destination: str | None, run_time: datetime
) -> Snapshot:
    store = Warehouse(spark, destination).stations
    with temporary_scratch(spark):
        zone = LandingZone.from_archive(
            as_catalog(spark, source), "discovery_docs", "station_docs"
        )
        intake.ingest_stations(store, zone, run_time)
    return store.snapshot()


def _load_both_feeds(warehouse: Warehouse, source: Source, predicate: Column) -> None:
    station_docs, weather_docs = read_tables(
        warehouse.spark, source, "station_docs", "weather_docs"
    )

    def load_status() -> None:
        with warehouse.stations.change() as change:
            load_status_documents(change, station_docs.filter(predicate), RUN_TIME)

    run_concurrently(
        warehouse.spark,
        load_status,
        lambda: ingest_weather(warehouse.weather, weather_docs.filter(predicate)),
    )


def _load_first_attempts_then_retries(
    warehouse: Warehouse, source: Source, load: Callable[[Transaction, DataFrame], None]
) -> Store:
    store = warehouse.store("slots")
    for documents in slots.split_first_attempts_and_retries(
        read_table(warehouse.spark, source, "station_docs")
    ):
        with store.change() as change:
            load(change, documents)
    return store
