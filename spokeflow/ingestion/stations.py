"""Station ingestion.

An *attempt* is one poll of one source: its discovery document and the two feeds it lists. Attempts load
atomically, so status records are never loaded without the matching station information.
"""

import logging
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    map_from_arrays,
    nullif,
    when,
)

from spokeflow.functions.clock import timestamp_literal
from spokeflow.ingestion import ledger
from spokeflow.ingestion.records import append_records
from spokeflow.ingestion.station_list import update_stations
from spokeflow.ingestion.totals import as_report, compute_station_totals
from spokeflow.operators.rows import union_all
from spokeflow.session import run_concurrently
from spokeflow.sinks.merge import upsert
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Transaction, Snapshot, Store
from spokeflow.sinks.table import Table
from spokeflow.sources.discovery import feed_urls, inspect_discovery
from spokeflow.sources.documents import OK, filter_valid_documents
from spokeflow.sources.station_feeds import (
    INFORMATION_FEED,
    STATUS_FEED,
    inspect_stations,
    filter_by_feed,
    status_rows,
)
from spokeflow.warehouse import STATION_INFORMATION, STATION_STATUS

logger = logging.getLogger(__name__)

FAILED_ATTEMPTS = Table("failed_attempts", day_of="scheduled_at")

_FEEDS = (INFORMATION_FEED, STATUS_FEED)
_FEED_URL_KEY = ["attempt_id", "feed", "url"]


def ingest_stations(
    store: Store, discovery_docs: DataFrame, station_docs: DataFrame, run_time: datetime
) -> dict[str, Any]:
    """Load attempts with new documents in a dedicated transaction and return the control totals."""
    with store.change() as change:
        load_attempts(change, discovery_docs, station_docs, run_time)
    return report_control_totals(change)


def load_attempts(
    change: Transaction,
    discovery_docs: DataFrame,
    station_docs: DataFrame,
    run_time: datetime,
) -> None:
    """Load the attempts that have new documents.

    Appends their status records with `loaded_at` set to `run_time` and updates each source's station list.
    A failed attempt is recorded with its reason and revalidated if another of its documents arrives.
    """
    if not change.has(FAILED_ATTEMPTS):
        _validate_and_load(change, discovery_docs, station_docs, run_time)
    elif not (
        pending_attempts := _find_attempts_with_new_documents(
            change, discovery_docs, station_docs
        )
    ).isEmpty():
        pending_docs = (
            docs.join(pending_attempts, "attempt_id", "left_semi")
            for docs in (discovery_docs, station_docs)
        )
        _validate_and_load(change, *pending_docs, run_time)


def report_control_totals(snapshot: Snapshot) -> dict[str, Any]:
    """Log and return the station count, the status row count and the bikes available in the latest run."""
    latest_day = snapshot.read(STATION_STATUS, snapshot.days(STATION_STATUS)[-1:])
    report = as_report(
        compute_station_totals(
            snapshot.read(STATION_INFORMATION),
            snapshot.read(STATION_STATUS),
            latest_day,
        )
    )
    logger.info("stations ingested: %s", report)
    return report


def load_status_documents(
    change: Transaction, station_docs: DataFrame, run_time: datetime
) -> None:
    """Append new status documents, validating each one independently of its attempt."""
    ledger.load_new_documents(
        change,
        filter_by_feed(station_docs, STATUS_FEED),
        "station_docs",
        inspect_stations,
        lambda inspected_docs: append_status(change, inspected_docs, run_time),
    )


def append_status(
    change: Transaction, inspected_docs: DataFrame, run_time: datetime
) -> None:
    """Append the records of status documents to the raw history and its child tables."""
    append_records(
        change,
        STATION_STATUS,
        status_rows(inspected_docs).withColumn(
            "loaded_at", timestamp_literal(run_time)
        ),
    )


def inspect_attempts(
    discovery_docs: DataFrame, station_docs: DataFrame
) -> list[DataFrame]:
    """Inspect the discovery and station documents, and materialize the results for reuse downstream."""
    return run_concurrently(
        station_docs.sparkSession,
        lambda: materialize(inspect_discovery(discovery_docs).drop("body")),
        lambda: materialize(inspect_stations(station_docs).drop("body")),
    )


def validate_attempts(discovery: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return one row per attempt with its listed feed URLs (`addresses`) and its failure `reason`, if any."""
    listed = (
        feed_urls(discovery)
        .withColumnRenamed("feed_name", "feed")
        .filter(col("feed").isin(*_FEEDS))
    )
    fetched = listed.select(*_FEED_URL_KEY).join(
        feeds.select(*_FEED_URL_KEY, "verdict"), _FEED_URL_KEY, "left"
    )
    metadata_cols = ["attempt_id", "source_id", "scheduled_at"]
    validation_rows = union_all(
        [
            discovery.select(*metadata_cols, col("verdict").alias("discovery")),
            feeds.select(*metadata_cols),
            fetched,
        ]
    )

    def feed_error(feed: str) -> Column:
        verdict = when(col("feed") == feed, col("verdict"))
        error = when(feed_url(feed).isNull(), "not_listed").when(
            count_if(verdict == OK) == 0,
            coalesce(F.min(verdict), lit("not_fetched_from_listed_address")),
        )
        return concat(lit(f"{feed}: "), error)

    def feed_url(feed: str) -> Column:
        return F.min(when(col("feed") == feed, col("url")))

    discovery_error = nullif(coalesce(F.min("discovery"), lit("missing")), lit(OK))
    return validation_rows.groupBy("attempt_id").agg(
        F.min("source_id").alias("source_id"),
        F.min("scheduled_at").alias("scheduled_at"),
        map_from_arrays(lit(list(_FEEDS)), array(*map(feed_url, _FEEDS))).alias(
            "addresses"
        ),
        coalesce(
            concat(lit("discovery: "), discovery_error), *map(feed_error, _FEEDS)
        ).alias("reason"),
    )


def select_loadable_documents(attempts: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the valid documents that valid attempts fetched from their listed feed URLs."""
    valid_feed_urls = attempts.filter("reason is null").select(
        "attempt_id", explode("addresses").alias("feed", "url")
    )
    return filter_valid_documents(feeds).join(
        valid_feed_urls, _FEED_URL_KEY, "left_semi"
    )


def _validate_and_load(
    change: Transaction,
    discovery_docs: DataFrame,
    station_docs: DataFrame,
    run_time: datetime,
) -> None:
    discovery, feeds = inspect_attempts(discovery_docs, station_docs)
    attempts = materialize(validate_attempts(discovery, feeds))
    valid_docs = select_loadable_documents(attempts, feeds)
    docs_to_load = materialize(
        ledger.filter_not_in_ledger(change, valid_docs, "station_docs", as_loaded=True)
    )
    ledger_entries = _build_ledger_entries(change, discovery, feeds, docs_to_load)
    failed = attempts.filter("reason is not null").select(
        "attempt_id", "source_id", "scheduled_at", "reason"
    )
    run_concurrently(
        change.spark,
        lambda: append_status(change, docs_to_load, run_time),
        lambda: update_stations(change, docs_to_load),
        lambda: upsert(
            change,
            FAILED_ATTEMPTS,
            failed,
            ["attempt_id", "scheduled_at"],
            replacing=attempts,
        ),
        lambda: change.append(ledger.LEDGER, ledger_entries),
    )


def _find_attempts_with_new_documents(
    snapshot: Snapshot, discovery_docs: DataFrame, station_docs: DataFrame
) -> DataFrame:
    """Return the IDs of attempts with at least one document that is not in the ledger."""
    new_docs = [
        ledger.filter_not_in_ledger(
            snapshot, _with_doc_id(discovery_docs), "discovery_docs"
        ),
        ledger.filter_not_in_ledger(snapshot, station_docs, "station_docs"),
    ]
    return materialize(
        union_all(docs.select("attempt_id") for docs in new_docs).distinct()
    )


def _build_ledger_entries(
    snapshot: Snapshot, discovery: DataFrame, feeds: DataFrame, docs_to_load: DataFrame
) -> DataFrame:
    skipped_docs = {
        "discovery_docs": _with_doc_id(discovery),
        "station_docs": feeds.join(docs_to_load, "doc_id", "left_anti"),
    }
    skipped_entries = (
        ledger.build_ledger_entries(
            ledger.filter_not_in_ledger(snapshot, docs, origin), origin, lit(False)
        )
        for origin, docs in skipped_docs.items()
    )
    return union_all(
        [
            ledger.build_ledger_entries(docs_to_load, "station_docs", lit(True)),
            *skipped_entries,
        ]
    )


def _with_doc_id(discovery_docs: DataFrame) -> DataFrame:
    """Use `attempt_id` as `doc_id`, since each attempt has one discovery document."""
    return discovery_docs.withColumn("doc_id", col("attempt_id"))
