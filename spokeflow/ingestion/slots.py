"""Idempotent status loads, keyed on the scheduled hour rather than wall-clock time.

A plain append would record every retry as an extra run. Here a retry supersedes the previous attempt,
either for its whole *slot* (a source and a scheduled hour) or per station. In both modes the result
depends only on the set of documents, not on how often or in what order they were loaded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from spokeflow.functions.aggregates import sum_or_zero
from spokeflow.operators.joins import anti_join
from spokeflow.operators.rows import keep_first, union_all
from spokeflow.session import run_concurrently
from spokeflow.sinks.merge import read_overlapping_days, find_superseding_rows, upsert
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Transaction, Snapshot
from spokeflow.sinks.table import Table
from spokeflow.sources.documents import filter_valid_documents
from spokeflow.sources.station_feeds import (
    STATUS_FEED,
    inspect_stations,
    filter_by_feed,
    status_rows,
)

SLOT_STATUS = Table("slot_status", day_of="scheduled_at", arrives_in_order=True)
SLOT_DOCUMENTS = Table("slot_documents", day_of="scheduled_at")
MERGED_STATUS = Table("merged_status", day_of="scheduled_at")
UNIDENTIFIED_RECORDS = Table("unidentified_records", day_of="scheduled_at")

SLOT_KEY = ["source_id", "scheduled_at"]
READING_COLUMNS = ["ingested_at", "num_bikes_available", "num_docks_available"]


def replace_slots(change: Transaction, station_docs: DataFrame) -> None:
    """Overwrite each slot with the rows from its latest valid status document."""
    valid_docs = materialize(
        filter_valid_documents(
            inspect_stations(filter_by_feed(station_docs, STATUS_FEED))
        ).drop("body")
    )
    candidates = valid_docs.select(*SLOT_KEY, "fetched_at", "doc_id")
    superseding_docs = materialize(
        find_superseding_rows(
            change,
            SLOT_DOCUMENTS,
            candidates,
            SLOT_KEY,
            _descending_order("fetched_at", "doc_id"),
        )
    )
    rows = status_rows(valid_docs.join(superseding_docs, "doc_id", "left_semi")).select(
        *SLOT_KEY, "station_id", *READING_COLUMNS
    )
    run_concurrently(
        change.spark,
        lambda: upsert(change, SLOT_STATUS, rows, SLOT_KEY, replacing=superseding_docs),
        lambda: upsert(change, SLOT_DOCUMENTS, superseding_docs, SLOT_KEY),
    )


def merge_readings(change: Transaction, station_docs: DataFrame) -> None:
    """Upsert records by station and scheduled hour, so a station missing from a retry keeps its existing row."""
    merge_key = ["station_id", "scheduled_at"]
    lineage_columns = ["doc_id", "record_index"]
    parsed = status_rows(
        materialize(
            inspect_stations(filter_by_feed(station_docs, STATUS_FEED)).drop("body")
        )
    )
    records = materialize(parsed.select(*merge_key, *READING_COLUMNS, *lineage_columns))
    identified = records.filter("station_id is not null")
    unidentified = records.filter("station_id is null")

    def upsert_identified() -> None:
        updates = find_superseding_rows(
            change,
            MERGED_STATUS,
            identified,
            merge_key,
            _descending_order("ingested_at", *lineage_columns),
        )
        upsert(change, MERGED_STATUS, materialize(updates), merge_key)

    def quarantine_unidentified() -> None:
        existing = read_overlapping_days(change, UNIDENTIFIED_RECORDS, unidentified)
        change.append(
            UNIDENTIFIED_RECORDS, anti_join(unidentified, existing, lineage_columns)
        )

    run_concurrently(change.spark, upsert_identified, quarantine_unidentified)


def summarize_slots(snapshot: Snapshot) -> DataFrame:
    """Return the current document ID, row count and total available bikes for each loaded slot."""
    rows = snapshot.read(SLOT_STATUS).select(
        *SLOT_KEY, "num_bikes_available", lit(1).alias("row")
    )
    documents = snapshot.read(SLOT_DOCUMENTS).select(*SLOT_KEY, "doc_id")
    return (
        union_all([documents, rows])
        .groupBy(*SLOT_KEY)
        .agg(
            F.max("doc_id").alias("doc_id"),
            sum_or_zero("row").alias("stored_rows"),
            F.sum("num_bikes_available").alias("bikes"),
        )
    )


def split_first_attempts_and_retries(station_docs: DataFrame) -> list[DataFrame]:
    """Split the status documents into the earliest fetched for each slot and all the rest."""
    documents = filter_by_feed(station_docs, STATUS_FEED)
    first_attempts = keep_first(
        documents.select(*SLOT_KEY, "fetched_at", "doc_id"),
        SLOT_KEY,
        ["fetched_at", "doc_id"],
    )
    return [
        documents.join(first_attempts, "doc_id", how)
        for how in ("left_semi", "left_anti")
    ]


def _descending_order(*columns: str) -> list[Column]:
    return [desc(name) for name in columns]
