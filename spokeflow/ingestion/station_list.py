"""Maintain the raw station list from each source's latest valid document."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from spokeflow.ingestion.records import replace_records
from spokeflow.operators.rows import keep_first, union_all
from spokeflow.session import run_concurrently
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Transaction, Store
from spokeflow.sinks.table import Table
from spokeflow.sources.documents import filter_valid_documents
from spokeflow.sources.station_feeds import (
    INFORMATION_FEED,
    parse_information_rows,
    inspect_stations,
    filter_by_feed,
)
from spokeflow.warehouse import STATION_INFORMATION

# Tracked separately because a document with no stations produces no rows in the station list.
LIST_DOCUMENTS = Table("station_information_documents")


def refresh_stations(store: Store, documents: DataFrame) -> None:
    """Fully refresh the station list from the given documents, dropping sources with no valid document."""
    valid_docs = materialize(
        filter_valid_documents(
            inspect_stations(filter_by_feed(documents, INFORMATION_FEED))
        ).drop("body")
    )
    latest_docs = _get_latest_per_source(_select_candidate_documents(valid_docs))
    with store.change() as change:
        _write_station_list(
            change,
            latest_docs,
            parse_information_rows(valid_docs.join(latest_docs, "doc_id", "left_semi")),
        )


def update_stations(change: Transaction, inspected: DataFrame) -> None:
    """Replace the stations of each source that has a newer station list in `inspected`.

    An imported list has no source attribution, so the first lists loaded replace it entirely.
    """
    candidates = _select_candidate_documents(inspected)
    if change.has(STATION_INFORMATION) and candidates.isEmpty():
        return
    latest_docs = _get_latest_per_source(
        change.read_like(LIST_DOCUMENTS, candidates).unionByName(candidates)
    )
    superseding_docs = inspected.join(latest_docs, "doc_id", "left_semi")
    stations = parse_information_rows(superseding_docs)
    if change.has(LIST_DOCUMENTS):
        unchanged_stations = change.read(STATION_INFORMATION).join(
            superseding_docs, "source_id", "left_anti"
        )
        stations = union_all([stations, unchanged_stations])
    _write_station_list(change, latest_docs, stations)


def _select_candidate_documents(inspected: DataFrame) -> DataFrame:
    return filter_valid_documents(filter_by_feed(inspected, INFORMATION_FEED)).select(
        "source_id", "fetched_at", "doc_id"
    )


def _get_latest_per_source(documents: DataFrame) -> DataFrame:
    return keep_first(documents, ["source_id"], [desc("fetched_at"), desc("doc_id")])


def _write_station_list(
    change: Transaction, latest_docs: DataFrame, stations: DataFrame
) -> None:
    run_concurrently(
        change.spark,
        lambda: change.replace(LIST_DOCUMENTS, latest_docs),
        lambda: replace_records(change, STATION_INFORMATION, stations),
    )
