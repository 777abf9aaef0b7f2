"""Audit all documents in the landing zone, independently of ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spokeflow.operators.rows import union_all
from spokeflow.session import run_concurrently
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Store
from spokeflow.sinks.table import Table
from spokeflow.sources.discovery import inspect_discovery
from spokeflow.sources.documents import filter_invalid_documents, clear_parsed_bodies
from spokeflow.sources.station_feeds import inspect_stations
from spokeflow.sources.weather_feed import inspect_weather

DOCUMENT_VERDICTS = Table("document_verdicts")
UNUSABLE_DOCUMENTS = Table("unusable_documents")


def audit_documents(
    store: Store,
    discovery_docs: DataFrame,
    station_docs: DataFrame,
    weather_docs: DataFrame,
) -> DataFrame:
    """Store and return each document's validation result, and quarantine invalid documents with their bodies."""
    dfs_by_origin = {
        "discovery_docs": inspect_discovery(discovery_docs).withColumnRenamed(
            "attempt_id", "doc_id"
        ),
        "station_docs": inspect_stations(station_docs),
        "weather_docs": inspect_weather(weather_docs),
    }
    result_cols = ["doc_id", "deliveries", "verdict", "records"]
    response_cols = ["fetched_at", "http_status", "body"]
    labelled_dfs = (
        df.select(lit(name).alias("origin"), *result_cols, *response_cols)
        for name, df in dfs_by_origin.items()
    )
    inspected_df = materialize(clear_parsed_bodies(union_all(labelled_dfs)))
    with store.change() as txn:
        run_concurrently(
            store.spark,
            lambda: txn.replace(DOCUMENT_VERDICTS, inspected_df.drop(*response_cols)),
            lambda: txn.replace(
                UNUSABLE_DOCUMENTS, filter_invalid_documents(inspected_df)
            ),
        )
    return txn.read(DOCUMENT_VERDICTS)
