"""Weather ingestion. Loads are append-only, which preserves every version of an hour's forecast."""

import logging
from typing import Any

from pyspark.sql import DataFrame

from spokeflow.ingestion.ledger import load_new_documents
from spokeflow.ingestion.totals import as_report, compute_weather_totals
from spokeflow.sinks.store import Transaction, Snapshot, Store
from spokeflow.sources.weather_feed import parse_forecast_rows, inspect_weather
from spokeflow.warehouse import WEATHER

logger = logging.getLogger(__name__)


def ingest_weather(store: Store, weather_docs: DataFrame) -> dict[str, Any]:
    """Load new documents in a dedicated transaction and return the control totals."""
    with store.change() as change:
        load_weather_documents(change, weather_docs)
    return control_totals(change)


def load_weather_documents(change: Transaction, weather_docs: DataFrame) -> None:
    """Append the forecasts from new documents and quarantine invalid documents."""

    def append_forecasts(inspected_docs: DataFrame) -> None:
        change.append(WEATHER, parse_forecast_rows(inspected_docs))

    load_new_documents(
        change, weather_docs, "weather_docs", inspect_weather, append_forecasts
    )


def control_totals(snapshot: Snapshot) -> dict[str, Any]:
    """Log and return the number of stored forecasts and the hours they cover."""
    report = as_report(compute_weather_totals(snapshot.read(WEATHER)))
    logger.info("weather ingested: %s", report)
    return report
