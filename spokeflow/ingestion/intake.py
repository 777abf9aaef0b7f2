"""Incremental file ingestion from the landing zone.

A store tracks the name and size of every processed file, so a run reads only files that are new or have grown,
regardless of age. Lines truncated by a poller crash are quarantined, and the rest are loaded.
"""

from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from spokeflow.ingestion import stations, weather
from spokeflow.operators.rows import union_all
from spokeflow.session import run_concurrently
from spokeflow.sinks.relay import relaying
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Transaction, Store
from spokeflow.sinks.table import Table
from spokeflow.sources.landing import LINE_COLUMNS, LandingZone, drop_corrupt_lines
from spokeflow.warehouse import STATION_STATUS, WEATHER

PROCESSED_FILES = Table("read_files", day_of="landed_at")
MALFORMED_LINES = Table("torn_lines", day_of="landed_at", arrives_in_order=True)
# Maps each attempt to its files, so they can be reread when another of its documents arrives late.
ATTEMPT_FILES = Table("attempt_files", day_of="scheduled_at")

_STATION_KINDS = ("discovery_docs", "station_docs")


def ingest_stations(
    store: Store, zone: LandingZone, run_time: datetime
) -> dict[str, Any]:
    """Load attempts found in unprocessed files, relay their status rows to the streams, and return control totals."""
    with relaying(store, STATION_STATUS, zone) as change:
        lines = run_concurrently(
            store.spark,
            *(partial(_read_new_lines, change, zone, kind) for kind in _STATION_KINDS)
        )
        attempts = (
            union_all(lines)
            .filter("torn_line is null")
            .select("attempt_id", "scheduled_at", "file")
            .distinct()
        )
        previous_lines = (
            _reread_attempt_lines(change, zone, kind, attempts)
            for kind in _STATION_KINDS
        )
        documents = [
            drop_corrupt_lines(new.unionByName(old))
            for new, old in zip(lines, previous_lines, strict=True)
        ]
        run_concurrently(
            store.spark,
            lambda: stations.load_attempts(change, *documents, run_time),
            lambda: quarantine_malformed_lines(change, union_all(lines)),
            lambda: change.append(ATTEMPT_FILES, attempts),
        )
    return stations.report_control_totals(change)


def ingest_weather(store: Store, zone: LandingZone) -> dict[str, Any]:
    """Load documents from unprocessed files, relay their forecasts to the streams, and return control totals."""
    with relaying(store, WEATHER, zone) as change:
        lines = _read_new_lines(change, zone, "weather_docs")
        run_concurrently(
            store.spark,
            lambda: weather.load_weather_documents(change, drop_corrupt_lines(lines)),
            lambda: quarantine_malformed_lines(change, lines),
        )
    return weather.control_totals(change)


def quarantine_malformed_lines(change: Transaction, lines: DataFrame) -> None:
    """Quarantine malformed lines with their file names, skipping any already recorded by an earlier read."""
    malformed = lines.filter("torn_line is not null").select(*LINE_COLUMNS)
    change.append(
        MALFORMED_LINES,
        malformed.join(
            change.read_like(MALFORMED_LINES, malformed),
            ["torn_line", "file"],
            "left_anti",
        ),
    )


def _read_new_lines(change: Transaction, zone: LandingZone, kind: str) -> DataFrame:
    """Parse unprocessed files once and mark them as processed.

    Collecting the file names is safe: Spark's own file listing already holds as much on the driver.
    """
    landed_files = zone.files(kind)
    unprocessed_files = landed_files.join(
        change.read_like(PROCESSED_FILES, landed_files), ["file", "bytes"], "left_anti"
    )
    lines, _ = run_concurrently(
        change.spark,
        lambda: materialize(zone.lines(kind, _collect_file_names(unprocessed_files))),
        lambda: change.append(PROCESSED_FILES, unprocessed_files),
    )
    return lines


def _reread_attempt_lines(
    change: Transaction, zone: LandingZone, kind: str, attempts: DataFrame
) -> DataFrame:
    """Reread previously processed files that still exist and contain documents for the given attempts."""
    if not change.has(ATTEMPT_FILES):
        return zone.lines(kind, [])
    attempt_files = change.read(ATTEMPT_FILES, ATTEMPT_FILES.days_in(attempts)).join(
        attempts, "attempt_id", "left_semi"
    )
    return zone.lines(
        kind,
        _collect_file_names(
            zone.files(kind).join(
                attempt_files.select("file").distinct(), "file", "left_semi"
            )
        ),
    )


def _collect_file_names(files: DataFrame) -> list[str]:
    return [row.file for row in files.select("file").collect()]
