"""Streaming counterparts of the batch loads. They share the same logic, so both produce the same tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    current_timestamp,
    get,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    window,
)

from spokeflow.history import versions
from spokeflow.history.jobs import store_new_loads, refresh_quarantine
from spokeflow.ingestion.intake import quarantine_malformed_lines
from spokeflow.ingestion.slots import replace_slots
from spokeflow.ingestion.stations import load_status_documents
from spokeflow.ingestion.weather import load_weather_documents
from spokeflow.maintenance.compaction import compact_fragmented_days
from spokeflow.operators.rows import union_all
from spokeflow.session import run_concurrently
from spokeflow.sinks.intervals import IntervalTable
from spokeflow.sinks.relay import relaying
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Transaction, ConcurrentChangeError
from spokeflow.sinks.table import Table
from spokeflow.sources.landing import LandingZone, drop_corrupt_lines
from spokeflow.sources.schemas import SCHEMAS, STATUS_VALUES
from spokeflow.streaming.job import StreamJob
from spokeflow.streaming.lateness import split_with_watermarks
from spokeflow.warehouse import Warehouse

DISTINCT_STATUS = Table("distinct_status", day_of="ingested_at")
LATE_STATUS = Table("late_status", day_of="loaded_at")
VERSIONS = IntervalTable("versions", SCHEMAS["station_versions"], end="valid_to")

DISTINCT_COLUMNS = ["station_id", "ingested_at", *STATUS_VALUES]

_MAX_ATTEMPTS = 5
_BUCKETS_PER_MINUTE = 256

_BatchLoader = Callable[[Transaction, DataFrame], None]


@dataclass(frozen=True)
class RawTables:
    """Streaming loader for the raw tables that the batch models read. New rows are also forwarded to `relay_to`.

    The tables are outside the stream's own store, and their ledgers make reloading a batch idempotent. Streaming
    state could not do this without growing indefinitely, because a document can be redelivered after any delay.
    """

    warehouse: Warehouse
    relay_to: LandingZone

    def load_status(self, lines: DataFrame) -> None:
        self._load(
            "station_status",
            lines,
            partial(load_status_documents, run_time=datetime.now(UTC)),
        )

    def load_weather(self, lines: DataFrame) -> None:
        self._load("weather", lines, load_weather_documents)

    def _load(self, name: str, lines: DataFrame, loader: _BatchLoader) -> None:
        """Load lines into a raw table, retrying if another writer, such as a scheduled run, commits first."""
        store, table = self.warehouse.home_of(name)
        for retries_left in reversed(range(_MAX_ATTEMPTS)):
            try:
                with relaying(store, table, self.relay_to) as txn:
                    _load_lines(txn, lines, loader)
                compact_fragmented_days(store)
                return
            except ConcurrentChangeError:
                if not retries_left:
                    raise


def raw_status(raw: RawTables, station_lines: DataFrame) -> StreamJob:
    """Load status documents into the destination's raw status table."""
    return StreamJob(
        station_lines, lambda txn, batch: raw.load_status(materialize(batch, txn.spark))
    )


def slot_status(station_lines: DataFrame) -> StreamJob:
    """Overwrite each status document's slot, unless the slot already holds a newer document."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        _load_lines(txn, materialize(batch, txn.spark), replace_slots)

    return StreamJob(station_lines, process_batch)


def distinct_status(status: DataFrame) -> StreamJob:
    """Deduplicate on-time status rows and write late rows to a separate table. State covers about one day.

    On a stream, `dropDuplicates` shuffles every duplicate to the same task, whereas an aggregation combines
    them map-side first. A state store entry costs far more than an extra row within one, so each entry holds a
    hash bucket of one minute's rows. A row is new if its only occurrence has the current micro-batch's timestamp.
    """
    on_time, late = split_with_watermarks(status)
    bucket = pmod(F.hash("station_id"), lit(_BUCKETS_PER_MINUTE))
    occurrence = struct(
        struct(*DISTINCT_COLUMNS).alias("row"), current_timestamp().alias("batch_time")
    )
    grouped = on_time.withColumn("sighting", occurrence).groupBy(
        window("ingested_at", "1 minute"), bucket
    )
    occurrences = grouped.agg(sort_array(collect_set("sighting")).alias("seen"))

    def is_new(element: Column, index: Column) -> Column:
        matches_prev, matches_next = (
            get("seen", index + offset)["row"].eqNullSafe(element["row"])
            for offset in (-1, 1)
        )
        return (
            (element["batch_time"] == current_timestamp())
            & ~matches_prev
            & ~matches_next
        )

    new_rows = occurrences.select(inline(F.filter("seen", is_new)["row"]))

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        run_concurrently(
            txn.spark,
            lambda: txn.append(
                DISTINCT_STATUS, batch.filter("late_row is null").drop("late_row")
            ),
            lambda: txn.append(
                LATE_STATUS, batch.filter("late_row is not null").select("late_row.*")
            ),
        )

    stream = union_all([new_rows, late.select(struct("*").alias("late_row"))])
    return StreamJob(stream, process_batch, stateful=True)


def station_history(loads: DataFrame) -> StreamJob:
    """Maintain the SCD Type 2 history from full loads that may arrive out of order.

    The loads are retained. Each batch rewinds the history to its oldest load and replays from there, so it
    rewrites only the open versions and those closed since that day.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        since, loads_to_replay = store_new_loads(txn, materialize(batch, txn.spark))

        def replay_loads(history: DataFrame) -> DataFrame:
            return versions.apply_loads(
                versions.rewind_history(history, since),
                loads_to_replay,
                versions.TRACKED_COLUMNS,
            )

        run_concurrently(
            txn.spark,
            lambda: VERSIONS.update(txn, since.date(), replay_loads),
            lambda: refresh_quarantine(
                txn, since, loads_to_replay, versions.TRACKED_COLUMNS
            ),
        )

    return StreamJob(loads, process_batch)


def _load_lines(txn: Transaction, lines: DataFrame, loader: _BatchLoader) -> None:
    documents = drop_corrupt_lines(lines)
    run_concurrently(
        txn.spark,
        lambda: loader(txn, documents),
        lambda: quarantine_malformed_lines(txn, lines),
    )
