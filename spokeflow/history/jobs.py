"""Jobs that maintain the station history. Each commits versions, quarantined rows and progress atomically."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from spokeflow.functions.clock import from_micros, timestamp_literal, utc
from spokeflow.history import versions
from spokeflow.operators.joins import semi_join, anti_join
from spokeflow.operators.rows import empty_dataframe, union_all
from spokeflow.session import run_concurrently
from spokeflow.sinks.merge import read_overlapping_days
from spokeflow.sinks.relay import relaying
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Transaction, Snapshot, Store
from spokeflow.sinks.table import Table
from spokeflow.sources.landing import LandingZone
from spokeflow.sources.schemas import SCHEMAS, STATION_ATTRIBUTES
from spokeflow.warehouse import STATION_VERSIONS

APPLIED_LOADS = Table("station_loads", day_of="captured_at")
REJECTED_STATIONS = Table("rejected_station_rows", day_of="captured_at")
LATEST_CORRECTIONS = Table("latest_corrections")

LAST_LOAD_KEY = "last_load_applied"

_LOAD_COLUMNS = ("station_id", *STATION_ATTRIBUTES, "captured_at")


def read_history(snapshot: Snapshot) -> DataFrame:
    """Return the stored station versions, or an empty DataFrame before the first load."""
    if snapshot.has(STATION_VERSIONS):
        return snapshot.read(STATION_VERSIONS)
    return empty_dataframe(snapshot.spark, SCHEMAS["station_versions"])


def apply_pending_loads(
    store: Store, loads_df: DataFrame, zone: LandingZone | None = None
) -> None:
    """Merge unprocessed load rows into the history, and forward them to the streams if `zone` is given.

    This is idempotent. A late-arriving row rolls the history back to its capture time and replays the loads from
    there, so the result does not depend on how the loads are batched.
    """
    with relaying(store, APPLIED_LOADS, zone) as txn:
        since, replay_df = store_new_loads(txn, loads_df)
        history_df = versions.undo_merges(read_history(txn), since)
        run_concurrently(
            store.spark,
            lambda: txn.replace(
                STATION_VERSIONS, versions.apply_loads(history_df, replay_df)
            ),
            lambda: refresh_quarantine(txn, since, replay_df, STATION_ATTRIBUTES),
            lambda: _record_last_load(txn, replay_df),
        )


def take_snapshot(
    store: Store,
    stations_df: DataFrame,
    run_time: datetime,
    zone: LandingZone | None = None,
) -> None:
    """Merge the current station list into the history at `run_time`, unless that is already the last applied load."""
    last_load = store.snapshot().notes.get(LAST_LOAD_KEY)
    if not last_load or utc(last_load) != run_time:
        apply_pending_loads(
            store,
            stations_df.withColumns(
                dict.fromkeys(("captured_at", "loaded_at"), timestamp_literal(run_time))
            ),
            zone,
        )


def rebuild_history(store: Store, loads_df: DataFrame) -> None:
    """Overwrite the history with a full rebuild from the archived loads."""
    with store.change() as txn:
        txn.notes.pop(LAST_LOAD_KEY, None)
        history_df = versions.build_versions(loads_df).withColumn(
            "merged_here", lit(True)
        )
        run_concurrently(
            store.spark,
            lambda: txn.replace(STATION_VERSIONS, history_df),
            lambda: txn.replace(APPLIED_LOADS, _deduplicate_loads(loads_df)),
            lambda: txn.replace(
                REJECTED_STATIONS, versions.find_rejected_rows(loads_df)
            ),
            lambda: _record_last_load(txn, loads_df),
        )


def store_new_loads(
    txn: Transaction, loads_df: DataFrame
) -> tuple[datetime, DataFrame]:
    """Append new load rows. Return their earliest capture time and all stored rows captured at or after it."""
    incoming_df = _deduplicate_loads(loads_df)
    if txn.has(APPLIED_LOADS):
        incoming_df = anti_join(
            incoming_df,
            read_overlapping_days(txn, APPLIED_LOADS, incoming_df),
            _LOAD_COLUMNS,
        )
    txn.append(APPLIED_LOADS, incoming_df)
    since = get_earliest_capture_time(
        txn.read_written(APPLIED_LOADS)
    ) or datetime.max.replace(tzinfo=UTC)
    days = [day for day in txn.days(APPLIED_LOADS) if day >= since.date()]
    return since, txn.read(APPLIED_LOADS, days).filter(
        col("captured_at") >= timestamp_literal(since)
    )


def refresh_quarantine(
    txn: Transaction, since: datetime, replay_df: DataFrame, compare_cols: Sequence[str]
) -> None:
    """Recompute quarantined rows at or after `since` from the replayed loads. Earlier partitions are not rewritten."""
    rejected_df = versions.find_rejected_rows(replay_df, compare_cols)
    days = [day for day in txn.days(REJECTED_STATIONS) if day >= since.date()]
    retained_df = txn.read_like(REJECTED_STATIONS, rejected_df, days).filter(
        col("captured_at") < timestamp_literal(since)
    )
    txn.replace_days(REJECTED_STATIONS, retained_df.unionByName(rejected_df), days)


def repair(store: Store, loads_df: DataFrame, late: DataFrame) -> DataFrame:
    """Merge the late-arriving rows in `late` into the history and return the resulting corrections.

    `loads_df` is the full archive, including the late rows. The history of the affected stations is rolled back
    to the earliest late load and replayed; the versions of other stations are unchanged.
    """
    with store.change() as txn:
        history_df = read_history(txn)
        affected_ids_df = late.select("station_id").distinct()
        old_df = new_df = semi_join(history_df, affected_ids_df, ["station_id"])
        if since := get_earliest_capture_time(late):
            replay_df = semi_join(
                loads_df.filter(col("captured_at") >= timestamp_literal(since)),
                affected_ids_df,
                ["station_id"],
            )
            new_df = materialize(
                versions.apply_loads(
                    versions.rewind_history(old_df, since),
                    replay_df,
                    versions.TRACKED_COLUMNS,
                )
            )
        repaired_df = union_all(
            [anti_join(history_df, affected_ids_df, ["station_id"]), new_df]
        )
        run_concurrently(
            store.spark,
            lambda: txn.replace(STATION_VERSIONS, repaired_df),
            lambda: txn.replace(
                LATEST_CORRECTIONS, versions.diff_histories(old_df, new_df)
            ),
        )
    return txn.read(LATEST_CORRECTIONS)


def get_earliest_capture_time(loads_df: DataFrame) -> datetime | None:
    """Return the earliest `captured_at`, or None if there are no loads."""
    micros = loads_df.agg(F.min(unix_micros("captured_at"))).first()[0]
    return None if micros is None else from_micros(micros)


def _deduplicate_loads(loads_df: DataFrame) -> DataFrame:
    return loads_df.groupBy(*_LOAD_COLUMNS).agg(F.min("loaded_at").alias("loaded_at"))


def _record_last_load(txn: Transaction, loads_df: DataFrame) -> None:
    micros = loads_df.agg(F.max(unix_micros("captured_at"))).first()[0]
    if micros is not None:
        txn.notes[LAST_LOAD_KEY] = from_micros(micros).isoformat()
