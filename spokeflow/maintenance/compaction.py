"""Compaction of the small files that hourly appends create in each day partition."""

import logging
from dataclasses import replace
from datetime import date

from spokeflow import settings
from spokeflow.maintenance.steps import days_in_steps
from spokeflow.maintenance.verification import VerificationError, rows_per_day
from spokeflow.sinks.store import ConcurrentChangeError, Snapshot, Store
from spokeflow.sinks.table import Table
from spokeflow.warehouse import STATION_KEY_COLUMNS

logger = logging.getLogger(__name__)


def compact(store: Store, table: Table) -> list[date]:
    """Rewrite each completed, uncompacted day partition into a few clustered files, and return the days rewritten.

    The latest partition is skipped because it still receives appends. The new files replace the old
    ones only if each day's row count is unchanged.
    """
    snapshot = store.snapshot()
    days = [
        day for day in snapshot.days(table)[:-1] if not snapshot.is_compact(table, day)
    ]
    _rewrite_days(store, snapshot, table, days)
    return days


def compact_store(store: Store) -> dict[str, list[date]]:
    """Compact every day-partitioned table in the store."""
    return {
        table.name: compact(store, table)
        for table in _day_partitioned_tables(store.snapshot())
    }


def compact_fragmented_days(store: Store) -> None:
    """Compact day partitions with too many folders, including the latest, to keep a stream's file listings short."""
    snapshot = store.snapshot()
    max_folders = settings.max_day_folders(store.spark)
    for table in _day_partitioned_tables(snapshot):
        fragmented_days = [
            day
            for day, n_folders in snapshot.folders_per_day(table).items()
            if n_folders > max_folders
        ]
        _rewrite_days(store, snapshot, table, fragmented_days)


def _day_partitioned_tables(snapshot: Snapshot) -> list[Table]:
    return [table for table in snapshot.tables().values() if table.day_of]


def _rewrite_days(
    store: Store, snapshot: Snapshot, table: Table, days: list[date]
) -> None:
    """Rewrite the given day partitions, clustered by station or forecast hour if the table has either column."""
    if not days:
        return
    source_df = snapshot.read(table, days)
    cluster_col = next(
        name
        for name in (*STATION_KEY_COLUMNS, "time", table.day_of)
        if name in source_df.columns
    )
    expected_counts = rows_per_day(source_df, table)
    for batch_days in days_in_steps(store.spark, expected_counts):
        with store.change() as change:
            if change.folders(table, batch_days) != snapshot.folders(table, batch_days):
                raise ConcurrentChangeError(
                    f"days of {table.name} changed while they waited to be compacted"
                )
            batch_df = source_df.filter(source_df[table.day_column].isin(batch_days))
            change.replace_days(
                replace(table, cluster_by=(cluster_col,)), batch_df, batch_days
            )
            if rows_per_day(change.read(table, batch_days), table) != {
                day: expected_counts[day] for day in batch_days
            }:
                raise VerificationError(
                    f"compacting {table.name} changed the number of rows"
                )
    logger.info("%d days of %s compacted", len(days), table.name)
