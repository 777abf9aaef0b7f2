"""Tests that maintenance jobs modify only the affected daily partitions and are safe to interrupt or rerun."""

import shutil
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from spokeflow.ingestion.records import append_records
from spokeflow.maintenance import compaction, duplicates, queries
from spokeflow.maintenance.retention import expire_status, reclaim
from spokeflow.maintenance.variation_table import VARIATION, refresh_variation
from spokeflow.maintenance.verification import VerificationError
from spokeflow.sinks.store import ConcurrentChangeError
from spokeflow.sources.catalog import read_table
from spokeflow.warehouse import BIKE_TYPES, STATION_STATUS, Warehouse
from tests.frames import (
    collect_multiset,
    make_forecast_row,
    make_df,
    collect_sorted_rows,
    make_status_row,
    write_source_tables,
)

DAYS = [date(2026, 11, day) for day in (1, 2, 3)]
ROWS = [
    make_status_row(station_id, f"{day}T08:00", day.day * station_id)
    for day in DAYS
    for station_id in (1, 2)
]


def append(store, rows):
    with store.change() as transaction:
        append_records(
            transaction, STATION_STATUS, make_df(store.spark, "station_status", rows)
        )
    return transaction


def find_rewritten_days(before, store, table):
    after = store.snapshot()
    return [
        day
        for day in DAYS
        if before.folders(table, [day]) != after.folders(table, [day])
    ]


def refresh(store, rows):
    with store.change() as transaction:
        changes_df = refresh_variation(
            transaction, make_df(store.spark, "station_status", rows)
        )
        return collect_sorted_rows(changes_df, "action", "variation", "old_variation")


def test_deduplication_keeps_first_loaded_row_and_quarantines_the_rest(warehouse):
    store = warehouse.stations
    bike_types = {"num_bikes_available_types": [{"ebike": 9}]}
    late_duplicate = make_status_row(
        1, "2026-11-02T08:00", 0, loaded="2026-11-02T09:00", **bike_types
    )
    before = append(
        store,
        [
            *ROWS,
            ROWS[2],
            ROWS[2],
            late_duplicate,
            make_status_row(None, "2026-11-02T08:00", 7),
        ],
    )
    assert store.read(BIKE_TYPES).count() == 1
    assert (
        duplicates.deduplicate_history(store)
        == find_rewritten_days(before, store, STATION_STATUS)
        == [DAYS[1]]
    )
    assert collect_sorted_rows(
        store.read(STATION_STATUS, [DAYS[1]]), "station_id", "num_bikes_available"
    ) == [(1, 2), (2, 4)]
    removed_rows = collect_sorted_rows(
        store.read(duplicates.REMOVED_ROWS),
        "station_id",
        "num_bikes_available",
        "copies",
    )
    assert removed_rows == [(None, 7, 1), (1, 0, 1), (1, 2, 2)]
    assert store.read(BIKE_TYPES).isEmpty()
    assert duplicates.deduplicate_history(store) == []


def test_concurrent_append_during_deduplication_is_not_lost(warehouse):
    def append_concurrently(duplicate_keys):
        append(warehouse.stations, [make_status_row(3, "2026-11-01T08:00", 1)])
        return True

    append(warehouse.stations, ROWS[:1] * 2)
    with pytest.raises(ConcurrentChangeError), mock.patch.object(
        duplicates, "fits_broadcast", append_concurrently
    ):
        duplicates.deduplicate_history(warehouse.stations)
    assert collect_sorted_rows(warehouse.read("station_status"), "station_id") == [
        (1,),
        (1,),
        (3,),
    ]


def test_retention_keeps_cutoff_partition_and_deletes_older_files(warehouse):
    before = append(warehouse.stations, ROWS)
    store = Warehouse(warehouse.spark, warehouse.path).stations
    assert (
        expire_status(store, date(2027, 1, 1))
        == find_rewritten_days(before, store, STATION_STATUS)
        == DAYS[:1]
    )
    assert [
        Path(store.path, folder).exists() for folder in before.folders(STATION_STATUS)
    ] == [False, True, True]
    assert expire_status(store, date(2027, 1, 1)) == []
    assert expire_status(store, retention_days=0) == [DAYS[1]]


def test_reclaim_reports_but_keeps_files_from_other_runs_and_dry_run_changes_nothing(
    spark, warehouse, tmp_path
):
    append(warehouse.stations, ROWS)
    warehouse_copy = Warehouse(
        spark, shutil.copytree(warehouse.path, tmp_path / "inherited")
    )
    dry_run_report = reclaim(warehouse_copy, retention_days=1)
    assert warehouse_copy.stations.snapshot().days(STATION_STATUS) == DAYS
    assert reclaim(warehouse_copy, retention_days=1, remove=True) == dry_run_report
    [(orphan, is_removed)] = dry_run_report.items()
    assert orphan.path.endswith(str(DAYS[0])) and orphan.bytes > 0
    assert Path(orphan.path).exists() and not is_removed
    assert warehouse_copy.stations.snapshot().days(STATION_STATUS) == DAYS[1:]


def test_reclaim_frees_expired_rows_child_rows_and_superseded_station_lists_idempotently(
    spark, warehouse, tmp_path
):
    bike_types = {"num_bikes_available_types": [{"ebike": 1}, None]}
    source = write_source_tables(
        tmp_path / "source",
        station_status=[
            make_status_row(1, ts, 1, **bike_types)
            for ts in ("2026-11-01T23:59", "2026-11-02", "2027-01-01")
        ],
        station_information=[{"station_id": 1, "rental_methods": ["KEY", None, "KEY"]}],
        weather=[make_forecast_row("2020-01-01", "2020-01-01", 1.0)],
    )
    first_report, second_report = (
        collect_sorted_rows(
            queries.reclaim_warehouse_storage(spark, source, warehouse.path)
        )
        for _ in range(2)
    )
    assert [(*row[:-1], row[-1] > 0) for row in first_report] == [
        ("station_information", 1, 1, 1, True),
        ("station_information__rental_methods", 3, 3, 3, True),
        ("station_status", 3, 2, 2, True),
        ("station_status__num_bikes_available_types", 6, 4, 4, True),
        ("station_versions", 0, 0, 0, False),
        ("weather", 1, 1, 1, False),
    ]
    assert second_report == [
        (name, rows_after, rows_after, rows_after, 0)
        for name, _, rows_after, _, _ in first_report
    ]


def test_compaction_reduces_file_count_preserves_rows_and_skips_latest_partition(
    warehouse,
):
    store = warehouse.stations
    for _ in range(3):
        before = append(store, ROWS)
    assert (
        compaction.compact(store, STATION_STATUS)
        == find_rewritten_days(before, store, STATION_STATUS)
        == DAYS[:2]
    )
    assert len(store.read(STATION_STATUS, DAYS[:2]).inputFiles()) == 2
    assert collect_multiset(store.read(STATION_STATUS)) == collect_multiset(
        before.read(STATION_STATUS)
    )
    assert compaction.compact(store, STATION_STATUS) == []
    append(store, ROWS[:1])
    assert compaction.compact(store, STATION_STATUS) == DAYS[:1]


def test_compaction_is_not_committed_on_row_count_mismatch(warehouse):
    before = append(warehouse.stations, ROWS)
    row_count_patch = mock.patch.object(
        compaction, "rows_per_day", side_effect=[{DAYS[0]: 2}, {DAYS[0]: 1}]
    )
    with pytest.raises(VerificationError), row_count_patch:
        compaction.compact(warehouse.stations, STATION_STATUS)
    assert find_rewritten_days(before, warehouse.stations, STATION_STATUS) == []


def test_concurrent_append_during_compaction_is_not_lost(warehouse):
    def append_concurrently(spark, rows_per_day):
        append(warehouse.stations, ROWS[:1])
        return [sorted(rows_per_day)]

    append(warehouse.stations, ROWS)
    with pytest.raises(ConcurrentChangeError), mock.patch.object(
        compaction, "days_in_steps", append_concurrently
    ):
        compaction.compact(warehouse.stations, STATION_STATUS)
    assert warehouse.read("station_status").count() == len(ROWS) + 1


def test_late_reading_updates_next_reading_and_rewrites_only_affected_partitions(
    warehouse,
):
    store = warehouse.models
    late_rows = [make_status_row(1, "2026-11-01T09:00", 10)]
    refresh(store, ROWS)
    before = store.snapshot()
    assert refresh(store, late_rows) == [("insert", 9, None), ("update", -8, 1)]
    assert find_rewritten_days(before, store, VARIATION) == DAYS[:2]
    after = store.snapshot()
    assert refresh(store, late_rows) == []
    assert find_rewritten_days(after, store, VARIATION) == []


def test_incremental_variation_refresh_matches_full_rebuild(spark, awkward, warehouse):
    queries.incremental_variation_refresh(spark, awkward, warehouse.path)
    with warehouse.store("rebuilt").change() as rebuilt:
        refresh_variation(rebuilt, read_table(spark, awkward, "station_status"))
    assert collect_multiset(
        warehouse.store("variation").read(VARIATION)
    ) == collect_multiset(rebuilt.read(VARIATION))
