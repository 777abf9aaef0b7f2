"""Tests that the SCD Type 2 station history is the same regardless of load order and batching."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, isnull

from spokeflow.functions.clock import utc
from spokeflow.history import jobs
from spokeflow.sources.catalog import read_tables
from spokeflow.warehouse import STATION_VERSIONS
from tests.frames import (
    Stopped,
    collect_multiset,
    make_df,
    collect_sorted_rows,
    stopping_after_writing,
)


def day(day_num):
    return utc(f"2026-08-{day_num:02}") if day_num else None


# Day of August -> {station_id: capacity}. Station 2 is missing on day 3, and station 1 reverts on day 4.
CAPACITIES_BY_DAY = {
    1: {1: 10, 2: 5},
    2: {1: 12, 2: 5, 3: None},
    3: {1: 12, 3: 7},
    4: {1: 10, 2: 5, 3: 7},
}
VERSION_INTERVALS = [
    (1, 1, 2, 10),
    (1, 2, 4, 12),
    (1, 4, None, 10),
    (2, 1, None, 5),
    (3, 2, 3, None),
    (3, 3, None, 7),
]
EXPECTED_VERSIONS = [
    (station_id, day(start), day(end), capacity)
    for station_id, start, end, capacity in VERSION_INTERVALS
]


def make_station_loads_df(spark, *days, extra=()):
    rows = [
        {
            "station_id": station_id,
            "name": "Gare",
            "capacity": capacity,
            "lat": float(day_num),
            "captured_at": day(day_num),
        }
        for day_num in days
        for station_id, capacity in CAPACITIES_BY_DAY[day_num].items()
    ]
    return make_df(spark, "station_loads", [*rows, *extra])


def stored(store):
    return collect_sorted_rows(
        store.read(STATION_VERSIONS), "station_id", "valid_from", "valid_to", "capacity"
    )


def test_incremental_snapshots_match_full_rebuild(spark, warehouse):
    for day_num in CAPACITIES_BY_DAY:
        jobs.take_snapshot(
            warehouse.history,
            make_station_loads_df(spark, day_num).drop("captured_at"),
            day(day_num),
        )
    rebuilt_store = warehouse.store("replayed")
    jobs.rebuild_history(rebuilt_store, make_station_loads_df(spark, 3, 1, 4, 2, 2))
    assert stored(warehouse.history) == stored(rebuilt_store) == EXPECTED_VERSIONS
    keys = [
        collect_sorted_rows(store.read(STATION_VERSIONS), "scd_id", "lat")
        for store in (warehouse.history, rebuilt_store)
    ]
    assert keys[0] == keys[1]


def test_apply_pending_loads_resumes_after_interruption_and_is_idempotent(
    spark, warehouse
):
    store = warehouse.history
    jobs.apply_pending_loads(store, make_station_loads_df(spark, 1, 2))
    before = stored(store)
    with pytest.raises(Stopped), stopping_after_writing(STATION_VERSIONS):
        jobs.apply_pending_loads(
            store, make_station_loads_df(spark, *CAPACITIES_BY_DAY)
        )
    assert (stored(store), store.snapshot().notes[jobs.LAST_LOAD_KEY]) == (
        before,
        day(2).isoformat(),
    )
    for _ in range(2):
        jobs.apply_pending_loads(
            store, make_station_loads_df(spark, *CAPACITIES_BY_DAY)
        )
    assert (stored(store), store.snapshot().notes[jobs.LAST_LOAD_KEY]) == (
        EXPECTED_VERSIONS,
        day(4).isoformat(),
    )


def test_late_loads_in_second_batch_match_single_batch_history(
    spark, awkward, warehouse
):
    loads_df, initial_versions_df = read_tables(
        spark, awkward, "station_loads", "station_versions"
    )
    is_late = (col("loaded_at") > col("captured_at") + timedelta(days=1)) | isnull(
        "capacity"
    )
    one_batch_store = warehouse.history
    two_batch_store = warehouse.store("in_two_calls")
    for store, batches in (
        (one_batch_store, [loads_df]),
        (two_batch_store, [loads_df.filter(~is_late), loads_df.filter(is_late)]),
    ):
        store.replace(STATION_VERSIONS, initial_versions_df)
        for batch_df in batches:
            jobs.apply_pending_loads(store, batch_df)
    for table in (STATION_VERSIONS, jobs.REJECTED_STATIONS):
        assert collect_multiset(
            two_batch_store.read(table).drop("ended_here")
        ) == collect_multiset(one_batch_store.read(table).drop("ended_here"))
    assert two_batch_store.snapshot().notes == one_batch_store.snapshot().notes


def test_null_key_and_conflicting_rows_are_quarantined_and_not_applied(
    spark, warehouse
):
    invalid_rows = [
        {"station_id": station_id, "capacity": 99, "captured_at": day(1)}
        for station_id in (None, 2)
    ]
    jobs.apply_pending_loads(
        warehouse.history, make_station_loads_df(spark, 1, extra=invalid_rows)
    )
    assert stored(warehouse.history) == [(1, day(1), None, 10)]
    assert collect_sorted_rows(
        warehouse.history.read(jobs.REJECTED_STATIONS),
        "station_id",
        "capacity",
        "reason",
    ) == [
        (None, 99, "no_station_id"),
        (2, 5, "conflicting_rows"),
        (2, 99, "conflicting_rows"),
    ]


def test_repair_backfills_late_load_idempotently(spark, warehouse):
    store = warehouse.history
    jobs.rebuild_history(store, make_station_loads_df(spark, 1, 3, 4))
    corrections_df = jobs.repair(
        store,
        make_station_loads_df(spark, *CAPACITIES_BY_DAY),
        late=make_station_loads_df(spark, 2),
    )
    assert collect_sorted_rows(
        corrections_df, "station_id", "valid_from", "action"
    ) == [
        (1, day(1), "update"),
        (1, day(2), "insert"),
        (1, day(3), "delete"),
        (3, day(2), "insert"),
    ]
    assert stored(store) == EXPECTED_VERSIONS
    assert jobs.repair(
        store,
        make_station_loads_df(spark, *CAPACITIES_BY_DAY),
        late=make_station_loads_df(spark, 2),
    ).isEmpty()
