"""Test that store writes are atomic and modify only the targeted tables and partitions."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_seconds, upper

from spokeflow.functions.clock import utc
from spokeflow.session import run_concurrently
from spokeflow.sinks.merge import upsert
from spokeflow.sinks.scratch import CHECKPOINT_DIR, materialize, temporary_scratch
from spokeflow.sinks.store import ConcurrentChangeError, MissingTableError, Store
from spokeflow.sinks.table import Table
from tests.frames import Stopped, make_df, collect_sorted_rows, stopping_after_writing

DAILY_TABLE = Table("daily", day_of="seen_at")
UNPARTITIONED_TABLE = Table("plain")
FIRST = date(2026, 11, 1)
SECOND = date(2026, 11, 2)


@pytest.fixture
def store(warehouse):
    return warehouse.store("example")


def make_events_df(spark, *rows):
    return make_df(
        spark,
        "id int, seen_at timestamp, value string",
        [(i, utc(seen_at), value) for i, seen_at, value in rows],
    )


def get_input_paths(df):
    return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]


def test_reading_missing_table_raises(store):
    with pytest.raises(MissingTableError):
        store.read(UNPARTITIONED_TABLE)


def test_rows_are_partitioned_by_utc_day(spark, store):
    store.replace(
        DAILY_TABLE,
        make_events_df(
            spark, (1, "2026-11-01T23:59:59.999999", "a"), (2, "2026-11-02T00:00", "b")
        ),
    )
    assert store.snapshot().days(DAILY_TABLE) == [FIRST, SECOND]
    assert collect_sorted_rows(store.read(DAILY_TABLE, [SECOND]), "id", "seen_day") == [
        (2, SECOND)
    ]


def test_failed_transaction_commits_no_tables_or_metadata(spark, store):
    store.replace(UNPARTITIONED_TABLE, make_events_df(spark, (1, "2026-11-01", "old")))
    with pytest.raises(Stopped), stopping_after_writing(
        DAILY_TABLE
    ), store.change() as txn:
        txn.notes["progress"] = "half"
        txn.replace(
            UNPARTITIONED_TABLE, make_events_df(spark, (1, "2026-11-01", "new"))
        )
        txn.append(DAILY_TABLE, make_events_df(spark, (1, "2026-11-01", "new")))
    assert collect_sorted_rows(store.read(UNPARTITIONED_TABLE), "value") == [("old",)]
    assert not store.snapshot().has(DAILY_TABLE)
    assert store.snapshot().notes == {}


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, store):
    original_df = store.replace(
        UNPARTITIONED_TABLE, make_events_df(spark, (1, "2026-11-01", "a"))
    )
    updated_df = store.replace(
        UNPARTITIONED_TABLE, original_df.withColumn("value", upper("value"))
    )
    assert (
        collect_sorted_rows(original_df, "value"),
        collect_sorted_rows(updated_df, "value"),
    ) == ([("a",)], [("A",)])


def test_second_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(ConcurrentChangeError), store.change() as slow_txn:
        slow_txn.append(
            UNPARTITIONED_TABLE, make_events_df(spark, (1, "2026-11-01", "slow"))
        )
        Store(spark, store.path).replace(
            UNPARTITIONED_TABLE, make_events_df(spark, (1, "2026-11-01", "fast"))
        )
    assert collect_sorted_rows(store.read(UNPARTITIONED_TABLE), "value") == [("fast",)]


def test_snapshot_reflects_latest_commit(store):
    for commit_number in range(20):
        with store.change() as txn:
            txn.notes["number"] = commit_number
        assert store.snapshot().notes == {"number": commit_number}


def test_append_allows_new_columns_but_rejects_type_changes(spark, store):
    with store.change() as txn:
        txn.append(UNPARTITIONED_TABLE, make_df(spark, "id int", [(1,)]))
        txn.append(
            UNPARTITIONED_TABLE, make_df(spark, "id int, note string", [(2, "new")])
        )
        with pytest.raises(TypeError, match="id is stored as"):
            txn.append(UNPARTITIONED_TABLE, make_df(spark, "id string", [("3",)]))
    assert collect_sorted_rows(store.read(UNPARTITIONED_TABLE)) == [
        (1, None),
        (2, "new"),
    ]


def test_upsert_rewrites_only_partitions_with_matched_rows(spark, store):
    store.replace(
        DAILY_TABLE,
        make_events_df(
            spark,
            (None, "2026-11-01", "a"),
            (2, "2026-11-01", "b"),
            (3, "2026-11-02", "c"),
        ),
    )
    before = store.snapshot()
    with store.change() as txn:
        upsert(
            txn,
            DAILY_TABLE,
            make_events_df(spark, (None, "2026-11-01", "A"), (4, "2026-11-02", "d")),
            ["id", "seen_at"],
        )
    assert collect_sorted_rows(store.read(DAILY_TABLE), "id", "value") == [
        (None, "A"),
        (2, "b"),
        (3, "c"),
        (4, "d"),
    ]
    assert set(before.folders(DAILY_TABLE)) & set(txn.folders(DAILY_TABLE)) == set(
        before.folders(DAILY_TABLE, [SECOND])
    )


def test_unreferenced_files_from_earlier_runs_are_listed_but_not_deleted(
    spark, store, tmp_path
):
    store.replace(DAILY_TABLE, make_events_df(spark, (1, "2026-11-01", "a")))
    next_run_store = Store(
        spark, shutil.copytree(store.path, tmp_path / "written by another run")
    )
    [earlier_run_folder] = next_run_store.snapshot().folders(DAILY_TABLE)
    next_run_store.replace(DAILY_TABLE, make_events_df(spark, (1, "2026-11-01", "b")))
    [next_run_folder] = next_run_store.snapshot().folders(DAILY_TABLE)
    next_run_store.replace(DAILY_TABLE, make_events_df(spark, (1, "2026-11-01", "c")))
    next_run_store.remove_own(next_run_store.leftovers())
    assert (
        Path(next_run_store.path, earlier_run_folder).exists()
        and not Path(next_run_store.path, next_run_folder).exists()
    )
    assert [orphan.path for orphan in next_run_store.leftovers()] == [
        f"{next_run_store.path}/{earlier_run_folder}"
    ]


def test_clustered_files_are_sorted(spark, store):
    df = spark.range(5_000, numPartitions=4).select(
        F.hash("id").alias("id"), timestamp_seconds("id").alias("at")
    )
    for file in get_input_paths(
        store.replace(Table("clustered", day_of="at", cluster_by=("id",)), df)
    ):
        ids = pq.ParquetFile(file).read()["id"].to_pylist()
        assert ids == sorted(ids)


def test_task_failure_during_write_leaves_no_partial_output(spark, store):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(100, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    assert collect_sorted_rows(store.replace(UNPARTITIONED_TABLE, df)) == [
        (i,) for i in range(100)
    ]


def test_scratch_uses_checkpoint_dir_and_deletes_temporary_files_on_exit(spark):
    retained_files = get_input_paths(materialize(spark.range(1)))
    with temporary_scratch(spark):
        [temp_files] = run_concurrently(
            spark, lambda: get_input_paths(materialize(spark.range(1)))
        )
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        file.exists() and file.is_relative_to(checkpoint_dir.removeprefix("file:"))
        for file in retained_files
    )
    assert temp_files and not any(file.exists() for file in temp_files)
