"""Helpers for building small DataFrames and collecting results as plain Python values."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from itertools import count
from pathlib import Path
from unittest import mock
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeflow import settings
from spokeflow.functions.clock import utc
from spokeflow.sinks.table import Table
from spokeflow.sources.schemas import SCHEMAS


class Stopped(Exception):
    """Raised to simulate a failure partway through a job."""


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. `schema` is a DDL string or a source table name. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_source_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all source tables to `data_dir` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first, with timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    renamed_df = selected_df.toDF(
        *(f"c{index}" for index in range(len(selected_df.columns)))
    )
    rows = zip(*renamed_df.toArrow().to_pydict().values(), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_multiset(df: DataFrame) -> Counter[str]:
    """Collect rows as a multiset, for comparing DataFrames whose columns are not sortable."""
    return Counter(repr(sorted(row.items())) for row in df.toArrow().to_pylist())


def make_status_row(
    station_id: int | None,
    at: str,
    num_bikes: int | None,
    loaded: str | None = None,
    **overrides,
) -> dict:
    timestamps = {"ingested_at": utc(at), "loaded_at": utc(loaded or at)}
    return {
        "station_id": station_id,
        "num_bikes_available": num_bikes,
        **timestamps,
        **overrides,
    }


def make_forecast_row(hour: str, ingested_at: str, temperature: float | None) -> dict:
    return {
        "time": utc(hour),
        "ingested_at": utc(ingested_at),
        "temperature_2m": temperature,
    }


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented copy of the DataFrame and a function that reports how many times it has been scanned."""
    num_rows = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / num_rows


def get_query_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@contextmanager
def stopping_after_writing(table: Table, after: int = 0) -> Iterator[None]:
    """Simulate a crash by raising `Stopped` right after the table's data files are written.

    The first `after` writes succeed.
    """
    original_write = Table.write
    write_counter = count()

    def write_and_fail(self: Table, df: DataFrame, path: str) -> StructType:
        schema = original_write(self, df, path)
        if self.name == table.name and next(write_counter) >= after:
            raise Stopped(table.name)
        return schema

    with mock.patch.object(Table, "write", write_and_fail):
        yield


@contextmanager
def counting_spare_files() -> Iterator[dict[str, int]]:
    """Yield the open-file headroom of each day-partitioned table written inside the context.

    Headroom is the open-file limit minus the most files written by any one task. When it reaches zero,
    Spark falls back to sorting that task's remaining rows.
    """
    original_write, headroom = Table.write, {}

    def write_and_count_files(self: Table, df: DataFrame, path: str) -> StructType:
        schema = original_write(self, df, path)
        if files_per_task := Counter(
            file.name.split("-")[1]
            for file in Path(path).glob("*_day=*/part-*.parquet")
        ):
            headroom[self.name] = settings.open_files(df.sparkSession) - max(
                files_per_task.values()
            )
        return schema

    with mock.patch.object(Table, "write", write_and_count_files):
        yield headroom


def make_out_of_order_days(num_days: int) -> list[str]:
    """Return `num_days` consecutive dates from 2026-01-01, sorted by day of month rather than chronologically."""
    return sorted(
        (str(date(2026, 1, 1) + timedelta(offset)) for offset in range(num_days)),
        key=lambda day: day[-2:],
    )


@contextmanager
def counting_shuffled_rows(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of rows written by the largest shuffle started inside the context."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_stage_ids() -> set[int]:
        jvm_context.listenerBus().waitUntilEmpty()
        jobs = map(
            spark.sparkContext.statusTracker().getJobInfo,
            jvm_context.statusTracker().getJobIdsForTag(tag),
        )
        return {stage_id for job in jobs for stage_id in job.stageIds}

    tag = uuid4().hex
    spark.sparkContext.addJobTag(tag)
    try:
        get_stage_info = spark.sparkContext.statusTracker().getStageInfo
        yield lambda: max(
            jvm_context.statusStore().lastStageAttempt(n).shuffleWriteRecords()
            for n in get_stage_ids()
            if get_stage_info(n)
        )
    finally:
        spark.sparkContext.removeJobTag(tag)


def make_hourly_status_df(
    spark: SparkSession, stations: int = 200, runs: int = 48
) -> DataFrame:
    """Build one status row per station per hourly run from 2026-11-01, in ingestion order across two partitions."""
    timestamp_expr = f"timestamp_seconds(1793491200 + id div {stations} * 3600)"
    return spark.range(0, stations * runs, 1, 2).selectExpr(
        f"id % {stations} * 1009 AS station_id",
        *(
            f"int(id % 7) AS num_{resource}_available"
            for resource in ("bikes", "docks")
        ),
        *(f"true AS {flag}" for flag in ("is_installed", "is_renting")),
        *(f"{timestamp_expr} AS {name}" for name in ("ingested_at", "loaded_at")),
    )
