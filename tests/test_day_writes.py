"""Tests that rows are written to daily partitions without an in-memory sort."""

import pytest

from spokeflow import settings
from spokeflow.ingestion.queries import bike_type_child_rows
from spokeflow.warehouse import BIKE_TYPES, STATION_STATUS
from tests.frames import (
    collect_multiset,
    counting_spare_files,
    make_df,
    make_out_of_order_days,
    make_status_row,
    write_source_tables,
)


def test_child_rows_are_written_without_sort(spark, tmp_path):
    bike_type_fields = {"num_bikes_available_types": [{"mechanical": 1}, {"ebike": 2}]}
    rows = [
        make_status_row(1, f"2026-11-0{day}", 3, **bike_type_fields)
        for day in (2, 1, 2)
    ]
    child_df = bike_type_child_rows(
        spark, write_source_tables(tmp_path, station_status=rows)
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert (child_df.count(), len(child_df.inputFiles())) == (6, 2)


def test_tasks_stay_below_open_file_limit_on_long_history(spark, tmp_path):
    bike_type_fields = {"num_bikes_available_types": [{"mechanical": 1}, None]}
    rows = [
        make_status_row(1, day, 3, **bike_type_fields)
        for day in make_out_of_order_days(63)
    ]
    with counting_spare_files() as open_file_headroom:
        child_df = bike_type_child_rows(
            spark, write_source_tables(tmp_path, station_status=rows * 2)
        )
    assert open_file_headroom[BIKE_TYPES.name] > 0
    assert (child_df.count(), len(child_df.inputFiles())) == (63 * 4, 63)


@pytest.mark.parametrize("open_files", ["0", "2", "8"])
def test_date_ranges_include_every_row_exactly_once(spark, open_files):
    boundary_rows = [
        make_status_row(1, f"{day}T{time}", 3)
        for day in make_out_of_order_days(30)
        for time in ("00:00", "23:59:59.999999")
    ]
    status_df = make_df(
        spark, "station_status", [*boundary_rows, *boundary_rows, {"station_id": 2}]
    )
    with settings.overridden(spark, {settings.OPEN_FILES: open_files}):
        assert collect_multiset(STATION_STATUS.in_spans(status_df)) == collect_multiset(
            status_df
        )
