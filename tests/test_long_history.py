"""Tests that a status history with more daily partitions than a task's open-file limit is written without a sort."""

from spokeflow.maintenance.queries import expire_raw_status
from spokeflow.warehouse import BIKE_TYPES, STATION_STATUS
from tests.frames import (
    counting_spare_files,
    collect_sorted_rows,
    make_out_of_order_days,
    make_status_row,
    write_source_tables,
)


def test_status_and_child_writes_stay_below_open_file_limit_and_old_partitions_expire(
    spark, tmp_path
):
    rows = [
        make_status_row(1, day, 3, num_bikes_available_types=[{"ebike": 3}])
        for day in make_out_of_order_days(63)
    ]
    with counting_spare_files() as open_file_headroom:
        report = expire_raw_status(
            spark, write_source_tables(tmp_path, station_status=rows * 2)
        )
    assert (
        open_file_headroom[STATION_STATUS.name] > 0
        and open_file_headroom[BIKE_TYPES.name] > 0
    )
    assert (
        collect_sorted_rows(report, "rows_before", "rows_after", "expired")
        == [(2, 0, True)] * 2 + [(2, 2, False)] * 61
    )
