"""Tests that a destination is loaded in small, sort-free tasks even though its stores are written concurrently."""

from unittest import mock

from spokeflow import settings
from spokeflow.maintenance.queries import reclaim_warehouse_storage
from spokeflow.sinks.table import Table
from tests.frames import (
    counting_spare_files,
    make_forecast_row,
    collect_sorted_rows,
    make_out_of_order_days,
    make_status_row,
    write_source_tables,
)


def test_all_tables_use_concurrent_writers_and_expired_partitions_are_deleted(
    spark, tmp_path
):
    original_write, open_file_limits = Table.write, []

    def spy_write(table, df, path):
        open_file_limits.append(settings.open_files(df.sparkSession))
        return original_write(table, df, path)

    rows = [
        make_status_row(1, f"2026-{month}-{day:02d}", 1)
        for day in range(1, 29)
        for month in ("01", "11")
    ]
    with mock.patch.object(Table, "write", spy_write):
        report_df = reclaim_warehouse_storage(
            spark, write_source_tables(tmp_path, station_status=rows * 2)
        )
    assert len(open_file_limits) >= 6 and all(
        0 < limit < len(rows) for limit in open_file_limits
    )
    assert collect_sorted_rows(
        report_df.filter("table_name = 'station_status'"), "rows_before", "rows_on_disk"
    ) == [(112, 56)]


def test_long_forecast_history_stays_below_open_file_limit_and_keeps_all_rows(
    spark, tmp_path
):
    forecasts = [make_forecast_row(day, day, 5.0) for day in make_out_of_order_days(63)]
    with counting_spare_files() as open_file_headroom:
        report_df = reclaim_warehouse_storage(
            spark, write_source_tables(tmp_path, weather=forecasts * 2)
        )
    assert open_file_headroom["weather"] > 0
    assert collect_sorted_rows(
        report_df.filter("table_name = 'weather'"), "rows_before", "rows_on_disk"
    ) == [(126, 126)]
