"""Test that uptime is aggregated by day while still classifying each hour by its worst state."""

from spokeflow.analysis.availability import uptime
from tests.frames import (
    counting_shuffled_rows,
    make_df,
    make_hourly_status_df,
    collect_sorted_rows,
    make_status_row,
)


def test_uptime_does_not_shuffle_hourly_rows(spark):
    with counting_shuffled_rows(spark) as get_shuffled_row_count:
        assert (
            sum(
                hours
                for (hours,) in collect_sorted_rows(
                    uptime(make_hourly_status_df(spark)), "hours_in_service"
                )
            )
            == 9600
        )
        assert get_shuffled_row_count() < 1000


def test_dst_end_day_has_25_hours_classified_by_worst_state(spark):
    hours = [
        "2026-10-24T22:10",
        "2026-10-24T23:10",
        *(f"2026-10-25T{hour:02d}:10" for hour in range(23)),
    ]
    states = [(hour, True, True) for hour in hours[:-1]]
    states += [
        (hours[0], False, None),
        (hours[0], True, False),
        (hours[1], None, False),
        (hours[-1], True, None),
    ]
    rows = [
        make_status_row(1, at, 1, is_installed=installed, is_renting=renting)
        for at, installed, renting in states
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(uptime(make_df(spark, "station_status", rows)))
    ] == [(25, 22, 1, 1, 22 / 24)]
