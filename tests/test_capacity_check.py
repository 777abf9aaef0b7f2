"""Tests that the point-in-time capacity check joins only candidate violations to station versions."""

from unittest import mock

from spokeflow.functions.clock import utc
from spokeflow.quality import checks
from tests.frames import make_df, collect_sorted_rows, make_status_row


def test_counts_within_capacity_of_all_versions_are_filtered_before_join(spark):
    versions = [
        {
            "scd_id": "a",
            "station_id": 1,
            "capacity": 5,
            "valid_from": utc("2026-11-01"),
            "valid_to": utc("2026-11-02"),
        },
        {
            "scd_id": "b",
            "station_id": 1,
            "capacity": 9,
            "valid_from": utc("2026-11-02"),
        },
        {"scd_id": "c", "station_id": 2, "valid_from": utc("2026-11-01")},
    ]
    bike_counts = [
        (1, 1, 5),
        (1, 1, 7),
        (1, 2, 7),
        (1, 2, None),
        (2, 1, 99),
        (2, 1, -1),
    ]
    status_df = make_df(
        spark,
        "station_status",
        [
            make_status_row(station_id, f"2026-11-0{day}", bikes)
            for station_id, day, bikes in bike_counts
        ],
    )
    with mock.patch.object(
        checks, "join_valid_versions", wraps=checks.join_valid_versions
    ) as join_spy:
        violations_df = checks.capacity_violations_as_of(
            status_df, make_df(spark, "station_versions", versions)
        )
    assert collect_sorted_rows(violations_df, "scd_id", "problem") == [
        ("a", "over_capacity"),
        ("c", "negative"),
    ]
    assert join_spy.call_args.args[0].count() == 3
