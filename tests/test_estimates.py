"""Tests that approximate aggregates stay within their stated error bounds."""

import numpy as np
import pytest

from spokeflow.analysis.queries import (
    approx_availability_quantiles,
    approx_station_counts,
)
from spokeflow.quality.queries import approx_load_delays
from tests.comparison import connect_duckdb
from tests.frames import collect_sorted_rows

UTC_DAY = "timezone('UTC', ingested_at)::DATE"


@pytest.fixture(params=["medium", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(values, estimates, probabilities, tolerance):
    values = np.array(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert (values < estimate).mean() <= probability + tolerance
        assert (values <= estimate).mean() >= probability - tolerance


def test_distinct_counts_from_daily_sketches_are_within_tolerance(spark, source):
    counts_sql = "count(*), count(DISTINCT station_id), count(DISTINCT ingested_at) FROM station_status"
    exact_counts = connect_duckdb(source).sql(f"""
        SELECT 'day', {UTC_DAY}, {counts_sql} GROUP BY ALL
        UNION ALL SELECT 'week', date_trunc('week', {UTC_DAY})::DATE, {counts_sql} GROUP BY ALL
        UNION ALL SELECT 'all', min({UTC_DAY}), {counts_sql}
    """)
    for estimate, expected in zip(
        collect_sorted_rows(approx_station_counts(spark, source)),
        sorted(exact_counts.fetchall()),
        strict=True,
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_bike_count_quantiles_match_exact_values(spark, source):
    groups = connect_duckdb(source).sql("""
        SELECT station_id, isodow(timezone('Europe/Paris', ingested_at)) >= 6, list(num_bikes_available)
        FROM station_status
        WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL
        GROUP BY ALL
    """)
    result = collect_sorted_rows(approx_availability_quantiles(spark, source))
    for row, (station_id, is_weekend, bike_counts) in zip(
        result, sorted(groups.fetchall()), strict=True
    ):
        assert row[:3] == (station_id, is_weekend, len(bike_counts))
        assert_quantiles(bike_counts, row[3:], (0.1, 0.5, 0.9), tolerance=0)


def test_load_delay_percentiles_are_within_tolerance(spark, source):
    delay_sql = "epoch_us(loaded_at) - epoch_us(ingested_at)"
    daily_delays = connect_duckdb(source).sql(
        f"SELECT {UTC_DAY}, list({delay_sql}) FROM station_status GROUP BY ALL"
    )
    for row, (day, delays) in zip(
        collect_sorted_rows(approx_load_delays(spark, source)),
        sorted(daily_delays.fetchall()),
        strict=True,
    ):
        assert row[:4] == (
            day,
            len(delays),
            sum(delay_us > 86_400_000_000 for delay_us in delays),
            max(delays),
        )
        assert_quantiles(delays, row[4:], (0.5, 0.95, 0.99), tolerance=0.002)
