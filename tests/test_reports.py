"""Test reports on small inputs against results computed by hand, independently of their SQL definitions."""

from datetime import date, timedelta

from spokeflow.analysis.queries import neighbourhood_availability, station_uptime
from spokeflow.functions.clock import utc
from spokeflow.ingestion.queries import source_reliability
from spokeflow.quality.queries import frozen_stations
from tests.documents import FIRST_HOUR, make_attempt_docs
from tests.frames import collect_sorted_rows, make_status_row, write_source_tables


def hour(offset):
    return utc("2026-11-02") + timedelta(hours=offset)


def make_reading(station_id, hour_offset, bikes, **extra_fields):
    return make_status_row(
        station_id, hour(hour_offset).isoformat(), bikes, **extra_fields
    )


def test_frozen_stations_uses_elapsed_time_not_reading_count(spark, tmp_path):
    sparse_readings = [
        make_reading(1, 4 * step, 5, num_docks_available=1) for step in range(11)
    ]
    hourly_readings = [
        make_reading(2, step, step // 10, num_docks_available=1) for step in range(11)
    ]
    source = write_source_tables(
        tmp_path, station_status=sparse_readings + hourly_readings
    )
    forty_hour_freeze = (1, hour(0), hour(40), None, 5, 1, 11)
    assert collect_sorted_rows(frozen_stations(spark, source)) == [forty_hour_freeze]
    assert collect_sorted_rows(frozen_stations(spark, source, hours=6)) == [
        forty_hour_freeze,
        (2, hour(0), hour(9), hour(10), 0, 1, 10),
    ]


def test_uptime_uses_worst_service_state_per_hour(spark, tmp_path):
    states = [
        (0, True, True),
        (1, True, True),
        (1.5, True, False),
        (2, False, True),
        (3, None, None),
        (4, True, True),
    ]
    status_rows = [
        make_reading(1, offset, 0, is_installed=installed, is_renting=renting)
        for offset, installed, renting in states
    ]
    result = station_uptime(
        spark, write_source_tables(tmp_path, station_status=status_rows)
    )
    assert collect_sorted_rows(result) == [(1, date(2026, 11, 2), 5, 2, 1, 1, 0.5)]


def test_neighbourhood_is_empty_only_when_all_stations_are_empty(spark, tmp_path):
    stations = [
        {"station_id": station_id, "lat": lat, "lon": 2.35}
        for station_id, lat in ((1, 48.85), (2, 48.852), (3, 48.9))
    ]
    status_rows = [
        make_reading(*row)
        for row in ((1, 0, 0), (2, 0, 4), (1, 1, 0), (2, 1, 0), (3, 0, 9))
    ]
    source = write_source_tables(
        tmp_path, station_status=status_rows, station_information=stations
    )
    result = neighbourhood_availability(spark, source)
    assert collect_sorted_rows(result) == [
        (1, date(2026, 11, 2), 2, 2.0, 2, 1),
        (3, date(2026, 11, 2), 1, 9.0, 0, 0),
    ]


def test_hour_counts_as_lost_only_when_all_attempts_fail(spark, tmp_path):
    attempts = [
        make_attempt_docs(1, {}, http_status=503),
        make_attempt_docs(2, {}),
        make_attempt_docs(3, {}, hour=1, http_status=None),
    ]
    feed_docs = [document for documents in attempts for document in documents[1:]]
    source = write_source_tables(
        tmp_path,
        discovery_docs=[documents[0] for documents in attempts],
        station_docs=feed_docs,
    )
    assert collect_sorted_rows(source_reliability(spark, source)) == [
        (1, 2, 3, 2, 1, FIRST_HOUR)
    ]
