"""Tests that landed files are ingested exactly once, even if old, large or corrupt. The corruption is synthetic."""

import os
from pathlib import Path
from unittest import mock

import pytest

from spokeflow.functions.clock import utc
from spokeflow.ingestion import intake
from spokeflow.sources.landing import LandingZone
from tests.documents import (
    STATUS,
    make_attempt_docs,
    make_station_doc,
    make_weather_doc,
    append_json_lines,
)
from tests.frames import Stopped, collect_sorted_rows

RUN_TIME = utc("2027-01-03T11:00")


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landing"))


def forecast(number):
    return make_weather_doc(number, ["2027-01-03T14:00"], [number])


def test_25_mb_body_is_loaded_alongside_other_documents(warehouse, zone):
    records = [
        {"station_id": station_id, "note": "x" * 1_000} for station_id in range(25_000)
    ]
    (first_discovery, information_doc, _), (second_discovery, *other_docs) = (
        make_attempt_docs(1, {}),
        make_attempt_docs(2, {1: 3}, source=2),
    )
    append_json_lines(
        Path(zone.folder, "discovery_docs/a.json"), first_discovery, second_discovery
    )
    append_json_lines(
        Path(zone.folder, "station_docs/a.json"),
        information_doc,
        make_station_doc(1, STATUS, records),
        *other_docs,
    )
    assert (
        intake.ingest_stations(warehouse.stations, zone, RUN_TIME)["status_rows"]
        == 25_001
    )
    assert len(warehouse.read("station_status").inputFiles()) > 2


def test_malformed_lines_are_quarantined_once_and_backdated_and_appended_files_are_read(
    warehouse, zone
):
    file = append_json_lines(
        Path(zone.folder, "weather_docs/poller [1], 100%.json"),
        forecast(1),
        torn='{"doc_id": 2, "sch',
    )
    assert intake.ingest_weather(warehouse.weather, zone)["weather_rows"] == 1

    append_json_lines(append_json_lines(file, torn='\n{"doc_id":9}\n'), forecast(3))
    os.utime(append_json_lines(file.with_name("old.json"), forecast(4)), (1e9, 1e9))
    assert intake.ingest_weather(warehouse.weather, zone)["weather_rows"] == 3
    malformed_lines = collect_sorted_rows(
        warehouse.weather.read(intake.MALFORMED_LINES), "torn_line", "file"
    )
    assert [(line, "poller" in name) for line, name in malformed_lines] == [
        ('{"doc_id": 2, "sch', True),
        ('{"doc_id":9}', True),
    ]

    with mock.patch.object(
        LandingZone, "lines", autospec=True, side_effect=LandingZone.lines
    ) as lines_spy:
        intake.ingest_weather(warehouse.weather, zone)
    lines_spy.assert_called_once_with(zone, "weather_docs", [])


def test_attempt_is_completed_using_files_from_previous_run(warehouse, zone):
    discovery_doc, information_doc, status_doc = make_attempt_docs(1, {1: 3})
    append_json_lines(Path(zone.folder, "discovery_docs/a.json"), discovery_doc)
    append_json_lines(Path(zone.folder, "station_docs/a.json"), status_doc)
    assert (
        intake.ingest_stations(warehouse.stations, zone, RUN_TIME)["status_rows"] == 0
    )
    append_json_lines(Path(zone.folder, "station_docs/b.json"), information_doc)
    assert (
        intake.ingest_stations(warehouse.stations, zone, RUN_TIME)["status_rows"] == 1
    )
    assert collect_sorted_rows(
        zone.read("station_status"), "station_id", "loaded_at"
    ) == [(1, RUN_TIME)]


def test_new_rows_reach_streams_exactly_once_despite_failure_after_commit(
    warehouse, zone
):
    append_json_lines(Path(zone.folder, "weather_docs/a.json"), forecast(1))
    with pytest.raises(Stopped), mock.patch.object(
        LandingZone, "release", side_effect=Stopped
    ):
        intake.ingest_weather(warehouse.weather, zone)
    assert zone.read("weather").isEmpty()
    append_json_lines(
        Path(zone.folder, "weather_docs/b.json"), forecast(1), forecast(2)
    )
    intake.ingest_weather(warehouse.weather, zone)
    assert collect_sorted_rows(zone.read("weather"), "temperature_2m") == [
        (1.0,),
        (2.0,),
    ]
