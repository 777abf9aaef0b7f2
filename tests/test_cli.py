"""End-to-end tests for the command-line interface."""

import json
import shutil
from unittest import mock

import pytest

from spokeflow import settings
from spokeflow.cli import main
from spokeflow.functions.clock import utc
from spokeflow.plans.hourly import DEFAULT_POLICY
from spokeflow.plans.lease import exclusive_run
from spokeflow.sources.landing import LandingZone
from spokeflow.streaming import live_models, live_tables, raw_tables
from spokeflow.warehouse import STATION_STATUS, Warehouse
from tests.documents import (
    INFORMATION,
    make_discovery_doc,
    make_station_doc,
    make_status_doc,
    make_weather_doc,
)
from tests.frames import collect_multiset, make_df, collect_sorted_rows


@pytest.fixture
def run(spark, warehouse, tmp_path, capsys):
    """Yield a CLI runner whose session is configured with a destination and a populated landing zone."""
    landing_zone = LandingZone(spark, str(tmp_path / "landing"))
    station_doc = make_station_doc(
        1, INFORMATION, [{"station_id": 1, "name": "Gare", "capacity": 3}]
    )
    landing_zone.land(
        "discovery_docs", make_df(spark, "discovery_docs", [make_discovery_doc(1)])
    )
    landing_zone.land(
        "station_docs",
        make_df(spark, "station_docs", [station_doc, make_status_doc(1, {1: 4})]),
    )
    landing_zone.land(
        "weather_docs",
        make_df(
            spark, "weather_docs", [make_weather_doc(1, ["2027-01-03T10:00"], [2.5])]
        ),
    )

    def run_cli(command, status=0):
        assert main(command.split(), spark) == status
        return capsys.readouterr().out

    with settings.overridden(
        spark,
        {settings.DESTINATION: warehouse.path, settings.LANDING: landing_zone.folder},
    ):
        yield run_cli


def test_pipeline_and_maintenance_commands_run_individually(
    spark, run, warehouse, tmp_path
):
    assert json.loads(run("ingest-stations"))["bikes_last_run"] == 4
    assert json.loads(run("ingest-weather"))["weather_rows"] == 1
    run("snapshot")
    assert collect_sorted_rows(warehouse.read("station_versions"), "name") == [
        ("Gare",)
    ]
    backfill_target = Warehouse(spark, str(tmp_path / "copy"))
    assert "station_status: 1 rows added" in run(
        f"backfill {warehouse.path} --destination {backfill_target.path}"
    )
    assert collect_multiset(backfill_target.read("weather")) == collect_multiset(
        warehouse.read("weather")
    )
    assert run("repair") == "0 days repaired\n"
    assert "raw_weather/document_ledger: 0 days compacted" in run("compact")
    assert run("reclaim --run-day 2027-03-05").endswith("ingested_day=2027-01-03\n")
    clone_path = shutil.copytree(warehouse.path, tmp_path / "inherited")
    assert run(f"expire --run-day 2027-03-05 --destination {clone_path}").startswith(
        "1 days expired\nstill on disk: "
    )
    assert run(f"unused --destination {clone_path}").endswith(
        "ingested_day=2027-01-03\n"
    )
    assert run("reclaim --run-day 2027-03-05 --remove").startswith("removed")


@pytest.mark.parametrize(
    "load", ["ingest-stations --run-time 2027-01-03T11:00", "stream raw_status"]
)
def test_landed_documents_propagate_through_raw_status_to_live_tables(
    run, warehouse, load
):
    with mock.patch.object(
        raw_tables, "datetime", mock.Mock(now=lambda tz: utc("2027-01-03T11:00"))
    ):
        run(load)
    run("stream hourly_availability")
    assert warehouse.stations.read(STATION_STATUS).count() == 1
    availability_df = live_tables.HOURLY_AVAILABILITY.store_in(warehouse).read(
        live_models.HOURLY_AVAILABILITY
    )
    assert collect_sorted_rows(
        availability_df, "station_id", "max_bikes_available"
    ) == [(1, 4)]
    assert "live_hourly_availability/hourly_availability: 0 days compacted" in run(
        "compact"
    )


def test_failure_modes_have_distinct_exit_codes(run, warehouse):
    run("test", status=1)
    run("stream nothing", status=2)
    with exclusive_run(warehouse.runs, DEFAULT_POLICY.claim_term):
        run("run", status=4)


def test_job_requires_destination(spark):
    assert main(["build"], spark) == 2
