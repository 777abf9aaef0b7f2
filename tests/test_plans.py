"""Test failure handling in the model build and the hourly run."""

import time
from datetime import timedelta
from unittest import mock

import pytest

from spokeflow.functions.clock import utc
from spokeflow.plans import hourly
from spokeflow.plans.hourly import RunPolicy, run_hourly
from spokeflow.plans.lease import (
    ACTIVE_RUN,
    HELD_UNTIL,
    LAST_RUN,
    RunInProgressError,
    exclusive_run,
)
from spokeflow.sinks.table import Table
from spokeflow.sources.landing import LandingZone
from tests.frames import Stopped

RUN_TIME = utc("2027-01-04T06:00")
NO_RETRY_DELAY_POLICY = RunPolicy(retry_delay=timedelta(0))


@pytest.fixture
def steps():
    """Patch the hourly run's steps with mocks that record their calls."""
    step_names = [
        "ingest_stations",
        "ingest_weather",
        "take_snapshot",
        "build_all",
        "run_tests",
    ]
    mock_steps = mock.Mock()
    with mock.patch.multiple(
        hourly, **{name: getattr(mock_steps, name) for name in step_names}
    ):
        yield mock_steps


def run(warehouse, tmp_path):
    with mock.patch.object(warehouse, "read"):
        return run_hourly(
            warehouse,
            LandingZone(warehouse.spark, str(tmp_path / "landing")),
            RUN_TIME,
            NO_RETRY_DELAY_POLICY,
        )


def test_steps_run_in_order_and_failed_step_succeeds_on_retry(
    warehouse, tmp_path, steps
):
    steps.take_snapshot.side_effect = [Stopped(), Stopped(), None]
    run(warehouse, tmp_path)
    called_steps = [name for name, _, _ in steps.method_calls]
    assert sorted(called_steps[:2]) == ["ingest_stations", "ingest_weather"]
    assert called_steps[2:] == [*["take_snapshot"] * 3, "build_all", "run_tests"]
    assert warehouse.runs.snapshot().notes[LAST_RUN]["outcome"] == "passed"


def test_exhausted_retries_fail_run_but_other_ingestion_completes(
    warehouse, tmp_path, steps
):
    steps.ingest_weather.side_effect = Stopped
    with pytest.raises(Stopped):
        run(warehouse, tmp_path)
    run_metadata = warehouse.runs.snapshot().notes
    assert (run_metadata[ACTIVE_RUN], run_metadata[LAST_RUN]["outcome"]) == (
        None,
        "failed",
    )
    assert run_metadata[LAST_RUN]["steps"] == {
        "ingest_stations": {"tries": 1, "succeeded": True},
        "ingest_weather": {"tries": 3, "succeeded": False},
    }


def test_active_run_renews_lease_and_blocks_concurrent_runs(warehouse, tmp_path, steps):
    with exclusive_run(warehouse.runs, term=timedelta(seconds=3)):
        time.sleep(3.5)
        with pytest.raises(RunInProgressError):
            run(warehouse, tmp_path)
    assert not steps.method_calls


def test_lease_of_killed_run_expires(warehouse, tmp_path, steps):
    with warehouse.runs.change() as txn:
        txn.notes |= {ACTIVE_RUN: "killed", HELD_UNTIL: "2020-01-01T00:00"}
    run(warehouse, tmp_path)
    assert warehouse.runs.snapshot().notes[LAST_RUN]["outcome"] == "passed"
