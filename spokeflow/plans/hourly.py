"""The hourly pipeline: ingest both feeds, snapshot the stations, rebuild the models, and run the data tests."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import TypeVar

from spokeflow.history.jobs import take_snapshot
from spokeflow.ingestion.intake import ingest_stations, ingest_weather
from spokeflow.models.star import DEFAULT_HOURS, HourRange
from spokeflow.plans.build import build_all, model_graph
from spokeflow.plans.lease import exclusive_run
from spokeflow.plans.refresh import refresh_models, read_refreshed_models
from spokeflow.quality.data_tests import Models, SuiteResult, run_tests
from spokeflow.session import run_concurrently
from spokeflow.sources.landing import LandingZone
from spokeflow.warehouse import Warehouse

logger = logging.getLogger(__name__)

_Result = TypeVar("_Result")


@dataclass(frozen=True)
class RunPolicy:
    """Retry count and delay for failed steps, and how long a run's lease lasts without renewal."""

    retries: int = 2
    retry_delay: timedelta = timedelta(minutes=5)
    claim_term: timedelta = timedelta(minutes=10)


DEFAULT_POLICY = RunPolicy()


def run_hourly(
    warehouse: Warehouse,
    zone: LandingZone,
    run_time: datetime,
    policy: RunPolicy = DEFAULT_POLICY,
    hours: HourRange = DEFAULT_HOURS,
    incremental: bool = False,
) -> SuiteResult:
    """Run the pipeline once and return the data test results.

    Every step is idempotent, so a retry or a restart simply starts over. A step that exhausts its retries
    aborts the run. Test failures do not raise, because the tables have already been written.
    With `incremental`, only the daily partitions affected by new data are rebuilt and retested, but the
    test results still cover all partitions.
    """

    def run_station_ingestion() -> None:
        ingest_stations(warehouse.stations, zone, run_time)

    def run_weather_ingestion() -> None:
        ingest_weather(warehouse.weather, zone)

    def snapshot_stations() -> None:
        take_snapshot(
            warehouse.history, warehouse.read("station_information"), run_time, zone
        )

    def build_models() -> Models:
        if incremental:
            refresh_models(warehouse, hours)
            return read_refreshed_models(warehouse)
        return build_all(warehouse.models, model_graph(warehouse, hours)).built

    with exclusive_run(warehouse.runs, policy.claim_term) as run_record:
        run_record |= {
            "run_time": run_time.isoformat(),
            "outcome": "failed",
            "steps": {},
        }
        run_step = partial(_run_step, policy, run_record["steps"])
        run_concurrently(
            warehouse.spark,
            lambda: run_step("ingest_stations", run_station_ingestion),
            lambda: run_step("ingest_weather", run_weather_ingestion),
        )
        run_step("snapshot", snapshot_stations)
        models = run_step("build_models", build_models)
        result = run_step("data_tests", lambda: run_tests(warehouse.quality, models))
        run_record["outcome"] = "passed" if result.passed else "tests_failed"
    return result


def _run_step(
    policy: RunPolicy, steps: dict[str, dict], name: str, action: Callable[[], _Result]
) -> _Result:
    """Run a step, retrying according to the policy, and record its progress in `steps`."""
    progress = steps[name] = {"tries": 0, "succeeded": False}
    while True:
        progress["tries"] += 1
        try:
            result = action()
        except Exception:
            if progress["tries"] > policy.retries:
                raise
            logger.exception(
                "step %s failed; trying again in %s", name, policy.retry_delay
            )
            time.sleep(policy.retry_delay.total_seconds())
        else:
            progress["succeeded"] = True
            return result
