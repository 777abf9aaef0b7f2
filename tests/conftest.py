"""Fixtures for the shared Spark session and the test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spokeflow import settings
from spokeflow.session import build_session
from spokeflow.sinks.scratch import temporary_scratch
from spokeflow.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables

# Force small inputs to use the query plans intended for large datasets.
LARGE_SCALE_PLAN_CONF = {
    settings.BROADCAST_THRESHOLD: "-1",
    settings.HOT_KEY_ROWS: "20",
    settings.CROWDED_CELL_POINTS: "16",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with a large, fractional-hour UTC offset to catch results that depend on the time zone.

    Failed tasks are retried once to mimic cluster behaviour.
    """
    session = build_session(
        "local[*, 2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("databases")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def scratch(spark: SparkSession) -> Iterator[None]:
    with temporary_scratch(spark):
        yield


@pytest.fixture
def large_scale_plans(spark: SparkSession) -> Iterator[None]:
    with settings.overridden(spark, LARGE_SCALE_PLAN_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("large_scale_plans")


def get_test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
