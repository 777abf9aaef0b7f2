"""Tests for the data models, their views and their query plans."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spokeflow import settings
from spokeflow.functions.clock import utc
from spokeflow.models import queries
from spokeflow.models.readings import with_reading_changes
from spokeflow.sources.catalog import read_table
from tests.frames import get_query_plan, collect_sorted_rows


def test_station_variation_is_sorted_by_station_and_hour(spark, awkward, either_plan):
    result = queries.station_variation(spark, awkward)
    actual_order = [
        (row["station_id"], row["snapshot_hour"])
        for row in result.toArrow().to_pylist()
    ]
    assert actual_order == collect_sorted_rows(result, "station_id", "snapshot_hour")


def test_reading_deduplication_and_lag_use_one_shuffle_and_one_sort(
    spark, small, capsys
):
    with settings.overridden(spark, {settings.HOT_KEY_ROWS: "1000000"}):
        plan = get_query_plan(
            with_reading_changes(read_table(spark, small, "station_status")), capsys
        )
    assert (plan.count(") Exchange"), plan.count(") Sort")) == (1, 1)
