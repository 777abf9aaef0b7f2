"""Tests that the duplicate check compares only rows with duplicate keys."""

from pyspark.sql.functions import col

from spokeflow.quality.checks import duplicate_snapshots
from tests.frames import (
    counting_shuffled_rows,
    make_hourly_status_df,
    collect_sorted_rows,
)


def test_detects_conflicting_duplicates_with_small_shuffle(spark):
    status_df = make_hourly_status_df(spark)
    duplicates_df = status_df.filter("station_id <= 1009").withColumn(
        "is_renting", col("station_id") == 0
    )
    with counting_shuffled_rows(spark) as get_shuffled_row_count:
        result = collect_sorted_rows(
            duplicate_snapshots(status_df.union(duplicates_df)),
            "station_id",
            "copies",
            "variants",
        )
        assert result == [(0, 2, 1)] * 48 + [(1009, 2, 2)] * 48
        assert get_shuffled_row_count() < 1000
