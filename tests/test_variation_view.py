"""Test that the variation view matches the model and that unused computations are pruned from its plan."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from spokeflow.functions.clock import truncate_to_utc_hour
from spokeflow.models.variation import snapshot_variation, variation_view_sql
from tests.frames import collect_multiset, make_df, get_query_plan, make_status_row


def test_view_matches_model_across_days_and_count_needs_no_window_or_join(
    spark, capsys
):
    bike_counts = [
        ("01T08", 3),
        ("01T23", None),
        ("01T23", 5),
        ("01T23", 5),
        ("02T00", 1),
        ("02T09", None),
        ("05T10", 2),
    ]
    rows = [
        make_status_row(station_id, f"2026-11-{at}:00", bikes)
        for station_id in (None, 0, 1)
        for at, bikes in bike_counts
    ]
    status_df = make_df(spark, "station_status", rows)
    view_df = spark.sql(
        variation_view_sql("{staged}"),
        staged=status_df.withColumn(
            "snapshot_hour", truncate_to_utc_hour("ingested_at")
        ),
    )
    assert collect_multiset(view_df) == collect_multiset(snapshot_variation(status_df))
    plan = get_query_plan(view_df.agg(count("*"), F.max("ingested_at")), capsys)
    assert "Window" not in plan and "Join" not in plan
