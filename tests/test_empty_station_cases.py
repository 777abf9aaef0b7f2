"""Tests for the train/test split of the empty-station model's examples."""

from unittest import mock

from spokeflow.functions.clock import utc
from spokeflow.learning import prediction
from tests.frames import make_df, make_hourly_status_df


def test_backtest_joins_only_post_split_hours_without_dropping_any(spark, warehouse):
    status_df = make_hourly_status_df(spark, stations=3, runs=72)
    weather_df = make_df(spark, "weather", [])
    with mock.patch.object(
        prediction, "_with_routine", wraps=prediction._with_routine
    ) as join_spy:
        predictions_df = prediction.backtest_empty_stations(
            warehouse.models, status_df, weather_df, utc("2026-11-03T00:30")
        )
    assert (predictions_df.count(), join_spy.call_count) == (3 * 24, 1)
