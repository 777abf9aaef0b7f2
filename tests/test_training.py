"""Test that training attaches the baseline to its examples without a join."""

from spokeflow.learning import prediction
from tests.frames import collect_multiset, make_df, make_hourly_status_df


def test_fitted_examples_include_stored_baseline(spark, warehouse):
    examples_df = prediction.cases(
        make_hourly_status_df(spark, stations=3, runs=100),
        make_df(spark, "weather", []),
        1,
    )
    with warehouse.models.change() as txn:
        fitted_df = prediction.train(txn, prediction.NEXT_HOUR_CHANGE, examples_df)
        baseline_df = txn.read(prediction.BASELINE)
        assert fitted_df.count() == 3 * 99
        assert collect_multiset(
            fitted_df.select(baseline_df.columns).distinct()
        ) == collect_multiset(baseline_df)
