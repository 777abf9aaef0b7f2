"""Tests that aggregating equivalent training examples into one counted row leaves the model unchanged."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod

from spokeflow.learning import prediction
from tests.frames import collect_multiset, make_df, make_hourly_status_df


@pytest.mark.parametrize(("weighted_from", "tolerance"), [(10**6, 1e-8), (0, 1e-2)])
def test_aggregated_and_unaggregated_examples_train_same_model(
    spark, warehouse, monkeypatch, weighted_from, tolerance
):
    monkeypatch.setattr(prediction, "_WEIGHTED_FROM_CASES", weighted_from)
    bike_count = pmod(F.hash("station_id", "ingested_at"), col("station_id") % 3 + 2)
    status_df = make_hourly_status_df(spark, stations=20, runs=1500).withColumn(
        "num_bikes_available", bike_count
    )
    examples_df = prediction.cases(status_df, make_df(spark, "weather", []), 3)
    model = prediction.EMPTY_IN_THREE_HOURS
    with warehouse.store("single").change() as unaggregated:
        prediction.train(unaggregated, replace(model, alike_in=()), examples_df)
    with warehouse.store("counted").change() as aggregated:
        row_count, example_count = (
            prediction.train(aggregated, model, examples_df)
            .agg(count("*"), F.sum("copies"))
            .first()
        )
    assert example_count == 20 * 1497 and row_count < example_count / 4
    assert collect_multiset(aggregated.read(prediction.BASELINE)) == collect_multiset(
        unaggregated.read(prediction.BASELINE)
    )
    assert aggregated.notes[prediction.COEFFICIENTS_KEY] == pytest.approx(
        unaggregated.notes[prediction.COEFFICIENTS_KEY], abs=tolerance
    )


def test_roc_auc_handles_duplicates_ties_and_boundary_probabilities(spark):
    rows = [(0.0, 0.0), (0.0, 0.0), (0.5, 0.0), (0.5, 1.0), (1.0, 1.0)]
    assert prediction._area_under_roc(
        make_df(spark, "probability double, label double", rows)
    ) == pytest.approx(5.5 / 6)
