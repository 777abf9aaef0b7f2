"""Test that the neighbour search can prefilter candidate pairs from coordinates alone."""

from pyspark.sql.functions import col

from spokeflow.functions.geo import great_circle_m, may_be_within
from tests.frames import make_df, collect_sorted_rows


def test_prefilter_has_no_false_negatives_at_poles_and_antimeridian(spark):
    lats = (-90.0, -89.996, 0.0, 0.008, 60.0, 89.992, 89.999)
    lons = (-180.0, -179.995, 0.0, 0.008, 0.017, 100.0, 179.999)
    points_df = make_df(
        spark, "lat double, lon double", [(lat, lon) for lat in lats for lon in lons]
    )
    pairs_df = points_df.crossJoin(points_df.toDF("other_lat", "other_lon"))
    coord_cols = [*map(col, pairs_df.columns)]
    result = pairs_df.select(
        great_circle_m(*coord_cols) <= 1000, may_be_within(*coord_cols, 1000)
    ).distinct()
    assert collect_sorted_rows(result) == [(False, False), (False, True), (True, True)]
