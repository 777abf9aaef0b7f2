"""Tests for broadcast join eligibility based on measured DataFrame size."""

from spokeflow import settings
from spokeflow.operators.joins import fits_broadcast


def test_broadcast_size_may_exceed_default_threshold_but_not_lowered_threshold(spark):
    assert fits_broadcast(spark.range(1_000_000))
    assert not fits_broadcast(spark.range(10_000_000))
    with settings.overridden(spark, {settings.BROADCAST_THRESHOLD: "5m"}):
        assert not fits_broadcast(spark.range(1_000_000))
