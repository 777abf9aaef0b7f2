"""Test that jobs tune their partition sizes and restore the session config afterwards."""

from spokeflow import settings

SPLIT = "spark.sql.files.maxPartitionBytes"
MERGED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_transaction_caps_large_partition_sizes_and_keeps_small_ones(spark, warehouse):
    with settings.overridden(spark, {SPLIT: "1g", MERGED: "2m"}):
        with warehouse.models.change():
            assert (spark.conf.get(SPLIT), spark.conf.get(MERGED)) == ("16m", "2m")
        assert (spark.conf.get(SPLIT), spark.conf.get(MERGED)) == ("1g", "2m")


def test_overlapping_contexts_restore_session_config_on_last_exit(spark):
    session = spark.newSession()
    first_context = settings.tuned(session)
    second_context = settings.tuned(session)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert session.conf.get(SPLIT) == "16m"
    assert session.conf.get(SPLIT, None) is None
