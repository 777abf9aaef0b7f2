"""Tests that streaming deduplication tracks many rows per state store entry."""

from spokeflow.sources.landing import LandingZone
from spokeflow.streaming import live_tables, raw_tables
from tests.frames import collect_multiset, make_hourly_status_df


def test_deduplicates_across_batches_with_few_state_entries(spark, warehouse, tmp_path):
    landing_zone = LandingZone(spark, str(tmp_path / "landing"))
    table = live_tables.DISTINCT_STATUS
    status_df = make_hourly_status_df(spark, stations=2000, runs=1)
    store = table.store_in(warehouse)
    for batch_df in (
        status_df.filter("station_id % 2 = 0"),
        status_df.union(status_df),
    ):
        landing_zone.land("station_status", batch_df)
        query = table.job(landing_zone, warehouse).start(store, availableNow=True)
        query.awaitTermination()
    columns = raw_tables.DISTINCT_COLUMNS
    assert collect_multiset(
        store.read(raw_tables.DISTINCT_STATUS).select(columns)
    ) == collect_multiset(status_df.select(columns))
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 256
