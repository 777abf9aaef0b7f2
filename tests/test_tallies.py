"""Test that per-block key counts are exact and let deduplication avoid shuffling the full history."""

from spokeflow.maintenance import duplicates
from spokeflow.warehouse import STATION_STATUS
from tests.frames import (
    counting_shuffled_rows,
    make_hourly_status_df,
    collect_sorted_rows,
)


def test_deduplication_shuffles_small_fraction_of_history(spark, warehouse):
    status_df = make_hourly_status_df(spark)
    with counting_shuffled_rows(
        spark
    ) as get_shuffled_row_count, warehouse.stations.change() as txn:
        duplicates.write_deduplicated(
            txn, status_df.union(status_df.filter("station_id = 0"))
        )
        deduplicated_df = duplicates.with_original_copy_counts(
            txn.read(STATION_STATUS), txn.read(duplicates.REMOVED_ROWS)
        )
        assert collect_sorted_rows(deduplicated_df.groupBy("copies").count()) == [
            (1, 199 * 48),
            (2, 48),
        ]
        assert get_shuffled_row_count() < 1000
