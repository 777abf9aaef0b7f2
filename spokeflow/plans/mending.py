"""Repair a station version history that fails validation, and rebuild the star schema from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, desc_nulls_first, isnull, lit

from spokeflow.history.versions import VERSION_KEY
from spokeflow.maintenance.verification import VerificationError
from spokeflow.models import star
from spokeflow.operators.rows import count_copies, keep_first, union_all
from spokeflow.operators.timeline import Timeline
from spokeflow.session import run_concurrently
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Store
from spokeflow.sinks.table import Table
from spokeflow.warehouse import STATION_VERSIONS

# Stores each distinct removed row once, with the number of removed occurrences in `copies`.
REMOVED_VERSIONS = Table("station_versions_removed")
LATEST_REPAIR = Table("latest_mending")


def repair_version_history(store: Store) -> DataFrame:
    """Deduplicate versions by station and start time, make their intervals contiguous, and return them with `old_valid_to`.

    Duplicates are resolved by highest capacity, then greatest name, then latest `valid_to`. Rows with a null
    `station_id` are removed. Nothing is committed unless every station has exactly one open version.
    """
    with store.change() as txn:
        history_df = txn.read(STATION_VERSIONS)
        order_by = [
            desc("capacity"),
            desc("name"),
            desc_nulls_first("valid_to"),
            "scd_id",
            *history_df.columns,
        ]
        deduped_df = materialize(
            keep_first(
                history_df.filter(col("station_id").isNotNull()), VERSION_KEY, order_by
            )
        )
        signed_counts_df = union_all(
            [count_copies(history_df), deduped_df.withColumn("copies", lit(-1))]
        )
        removed_df = (
            signed_counts_df.groupBy(*history_df.columns)
            .agg(F.sum("copies").alias("copies"))
            .filter("copies > 0")
        )
        renamed_df = deduped_df.withColumnRenamed("valid_to", "old_valid_to")
        txn.replace(
            LATEST_REPAIR,
            Timeline.measure(deduped_df, *VERSION_KEY).with_next_time(
                renamed_df, "valid_to"
            ),
        )

        repaired_df = txn.read(LATEST_REPAIR)
        open_counts_df = repaired_df.groupBy("station_id").agg(
            count_if(isnull("valid_to")).alias("open")
        )
        *_, is_valid = run_concurrently(
            store.spark,
            lambda: txn.replace(
                STATION_VERSIONS, repaired_df.select(*history_df.columns)
            ),
            lambda: txn.append(REMOVED_VERSIONS, removed_df),
            open_counts_df.filter("open != 1").isEmpty,
        )
        if not is_valid:
            raise VerificationError(
                "the mended history has a station without exactly one open version"
            )
    return repaired_df


def rebuild_star(
    store: Store, status_df: DataFrame, versions_df: DataFrame, hours: star.HourRange
) -> DataFrame:
    """Rebuild the station dimension and fact table, and return the facts. Commit only if fact and status row counts match."""
    with store.change() as txn:
        txn.replace(star.DIM_STATION, star.station_dimension(versions_df))
        txn.replace(
            star.FCT_STATION_SNAPSHOT,
            star.snapshot_facts(status_df, txn.read(star.DIM_STATION), hours),
        )
        facts_df = txn.read(star.FCT_STATION_SNAPSHOT)
        if facts_df.count() != status_df.count():
            raise VerificationError("the versions still multiply the facts")
    return facts_df
