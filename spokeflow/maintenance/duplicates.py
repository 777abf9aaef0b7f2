"""Deduplicate the status history after ingestion runs were appended twice."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit

from spokeflow.ingestion.records import rebuild_child_tables
from spokeflow.maintenance.verification import VerificationError
from spokeflow.operators.joins import fits_broadcast
from spokeflow.operators.rows import count_copies, keep_first, union_all
from spokeflow.operators.tallies import Members
from spokeflow.session import run_concurrently
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Transaction, Store
from spokeflow.sinks.table import Table
from spokeflow.sources.schemas import STATUS_VALUES
from spokeflow.warehouse import STATION_STATUS

# Quarantine table: each distinct removed row is stored once, with the number of removed occurrences in `copies`.
REMOVED_ROWS = Table("station_status_removed")

RUN_KEY = ["ingested_at"]
KEY = ["station_id", *RUN_KEY]


def deduplicate_history(store: Store) -> list[date]:
    """Rewrite the day partitions that contain duplicate keys or null station IDs, and return their dates."""
    with store.change() as txn:
        keys = txn.read(STATION_STATUS).select(*KEY)
        invalid = union_all(
            [
                Members.of(keys, "station_id").repeated(keys, RUN_KEY),
                keys.filter("station_id is null"),
            ]
        )
        if days := STATION_STATUS.days_in(invalid):
            write_deduplicated(
                txn,
                txn.read(STATION_STATUS, days).drop(STATION_STATUS.day_column),
                days,
            )
    return days


def write_deduplicated(
    txn: Transaction, status: DataFrame, days: Collection[date] = ()
) -> None:
    """Write one status row per station and run, replacing the given days, and quarantine the remaining rows.

    The earliest loaded row is kept. Nothing is committed unless the written rows pass a uniqueness check.
    """
    valid = status.filter(col("station_id").isNotNull())
    stations = Members.of(valid, "station_id")
    duplicate_keys = materialize(stations.repeated(valid.select(*KEY), RUN_KEY))
    flagged = stations.mark(valid, duplicate_keys, RUN_KEY, "_is_repeated")
    # A shuffle join spreads each day across all tasks, so its output must be repartitioned by day.
    target_table = replace(
        STATION_STATUS,
        arrives_in_order=stations.keeps_order() and fits_broadcast(duplicate_keys),
    )
    duplicates = materialize(
        count_copies(flagged.filter("_is_repeated").drop("_is_repeated"))
    )
    sort_columns = dict.fromkeys(["loaded_at", *STATUS_VALUES, *status.columns])
    first_rows = keep_first(
        duplicates.drop("copies"), KEY, [asc_nulls_last(name) for name in sort_columns]
    )
    deduplicated = (
        flagged.filter("not _is_repeated").drop("_is_repeated").unionByName(first_rows)
    )
    copy_deltas = union_all(
        [
            duplicates,
            first_rows.withColumn("copies", lit(-1)),
            count_copies(status.filter(col("station_id").isNull())),
        ]
    )
    removed = (
        copy_deltas.groupBy(*status.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )

    run_concurrently(
        txn.spark,
        lambda: txn.replace_days(target_table, deduplicated, days),
        lambda: txn.append(REMOVED_ROWS, removed),
    )
    written = txn.read_written(STATION_STATUS)
    if (
        not stations.copies(written.select(*KEY), RUN_KEY)
        .filter("copies > 1")
        .isEmpty()
    ):
        raise VerificationError(
            "the repaired history still has a station twice in a run"
        )
    rebuild_child_tables(txn, STATION_STATUS, written, days)


def with_original_copy_counts(status: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Add `copies`, each key's row count before deduplication. Only rows that had duplicates are shuffled."""
    stations = Members.of(quarantined, "station_id")
    flagged = stations.mark(
        status,
        materialize(stations.key_set(quarantined, RUN_KEY)),
        RUN_KEY,
        "_had_rivals",
    )
    copy_counts = quarantined.groupBy(*KEY).agg((F.sum("copies") + 1).alias("copies"))
    unique = flagged.filter("not _had_rivals").withColumn(
        "copies", lit(1).cast("bigint")
    )
    return unique.unionByName(
        flagged.filter("_had_rivals").join(copy_counts.hint("merge"), KEY)
    ).drop("_had_rivals")
