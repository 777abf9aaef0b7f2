"""Upserts into day-partitioned tables. The merge key must include the partitioning timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from spokeflow.functions.clock import is_on_days
from spokeflow.operators.joins import semi_join, anti_join
from spokeflow.operators.rows import keep_first
from spokeflow.sinks.store import Transaction, Snapshot
from spokeflow.sinks.table import Table


def read_overlapping_days(snapshot: Snapshot, table: Table, df: DataFrame) -> DataFrame:
    """Read the table's partitions for the days present in `df`, with the same columns as `df`."""
    return snapshot.read_like(
        table, df, table.days_in(df) if snapshot.has(table) else None
    )


def find_superseding_rows(
    snapshot: Snapshot,
    table: Table,
    incoming: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Return the first incoming row per key by `order_by`, provided it also sorts before the existing row.

    Rows that are already stored are not returned, which makes loads idempotent.
    """
    existing = read_overlapping_days(snapshot, table, incoming).withColumn(
        "_offered", lit(False)
    )
    candidates = existing.unionByName(incoming.withColumn("_offered", lit(True)))
    return (
        keep_first(candidates, key, [*order_by, "_offered"])
        .filter("_offered")
        .drop("_offered")
    )


def upsert(
    txn: Transaction,
    table: Table,
    incoming: DataFrame,
    key: Sequence[str],
    replacing: DataFrame | None = None,
) -> None:
    """Upsert `incoming` into the table, replacing existing rows with the same key.

    Only day partitions with a matching key are rewritten; rows for other days are appended.
    `replacing` lists the keys to delete when some of them have no incoming rows. The DataFrame that supplies
    the keys is evaluated three times, so it should be cheap to compute.
    """
    if not txn.has(table):
        txn.append(table, incoming)
        return
    keys = (incoming if replacing is None else replacing).select(*key)
    overlapping_days = set(table.days_in(keys)).intersection(txn.days(table))
    existing_keys = txn.read_like(table, keys, overlapping_days)
    days = table.days_in(
        semi_join(
            existing_keys, keys.filter(is_on_days(table.day_of, overlapping_days)), key
        )
    )
    retained = anti_join(
        txn.read_like(table, incoming, days),
        keys.filter(is_on_days(table.day_of, days)),
        key,
    )
    txn.replace_days(table, retained.unionByName(incoming), days)
