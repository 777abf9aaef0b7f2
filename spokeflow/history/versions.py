"""Build SCD Type 2 versions from full loads of the station list.

A *load* is the full list captured at one point in time (`captured_at`). A station gets a new version when
its name or capacity changes. Other changes, and a station's absence from a load, do not affect the history.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from spokeflow.functions.clock import timestamp_literal
from spokeflow.functions.keys import version_key
from spokeflow.operators.joins import lookup_join, semi_join
from spokeflow.operators.rows import keep_first, union_all
from spokeflow.operators.timeline import Timeline
from spokeflow.sinks.scratch import materialize
from spokeflow.sources.schemas import STATION_ATTRIBUTES

TRACKED_COLUMNS = ("name", "capacity")
VERSION_KEY = ("station_id", "valid_from")
MERGE_FLAG_COLUMNS = ("merged_here", "ended_here")

_LOAD_KEY = ("station_id", "captured_at")


def find_rejected_rows(
    loads_df: DataFrame, compare_cols: Sequence[str] = STATION_ATTRIBUTES
) -> DataFrame:
    """Return the distinct rows rejected from the history, each with a `reason`.

    A station is excluded from a load if its rows in that load conflict on any of `compare_cols`.
    """
    distinct_df = loads_df.select(*_LOAD_KEY, *STATION_ATTRIBUTES).distinct()
    conflicts_df = _deduplicate_by_load_key(loads_df, compare_cols).filter("_conflict")
    return union_all(
        [
            distinct_df.filter(col("station_id").isNull()).withColumn(
                "reason", lit("no_station_id")
            ),
            semi_join(distinct_df, conflicts_df, _LOAD_KEY).withColumn(
                "reason", lit("conflicting_rows")
            ),
        ]
    )


def build_versions(
    loads_df: DataFrame, compare_cols: Sequence[str] = STATION_ATTRIBUTES
) -> DataFrame:
    """Build the version history from only the given loads, regardless of their arrival order."""
    timeline = Timeline.measure(loads_df, *_LOAD_KEY)
    valid_df = _deduplicate_by_load_key(loads_df, compare_cols).filter("not _conflict")
    with_previous_df = timeline.with_previous(valid_df, TRACKED_COLUMNS)
    changes_df = with_previous_df.filter(
        ~col("previous").eqNullSafe(struct(*TRACKED_COLUMNS))
    ).drop("previous")
    return (
        timeline.with_next_time(changes_df, "valid_to")
        .withColumnRenamed("captured_at", "valid_from")
        .select(
            version_key().alias("scd_id"),
            "station_id",
            *STATION_ATTRIBUTES,
            "valid_from",
            "valid_to",
        )
    )


def apply_loads(
    history_df: DataFrame,
    loads_df: DataFrame,
    compare_cols: Sequence[str] = STATION_ATTRIBUTES,
) -> DataFrame:
    """Merge a batch of loads into the history, with the same result as merging them sequentially.

    No loop over the loads is needed. They are first reduced to versions, and only a station's first incoming
    version can affect the stored history. If the open version differs, it is closed at the incoming `valid_from`.
    If it matches, it is kept in place of the incoming version and takes that version's `valid_to`.
    Inserted versions are flagged `merged_here`, and existing versions closed by the merge are flagged `ended_here`.
    """
    incoming_df = materialize(build_versions(loads_df, compare_cols))
    first_versions_df = keep_first(incoming_df, ["station_id"], ["valid_from"]).select(
        "station_id",
        struct(*TRACKED_COLUMNS).alias("_values"),
        struct("valid_from", "valid_to").alias("_first"),
    )
    is_open = col("valid_to").isNull() & col("station_id").isNotNull()
    is_unchanged = struct(*TRACKED_COLUMNS) == col("_values")
    joined_df = lookup_join(history_df.filter(is_open), first_versions_df, "station_id")
    valid_to = when(is_unchanged, col("_first.valid_to")).otherwise(
        col("_first.valid_from")
    )
    redundant_keys_df = (
        joined_df.filter(is_unchanged)
        .select("station_id", "_first.valid_from")
        .distinct()
    )
    inserts_df = incoming_df.join(redundant_keys_df, list(VERSION_KEY), "left_anti")
    return union_all(
        [
            history_df.filter(~is_open),
            joined_df.withColumns(
                {"valid_to": valid_to, "ended_here": valid_to.isNotNull()}
            ).drop("_values", "_first"),
            inserts_df.withColumn("merged_here", lit(True)),
        ]
    )


def rewind_history(history_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Roll the history back to its state before any load captured at or after `cutoff` was applied."""
    retained_df = history_df.filter(col("valid_from") < timestamp_literal(cutoff))
    return retained_df.withColumn(
        "valid_to", when(col("valid_to") < timestamp_literal(cutoff), col("valid_to"))
    )


def undo_merges(history_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Roll back like `rewind_history`, but only undo changes made by `apply_loads`, keeping e.g. imported history."""
    was_inserted, was_closed = (
        col(flag).eqNullSafe(True) if flag in history_df.columns else lit(False)
        for flag in MERGE_FLAG_COLUMNS
    )
    retained_df = history_df.filter(
        ~was_inserted | (col("valid_from") < timestamp_literal(cutoff))
    )
    keep_valid_to = ~(was_inserted | was_closed) | (
        col("valid_to") < timestamp_literal(cutoff)
    )
    return retained_df.withColumn("valid_to", when(keep_valid_to, col("valid_to")))


def diff_histories(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn `old_df` into `new_df`."""

    def pack_versions(history_df: DataFrame, side: str) -> DataFrame:
        return history_df.select(
            *VERSION_KEY, struct(*TRACKED_COLUMNS, "valid_to").alias(side)
        ).distinct()

    joined_df = pack_versions(old_df, "old").join(
        pack_versions(new_df, "new"), list(VERSION_KEY), "full"
    )
    action = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    return (
        joined_df.filter(~col("old").eqNullSafe(col("new")))
        .select(
            *VERSION_KEY,
            action.alias("action"),
            coalesce("new", "old").alias("version"),
        )
        .select(*VERSION_KEY, "action", "version.*")
    )


def _deduplicate_by_load_key(
    loads_df: DataFrame, compare_cols: Sequence[str]
) -> DataFrame:
    """Return one row per station and load, with `_conflict` set if its rows differ on `compare_cols`.

    These columns come first in the struct, so all rows match on them if and only if the min and max do. Both are
    partially aggregated before the shuffle, so duplicate rows add no shuffle cost.
    """
    attributes = struct(
        *compare_cols,
        *(name for name in STATION_ATTRIBUTES if name not in compare_cols),
    )
    valid_df = loads_df.filter(col("station_id").isNotNull())
    min_max_df = valid_df.groupBy(*_LOAD_KEY).agg(
        F.min(attributes).alias("least"), F.max(attributes).alias("greatest")
    )
    min_values, max_values = (
        struct(*(f"{bound}.{name}" for name in compare_cols))
        for bound in ("least", "greatest")
    )
    return min_max_df.select(
        *_LOAD_KEY, "least.*", (min_values != max_values).alias("_conflict")
    )
