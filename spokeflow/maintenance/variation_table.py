"""Incrementally maintain the table of readings and their variation.

A late-arriving reading changes the variation of the next reading, which may be days later, and depends on the
previous reading, which may be arbitrarily old. A refresh therefore recomputes every day from the earliest new
reading onward. It needs only one count per station from older partitions, and gets it without scanning them.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, min_by, struct, when

from spokeflow.functions.clock import (
    timestamp_literal,
    utc_midnight,
    is_on_days,
    add_micros,
)
from spokeflow.models.readings import counted
from spokeflow.models.variation import station_timeline
from spokeflow.operators.rows import union_all
from spokeflow.operators.timeline import Timeline
from spokeflow.session import run_concurrently
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Transaction
from spokeflow.sinks.table import Table

VARIATION = Table("reading_variation", day_of="ingested_at")
LATEST_READINGS = Table("latest_readings")
LATEST_CHANGES = Table("latest_changes")

_KEY = ["station_id", "ingested_at"]
_VALUES = ["loaded_at", "num_bikes_available", "bikes_snapshot_precedent", "variation"]
# Keep the earliest loaded row for each station and run, breaking ties by the lowest bike count.
_DEDUP_ORDER = ["loaded_at", "num_bikes_available"]


def refresh_variation(txn: Transaction, status: DataFrame) -> DataFrame:
    """Merge new status rows into the table, rewriting only the day partitions that change.

    Returns the inserted readings and the existing readings whose variation was updated. The result is
    only valid until the transaction ends.
    """
    incoming = counted(status).select(*_KEY, *_DEDUP_ORDER)
    if not txn.has(VARIATION):
        txn.replace(
            VARIATION,
            _with_variation(
                incoming, station_timeline(incoming).keeping_first_by(*_DEDUP_ORDER)
            ),
        )
        written = txn.read(VARIATION)
        txn.replace(LATEST_READINGS, _get_latest_readings(written))
        return _build_change_log(
            written.withColumn("old", when(lit(False), struct(*_VALUES)))
        )

    start_day = min(VARIATION.days_in(incoming), default=date.max)
    existing = txn.read(
        VARIATION, [day for day in txn.days(VARIATION) if day >= start_day]
    )
    older_readings = txn.read(LATEST_READINGS).filter(
        col("ingested_at") < timestamp_literal(utc_midnight(start_day))
    )
    recomputed = materialize(
        _recompute_variation(existing, incoming, older_readings, start_day)
    )
    days = VARIATION.days_in(
        recomputed.filter(~col("old").eqNullSafe(struct(*_VALUES)))
    )
    if days:
        run_concurrently(
            txn.spark,
            lambda: txn.replace_days(
                VARIATION,
                recomputed.filter(is_on_days("ingested_at", days)).drop("old"),
                days,
            ),
            lambda: txn.replace(
                LATEST_READINGS,
                _get_latest_readings(union_all([older_readings, recomputed])),
            ),
        )
    return _build_change_log(recomputed)


def _recompute_variation(
    existing: DataFrame, incoming: DataFrame, older_readings: DataFrame, start_day: date
) -> DataFrame:
    """Recompute the variation of all readings from `start_day` onward, keeping previously stored values in `old`."""
    start = timestamp_literal(utc_midnight(start_day))
    seed_rows = _get_previous_counts(existing, older_readings).withColumn(
        "ingested_at", add_micros(start, -1)
    )
    combined = union_all(
        [
            existing.select(*_KEY, *_DEDUP_ORDER, struct(*_VALUES).alias("old")),
            incoming,
            seed_rows,
        ]
    )
    timeline = station_timeline(union_all([existing, incoming])).keeping_first_by(
        *_DEDUP_ORDER, isnull("old")
    )
    return _with_variation(combined, timeline).filter(col("ingested_at") >= start)


def _get_previous_counts(existing: DataFrame, older_readings: DataFrame) -> DataFrame:
    """Return each station's last bike count before the recomputed date range.

    Stations with existing rows in the range use their first row's previous count; others use their latest reading.
    """
    previous_counts = existing.groupBy("station_id").agg(
        min_by("bikes_snapshot_precedent", "ingested_at").alias("num_bikes_available")
    )
    return previous_counts.dropna().unionByName(older_readings.drop("ingested_at"))


def _with_variation(df: DataFrame, timeline: Timeline) -> DataFrame:
    lagged = timeline.with_previous(df, ["num_bikes_available"])
    previous_bikes = col("previous.num_bikes_available")
    derived = {
        "bikes_snapshot_precedent": previous_bikes,
        "variation": col("num_bikes_available") - previous_bikes,
    }
    return lagged.withColumns(derived).drop("previous")


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    return readings.groupBy("station_id").agg(
        F.max("ingested_at").alias("ingested_at"),
        max_by("num_bikes_available", "ingested_at").alias("num_bikes_available"),
    )


def _build_change_log(readings: DataFrame) -> DataFrame:
    is_new = col("old").isNull()
    return readings.filter(
        is_new | ~col("old.variation").eqNullSafe(col("variation"))
    ).select(
        *_KEY,
        when(is_new, "insert").otherwise("update").alias("action"),
        "num_bikes_available",
        "variation",
        col("old.variation").alias("old_variation"),
    )
