"""Live alert tables for conditions that an operator should investigate."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lead

from spokeflow.functions import clock
from spokeflow.operators.joins import lookup_join, semi_join
from spokeflow.operators.rows import collect_distinct_days
from spokeflow.quality.checks import outside_capacity
from spokeflow.sinks.intervals import IntervalTable
from spokeflow.sinks.merge import read_overlapping_days, upsert
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Transaction, Snapshot
from spokeflow.sinks.table import Table
from spokeflow.streaming.job import StreamJob
from spokeflow.streaming.lateness import drop_late_rows

logger = logging.getLogger(__name__)

CAPACITY_ALERTS = Table("capacity_alerts", day_of="snapshot_hour")
# A period of continuous reporting stays open until the station resumes after the following gap.
REPORTING_PERIODS = IntervalTable(
    "reporting_periods",
    "station_id bigint, first_seen timestamp, last_seen timestamp, resumed_at timestamp, fell_silent boolean",
    end="resumed_at",
)

_ALERT_KEY = ["station_id", "snapshot_hour"]


def capacity_alerts(status: DataFrame, stations: DataFrame) -> StreamJob:
    """Emit one alert per station and hour in which a bike count was negative or above capacity."""
    capacities = stations.groupBy("station_id").agg(F.max("capacity").alias("capacity"))

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        violations = lookup_join(batch, capacities, "station_id", "inner").filter(
            outside_capacity()
        )
        row_alerts = violations.select(
            "station_id",
            clock.truncate_to_utc_hour("ingested_at").alias("snapshot_hour"),
            "capacity",
            col("ingested_at").alias("first_at"),
            col("num_bikes_available").alias("min_bikes"),
            col("num_bikes_available").alias("max_bikes"),
        )
        new_alerts = materialize(_merge_alerts(row_alerts))
        existing = semi_join(
            read_overlapping_days(txn, CAPACITY_ALERTS, new_alerts),
            new_alerts,
            _ALERT_KEY,
        )
        upsert(
            txn,
            CAPACITY_ALERTS,
            _merge_alerts(existing.unionByName(new_alerts)),
            _ALERT_KEY,
            replacing=new_alerts,
        )
        if alert_count := new_alerts.count():
            logger.warning(
                "bike counts outside capacity in %d station hours", alert_count
            )

    return StreamJob(
        drop_late_rows(status).select(
            "station_id", "ingested_at", "num_bikes_available"
        ),
        process_batch,
    )


def silent_stations(
    status: DataFrame, silent_after: int = 6 * clock.MICROS_PER_HOUR
) -> StreamJob:
    """Detect reporting gaps longer than `silent_after` microseconds, including ongoing ones.

    The job stores each station's periods of continuous reporting rather than individual reports. A delayed
    report extends or merges periods, and the gaps are the intervals between them. Gaps that ended before
    the day of a batch's oldest report are not rewritten.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        # Pre-aggregating into buckets of length `silent_after` is safe: a longer gap cannot fit inside one.
        time_bucket = clock.period_number("ingested_at", silent_after).alias("stretch")
        bucket_bounds = batch.groupBy("station_id", time_bucket).agg(
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
        periods = materialize(bucket_bounds.drop("stretch"), txn.spark)

        def merge_new_periods(existing: DataFrame) -> DataFrame:
            merged = _merge_periods(
                existing.select(*periods.columns).unionByName(periods), silent_after
            )
            return _with_silence_flags(materialize(merged), silent_after)

        REPORTING_PERIODS.update(
            txn,
            min(collect_distinct_days(periods, "first_seen"), default=date.max),
            merge_new_periods,
        )

    reports = (
        drop_late_rows(status)
        .filter(col("station_id").isNotNull())
        .select("station_id", "ingested_at")
    )
    return StreamJob(reports, process_batch)


def silences(snapshot: Snapshot) -> DataFrame:
    """Return the reporting gaps stored by `silent_stations`. `resumed_at` is null for an ongoing gap."""
    return (
        REPORTING_PERIODS.read(snapshot)
        .filter("fell_silent")
        .select("station_id", "last_seen", "resumed_at")
    )


def _merge_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(*_ALERT_KEY).agg(
        F.max("capacity").alias("capacity"),
        F.min("first_at").alias("first_at"),
        F.min("min_bikes").alias("min_bikes"),
        F.max("max_bikes").alias("max_bikes"),
    )


def _merge_periods(periods: DataFrame, silent_after: int) -> DataFrame:
    station_window = Window.partitionBy("station_id").orderBy("first_seen", "last_seen")
    previous_end = F.max("last_seen").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = periods.withColumn(
        "follows_silence",
        clock.micros_between(previous_end, "first_seen") > silent_after,
    )
    return (
        flagged.withColumn("period", count_if("follows_silence").over(station_window))
        .groupBy("station_id", "period")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .drop("period")
    )


def _with_silence_flags(periods: DataFrame, silent_after: int) -> DataFrame:
    resumed_at = lead("first_seen").over(
        Window.partitionBy("station_id").orderBy("first_seen")
    )
    latest_report = periods.agg(F.max("last_seen")).scalar()
    gap_micros = clock.micros_between(
        "last_seen", coalesce("resumed_at", latest_report)
    )
    return periods.withColumn("resumed_at", resumed_at).withColumn(
        "fell_silent", gap_micros > silent_after
    )
