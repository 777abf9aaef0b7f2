"""Completeness monitors for the ingested history. Status is aggregated to hourly grain first."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)

from spokeflow.functions import clock
from spokeflow.functions.aggregates import sum_or_zero
from spokeflow.operators.hours import (
    running_total,
    hour_range_columns,
    group_consecutive_hours,
    with_hours_to_next,
    fill_missing_hours,
)
from spokeflow.operators.rows import union_all

# Lookback windows the forecast request has used, in days. The last is the provider's maximum.
LOOK_BACKS = (0, 4, 92)


def missed_hours(status: DataFrame) -> DataFrame:
    """Return the ranges of consecutive hours in which nothing was ingested."""
    before_gap = with_hours_to_next(_rows_per_hour(status)).filter("hours_to_next > 1")
    return before_gap.select(
        hour_range_columns(col("hour") + 1, col("hour") + col("hours_to_next") - 1)
    )


def completeness_by_hour(status: DataFrame) -> DataFrame:
    """Compare reporting and expected stations per hour. A station is expected from its first report to its last.

    The expected count is a running total of station starts and ends, which avoids generating every station-hour.
    """
    non_null_status = status.filter(col("station_id").isNotNull())
    reports = non_null_status.select(
        "station_id", clock.hour_number("ingested_at").alias("hour")
    )
    active_ranges = reports.groupBy("station_id").agg(
        array(F.min("hour"), F.max("hour")).alias("ends")
    )
    boundaries = active_ranges.select(posexplode("ends").alias("is_last", "hour"))
    hourly = union_all([reports.distinct(), boundaries]).groupBy("hour")
    counts = hourly.agg(
        count("station_id").alias("seen"),
        count_if(col("is_last") == 0).alias("starting"),
        count_if(col("is_last") == 1).alias("ending"),
    )
    expected = running_total(col("starting") - col("ending")) + col("ending")
    series = fill_missing_hours(counts).select(
        clock.hour_start(col("hour")).alias("snapshot_hour"),
        expected.alias("expected"),
        "seen",
    )
    return series.withColumn("completeness", try_divide("seen", "expected"))


def weather_gaps(
    status: DataFrame, weather: DataFrame, look_back: int = max(LOOK_BACKS)
) -> DataFrame:
    """Return hour ranges with no temperature, with the affected snapshot count and the days left to backfill."""
    weather_hours = weather.filter(col("temperature_2m").isNotNull()).select(
        clock.hour_number("time").alias("hour")
    )
    gaps = fill_missing_hours(_rows_per_hour(status)).join(
        weather_hours.distinct(), "hour", "left_anti"
    )
    latest_date = status.agg(clock.utc_date(F.max("ingested_at"))).scalar()
    days_left = look_back - datediff(latest_date, clock.utc_date("first_hour"))
    return group_consecutive_hours(
        gaps, sum_or_zero("snapshots").alias("snapshots")
    ).withColumn("days_left", days_left)


def coverage_by_look_back(
    status: DataFrame, weather: DataFrame, look_backs: Sequence[int] = LOOK_BACKS
) -> DataFrame:
    """For each lookback window, return the share of snapshots that would have weather if every fetch had used it."""
    days_back = datediff(clock.utc_date("ingested_at"), clock.utc_date("time"))
    min_look_backs = weather.groupBy(clock.hour_number("time").alias("hour")).agg(
        F.min(days_back).alias("needed")
    )
    metrics = (
        struct(
            lit(days).alias("past_days"),
            sum_or_zero("snapshots").alias("total_rows"),
            sum_or_zero(when(col("needed") <= days, col("snapshots"))).alias(
                "matched_rows"
            ),
        )
        for days in look_backs
    )
    summary = (
        _rows_per_hour(status)
        .join(min_look_backs, "hour", "left")
        .agg(array(*metrics).alias("figures"))
    )
    return summary.select(inline("figures")).withColumn(
        "coverage", try_divide("matched_rows", "total_rows")
    )


def load_delays(
    status: DataFrame, late_threshold_us: int = clock.MICROS_PER_DAY
) -> DataFrame:
    """Return daily load latency in microseconds, which shows how long an incremental job must wait for late data.

    The percentiles come from a mergeable sketch and have a rank error of at most 0.05%.
    """
    delay = clock.micros_between("ingested_at", "loaded_at")
    percentiles = percentile_approx(delay, [0.5, 0.95, 0.99], accuracy=2_000)
    return status.groupBy(clock.utc_date("ingested_at").alias("ingested_day")).agg(
        count("*").alias("snapshots"),
        count_if(delay > late_threshold_us).alias("late_rows"),
        F.max(delay).alias("max_us"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(("p50_us", "p95_us", "p99_us"))
        ),
    )


def _rows_per_hour(status: DataFrame) -> DataFrame:
    return status.groupBy(clock.hour_number("ingested_at").alias("hour")).agg(
        count("*").alias("snapshots")
    )
