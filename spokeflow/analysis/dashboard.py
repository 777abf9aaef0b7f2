"""Metrics for the weather and usage dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    date_sub,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    try_divide,
    unix_micros,
    weekday,
    when,
)

from spokeflow.functions import clock
from spokeflow.functions.aggregates import sum_or_zero
from spokeflow.models.forecasts import with_first_forecast
from spokeflow.models.readings import hourly_levels
from spokeflow.operators.rows import combine_totals
from spokeflow.sinks.table import Table

DAILY_SKETCHES = Table("daily_sketches")

# 2^14 registers give a standard error of 0.8% in about 8 KB.
_SKETCH_PRECISION = 14


def compute_bikes_per_local_hour(status: DataFrame) -> DataFrame:
    """Compute mean available bikes by local hour of day, both over all rows and as a mean of per-run means."""
    runs = status.groupBy("ingested_at").agg(
        count("*").alias("snapshots"),
        count("num_bikes_available").alias("counts"),
        F.sum("num_bikes_available").alias("bikes"),
    )
    return runs.groupBy(
        clock.hour_of_day(clock.to_local_time("ingested_at")).alias("heure")
    ).agg(
        count("*").alias("runs"),
        F.sum("snapshots").alias("snapshots"),
        try_divide(F.sum("bikes"), F.sum("counts")).alias("mean_bikes"),
        avg(try_divide("bikes", "counts")).alias("mean_of_runs"),
    )


def compute_volume_metrics(status: DataFrame) -> DataFrame:
    """Return a single row of exact ingestion volume metrics.

    Runs, days and stations are counted in separate single-column aggregations; three distinct
    counts in one aggregation would triple the row count before the shuffle.
    """
    runs = status.groupBy("ingested_at").agg(count("*").alias("snapshots"))
    daily_totals = runs.groupBy(clock.local_date("ingested_at").alias("day")).agg(
        count("*").alias("runs"),
        F.sum("snapshots").alias("snapshots"),
        F.min("ingested_at").alias("first_run"),
        F.max("ingested_at").alias("last_run"),
    )
    overall_totals = daily_totals.agg(
        sum_or_zero("runs").alias("runs"),
        sum_or_zero("snapshots").alias("snapshots"),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
        datediff(F.max("day"), F.min("day")).alias("n_days"),
        count("*").alias("days_with_data"),
    )
    metrics = combine_totals(
        overall_totals, status.agg(count_distinct("station_id").alias("stations"))
    )
    return metrics.select(
        "runs",
        "stations",
        "snapshots",
        "first_run",
        "last_run",
        "n_days",
        "days_with_data",
    )


def build_availability_series(
    status: DataFrame, weather: DataFrame, smoothing_hours: int = 24
) -> DataFrame:
    """Build an hourly series of network-wide mean availability, its trailing moving average, and temperature.

    Each hourly value is exploded into every window that contains it, which avoids a global sort.
    """
    hourly = (
        hourly_levels(status)
        .groupBy("snapshot_hour")
        .agg(count("*").alias("n"), avg("level").alias("mean"))
    )
    exploded = hourly.withColumn(
        "age", explode(sequence(lit(0), lit(smoothing_hours - 1)))
    )
    is_current_hour = col("age") == 0
    target_hour = clock.hour_start(
        clock.hour_number("snapshot_hour") + col("age")
    ).alias("snapshot_hour")
    series = exploded.groupBy(target_hour).agg(
        F.max(when(is_current_hour, col("n"))).alias("stations"),
        F.max(when(is_current_hour, col("mean"))).alias("mean_bikes"),
        avg("mean").alias(f"mean_bikes_{smoothing_hours}h"),
    )
    series_with_weather = with_first_forecast(
        series.filter("stations is not null"), weather, "snapshot_hour"
    )
    return series_with_weather.select(
        *series.columns, col("temperature_2m").alias("temperature")
    )


def daily_sketches(status: DataFrame) -> DataFrame:
    """Compute the row count and mergeable HyperLogLog sketches of stations and runs for each UTC day."""
    return status.groupBy(clock.utc_date("ingested_at").alias("day")).agg(
        count("*").alias("snapshots"),
        hll_sketch_agg("station_id", _SKETCH_PRECISION).alias("stations"),
        hll_sketch_agg(unix_micros("ingested_at"), _SKETCH_PRECISION).alias("runs"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations and runs per day, per week and overall by merging the daily sketches."""
    week_start = date_sub("day", weekday("day"))
    period_starts = create_map(
        lit("day"), col("day"), lit("week"), week_start, lit("all"), lit(None)
    )
    return (
        sketches.select("*", explode(period_starts).alias("grain", "start"))
        .groupBy("grain", "start")
        .agg(
            coalesce("start", F.min("day")).alias("period_start"),
            F.sum("snapshots").alias("snapshots"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("stations", "runs")
            ),
        )
        .drop("start")
    )
