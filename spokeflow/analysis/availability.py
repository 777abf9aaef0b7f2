"""Station availability and uptime metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from spokeflow.functions import clock
from spokeflow.functions.aggregates import sum_or_zero
from spokeflow.models.readings import counted, with_reading_changes
from spokeflow.models.star import join_valid_versions
from spokeflow.models.variation import station_timeline
from spokeflow.operators.joins import lookup_join
from spokeflow.operators.rows import keep_first


def find_outage_episodes(status: DataFrame) -> DataFrame:
    """Find the contiguous periods in which a station was `empty` or `full`."""
    count_cols = ["num_bikes_available", "num_docks_available"]
    readings = status.select("station_id", "ingested_at", *count_cols).dropna()
    state = (
        when(col("num_bikes_available") <= 0, "empty")
        .when(col("num_docks_available") <= 0, "full")
        .otherwise("normal")
    )
    episodes = (
        station_timeline(status)
        .keeping_first_by(*count_cols)
        .spells(readings.withColumn("state", state), "state")
    )
    return episodes.filter("state != 'normal'").select(
        "station_id", "started_at", "state", "ended_at", col("length").alias("readings")
    )


def build_hourly_grid(status: DataFrame) -> DataFrame:
    """Resample each station to one row per hour between its first and last readings, forward-filling gaps."""
    readings = counted(status).select(
        "station_id",
        "ingested_at",
        "num_bikes_available",
        clock.hour_number("ingested_at").alias("hour"),
    )
    latest_per_hour = keep_first(
        readings, ["station_id", "hour"], [desc("ingested_at"), "num_bikes_available"]
    )
    next_hour = lead("hour").over(Window.partitionBy("station_id").orderBy("hour"))
    gap_hours = coalesce(next_hour - col("hour") - 1, lit(0)).cast("int")
    return (
        latest_per_hour.withColumn("silent_hours", gap_hours)
        .withColumn("hours_stale", explode(sequence(lit(0), "silent_hours")))
        .select(
            "station_id",
            clock.hour_start(col("hour") + col("hours_stale")).alias("snapshot_hour"),
            "num_bikes_available",
            col("ingested_at").alias("observed_at"),
            "hours_stale",
        )
    )


def compute_time_weighted_availability(
    status: DataFrame, max_duration_micros: int = 2 * clock.MICROS_PER_HOUR
) -> DataFrame:
    """Compute time-weighted availability per station and UTC day.

    Each reading is weighted by the time until the next one, capped at `max_duration_micros`.
    """
    start = unix_micros("previous_at")
    intervals = (
        with_reading_changes(status)
        .filter("previous_at is not null")
        .select(
            "station_id",
            col("previous_bikes").alias("bikes"),
            start.alias("start"),
            least(unix_micros("ingested_at"), start + max_duration_micros).alias("end"),
        )
    )
    first_day = clock.period_number(timestamp_micros("start"), clock.MICROS_PER_DAY)
    last_day = clock.period_number(
        timestamp_micros(col("end") - 1), clock.MICROS_PER_DAY
    )
    day_start = col("day") * clock.MICROS_PER_DAY
    overlap_micros = least("end", day_start + clock.MICROS_PER_DAY) - greatest(
        "start", day_start
    )
    daily_intervals = intervals.withColumn(
        "day", explode(sequence(first_day, last_day))
    ).withColumn("held", overlap_micros)
    return daily_intervals.groupBy(
        "station_id", date_from_unix_date("day").alias("utc_date")
    ).agg(
        (F.sum("held") / clock.MICROS_PER_SECOND).alias("covered_seconds"),
        (F.sum(col("held").cast("double") * col("bikes")) / F.sum("held")).alias(
            "mean_bikes"
        ),
        (sum_or_zero(when(col("bikes") <= 0, col("held"))) / F.sum("held")).alias(
            "empty_share"
        ),
    )


def uptime(status: DataFrame) -> DataFrame:
    """Count hours per station and local day, classifying each hour by its worst reported service state.

    `uptime` is in-service hours divided by hours with a known state. A day's hours (at most 25) are encoded as a
    bitmask, so each task holds one row per station and day instead of one per hour.
    """
    hour_bit = call_function(
        "shiftleft", lit(1), pmod(clock.hour_number("ingested_at"), lit(25)).cast("int")
    )

    def build_hour_mask(condition: Column) -> Column:
        return bit_or(when(condition, hour_bit).otherwise(0))

    is_installed = col("is_installed")
    is_renting = col("is_renting")
    not_installed_hours = bit_count(build_hour_mask(~is_installed))
    out_of_service_hours = bit_count(build_hour_mask(~is_installed | ~is_renting))
    known_hours = bit_count(build_hour_mask((is_installed & is_renting).isNotNull()))
    hour_counts = {
        "reported": bit_count(bit_or(hour_bit)),
        "in_service": known_hours - out_of_service_hours,
        "not_renting": out_of_service_hours - not_installed_hours,
        "not_installed": not_installed_hours,
    }
    valid_status = status.filter(col("station_id").isNotNull())
    return valid_status.groupBy(
        "station_id",
        clock.local_date(clock.truncate_to_utc_hour("ingested_at")).alias("local_date"),
    ).agg(
        *(
            count.cast("bigint").alias(f"hours_{name}")
            for name, count in hour_counts.items()
        ),
        try_divide(hour_counts["in_service"], known_hours).alias("uptime"),
    )


def compute_occupancy_by_weekday_hour(
    status: DataFrame, station_dim: DataFrame, hour_dim: DataFrame
) -> DataFrame:
    """Compute dock occupancy by weekday and hour, using the station capacity as of each snapshot.

    `station_dim` and `hour_dim` are the star schema's two dimension tables.
    """
    readings = counted(status).select(
        "station_id",
        "ingested_at",
        "num_bikes_available",
        clock.truncate_to_utc_hour("ingested_at").alias("datetime"),
    )
    facts = join_valid_versions(
        readings, station_dim.filter("capacity > 0"), "capacity", how="inner"
    )
    enriched_facts = lookup_join(
        facts, hour_dim.select("datetime", "jour_semaine", "heure"), "datetime", "inner"
    )
    return enriched_facts.groupBy("jour_semaine", "heure").agg(
        F.count("*").alias("facts"),
        count_distinct("station_id").alias("stations"),
        (F.sum("num_bikes_available") / F.sum("capacity")).alias("occupancy"),
    )


def compute_availability_quantiles(status: DataFrame) -> DataFrame:
    """Compute each station's p10, p50 and p90 bike counts for weekdays and weekends.

    Bike counts have low cardinality, so a histogram is as compact as a sketch and gives exact results.
    """
    group_cols = ["station_id", "est_weekend"]
    bikes = col("num_bikes_available")
    readings = counted(status).withColumn(
        "est_weekend", clock.is_weekend(clock.to_local_time("ingested_at"))
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy(bikes)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = readings.groupBy(*group_cols, bikes).count()
    cdf = histogram.withColumn(
        "percent",
        100 * F.sum("count").over(cumulative_window) / F.sum("count").over(full_window),
    )
    return cdf.groupBy(*group_cols).agg(
        F.sum("count").alias("snapshots"),
        *(
            F.min(when(col("percent") >= percentile, bikes)).alias(f"p{percentile}")
            for percentile in (10, 50, 90)
        ),
    )


def compute_fleet_mix(status: DataFrame) -> DataFrame:
    """Sum mechanical and electric bikes per local day, and count rows where they don't add up to the reported total."""

    def sum_bike_counts(bike_type: str) -> Column:
        counts = col("num_bikes_available_types")[bike_type]
        return aggregate(
            counts, lit(0).cast("bigint"), lambda acc, x: acc + zeroifnull(x)
        )

    type_counts = status.filter(array_size("num_bikes_available_types") > 0).select(
        clock.local_date("ingested_at").alias("local_date"),
        "num_bikes_available",
        sum_bike_counts("mechanical").alias("row_mechanical"),
        sum_bike_counts("ebike").alias("row_ebike"),
    )
    row_total = col("row_mechanical") + col("row_ebike")
    return type_counts.groupBy("local_date").agg(
        F.count("*").alias("snapshots"),
        F.sum("row_mechanical").alias("mechanical"),
        F.sum("row_ebike").alias("ebike"),
        try_divide(F.sum("row_ebike"), F.sum(row_total)).alias("ebike_share"),
        count_if(col("num_bikes_available") != row_total).alias("mismatches"),
    )
