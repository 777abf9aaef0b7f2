"""Reports derived from the station history."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from spokeflow.functions import clock
from spokeflow.history.versions import TRACKED_COLUMNS, VERSION_KEY
from spokeflow.operators.rows import keep_first
from spokeflow.operators.timeline import Timeline


def find_pending_changes(stations_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compare the current station list with the open versions to preview a snapshot's changes."""

    def aggregate_by_station(df: DataFrame, side: str) -> DataFrame:
        values = struct(*TRACKED_COLUMNS)
        per_station = df.filter(col("station_id").isNotNull()).groupBy("station_id")
        return per_station.agg(
            F.min(values).alias(side),
            (F.min(values) != F.max(values)).alias(f"{side}_unclear"),
        )

    joined_df = aggregate_by_station(history_df.filter("valid_to is null"), "old").join(
        aggregate_by_station(stations_df, "new"), "station_id", "full"
    )
    status = (
        when(col("old_unclear") | col("new_unclear"), "conflict")
        .when(col("old").isNull(), "new")
        .when(col("new").isNull(), "missing")
        .when(col("old") != col("new"), "changed")
        .otherwise("unchanged")
    )
    value_cols = [
        when(col("status") != "conflict", col(side)[column]).alias(f"{side}_{column}")
        for column in TRACKED_COLUMNS
        for side in ("old", "new")
    ]
    return joined_df.withColumn("status", status).select(
        "station_id", "status", *value_cols
    )


def build_change_log(history_df: DataFrame) -> DataFrame:
    """Return every name and capacity change with its old and new values."""
    valid_df = history_df.filter(col("station_id").isNotNull()).select(
        *VERSION_KEY, *TRACKED_COLUMNS
    )
    deduplicated_df = keep_first(
        valid_df, VERSION_KEY, [desc("capacity"), desc("name")]
    )
    with_previous_df = Timeline.measure(valid_df, *VERSION_KEY).with_previous(
        deduplicated_df, TRACKED_COLUMNS
    )
    return with_previous_df.filter(col("previous") != struct(*TRACKED_COLUMNS)).select(
        "station_id",
        col("valid_from").alias("changed_at"),
        col("previous.name").alias("old_name"),
        col("name").alias("new_name"),
        (~col("name").eqNullSafe(col("previous.name"))).alias("renamed"),
        col("previous.capacity").alias("old_capacity"),
        col("capacity").alias("new_capacity"),
        (col("capacity") - col("previous.capacity")).alias("capacity_change"),
    )


def compute_capacity_by_day(
    history_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the station count and total capacity as of each UTC midnight in a date range.

    Each version is exploded into the midnights it spans, which avoids a range join between versions and days.
    """
    first_epoch_day = clock.day_number(first_day)
    last_epoch_day = clock.day_number(last_day)

    def last_midnight_before(column: str) -> Column:
        return clock.period_number(clock.add_micros(column, -1), clock.MICROS_PER_DAY)

    start = greatest(last_midnight_before("valid_from") + 1, lit(first_epoch_day))
    stop = least(last_midnight_before("valid_to"), lit(last_epoch_day))
    in_range_df = history_df.filter(col("station_id").isNotNull() & (start <= stop))
    daily_versions_df = in_range_df.select(
        *VERSION_KEY, "capacity", explode(sequence(start, stop)).alias("day")
    )
    latest_df = keep_first(
        daily_versions_df, ["station_id", "day"], [desc("valid_from"), desc("capacity")]
    )
    totals_df = latest_df.groupBy("day").agg(
        count("*").alias("stations"),
        F.sum("capacity").alias("total_capacity"),
        count_if(col("capacity").isNull()).alias("unknown_capacity"),
    )
    date_spine_df = history_df.sparkSession.range(
        first_epoch_day, last_epoch_day + 1
    ).toDF("day")
    filled_df = date_spine_df.join(totals_df, "day", "left").fillna(0)
    return filled_df.select(
        date_from_unix_date("day").alias("as_of"), *totals_df.drop("day").columns
    )
