"""Operators for DataFrames with one row per hour, where the `hour` column holds hours since the epoch.

These use unpartitioned windows, which is safe only because the input is hourly: a year has 8,760 rows,
regardless of the data volume before aggregation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from spokeflow.functions.clock import hour_start


def running_total(value: Column | str) -> Column:
    """Return the cumulative sum up to and including the current hour."""
    return F.sum(value).over(Window.orderBy("hour"))


def with_hours_to_next(hours: DataFrame) -> DataFrame:
    """Add `hours_to_next`: the number of hours until the next row, or 1 for the last row."""
    gap = lead("hour").over(Window.orderBy("hour")) - col("hour")
    return hours.withColumn("hours_to_next", coalesce(gap, lit(1)))


def fill_missing_hours(counts: DataFrame) -> DataFrame:
    """Add zero-filled rows for any hours missing between the first and last hourly counts."""
    offsets = explode(sequence(lit(0), col("hours_to_next") - 1))
    exploded = with_hours_to_next(counts).withColumn("_offset", offsets)
    is_original = col("_offset") == 0
    metrics = (
        when(is_original, col(name)).otherwise(0).alias(name)
        for name in counts.drop("hour").columns
    )
    return exploded.select((col("hour") + col("_offset")).alias("hour"), *metrics)


def hour_range_columns(first: Column, last: Column) -> list[Column]:
    """Return the `first_hour`, `last_hour` and `n_hours` report columns for an inclusive range of hours."""
    return [
        hour_start(first).alias("first_hour"),
        hour_start(last).alias("last_hour"),
        (last - first + 1).alias("n_hours"),
    ]


def group_consecutive_hours(hours: DataFrame, *aggregates: Column) -> DataFrame:
    """Group consecutive hours into ranges (gaps and islands), and compute any `aggregates` for each range."""
    islands = hours.withColumn(
        "_stretch", col("hour") - row_number().over(Window.orderBy("hour"))
    )
    return (
        islands.groupBy("_stretch")
        .agg(*hour_range_columns(F.min("hour"), F.max("hour")), *aggregates)
        .drop("_stretch")
    )
