"""Join a large table to a smaller one, choosing the join strategy from its measured size.

Spark's size estimates are unreliable after aggregates and generators, so the smaller side is measured first.
It is broadcast if it is small enough. Otherwise a shuffle join is used, and the hot keys of the large side
are salted to spread each one across tasks.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from math import inf
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from spokeflow import settings
from spokeflow.functions.aggregates import sum_or_zero
from spokeflow.operators.hot_keys import HotKeys
from spokeflow.sinks.scratch import materialize

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)
_WORD_BYTES = 8
_DEFAULT_BROADCAST_THRESHOLD = 10 * 1024**2
_MEASURED_BROADCAST_BYTES = 96 * 1024**2

# Up to this many intervals per key, comparing a row with every interval is cheaper than time slicing.
_INTERVAL_SLICING_THRESHOLD = 64
_INTERVALS_PER_SLICE = 4
# Salts are hash-partitioned across tasks, so an even distribution needs several per task.
_SALTS_PER_TASK = 4


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join with a much smaller lookup table, such as one with a row per station or per hour."""
    key = [key] if isinstance(key, str) else key
    return _join(
        df, lookup, _estimate_size_bytes(lookup), key, how, nulls_match=nulls_match
    )


def salted_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two large DataFrames, salting any hot keys. Only `left` may be skewed."""
    return _join(left, right, inf, key, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's measured size is within this module's broadcast limit."""
    return _estimate_size_bytes(df) <= _broadcast_limit(df.sparkSession)


def semi_join(df: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in `keys`, using null-safe equality. `keys` should have no duplicates."""
    return lookup_join(df, keys.select(*key), key, "left_semi", nulls_match=True)


def anti_join(df: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `keys`, using null-safe equality. `keys` should have no duplicates."""
    return lookup_join(df, keys.select(*key), key, "left_anti", nulls_match=True)


def join_intervals(
    df: DataFrame,
    intervals: DataFrame,
    *,
    key: str,
    at: str,
    start: str,
    end: str,
    how: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Range join each row to every interval with the same key where `start <= at < end`; a null end is unbounded.

    Comparing every row with every interval is quadratic for a key that has many of both. For such keys, the time
    range is split into equal-width slices, in proportion to the number of intervals. Each interval is replicated
    to the slices it overlaps, and a row is only compared with the intervals in its own slice.
    Pass the `hot_keys` of `df`, if known, so a shuffle join does not have to evaluate `df` to detect them.
    """
    in_interval = (col(start) <= col(at)) & (col(end).isNull() | (col(at) < col(end)))
    key_stats = intervals.groupBy(key).agg(
        count("*").alias("n"), F.sum(_estimate_row_bytes(intervals)).alias("size")
    )
    max_intervals, size_bytes = key_stats.agg(
        zeroifnull(F.max("n")), sum_or_zero("size")
    ).first()
    if max_intervals <= _INTERVAL_SLICING_THRESHOLD:
        return _join(
            df, intervals, size_bytes, [key], how, in_interval, hot_keys=hot_keys
        )

    grids = materialize(_slice_grids(intervals, key, start, end))
    grid_bytes = _estimate_size_bytes(grids)
    grid_columns = grids.drop(key).columns

    def with_slice(
        input_df: DataFrame, slice_expr: Column, input_hot_keys: HotKeys | None
    ) -> DataFrame:
        joined = _join(
            input_df, grids, grid_bytes, [key], "left", hot_keys=input_hot_keys
        )
        return joined.withColumn("_slice", slice_expr).drop(*grid_columns)

    right = materialize(
        with_slice(
            intervals, explode(sequence(_slice_index(start), _slice_index(end))), None
        )
    )
    left = with_slice(df, _slice_index(at), hot_keys)
    # A hot key's intervals are replicated once per salt, so cap the salts to keep replicas from outnumbering the rows.
    hot_keys = hot_keys and replace(
        hot_keys,
        tasks=min(hot_keys.tasks, hot_keys.rows // (max_intervals * _SALTS_PER_TASK)),
    )
    return _join(
        left,
        right,
        _estimate_size_bytes(right),
        [key, "_slice"],
        how,
        in_interval,
        hot_keys=hot_keys,
    ).drop("_slice")


def _slice_grids(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Compute the grid origin, slice width and last slice index for each key with many intervals.

    The grid spans the earliest end to the latest start, so a first interval that begins in the
    distant past does not inflate the slice width.
    """
    last_slice = floor(count_distinct(start) / _INTERVALS_PER_SLICE)
    origin = F.min(unix_micros(end))
    width = greatest(
        try_divide(F.max(unix_micros(start)) - origin, last_slice), lit(1.0)
    )
    grids = intervals.groupBy(key).agg(
        origin.alias("_origin"), width.alias("_width"), last_slice.alias("_last_slice")
    )
    return grids.filter(
        col("_last_slice") >= _INTERVAL_SLICING_THRESHOLD // _INTERVALS_PER_SLICE
    ).dropna()


def _slice_index(column: str) -> Column:
    """Return a timestamp's slice index, clamped to the grid. Nulls get the last slice; keys without a grid get 0."""
    index = floor((unix_micros(column) - col("_origin")) / col("_width"))
    return greatest(least(index, "_last_slice"), lit(0))


def _join(
    left: DataFrame,
    right: DataFrame,
    right_bytes: float,
    key: Sequence[str],
    how: str,
    *conditions: Column,
    hot_keys: HotKeys | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    aliases = {name: f"_other_{name}" for name in key}
    right = right.withColumnsRenamed(aliases)
    pairs = [(col(name), col(aliases[name])) for name in key]
    condition = reduce(
        and_,
        [
            *(lhs.eqNullSafe(rhs) if nulls_match else lhs == rhs for lhs, rhs in pairs),
            *conditions,
        ],
    )
    if right_bytes <= _broadcast_limit(left.sparkSession):
        return left.join(broadcast(right), condition, how).drop(*aliases.values())

    hot_keys = hot_keys or HotKeys.measure(left, *key)
    if not hot_keys.rows:
        return left.join(right.hint("merge"), condition, how).drop(*aliases.values())
    num_salts = max(hot_keys.tasks * _SALTS_PER_TASK, 1)
    # Including the partition ID in the hash spreads duplicate rows, and keeps the salt stable across task retries.
    salt = pmod(F.hash(*left.columns, spark_partition_id()), lit(num_salts))
    salted = left.withColumn("_salt", when(hot_keys.include(), salt).otherwise(0))
    is_hot = hot_keys.include(
        *(
            col(aliases[name]).try_cast(left.schema[name].dataType)
            for name in hot_keys.key
        )
    )
    replicated = right.withColumn(
        "_other_salt",
        explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))),
    )
    joined = salted.join(
        replicated.hint("merge"), condition & (col("_salt") == col("_other_salt")), how
    )
    return joined.drop(*aliases.values(), "_salt", "_other_salt")


def _broadcast_limit(spark: SparkSession) -> int:
    """Return the in-memory broadcast limit. It can exceed Spark's threshold, which targets compressed file sizes.

    A threshold set below the default indicates a memory-constrained session and is used as is.
    """
    threshold = settings.broadcast_bytes(spark)
    return (
        threshold
        if threshold < _DEFAULT_BROADCAST_THRESHOLD
        else max(threshold, _MEASURED_BROADCAST_BYTES)
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(sum_or_zero(_estimate_row_bytes(df))).first()[0]


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a hash table: one word per field, two words of overhead, plus variable-width data."""
    variable_columns = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    lengths = (
        zeroifnull(octet_length(col(name).cast("string"))) for name in variable_columns
    )
    return reduce(add, lengths, lit(_WORD_BYTES * (len(df.columns) + 2)).cast("bigint"))
