"""Skew-tolerant window operators, partitioned by key and ordered by time.

A standard window sends all rows of a key to one task. `Timeline.measure` detects hot keys and splits
their history into time slices of roughly equal size. A regular key is a single slice. Only the one or two
boundary rows of each hot slice go through a second window. Profiling takes one scan and the windows take
another. Each row is shuffled once, and the result matches that of a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import inf, isqrt
from typing import Self

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from spokeflow import settings
from spokeflow.operators.hot_keys import HotKeys
from spokeflow.operators.rows import (
    count_copies,
    expand_copies,
    keep_first,
    with_columns_once,
)

_MAX_SLICES = 10_000
_QUANTILES = 256
# Approximate number of timestamps sampled from a key at the hot-key threshold.
_SAMPLED_TIMES = 600

_PlainTransform = Callable[[DataFrame], DataFrame]
_SlicedTransform = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Timeline:
    """A window's partition column (`key`), non-null ordering column (`at`), and hot-key slice boundaries.

    Attributes:
        cuts: Boundaries between consecutive hot-key slices, in epoch microseconds.
        flooded: Whether a single timestamp has more rows than fit in a slice. Such rows cannot be split by
            time, so they are deduplicated before the shuffle.
        winner_by: If set, rows are deduplicated on key and timestamp, keeping the first in this order.
    """

    key: str
    at: str
    hot_keys: HotKeys
    cuts: tuple[float, ...] = ()
    flooded: bool = False
    winner_by: tuple[Column | str, ...] = ()

    @classmethod
    def measure(cls, df: DataFrame, key: str, at: str) -> Self:
        """Profile the key and timestamp columns of `df` to find hot keys and slice boundaries.

        The result is valid for any DataFrame with these columns, so profile the raw table rather than an
        expensive transformation of it.
        """
        sample_interval = max(
            settings.hot_key_rows(df.sparkSession) // _SAMPLED_TIMES, 1
        )
        indexed_df = df.withColumn("_row", monotonically_increasing_id())
        # Each sampled row forms its own group; a key's unsampled rows share one additional group.
        is_sampled = pmod(F.hash("_row"), lit(sample_interval)) == 0
        sample_columns = [
            when(is_sampled, col("_row")),
            when(is_sampled, unix_micros(at)).alias("micros"),
        ]
        counts_df = indexed_df.groupBy(
            xxhash64(key).alias("hash"), *sample_columns
        ).agg(count("*").alias("rows"))
        probabilities = expr(
            f"array({', '.join(f'{step / _QUANTILES}D' for step in range(_QUANTILES + 1))})"
        )
        time_quantiles = percentile_approx(
            "micros", probabilities, accuracy=4 * _QUANTILES
        ).alias("times")
        hot_keys, key_stats = HotKeys.among(counts_df, (key,), time_quantiles)
        if not hot_keys.rows:
            return cls(key, at, hot_keys)
        num_slices = min(_MAX_SLICES, isqrt(hot_keys.rows) // 4 + 4)
        weighted_times = sorted(
            (time, stats.rows) for stats in key_stats for time in stats.times or [0]
        )
        cumulative_weights = np.cumsum(
            [weight for _, weight in weighted_times], dtype=float
        )
        boundaries = np.interp(
            np.arange(1, num_slices) / num_slices,
            cumulative_weights / cumulative_weights[-1],
            [time for time, _ in weighted_times],
        ).round()
        distinct_boundaries = tuple(
            sorted({float(boundary) for boundary in boundaries})
        )
        return cls(
            key,
            at,
            hot_keys,
            distinct_boundaries,
            flooded=len(distinct_boundaries) < len(boundaries),
        )

    def keeping_first_by(self, *order_by: Column | str) -> Self:
        """Return a copy that keeps the first row per key and timestamp, reusing the window's shuffle."""
        return replace(self, winner_by=order_by)

    def with_previous(
        self, df: DataFrame, columns: Sequence[str], ties: Sequence[str] = ()
    ) -> DataFrame:
        """Add `previous`: a struct of `columns` from the key's previous row, or null for its first row.

        Without `ties`, rows must be unique per key and timestamp. Otherwise rows sharing a timestamp are
        ordered by those tie-breaker columns (nulls first), and any number of duplicates is allowed.
        """
        value = struct(*columns)
        order_by = [self.at, *ties]
        fold_copies = bool(ties) and self.flooded

        def apply_plain(input_df: DataFrame) -> DataFrame:
            return input_df.withColumn(
                "previous",
                lag(value).over(Window.partitionBy(self.key).orderBy(*order_by)),
            )

        def apply_sliced(input_df: DataFrame, hot_df: DataFrame) -> DataFrame:
            lagged_df = self._lag_across_slices(
                input_df, hot_df, "previous", value, order_by
            )
            if not fold_copies:
                return lagged_df
            previous = when(col("is_repeat"), value).otherwise(col("previous"))
            return (
                expand_copies(lagged_df)
                .withColumn("previous", previous)
                .drop("is_repeat")
            )

        return self._by_key_size(df, apply_plain, apply_sliced, fold_copies)

    def with_next_time(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the key's next timestamp, or null for its last row. Rows must be unique per key and timestamp."""
        window = Window.partitionBy(self.key).orderBy(self.at)
        return self._by_key_size(
            df,
            lambda input_df: input_df.withColumn(
                output_column, lead(self.at).over(window)
            ),
            lambda input_df, hot_df: self._lag_across_slices(
                input_df, hot_df, output_column, col(self.at), [desc(self.at)]
            ),
        )

    def with_earlier_max(
        self, df: DataFrame, column: str, output_column: str, ties: Sequence[str]
    ) -> DataFrame:
        """Add the maximum of `column` over the key's preceding rows. Keys must be non-null; duplicates are allowed."""

        def max_over_preceding(
            value_column: str, partition_by: list[str], order_by: list[str]
        ) -> Column:
            window = (
                Window.partitionBy(*partition_by)
                .orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return F.max(value_column).over(window)

        def apply_plain(input_df: DataFrame) -> DataFrame:
            return input_df.withColumn(
                output_column, max_over_preceding(column, [self.key], [self.at, *ties])
            )

        def apply_sliced(input_df: DataFrame, hot_df: DataFrame) -> DataFrame:
            slice_key = self._slice_key
            slice_max_df = hot_df.groupBy(*slice_key).agg(F.max(column).alias("_peak"))
            preceding_max_df = slice_max_df.select(
                *slice_key,
                max_over_preceding("_peak", [self.key], ["_slice"]).alias(
                    output_column
                ),
            )
            running_max = greatest(
                output_column, max_over_preceding(column, slice_key, [self.at, *ties])
            )
            expanded_df = expand_copies(
                input_df.join(preceding_max_df, slice_key).withColumn(
                    output_column, running_max
                )
            )
            duplicate_value = when(col("is_repeat"), col(column))
            return expanded_df.withColumn(
                output_column, greatest(output_column, duplicate_value)
            ).drop("is_repeat")

        return self._by_key_size(df, apply_plain, apply_sliced, fold_copies=True)

    def spells(self, df: DataFrame, state_column: str) -> DataFrame:
        """Return one row per run of a key's consecutive rows with the same non-null state (gaps and islands).

        Each run, or spell, has `started_at` and `last_at`, its first and last timestamps; `length`, its row
        count; and `ended_at`, the timestamp of the next state change, or null if it is still open. Rows must
        be unique per key and timestamp.
        """
        columns = [
            self.key,
            state_column,
            "started_at",
            "last_at",
            "ended_at",
            "length",
        ]

        def apply_plain(input_df: DataFrame) -> DataFrame:
            return self._spells_within(input_df, state_column, [self.key]).select(
                *columns
            )

        def apply_sliced(input_df: DataFrame, hot_df: DataFrame) -> DataFrame:
            is_boundary = col("_opens_group") | col("ended_at").isNull()
            is_complete = ~is_boundary | ~self.hot_keys.include()
            merged_df = self._join_spells(
                self._spells_within(hot_df, state_column, self._slice_key).filter(
                    is_boundary
                ),
                state_column,
            )
            complete_df = self._spells_within(
                input_df, state_column, self._slice_key
            ).filter(is_complete)
            return complete_df.select(*columns).unionByName(merged_df.select(*columns))

        return self._by_key_size(df, apply_plain, apply_sliced)

    @property
    def _slice_key(self) -> list[str]:
        """The partition columns of a slice. The key comes first because sorting is fast only if the leading column varies."""
        return [self.key, "_slice"]

    def _by_key_size(
        self,
        df: DataFrame,
        apply_plain: _PlainTransform,
        apply_sliced: _SlicedTransform,
        fold_copies: bool = False,
    ) -> DataFrame:
        """Call `apply_plain` if no key is hot; otherwise pass `apply_sliced` the rows with `_slice` and their hot-key subset.

        Hot-key rows are scanned separately only when they must be deduplicated before the shuffle. With `fold_copies`,
        `apply_sliced` then receives the distinct hot-key rows with their occurrence count in `copies`.
        """
        if not self.hot_keys.rows:
            return apply_plain(self._winners(df, [self.key]))
        dedupe_timestamps = self.flooded and self.winner_by
        if not fold_copies and not dedupe_timestamps:
            return apply_sliced(*self._slices(df)).drop("_slice")
        hot_df = df.filter(self.hot_keys.include())
        if dedupe_timestamps:
            hot_df = keep_first(hot_df, [self.key, self.at], self.winner_by)
        hot_result_df = apply_sliced(
            *self._slices(count_copies(hot_df) if fold_copies else hot_df)
        ).drop("_slice")
        return apply_plain(
            self._winners(df.filter(~self.hot_keys.include()), [self.key])
        ).unionByName(hot_result_df)

    def _slices(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Repartition by slice and return all rows and the hot-key subset, both from the same shuffle.

        The partition count is fixed because one key's rows compress so well that AQE would coalesce the slices.
        The slice id is cast to an integer because a floating-point window key would trigger another shuffle.
        """
        bucketizer = Bucketizer(
            splits=[-inf, *self.cuts, inf], inputCol="_micros", outputCol="_slice"
        )
        bucketed_df = bucketizer.transform(
            df.withColumn("_micros", unix_micros(self.at))
        ).drop("_micros")
        # Regular keys all share slice id -1, which compresses to almost nothing in the shuffle.
        slice_id = when(self.hot_keys.include(), col("_slice").cast("int")).otherwise(
            -1
        )
        partitioned_df = bucketed_df.withColumn("_slice", slice_id).repartition(
            self.hot_keys.tasks, *self._slice_key
        )
        # A plain filter would be pushed down below the shuffle, causing a second scan.
        hot_df = (
            with_columns_once(partitioned_df, _is_hot=col("_slice") >= 0)
            .filter("_is_hot")
            .drop("_is_hot")
        )
        return self._winners(partitioned_df, self._slice_key), self._winners(
            hot_df, self._slice_key
        )

    def _winners(self, df: DataFrame, partition_by: list[str]) -> DataFrame:
        if not self.winner_by:
            return df
        previous_time = lag(self.at).over(
            Window.partitionBy(*partition_by).orderBy(self.at, *self.winner_by)
        )
        return (
            df.withColumn("_lost", previous_time.eqNullSafe(col(self.at)))
            .filter("not _lost")
            .drop("_lost")
        )

    def _lag_across_slices(
        self,
        df: DataFrame,
        hot_df: DataFrame,
        output_column: str,
        value: Column,
        order_by: Sequence[Column | str],
    ) -> DataFrame:
        """Lag a non-null value within each slice, then fill each hot slice's first row from the preceding slice."""
        slice_window = Window.partitionBy(*self._slice_key).orderBy(*order_by)
        lagged_df = df.withColumn(output_column, lag(value).over(slice_window))
        neighbours = {"_is_first": lag(self.at), "_is_last": lead(self.at)}
        boundary_flags = {
            flag: neighbour.over(slice_window).isNull()
            for flag, neighbour in neighbours.items()
        }
        boundary_df = hot_df.withColumns(boundary_flags).filter("_is_first or _is_last")
        key_window = Window.partitionBy(self.key).orderBy(*order_by, desc("_is_first"))
        first_rows_df = (
            boundary_df.withColumn(output_column, lag(value).over(key_window))
            .filter("_is_first")
            .drop(*boundary_flags)
        )
        return lagged_df.filter(
            isnotnull(output_column) | (col("_slice") < 0)
        ).unionByName(first_rows_df)

    def _spells_within(
        self, df: DataFrame, state_column: str, partition_by: list[str]
    ) -> DataFrame:
        """Compute the spells within each window partition, flagging the first with `_opens_group`."""
        window = Window.partitionBy(*partition_by).orderBy(self.at)
        flagged_df = df.withColumns(
            {
                "_position": row_number().over(window).cast("bigint"),
                "_starts": ~lag(state_column)
                .over(window)
                .eqNullSafe(col(state_column)),
                "_ends": ~lead(state_column).over(window).eqNullSafe(col(state_column)),
                "_next_at": lead(self.at).over(window),
            }
        )
        current_row = struct("_position", self.at, "_next_at")
        last_row = when(col("_ends"), current_row).otherwise(
            lead(current_row).over(window)
        )
        starts_df = (
            flagged_df.filter("_starts or _ends")
            .withColumn("_last", last_row)
            .filter("_starts")
        )
        return starts_df.select(
            self.key,
            state_column,
            col(self.at).alias("started_at"),
            col("_last")[self.at].alias("last_at"),
            col("_last._next_at").alias("ended_at"),
            (col("_last._position") - col("_position") + 1).alias("length"),
            (col("_position") == 1).alias("_opens_group"),
        )

    def _join_spells(
        self, boundary_spells_df: DataFrame, state_column: str
    ) -> DataFrame:
        """Merge a key's spells across slice boundaries where the state is unchanged."""
        window = Window.partitionBy(self.key).orderBy("started_at")
        is_continuation = col("_opens_group") & lag(state_column).over(
            window
        ).eqNullSafe(col(state_column))
        ended_at = coalesce("ended_at", lead("started_at").over(window))
        flagged_df = boundary_spells_df.withColumns(
            {"_is_new": ~is_continuation, "ended_at": ended_at}
        )
        numbered_df = flagged_df.withColumn("_spell", count_if("_is_new").over(window))
        return numbered_df.groupBy(self.key, "_spell", state_column).agg(
            F.min("started_at").alias("started_at"),
            F.max("last_at").alias("last_at"),
            max_by("ended_at", "started_at").alias("ended_at"),
            F.sum("length").alias("length"),
        )
