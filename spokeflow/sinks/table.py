"""Partitioning and file layout of stored tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from spokeflow import settings
from spokeflow.functions.clock import timestamp_literal, utc_midnight, utc_date
from spokeflow.operators.rows import collect_distinct_days, union_all

# Each date range scan opens every input file. Above this limit it is cheaper to let tasks sort their remaining rows.
_MAX_SPANS = 12


@dataclass(frozen=True)
class Table:
    """The name and physical layout of a stored table.

    Attributes:
        day_of: The timestamp column whose UTC date partitions the table. Unless `cluster_by` or
            `arrives_in_order` is set, rows are rebalanced by day before writing to avoid small files.
        cluster_by: Columns to sort by across each partition's files, so readers can skip most files
            using Parquet statistics.
        arrives_in_order: Whether the input is roughly time-ordered. If so, each task covers only a few
            partitions and writes without a shuffle.
        surrogate_keys: Derived columns that are unique per row. They are computed after the shuffle
            and stored without dictionary encoding.
        derived: Other derived columns, also computed after the shuffle.
    """

    name: str
    day_of: str | None = None
    cluster_by: tuple[str, ...] = ()
    arrives_in_order: bool = False
    surrogate_keys: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    @property
    def day_column(self) -> str:
        """The partition column name, e.g. `ingested_day` for a table partitioned on `ingested_at`."""
        return f"{self.day_of.rsplit('_', 1)[0]}_day"

    def days_in(self, df: DataFrame) -> list[date]:
        """Return the distinct partition dates in `df`."""
        return collect_distinct_days(df, self.day_of)

    def in_spans(self, df: DataFrame) -> DataFrame:
        """Return `df` as a union of date range scans, so each task can keep a file open for every day it writes.

        A task that hits the open file limit sorts its remaining rows in memory, even though the plan shows no sort.
        Intended for historical data read directly from files, whose statistics let each scan skip the other ranges.
        """
        days_per_span = settings.open_files(df.sparkSession) - 1
        if not self.arrives_in_order or days_per_span < 1:
            return df
        timestamp = col(self.day_of)
        days = self.days_in(df.filter(timestamp.isNotNull()))
        num_spans = min(ceil(len(days) / days_per_span), _MAX_SPANS)
        if num_spans < 2:
            return df
        bounds = [
            timestamp_literal(utc_midnight(days[i * len(days) // num_spans]))
            for i in range(1, num_spans)
        ]
        range_filters = (
            (timestamp >= start) & (timestamp < stop)
            for start, stop in pairwise(bounds)
        )
        return union_all(
            map(
                df.where,
                [
                    timestamp.isNull() | (timestamp < bounds[0]),
                    *range_filters,
                    timestamp >= bounds[-1],
                ],
            )
        )

    def write(self, df: DataFrame, path: str) -> StructType:
        """Write `df` to a new folder using this layout and return the stored schema."""
        partitioned_df = self._arrange_days(df) if self.day_of else df
        output_df = partitioned_df.withColumns(
            {
                name: build_column()
                for name, build_column in {
                    **self.derived,
                    **self.surrogate_keys,
                }.items()
            }
        )
        options = {
            f"parquet.enable.dictionary#{name}": "false" for name in self.surrogate_keys
        }
        output_df.write.options(**options).parquet(
            path, partitionBy=self.day_column if self.day_of else None
        )
        return output_df.schema.toNullable()

    def _arrange_days(self, df: DataFrame) -> DataFrame:
        dated_df = df.withColumn(self.day_column, utc_date(self.day_of))
        if not self.cluster_by:
            return (
                dated_df
                if self.arrives_in_order
                else dated_df.hint("rebalance", self.day_column)
            )
        sort_keys = [self.day_column, *self.cluster_by]
        # Break ties by timestamp, then input partition ID, to avoid skew from hot keys or many duplicates.
        partitioned_df = dated_df.repartitionByRange(
            *sort_keys, self.day_of, spark_partition_id()
        )
        # Concurrent writers already separate the days, and sorting is much faster without a low-cardinality first key.
        return partitioned_df.sortWithinPartitions(
            *(self.cluster_by if settings.open_files(df.sparkSession) else sort_keys)
        )
