"""Detect hot (skewed) keys, which have too many rows for a single task."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, xxhash64

from spokeflow import settings

# A key outside the 2,000 most frequent holds less than 0.05% of the rows, and is not treated as hot.
_MAX_HOT_KEYS = 2_000


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a DataFrame's `key`, their total number of `rows`, and how many `tasks` to distribute it over.

    Keys are stored as hashes, so all key types and null keys are handled uniformly. A hash collision only
    causes another key to be spread across tasks unnecessarily.
    """

    key: tuple[str, ...]
    hashes: tuple[int, ...]
    rows: int
    tasks: int

    @classmethod
    def measure(cls, df: DataFrame, *key: str) -> Self:
        """Detect hot keys by counting rows per key. Reads only the key columns and shuffles only the counts."""
        return cls.among(
            df.select(xxhash64(*key).alias("hash"), lit(1).alias("rows")), key
        )[0]

    @classmethod
    def among(
        cls, counts: DataFrame, key: tuple[str, ...], *aggregates: Column
    ) -> tuple[Self, list[Row]]:
        """Given partial counts of `rows` per `hash`, return the hot keys and each one's `rows` and `aggregates`."""
        spark = counts.sparkSession
        min_rows = max(settings.hot_key_rows(spark), 1)
        key_counts = counts.rollup("hash").agg(F.sum("rows").alias("rows"), *aggregates)
        top_counts = (
            key_counts.filter(col("rows") > min_rows)
            .orderBy(desc("rows"))
            .take(_MAX_HOT_KEYS + 1)
        )
        total_rows = top_counts[0].rows if top_counts else 0
        threshold = settings.hot_key_rows(spark, total_rows)
        hot_counts = [
            row for row in top_counts if row.hash is not None and row.rows > threshold
        ]
        tasks = min(2 * total_rows // min_rows, settings.shuffle_partitions(spark))
        return (
            cls(
                key,
                tuple(row.hash for row in hot_counts),
                sum(row.rows for row in hot_counts),
                tasks,
            ),
            hot_counts,
        )

    def include(self, *values: Column) -> Column:
        """Return a predicate for whether the row's key, or `values` if given, is hot. Types must match the measured key."""
        return xxhash64(*(values or self.key)).isin(list(self.hashes))
