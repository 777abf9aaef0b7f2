"""DataFrame helpers for deduplicating, counting and replicating rows."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from spokeflow import settings
from spokeflow.functions.clock import utc_date

_COPIES_PER_CHUNK = 10_000


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the entire first row in the given order.

    Spark plans this as a window group limit that also runs before the shuffle, so each task shuffles at
    most one row per key, regardless of skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def count_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in `copies`."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def expand_copies(df: DataFrame) -> DataFrame:
    """Reverse `count_copies`, adding `is_repeat`: false for a row's first copy and true for its duplicates.

    Large counts are first split into chunks and repartitioned across a fixed number of tasks, so that no
    single task generates all copies of a heavily duplicated row.
    """
    columns = [name for name in df.columns if name != "copies"]
    exceeds_chunk_size = col("copies") > _COPIES_PER_CHUNK
    chunk_start = explode(sequence(lit(1), col("copies"), lit(_COPIES_PER_CHUNK)))
    skewed_df, regular_df = (
        df.filter(condition).withColumn("_start", chunk_start)
        for condition in (exceeds_chunk_size, ~exceeds_chunk_size)
    )
    chunks_df = regular_df.unionByName(
        skewed_df.repartition(
            settings.shuffle_partitions(df.sparkSession), *columns, "_start"
        )
    )
    copy_numbers = sequence(
        "_start", least("copies", col("_start") + (_COPIES_PER_CHUNK - 1))
    )
    exploded_df = chunks_df.withColumn("_number", explode(copy_numbers))
    return exploded_df.select(*columns, (col("_number") > 1).alias("is_repeat"))


def collect_distinct_days(df: DataFrame, timestamp: Column | str) -> list[date]:
    """Collect the sorted distinct UTC dates. The result size is bounded by the date range, not the row count."""
    return sorted(row[0] for row in df.select(utc_date(timestamp)).distinct().collect())


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a plain projection into every filter that references it, which could parse the same
    document several times. Generator output is not inlined.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_totals(*totals: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row, without a join."""
    unioned_df = union_all(totals)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as an empty relation."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_report_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small job report DataFrame, built in the JVM to avoid starting a Python worker."""
    structs = [struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(array(*structs).cast(f"array<struct<{schema}>>"))
    )
