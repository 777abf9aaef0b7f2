"""Add group aggregates to every row when the grouping key may be heavily skewed.

The aggregation tolerates skew, because partial aggregates are combined before the shuffle. Joining the summary back
does not: it would send a whole group to one task. Each row is therefore assigned one of 64 salts, the summary records
which salts occur in its group, and the join is on key and salt. A summary is replicated at most once per row, and
no extra pass is needed to detect hot keys.

When nearly every group is a single row, partial aggregation saves nothing, and `with_summaries` shuffles half as much.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from spokeflow import settings
from spokeflow.llm.columns import temp_column_name
from spokeflow.operators.hot_keys import HotKeys
from spokeflow.sinks.scratch import materialize

SALTS_COLUMN = "_salts"
_SALT_COUNT = 64
_SAMPLE_FRACTION = 1 / 128
# A key is hot if its group exceeds 1 / _GROUPS_PER_TASK of an average task's rows.
_GROUPS_PER_TASK = 10


def aggregate_salts(salt_by: Column | str) -> Column:
    """Aggregate a group's salts into the bitmask `join_summaries` needs. `salt_by` should vary within a group."""
    return bit_or(
        call_function("shiftleft", lit(1).cast("long"), _salt(salt_by))
    ).alias(SALTS_COLUMN)


def join_summaries(
    df: DataFrame,
    summaries: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` on key and salt to one summary per `key`, aggregated from `df` with `aggregate_salts(salt_by)`."""
    exploded = summaries.withColumn(
        "_salt", explode(sequence(lit(0), lit(_SALT_COUNT - 1)))
    )
    replicated = exploded.filter(getbit(SALTS_COLUMN, "_salt") == 1).drop(SALTS_COLUMN)
    return (
        df.withColumn("_salt", _salt(salt_by))
        .join(replicated.hint("merge"), [key, "_salt"], how)
        .drop("_salt")
    )


def with_summaries(
    df: DataFrame, key: str, salt_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. `df` is read several times, and `key` must not be null.

    Small groups use a window function, which takes one shuffle. Only hot keys are aggregated and joined back.
    """
    hot_keys = broadcast(find_hot_keys(df, key))
    hot_df, cold_df = (
        df.join(hot_keys, key, how) for how in ("left_semi", "left_anti")
    )
    summaries = hot_df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items()),
        aggregate_salts(salt_by)
    )
    windowed = cold_df.withColumns(
        {name: expr.over(Window.partitionBy(key)) for name, expr in aggregates.items()}
    )
    return windowed.unionByName(join_summaries(hot_df, summaries, key, salt_by))


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that exceed a tenth of a task's share of a sample, so fewer than ten per shuffle partition.

    These keys only affect the query plan: every row is fully aggregated regardless of which keys the sample finds.
    """
    key_counts = materialize(
        df.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    sample_size = key_counts.agg(zeroifnull(F.sum("count"))).first()[0]
    threshold = max(
        sample_size / (_GROUPS_PER_TASK * settings.shuffle_partitions(df.sparkSession)),
        1,
    )
    return key_counts.filter(col("count") > threshold).select(key)


def join_verdicts(
    documents: DataFrame,
    verdicts: DataFrame,
    join_keys: dict[str, Column],
    verdict_key: Column,
    hot_keys: HotKeys,
) -> DataFrame:
    """Left-join documents to their verdicts, salting `hot_keys` to avoid skew.

    `join_keys` maps each join column of `verdicts` to an expression over `documents`. `verdict_key` is the
    expression over `verdicts` that is checked against `hot_keys`.
    """
    if hot_keys.rows:
        salt_col = temp_column_name()
        n_salts = max(hot_keys.tasks, 1)
        join_keys = join_keys | {
            salt_col: when(
                hot_keys.include(), spark_partition_id() % n_salts
            ).otherwise(0)
        }
        max_salt = when(hot_keys.include(verdict_key), n_salts - 1).otherwise(0)
        verdicts = verdicts.withColumn(salt_col, explode(sequence(lit(0), max_salt)))
    return (
        documents.withColumns(join_keys)
        .join(verdicts, list(join_keys), "left")
        .drop(*join_keys)
    )


def _salt(salt_by: Column | str) -> Column:
    return pmod(xxhash64(salt_by), lit(_SALT_COUNT)).cast("int")
