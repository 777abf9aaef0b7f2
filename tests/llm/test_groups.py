"""Tests for joining per-group aggregates and decisions back to rows with skewed keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from spokeflow import settings
from spokeflow.llm.groups import join_verdicts, find_hot_keys, with_summaries
from spokeflow.llm.repeated_lines import without_repeated_lines
from spokeflow.llm.repeated_passages import without_repeated_passages
from spokeflow.operators.hot_keys import HotKeys
from tests.llm.corpus import documents, generate_words

NUM_ROWS = 90_000
# Disable adaptive query execution so that each task gets exactly the rows the plan assigns to it.
FIXED_PARTITIONS_CONF = {
    settings.BROADCAST_THRESHOLD: "-1",
    settings.SHUFFLE_PARTITIONS: "16",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which key -1 has a third of the rows and every other key has two rows."""
    with settings.overridden(spark, FIXED_PARTITIONS_CONF):
        yield spark.range(NUM_ROWS, numPartitions=12).selectExpr(
            "id", "if(id % 3 = 0, -1, id div 3) AS key"
        )


def max_partition_rows(df):
    return max(
        df.select(spark_partition_id())
        .toArrow()
        .column(0)
        .value_counts()
        .field("counts")
        .to_pylist()
    )


def test_with_summaries_aggregates_skewed_groups_in_balanced_partitions(skewed):
    assert find_hot_keys(skewed, "key").collect() == [(-1,)]
    summarised_df = with_summaries(
        skewed, "key", "id", first=F.min("id"), size=count("*")
    )
    is_correct = (
        "if(key = -1, first = 0 AND size = 30000, first = 3 * key + 1 AND size = 2)"
    )
    assert summarised_df.groupBy(expr(is_correct)).count().collect() == [
        (True, NUM_ROWS)
    ]
    assert max_partition_rows(summarised_df.filter("size > 0")) < NUM_ROWS / 6


def test_join_verdicts_distributes_hot_key_across_partitions(spark, skewed):
    verdicts_df = spark.range(-1, 5).selectExpr("id AS holder", "id * 2 AS verdict")
    joined_df = join_verdicts(
        skewed,
        verdicts_df,
        {"holder": col("key")},
        col("holder"),
        HotKeys.measure(skewed, "key"),
    )
    assert joined_df.columns == ["id", "key", "verdict"]
    assert joined_df.groupBy(
        expr("verdict <=> if(key < 5, key * 2, NULL)")
    ).count().collect() == [(True, NUM_ROWS)]
    assert max_partition_rows(joined_df) < NUM_ROWS / 5


@pytest.mark.parametrize(
    "operator", [without_repeated_lines, without_repeated_passages]
)
def test_salting_hot_keys_does_not_change_results(spark, operator):
    passage = " ".join(generate_words(0, 150))
    texts = [
        f"{' '.join(generate_words(seed % 7 + 1, 60))}\n{passage}"
        for seed in range(300)
    ]
    df = documents(
        spark,
        [
            (1, passage),
            (3, texts[0]),
            *((key, text) for text in texts for key in (2, None)),
        ],
    )
    baseline = Counter(map(repr, operator(df).collect()))
    with settings.overridden(
        spark, {settings.HOT_KEY_ROWS: "20", settings.BROADCAST_THRESHOLD: "-1"}
    ):
        salted_rows = operator(df).collect()
    assert Counter(map(repr, salted_rows)) == baseline
    assert {row.doc_id for row in salted_rows if row.kept_text != row.text} == {2, 3}
