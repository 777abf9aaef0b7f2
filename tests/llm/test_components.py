"""Tests for connected components and group aggregates on skewed data."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from spokeflow import settings
from spokeflow.llm.components import find_connected_components
from spokeflow.llm.groups import join_summaries, aggregate_salts
from tests.llm.corpus import reference_connected_components


@pytest.mark.parametrize("links_per_task", [1000, 50])
def test_handles_long_chain_star_duplicate_edges_and_self_loop(spark, links_per_task):
    edges = [
        *pairwise(Random(1).sample(range(60), 60)),
        *[(99, leaf) for leaf in range(70, 130)] * 2,
        (200, 200),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), len(expected), links_per_task
    )
    assert sorted(result_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_join_summaries_distributes_hot_key_across_partitions(spark):
    df = spark.range(60_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 3) AS key"
    )
    summaries_df = df.groupBy("key").agg(
        count("*").alias("size"), aggregate_salts("id")
    )
    shuffle_conf = {
        settings.SHUFFLE_PARTITIONS: "24",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings.overridden(spark, shuffle_conf):
        by_partition = join_summaries(df, summaries_df, "key", "id").groupBy(
            spark_partition_id()
        )
        _, counts, sizes = zip(*by_partition.agg(count("*"), F.sum("size")).collect())
    assert (sum(counts), sum(sizes)) == (60_000, 20_000**2 + 2 * 40_000)
    assert max(counts) < 0.1 * sum(counts)
