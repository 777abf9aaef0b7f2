"""Tests for deduplicating repeated deliveries of landed documents."""

from spokeflow.sources.documents import deduplicate_deliveries


def test_returns_one_row_per_document_with_delivery_count(spark, either_plan):
    rows = [(1, "once"), *[(2, "three times")] * 3, *[(None, "no id")] * 2, (3, None)]
    deduped_df = deduplicate_deliveries(
        spark.createDataFrame(rows, "doc_id long, body string").coalesce(2), "doc_id"
    )
    expected = [(None, "no id", 2), (1, "once", 1), (2, "three times", 3), (3, None, 1)]
    assert deduped_df.orderBy("doc_id").collect() == expected


def test_documents_delivered_once_are_not_shuffled(spark):
    docs_df = spark.range(1000, numPartitions=5).selectExpr(
        "id % 990 AS doc_id", "id div 200 AS read_by"
    )
    rows = (
        deduplicate_deliveries(docs_df, "doc_id")
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert len(rows) == 990
    assert len({(row.read_by, row.task) for row in rows if row.deliveries == 1}) == 5
    assert len({row.task for row in rows if row.deliveries == 1}) == 5
