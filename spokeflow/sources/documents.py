"""Deduplicate and validate landed responses before loading."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, first, lit, when

from spokeflow.functions.json_values import is_json
from spokeflow.operators.joins import fits_broadcast
from spokeflow.operators.rows import with_columns_once

OK = "ok"


def inspect_documents(
    documents: DataFrame,
    id_column: str,
    content: Column,
    count_records: Callable[[Column], Column],
) -> DataFrame:
    """Deduplicate and validate documents, adding `deliveries`, `verdict`, parsed `content` and a `records` count.

    `content` extracts the expected payload from `body` and is null if the body is not valid JSON.
    `count_records` returns null on a schema mismatch. Documents are deduplicated before parsing,
    and a body is parsed again only if extraction fails, to classify the error.
    """
    is_http_success = col("http_status").between(200, 299)
    parsed_df = with_columns_once(
        deduplicate_deliveries(documents, id_column),
        content=when(is_http_success, content),
    )
    verdict = (
        when(col("records").isNotNull(), OK)
        .when(is_http_success.isNull(), "no_response")
        .when(~is_http_success, "http_error")
        .when(is_json("body"), "wrong_shape")
        .otherwise("not_json")
    )
    return parsed_df.withColumn("records", count_records(col("content"))).withColumn(
        "verdict", verdict
    )


def deduplicate_deliveries(documents: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate documents by ID and add a `deliveries` count.

    Duplicates are detected from the IDs alone, so only their bodies are shuffled. If there are too many duplicate
    IDs to broadcast, this falls back to shuffling all bodies.
    """
    value_columns = [name for name in documents.columns if name != id_column]

    def deduplicate(df: DataFrame) -> DataFrame:
        first_values = (first(name).alias(name) for name in value_columns)
        return df.groupBy(id_column).agg(*first_values, count("*").alias("deliveries"))

    duplicate_ids_df = (
        documents.groupBy(col(id_column).alias("_repeated"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    if not fits_broadcast(duplicate_ids_df):
        return deduplicate(documents)
    is_duplicate = col(id_column).eqNullSafe(col("_repeated"))
    duplicates_df, unique_df = (
        documents.join(broadcast(duplicate_ids_df), is_duplicate, how)
        for how in ("left_semi", "left_anti")
    )
    return deduplicate(duplicates_df).unionByName(
        unique_df.withColumn("deliveries", lit(1))
    )


def filter_valid_documents(inspected_df: DataFrame) -> DataFrame:
    """Return the documents that passed validation."""
    return inspected_df.filter(col("verdict") == OK)


def filter_invalid_documents(inspected_df: DataFrame) -> DataFrame:
    """Return the documents that failed validation, in the quarantine schema."""
    invalid_df = inspected_df.filter(col("verdict") != OK)
    return invalid_df.drop("content", "records", "deliveries")


def clear_parsed_bodies(inspected_df: DataFrame) -> DataFrame:
    """Set `body` to null for valid documents. Invalid documents keep it for troubleshooting."""
    return inspected_df.withColumn("body", when(col("verdict") != OK, col("body")))
