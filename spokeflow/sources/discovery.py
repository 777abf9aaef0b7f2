"""Parse discovery documents, which list a source's feed URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    get,
    lit,
    map_entries,
    posexplode,
    struct,
    when,
)

from spokeflow.functions.json_values import (
    as_list,
    as_text,
    get_json_field,
    parse,
    parse_document,
    parse_fields,
    evaluate_once,
)
from spokeflow.operators.rows import keep_first, with_columns_once
from spokeflow.sources.documents import inspect_documents, filter_valid_documents


def inspect_discovery(documents: DataFrame) -> DataFrame:
    """Parse and validate discovery documents. `content` holds the `feeds` and the `language` they are listed under.

    Sources list their feeds either directly under `data` or once per language. A non-empty direct list takes
    precedence; otherwise the first language in the document is used.
    """

    def extract_feeds(data: Column) -> Column:
        direct_feeds = as_list(get_json_field(data, "feeds"))
        first_entry = get(
            map_entries(parse(when(data.startswith("{"), data), "map<string, string>")),
            0,
        )
        localized_feeds = as_list(get_json_field(first_entry["value"], "feeds"))
        return when(
            array_size(direct_feeds) > 0,
            struct(
                lit(None).cast("string").alias("language"), direct_feeds.alias("feeds")
            ),
        ).otherwise(
            struct(first_entry["key"].alias("language"), localized_feeds.alias("feeds"))
        )

    content = evaluate_once(
        parse_document("body", "data: string")["data"], extract_feeds
    )
    return inspect_documents(
        documents, "attempt_id", content, lambda parsed: array_size(parsed["feeds"])
    )


def feed_urls(inspected_df: DataFrame) -> DataFrame:
    """Return the URL of each feed per attempt, keeping the last entry when a feed name is duplicated."""
    entries_df = filter_valid_documents(inspected_df).select(
        "attempt_id",
        "source_id",
        "content.language",
        posexplode("content.feeds").alias("position", "text"),
    )
    parsed_df = with_columns_once(
        entries_df, entry=parse_fields(col("text"), "name", "url")
    )
    feeds_df = parsed_df.withColumns(
        {"feed_name": as_text(col("entry.name")), "url": as_text(col("entry.url"))}
    )
    valid_df = feeds_df.dropna(subset=["feed_name", "url"])
    deduplicated_df = keep_first(
        valid_df, ["attempt_id", "feed_name"], [desc("position")]
    )
    return deduplicated_df.select(
        "attempt_id", "feed_name", "source_id", "language", "url"
    )
