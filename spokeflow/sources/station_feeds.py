"""Parse the station information and station status feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, floor, posexplode, struct, transform

from spokeflow import settings
from spokeflow.functions.json_values import (
    as_flag,
    as_integer,
    as_json,
    as_list,
    as_number,
    as_text,
    parse_document,
    parse_fields,
)
from spokeflow.operators.rows import with_columns_once
from spokeflow.sources.documents import inspect_documents, filter_valid_documents
from spokeflow.sources.schemas import STATION_ATTRIBUTES, STATUS_VALUES

INFORMATION_FEED = "station_information"
STATUS_FEED = "station_status"

_RECORDS_PER_CHUNK = 1_000
_BIKE_KINDS = ("mechanical", "ebike")


def filter_by_feed(documents: DataFrame, feed: str) -> DataFrame:
    """Return the documents that belong to the given feed."""
    return documents.filter(col("feed") == feed)


def inspect_stations(documents: DataFrame) -> DataFrame:
    """Parse and validate station documents from either feed.

    `content` holds `data.stations` as unparsed strings, so a malformed record does not affect the others.
    """
    stations = parse_document("body", "data: struct<stations: array<string>>")["data"][
        "stations"
    ]
    return inspect_documents(documents, "doc_id", stations, array_size)


def explode_station_records(inspected_df: DataFrame) -> DataFrame:
    """Explode valid documents into one row per record, with `record_index`, the marked `record` and `raw_record`.

    Very large documents are repartitioned to avoid skew. `inspected_df` is read twice, so it should be materialized.
    """
    spark = inspected_df.sparkSession
    metadata_columns = [
        "doc_id",
        "attempt_id",
        "source_id",
        "feed",
        "scheduled_at",
        "fetched_at",
    ]
    is_large = col("records") > settings.hot_key_rows(spark)
    large_df, small_df = (
        filter_valid_documents(inspected_df)
        .filter(condition)
        .select(
            *metadata_columns, posexplode("content").alias("record_index", "record")
        )
        for condition in (is_large, ~is_large)
    )
    chunk_id = floor(col("record_index") / _RECORDS_PER_CHUNK)
    records_df = small_df.unionByName(
        large_df.repartition(settings.shuffle_partitions(spark), "doc_id", chunk_id)
    )
    return records_df.withColumn("raw_record", as_json(col("record")))


def status_rows(inspected_df: DataFrame) -> DataFrame:
    """Parse station status records into typed rows, using the document's fetch time as `ingested_at`."""
    parsed_fields = parse_fields(
        col("record"), "station_id", *STATUS_VALUES, "num_bikes_available_types"
    )
    records_df = with_columns_once(
        explode_station_records(filter_by_feed(inspected_df, STATUS_FEED)),
        field=parsed_fields,
    )
    field = col("field")
    bike_types = transform(
        as_list(field["num_bikes_available_types"]),
        lambda element: parse_fields(element, *_BIKE_KINDS),
    )
    return records_df.select(
        "doc_id",
        "record_index",
        "source_id",
        "attempt_id",
        "scheduled_at",
        as_integer(field["station_id"], "bigint").alias("station_id"),
        as_integer(field["num_bikes_available"]).alias("num_bikes_available"),
        as_integer(field["num_docks_available"]).alias("num_docks_available"),
        as_flag(field["is_installed"]).alias("is_installed"),
        as_flag(field["is_renting"]).alias("is_renting"),
        transform(bike_types, _parse_bike_type).alias("num_bikes_available_types"),
        col("fetched_at").alias("ingested_at"),
        "raw_record",
    )


def parse_information_rows(inspected_df: DataFrame) -> DataFrame:
    """Parse station information records into typed rows, preserving string values verbatim."""
    parsed_fields = parse_fields(col("record"), "station_id", *STATION_ATTRIBUTES)
    records_df = with_columns_once(
        explode_station_records(filter_by_feed(inspected_df, INFORMATION_FEED)),
        field=parsed_fields,
    )
    field = col("field")
    return records_df.select(
        "source_id",
        "fetched_at",
        as_integer(field["station_id"], "bigint").alias("station_id"),
        as_text(field["station_code"]).alias("station_code"),
        as_text(field["name"]).alias("name"),
        as_number(field["lat"]).alias("lat"),
        as_number(field["lon"]).alias("lon"),
        as_integer(field["capacity"]).alias("capacity"),
        transform(as_list(field["rental_methods"]), as_text).alias("rental_methods"),
        "doc_id",
        "record_index",
        "raw_record",
    )


def _parse_bike_type(element: Column) -> Column:
    return struct(
        *(as_integer(element[bike_type]).alias(bike_type) for bike_type in _BIKE_KINDS)
    )
