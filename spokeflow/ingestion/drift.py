"""Track schema drift in the station feeds, such as new fields and type changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, inline

from spokeflow.functions.json_values import json_type, object_fields, outline
from spokeflow.ingestion import records
from spokeflow.ingestion.ledger import load_new_documents
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Transaction
from spokeflow.sinks.table import Table
from spokeflow.sources.station_feeds import inspect_stations, explode_station_records

FEED_RECORDS = Table("feed_records", day_of="fetched_at", arrives_in_order=True)


def build_field_inventory(station_docs: DataFrame) -> DataFrame:
    """Return the record count, source count and first-seen time per feed, top-level field and JSON type."""
    records_df = explode_station_records(
        materialize(inspect_stations(station_docs).drop("body"))
    )
    structures_df = records_df.groupBy(
        "feed", "source_id", outline("record").alias("outline")
    ).agg(count("*").alias("records"), F.min("fetched_at").alias("first_seen"))
    fields_df = structures_df.select("*", inline(object_fields(col("outline"))))
    return fields_df.groupBy(
        "feed",
        col("key").alias("field_name"),
        json_type(col("value")).alias("json_type"),
    ).agg(
        F.sum("records").alias("records"),
        count_distinct("source_id").alias("sources"),
        F.min("first_seen").alias("first_seen"),
    )


def append_records(change: Transaction, station_docs: DataFrame) -> None:
    """Append records from new documents of both station feeds to a single table with no predefined record schema."""

    def load(inspected_df: DataFrame) -> None:
        records.append_records(
            change, FEED_RECORDS, explode_station_records(inspected_df).drop("record")
        )

    load_new_documents(change, station_docs, "station_docs", inspect_stations, load)
