"""Parse the weather feed, which provides hourly timestamps and measures as parallel arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    arrays_zip,
    col,
    concat,
    forall,
    isnotnull,
    lit,
    posexplode,
    when,
)

from spokeflow.functions.json_values import as_number, as_text, parse_document
from spokeflow.sources.documents import inspect_documents, filter_valid_documents
from spokeflow.sources.schemas import WEATHER_MEASURES

_ARRAY_FIELDS = ("time", *WEATHER_MEASURES)
_BODY_SCHEMA = (
    f"hourly: struct<{', '.join(f'{name}: array<string>' for name in _ARRAY_FIELDS)}>"
)

# The provider sends UTC timestamps with minute precision and no offset, e.g. 2027-01-03T14:00.
_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d\z"


def inspect_weather(documents: DataFrame) -> DataFrame:
    """Parse and validate weather documents. `records` is the length of the shortest of the four arrays."""
    return inspect_documents(
        documents,
        "doc_id",
        parse_document("body", _BODY_SCHEMA)["hourly"],
        _complete_hour_count,
    )


def parse_forecast_rows(inspected_df: DataFrame) -> DataFrame:
    """Explode valid documents into one row per forecast hour, using the fetch time as `ingested_at`.

    Arrays of unequal length are truncated to the shortest, since padding would create hours with no forecast.
    """
    zipped = arrays_zip(*(col("content")[name].alias(name) for name in _ARRAY_FIELDS))
    exploded_hours = posexplode(F.slice(zipped, 1, col("records"))).alias(
        "hour_index", "hour"
    )
    hour = col("hour")
    return (
        filter_valid_documents(inspected_df)
        .select("doc_id", "scheduled_at", "fetched_at", exploded_hours)
        .select(
            "doc_id",
            "hour_index",
            "scheduled_at",
            _parse_utc_timestamp(as_text(hour["time"])).alias("time"),
            *(as_number(hour[name]).alias(name) for name in WEATHER_MEASURES),
            col("fetched_at").alias("ingested_at"),
        )
    )


def _complete_hour_count(hourly: Column) -> Column:
    lengths = array(*(array_size(hourly[name]) for name in _ARRAY_FIELDS))
    return when(forall(lengths, isnotnull), array_min(lengths))


def _parse_utc_timestamp(text: Column) -> Column:
    return when(
        text.rlike(_TIME_PATTERN), concat(text, lit(":00Z")).try_cast("timestamp")
    )
