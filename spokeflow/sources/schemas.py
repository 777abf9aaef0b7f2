"""Source table schemas, declared explicitly to avoid a schema inference pass on every read."""

from pyspark.sql.types import StructType

_STATION_FIELDS = (
    "station_id bigint, station_code string, name string, lat double, lon double, capacity int, "
    "rental_methods array<string>"
)
_RESPONSE_FIELDS = (
    "scheduled_at timestamp, fetched_at timestamp, http_status int, body string"
)

SCHEMAS = {
    "station_status": (
        "station_id bigint, num_bikes_available int, num_docks_available int, is_installed boolean, "
        "is_renting boolean, num_bikes_available_types array<struct<mechanical: int, ebike: int>>, "
        "ingested_at timestamp, loaded_at timestamp"
    ),
    "station_information": _STATION_FIELDS,
    "station_loads": f"{_STATION_FIELDS}, captured_at timestamp, loaded_at timestamp",
    "station_versions": f"scd_id string, {_STATION_FIELDS}, valid_from timestamp, valid_to timestamp",
    "weather": (
        "time timestamp, temperature_2m double, windspeed_10m double, precipitation double, "
        "ingested_at timestamp"
    ),
    "discovery_docs": f"attempt_id bigint, source_id bigint, {_RESPONSE_FIELDS}",
    "station_docs": f"doc_id bigint, attempt_id bigint, source_id bigint, feed string, url string, {_RESPONSE_FIELDS}",
    "weather_docs": f"doc_id bigint, {_RESPONSE_FIELDS}",
}

STATION_ATTRIBUTES = (
    "station_code",
    "name",
    "lat",
    "lon",
    "capacity",
    "rental_methods",
)
STATUS_VALUES = (
    "num_bikes_available",
    "num_docks_available",
    "is_installed",
    "is_renting",
)
WEATHER_MEASURES = ("temperature_2m", "windspeed_10m", "precipitation")


def declared_columns(table_name: str) -> list[str]:
    """Return the column names of a source table, or an empty list for any other table."""
    return (
        StructType.fromDDL(SCHEMAS[table_name]).names if table_name in SCHEMAS else []
    )
