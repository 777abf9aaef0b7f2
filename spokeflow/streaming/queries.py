"""Entry points that replay source tables through a streaming job in arrival order and return the final table.

The job stops after each delivery and resumes from its checkpoint. The number of deliveries does not
affect the result.
"""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.history.versions import TRACKED_COLUMNS, VERSION_KEY
from spokeflow.ingestion.slots import summarize_slots
from spokeflow.maintenance.variation_table import VARIATION
from spokeflow.sinks.store import Snapshot
from spokeflow.sources.catalog import Source, as_catalog
from spokeflow.sources.schemas import STATUS_VALUES
from spokeflow.streaming import alerts, live_models, live_tables, raw_tables
from spokeflow.streaming.replay import replay
from spokeflow.warehouse import Warehouse

DEFAULT_DELIVERIES = 2


def stream_land_station_status(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Return the raw status rows parsed from the streamed documents."""
    warehouse = Warehouse(spark, destination)
    _replay_to_snapshot(
        spark, source, warehouse.path, deliveries, live_tables.RAW_STATUS
    )
    status = warehouse.read("station_status")
    return status.select(
        "doc_id", "record_index", "station_id", *STATUS_VALUES, "ingested_at"
    )


def stream_documents_to_marts(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Return hourly availability with weather, built from the streamed station and weather documents."""
    snapshot = _replay_to_snapshot(
        spark, source, destination, deliveries, live_tables.AVAILABILITY_WITH_WEATHER
    )
    return snapshot.read(live_models.AVAILABILITY_WITH_WEATHER).drop("snapshot_day")


def stream_replace_slots(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Summarize each slot after newer streamed documents have overwritten older ones."""
    return summarize_slots(
        _replay_to_snapshot(
            spark, source, destination, deliveries, live_tables.SLOT_STATUS
        )
    )


def stream_drop_double_loads(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Return the on-time status rows without the duplicates appended by concurrent runs."""
    snapshot = _replay_to_snapshot(
        spark, source, destination, deliveries, live_tables.DISTINCT_STATUS
    )
    return snapshot.read(raw_tables.DISTINCT_STATUS).select(
        *raw_tables.DISTINCT_COLUMNS
    )


def stream_station_history(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Return the SCD Type 2 station history built from streamed loads, which may arrive out of order."""
    snapshot = _replay_to_snapshot(
        spark, source, destination, deliveries, live_tables.STATION_HISTORY
    )
    return raw_tables.VERSIONS.read(snapshot).select(
        *VERSION_KEY, *TRACKED_COLUMNS, "valid_to"
    )


def stream_hourly_availability(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Return the hourly availability mart built from the status stream."""
    snapshot = _replay_to_snapshot(
        spark, source, destination, deliveries, live_tables.HOURLY_AVAILABILITY
    )
    return snapshot.read(live_models.HOURLY_AVAILABILITY).drop("snapshot_day")


def stream_station_variation(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Return each on-time reading with its change from the previous reading in event-time order."""
    snapshot = _replay_to_snapshot(
        spark, source, destination, deliveries, live_tables.STATION_VARIATION
    )
    return snapshot.read(VARIATION).drop("loaded_at", "ingested_day")


def stream_weather_enrichment(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Return the weather and usage mart built from the status and forecast streams."""
    snapshot = _replay_to_snapshot(
        spark, source, destination, deliveries, live_tables.WEATHER_USAGE
    )
    return snapshot.read(live_models.WEATHER_USAGE).drop("ingested_day")


def stream_forecast_state(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Return the first and latest forecast for each hour."""
    return _replay_to_snapshot(
        spark, source, destination, deliveries, live_tables.FORECAST_STATE
    ).read(live_models.FORECAST_STATE)


def stream_latest_station_state(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Return the latest state of each station, with its name and capacity."""
    return _replay_to_snapshot(
        spark, source, destination, deliveries, live_tables.STATION_STATE
    ).read(live_models.STATION_STATE)


def stream_capacity_alerts(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Return the alerts for bike counts that are negative or above a station's capacity."""
    snapshot = _replay_to_snapshot(
        spark, source, destination, deliveries, live_tables.CAPACITY_ALERTS
    )
    return snapshot.read(alerts.CAPACITY_ALERTS).drop("snapshot_day")


def stream_silent_stations(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Return each station's reporting gaps, with the times reporting stopped and resumed."""
    return alerts.silences(
        _replay_to_snapshot(
            spark, source, destination, deliveries, live_tables.SILENT_STATIONS
        )
    )


def _replay_to_snapshot(
    spark: SparkSession,
    source: Source,
    destination: str | None,
    deliveries: int,
    table: live_tables.LiveTable,
) -> Snapshot:
    warehouse = Warehouse(spark, destination)
    replay(as_catalog(spark, source), warehouse, table, deliveries)
    return table.store_in(warehouse).snapshot()
