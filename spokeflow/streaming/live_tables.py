"""Registry of deployable streaming jobs, each with its inputs and a dedicated store."""

from collections.abc import Callable
from dataclasses import dataclass

from spokeflow.sinks.store import Store
from spokeflow.sources.catalog import Catalog
from spokeflow.sources.landing import LandingZone
from spokeflow.streaming import alerts, live_models, raw_tables
from spokeflow.streaming.job import StreamJob
from spokeflow.warehouse import Warehouse


@dataclass(frozen=True)
class LiveTable:
    """The definition of a streaming job and its inputs.

    `define` receives a stream for each kind in `streams`, followed by the `static` tables.
    If `fills_raw_tables` is set, a `RawTables` instance is passed as the first argument.
    `ignores` lists expensive columns that the job does not use, so a replay can prune them.
    """

    define: Callable[..., StreamJob]
    streams: tuple[str, ...]
    static: tuple[str, ...] = ()
    ignores: tuple[str, ...] = ()
    fills_raw_tables: bool = False

    @property
    def name(self) -> str:
        return self.define.__name__

    def store_in(self, warehouse: Warehouse) -> Store:
        return warehouse.store(f"live_{self.name}")

    def job(
        self, zone: LandingZone, warehouse: Warehouse, archive: Catalog | None = None
    ) -> StreamJob:
        """Build the job, reading its streams from the landing zone in bounded micro-batches.

        When replaying an `archive`, static tables are read from it and each delivery is a single batch, because
        a delivery is already bounded and its files are unordered.
        """
        raw_args = (
            [raw_tables.RawTables(warehouse, zone)] if self.fills_raw_tables else []
        )
        streams = (zone.stream(kind, bounded=archive is None) for kind in self.streams)
        return self.define(
            *raw_args, *streams, *map((archive or warehouse).read, self.static)
        )


_STATUS = ("station_status",)
_LIST = ("station_information",)
_BIKE_TYPES = ("num_bikes_available_types",)

RAW_STATUS = LiveTable(raw_tables.raw_status, ("station_docs",), fills_raw_tables=True)
AVAILABILITY_WITH_WEATHER = LiveTable(
    live_models.availability_with_weather,
    ("station_docs", "weather_docs"),
    fills_raw_tables=True,
)
SLOT_STATUS = LiveTable(raw_tables.slot_status, ("station_docs",))
DISTINCT_STATUS = LiveTable(raw_tables.distinct_status, _STATUS)
STATION_HISTORY = LiveTable(raw_tables.station_history, ("station_loads",))
HOURLY_AVAILABILITY = LiveTable(
    live_models.hourly_availability, _STATUS, ignores=_BIKE_TYPES
)
STATION_VARIATION = LiveTable(
    live_models.station_variation, _STATUS, ignores=_BIKE_TYPES
)
WEATHER_USAGE = LiveTable(
    live_models.weather_usage, (*_STATUS, "weather"), ignores=_BIKE_TYPES
)
FORECAST_STATE = LiveTable(live_models.forecast_state, ("weather",))
STATION_STATE = LiveTable(
    live_models.station_state, _STATUS, _LIST, ignores=_BIKE_TYPES
)
CAPACITY_ALERTS = LiveTable(alerts.capacity_alerts, _STATUS, _LIST, ignores=_BIKE_TYPES)
SILENT_STATIONS = LiveTable(alerts.silent_stations, _STATUS, ignores=_BIKE_TYPES)

LIVE_TABLES_BY_NAME = {
    table.name: table
    for table in (
        RAW_STATUS,
        AVAILABILITY_WITH_WEATHER,
        SLOT_STATUS,
        DISTINCT_STATUS,
        STATION_HISTORY,
        HOURLY_AVAILABILITY,
        STATION_VARIATION,
        WEATHER_USAGE,
        FORECAST_STATE,
        STATION_STATE,
        CAPACITY_ALERTS,
        SILENT_STATIONS,
    )
}
