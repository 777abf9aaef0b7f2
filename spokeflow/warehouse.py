"""Warehouse layout for a destination, the root directory that holds all tables of one environment."""

from functools import partial
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

from spokeflow.ingestion.records import append_records
from spokeflow.session import run_concurrently
from spokeflow.sinks.files import Folder
from spokeflow.sinks.names import Database
from spokeflow.sinks.scratch import allocate_scratch_folder
from spokeflow.sinks.store import Transaction, MissingTableError, Snapshot, Store
from spokeflow.sinks.table import Table
from spokeflow.sources.catalog import Catalog
from spokeflow.sources.schemas import SCHEMAS

STATION_KEY_COLUMNS = ("station_id",)

STATION_STATUS = Table("station_status", day_of="ingested_at", arrives_in_order=True)
STATION_INFORMATION = Table("station_information")
STATION_VERSIONS = Table("station_versions")
WEATHER = Table("weather", day_of="ingested_at", arrives_in_order=True)
BIKE_TYPES = Table("station_status__num_bikes_available_types", day_of="ingested_at")
RENTAL_METHODS = Table("station_information__rental_methods")

SOURCE_TABLES = ("station_status", "station_information", "station_versions", "weather")

# The stores whose tables can be registered in a database, and the store whose metadata records that database.
_NAMED_STORES = ("raw_stations", "raw_weather", "history", "models")
_PUBLICATION = "publication"


class Warehouse:
    """The collection of stores in one destination. Also serves as the catalog of its own raw tables.

    Jobs that write to different stores can run concurrently. If `destination` is omitted, a new one is
    allocated in the shared scratch space.
    """

    def __init__(self, spark: SparkSession, destination: str | None = None):
        self.spark = spark
        self.path = str(
            destination or allocate_scratch_folder(spark, "warehouse")
        ).rstrip("/")
        self._stores: dict[str, Store] = {}

    def store(self, name: str) -> Store:
        if name not in self._stores:
            on_publish = self._move_names if name in _NAMED_STORES else None
            self._stores[name] = Store(self.spark, f"{self.path}/{name}", on_publish)
        return self._stores[name]

    def stores(self) -> list[Store]:
        """Return all stores that have been written to."""
        return [
            self.store(name)
            for name in Folder(self.spark, self.path).names_in("")
            if not name.startswith("_")
        ]

    @property
    def stations(self) -> Store:
        """The store for the raw station tables and the ledger of their source documents."""
        return self.store("raw_stations")

    @property
    def weather(self) -> Store:
        """The store for the raw forecasts and the ledger of their source documents."""
        return self.store("raw_weather")

    @property
    def history(self) -> Store:
        """The store for the station version history."""
        return self.store("history")

    @property
    def models(self) -> Store:
        """The store for the marts and the star schema."""
        return self.store("models")

    @property
    def quality(self) -> Store:
        """The store for data quality test and check results, and the rows they flagged."""
        return self.store("quality")

    @property
    def runs(self) -> Store:
        """The store that tracks the active scheduled run and the outcome of the last one."""
        return self.store("runs")

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a raw table or the station history."""
        store, table = self.home_of(name)
        return store.read(table)

    def relation(self, name: str) -> str:
        """Register the table as a temp view and return the view name. Later commits in this session refresh it."""
        self.read(name).createOrReplaceTempView(self._view_of(name))
        return self._view_of(name)

    def publish_in(self, database: str) -> Database:
        """Set the database in which this destination's tables are registered and kept up to date."""
        db = Database(self.spark, database, self.path)
        db.create()
        with self.store(_PUBLICATION).change() as txn:
            txn.notes["database"] = database
        return db

    def adopt(self, archive: Catalog, *table_names: str) -> None:
        """Bootstrap source tables from an archive and build their child tables. Existing tables are skipped."""
        locations = [self.home_of(name) for name in table_names]

        def bootstrap_store(store: Store) -> None:
            write = append_records if store is self.stations else Transaction.replace
            with store.change() as txn:
                for table in (
                    table
                    for table_store, table in locations
                    if table_store is store and not txn.has(table)
                ):
                    write(txn, table, table.in_spans(archive.read(table.name)))

        run_concurrently(
            self.spark, *(partial(bootstrap_store, store) for store in dict(locations))
        )

    def home_of(self, name: str) -> tuple[Store, Table]:
        """Return the store and table definition for a source table."""
        locations = [
            (self.stations, STATION_STATUS),
            (self.stations, STATION_INFORMATION),
            (self.history, STATION_VERSIONS),
            (self.weather, WEATHER),
        ]
        for store, table in locations:
            if table.name == name:
                return store, table
        raise MissingTableError(f"a destination does not keep the source table {name}")

    def _view_of(self, name: str) -> str:
        """Return the temp view name, suffixed with a path hash to avoid collisions between destinations."""
        return f"raw_{name}_{crc32(self.path.encode()):08x}"

    def _move_names(self, snapshot: Snapshot, changed_tables: list[Table]) -> None:
        database = self.store(_PUBLICATION).snapshot().notes.get("database")
        for table in changed_tables:
            if table.name in SCHEMAS and self.spark.catalog.tableExists(
                self._view_of(table.name)
            ):
                snapshot.read(table).createOrReplaceTempView(self._view_of(table.name))
            if database and (db := Database(self.spark, database, self.path)).follows(
                table.name
            ):
                db.point(snapshot, table)
