"""Register stored tables in a Spark catalog database so other sessions and dashboards can query them."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.catalog import Table as CatalogEntry

from spokeflow import settings
from spokeflow.functions.clock import MICROS_PER_DAY
from spokeflow.sinks.store import Snapshot
from spokeflow.sinks.table import Table
from spokeflow.sources.schemas import declared_columns

_COMMENT_PREFIX = "Published from "
# Discover partitions from the table location, so changing the location switches all partitions at once.
_PARTITION_DISCOVERY_SETTINGS = {"spark.sql.hive.manageFilesourcePartitions": "false"}


class NameTakenError(RuntimeError):
    """Raised when a table or view with the same name exists and was not published by any destination."""


@dataclass(frozen=True)
class Database:
    """The catalog entries of the destination at `origin`. Each is repointed to new data in a single statement."""

    spark: SparkSession
    name: str
    origin: str

    def create(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {_quote_sql_string(f'{self.origin}/_database')}"
        )

    def follows(self, name: str) -> bool:
        """Return whether the table or view exists and was published by this destination."""
        entry = self._entry(name)
        return entry is not None and entry.description == _COMMENT_PREFIX + self.origin

    def define_view(self, name: str, query: str) -> None:
        if self._claim(name, "VIEW"):
            self.spark.sql(
                f"CREATE VIEW {self.name}.{name} COMMENT {_quote_sql_string(_COMMENT_PREFIX + self.origin)} AS {query}"
            )
        else:
            self.spark.sql(f"ALTER VIEW {self.name}.{name} AS {query}")

    def point(self, snapshot: Snapshot, table: Table) -> None:
        """Point the table's catalog entry at its data in the snapshot.

        A model produced by a single write is registered as an external table. Raw tables and models refreshed
        incrementally by day span multiple locations, so they are registered as views.
        """
        location = snapshot.location(table)
        full_name = f"{self.name}.{table.name}"
        if not location or declared_columns(table.name):
            self.define_view(table.name, _select_folders_sql(snapshot, table))
        elif self._claim(table.name, "EXTERNAL", snapshot.schema(table).names):
            partition_clause = (
                f"PARTITIONED BY ({table.day_column})" if table.day_of else ""
            )
            with settings.overridden(self.spark, _PARTITION_DISCOVERY_SETTINGS):
                self.spark.sql(
                    f"CREATE TABLE {full_name} ({snapshot.schema(table).toDDL()}) USING parquet {partition_clause} "
                    f"LOCATION {_quote_sql_string(location)} COMMENT {_quote_sql_string(_COMMENT_PREFIX + self.origin)}"
                )
        else:
            self.spark.sql(
                f"ALTER TABLE {full_name} SET LOCATION {_quote_sql_string(location)}"
            )

    def _entry(self, name: str) -> CatalogEntry | None:
        catalog = self.spark.catalog
        full_name = f"{self.name}.{name}"
        return catalog.getTable(full_name) if catalog.tableExists(full_name) else None

    def _claim(
        self, name: str, table_type: str, columns: list[str] | None = None
    ) -> bool:
        """Return whether the entry must be created, dropping an incompatible one first. No data files are deleted."""
        entry = self._entry(name)
        full_name = f"{self.name}.{name}"
        if entry is None:
            return True
        if entry.tableType == "MANAGED" or not (entry.description or "").startswith(
            _COMMENT_PREFIX
        ):
            raise NameTakenError(
                f"{full_name} exists and was not published from a destination"
            )
        matches_type_and_origin = (entry.tableType, entry.description) == (
            table_type,
            _COMMENT_PREFIX + self.origin,
        )
        if matches_type_and_origin and (
            columns is None or columns == self.spark.table(full_name).columns
        ):
            return False
        self.spark.sql(
            f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {full_name}"
        )
        return True


def _select_folders_sql(snapshot: Snapshot, table: Table) -> str:
    """Build a SELECT over the table's folders. Raw tables expose only declared columns, which every file has."""
    schema = snapshot.schema(table)
    folders = snapshot.folders(table)
    columns = {name: name for name in declared_columns(table.name) or schema.names}
    if not folders:
        null_columns = (
            f"CAST(NULL AS {schema[name].dataType.simpleString()}) AS {name}"
            for name in columns
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    if table.day_of and table.day_column in columns:
        columns[table.day_column] = (
            f"date_from_unix_date(floor(unix_micros({table.day_of}) / {MICROS_PER_DAY}))"
        )
    path_glob = (
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", snapshot.path).replace("`", "``")
        + f"/{{{','.join(folders)}}}"
    )
    return f"SELECT {', '.join(f'{expr} AS {name}' for name, expr in columns.items())} FROM parquet.`{path_glob}`"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
