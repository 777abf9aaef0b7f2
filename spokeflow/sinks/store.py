"""Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old data before the new data is durable, and a job cannot read
the path it is overwriting. Spark therefore always writes to a new folder, and a small versioned manifest
(the listing) records which folders make up each table:

    <store>/_listings/00000007/listing.json
    <store>/<table>/write=<id>/[<day column>=<date>/]part-*.parquet

Changes become visible to readers only when the next manifest is committed. A job that fails before the
commit leaves the tables unchanged, and partitions that are not rewritten keep their files.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from hashlib import sha1
from threading import Lock
from typing import Any, NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokeflow import settings
from spokeflow.operators.rows import empty_dataframe
from spokeflow.sinks.files import Folder
from spokeflow.sinks.scratch import temporary_scratch
from spokeflow.sinks.table import Table

_LISTING_FILE = "listing.json"
_EMPTY_LISTING = json.dumps({"tables": {}, "notes": {}})
_CLUSTERED_WRITE = "write=clustered-"
_PLAIN_WRITE = "write=plain-"

# Full paths of the folders written by this process, which are the only ones it may delete.
_written_in_this_run: set[str] = set()


class MissingTableError(LookupError):
    """Raised when reading a table that has not been written yet."""


class ConcurrentChangeError(RuntimeError):
    """Raised when another job committed first. None of this transaction is visible, so it is safe to retry."""


class UnreferencedFolder(NamedTuple):
    """A data folder that is no longer referenced by its table."""

    table: str
    path: str
    bytes: int


class Snapshot:
    """A store's tables and job metadata (`notes`) as of one manifest version."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest_json: str):
        self.spark = spark
        self.path = folder.path
        self._folder = folder
        manifest = json.loads(manifest_json)
        self._tables: dict[str, dict] = manifest["tables"]
        self.notes: dict[str, Any] = manifest["notes"]

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def requiring(self, *tables: Table) -> Self:
        """Return this snapshot, or raise `MissingTableError` if any of the tables is missing."""
        if missing := [table.name for table in tables if not self.has(table)]:
            raise MissingTableError(f"{self.path} has no table {missing[0]}")
        return self

    def tables(self) -> dict[str, Table]:
        """Return all tables by name, each with the timestamp column it is partitioned on."""
        return {
            name: Table(name, entry.get("day_of"))
            for name, entry in self._tables.items()
        }

    def schema(self, table: Table) -> StructType:
        return (
            StructType.fromJson(self._tables[table.name]["schema"])
            if self.has(table)
            else StructType()
        )

    def folders(self, table: Table, days: Collection[date] | None = None) -> list[str]:
        """Return the table's data folders relative to the store root, optionally filtered to `days`."""
        folders = self._tables[table.name]["folders"] if self.has(table) else []
        return [
            name
            for name in folders
            if days is None or _parse_partition_day(name) in days
        ]

    def days(self, table: Table) -> list[date]:
        """Return the dates of the non-empty partitions without scanning any data."""
        return sorted({_parse_partition_day(name) for name in self.folders(table)})

    def folders_per_day(self, table: Table) -> Counter[date]:
        return Counter(map(_parse_partition_day, self.folders(table)))

    def day_stamps(self, table: Table) -> dict[str, str]:
        """Return partition fingerprints by ISO date. Folders are immutable, so hashing their names detects changes."""
        folders_by_day = defaultdict(list)
        for name in self.folders(table):
            folders_by_day[_parse_partition_day(name).isoformat()].append(name)
        return {
            day: sha1(str(names).encode()).hexdigest()
            for day, names in folders_by_day.items()
        }

    def location(self, table: Table) -> str | None:
        """Return the single folder that contains exactly the table's data, or None if there is no such folder."""
        folders = self.folders(table)
        if not folders:
            return f"{self.path}/{table.name}/empty"
        write_folder = _parse_write_folder(folders[0])
        return (
            f"{self.path}/{write_folder}"
            if sorted(folders)
            == (_day_folders(self._folder, write_folder) or [write_folder])
            else None
        )

    def is_compact(self, table: Table, day: date) -> bool:
        """Return whether the day's partition was produced by a single clustered write."""
        folders = self.folders(table, [day])
        return len(folders) == 1 and _CLUSTERED_WRITE in folders[0]

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read the table. If `days` is given, other partitions are pruned before file listing."""
        return self.requiring(table)._read_folders(table, self.folders(table, days))

    def read_like(
        self, table: Table, template_df: DataFrame, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read the columns of `template_df` from the table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(table, days).select(*template_df.columns)
            if self.has(table)
            else empty_dataframe(self.spark, template_df.schema)
        )

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        schema = self.schema(table)
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self._folder.path}/{table.name}"
        )
        return reader.parquet(
            *(f"{self._folder.path}/{name}" for name in folders)
        ).select(*schema.names)


class Transaction(Snapshot):
    """A snapshot that includes uncommitted changes. Writes may run concurrently in multiple threads."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest_json: str):
        super().__init__(spark, folder, manifest_json)
        self.written: set[str] = set()
        self._lock = Lock()

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        schema, new_folders = self._write(table, df)
        self._tables[table.name] = {
            "schema": schema.jsonValue(),
            "day_of": table.day_of,
            "folders": new_folders,
        }

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` with schema evolution: new columns are added, and missing columns are read as null."""
        self.replace_days(table, df, days=())

    def replace_days(self, table: Table, df: DataFrame, days: Collection[date]) -> None:
        """Drop the partitions for `days` and append `df`."""
        schema, new_folders = self._write(table, df)
        with self._lock:
            self._tables[table.name] = {
                "schema": _merge_schemas(self.schema(table), schema).jsonValue(),
                "day_of": table.day_of,
                "folders": self._folders_except(table, days) + new_folders,
            }

    def drop(self, *tables: Table) -> None:
        """Drop the tables from the store if they exist."""
        for table in tables:
            self._tables.pop(table.name, None)

    def drop_days(self, table: Table, days: Collection[date]) -> None:
        """Drop the partitions for `days` if the table exists."""
        if self.has(table):
            self._tables[table.name]["folders"] = self._folders_except(table, days)

    def read_written(self, table: Table) -> DataFrame:
        """Read only the rows written to the table by this transaction."""
        return self._read_folders(
            table, [name for name in self.folders(table) if name in self.written]
        )

    def listing(self) -> str:
        return json.dumps({"tables": self._tables, "notes": self.notes})

    def _folders_except(self, table: Table, days: Collection[date]) -> list[str]:
        return [
            name
            for name in self.folders(table)
            if not days or _parse_partition_day(name) not in days
        ]

    def _write(self, table: Table, df: DataFrame) -> tuple[StructType, list[str]]:
        """Write `df` to a new folder and return the stored schema and the data folders created."""
        write_folder = f"{table.name}/{_CLUSTERED_WRITE if table.cluster_by else _PLAIN_WRITE}{uuid4().hex}"
        schema = table.write(df, f"{self._folder.path}/{write_folder}")
        new_folders = (
            _day_folders(self._folder, write_folder) if table.day_of else [write_folder]
        )
        if not new_folders:
            self._folder.remove(write_folder)
        self.written.update(new_folders)
        return schema, new_folders


class Store:
    """A group of tables committed together, with metadata (`notes`) in which jobs track their progress.

    `on_publish` is called after each commit with the new snapshot and the tables whose folders changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_publish: Callable[[Snapshot, list[Table]], None] | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._on_publish = on_publish

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, which is isolated from later commits."""
        return Snapshot(self.spark, self._folder, self._listing(self._latest_number()))

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        return self.snapshot().read(table, days)

    def read_all_files(self, table: Table) -> DataFrame:
        """Read all of the table's data files, including unreferenced ones."""
        reader = self.spark.read.schema(self.snapshot().schema(table)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self.path}/{table.name}")

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits. Nothing is committed if the block raises.

        Intermediate results materialized inside the block are deleted on exit.
        """
        version = self._latest_number()
        old_manifest = self._listing(version)
        transaction = Transaction(self.spark, self._folder, old_manifest)
        with settings.tuned(self.spark), temporary_scratch(self.spark):
            yield transaction
        new_manifest = transaction.listing()
        if new_manifest != old_manifest and not self._folder.create_once(
            _listing_folder(version + 1), _LISTING_FILE, new_manifest
        ):
            raise ConcurrentChangeError(
                f"another job changed {self.path} in the meantime"
            )
        _written_in_this_run.update(
            f"{self.path}/{name}" for name in transaction.written
        )
        if self._on_publish:
            old_snapshot = Snapshot(self.spark, self._folder, old_manifest)
            changed_tables = [
                table
                for table in transaction.tables().values()
                if transaction.folders(table) != old_snapshot.folders(table)
            ]
            self._on_publish(transaction, changed_tables)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite one table and read it back with the same columns as `df`."""
        with self.change() as transaction:
            transaction.replace(table, df)
        return transaction.read_like(table, df)

    def leftovers(self) -> list[UnreferencedFolder]:
        """Return the data folders that no table references. Only reliable while no job is writing."""
        snapshot, unreferenced = self.snapshot(), []
        for table_name in (
            name for name in self._folder.names_in("") if not name.startswith("_")
        ):
            referenced = set(snapshot.folders(Table(table_name)))
            write_names = (
                name
                for name in self._folder.names_in(table_name)
                if name.startswith("write=")
            )
            for write_folder in (f"{table_name}/{name}" for name in write_names):
                unreferenced += sorted(
                    set(_day_folders(self._folder, write_folder) or [write_folder])
                    - referenced
                )
        return list(map(self.describe, unreferenced))

    def describe(self, folder: str) -> UnreferencedFolder:
        return UnreferencedFolder(
            folder.split("/")[0], f"{self.path}/{folder}", self._folder.bytes_in(folder)
        )

    def remove_own(
        self, unreferenced: Iterable[UnreferencedFolder]
    ) -> list[UnreferencedFolder]:
        """Delete and return the given folders that this process wrote. The rest are left to storage-level cleanup."""
        owned_folders = [
            folder for folder in unreferenced if folder.path in _written_in_this_run
        ]
        names = [folder.path.removeprefix(f"{self.path}/") for folder in owned_folders]
        for name in names:
            self._folder.remove(name)
            _written_in_this_run.discard(f"{self.path}/{name}")
        for write_folder in set(map(_parse_write_folder, names)):
            if not _day_folders(self._folder, write_folder):
                self._folder.remove(write_folder)
        return owned_folders

    def _latest_number(self) -> int:
        """Return the latest manifest version. Versions are contiguous, so a galloping search needs few probes."""
        version, step = 0, 1
        while step:
            if self._folder.exists(_listing_folder(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _listing(self, version: int) -> str:
        return (
            self._folder.read_text(f"{_listing_folder(version)}/{_LISTING_FILE}")
            if version
            else _EMPTY_LISTING
        )


def changed_days(
    old_fingerprints: dict[str, str], new_fingerprints: dict[str, str]
) -> set[date]:
    """Return the dates of partitions added, removed or modified between two `day_stamps` results."""
    return {
        date.fromisoformat(day)
        for day, _ in old_fingerprints.items() ^ new_fingerprints.items()
    }


def _listing_folder(version: int) -> str:
    return f"_listings/{version:08d}"


def _day_folders(root: Folder, write_folder: str) -> list[str]:
    return [
        f"{write_folder}/{name}"
        for name in root.names_in(write_folder)
        if "_day=" in name
    ]


def _parse_write_folder(folder: str) -> str:
    return "/".join(folder.split("/")[:2])


def _parse_partition_day(folder: str) -> date:
    return date.fromisoformat(folder.rsplit("=", 1)[1])


def _merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Append new columns to the stored schema. Raise `TypeError` if an existing column changes type."""
    for column in incoming:
        if (
            column.name in stored.names
            and stored[column.name].dataType != column.dataType
        ):
            raise TypeError(
                f"{column.name} is stored as {stored[column.name].dataType}, not {column.dataType}"
            )
    return StructType(
        [*stored, *(column for column in incoming if column.name not in stored.names)]
    )
