"""Catalogs resolve source tables by name, so jobs do not depend on storage locations."""

from dataclasses import dataclass
from os import PathLike
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from spokeflow.sources.schemas import SCHEMAS


class Catalog(Protocol):
    """Interface for looking up source tables by name."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        """Read the current contents of the table."""

    def relation(self, name: str) -> str:
        """Return the table reference to use in a SQL view's FROM clause."""


# Queries that accept a source treat a plain path as a `FolderCatalog`.
Source = Catalog | str | PathLike


@dataclass(frozen=True)
class FolderCatalog:
    """Tables stored at `<folder>/<name>.parquet`, each either a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def relation(self, name: str) -> str:
        return f"parquet.`{self._path(name).replace('`', '``')}`"

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


@dataclass(frozen=True)
class DatabaseCatalog:
    """Tables registered in a database of the Spark session catalog, in any storage format."""

    spark: SparkSession
    database: str

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.relation(name))

    def relation(self, name: str) -> str:
        return f"{self.database}.{name}"


def as_catalog(spark: SparkSession, source: Source) -> Catalog:
    """Wrap a path in a `FolderCatalog`, or return an existing catalog unchanged."""
    return (
        FolderCatalog(spark, str(source))
        if isinstance(source, str | PathLike)
        else source
    )


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read the named table from a source."""
    return as_catalog(spark, source).read(name)


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read the named tables from a source."""
    return [read_table(spark, source, name) for name in names]
