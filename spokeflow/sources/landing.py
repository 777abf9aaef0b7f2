"""The landing zone, where pollers and loaders write files for jobs to ingest.

Each dataset has its own folder. Documents land as JSON Lines, one response per line, with identifiers,
scheduled and fetch timestamps, HTTP status, and `body`. Storing the body as a string means a malformed
response cannot corrupt the file, and many responses can share one splittable file.
Rows that are already typed land as Parquet.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, struct, to_json, when

from spokeflow import settings
from spokeflow.functions.json_values import UNLIMITED_LENGTH_OPTIONS
from spokeflow.operators.rows import empty_dataframe
from spokeflow.session import run_concurrently
from spokeflow.sinks.files import Folder
from spokeflow.sinks.scratch import allocate_scratch_folder
from spokeflow.sources.catalog import Catalog
from spokeflow.sources.schemas import SCHEMAS, declared_columns

# Metadata columns added to each line. `torn_line` holds the text of a corrupt or incomplete record.
LINE_COLUMNS = ("torn_line", "file", "landed_at")

_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_READ_OPTIONS = {
    "timeZone": "UTC",
    "recursiveFileLookup": "true",
    "columnNameOfCorruptRecord": "torn_line",
}
_NULLABLE_COLUMNS = ("http_status", "body")


@dataclass(frozen=True)
class LandingZone:
    """Files at any depth under `<folder>/<dataset>/`, where a dataset is a source table such as `station_docs`.

    If `feeds_streams` is set, jobs also write the typed rows they load to the zone for streaming consumers.
    """

    spark: SparkSession
    folder: str
    feeds_streams: bool = True

    @classmethod
    def from_archive(cls, archive: Catalog, *datasets: str) -> Self:
        """Copy archived tables into a new landing zone to replay them through ingestion."""
        zone = cls(
            archive.spark,
            allocate_scratch_folder(archive.spark, "landing"),
            feeds_streams=False,
        )
        run_concurrently(
            archive.spark,
            *(
                partial(zone.land, dataset, archive.read(dataset))
                for dataset in datasets
            ),
        )
        return zone

    def land(self, dataset: str, df: DataFrame, delivery: str | None = None) -> bool:
        """Write `df` to the zone atomically. Return False if the named `delivery` already exists."""
        if delivery and Folder(self.spark, self._path(dataset)).exists(delivery):
            return False
        self.release(dataset, self.prepare(dataset, df), delivery)
        return True

    def prepare(self, dataset: str, df: DataFrame) -> str:
        """Stage `df` in a folder hidden from readers and return the staging ID to pass to `release`."""
        staging_id = uuid4().hex
        with settings.tuned(self.spark):
            df.write.save(
                f"{self._path(dataset)}/_draft-{staging_id}",
                _format(dataset),
                **_WRITE_OPTIONS,
            )
        return staging_id

    def release(
        self, dataset: str, staging_id: str, delivery: str | None = None
    ) -> None:
        """Make a staged delivery visible to readers. This is a no-op if it was already released."""
        folder = Folder(self.spark, self._path(dataset))
        if folder.exists(f"_draft-{staging_id}"):
            folder.rename(f"_draft-{staging_id}", delivery or staging_id)

    def files(self, dataset: str) -> DataFrame:
        """Return `file`, `landed_at` and `bytes` for each of the dataset's files without opening them."""
        files_df = self.spark.read.load(
            self._path(dataset), "binaryFile", recursiveFileLookup=True
        )
        return files_df.select(*_origin(), col("length").alias("bytes"))

    def lines(self, dataset: str, files: Sequence[str]) -> DataFrame:
        """Read all lines from the given document files, including corrupt lines."""
        if not files:
            return empty_dataframe(
                self.spark, f"{_schema(dataset)}, file string, landed_at timestamp"
            )
        return self._load(
            self.spark.read,
            dataset,
            [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files],
        )

    def read(self, dataset: str) -> DataFrame:
        """Read all of the dataset's landed rows or documents, excluding corrupt lines."""
        landed_df = self._load(self.spark.read, dataset, self._path(dataset))
        return (
            drop_corrupt_lines(landed_df) if _format(dataset) == "json" else landed_df
        )

    def stream(self, dataset: str, bounded: bool = True) -> DataFrame:
        """Stream rows or document lines from new files. If `bounded`, a backlog is split across micro-batches."""
        rate_limit = (
            {"maxBytesPerTrigger": settings.batch_bytes(self.spark)} if bounded else {}
        )
        # By default, Spark skips files that are more than a week older than the newest file.
        return self._load(
            self.spark.readStream.options(maxFileAge="36500d", **rate_limit),
            dataset,
            self._path(dataset),
        )

    def _load(self, reader, dataset: str, path: str | list[str]) -> DataFrame:
        df = reader.load(
            path,
            _format(dataset),
            _schema(dataset),
            **_READ_OPTIONS,
            **UNLIMITED_LENGTH_OPTIONS,
        )
        if _format(dataset) != "json":
            return df
        columns = declared_columns(dataset)
        is_incomplete = reduce(
            or_, (isnull(name) for name in columns if name not in _NULLABLE_COLUMNS)
        )
        corrupt_record = coalesce(
            "torn_line", when(is_incomplete, to_json(struct(*columns), _WRITE_OPTIONS))
        )
        return df.select(*columns, corrupt_record.alias("torn_line"), *_origin())

    def _path(self, dataset: str) -> str:
        """Return the dataset's folder, creating it if needed because a job may start before any data has landed."""
        Folder(self.spark, self.folder).create(dataset)
        return f"{self.folder}/{dataset}"


def drop_corrupt_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out corrupt lines and drop the line metadata columns."""
    return lines_df.filter(col("torn_line").isNull()).drop(*LINE_COLUMNS)


def _origin() -> list[Column]:
    return [
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_modification_time").alias("landed_at"),
    ]


def _format(dataset: str) -> str:
    return "json" if dataset.endswith("_docs") else "parquet"


def _schema(dataset: str) -> str:
    return (
        f"{SCHEMAS[dataset]}, torn_line string"
        if _format(dataset) == "json"
        else SCHEMAS[dataset]
    )
