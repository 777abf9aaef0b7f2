"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spokeflow import settings
from spokeflow.sinks.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_allocated_folders: ContextVar[list[str]] = ContextVar(
    "scratch folders of the enclosing block"
)


def allocate_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for a new scratch folder."""
    name = f"spokeflow-{label}-{uuid4().hex}"
    _allocated_folders.get([]).append(name)
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{name}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, using `spark` if given or else its own session.

    This truncates lineage in iterative jobs, avoids recomputing DataFrames with multiple consumers, and gives
    the planner accurate size statistics.
    """
    spark = spark or rows.sparkSession
    path = allocate_scratch_folder(spark, "step")
    with settings.tuned(rows.sparkSession):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit. DataFrames backed by them must not be used afterwards."""
    folder_names: list[str] = []
    token = _allocated_folders.set(folder_names)
    try:
        yield
    finally:
        _allocated_folders.reset(token)
        for name in folder_names:
            Folder(spark, _get_checkpoint_dir(spark)).remove(name)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokeflow-"))
    return sc.getCheckpointDir()
