"""Settings read from the Spark session config, so each environment needs only one properties file."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

DESTINATION = "spark.spokeflow.destination"
LANDING = "spark.spokeflow.landing"
DATABASE = "spark.spokeflow.database"

# The settings below only affect execution plans, never results.
HOT_KEY_ROWS = "spark.spokeflow.hotKeyRows"
CROWDED_CELL_POINTS = "spark.spokeflow.crowdedCellPoints"
STEP_ROWS = "spark.spokeflow.stepRows"
DAY_FOLDERS = "spark.spokeflow.dayFolders"
BATCH_BYTES = "spark.spokeflow.batchBytes"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

_BYTE_UNITS = ("", "k", "m", "g", "t", "p")

# Spark sizes tasks by compressed bytes, but a status row that takes 5 bytes on disk takes over 100 in memory.
_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
_WRITE_DEFAULTS = {
    OPEN_FILES: "32",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_tuning_lock = Lock()
_tuning_ref_counts: Counter[SparkSession] = Counter()
_tuned_sessions: dict[SparkSession, ExitStack] = {}


def database(spark: SparkSession) -> str:
    """Return the database in which the models are published."""
    return spark.conf.get(DATABASE, "spokeflow")


def hot_key_rows(spark: SparkSession, total_rows: int = 0) -> int:
    """Return the row count above which a skewed key is split across tasks in windows and shuffle joins.

    Defaults to half the average of `total_rows` per shuffle partition, with a minimum of 20,000.
    """
    return int(
        spark.conf.get(HOT_KEY_ROWS, None)
        or max(total_rows // (2 * shuffle_partitions(spark)), 20_000)
    )


def batch_bytes(spark: SparkSession) -> int:
    """Return the approximate bytes of landed files per micro-batch. A larger file gets its own batch."""
    return _parse_bytes(spark.conf.get(BATCH_BYTES, "4g"))


def max_day_folders(spark: SparkSession) -> int:
    """Return the folder count above which a stream compacts a day partition."""
    return int(spark.conf.get(DAY_FOLDERS, "256"))


def max_cell_points(spark: SparkSession) -> int:
    """Return the point count above which a grid cell is subdivided before distances are computed."""
    return int(spark.conf.get(CROWDED_CELL_POINTS, "128"))


def step_rows(spark: SparkSession) -> int:
    """Return the approximate number of rows a replay, backfill or compaction processes between commits."""
    return int(spark.conf.get(STEP_ROWS, "500000000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def open_files(spark: SparkSession) -> int:
    """Return how many day partitions a task can write concurrently. If 0, Spark sorts its rows by day first."""
    return int(spark.conf.get(OPEN_FILES))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative when broadcasting is disabled."""
    return _parse_bytes(spark.conf.get(BROADCAST_THRESHOLD))


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit)


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def tuned(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap task sizes to avoid spills, and configure writes to produce compact files without a sort.

    Smaller sizes and write settings already set on the session are preserved. Contexts may overlap across
    threads: the original settings are restored when the last one exits.
    """
    with _tuning_lock:
        if not _tuning_ref_counts[spark]:
            sizes = {
                name: min(spark.conf.get(name, cap), cap, key=_parse_bytes)
                for name, cap in _SIZE_LIMITS.items()
            }
            defaults = {
                name: value
                for name, value in _WRITE_DEFAULTS.items()
                if spark.conf.get(name, None) is None
            }
            _tuned_sessions[spark] = ExitStack()
            _tuned_sessions[spark].enter_context(overridden(spark, sizes | defaults))
        _tuning_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _tuning_lock:
            _tuning_ref_counts[spark] -= 1
            if not _tuning_ref_counts[spark]:
                del _tuning_ref_counts[spark]
                _tuned_sessions.pop(spark).close()
