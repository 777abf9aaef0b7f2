"""Row counts and checksums for verifying rewritten or copied data."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import AtomicType, StructField

from spokeflow.functions.clock import utc_date
from spokeflow.sinks.table import Table


class VerificationError(RuntimeError):
    """The written data failed verification and was not committed."""


class Fingerprint(NamedTuple):
    """Row count and checksum of a dataset, independent of row order but sensitive to duplicates."""

    rows: int
    checksum: int


def rows_per_day(df: DataFrame, table: Table) -> dict[date, int]:
    """Count the rows in each day partition of a stored table, which only requires reading the Parquet footers."""
    return dict(df.groupBy(table.day_column).count().collect())


def compute_daily_fingerprints(
    rows: DataFrame, timestamp_column: str
) -> dict[date, Fingerprint]:
    """Compute a fingerprint for each UTC day in a single scan, without shuffling the input rows."""
    per_day = rows.groupBy(utc_date(timestamp_column)).agg(
        F.count("*"), _checksum(rows)
    )
    return {
        day: Fingerprint(count, int(checksum))
        for day, count, checksum in per_day.collect()
    }


def fingerprint(rows: DataFrame) -> Fingerprint:
    """Compute the fingerprint of an entire DataFrame."""
    count, checksum = rows.agg(F.count("*"), _checksum(rows)).first()
    return Fingerprint(count, int(checksum or 0))


def _checksum(rows: DataFrame) -> Column:
    return F.sum(
        xxhash64(
            *(expr for field in rows.schema for expr in _null_safe_hash_inputs(field))
        ).cast("decimal(38, 0)")
    )


def _null_safe_hash_inputs(field: StructField) -> list[Column]:
    """Return a null flag and the value. Spark's hashes skip nulls, so (1, null) and (null, 1) otherwise collide."""
    value = col(field.name)
    return [
        value.isNull(),
        value if isinstance(field.dataType, AtomicType) else value.cast("string"),
    ]
