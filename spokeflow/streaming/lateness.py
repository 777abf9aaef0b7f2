"""Handling of late-arriving status rows for the live tables.

Lateness is determined by a row's own timestamps, not by its micro-batch, so results do not depend on
batch boundaries. Watermarks are only used to evict state and are set so that they never drop a row.
"""

import logging

from pyspark.sql import Column, DataFrame

from spokeflow.functions.clock import MICROS_PER_HOUR, micros_between
from spokeflow.sinks.store import Transaction

logger = logging.getLogger(__name__)

LATE_AFTER_HOURS = 24
LATE_ROWS_KEY = "late_rows"

_WATERMARK_DELAY = f"{LATE_AFTER_HOURS + 1} hours"


def is_late() -> Column:
    """Return a predicate for rows loaded more than a day after their ingestion run."""
    return (
        micros_between("ingested_at", "loaded_at") > LATE_AFTER_HOURS * MICROS_PER_HOUR
    )


def drop_late_rows(status: DataFrame) -> DataFrame:
    """Filter out late-arriving rows."""
    return status.filter(~is_late())


def split_with_watermarks(status: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split an arrival-ordered stream into watermarked on-time and late streams. A query must use both.

    State is evicted by `ingested_at`. Spark uses the minimum of a query's watermarks, so the one on
    `loaded_at` prevents a future-dated row from evicting state that later arrivals still need.
    """
    return (
        drop_late_rows(status).withWatermark("ingested_at", _WATERMARK_DELAY),
        status.withWatermark("loaded_at", _WATERMARK_DELAY).filter(is_late()),
    )


def record_late_row_count(txn: Transaction, late_rows: DataFrame) -> None:
    """Add a batch's late row count to the running total in the store's `notes` metadata."""
    txn.notes[LATE_ROWS_KEY] = txn.notes.get(LATE_ROWS_KEY, 0) + late_rows.count()
    logger.info("%d late status rows left out so far", txn.notes[LATE_ROWS_KEY])
