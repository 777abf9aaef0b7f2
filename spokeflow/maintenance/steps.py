"""Split a long rewrite into separately committed batches, so an interruption loses at most one batch of work."""

from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import SparkSession

from spokeflow import settings


def days_in_steps(
    spark: SparkSession, rows_per_day: Mapping[date, int]
) -> Iterator[list[date]]:
    """Yield batches of days, oldest first, within the `step_rows` limit. A day over the limit gets its own batch."""
    batch: list[date] = []
    remaining_capacity = max_rows = settings.step_rows(spark)
    for day, row_count in sorted(rows_per_day.items()):
        if batch and row_count > remaining_capacity:
            yield batch
            batch, remaining_capacity = [], max_rows
        batch.append(day)
        remaining_capacity -= row_count
    if batch:
        yield batch
