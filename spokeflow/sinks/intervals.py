"""Interval tables, partitioned so that updates do not rewrite old closed intervals."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from spokeflow.operators.rows import empty_dataframe
from spokeflow.session import run_concurrently
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Transaction, Snapshot
from spokeflow.sinks.table import Table


@dataclass(frozen=True)
class IntervalTable:
    """Intervals in two tables that share a `schema`: open (`end` is null) and closed (partitioned by end date)."""

    name: str
    schema: str
    end: str

    @property
    def open(self) -> Table:
        return Table(f"open_{self.name}")

    @property
    def closed(self) -> Table:
        return Table(f"closed_{self.name}", day_of=self.end)

    def read(self, snapshot: Snapshot, since: date = date.min) -> DataFrame:
        """Return the intervals that are open or ended on or after `since`."""
        template = empty_dataframe(snapshot.spark, self.schema)
        closed = snapshot.read_like(self.closed, template, self._days(snapshot, since))
        return snapshot.read_like(self.open, template).unionByName(closed)

    def update(
        self, txn: Transaction, since: date, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the intervals that `read` returns for `since`, and overwrite them with the result."""
        current = self.read(txn, since)
        updated = materialize(transform(current).select(*current.columns))
        days = self._days(txn, since)
        run_concurrently(
            txn.spark,
            lambda: txn.replace(self.open, updated.filter(isnull(self.end))),
            lambda: txn.replace_days(
                self.closed, updated.filter(isnotnull(self.end)), days
            ),
        )

    def _days(self, snapshot: Snapshot, since: date) -> list[date]:
        return [day for day in snapshot.days(self.closed) if day >= since]
