"""Outcomes of data tests and checks, and the severity levels that decide whether a run fails."""

import logging
from dataclasses import asdict, dataclass
from enum import StrEnum

from pyspark.sql import DataFrame

from spokeflow.sinks.store import Transaction, Store
from spokeflow.sinks.table import Table

logger = logging.getLogger(__name__)

PASS = "pass"

_OUTCOMES = "outcomes"


class Severity(StrEnum):
    """A warning is only reported. An error fails the run after all other checks have finished."""

    WARN = "warn"
    ERROR = "error"


@dataclass(frozen=True)
class Outcome:
    """The result of one test or check. `failures` is None if it could not be run."""

    name: str
    severity: str
    failures: int | None

    @property
    def status(self) -> str:
        return PASS if self.failures == 0 else str(self.severity)

    @property
    def fails_run(self) -> bool:
        return self.status == Severity.ERROR


def record(txn: Transaction, outcome: Outcome) -> None:
    """Log an outcome and save it in the store, overwriting any previous outcome with the same name."""
    level = {
        PASS: logging.INFO,
        Severity.WARN: logging.WARNING,
        Severity.ERROR: logging.ERROR,
    }[outcome.status]
    logger.log(
        level, "%s: %s (%s failures)", outcome.name, outcome.status, outcome.failures
    )
    txn.notes.setdefault(_OUTCOMES, {})[outcome.name] = asdict(outcome)


def read_outcomes(store: Store) -> dict[str, Outcome]:
    """Return the latest outcome of every test and check run against this destination, keyed by name."""
    return {
        name: Outcome(**fields)
        for name, fields in store.snapshot().notes.get(_OUTCOMES, {}).items()
    }


def record_violations(
    store: Store, name: str, severity: Severity, violations: DataFrame
) -> DataFrame:
    """Overwrite the table `name` with a check's violations, record the outcome, and return the stored rows."""
    table = Table(name)
    with store.change() as txn:
        txn.replace(table, violations)
        stored = txn.read(table)
        record(txn, Outcome(name, severity, stored.count()))
    return stored
