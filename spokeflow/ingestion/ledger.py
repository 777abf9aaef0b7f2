"""Track which documents a store has processed.

Ledger entries are committed in the same transaction as the rows they describe, so after an interruption either
both exist or neither does. The exactly-once guarantee rests entirely on this atomicity.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from spokeflow.session import run_concurrently
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Transaction, Snapshot
from spokeflow.sinks.table import Table
from spokeflow.sources.documents import (
    OK,
    filter_invalid_documents,
    clear_parsed_bodies,
)

LEDGER = Table("document_ledger", day_of="scheduled_at")
REJECTED_DOCUMENTS = Table("rejected_documents", day_of="scheduled_at")


def build_ledger_entries(
    documents: DataFrame, origin: str, is_loaded: Column
) -> DataFrame:
    """Build ledger entries for documents of one origin. A document seen first and loaded later gets two entries."""
    return documents.select(
        lit(origin).alias("origin"), "doc_id", "scheduled_at", is_loaded.alias("loaded")
    )


def filter_not_in_ledger(
    snapshot: Snapshot, documents: DataFrame, origin: str, as_loaded: bool = False
) -> DataFrame:
    """Return the documents missing from the ledger or, with `as_loaded`, those not marked as loaded.

    Duplicates of a document share its scheduled hour, so only the matching date partitions of the ledger are read.
    """
    if not snapshot.has(LEDGER):
        return documents
    entries = snapshot.read(LEDGER, LEDGER.days_in(documents)).filter(
        col("origin") == origin
    )
    return documents.join(
        entries.filter("loaded") if as_loaded else entries, "doc_id", "left_anti"
    )


def load_new_documents(
    change: Transaction,
    documents: DataFrame,
    origin: str,
    inspect: Callable[[DataFrame], DataFrame],
    load: Callable[[DataFrame], None],
) -> None:
    """Inspect unprocessed documents, pass them to `load`, quarantine the invalid ones, and update the ledger."""
    inspected = materialize(
        clear_parsed_bodies(inspect(filter_not_in_ledger(change, documents, origin)))
    )
    run_concurrently(
        change.spark,
        lambda: load(inspected),
        lambda: change.append(REJECTED_DOCUMENTS, filter_invalid_documents(inspected)),
        lambda: change.append(
            LEDGER, build_ledger_entries(inspected, origin, col("verdict") == OK)
        ),
    )
