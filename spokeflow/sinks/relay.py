"""Forward rows appended to a raw table to the landing zone that the streaming jobs read."""

from collections.abc import Iterator
from contextlib import contextmanager

from spokeflow.sinks.store import Transaction, Store
from spokeflow.sinks.table import Table
from spokeflow.sources.landing import LandingZone
from spokeflow.sources.schemas import declared_columns

_LAST_DELIVERY = "last_relayed_delivery"


@contextmanager
def relaying(
    store: Store, table: Table, zone: LandingZone | None
) -> Iterator[Transaction]:
    """Open a transaction that also delivers the table's new rows exactly once to `zone`, if given.

    The delivery is staged, recorded in the transaction, and released after the commit. If the job fails between
    commit and release, the next run releases it.
    """

    def release_pending_delivery() -> None:
        if zone and _LAST_DELIVERY in transaction.notes:
            zone.release(table.name, transaction.notes[_LAST_DELIVERY])

    with store.change() as transaction:
        release_pending_delivery()
        yield transaction
        if (
            zone
            and zone.feeds_streams
            and transaction.written.intersection(transaction.folders(table))
        ):
            written_df = transaction.read_written(table).select(
                *declared_columns(table.name)
            )
            transaction.notes[_LAST_DELIVERY] = zone.prepare(table.name, written_df)
    release_pending_delivery()
