"""Lease-based locking to prevent concurrent runs against the same destination."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from threading import Event, Thread
from typing import Any
from uuid import uuid4

from spokeflow.functions.clock import utc
from spokeflow.sinks.store import ConcurrentChangeError, Store

logger = logging.getLogger(__name__)

ACTIVE_RUN = "active_run"
HELD_UNTIL = "held_until"
LAST_RUN = "last_run"

_RENEWALS_PER_LEASE = 3


class RunInProgressError(RuntimeError):
    """Raised when another run holds the lease on the destination."""


@contextmanager
def exclusive_run(store: Store, term: timedelta) -> Iterator[dict[str, Any]]:
    """Hold an exclusive lease on the destination, yielding a dict that is saved as the run record on exit.

    A killed run cannot release its lease, so the lease expires after `term` unless renewed by a heartbeat.
    If a run outlives its lease, the stores still reject the second of two concurrent transactions.
    """
    run_id, stop_event = uuid4().hex, Event()

    def create_lease() -> dict[str, str]:
        return {ACTIVE_RUN: run_id, HELD_UNTIL: (datetime.now(UTC) + term).isoformat()}

    def update_if_lease_held(metadata: dict[str, Any]) -> None:
        with store.change() as txn:
            if txn.notes[ACTIVE_RUN] == run_id:
                txn.notes |= metadata

    def run_heartbeat() -> None:
        while not stop_event.wait(term.total_seconds() / _RENEWALS_PER_LEASE):
            try:
                update_if_lease_held(create_lease())
            except Exception:
                logger.exception("could not renew the claim on %s", store.path)

    _claim(store, create_lease())
    run_record = {"id": run_id, "started_at": datetime.now(UTC).isoformat()}
    heartbeat_thread = Thread(target=run_heartbeat, daemon=True)
    heartbeat_thread.start()
    try:
        yield run_record
    finally:
        stop_event.set()
        heartbeat_thread.join()
        update_if_lease_held({ACTIVE_RUN: None, LAST_RUN: run_record})


def _claim(store: Store, lease: dict[str, str]) -> None:
    try:
        with store.change() as txn:
            if txn.notes.get(ACTIVE_RUN) and utc(txn.notes[HELD_UNTIL]) > datetime.now(
                UTC
            ):
                raise RunInProgressError(
                    f"another run holds {store.path} until at least {txn.notes[HELD_UNTIL]}"
                )
            txn.notes |= lease
    except ConcurrentChangeError as error:
        raise RunInProgressError(
            f"another run has just claimed {store.path}"
        ) from error
