"""Expire old raw status partitions and reclaim storage from expired or replaced data, without reading any rows."""

import logging
from datetime import date, timedelta

from spokeflow.ingestion.records import list_table_and_children
from spokeflow.sinks.store import UnreferencedFolder, Store
from spokeflow.warehouse import STATION_STATUS, Warehouse

logger = logging.getLogger(__name__)

RETENTION_DAYS = 60


def expire_status(
    store: Store, run_day: date | None = None, retention_days: int = RETENTION_DAYS
) -> list[date]:
    """Drop partitions more than `retention_days` before `run_day` (default: the latest day) and return their dates.

    The drop cascades to child tables. Files written by the current run are deleted immediately. Files from earlier
    runs become unreferenced and are listed by `Store.leftovers`.
    """
    expired = _drop_expired_days(store, run_day, retention_days)
    table_names = {
        table.name
        for table in list_table_and_children(store.snapshot(), STATION_STATUS)
    }
    unreferenced = [
        folder for folder in store.leftovers() if folder.table in table_names
    ]
    remaining = len(unreferenced) - len(store.remove_own(unreferenced))
    logger.info(
        "%d days of raw status expired; %d folders of earlier runs are still on disk",
        len(expired),
        remaining,
    )
    return expired


def reclaim(
    warehouse: Warehouse,
    run_day: date | None = None,
    retention_days: int = RETENTION_DAYS,
    remove: bool = False,
) -> dict[UnreferencedFolder, bool]:
    """Map each expired or replaced warehouse folder to whether it was deleted. Must not run while a job is writing.

    Without `remove`, this is a dry run. With it, expired partitions are dropped from their tables first, so every
    table stays readable if the job is interrupted. Only folders written by the current run are then deleted.
    """
    if not remove:
        snapshot = warehouse.stations.snapshot()
        days = _find_expired_days(
            snapshot.days(STATION_STATUS), run_day, retention_days
        )
        expired = [
            name
            for table in list_table_and_children(snapshot, STATION_STATUS)
            for name in snapshot.folders(table, days)
        ]
        unreferenced = (
            folder for store in warehouse.stores() for folder in store.leftovers()
        )
        return dict.fromkeys(
            [*map(warehouse.stations.describe, expired), *unreferenced], False
        )
    _drop_expired_days(warehouse.stations, run_day, retention_days)
    deletion_status = {}
    for store in warehouse.stores():
        folders = store.leftovers()
        deletion_status |= dict.fromkeys(folders, False) | dict.fromkeys(
            store.remove_own(folders), True
        )
    return deletion_status


def _find_expired_days(
    days: list[date], run_day: date | None, retention_days: int
) -> list[date]:
    return [
        day
        for day in days
        if day < (run_day or days[-1]) - timedelta(days=retention_days)
    ]


def _drop_expired_days(
    store: Store, run_day: date | None, retention_days: int
) -> list[date]:
    with store.change() as txn:
        expired = _find_expired_days(txn.days(STATION_STATUS), run_day, retention_days)
        for table in list_table_and_children(txn, STATION_STATUS):
            txn.drop_days(table, expired)
    return expired
