"""Backfill a live table by replaying archived tables through its streaming job."""

from functools import partial
from itertools import compress, pairwise
from math import ceil
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from spokeflow import settings
from spokeflow.operators.rows import union_all
from spokeflow.session import run_concurrently
from spokeflow.sinks.files import Folder
from spokeflow.sources.catalog import Catalog
from spokeflow.sources.landing import LandingZone
from spokeflow.streaming.live_tables import LiveTable
from spokeflow.warehouse import Warehouse

# The arrival timestamp column for each kind of stream.
_ARRIVAL_TIME_COLUMNS = {
    "station_status": "loaded_at",
    "station_loads": "loaded_at",
    "station_docs": "fetched_at",
    "weather_docs": "fetched_at",
    "weather": "ingested_at",
}

_REPLAY_PLAN_KEY = "replay_plan"
_PERIODS_DONE_KEY = "replay_periods_done"
_ROWS_PER_STATE_PARTITION = 1_000_000


def replay(
    archive: Catalog, warehouse: Warehouse, table: LiveTable, min_deliveries: int
) -> None:
    """Deliver the archive in arrival order, one period at a time, draining the job after each delivery.

    Archive files are not necessarily in arrival order, and processing them as one batch would put all their
    rows in the job's state at once. The plan and progress are persisted, so an interrupted replay resumes
    where it stopped and rerunning a completed one is a no-op.
    """
    store = table.store_in(warehouse)
    sources = {kind: archive.read(kind).drop(*table.ignores) for kind in table.streams}
    with store.change() as txn:
        if _REPLAY_PLAN_KEY not in txn.notes:
            txn.notes |= {
                _REPLAY_PLAN_KEY: _build_replay_plan(sources, min_deliveries),
                _PERIODS_DONE_KEY: 0,
            }
    plan = txn.notes[_REPLAY_PLAN_KEY]
    periods_done = txn.notes[_PERIODS_DONE_KEY]
    zone = LandingZone(store.spark, f"{store.path}/_deliveries", feeds_streams=False)

    def land_period(kind: str, name: str, start: int, stop: int) -> bool:
        min_ts, max_ts = (timestamp_micros(lit(micros)) for micros in (start, stop - 1))
        return zone.land(
            kind,
            sources[kind].filter(
                col(_ARRIVAL_TIME_COLUMNS[kind]).between(min_ts, max_ts)
            ),
            name,
        )

    for period_number, period in enumerate(
        pairwise(plan["bounds"][periods_done:]), start=periods_done + 1
    ):
        name = f"period-{period_number}"
        newly_landed = run_concurrently(
            store.spark,
            *(partial(land_period, kind, name, *period) for kind in sources),
        )
        table.job(zone, warehouse, archive).drain(store, plan["state_partitions"])
        with store.change() as txn:
            txn.notes[_PERIODS_DONE_KEY] = period_number
        for kind in compress(sources, newly_landed):
            Folder(store.spark, zone.folder).remove(f"{kind}/{name}")


def _build_replay_plan(
    sources: dict[str, DataFrame], min_deliveries: int
) -> dict[str, Any]:
    """Split the arrival time range into equal periods and choose a state partition count sized for one period.

    Every state partition writes a file per batch, so the count is limited to what the cores or row volume require.
    """
    arrivals = union_all(
        df.select(unix_micros(_ARRIVAL_TIME_COLUMNS[kind]).alias("at"))
        for kind, df in sources.items()
    )
    min_ts, max_ts, num_rows = arrivals.agg(
        zeroifnull(F.min("at")), zeroifnull(F.max("at")), count("*")
    ).first()
    spark = arrivals.sparkSession
    num_periods = max(min_deliveries, ceil(num_rows / settings.step_rows(spark)))
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        num_rows // num_periods // _ROWS_PER_STATE_PARTITION,
    )
    return {
        "bounds": [
            min_ts + (max_ts + 1 - min_ts) * index // num_periods
            for index in range(num_periods + 1)
        ],
        "state_partitions": min(target_partitions, settings.shuffle_partitions(spark)),
    }
