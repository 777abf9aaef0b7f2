"""Incremental refresh: rebuild only the daily model partitions affected by new data.

A full build scans the entire history every hour. A refresh produces the same rows from a few partitions:

- The raw stores' manifests identify the days changed since the last refresh, without a scan.
- A partition of the wide marts depends only on that day's status and first forecasts.
- A fact also depends on its station's previous row, which can be arbitrarily old. Each station's
  end-of-day bike count is therefore stored, and facts are recomputed from the earliest affected day onward.

Partitions that have expired from the raw status table are also dropped from the models. The earliest
remaining facts keep their previously computed variation, which is the only difference from a full build.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from hashlib import sha1

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    lead,
    lit,
    struct,
    timestamp_micros,
    when,
)

from spokeflow.functions import clock
from spokeflow.models import marts, star
from spokeflow.models.forecasts import FIRST_FORECASTS, merge_first_forecasts
from spokeflow.operators.rows import collect_distinct_days, empty_dataframe, union_all
from spokeflow.quality.data_tests import DailyModel, Models
from spokeflow.session import run_concurrently
from spokeflow.sinks.store import Transaction, Snapshot, changed_days
from spokeflow.sinks.table import Table
from spokeflow.warehouse import STATION_STATUS, WEATHER, Warehouse

# A full build writes these two tables unpartitioned.
STATION_AVAILABILITY = replace(marts.STATION_AVAILABILITY, day_of="snapshot_hour")
USAGE_BY_RUN = replace(marts.USAGE_BY_RUN, day_of="ingested_at")
DAILY_MODELS = (
    marts.WEATHER_USAGE_MART,
    STATION_AVAILABILITY,
    USAGE_BY_RUN,
    star.FCT_STATION_SNAPSHOT,
)

_CLOSING_COUNTS = Table("closing_counts", day_of="ingested_at")
_CLOSING_SCHEMA = "station_id bigint, ingested_at timestamp, num_bikes_available int, first_seen timestamp"
_MANAGED_TABLES = (
    *DAILY_MODELS,
    star.DIM_STATION,
    star.DIM_HOUR,
    FIRST_FORECASTS,
    _CLOSING_COUNTS,
)
_LAST_REFRESH = "last_refresh"


def refresh_models(
    warehouse: Warehouse, hours: star.HourRange = star.DEFAULT_HOURS
) -> dict[str, list[date]]:
    """Incrementally update the models from the raw tables, and return the days rebuilt for each daily model.

    All partitions are rebuilt on the first refresh, or if another job has written the models since the last one.
    """
    status_snapshot = warehouse.stations.snapshot()
    weather_snapshot = warehouse.weather.snapshot()
    current_state = {
        "status": status_snapshot.day_stamps(STATION_STATUS),
        "weather": weather_snapshot.day_stamps(WEATHER),
    }
    with warehouse.models.change() as txn:
        previous_state = txn.notes.get(_LAST_REFRESH, {})
        if previous_state.get("models") != _models_version(txn):
            previous_state = {"status": {}, "weather": {}}
            txn.drop(*_MANAGED_TABLES)
        stored_days = status_snapshot.days(STATION_STATUS)
        status_days, weather_days = (
            changed_days(previous_state[name], current_state[name])
            for name in ("status", "weather")
        )
        forecast_days, version_days, hour_days = run_concurrently(
            txn.spark,
            lambda: merge_first_forecasts(
                txn, weather_snapshot.read(WEATHER, weather_days)
            ),
            lambda: _replace_stations(txn, warehouse.read("station_versions")),
            lambda: _replace_hours(txn, hours),
        )
        unexpired_days = [
            day
            for day in (*status_days, *hour_days)
            if stored_days and day >= stored_days[0]
        ]
        facts_start_day = min([*unexpired_days, *version_days], default=date.max)
        updated_days = [
            day for day in stored_days if day in status_days or day in forecast_days
        ]
        days_by_model = {
            marts.WEATHER_USAGE_MART.name: updated_days,
            USAGE_BY_RUN.name: updated_days,
            STATION_AVAILABILITY.name: [
                day for day in stored_days if day in status_days
            ],
            star.FCT_STATION_SNAPSHOT.name: [
                day for day in stored_days if day >= facts_start_day
            ],
        }
        _rebuild_daily_models(txn, status_snapshot, days_by_model, hours)
        txn.notes[_LAST_REFRESH] = current_state | {"models": _models_version(txn)}
    return days_by_model


def read_refreshed_models(warehouse: Warehouse) -> Models:
    """Return the refreshed models in a form the data tests can validate per daily partition."""
    models_snapshot = warehouse.models.snapshot()
    return {
        "stg_station_status": DailyModel(warehouse.stations.snapshot(), STATION_STATUS),
        "stg_station_information": warehouse.read("station_information"),
        **{
            table.name: models_snapshot.read(table)
            for table in (star.DIM_STATION, star.DIM_HOUR)
        },
        **{table.name: DailyModel(models_snapshot, table) for table in DAILY_MODELS},
    }


def _rebuild_daily_models(
    txn: Transaction,
    status_snapshot: Snapshot,
    days_by_model: dict[str, list[date]],
    hours: star.HourRange,
) -> None:
    """Overwrite the given partitions of each daily model, and drop those no longer in the raw status table."""
    forecasts_df = txn.read(FIRST_FORECASTS)
    stations_df = txn.read(star.DIM_STATION)
    fact_days = days_by_model[star.FCT_STATION_SNAPSHOT.name]
    for table in (*DAILY_MODELS, _CLOSING_COUNTS):
        txn.drop_days(
            table, set(txn.days(table)) - set(status_snapshot.days(STATION_STATUS))
        )
    opening_counts_df = _closing_counts_before(txn, min(fact_days, default=date.min))

    def build_facts(status_df: DataFrame) -> DataFrame:
        facts_df = star.snapshot_facts(
            union_all([status_df, opening_counts_df]), stations_df, hours
        )
        return facts_df.filter(clock.is_on_days("ingested_at", fact_days))

    def make_overwrite_task(
        table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> Callable[[], None]:
        table_days = days_by_model.get(table.name, fact_days)
        return lambda: txn.replace_days(
            table,
            transform(status_snapshot.read(STATION_STATUS, table_days)),
            table_days,
        )

    run_concurrently(
        txn.spark,
        make_overwrite_task(star.fact_table(hours), build_facts),
        make_overwrite_task(
            marts.WEATHER_USAGE_MART,
            lambda status_df: marts.weather_usage(status_df, forecasts_df),
        ),
        make_overwrite_task(
            USAGE_BY_RUN, lambda status_df: marts.run_summary(status_df, forecasts_df)
        ),
        make_overwrite_task(STATION_AVAILABILITY, marts.hourly_availability),
        make_overwrite_task(
            _CLOSING_COUNTS,
            lambda status_df: _closing_counts(
                union_all([status_df, opening_counts_df]), fact_days
            ),
        ),
    )


def _replace_stations(txn: Transaction, versions_df: DataFrame) -> list[date]:
    """Rebuild the station dimension, and return the first day on which each changed version affects the facts."""
    dimension_df = star.station_dimension(versions_df)
    previous_df = txn.read_like(star.DIM_STATION, dimension_df).withColumn(
        "sign", lit(-1)
    )
    txn.replace(star.DIM_STATION, dimension_df)
    unioned_df = previous_df.unionByName(
        txn.read(star.DIM_STATION).withColumn("sign", lit(1))
    )
    version_key = ["station_id", "scd_id", "valid_from_effective"]
    diff_df = (
        unioned_df.groupBy(*version_key, "valid_to")
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
    only_valid_to_changed = F.sum("sign") == 0
    affected_from = when(only_valid_to_changed, F.min("valid_to")).otherwise(
        col("valid_from_effective")
    )
    changed_df = diff_df.groupBy(*version_key).agg(affected_from.alias("since"))
    changed_with_facts_df = changed_df.join(
        _closing_counts_before(txn, date.max), "station_id"
    )
    return collect_distinct_days(changed_with_facts_df, greatest("since", "first_seen"))


def _replace_hours(txn: Transaction, hours: star.HourRange) -> list[date]:
    """Rebuild the hour dimension, and return the days with added or removed hours."""
    dimension_df = star.hour_dimension(txn.spark, hours)
    unioned_df = txn.read_like(star.DIM_HOUR, dimension_df).unionByName(dimension_df)
    txn.replace(star.DIM_HOUR, dimension_df)
    return collect_distinct_days(
        unioned_df.groupBy("datetime").count().filter("count = 1"), "datetime"
    )


def _closing_counts(status_df: DataFrame, days: list[date]) -> DataFrame:
    """Return each station's end-of-day bike count for the given days, forward-filling days without data."""
    daily_df = status_df.groupBy(
        "station_id",
        clock.period_number("ingested_at", clock.MICROS_PER_DAY).alias("day"),
    ).agg(
        F.max(struct("ingested_at", "num_bikes_available")).alias("latest"),
        F.min(coalesce("first_seen", "ingested_at")).alias("first_seen"),
    )
    window = Window.partitionBy("station_id").orderBy("day")
    intervals_df = daily_df.withColumns(
        {
            "next": lead("day").over(window),
            "first_seen": F.min("first_seen").over(window),
        }
    )
    day_numbers = lit([clock.day_number(day) for day in days]).cast("array<bigint>")
    covered_days = F.filter(
        day_numbers,
        lambda day: (day >= col("day")) & (isnull("next") | (day < col("next"))),
    )
    return intervals_df.withColumn("day", explode(covered_days)).select(
        "station_id",
        timestamp_micros((col("day") + 1) * clock.MICROS_PER_DAY - 1).alias(
            "ingested_at"
        ),
        "latest.num_bikes_available",
        "first_seen",
    )


def _closing_counts_before(snapshot: Snapshot, day: date) -> DataFrame:
    earlier_days = [
        stored_day for stored_day in snapshot.days(_CLOSING_COUNTS) if stored_day < day
    ]
    return snapshot.read_like(
        _CLOSING_COUNTS,
        empty_dataframe(snapshot.spark, _CLOSING_SCHEMA),
        earlier_days[-1:],
    )


def _models_version(snapshot: Snapshot) -> str:
    """Return a hash of the models' folder lists. Folders are immutable, so it changes whenever the models do."""
    return sha1(
        str([snapshot.folders(table) for table in _MANAGED_TABLES]).encode()
    ).hexdigest()
