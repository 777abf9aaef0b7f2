"""Models that are updated incrementally from streams instead of being rebuilt every hour."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    current_timestamp,
    desc,
    inline,
    lit,
    pmod,
    struct,
    when,
    window,
)

from spokeflow.functions.clock import (
    MICROS_PER_HOUR,
    micros_between,
    hour_number,
    add_micros,
    truncate_to_utc_hour,
)
from spokeflow.maintenance.variation_table import refresh_variation
from spokeflow.models.forecasts import (
    FIRST_FORECASTS,
    merge_first_forecasts,
    with_forecast,
)
from spokeflow.models.marts import SERVICE_STATE, availability_figures
from spokeflow.operators.rows import keep_first, union_all
from spokeflow.session import run_concurrently
from spokeflow.sinks.merge import upsert
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Transaction, Snapshot, changed_days
from spokeflow.sinks.table import Table
from spokeflow.sources.schemas import STATUS_VALUES, WEATHER_MEASURES
from spokeflow.streaming.job import StreamJob
from spokeflow.streaming.lateness import (
    LATE_AFTER_HOURS,
    is_late,
    drop_late_rows,
    record_late_row_count,
    split_with_watermarks,
)
from spokeflow.streaming.raw_tables import RawTables
from spokeflow.warehouse import STATION_STATUS, WEATHER

HOURLY_AVAILABILITY = Table("hourly_availability", day_of="snapshot_hour")
AVAILABILITY_WITH_WEATHER = Table("availability_with_weather", day_of="snapshot_hour")
WEATHER_USAGE = Table("weather_usage", day_of="ingested_at", arrives_in_order=True)
FORECAST_STATE = Table("forecast_state")
STATION_STATE = Table("station_state")

_SNAPSHOT_COLUMNS = ["station_id", "ingested_at", "num_bikes_available"]
_FORECAST_COLUMNS = ["forecast_at", "temperature_2m", "precipitation"]
_HOURS_PER_WINDOW = 6


def hourly_availability(status: DataFrame) -> StreamJob:
    """Maintain the availability mart with a windowed aggregation in update mode, so partial hours are visible.

    A state store entry costs far more than an extra metric within one, so each entry holds several hours.
    Only the hours updated by the current micro-batch are emitted.
    """
    on_time, late = split_with_watermarks(status)

    def aggregate_hour(hour_offset: int) -> Column:
        in_hour = col("place") == hour_offset
        return struct(
            add_micros("window.start", hour_offset * MICROS_PER_HOUR).alias(
                "snapshot_hour"
            ),
            count(when(in_hour, 1)).alias("snapshots"),
            *availability_figures(in_hour),
            F.max(when(in_hour, col("batch_time"))).alias("batch_time"),
        )

    with_batch_time = on_time.withColumn("batch_time", current_timestamp())
    with_offset = with_batch_time.withColumn(
        "place", pmod(hour_number("ingested_at"), lit(_HOURS_PER_WINDOW))
    )
    windows = with_offset.groupBy(
        *SERVICE_STATE, window("ingested_at", f"{_HOURS_PER_WINDOW} hours")
    )
    hourly_metrics = windows.agg(
        array(*map(aggregate_hour, range(_HOURS_PER_WINDOW))).alias("hours")
    )
    is_changed = col("batch_time") >= current_timestamp()
    updates = (
        hourly_metrics.select(*SERVICE_STATE, inline("hours"))
        .filter(is_changed)
        .drop("batch_time")
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        changed_hours = batch.filter("is_late is null").drop("is_late")
        run_concurrently(
            txn.spark,
            lambda: upsert(
                txn,
                HOURLY_AVAILABILITY,
                changed_hours,
                [*SERVICE_STATE, "snapshot_hour"],
            ),
            lambda: record_late_row_count(txn, batch.filter("is_late")),
        )

    stream = union_all([updates, late.select(lit(True).alias("is_late"))])
    return StreamJob(stream, process_batch, stateful=True)


def availability_with_weather(
    raw: RawTables, station_lines: DataFrame, weather_lines: DataFrame
) -> StreamJob:
    """Load landed documents into the raw tables, then join hourly availability to each hour's first forecast.

    After a batch is loaded, the days whose raw status or first forecasts changed are recomputed from the raw
    tables. There is therefore no lateness cutoff, and rows loaded by a scheduled run are included too.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        lines = materialize(batch, txn.spark)
        run_concurrently(
            txn.spark,
            lambda: raw.load_status(
                lines.filter("is_weather is null").select(*station_lines.columns)
            ),
            lambda: raw.load_weather(
                lines.filter("is_weather").select(*weather_lines.columns)
            ),
        )
        status = raw.warehouse.stations.snapshot()
        weather = raw.warehouse.weather.snapshot()
        forecast_days = merge_first_forecasts(
            txn, weather.read(WEATHER, _find_changed_days(txn, weather, WEATHER))
        )
        affected_days = _find_changed_days(txn, status, STATION_STATUS).union(
            forecast_days
        )
        hour = truncate_to_utc_hour("ingested_at").alias("snapshot_hour")
        hourly_groups = status.read(STATION_STATUS, affected_days).groupBy(
            *SERVICE_STATE, hour
        )
        hourly_metrics = hourly_groups.agg(
            count("*").alias("snapshots"), *availability_figures()
        )
        enriched = with_forecast(
            hourly_metrics, txn.read(FIRST_FORECASTS), "snapshot_hour"
        )
        txn.replace_days(
            AVAILABILITY_WITH_WEATHER,
            enriched.drop("forecast_at", "windspeed_10m"),
            affected_days,
        )

    return StreamJob(
        union_all([station_lines, weather_lines.withColumn("is_weather", lit(True))]),
        process_batch,
    )


def station_variation(status: DataFrame) -> StreamJob:
    """Maintain each reading's variation, recomputing it when an earlier reading arrives out of order.

    The stored table is the only state. Keyed streaming state would send all rows of a hot station to
    one task, and would have to buffer the latest readings until the watermark had passed them.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        run_concurrently(
            txn.spark,
            lambda: refresh_variation(txn, drop_late_rows(batch)),
            lambda: record_late_row_count(txn, batch.filter(is_late())),
        )

    return StreamJob(status, process_batch)


def weather_usage(status: DataFrame, weather: DataFrame) -> StreamJob:
    """Maintain the weather and usage mart from two streams, either of which may lag behind the other.

    A stream-stream outer join would delay a row without weather for a day. Instead, the row is written
    immediately, and its day partition is rewritten if a matching forecast arrives.
    """
    forecast_struct = struct("time", *WEATHER_MEASURES, "ingested_at").alias("forecast")

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        forecast_days = merge_first_forecasts(
            txn, batch.filter("forecast is not null").select("forecast.*")
        )
        forecasts = txn.read(FIRST_FORECASTS)
        stale_days = _find_stale_forecast_days(txn, forecast_days, forecasts)
        new_snapshots = batch.filter("forecast is null").select(*_SNAPSHOT_COLUMNS)
        snapshots = txn.read_like(WEATHER_USAGE, new_snapshots, stale_days).unionByName(
            new_snapshots
        )
        txn.replace_days(
            WEATHER_USAGE, _with_timely_forecast(snapshots, forecasts), stale_days
        )

    stream = union_all(
        [
            drop_late_rows(status).select(*_SNAPSHOT_COLUMNS),
            weather.select(forecast_struct),
        ]
    )
    return StreamJob(stream, process_batch)


def forecast_state(weather: DataFrame) -> StreamJob:
    """Maintain the first and latest forecast for each hour, regardless of arrival order."""
    fields = {
        "ingested_at": "ingested_at",
        "temperature": "temperature_2m",
        "precipitation": "precipitation",
    }
    aggs = {"first": F.min, "last": F.max}

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        incoming = batch.select(
            "time",
            *(
                col(column).alias(f"{prefix}_{name}")
                for prefix in aggs
                for name, column in fields.items()
            ),
        )
        agg_exprs = (
            agg(struct(*(f"{prefix}_{name}" for name in fields))).alias(prefix)
            for prefix, agg in aggs.items()
        )
        merged = (
            txn.read_like(FORECAST_STATE, incoming)
            .unionByName(incoming)
            .groupBy("time")
            .agg(*agg_exprs)
        )
        txn.replace(FORECAST_STATE, merged.select("time", "first.*", "last.*"))

    return StreamJob(weather, process_batch)


def station_state(status: DataFrame, stations: DataFrame) -> StreamJob:
    """Maintain each station's latest status row, enriched with name and capacity from the static station list."""
    station_attributes = stations.select("station_id", "name", "capacity")
    station_lookup = keep_first(
        station_attributes, ["station_id"], [desc("capacity"), asc_nulls_last("name")]
    )
    sort_order = [desc("ingested_at"), *map(asc_nulls_last, STATUS_VALUES)]

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        latest_status = keep_first(
            txn.read_like(STATION_STATE, batch).unionByName(batch),
            ["station_id"],
            sort_order,
        )
        txn.replace(
            STATION_STATE, latest_status.join(station_lookup, "station_id", "left")
        )

    valid_status = status.filter(col("station_id").isNotNull())
    return StreamJob(
        valid_status.select("station_id", "ingested_at", *STATUS_VALUES), process_batch
    )


def _find_changed_days(txn: Transaction, raw: Snapshot, table: Table) -> set[date]:
    """Return the days of a raw table that changed since the last committed batch, and record its day stamps."""
    metadata_key = f"days_seen_of_{table.name}"
    previous_stamps, txn.notes[metadata_key] = txn.notes.get(
        metadata_key, {}
    ), raw.day_stamps(table)
    return changed_days(previous_stamps, txn.notes[metadata_key])


def _with_timely_forecast(snapshots: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join the hour's forecast, using nulls if it was captured more than `LATE_AFTER_HOURS` after the snapshot."""
    is_on_time = (
        micros_between("ingested_at", "forecast_at")
        <= LATE_AFTER_HOURS * MICROS_PER_HOUR
    )
    forecast_columns = (
        when(is_on_time, col(name)).alias(name) for name in _FORECAST_COLUMNS
    )
    return with_forecast(snapshots, forecasts).select(
        *snapshots.columns, *forecast_columns
    )


def _find_stale_forecast_days(
    txn: Transaction, days: list[date], forecasts: DataFrame
) -> list[date]:
    """Return the subset of `days` in which at least one stored row has an outdated forecast."""
    if not txn.folders(WEATHER_USAGE, days):
        return []
    existing = txn.read(WEATHER_USAGE, days)
    recomputed = _with_timely_forecast(
        existing.select("ingested_at", col("forecast_at").alias("stored")), forecasts
    )
    return WEATHER_USAGE.days_in(
        recomputed.filter(~col("stored").eqNullSafe(col("forecast_at")))
    )
