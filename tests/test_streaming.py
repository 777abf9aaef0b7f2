"""Test that streams neither lose nor duplicate rows, regardless of restarts and batch boundaries."""

import os
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from spokeflow import settings
from spokeflow.functions.clock import utc
from spokeflow.history.jobs import REJECTED_STATIONS
from spokeflow.ingestion.intake import MALFORMED_LINES
from spokeflow.ingestion.ledger import REJECTED_DOCUMENTS
from spokeflow.ingestion.slots import summarize_slots
from spokeflow.maintenance.variation_table import VARIATION
from spokeflow.named_queries import named_queries
from spokeflow.sinks.store import Store
from spokeflow.sources.landing import LandingZone
from spokeflow.streaming import alerts, live_models, live_tables, raw_tables
from spokeflow.streaming.job import LAST_BATCH_KEY
from spokeflow.streaming.lateness import LATE_ROWS_KEY
from spokeflow.warehouse import STATION_INFORMATION, STATION_STATUS
from tests.documents import (
    STATUS,
    make_station_doc,
    make_status_doc,
    make_weather_doc,
    append_json_lines,
)
from tests.frames import (
    Stopped,
    make_forecast_row,
    make_df,
    collect_sorted_rows,
    make_status_row,
)

STREAMING_QUERIES = {
    name: query for name, query in named_queries().items() if name.startswith("stream_")
}


@contextmanager
def stopping_in_batch(number, published):
    """Inject a failure in batch `number`: just after its commit if `published`, otherwise just before."""
    original_change = Store.change

    @contextmanager
    def change_and_fail(store):
        with original_change(store) as txn:
            previous_batch_id = txn.notes.get(LAST_BATCH_KEY)
            yield txn
            is_target_batch = (
                previous_batch_id != txn.notes.get(LAST_BATCH_KEY) == number
            )
            if is_target_batch and not published:
                raise Stopped
        if is_target_batch:
            raise Stopped

    with mock.patch.object(Store, "change", change_and_fail), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        yield


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Provide a helper that lands rows, runs a live table's stream, and returns the snapshot and finished query."""
    landing_zone = LandingZone(spark, str(tmp_path / "landing"))

    def land_and_process(table, kind, *rows):
        landing_zone.land(kind, make_df(spark, kind, rows))
        store = table.store_in(warehouse)
        query = table.job(landing_zone, warehouse).start(store, availableNow=True)
        query.awaitTermination()
        return store.snapshot(), query

    return land_and_process


def test_deduplicates_across_restarts_and_evicts_old_state(deliver):
    def deliver_status(*rows):
        return deliver(live_tables.DISTINCT_STATUS, "station_status", *rows)

    initial_rows = [
        make_status_row(station_id, "2026-11-01T08:00", 1)
        for station_id in (None, 1, 2)
    ]
    deliver_status(
        *initial_rows, make_status_row(3, "2030-01-01", 1, loaded="2026-11-01T08:00")
    )
    deliver_status(make_status_row(4, "2026-11-02T08:00", 1))
    loaded_at_cutoff = {"loaded_at": utc("2026-11-02T08:00")}
    deliver_status(
        *(
            row | loaded_at_cutoff
            for row in [*initial_rows, make_status_row(5, "2026-11-01T08:00", 1)]
        )
    )
    deliver_status(
        make_status_row(6, "2026-11-09", 1),
        make_status_row(7, "2026-11-01T08:00", 1, loaded="2026-11-09"),
    )
    snapshot, query = deliver_status(make_status_row(6, "2026-11-09", 1))
    assert collect_sorted_rows(
        snapshot.read(raw_tables.DISTINCT_STATUS), "station_id"
    ) == [(None,), *((n,) for n in range(1, 7))]
    assert collect_sorted_rows(snapshot.read(raw_tables.LATE_STATUS), "station_id") == [
        (7,)
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_open_hourly_window_is_upserted_and_late_rows_are_counted(deliver):
    deliver(
        live_tables.HOURLY_AVAILABILITY,
        "station_status",
        make_status_row(None, "2026-11-01T08:00", 2),
    )
    rows = [
        make_status_row(None, "2026-11-01T08:30", 5, loaded=f"2026-11-02T08:3{minute}")
        for minute in (0, 1)
    ]
    snapshot, _ = deliver(live_tables.HOURLY_AVAILABILITY, "station_status", *rows)
    assert collect_sorted_rows(
        snapshot.read(live_models.HOURLY_AVAILABILITY),
        "snapshots",
        "avg_bikes_available",
    ) == [(2, 3.5)]
    assert snapshot.notes[LATE_ROWS_KEY] == 1


def test_high_shuffle_partition_count_does_not_inflate_state_stores_or_output_files(
    spark, awkward, warehouse
):
    with settings.overridden(spark, {settings.SHUFFLE_PARTITIONS: "200"}):
        result = STREAMING_QUERIES["stream_hourly_availability"](
            spark, awkward, warehouse.path, deliveries=1
        )
        assert settings.shuffle_partitions(spark) == 200
    store = live_tables.HOURLY_AVAILABILITY.store_in(warehouse)
    assert (
        len(list(Path(store.path).glob("_checkpoint/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert len(result.inputFiles()) == len(
        store.snapshot().days(live_models.HOURLY_AVAILABILITY)
    )


def test_out_of_order_reading_is_applied_in_event_time_order(deliver):
    first_row = make_status_row(1, "2026-10-01", 1)
    newer_row = make_status_row(1, "2026-11-01T10:00", 9)
    deliver(live_tables.STATION_VARIATION, "station_status", first_row, newer_row)
    delayed_row, too_late_row = (
        make_status_row(1, at, 4, loaded="2026-11-01T11:00")
        for at in ("2026-11-01T09:00", "2026-10-20")
    )
    snapshot, _ = deliver(
        live_tables.STATION_VARIATION, "station_status", delayed_row, too_late_row
    )
    assert collect_sorted_rows(
        snapshot.read(VARIATION), "num_bikes_available", "variation"
    ) == [(1, None), (4, 3), (9, 5)]
    assert snapshot.notes[LATE_ROWS_KEY] == 1


def test_status_is_emitted_without_weather_and_enriched_if_weather_arrives_in_time(
    deliver,
):
    status_rows = [
        make_status_row(1, "2026-11-01T08:00", 1),
        make_status_row(2, "2026-11-01T08:30", 1),
    ]
    snapshot, _ = deliver(live_tables.WEATHER_USAGE, "station_status", *status_rows)
    assert collect_sorted_rows(
        snapshot.read(live_models.WEATHER_USAGE), "station_id", "temperature_2m"
    ) == [(1, None), (2, None)]
    snapshot, _ = deliver(
        live_tables.WEATHER_USAGE,
        "weather",
        make_forecast_row("2026-11-01T08:00", "2026-11-02T08:30", 4.0),
    )
    assert collect_sorted_rows(
        snapshot.read(live_models.WEATHER_USAGE), "station_id", "temperature_2m"
    ) == [(1, None), (2, 4.0)]


def test_late_arriving_older_fetch_becomes_first_forecast(deliver):
    deliver(
        live_tables.FORECAST_STATE,
        "weather",
        make_forecast_row("2026-11-05", "2026-11-03", 4.0),
    )
    snapshot, _ = deliver(
        live_tables.FORECAST_STATE,
        "weather",
        make_forecast_row("2026-11-05", "2026-11-01", None),
    )
    assert collect_sorted_rows(
        snapshot.read(live_models.FORECAST_STATE),
        "first_temperature",
        "last_temperature",
    ) == [(None, 4.0)]


def test_older_row_does_not_overwrite_station_state(spark, warehouse, deliver):
    stations_df = make_df(
        spark, "station_information", [{"station_id": 1, "name": "A"}]
    )
    warehouse.stations.replace(STATION_INFORMATION, stations_df)
    deliver(
        live_tables.STATION_STATE,
        "station_status",
        make_status_row(1, "2026-11-02", None),
    )
    snapshot, _ = deliver(
        live_tables.STATION_STATE, "station_status", make_status_row(1, "2026-11-01", 5)
    )
    assert collect_sorted_rows(
        snapshot.read(live_models.STATION_STATE), "num_bikes_available", "name"
    ) == [(None, "A")]


def test_capacity_alert_is_raised_once_per_hour_across_batches(
    spark, warehouse, deliver
):
    stations_df = make_df(
        spark, "station_information", [{"station_id": 1, "capacity": 3}]
    )
    warehouse.stations.replace(STATION_INFORMATION, stations_df)
    deliver(
        live_tables.CAPACITY_ALERTS,
        "station_status",
        make_status_row(1, "2026-11-01T08:30", 4),
    )
    snapshot, _ = deliver(
        live_tables.CAPACITY_ALERTS,
        "station_status",
        make_status_row(1, "2026-11-01T08:10", -1),
    )
    alert_rows = collect_sorted_rows(
        snapshot.read(alerts.CAPACITY_ALERTS), "first_at", "min_bikes", "max_bikes"
    )
    assert alert_rows == [(utc("2026-11-01T08:10"), -1, 4)]


def test_delayed_report_retracts_silence_alert(deliver):
    reports = [
        make_status_row(1, "2026-11-01T00:00", 1),
        make_status_row(1, "2026-11-01T12:00", 1),
    ]
    snapshot, _ = deliver(
        live_tables.SILENT_STATIONS,
        "station_status",
        *reports,
        make_status_row(2, "2026-11-01T05:00", 1),
    )
    reporting_gaps = collect_sorted_rows(
        alerts.silences(snapshot), "station_id", "resumed_at"
    )
    assert reporting_gaps == [(1, utc("2026-11-01T12:00")), (2, None)]
    delayed_row = make_status_row(
        1, "2026-11-01T06:00", None, loaded="2026-11-01T13:00"
    )
    snapshot, _ = deliver(live_tables.SILENT_STATIONS, "station_status", delayed_row)
    assert collect_sorted_rows(alerts.silences(snapshot), "station_id") == [(2,)]


def test_redelivered_documents_are_deduplicated_regardless_of_lateness(
    deliver, warehouse
):
    documents = [make_status_doc(1, {1: 4}), make_station_doc(2, STATUS, None)]
    deliver(live_tables.RAW_STATUS, "station_docs", *documents)
    deliver(
        live_tables.RAW_STATUS,
        "station_docs",
        make_status_doc(3, {1: 5}, hour=5_000),
        *documents,
    )
    snapshot = warehouse.stations.snapshot()
    assert collect_sorted_rows(
        snapshot.read(STATION_STATUS), "num_bikes_available"
    ) == [(4,), (5,)]
    assert collect_sorted_rows(
        snapshot.read(REJECTED_DOCUMENTS), "attempt_id", "verdict"
    ) == [(2, "not_json")]


def test_first_attempt_arriving_after_retry_does_not_overwrite_slot(deliver):
    deliver(
        live_tables.SLOT_STATUS, "station_docs", make_status_doc(2, {1: 9}, minute=10)
    )
    snapshot, _ = deliver(
        live_tables.SLOT_STATUS,
        "station_docs",
        make_status_doc(1, {1: 1}),
        make_status_doc(3, {}, hour=1),
    )
    assert collect_sorted_rows(summarize_slots(snapshot), "stored_rows", "bikes") == [
        (0, None),
        (1, 9),
    ]


def test_conflicting_row_in_later_batch_retracts_its_load(deliver):
    def make_load_row(day, capacity):
        return {
            "station_id": 1,
            "capacity": capacity,
            "captured_at": utc(f"2026-12-{day}"),
        }

    deliver(
        live_tables.STATION_HISTORY,
        "station_loads",
        make_load_row(14, 10),
        make_load_row(15, 20),
        make_load_row(16, 10),
    )
    snapshot, _ = deliver(
        live_tables.STATION_HISTORY, "station_loads", make_load_row(15, 30)
    )
    assert collect_sorted_rows(
        raw_tables.VERSIONS.read(snapshot), "capacity", "valid_to"
    ) == [(10, None)]
    assert collect_sorted_rows(snapshot.read(REJECTED_STATIONS), "capacity") == [
        (20,),
        (30,),
    ]


@pytest.mark.parametrize(
    ("table", "kind", "intervals"),
    [
        (live_tables.SILENT_STATIONS, "station_status", alerts.REPORTING_PERIODS),
        (live_tables.STATION_HISTORY, "station_loads", raw_tables.VERSIONS),
    ],
    ids=["silences", "versions"],
)
def test_batch_does_not_rewrite_intervals_closed_on_earlier_days(
    deliver, table, kind, intervals
):
    rows = [
        make_status_row(
            1, f"2026-11-0{day}", 1, capacity=day, captured_at=utc(f"2026-11-0{day}")
        )
        for day in (1, 2, 3)
    ]
    before, _ = deliver(table, kind, *rows[:2])
    after, _ = deliver(table, kind, rows[2])
    assert (
        after.folders(intervals.closed)[:-1] == before.folders(intervals.closed) != []
    )
    assert collect_sorted_rows(intervals.read(after), intervals.end) == [
        (None,),
        (utc("2026-11-02"),),
        (utc("2026-11-03"),),
    ]


def test_document_backlog_is_loaded_into_mart_in_bounded_batches(
    spark, deliver, warehouse, tmp_path
):
    table = live_tables.AVAILABILITY_WITH_WEATHER
    mart = live_models.AVAILABILITY_WITH_WEATHER
    landing_dir = tmp_path / "landing" / "station_docs"
    append_json_lines(
        landing_dir / "first.json",
        make_status_doc(1, {1: 2}),
        torn='{"doc_id": 99, "bo',
    )
    append_json_lines(
        landing_dir / "huge.json",
        make_station_doc(
            2, STATUS, [{"station_id": 1, "note": "x" * 25_000_000}], hour=24
        ),
    )
    with settings.overridden(spark, {settings.BATCH_BYTES: "1"}):
        before, query = deliver(
            table,
            "weather_docs",
            make_weather_doc(1, ["2027-01-03T10:00"], [8.0], minute=30),
        )
    assert len(query.recentProgress) >= 2
    assert collect_sorted_rows(
        before.read(mart), "max_bikes_available", "temperature_2m"
    ) == [(None, None), (2, 8.0)]
    assert collect_sorted_rows(
        warehouse.stations.read(MALFORMED_LINES), "torn_line"
    ) == [('{"doc_id": 99, "bo',)]

    os.utime(
        append_json_lines(
            landing_dir / "old.json", make_status_doc(3, {1: 6}, minute=5)
        ),
        (1e9, 1e9),
    )
    after, _ = deliver(
        table, "weather_docs", make_weather_doc(2, ["2027-01-03T10:00"], [3.0])
    )
    assert collect_sorted_rows(after.read(mart), "snapshots", "temperature_2m") == [
        (1, None),
        (2, 3.0),
    ]
    assert set(before.folders(mart)) & set(after.folders(mart)) == set(
        before.folders(mart, before.days(mart)[1:])
    )
    assert (
        warehouse.read("station_status").count(),
        warehouse.read("weather").count(),
    ) == (3, 2)


def test_stream_compacts_day_partition_exceeding_folder_limit(spark, deliver):
    with settings.overridden(spark, {settings.DAY_FOLDERS: "1"}):
        for station_id in (1, 2):
            snapshot, _ = deliver(
                live_tables.WEATHER_USAGE,
                "station_status",
                make_status_row(station_id, "2026-11-01", 1),
            )
    assert len(snapshot.folders(live_models.WEATHER_USAGE)) == 1
    assert collect_sorted_rows(
        snapshot.read(live_models.WEATHER_USAGE), "station_id"
    ) == [(1,), (2,)]
