"""Tests that each landed document is loaded into the raw tables exactly once or quarantined with a reason."""

from datetime import timedelta

import pytest

from spokeflow.functions.clock import utc
from spokeflow.ingestion import audit, drift, slots
from spokeflow.ingestion.ledger import LEDGER, REJECTED_DOCUMENTS
from spokeflow.ingestion.queries import append_with_new_fields
from spokeflow.ingestion.station_list import refresh_stations
from spokeflow.ingestion.stations import FAILED_ATTEMPTS, ingest_stations
from spokeflow.ingestion.weather import ingest_weather
from spokeflow.sources.catalog import read_table
from spokeflow.sources.landing import LandingZone
from spokeflow.warehouse import (
    BIKE_TYPES,
    RENTAL_METHODS,
    STATION_INFORMATION,
    STATION_STATUS,
    WEATHER,
)
from tests.documents import (
    FIRST_HOUR,
    INFORMATION,
    STATUS,
    make_attempt_docs,
    make_discovery_doc,
    listing,
    make_response,
    make_station_doc,
    make_status_doc,
    make_weather_doc,
)
from tests.frames import (
    Stopped,
    collect_multiset,
    make_df,
    collect_sorted_rows,
    stopping_after_writing,
)

RUN_TIME = utc("2027-01-04T06:00")


def ingest(warehouse, documents):
    discovery_df = make_df(
        warehouse.spark,
        "discovery_docs",
        [doc for doc in documents if "feed" not in doc],
    )
    feeds_df = make_df(
        warehouse.spark, "station_docs", [doc for doc in documents if "feed" in doc]
    )
    return ingest_stations(warehouse.stations, discovery_df, feeds_df, RUN_TIME)


def load(store, job, *documents, **options):
    with store.change() as transaction:
        job(transaction, make_df(store.spark, "station_docs", documents), **options)
    return transaction


def test_documents_round_trip_through_landing_zone(spark, awkward, tmp_path):
    documents_df = read_table(spark, awkward, "station_docs")
    zone = LandingZone(spark, str(tmp_path))
    assert zone.read("station_docs").isEmpty()
    for _ in range(2):
        zone.land("station_docs", documents_df, delivery="first")
    assert collect_multiset(zone.read("station_docs")) == collect_multiset(documents_df)


def test_valid_attempts_populate_raw_and_child_tables_idempotently(warehouse):
    documents = (
        make_attempt_docs(1, {1: 4, 2: 5}) + make_attempt_docs(2, {1: 0}, hour=1)[:2]
    )
    bike_types = [{"mechanical": 1}, {"ebike": 2}]
    record = {
        "station_id": "1",
        "num_bikes_available": 3,
        "num_bikes_available_types": bike_types,
    }
    documents += [make_station_doc(2, STATUS, [record], hour=1)] * 2
    report = ingest(warehouse, documents)
    last_run = "2027-01-03T11:00:00.000Z"
    assert report == {
        "known_stations": 1,
        "status_rows": 3,
        "last_run": last_run,
        "bikes_last_run": 3,
    }
    snapshot = warehouse.stations.snapshot()
    assert collect_sorted_rows(
        snapshot.read(BIKE_TYPES), "list_index", "mechanical", "ebike"
    ) == [(0, 1, None), (1, None, 2)]
    assert collect_sorted_rows(
        snapshot.read(RENTAL_METHODS), "station_id", "list_index", "value"
    ) == [(1, 0, "KEY")]
    assert ingest(warehouse, documents) == report
    assert warehouse.stations.snapshot().folders(
        STATION_INFORMATION
    ) == snapshot.folders(STATION_INFORMATION)


def test_failed_attempt_loads_no_rows_and_records_reason(warehouse):
    documents = [
        *make_attempt_docs(1, {1: 1})[1:],
        make_discovery_doc(2, http_status=503),
        *make_attempt_docs(2, {1: 2})[1:],
        make_discovery_doc(3, {"data": {"feeds": listing(INFORMATION)}}),
        *make_attempt_docs(3, {1: 3})[1:],
        *make_attempt_docs(4, {1: 4})[:2],
        make_status_doc(4, {1: 4}) | {"url": "https://elsewhere.example/"},
        *make_attempt_docs(5, {1: 5})[::2],
        make_station_doc(5, INFORMATION, '{"data": {"stations": ['),
    ]
    report = ingest(warehouse, documents)
    assert (report["known_stations"], report["status_rows"]) == (0, 0)
    assert collect_sorted_rows(
        warehouse.stations.read(FAILED_ATTEMPTS), "attempt_id", "reason"
    ) == [
        (1, "discovery: missing"),
        (2, "discovery: http_error"),
        (3, "station_status: not_listed"),
        (4, "station_status: not_fetched_from_listed_address"),
        (5, "station_information: not_json"),
    ]


def test_late_document_completes_attempt_without_overwriting_newer_station_list(
    warehouse,
):
    late_doc, *early_docs = make_attempt_docs(1, {1: 1, 2: 1})
    other_docs = make_attempt_docs(2, {1: 2}, hour=1) + make_attempt_docs(
        3, {7: 3}, source=2
    )
    ingest(warehouse, early_docs + other_docs)
    ingest(
        warehouse,
        [
            late_doc,
            *early_docs,
            *other_docs,
            *make_attempt_docs(4, {8: 4}, source=2, hour=1),
        ],
    )
    snapshot = warehouse.stations.snapshot()
    assert collect_sorted_rows(
        snapshot.read(STATION_STATUS), "attempt_id", "station_id"
    ) == [(1, 1), (1, 2), (2, 1), (3, 7), (4, 8)]
    assert collect_sorted_rows(
        snapshot.read(STATION_INFORMATION), "source_id", "station_id"
    ) == [(1, 1), (2, 8)]
    assert snapshot.read(FAILED_ATTEMPTS).isEmpty()


def test_seeded_station_list_is_kept_until_first_successful_load(spark, warehouse):
    warehouse.stations.replace(
        STATION_INFORMATION, make_df(spark, "station_information", [{"station_id": 9}])
    )
    assert (
        ingest(warehouse, make_attempt_docs(1, {1: 0, 2: 0})[1:])["known_stations"] == 1
    )
    assert ingest(warehouse, make_attempt_docs(1, {1: 0, 2: 0}))["known_stations"] == 2


def test_failed_refresh_leaves_station_list_and_child_table_unchanged(spark, warehouse):
    first_df, second_df = (
        make_df(spark, "station_docs", make_attempt_docs(n, {n: 0}, hour=n)[1:])
        for n in (1, 2)
    )
    refresh_stations(warehouse.stations, first_df)
    with pytest.raises(Stopped), stopping_after_writing(RENTAL_METHODS):
        refresh_stations(warehouse.stations, second_df)
    for table in (STATION_INFORMATION, RENTAL_METHODS):
        assert collect_sorted_rows(warehouse.stations.read(table), "station_id") == [
            (1,)
        ]


def test_weather_arrays_are_truncated_to_shortest_and_share_ingestion_timestamp(
    spark, warehouse
):
    document = make_weather_doc(
        1, ["2027-01-03T14:00", "soon", "2027-01-03T16:00"], [3, "n/a"], minute=5
    )
    ingest_weather(warehouse.weather, make_df(spark, "weather_docs", [document]))
    ingested_at = FIRST_HOUR + timedelta(minutes=5)
    assert collect_sorted_rows(
        warehouse.weather.read(WEATHER),
        "hour_index",
        "time",
        "temperature_2m",
        "ingested_at",
    ) == [
        (0, utc("2027-01-03T14:00"), 3.0, ingested_at),
        (1, None, None, ingested_at),
    ]


def test_interrupted_load_commits_nothing_and_retry_loads_only_missing_documents(
    spark, warehouse
):
    documents = [
        make_weather_doc(n, ["2027-01-03T14:00"], [n], hour=n) for n in (1, 2)
    ] + [{"doc_id": 3, **make_response({})}]
    store = warehouse.weather
    ingest_weather(store, make_df(spark, "weather_docs", documents[:1]))
    initial_files = store.read(WEATHER).inputFiles()
    with pytest.raises(Stopped), stopping_after_writing(LEDGER):
        ingest_weather(store, make_df(spark, "weather_docs", documents))
    assert store.read(WEATHER).inputFiles() == initial_files
    for _ in range(2):
        assert (
            ingest_weather(store, make_df(spark, "weather_docs", documents))[
                "weather_rows"
            ]
            == 2
        )
    assert set(initial_files) < set(store.read(WEATHER).inputFiles())
    assert collect_sorted_rows(
        store.read(REJECTED_DOCUMENTS), "doc_id", "verdict", "body"
    ) == [(3, "wrong_shape", "{}")]


def test_audit_retains_bodies_of_invalid_documents(spark, warehouse):
    audit.audit_documents(
        warehouse.quality,
        make_df(
            spark,
            "discovery_docs",
            [make_discovery_doc(1), make_discovery_doc(2, None, http_status=None)],
        ),
        make_df(spark, "station_docs", [make_station_doc(1, STATUS, "<html>")] * 2),
        make_df(
            spark,
            "weather_docs",
            [{"doc_id": 9, **make_response("{}", http_status=500)}],
        ),
    )
    assert collect_sorted_rows(
        warehouse.quality.read(audit.UNUSABLE_DOCUMENTS),
        "origin",
        "doc_id",
        "verdict",
        "body",
    ) == [
        ("discovery_docs", 2, "no_response", None),
        ("station_docs", 3, "not_json", "<html>"),
        ("weather_docs", 9, "http_error", "{}"),
    ]


def test_retry_overwrites_entire_slot_and_leaves_other_slots_unchanged(warehouse):
    def read_slot_status():
        return collect_sorted_rows(
            warehouse.stations.read(slots.SLOT_STATUS),
            "source_id",
            "station_id",
            "num_bikes_available",
        )

    first_doc = make_status_doc(1, {1: 1, 2: 1})
    retry_doc = make_status_doc(3, {1: 9}, minute=70)
    load(
        warehouse.stations,
        slots.replace_slots,
        first_doc,
        make_status_doc(2, {5: 5}, source=2),
    )
    with pytest.raises(Stopped), stopping_after_writing(slots.SLOT_DOCUMENTS):
        load(warehouse.stations, slots.replace_slots, retry_doc)
    assert read_slot_status() == [(1, 1, 1), (1, 2, 1), (2, 5, 5)]
    after_retry = load(warehouse.stations, slots.replace_slots, retry_doc)
    assert read_slot_status() == [(1, 1, 9), (2, 5, 5)]
    after_rerun = load(warehouse.stations, slots.replace_slots, first_doc, retry_doc)
    assert after_rerun.folders(slots.SLOT_STATUS) == after_retry.folders(
        slots.SLOT_STATUS
    )
    load(warehouse.stations, slots.replace_slots, make_status_doc(4, {}, minute=80))
    assert read_slot_status() == [(2, 5, 5)]


def test_merge_keeps_stations_missing_from_retry_regardless_of_load_order(warehouse):
    first_doc = make_status_doc(1, {1: 1, 2: 1, None: 7})
    retry_doc = make_status_doc(2, {1: "n/a"}, minute=10)
    load(warehouse.stations, slots.merge_readings, retry_doc)
    after_merge = load(warehouse.stations, slots.merge_readings, first_doc)
    after_rerun = load(warehouse.stations, slots.merge_readings, first_doc, retry_doc)
    assert collect_sorted_rows(
        after_rerun.read(slots.MERGED_STATUS), "station_id", "num_bikes_available"
    ) == [(1, None), (2, 1)]
    assert collect_sorted_rows(
        after_rerun.read(slots.UNIDENTIFIED_RECORDS), "num_bikes_available"
    ) == [(7,)]
    assert after_rerun.folders(slots.MERGED_STATUS) == after_merge.folders(
        slots.MERGED_STATUS
    )


def test_schema_evolves_for_new_nested_and_retyped_fields_without_rewrite(warehouse):
    before = load(
        warehouse.stations,
        drift.append_records,
        make_station_doc(1, INFORMATION, [{"id": 1, "capacity": 20}]),
    )
    record = {
        "id": 2,
        "ID": True,
        "capacity": "n/a",
        "area": {"zone": {"km": 1.5, "deep": {"x": 1}}},
        "tags": ["a"],
    }
    after = load(
        warehouse.stations,
        drift.append_records,
        make_station_doc(2, INFORMATION, [record | {"feed": "own"}]),
    )
    new_columns = [
        "capacity__as_string",
        "id__as_boolean",
        "area__zone__km",
        "area__zone__deep__x",
        "tags",
    ]
    assert collect_sorted_rows(
        after.read(drift.FEED_RECORDS),
        "id",
        "capacity",
        *new_columns,
        "feed__as_string",
    ) == [
        (1, 20, None, None, None, None, None, None),
        (2, None, "n/a", True, 1.5, 1, '["a"]', "own"),
    ]
    assert set(before.folders(drift.FEED_RECORDS)) < set(
        after.folders(drift.FEED_RECORDS)
    )


def test_wide_and_deeply_nested_records_are_flattened_without_precision_loss(warehouse):
    flat_fields = ",".join(f'"f{i}":{i}' for i in range(450))
    edge_case_fields = '"a":{"b":{"c":{"d":{"e":{"f":{"g":"deep"}}}}}},"twice":{"k":1,"k":2},"long":123456789012345678901234'
    record = f'{{{flat_fields},{edge_case_fields},"station_id":7}}'
    document = make_station_doc(1, STATUS, f'{{"data": {{"stations": [{record}]}}}}')
    records_df = load(warehouse.stations, drift.append_records, document).read(
        drift.FEED_RECORDS
    )
    assert collect_sorted_rows(records_df, *(f"f{i}" for i in range(450))) == [
        tuple(range(450))
    ]
    assert collect_sorted_rows(
        records_df,
        "station_id",
        "a__b__c__d__e__f__g",
        "twice__k",
        "long",
        "raw_record",
    ) == [(7, "deep", 2, "123456789012345678901234", record)]


def test_double_encoded_record_is_not_parsed_and_overflowing_number_is_float(
    spark, warehouse
):
    body = r'{"data": {"stations": ["{\"station_id\": 5}", {"station_id": 6, "far": 1e999}]}}'
    documents = [*make_attempt_docs(1, {})[:2], make_station_doc(1, STATUS, body)]
    ingest(warehouse, documents)
    assert collect_sorted_rows(
        warehouse.read("station_status"), "station_id", "far"
    ) == [(None, None), (6, float("inf"))]
    inventory_df = drift.build_field_inventory(
        make_df(spark, "station_docs", documents[1:])
    )
    actual = collect_sorted_rows(inventory_df, "field_name", "json_type", "records")
    assert actual == [("far", "float", 1), ("station_id", "integer", 1)]


def test_evolved_table_contains_all_top_level_scalar_and_array_values(spark, awkward):
    table = append_with_new_fields(spark, awkward).toArrow()
    inventory_df = drift.build_field_inventory(
        read_table(spark, awkward, "station_docs")
    )
    source_counts_df = (
        inventory_df.filter("json_type not in ('null', 'object')")
        .groupBy("field_name", "json_type")
        .sum("records")
    )
    metadata_prefixes = (
        "doc_id",
        "attempt_id",
        "source_id",
        "feed",
        "scheduled_at",
        "fetched",
        "record_index",
        "raw_record",
    )
    payload_columns = [
        name
        for name in table.column_names
        if not name.startswith(metadata_prefixes) and "__depth" not in name
    ]
    non_null_counts = sorted(
        table.num_rows - table[name].null_count for name in payload_columns
    )
    assert non_null_counts == sorted(
        count for _, _, count in collect_sorted_rows(source_counts_df)
    )
