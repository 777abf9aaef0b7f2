"""Test that regular ingestion preserves all fields and lists, and child tables stay in sync with their parents."""

from spokeflow import commands
from spokeflow.functions.clock import utc
from spokeflow.ingestion.records import list_table_and_children
from spokeflow.ingestion.stations import ingest_stations
from spokeflow.sinks.table import Table
from spokeflow.warehouse import BIKE_TYPES, RENTAL_METHODS, STATION_STATUS, Warehouse
from tests.documents import INFORMATION, STATUS, make_discovery_doc, make_station_doc
from tests.frames import (
    collect_multiset,
    make_df,
    collect_sorted_rows,
    make_status_row,
    write_source_tables,
)


def ingest(warehouse, attempt_id, status_records, information_records=()):
    records_by_feed = {STATUS: status_records, INFORMATION: list(information_records)}
    feed_docs = [
        make_station_doc(attempt_id, feed, records, hour=attempt_id)
        for feed, records in records_by_feed.items()
    ]
    discovery_df = make_df(
        warehouse.spark,
        "discovery_docs",
        [make_discovery_doc(attempt_id, hour=attempt_id)],
    )
    ingest_stations(
        warehouse.stations,
        discovery_df,
        make_df(warehouse.spark, "station_docs", feed_docs),
        utc("2027-01-04"),
    )
    return warehouse.stations.snapshot()


def test_new_fields_become_columns_and_new_lists_become_child_tables(warehouse):
    before = ingest(
        warehouse, 1, [{"station_id": 1}], [{"station_id": 1, "tags": ["old"]}]
    )
    docks = [{"kind": "e", "slots": [[4], []]}, None]
    record = {
        "station_id": 2,
        "last_reported": 1700,
        "num_bikes_available": "n/a",
        "doc_id": "own",
        "docks": docks,
    }
    after = ingest(
        warehouse, 2, [record], [{"station_id": 2, "area": {"kind": "park"}}]
    )

    status_df = after.read(STATION_STATUS)
    assert collect_sorted_rows(
        status_df, "station_id", "last_reported", "doc_id__as_string"
    ) == [(1, None, None), (2, 1700, "own")]
    assert (
        '"num_bikes_available":"n/a"'
        in collect_sorted_rows(status_df, "station_id", "raw_record")[1][1]
    )
    assert set(before.folders(STATION_STATUS)) < set(after.folders(STATION_STATUS))
    assert collect_sorted_rows(
        after.read(Table("station_status__docks")),
        "doc_id",
        "record_index",
        "list_index",
        "kind",
    ) == [
        (5, 0, 0, "e"),
        (5, 0, 1, None),
    ]
    nested_list_df = after.read(Table("station_status__docks__slots__list"))
    assert collect_sorted_rows(nested_list_df, "element", "value") == [
        ("/docks/0/slots/0/0", 4)
    ]
    assert collect_sorted_rows(
        warehouse.read("station_information"), "station_id", "area__kind"
    ) == [(2, "park")]
    assert [
        snapshot.read(Table("station_information__tags")).count()
        for snapshot in (before, after)
    ] == [1, 0]


def test_adopt_and_backfill_populate_child_tables(spark, warehouse, tmp_path):
    status_row = make_status_row(
        1, "2027-01-03T08:00", 3, num_bikes_available_types=[{"ebike": 3}]
    )
    information_row = {"station_id": 1, "rental_methods": ["KEY"]}
    source = write_source_tables(
        tmp_path / "source",
        station_status=[status_row],
        station_information=[information_row],
    )
    commands.adopt(warehouse, source)
    assert collect_sorted_rows(
        warehouse.stations.read(RENTAL_METHODS), "station_id", "value"
    ) == [(1, "KEY")]
    source_snapshot = ingest(
        warehouse,
        1,
        [
            {
                "station_id": 2,
                "num_bikes_available_types": [{"ebike": 5}],
                "alerts": ["ice"],
            }
        ],
    )
    assert collect_sorted_rows(
        source_snapshot.read(BIKE_TYPES), "station_id", "ebike"
    ) == [(1, 3), (2, 5)]

    target_warehouse = Warehouse(spark, str(tmp_path / "copy"))
    commands.backfill(target_warehouse, warehouse.path)
    tables = list_table_and_children(source_snapshot, STATION_STATUS)
    assert len(tables) == 3
    assert [
        collect_multiset(target_warehouse.stations.read(table)) for table in tables
    ] == [collect_multiset(source_snapshot.read(table)) for table in tables]
