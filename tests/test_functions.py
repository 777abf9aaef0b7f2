"""Tests for the timestamp, key and JSON column expressions."""

import json
from datetime import timedelta
from hashlib import md5
from zoneinfo import ZoneInfo

from pyspark.sql.functions import col, format_string

from spokeflow.functions import clock, json_values
from spokeflow.functions.aggregates import pearson
from spokeflow.functions.keys import snapshot_key, version_key
from tests.frames import make_df, collect_sorted_rows


def evaluate(spark, texts, expression):
    """Load `texts` into the `text` column and return a dict mapping each input to the expression's result."""
    return dict(
        collect_sorted_rows(
            make_df(spark, "text string", [(text,) for text in texts]).select(
                "text", expression
            )
        )
    )


def parse_json_value():
    return json_values.parse_document(
        format_string('{"value": %s}', "text"), "value: string"
    )["value"]


def test_calendar_columns_match_python_around_dst_transitions_and_epoch(spark):
    starts = [
        clock.utc(text)
        for text in ("2026-10-24T21:00", "2027-03-27T22:00", "1969-12-31T22:00")
    ]
    timestamps = sorted(
        start + timedelta(minutes=30 * step, microseconds=-1)
        for start in starts
        for step in range(12)
    )
    local_time = clock.to_local_time("at")
    result = make_df(spark, "at timestamp", [(ts,) for ts in timestamps]).select(
        "at",
        clock.truncate_to_utc_hour("at"),
        clock.format_utc_timestamp("at"),
        *clock.calendar_columns(local_time),
    )
    expected = [
        (
            ts,
            ts.replace(minute=0, second=0, microsecond=0),
            f"{ts:%Y-%m-%d %H:%M:%S.%f}",
            local_ts.date(),
            local_ts.hour,
            local_ts.isoweekday() % 7 + 1,
            local_ts.isoweekday() >= 6,
        )
        for ts in timestamps
        for local_ts in [ts.astimezone(ZoneInfo(clock.LOCAL_ZONE))]
    ]
    assert collect_sorted_rows(result) == expected


def test_keys_use_microsecond_precision_and_are_null_without_station_id(spark):
    ts = clock.utc("2026-10-19T07:00:05.12")
    schema = "station_id bigint, ingested_at timestamp, valid_from timestamp"
    keys_df = make_df(spark, schema, [(7, ts, ts), (None, ts, ts)]).select(
        snapshot_key(), version_key()
    )
    formatted_ts = "2026-10-19 07:00:05.120000"
    assert collect_sorted_rows(keys_df) == [
        (None, None),
        (f"7_{formatted_ts}", md5(f"7|{formatted_ts}".encode()).hexdigest()),
    ]


def test_pearson_is_null_for_constant_column_despite_rounding_error(spark):
    df = make_df(
        spark,
        "x double, y double",
        [(0.1, float(y)) for y in range(1_000)] + [(5.0, None)],
    )
    assert collect_sorted_rows(df.agg(pearson(col("x"), col("y")))) == [(None,)]


def test_document_must_be_exactly_one_strict_json_value(spark):
    # Synthetic responses, some deliberately malformed.
    valid = ['{"a": 1}', ' {"a": 1,\n "b": [{}]} ', '{"a": 0, "a": 1}']
    non_objects = ["null", "[]", "7", '"text"', '[{"a": 1}]']
    invalid = [
        None,
        "",
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1}]',
        '{"a": 1},{"a": 1}',
        '{"a": 1} x',
        '{"a": 1,}',
    ]
    invalid += [
        "{'a': 1}",
        '{"a": 1, "b": NaN}',
        '{"a": 1, "b": [01]}',
        "<html></html>",
    ]
    invalid += [
        '{"a": 1},null] junk',
        '{"a": 1},"end of document"] junk',
        '{"a": 1},{"end_mark": ""}]',
    ]
    texts = valid + non_objects + invalid
    assert evaluate(spark, texts, json_values.is_json("text")) == {
        text: text not in invalid for text in texts
    }
    parsed = evaluate(spark, texts, json_values.parse_document("text", "a: int")["a"])
    assert parsed == {text: 1 if text in valid else None for text in texts}


def test_as_integer_accepts_only_json_integers_or_quoted_digits(spark):
    accepted = {"7": 7, "-1": -1, '"007"': 7}
    rejected = [
        '"n/a"',
        '""',
        '" 7"',
        '"7\\n"',
        "7.0",
        "1e2",
        "true",
        "null",
        "[7]",
        "2147483648",
    ]
    result = evaluate(
        spark, [*accepted, *rejected], json_values.as_integer(parse_json_value())
    )
    assert result == accepted | dict.fromkeys(rejected)


def test_as_flag_accepts_only_booleans_one_and_zero(spark):
    accepted = {"true": True, "false": False, "1": True, "0": False}
    rejected = ["2", '"true"', '"1"', "1.0", "null"]
    result = evaluate(
        spark, [*accepted, *rejected], json_values.as_flag(parse_json_value())
    )
    assert result == accepted | dict.fromkeys(rejected)


def test_json_values_preserve_type_and_round_trip(spark):
    types = {
        "7": "integer",
        "1" * 2_000: "integer",
        "1e999": "float",
        "-1e999": "float",
        "7.0": "float",
    }
    types |= dict.fromkeys(['"7"', '"Infinity"', '"{}"', '"\'a\\n"', '""'], "string")
    types |= {
        "true": "boolean",
        '["\'",[1e999]]': "array",
        '{"Infinity":"a:\\"b","\'":-1e999}': "object",
    }
    assert evaluate(spark, types, json_values.json_type(parse_json_value())) == types
    assert evaluate(spark, types, json_values.as_json(parse_json_value())) == {
        text: text for text in types
    }


def test_outline_preserves_field_names_and_types_with_long_or_json_like_values(spark):
    record = {
        "id2": 123,
        'a "1": 5': '4, "x": "',
        "at": -1.5e-7,
        "long": "\\" * 200_000,
        "in": {"x9": [True, None, 8]},
    }
    expected = {
        "id2": 0,
        'a "1": 5': "",
        "at": -0.0,
        "long": "",
        "in": {"x9": [True, None, 0]},
    }
    [outline] = evaluate(
        spark, [json.dumps(record)], json_values.outline("text")
    ).values()
    assert json.dumps(json.loads(outline)) == json.dumps(expected)
