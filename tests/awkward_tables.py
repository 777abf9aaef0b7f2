"""Small source tables in which almost every row is an edge case. All data, including malformed data, is synthetic.

Values are sampled from short lists so that ties, duplicates, nulls and exact boundary values all occur frequently.
"""

import json
from datetime import datetime, timedelta
from hashlib import md5
from pathlib import Path
from random import Random

from spokeflow.functions.clock import utc
from tests import documents
from tests.frames import write_source_tables

HOT_STATION_ID = 1
STATION_IDS = [None, *range(1, 9)]

TICK, MINUTE, HOUR, DAY = (
    timedelta(**{unit: 1}) for unit in ("microseconds", "minutes", "hours", "days")
)

# The daylight saving time transition and the boundaries of the queries' default date ranges.
MIDNIGHTS = [
    "2026-10-25",
    "2026-10-31",
    "2026-11-19",
    "2026-12-01",
    "2026-12-20",
    "2026-12-27",
    "2027-01-01",
]
HOURS = [utc(midnight) + step * HOUR for midnight in MIDNIGHTS for step in range(-4, 4)]

STATION_NAMES = [
    None,
    "",
    "Gare",
    "gare",
    "Gare ",
    "Café",
    "Café",
    'Quai "Nord"\n',
    "\U0001f6b2",
    "ｚ",
]
CAPACITIES = [None, 0, 3, 4, 9]
RENTAL_METHOD_VALUES = [None, [], ["KEY"], ["key", None, "KEY", "KEY"]]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>Bad gateway</html>",
    "[]",
    "null",
    "7",
    '"text"',
    "{}",
    '{"data": []}',
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    rng = Random(seed)
    discovery_docs, station_docs = _generate_attempt_docs(rng)
    tables = {
        "station_status": _generate_status_rows(rng),
        "station_information": _generate_station_list(rng),
        "station_loads": _generate_station_loads(rng),
        "station_versions": _generate_station_versions(rng),
        "weather": _generate_weather_rows(rng),
        "discovery_docs": discovery_docs,
        "station_docs": station_docs,
        "weather_docs": [_generate_weather_doc(rng, doc_id) for doc_id in range(30)],
    }
    return write_source_tables(
        data_dir, **{name: _with_duplicates(rng, rows) for name, rows in tables.items()}
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Duplicate a sample of the rows, repeat one row many times, and shuffle the result."""
    repeated = (
        rows + rng.sample(rows, len(rows) // 8) + [rng.choice(rows)] * (len(rows) // 3)
    )
    return rng.sample(repeated, len(repeated))


def _generate_status_rows(rng: Random) -> list[dict]:
    def make_row(station_id: int | None, ingested_at: datetime) -> dict:
        delay = rng.choice(
            [
                0 * TICK,
                MINUTE,
                MINUTE,
                MINUTE,
                5 * HOUR,
                DAY,
                DAY + TICK,
                9 * DAY,
                -3 * DAY,
            ]
        )
        return {
            "station_id": station_id,
            "num_bikes_available": rng.choice([None, -1, 0, 0, 1, 3, 4, 10]),
            "num_docks_available": rng.choice([None, 0, 2, 2, 5]),
            "is_installed": rng.choice([None, False, True, True]),
            "is_renting": rng.choice([None, False, True, True]),
            "num_bikes_available_types": rng.choice(
                [None, [], [None], [{"mechanical": 1}, {"ebike": 2}], [{}]]
            ),
            "ingested_at": ingested_at,
            "loaded_at": ingested_at + delay,
        }

    offsets = [0 * TICK, 120_000 * TICK, 20 * MINUTE, HOUR - TICK]
    runs = [
        hour + offset
        for hour in HOURS
        for offset in rng.sample(offsets, rng.choice([0, 1, 1, 2, 2, 3]))
    ]
    regular_rows = [
        make_row(station_id, run)
        for run in runs
        for station_id in rng.choices(STATION_IDS, k=12)
    ]
    sparse_rows = [
        make_row(station_id, run)
        for station_id in range(10, 45)
        for run in rng.sample(runs, 12)
    ]
    hot_key_rows = [
        make_row(HOT_STATION_ID, rng.choice(runs) + rng.randrange(600) * TICK)
        for _ in range(400)
    ]
    stuck_rows = [
        make_row(99, run) | {"num_bikes_available": 2, "num_docks_available": 2}
        for run in runs[:-9]
    ]
    return regular_rows + sparse_rows + hot_key_rows + stuck_rows


def _station(rng: Random, station_id: int | None) -> dict:
    nearby = (48.85 + rng.random() / 60, 2.35 + rng.random() / 40)
    lat, lon = rng.choice(
        [
            *[nearby] * 20,
            (0.0, 0.0),
            (None, 2.0),
            (91.0, 2.0),
            (10.0, 180.0),
            (10.0, -179.999),
        ]
    )
    return {
        "station_id": station_id,
        "station_code": rng.choice([None, "007"]),
        "name": rng.choice(STATION_NAMES),
        "lat": lat,
        "lon": lon,
        "capacity": rng.choice(CAPACITIES),
        "rental_methods": rng.choice(RENTAL_METHOD_VALUES),
    }


def _generate_station_list(rng: Random) -> list[dict]:
    return [
        _station(rng, station_id)
        for station_id in [*STATION_IDS[:-1], *range(10, 45), 2, 3, 12]
    ]


def _generate_station_loads(rng: Random) -> list[dict]:
    current = {
        station_id: _station(rng, station_id) for station_id in [*STATION_IDS, 10, 11]
    }
    rows = []
    for load_index in range(24):
        captured_at = utc("2026-12-14T06:01:25.07") + load_index * 12 * HOUR
        timestamps = {
            "captured_at": captured_at,
            "loaded_at": captured_at + rng.choice([MINUTE, MINUTE, DAY, 4 * DAY]),
        }
        for station_id in rng.choices(list(current), k=12):
            column = rng.choice(
                [
                    "name",
                    "capacity",
                    "lat",
                    "rental_methods",
                    "station_id",
                    "station_id",
                ]
            )
            current[station_id] = current[station_id] | {
                column: _station(rng, station_id)[column]
            }
            rows.append(current[station_id] | timestamps)
    return rows


def _generate_station_versions(rng: Random) -> list[dict]:
    def make_version(
        station_id: int | None, start: datetime, end: datetime | None
    ) -> dict:
        tracked_values = {
            "name": rng.choice(STATION_NAMES[:3]),
            "capacity": rng.choice(CAPACITIES),
        }
        scd_id = md5(str(rng.randrange(2_000)).encode()).hexdigest()
        return (
            _station(rng, station_id)
            | tracked_values
            | {"scd_id": scd_id, "valid_from": start, "valid_to": end}
        )

    bounds = [hour + step * 20 * MINUTE for hour in HOURS[2:32] for step in range(3)]
    rows = []
    for station_id in [*STATION_IDS[:-2], *range(10, 50)]:
        starts = (
            bounds if station_id == HOT_STATION_ID else sorted(rng.choices(bounds, k=3))
        )
        for start, next_start in zip(starts, [*starts[1:], None], strict=True):
            ends = [
                *[next_start] * (40 if station_id == HOT_STATION_ID else 4),
                None,
                rng.choice(bounds),
            ]
            rows.append(make_version(station_id, start, rng.choice(ends)))
    return rows


def _generate_weather_rows(rng: Random) -> list[dict]:
    lags = [
        -3 * DAY,
        -DAY,
        -TICK,
        0 * TICK,
        20 * MINUTE,
        HOUR,
        DAY,
        DAY + 20 * MINUTE,
        5 * DAY,
        100 * DAY,
    ]
    captures = [
        (hour, hour + lag)
        for hour in HOURS
        for lag in rng.sample(lags, rng.choice([0, 1, 2, 4, 6]))
    ]
    captures += [
        (HOURS[20], HOURS[20] + (step * 40_000_000 + 7) * TICK)
        for step in range(-5, 95)
    ]
    return [
        {
            "time": hour,
            "ingested_at": captured_at,
            "temperature_2m": rng.choice([None, -2.5, 0.0, 3.1, 3.1, 7.7, 12.0, 12.0]),
            "windspeed_10m": rng.choice([None, 5.0, 5.0, 5.0, 9.5, 21.0]),
            "precipitation": rng.choice([None, 0.0, 0.0, 0.0, 0.0, 0.1, 0.1, 2.3]),
        }
        for hour, captured_at in captures
    ]


def _generate_response_args(rng: Random, payload: dict, hour: int) -> dict:
    """Return response arguments for the payload, occasionally with a malformed body or a failed HTTP status."""
    text = json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    malformed = [
        *MALFORMED_BODIES,
        text[:-1],
        text[: len(text) // 2],
        text + "]",
        f"{text},{text}",
        f"{text} x",
    ]
    return {
        "body": text if rng.random() < 0.85 else rng.choice(malformed),
        "hour": hour,
        "minute": rng.choice([0, 5, 5, 65]),
        "http_status": rng.choice([*[200] * 30, 299, 300, 503, None]),
    }


def _generate_feed_record(rng: Random, feed: str) -> object:
    counts = [
        0,
        3,
        3,
        7,
        -1,
        "12",
        "007",
        "n/a",
        "",
        " 4",
        2.5,
        4.0,
        True,
        None,
        [],
        2**31,
    ]
    flags = [True, False, 1, 0, 2, "true", "1", None]
    station_id = rng.choice([*STATION_IDS, "3", 2**40])
    if feed == documents.STATUS:
        fields = {
            "num_bikes_available": counts,
            "num_docks_available": counts,
            "is_installed": flags,
        }
        fields |= {
            "is_renting": flags,
            "num_bikes_available_types": [[{"mechanical": 1}, {"ebike": "2"}], 5],
        }
    else:
        fields = {
            "station_code": ["007", None],
            "name": STATION_NAMES,
            "lat": [48.85, 0, None, "n/a"],
            "lon": [2.35, 1e-7],
        }
        fields |= {"capacity": counts, "rental_methods": RENTAL_METHOD_VALUES}
    fields |= {"Station_ID": [1], 'odd "name": 1': [{"depth": {"of": [1]}}, '7, "x": ']}
    record = {
        name: rng.choice(values)
        for name, values in fields.items()
        if rng.random() < 0.8
    }
    return rng.choice(
        [*[{"station_id": station_id, **record}] * 20, record, None, 5, []]
    )


def _generate_attempt_docs(rng: Random) -> tuple[list[dict], list[dict]]:
    default_feeds = documents.listing()
    alternate_feed = {"name": documents.STATUS, "url": "https://elsewhere.example/"}
    discovery_variants = [
        *[{"feeds": default_feeds}] * 6,
        {
            "feeds": [
                alternate_feed,
                {"name": "alerts"},
                {"url": "x"},
                None,
                *default_feeds,
                {"name": documents.STATUS},
            ]
        },
        {"feeds": [*default_feeds, alternate_feed]},
        {"feeds": documents.listing("Station_Status", documents.INFORMATION)},
        {"nl": {"feeds": default_feeds}, "en": {"feeds": [alternate_feed]}},
        {"fr": {"feeds": default_feeds}, "feeds": []},
        {"fr": {"feeds": [alternate_feed]}, "feeds": default_feeds},
        {"feeds": [], "fr": {"feeds": default_feeds}},
        {"fr": {"feeds": []}},
        {"ttl": 60, "fr": {"feeds": default_feeds}},
    ]
    discovery_docs, station_docs = [], []
    for attempt_id in range(120):
        source = rng.choice([1, 1, 1, 2, 3, 4, 5, 6])
        hour = rng.choice([0, 1, 2, 13, 14])
        if rng.random() < 0.95:
            response_args = _generate_response_args(
                rng, {"data": rng.choice(discovery_variants)}, hour
            )
            discovery_docs.append(
                documents.make_discovery_doc(attempt_id, source=source, **response_args)
            )
        for feed in (documents.INFORMATION, documents.STATUS):
            records = [
                _generate_feed_record(rng, feed)
                for _ in range(rng.choice([0, 2, 5, 5]))
            ]
            if rng.random() < 0.95:
                response_args = _generate_response_args(
                    rng, {"ttl": 60, "data": {"stations": records}}, hour
                )
                station_docs.append(
                    documents.make_station_doc(
                        attempt_id, feed, source=source, **response_args
                    )
                )
    return discovery_docs, station_docs


def _generate_weather_doc(rng: Random, doc_id: int) -> dict:
    times = [
        *(f"{hour:%Y-%m-%dT%H:%M}" for hour in HOURS),
        None,
        "soon",
        "2026-13-01T00:00",
        "2026-12-01",
        7,
    ]
    numbers = [0, 0.0, -2.5, 1e-3, 11, None, "n/a", "3", True]
    arrays = {
        "time": times,
        "temperature_2m": numbers,
        "windspeed_10m": numbers,
        "precipitation": numbers,
    }
    lengths = [*[30] * 12, 12, 40, 0]
    hourly = {
        name: rng.choices(values, k=rng.choice(lengths))
        for name, values in arrays.items()
    }
    hourly |= rng.choice(
        [*[{}] * 8, {"cloud_cover": []}, {"precipitation": None}, {"time": "now"}]
    )
    return {
        "doc_id": doc_id,
        **documents.make_response(
            **_generate_response_args(rng, {"hourly": hourly}, doc_id % 4)
        ),
    }
