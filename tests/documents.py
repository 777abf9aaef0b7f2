"""Builders for raw landing-zone responses. All URLs and bodies, including malformed ones, are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

from spokeflow.functions.clock import utc

FIRST_HOUR = utc("2027-01-03T10:00")
INFORMATION = "station_information"
STATUS = "station_status"


def address(feed: str) -> str:
    return f"https://feeds.example/{feed}.json"


def listing(*feeds: str) -> list[dict]:
    return [
        {"name": feed, "url": address(feed)} for feed in feeds or (INFORMATION, STATUS)
    ]


def make_response(
    body: object, hour: int = 0, minute: int = 0, http_status: int | None = 200
) -> dict:
    """Build a response record. A string or None body is used as is; anything else is serialised to JSON."""
    scheduled_at = FIRST_HOUR + timedelta(hours=hour)
    return {
        "scheduled_at": scheduled_at,
        "fetched_at": scheduled_at + timedelta(minutes=minute),
        "http_status": http_status,
        "body": body if isinstance(body, str | None) else json.dumps(body),
    }


def make_discovery_doc(
    attempt_id: int, body: object = ..., source: int = 1, **response_args
) -> dict:
    payload = {"data": {"feeds": listing()}} if body is ... else body
    return {
        "attempt_id": attempt_id,
        "source_id": source,
        **make_response(payload, **response_args),
    }


def make_station_doc(
    attempt_id: int, feed: str, body: object, source: int = 1, **response_args
) -> dict:
    """Build a station feed document. A list body is treated as station records and wrapped in a valid payload."""
    payload = {"data": {"stations": body}} if isinstance(body, list) else body
    ids = {
        "doc_id": 2 * attempt_id + (feed == STATUS),
        "attempt_id": attempt_id,
        "source_id": source,
    }
    return {
        **ids,
        "feed": feed,
        "url": address(feed),
        **make_response(payload, **response_args),
    }


def make_status_doc(
    attempt_id: int, bike_counts: dict[int | None, object], **response_args
) -> dict:
    records = [
        {"station_id": station_id, "num_bikes_available": count}
        for station_id, count in bike_counts.items()
    ]
    return make_station_doc(attempt_id, STATUS, records, **response_args)


def make_weather_doc(
    doc_id: int, times: list, temperatures: list, **response_args
) -> dict:
    zeros = [0] * len(times)
    hourly = {
        "time": times,
        "temperature_2m": temperatures,
        "windspeed_10m": zeros,
        "precipitation": zeros,
    }
    return {"doc_id": doc_id, **make_response({"hourly": hourly}, **response_args)}


def make_attempt_docs(
    attempt_id: int, bike_counts: dict[int | None, object], **response_args
) -> list[dict]:
    """Build the discovery, information and status documents for a successful polling attempt."""
    stations = [
        {"station_id": station_id, "rental_methods": ["KEY"]}
        for station_id in bike_counts
    ]
    info_doc = make_station_doc(attempt_id, INFORMATION, stations, **response_args)
    return [
        make_discovery_doc(attempt_id, **response_args),
        info_doc,
        make_status_doc(attempt_id, bike_counts, **response_args),
    ]


def append_json_lines(path: Path, *documents: dict, torn: str = "") -> Path:
    """Append documents as JSON Lines, as a poller does, followed by `torn` to simulate a partially written line."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("a") as file:
        file.writelines(
            [
                *(
                    json.dumps(document, default=datetime.isoformat) + "\n"
                    for document in documents
                ),
                torn,
            ]
        )
    return path
