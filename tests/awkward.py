"""A small edge-case dataset. All records, invalid values and malformed payloads are synthetic test data."""

import math
import random
from datetime import timedelta
from pathlib import Path

from curbflow.settings import DAY, DRIVER_STATUSES, HOUR
from curbflow.sources.feeds import DRIVERS, RIDES, Feed
from tests.tables import (
    Record,
    timestamp_at,
    make_dead_letter,
    assign_message_ids,
    make_report,
    ride,
    write_tables,
)

# 30-minute peak periods: around the DST transition, spanning midnight, and at the same hour on several days.
_PEAK_START_SECONDS = [
    5.25 * HOUR,
    DAY - 900,
    2 * DAY + 5.25 * HOUR,
    4 * DAY + 5.25 * HOUR,
    6 * DAY - 900,
    7 * DAY + 5.25 * HOUR,
]

_EDGE_CASE_POSITIONS = [
    (21.0, 78.9),
    (21.3, 79.2),
    (21.12, 79.02),
    (21.1, 79.1),
    (20.999999, 79.0),
    (21.1, 79.200001),
    (79.05, 21.15),
    (-0.01, -0.0),
    (0.0, 0.0),
    (None, 79.0),
    (79.0, None),
    (None, None),
    (math.nan, 79.0),
    (21.15, 1e12),
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-02-30 10:00:00",
    "09-03-2025 05:20:00",
    "1741497600",
    "2025-03-10",
    "1970-01-01 00:00:07",
    "1969-12-31 23:59:30",
    "1970-01-01T00:10:00+05:30",
]
_EDGE_CASE_STATUSES = [
    None,
    "",
    "Available",
    " on_trip ",
    "on-trip",
    "ON TRIP",
    "аvailable",
    "parked",
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "{}",
    "null",
    "[1, 2]",
    "17",
    "not json",
    '{"ride_id": 5, "user_id": 5, "pickup_lat": 21.1',
    '{"RIDE_ID": 5, "DRIVER_ID": 5, "note": {"ride_id": 6, "status": "offline"}, "tags": [], "test": true}',
    '{"ride_id": "5", "user_id": 5.0, "driver_id": 99999999999, "pickup_lat": 21, "status": 7, "timestamp": 2025}',
]


def _format_timestamp_randomly(rng: random.Random, seconds: float) -> str | None:
    variants = [
        timestamp_at(seconds).isoformat() + "Z",
        (timestamp_at(seconds) + timedelta(hours=5.5)).isoformat() + "+05:30",
        f" {timestamp_at(seconds + 0.25)}\t",
        rng.choice(_EDGE_CASE_TIMESTAMPS),
    ]
    return rng.choice(variants) if rng.random() < 0.15 else str(timestamp_at(seconds))


def _corrupt_record(
    rng: random.Random, feed: Feed, seconds: float, record: Record
) -> Record:
    delay = rng.choice([0, 0, 0, 0, 0, 1, 2.5, 45, 200, 1000, 2 * HOUR])
    record |= {
        "timestamp": _format_timestamp_randomly(rng, seconds),
        "received_at": timestamp_at(seconds + delay),
    }
    if rng.random() < 0.08:
        record[feed.lat], record[feed.long] = rng.choice(_EDGE_CASE_POSITIONS)
    if rng.random() < 0.06:
        record[rng.choice(list(feed.fields))] = None
    if feed is DRIVERS and rng.random() < 0.04:
        record["status"] = rng.choice(_EDGE_CASE_STATUSES)
    return record


def generate_edge_case_rides() -> list[Record]:
    """Generate rides with a pickup hotspot, a high-volume user, reused IDs and duplicates, one message per record."""
    rng, rides = random.Random(1), []
    for peak_start in _PEAK_START_SECONDS:
        for _ in range(110):
            seconds = peak_start + rng.choice(
                [rng.randrange(1800), 120 * rng.randrange(15), rng.randrange(240)]
            )
            spread = rng.choice([0.002, 0.01, 0.06])
            record = ride(
                ride_id=rng.randrange(900),
                user_id=rng.choice([512, rng.randrange(40), rng.randrange(40)]),
                pickup_lat=round(21.15 + rng.uniform(-spread, spread), 5),
                pickup_long=round(79.05 + rng.uniform(-spread, spread), 5),
            )
            rides += [_corrupt_record(rng, RIDES, seconds, record)] * rng.choice(
                [1] * 12 + [2, 3]
            )
    return assign_message_ids(rides)


def generate_edge_case_reports() -> list[Record]:
    """Generate driver reports with boundary-length gaps, tied timestamps and a driver ID shared by several cars."""
    rng, reports = random.Random(2), []
    for peak_start in _PEAK_START_SECONDS:
        for driver_id in (-3, 1, 2, 3, 4, 777, 777, 777):
            seconds = peak_start - rng.randrange(300)
            status = "available"
            lat = 21.15 + rng.uniform(-0.03, 0.03)
            long = 79.05 + rng.uniform(-0.03, 0.03)
            for _ in range(rng.randrange(10, 36)):
                seconds += rng.choice([60] * 20 + [0, 1, 120, 121, 300, 301, 600, 601])
                status = rng.choice([status] * 9 + ["on_trip", *DRIVER_STATUSES])
                if status == "on_trip":
                    lat = lat + rng.uniform(-0.008, 0.008)
                    long = long + rng.uniform(-0.008, 0.008)
                position = {"driver_lat": round(lat, 5), "driver_long": round(long, 5)}
                record = make_report(driver_id=driver_id, status=status, **position)
                reports += [
                    _corrupt_record(rng, DRIVERS, seconds, record)
                ] * rng.choice([1] * 20 + [2])
    return assign_message_ids(reports)


def drop_nan_records(records: list[Record]) -> list[Record]:
    """Drop records containing NaN, which JSON cannot represent."""
    return [record for record in records if math.nan not in record.values()]


def to_topic_messages(records: list[Record]) -> list[Record]:
    """Build topic messages from the records without NaN and append malformed payloads."""
    malformed = [
        {"value": value, "received_at": timestamp_at(DAY + i % 3)}
        for i, value in enumerate(_MALFORMED_PAYLOADS * 2)
    ]
    return drop_nan_records(records) + assign_message_ids(
        malformed, first_id=len(records)
    )


def _to_archive_records(records: list[Record]) -> list[Record]:
    """Simulate data loss and duplicates by dropping some records and emitting others two or three times."""
    rng = random.Random(3)
    return [
        record for record in records for _ in range(rng.choice([1] * 20 + [0, 2, 3]))
    ]


def _make_dead_letters(records: list[Record]) -> list[Record]:
    dead_letters = [
        make_dead_letter(record, f"2025-02-2{i % 3} 23:59:59.5", i % 2)
        for i, record in enumerate(records[::3])
    ]
    replayed = [
        {**dead_letter, "failed_at": "2025-02-22 00:00:01"}
        for dead_letter in dead_letters[::4]
    ]
    return [
        *dead_letters,
        *replayed,
        *dead_letters[:9],
        make_dead_letter(ride(), source="Ride_Events"),
    ]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all five edge-case tables and return their directory."""
    rides = generate_edge_case_rides()
    reports = generate_edge_case_reports()
    topics = {
        RIDES.topic: to_topic_messages(rides),
        DRIVERS.topic: to_topic_messages(reports),
    }
    return write_tables(
        data_dir,
        _to_archive_records(rides),
        _to_archive_records(reports),
        _make_dead_letters(rides + reports),
        topics,
    )
