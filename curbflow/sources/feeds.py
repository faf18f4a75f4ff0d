"""Schemas and validation rules for the ride and driver feeds."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column

from curbflow.settings import DRIVER_STATUSES, SERVICE_AREA

Rule = Callable[[Column], Column]


@dataclass(frozen=True)
class Feed:
    """Definition of one message type.

    ``source`` names the feed's archive and labels its rows in reports and the dead-letter queue. ``fields``
    maps payload fields to their data types, and ``rules`` maps fields to their validation rules.
    """

    topic: str
    source: str
    fact_table: str
    sender: str
    lat: str
    long: str
    fields: Mapping[str, str]
    rules: Mapping[str, Rule]

    @property
    def schema(self) -> str:
        """The payload schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.fields.items())

    @property
    def wide_schema(self) -> str:
        """The payload schema with ids widened to BIGINT, as stored in archives and fact tables."""
        return ", ".join(
            f"{name} {'BIGINT' if dtype == 'INT' else dtype}"
            for name, dtype in self.fields.items()
        )


def is_present(value: Column) -> Column:
    """Check that a field is not null. Missing fields and values of the wrong type are parsed as null."""
    return value.isNotNull()


def is_town_latitude(value: Column) -> Column:
    """Check that a latitude is within the service area."""
    return value.between(SERVICE_AREA.south, SERVICE_AREA.north)


def is_town_longitude(value: Column) -> Column:
    """Check that a longitude is within the service area."""
    return value.between(SERVICE_AREA.west, SERVICE_AREA.east)


def is_known_status(value: Column) -> Column:
    """Check that a string exactly matches a known driver status."""
    return value.isin(*DRIVER_STATUSES)


RIDES = Feed(
    topic="ride_requests",
    source="ride_events",
    fact_table="fact_rides",
    sender="user_id",
    lat="pickup_lat",
    long="pickup_long",
    fields={
        "ride_id": "INT",
        "user_id": "INT",
        "pickup_lat": "DOUBLE",
        "pickup_long": "DOUBLE",
        "timestamp": "STRING",
    },
    rules={
        "ride_id": is_present,
        "user_id": is_present,
        "pickup_lat": is_town_latitude,
        "pickup_long": is_town_longitude,
    },
)

DRIVERS = Feed(
    topic="driver_locations",
    source="driver_events",
    fact_table="fact_driver_locations",
    sender="driver_id",
    lat="driver_lat",
    long="driver_long",
    fields={
        "driver_id": "INT",
        "driver_lat": "DOUBLE",
        "driver_long": "DOUBLE",
        "status": "STRING",
        "timestamp": "STRING",
    },
    rules={
        "driver_id": is_present,
        "status": is_known_status,
        "driver_lat": is_town_latitude,
        "driver_long": is_town_longitude,
    },
)

FEEDS = (RIDES, DRIVERS)
