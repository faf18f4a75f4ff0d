"""Shared SQL fragments for the DuckDB reference queries that tests compare job output against.

They favor readability over speed and share no code or constants with the Spark implementation. Relations are
parenthesized subqueries over views named after the tables, and timestamps are timezone-naive UTC.
"""

RIDE_FIELDS = 'ride_id, user_id, pickup_lat, pickup_long, "timestamp"'
DRIVER_FIELDS = 'driver_id, driver_lat, driver_long, status, "timestamp"'
ALL_FIELDS = f"ride_id, user_id, pickup_lat, pickup_long, {DRIVER_FIELDS}"

RIDE_RULES = (
    "ride_id IS NOT NULL",
    "user_id IS NOT NULL",
    "pickup_lat BETWEEN 21.0 AND 21.3",
    "pickup_long BETWEEN 78.9 AND 79.2",
)
DRIVER_RULES = (
    "driver_id IS NOT NULL",
    "status IN ('available', 'on_trip', 'offline')",
    "driver_lat BETWEEN 21.0 AND 21.3",
    "driver_long BETWEEN 78.9 AND 79.2",
)
RIDE_IS_VALID = f"coalesce({' AND '.join(RIDE_RULES)}, false)"
REPORT_IS_VALID = f"coalesce({' AND '.join(DRIVER_RULES)}, false)"

ZONE = "zone_id, zone_center_lat, zone_center_long"
DEMAND_SORT_ORDER = "ORDER BY ride_demand DESC, zone_id, zone_center_lat NULLS FIRST"

_TIME_PATTERN = (
    r"^[ \t-\r]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T](\d\d?)(?::(\d\d?)(?::(\d\d?)"
    r"(?:\.(\d*))?(?:Z|([+-])(\d\d?):(\d\d?))?)?)?)?)?)?[ \t-\r]*$"
)


def with_event_time(relation: str, keep_unreadable: bool = False) -> str:
    """Return a subquery that adds ``event_time``, parsed from the ``timestamp`` string."""
    return f"""(
        SELECT * EXCLUDE (t), CASE WHEN ('0' || t.h)::INT < 24 AND ('0' || t.s)::INT < 60 THEN try(
            make_timestamp(t.y::INT, coalesce(nullif(t.mo, ''), '1')::INT, coalesce(nullif(t.d, ''), '1')::INT,
                           ('0' || t.h)::INT, ('0' || t.mi)::INT, ('0' || t.s)::INT)
            + to_microseconds(rpad(t.f, 6, '0')::INT)
            - to_minutes(if(t.sign = '-', -1, 1) * (('0' || t.oh)::INT * 60 + ('0' || t.om)::INT))
        ) END AS event_time
        FROM (
            SELECT *, regexp_extract("timestamp", '{_TIME_PATTERN}',
                                     ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'sign', 'oh', 'om']) AS t
            FROM {relation}
        )
        WHERE {keep_unreadable} OR event_time IS NOT NULL
    )"""


def with_zone(relation: str, prefix: str = "pickup") -> str:
    """Return a subquery that adds the grid cell, zone ID and zone center of each row's position."""
    return f"""(
        SELECT *,
            CASE WHEN abs({prefix}_lat) <= 1e9 THEN try_cast(floor({prefix}_lat / 2e-2) AS BIGINT) END AS lat_cell,
            CASE WHEN abs({prefix}_long) <= 1e9 THEN try_cast(floor({prefix}_long / 2e-2) AS BIGINT) END AS long_cell,
            concat_ws('_', 'Z', lat_cell, long_cell) AS zone_id,
            round(lat_cell * 2e-2 + 1e-2, 4) AS zone_center_lat,
            round(long_cell * 2e-2 + 1e-2, 4) AS zone_center_long
        FROM {relation}
    )"""


def slot(time_expr: str, bucket_seconds: int) -> str:
    """Return an expression that floors a timestamp to the start of its epoch-aligned bucket."""
    return f"time_bucket(INTERVAL {bucket_seconds} SECONDS, {time_expr}, TIMESTAMP '1970-01-01')"


def seconds(start: str, end: str) -> str:
    """Return an expression for the elapsed seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def great_circle_km(from_lat: str, from_long: str, to_lat: str, to_long: str) -> str:
    """Return an expression for the haversine distance in kilometers."""
    return f"""(2 * 6371 * asin(sqrt(pow(sin(radians({to_lat} - {from_lat}) / 2), 2)
        + cos(radians({from_lat})) * cos(radians({to_lat})) * pow(sin(radians({to_long} - {from_long}) / 2), 2))))"""


def multiplier(count_expr: str) -> str:
    """Return an expression that maps a ride count to its surge multiplier."""
    return f"""CASE WHEN {count_expr} >= 10 THEN 2.5 WHEN {count_expr} >= 6 THEN 2 WHEN {count_expr} >= 3 THEN 1.5
        WHEN {count_expr} >= 0 THEN 1 END::DOUBLE"""


PRICE = f"""{multiplier("ride_count")} AS surge_multiplier,
    CASE WHEN ride_count >= 10 THEN 'PEAK SURGE' WHEN ride_count >= 6 THEN 'HIGH SURGE'
         WHEN ride_count >= 3 THEN 'MODERATE SURGE' ELSE 'NORMAL' END AS pricing_status"""

RECOMMENDATION = """CASE WHEN ride_demand >= 5 THEN 'HIGH DEMAND - Head here now'
    WHEN ride_demand >= 3 THEN 'MODERATE - Worth moving here' ELSE 'LOW - Monitor zone' END AS recommendation"""

WINDOW = f"{slot('event_time', 120)} AS window_start, window_start + INTERVAL 2 MINUTES AS window_end"

_RECEIVED_AT = "make_timestamp(epoch_us(received_at)) AS received_at"
_JSON_TYPES = {
    "INT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "VARCHAR": "'BIGINT', 'UBIGINT', 'VARCHAR'",
}


def with_payload(topic: str) -> str:
    """Return a topic subquery whose ``payload`` is the message value if it is a JSON object, otherwise null."""
    return f"""(
        SELECT message_id, {_RECEIVED_AT},
            CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS payload
        FROM {topic}
    )"""


def _parse_topic(topic: str, **field_types: str) -> str:
    columns = (
        f"""CASE WHEN json_type(payload, '$.{name}') IN ({_JSON_TYPES[sql_type]})
            THEN try_cast(payload ->> '$.{name}' AS {sql_type}) END AS "{name}" """
        for name, sql_type in field_types.items()
    )
    return f"(SELECT message_id, {', '.join(columns)}, received_at FROM {with_payload(topic)})"


RIDE_MESSAGES = _parse_topic(
    "ride_requests",
    ride_id="INT",
    user_id="INT",
    pickup_lat="DOUBLE",
    pickup_long="DOUBLE",
    timestamp="VARCHAR",
)
DRIVER_MESSAGES = _parse_topic(
    "driver_locations",
    driver_id="INT",
    driver_lat="DOUBLE",
    driver_long="DOUBLE",
    status="VARCHAR",
    timestamp="VARCHAR",
)
RIDE_ARCHIVE = f"(SELECT * REPLACE ({_RECEIVED_AT}) FROM ride_events)"
DRIVER_ARCHIVE = f"(SELECT * REPLACE ({_RECEIVED_AT}) FROM driver_events)"


def valid_rides(relation: str = RIDE_ARCHIVE) -> str:
    """Return a subquery of the rides that pass validation."""
    return f"(SELECT * FROM {relation} WHERE {RIDE_IS_VALID})"


def valid_reports(relation: str = DRIVER_ARCHIVE) -> str:
    """Return a subquery of the driver reports that pass validation."""
    return f"(SELECT * FROM {relation} WHERE {REPORT_IS_VALID})"


def clean_rides(relation: str = RIDE_ARCHIVE) -> str:
    """Return a subquery of valid rides with their event time and zone."""
    return with_zone(with_event_time(valid_rides(relation)))


def tracks(relation: str = DRIVER_ARCHIVE) -> str:
    """Return a subquery of valid reports with their event time and zone, deduplicated by driver and event time."""
    return f"""(
        SELECT * FROM {with_zone(with_event_time(valid_reports(relation)), "driver")}
        QUALIFY row_number() OVER (PARTITION BY driver_id, event_time ORDER BY message_id DESC) = 1
    )"""
