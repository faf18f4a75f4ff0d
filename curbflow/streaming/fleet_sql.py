"""DuckDB reference queries for the output of the driver streams after processing a backlog."""

from curbflow.plans.inputs_sql import (
    DRIVER_MESSAGES,
    seconds,
    slot,
    with_event_time,
    tracks,
    valid_reports,
    with_zone,
)

_REPORTS = with_zone(with_event_time(valid_reports(DRIVER_MESSAGES)), "driver")
_OVER_DRIVER_WINDOW = "OVER (PARTITION BY driver_id ORDER BY event_time)"

DRIVER_STATE = f"""
    SELECT driver_id, status, driver_lat, driver_long, zone_id, event_time AS last_seen,
        count(*) OVER (PARTITION BY driver_id) AS report_count
    FROM {_REPORTS} QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY event_time DESC, message_id DESC) = 1"""

SESSIONS = f"""
    SELECT driver_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS report_count,
        count(*) FILTER (status = 'on_trip') AS on_trip_reports
    FROM (
        SELECT *, count(*) FILTER (pause > 600) {_OVER_DRIVER_WINDOW} AS session FROM (
            SELECT *, {seconds(f"lag(event_time) {_OVER_DRIVER_WINDOW}", "event_time")} AS pause
            FROM {_REPORTS} WHERE status <> 'offline'
        )
    ) GROUP BY driver_id, session"""

SILENCE_ALERTS = f"""
    SELECT driver_id, event_time AS last_seen, status, zone_id, lead(event_time) {_OVER_DRIVER_WINDOW} AS resumed_at
    FROM {tracks(DRIVER_MESSAGES)}
    QUALIFY status <> 'offline' AND coalesce(resumed_at, max(event_time) OVER ()) > event_time + INTERVAL 300 SECONDS"""

EXACT_ACTIVE_DRIVERS = f"""
    SELECT {slot("event_time", 3600)} AS hour_start, status, count(*) AS report_count,
        count(DISTINCT driver_id) AS drivers
    FROM {_REPORTS} GROUP BY ALL"""
