"""DuckDB reference queries for the holdout rows of the model training jobs, excluding the prediction column."""

from curbflow.plans.fleet_sql import TRIPS
from curbflow.plans.inputs_sql import (
    DRIVER_ARCHIVE,
    RIDE_ARCHIVE,
    seconds,
    slot,
    clean_rides,
)


def _holdout_cutoff(archive: str) -> str:
    return f"(SELECT {slot('max(received_at)', 86400)} - INTERVAL 2 DAYS AS cutoff FROM {archive})"


HOLDOUT_HOURS = f"""
    WITH rides AS (SELECT *, {slot("event_time", 3600)} AS hour_start FROM {clean_rides()}, {_holdout_cutoff(RIDE_ARCHIVE)}),
    past AS (SELECT * FROM rides WHERE event_time < cutoff)
    SELECT zone_id, hour_start, count(ride_id) AS actual_rides, baseline_rides
    FROM (
        SELECT zone_id, cutoff + to_hours(unnest(range(72))) AS hour_start,
            count(*) / 24 / (SELECT count(DISTINCT event_time::DATE) FROM past) AS baseline_rides
        FROM past GROUP BY zone_id, cutoff
    ) LEFT JOIN rides USING (zone_id, hour_start) GROUP BY ALL"""

HOLDOUT_WINDOWS = f"""
    WITH windows AS (
        SELECT zone_id, {slot("event_time", 120)} AS window_start, count(*) AS ride_count
        FROM {clean_rides()} GROUP BY ALL
    )
    SELECT this.*, coalesce(later.ride_count >= 3, false) AS surges_next
    FROM windows AS this LEFT JOIN windows AS later
        ON later.zone_id = this.zone_id AND later.window_start = this.window_start + INTERVAL 2 MINUTES
    WHERE this.window_start >= {_holdout_cutoff(RIDE_ARCHIVE)}"""

HOLDOUT_TRIPS = f"""
    WITH trips AS (
        SELECT *, {seconds("start_time", "end_time")} AS actual_seconds FROM ({TRIPS}), {_holdout_cutoff(DRIVER_ARCHIVE)}
    )
    SELECT driver_id, start_time, actual_seconds,
        (SELECT avg(actual_seconds) FROM trips WHERE end_time < cutoff) AS baseline_seconds
    FROM trips WHERE start_time >= cutoff"""
