"""DuckDB SQL equivalent of the matching stream's output for a backlog."""

from curbflow.plans.inputs_sql import (
    DRIVER_MESSAGES,
    RIDE_MESSAGES,
    great_circle_km,
    tracks,
    clean_rides,
)

NEAREST_DRIVERS = f"""
    WITH rides AS {clean_rides(RIDE_MESSAGES)}, reports AS (
        SELECT driver_id, driver_lat, driver_long, status, event_time AS reported_at,
            lead(event_time) OVER (PARTITION BY driver_id ORDER BY event_time) AS next_time
        FROM {tracks(DRIVER_MESSAGES)}
    ), nearest AS (
        SELECT message_id, driver_id, reported_at,
            floor({great_circle_km("pickup_lat", "pickup_long", "driver_lat", "driver_long")} * 1000 + 0.5)::INT AS distance_m
        FROM rides JOIN reports ON event_time BETWEEN reported_at AND reported_at + INTERVAL 120 SECONDS
        WHERE status = 'available' AND (next_time IS NULL OR next_time > event_time) AND distance_m <= 2000
        QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY distance_m, driver_id) = 1
    )
    SELECT message_id, ride_id, driver_id, distance_m, reported_at FROM rides LEFT JOIN nearest USING (message_id)"""
