"""DuckDB reference queries for the dispatch jobs, and input queries for the jobs that SQL cannot express."""

from curbflow.plans.inputs_sql import (
    RECOMMENDATION,
    great_circle_km,
    slot,
    tracks,
    clean_rides,
)


def _free_drivers(seconds: int) -> str:
    return f"""(
        SELECT * FROM (SELECT *, {slot("event_time", seconds)} AS slot FROM {tracks()})
        QUALIFY event_time = max(event_time) OVER (PARTITION BY driver_id, slot) AND status = 'available'
    )"""


def _rides(seconds: int) -> str:
    return f"(SELECT *, {slot('event_time', seconds)} AS slot FROM {clean_rides()})"


SUPPLY_AND_DEMAND = f"""
    WITH demand AS (SELECT slot, zone_id, count(*) AS rides FROM {_rides(120)} GROUP BY ALL),
    supply AS (SELECT slot, zone_id, count(*) AS drivers FROM {_free_drivers(120)} GROUP BY ALL)
    SELECT slot AS window_start, zone_id, coalesce(rides, 0) AS ride_count, coalesce(drivers, 0) AS free_drivers,
        ride_count - free_drivers AS shortage, ride_count / drivers AS rides_per_driver
    FROM demand FULL JOIN supply USING (slot, zone_id)"""

NEARBY_RECOMMENDATIONS = f"""
    SELECT driver_id, here.slot AS hour_start, here.zone_id, coalesce(near.zone_id, here.zone_id) AS target_zone_id,
        coalesce(rides, 0) AS ride_demand, {RECOMMENDATION}
    FROM {_free_drivers(3600)} AS here
    LEFT JOIN (SELECT slot, zone_id, lat_cell, long_cell, count(*) AS rides FROM {_rides(3600)} GROUP BY ALL) AS near
        ON near.slot = here.slot
        AND abs(near.lat_cell - here.lat_cell) <= 1 AND abs(near.long_cell - here.long_cell) <= 1
    QUALIFY row_number() OVER (
        PARTITION BY driver_id, here.slot
        ORDER BY rides DESC, near.zone_id <> here.zone_id, near.lat_cell, near.long_cell
    ) = 1"""

CANDIDATE_PAIRS = f"""
    SELECT ride.message_id, ride_id, ride.slot AS window_start, driver_id,
        floor({great_circle_km("pickup_lat", "pickup_long", "driver_lat", "driver_long")} * 1000 + 0.5)::INT AS distance_m
    FROM (SELECT DISTINCT * FROM {_rides(120)}) AS ride LEFT JOIN {_free_drivers(120)} AS free
        ON free.slot = ride.slot AND {great_circle_km("pickup_lat", "pickup_long", "driver_lat", "driver_long")} < 2.0005
    ORDER BY distance_m, ride.message_id, driver_id"""
