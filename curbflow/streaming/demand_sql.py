"""DuckDB reference queries for the output of the zone streams after processing a backlog."""

from curbflow.plans.inputs_sql import (
    RECOMMENDATION,
    PRICE,
    RIDE_MESSAGES,
    WINDOW,
    slot,
    clean_rides,
)
from curbflow.plans.zones_sql import zone_ranking

ZONE_RANKING = zone_ranking(RIDE_MESSAGES)

ZONE_PRICES = f"""
    SELECT zone_id, {WINDOW}, count(*) AS ride_count, {PRICE}
    FROM {clean_rides(RIDE_MESSAGES)} GROUP BY zone_id, window_start"""

RECENT_DEMAND = f"""
    SELECT window_start, window_start + INTERVAL 10 MINUTES AS window_end, zone_id, count(*) AS ride_demand, {RECOMMENDATION},
        row_number() OVER (PARTITION BY window_start ORDER BY ride_demand DESC, zone_id) AS demand_rank
    FROM (
        SELECT zone_id, {slot("event_time", 120)} - to_minutes(unnest([0, 2, 4, 6, 8])) AS window_start
        FROM {clean_rides(RIDE_MESSAGES)}
    ) GROUP BY window_start, zone_id"""
