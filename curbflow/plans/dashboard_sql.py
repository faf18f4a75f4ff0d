"""DuckDB reference queries for the dashboard jobs."""

from curbflow.plans.inputs_sql import (
    DRIVER_ARCHIVE,
    DRIVER_MESSAGES,
    RIDE_ARCHIVE,
    RIDE_FIELDS,
    RIDE_MESSAGES,
    ZONE,
    with_event_time,
    valid_reports,
    valid_rides,
)
from curbflow.plans.pricing_sql import WINDOW_PRICES, window_prices
from curbflow.plans.zones_sql import ZONE_RANKING, zone_ranking


def _status_shares(reports: str) -> str:
    return f"""
        SELECT status, count(*) AS report_count, count(*) / sum(count(*)) OVER () AS share
        FROM {valid_reports(reports)} GROUP BY status"""


def _latest_rides(rides: str) -> str:
    return f"""
        SELECT (row_number() OVER (ORDER BY event_time DESC NULLS LAST, ride_id DESC, message_id DESC))::INT AS row_no,
            {RIDE_FIELDS}, event_time
        FROM {with_event_time(valid_rides(rides), keep_unreadable=True)} QUALIFY row_no <= 10"""


TOTAL_RIDES = f"SELECT count(*) AS total_rides FROM {valid_rides()}"

CURRENT_SURGE = f"""
    SELECT *, 1::DOUBLE AS target_multiplier, surge_multiplier - 1 AS above_target
    FROM ({WINDOW_PRICES}) ORDER BY window_start DESC LIMIT 1"""

STATUS_SHARES = _status_shares(DRIVER_ARCHIVE)

DEMAND_TREND = f"""
    SELECT row_number() OVER (ORDER BY window_start) AS point_no, window_start, window_end, ride_count
    FROM ({WINDOW_PRICES})"""

TOP_ZONES = f"SELECT * FROM ({ZONE_RANKING}) WHERE demand_rank <= 10"

ZONE_MAP = f"SELECT {ZONE}, ride_demand FROM ({ZONE_RANKING}) WHERE zone_center_lat + zone_center_long IS NOT NULL"

LATEST_RIDES = _latest_rides(RIDE_ARCHIVE)

HEADLINE_METRICS = f"""
    WITH prices AS ({window_prices(with_event_time(RIDE_MESSAGES))}), zones AS ({zone_ranking(RIDE_MESSAGES)})
    SELECT (SELECT count(*) FROM {valid_rides(RIDE_MESSAGES)}) AS total_rides,
        (SELECT max(window_start) FROM prices) AS window_start,
        (SELECT arg_max(surge_multiplier, window_start) FROM prices) AS surge_multiplier,
        (SELECT share FROM ({_status_shares(DRIVER_MESSAGES)}) WHERE status = 'available') AS available_share,
        (SELECT count(*) FROM prices) AS trend_points,
        (SELECT zone_id FROM zones WHERE demand_rank = 1) AS top_zone_id,
        (SELECT ride_demand FROM zones WHERE demand_rank = 1) AS top_zone_demand,
        (SELECT count(zone_center_lat + zone_center_long) FROM zones) AS map_zones,
        (SELECT ride_id::BIGINT FROM ({_latest_rides(RIDE_MESSAGES)}) WHERE row_no = 1) AS latest_ride_id"""
