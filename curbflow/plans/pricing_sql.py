"""DuckDB reference queries for the pricing jobs."""

from curbflow.plans.inputs_sql import (
    PRICE,
    RIDE_ARCHIVE,
    RIDE_IS_VALID,
    RIDE_MESSAGES,
    WINDOW,
    multiplier,
    slot,
    with_event_time,
)


def window_prices(relation: str) -> str:
    """Return a query for the ride count and surge price per window. ``relation`` must have ``event_time``."""
    return f"SELECT {WINDOW}, count(ride_id) AS ride_count, {PRICE} FROM {relation} GROUP BY window_start"


WINDOW_PRICES = window_prices(with_event_time(RIDE_ARCHIVE))

SURGE_EPISODES = f"""
    SELECT min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS window_count,
        sum(rides)::BIGINT AS ride_count, first(window_start ORDER BY rides DESC, window_start) AS peak_start,
        max(surge_multiplier) AS peak_multiplier
    FROM (
        SELECT *, ride_count AS rides, epoch(window_start) - 120 * row_number() OVER (ORDER BY window_start) AS episode
        FROM ({WINDOW_PRICES}) WHERE ride_count >= 3
    ) GROUP BY episode"""

BAND_USAGE = f"""
    SELECT hour(window_start)::INT AS hour_of_day, count(*) AS window_count,
        count(*) FILTER (ride_count <= 2) AS normal_windows,
        count(*) FILTER (ride_count BETWEEN 3 AND 5) AS moderate_windows,
        count(*) FILTER (ride_count BETWEEN 6 AND 9) AS high_windows,
        count(*) FILTER (ride_count >= 10) AS peak_windows,
        list_sort(list(ride_count))[(count(*) * 50 + 99) // 100] AS p50_rides,
        list_sort(list(ride_count))[(count(*) * 80 + 99) // 100] AS p80_rides,
        list_sort(list(ride_count))[(count(*) * 95 + 99) // 100] AS p95_rides
    FROM ({WINDOW_PRICES}) GROUP BY hour_of_day"""

VALIDATION_IMPACT = f"""
    SELECT {slot("event_time", 120)} AS window_start, count(ride_id) AS raw_count,
        count(DISTINCT row(ride_id, user_id)) FILTER ({RIDE_IS_VALID}) AS clean_count,
        {multiplier("raw_count")} AS raw_multiplier, {multiplier("clean_count")} AS clean_multiplier,
        raw_multiplier > clean_multiplier AS overpriced
    FROM {with_event_time(RIDE_ARCHIVE)} GROUP BY window_start"""

QUOTES = f"""
    SELECT message_id, ride_id, {slot("event_time", 120)} AS window_start,
        row_number() OVER (PARTITION BY window_start ORDER BY received_at, message_id) AS rides_so_far,
        {multiplier("rides_so_far")} AS quoted_multiplier,
        {multiplier("count(*) OVER (PARTITION BY window_start)")} AS final_multiplier
    FROM (SELECT DISTINCT * FROM {with_event_time(RIDE_ARCHIVE)} WHERE ride_id IS NOT NULL) QUALIFY {RIDE_IS_VALID}"""


def _flag_late_messages(*lateness_seconds: int) -> str:
    return f"""(
        SELECT *, coalesce(window_end <= clock - to_seconds(lateness_seconds), false) AS dropped
        FROM (
            SELECT *, unnest({list(lateness_seconds)}) AS lateness_seconds FROM (
                SELECT ride_id, {WINDOW}, {slot("received_at", 10)} AS tick_start, max(event_time) OVER (
                    ORDER BY tick_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 20 SECONDS PRECEDING
                ) AS clock
                FROM {with_event_time(RIDE_MESSAGES)}
            )
        )
    )"""


UPDATE_LOG = f"""
    SELECT *, {PRICE} FROM (
        SELECT DISTINCT tick_start, window_start, window_end,
            count(ride_id) OVER (PARTITION BY window_start ORDER BY tick_start) AS ride_count
        FROM {_flag_late_messages(30)} WHERE NOT dropped
    )"""

LATE_CORRECTIONS = f"""
    SELECT window_start, count(*) FILTER (dropped) AS late_messages,
        if(bool_and(dropped), NULL, count(ride_id) FILTER (NOT dropped)) AS published_count,
        count(ride_id) AS corrected_count,
        {multiplier("published_count")} AS published_multiplier,
        {multiplier("corrected_count")} AS corrected_multiplier,
        published_multiplier IS DISTINCT FROM corrected_multiplier AS price_changed
    FROM {_flag_late_messages(30)} GROUP BY window_start HAVING bool_or(dropped)"""

LATENESS_SWEEP = f"""
    SELECT lateness_seconds, coalesce(sum(kept), 0)::BIGINT AS kept_messages,
        coalesce(sum(late), 0)::BIGINT AS dropped_messages, count(*) FILTER (late > 0) AS affected_windows,
        count(*) FILTER ({multiplier("kept_rides")} < {multiplier("rides")}) AS underpriced_windows
    FROM (SELECT unnest([0, 30, 60, 120, 300, 900, 3600]) AS lateness_seconds) LEFT JOIN (
        SELECT lateness_seconds, count(*) FILTER (NOT dropped) AS kept, count(*) FILTER (dropped) AS late,
            count(ride_id) FILTER (NOT dropped) AS kept_rides, count(ride_id) AS rides
        FROM {_flag_late_messages(0, 30, 60, 120, 300, 900, 3600)} GROUP BY lateness_seconds, window_start
    ) USING (lateness_seconds) GROUP BY lateness_seconds"""
