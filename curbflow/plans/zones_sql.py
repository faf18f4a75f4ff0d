"""DuckDB SQL equivalents of the zone jobs."""

from curbflow.plans.inputs_sql import (
    RECOMMENDATION,
    DEMAND_SORT_ORDER,
    RIDE_ARCHIVE,
    RIDE_MESSAGES,
    ZONE,
    seconds,
    slot,
    with_event_time,
    clean_rides,
    valid_rides,
    with_zone,
)


def zone_ranking(rides: str) -> str:
    """Build a query that ranks all zones in the ``rides`` relation by demand."""
    return f"""
        SELECT row_number() OVER ({DEMAND_SORT_ORDER}) AS demand_rank, *, {RECOMMENDATION}
        FROM (SELECT {ZONE}, count(ride_id) AS ride_demand FROM {with_zone(rides)} GROUP BY ALL)"""


RIDE_ZONES = (
    f"SELECT message_id, lat_cell, long_cell, {ZONE} FROM {with_zone('ride_events')}"
)

ZONE_RANKING = zone_ranking(RIDE_ARCHIVE)

HOURLY_SNAPSHOTS = f"""
    WITH rides AS (SELECT *, {slot("received_at", 3600)} + INTERVAL 1 HOUR AS hour_end FROM {with_zone(RIDE_MESSAGES)})
    SELECT snapshot_end, row_number() OVER (PARTITION BY snapshot_end {DEMAND_SORT_ORDER}) AS demand_rank,
        {ZONE}, ride_demand, {RECOMMENDATION}
    FROM (
        SELECT snapshot_end, {ZONE}, count(ride_id) AS ride_demand
        FROM (SELECT DISTINCT hour_end AS snapshot_end FROM rides) JOIN rides ON received_at < snapshot_end GROUP BY ALL
    )"""

WEEKLY_PROFILE = f"""
    WITH rides AS (
        SELECT *, isodow(event_time)::INT AS weekday, hour(event_time)::INT AS hour_of_day FROM {clean_rides()}
    )
    SELECT zone_id, weekday, hour_of_day, ride_count, ride_count / dates AS mean_rides,
        ride_count / sum(ride_count) OVER (PARTITION BY zone_id) AS zone_share,
        row_number() OVER (PARTITION BY zone_id ORDER BY ride_count DESC, weekday, hour_of_day) = 1 AS is_peak
    FROM (SELECT zone_id, weekday, hour_of_day, count(*) AS ride_count FROM rides GROUP BY ALL)
    JOIN (SELECT weekday, count(DISTINCT event_time::DATE) AS dates FROM rides GROUP BY ALL) USING (weekday)"""

GRID_ROLLUP = f"""
    SELECT zoom_level, lat_cell, long_cell, count(*) AS ride_count, count(DISTINCT user_id) AS rider_count,
        if(zoom_level < 4, count(*) / max(parent_rides), NULL) AS parent_share
    FROM (
        SELECT zoom_level, user_id, floor(pickup_lat / size)::BIGINT AS lat_cell,
            floor(pickup_long / size)::BIGINT AS long_cell,
            count(*) OVER (PARTITION BY zoom_level, floor(pickup_lat / next), floor(pickup_long / next)) AS parent_rides
        FROM {valid_rides()},
            (VALUES (0, 5e-3, 1e-2), (1, 1e-2, 2e-2), (2, 2e-2, 4e-2), (3, 4e-2, 8e-2), (4, 8e-2, NULL))
                AS levels(zoom_level, size, next)
    ) GROUP BY zoom_level, lat_cell, long_cell"""

HOTSPOT_SCORES = f"""
    WITH rides AS (SELECT *, event_time::DATE AS ride_date FROM {clean_rides()}), grid AS (
        SELECT ride_date, lat_cell, long_cell, count(ride_id) AS demand,
            avg(demand) OVER (PARTITION BY ride_date) AS m, stddev_pop(demand) OVER (PARTITION BY ride_date) AS s
        FROM (
            SELECT DISTINCT ride_date, y.lat_cell, x.long_cell
            FROM (SELECT DISTINCT ride_date FROM rides),
                range(1050, 1066) AS y(lat_cell), range(3945, 3961) AS x(long_cell)
        ) LEFT JOIN rides USING (ride_date, lat_cell, long_cell)
        GROUP BY ride_date, lat_cell, long_cell
    )
    SELECT own.ride_date, concat_ws('_', 'Z', own.lat_cell, own.long_cell) AS zone_id, own.demand AS ride_demand,
        sum(near.demand)::BIGINT AS block_demand,
        (block_demand - count(*) * own.m) / nullif(own.s * sqrt(count(*) * (256 - count(*)) / 255), 0) AS hotspot_score,
        coalesce(hotspot_score >= 1.96, false) AS is_hotspot
    FROM grid AS own JOIN grid AS near ON own.ride_date = near.ride_date
        AND abs(own.lat_cell - near.lat_cell) <= 1 AND abs(own.long_cell - near.long_cell) <= 1
    GROUP BY own.ride_date, own.lat_cell, own.long_cell, own.demand, own.m, own.s"""

DEMAND_ANOMALIES = f"""
    WITH rides AS (SELECT *, {slot("event_time", 3600)} AS hour_start FROM {clean_rides()})
    SELECT zone_id, hour_start, count(ride_id) AS ride_count,
        median(ride_count) OVER (PARTITION BY zone_id, hour(hour_start)) AS usual_rides,
        (ride_count - usual_rides) / sqrt(usual_rides + 1) AS score
    FROM (
        SELECT zone_id, midnight + to_hours(hours) AS hour_start
        FROM (SELECT DISTINCT zone_id FROM rides), (SELECT DISTINCT {slot("event_time", 86400)} AS midnight FROM rides),
            range(24) AS day(hours)
    ) LEFT JOIN rides USING (zone_id, hour_start)
    GROUP BY zone_id, hour_start QUALIFY abs(score) >= 4"""

DENSE_REGIONS = f"""
    WITH RECURSIVE cells AS (
        SELECT *, row_number() OVER (ORDER BY start_time, y, x) AS id FROM (
            SELECT {slot("event_time", 600)} AS start_time, floor(pickup_lat / 5e-3)::BIGINT AS y,
                floor(pickup_long / 5e-3)::BIGINT AS x, count(*) AS rides,
                sum(pickup_lat) AS lat, sum(pickup_long) AS long
            FROM {with_event_time(valid_rides())} GROUP BY ALL HAVING rides >= 3
        )
    ), touches AS (
        SELECT a.id AS a, b.id AS b
        FROM (SELECT *, start_time + to_minutes(unnest([-10, 0, 10])) AS near_time FROM cells) AS a
        JOIN cells AS b ON b.start_time = near_time AND abs(a.y - b.y) <= 1 AND abs(a.x - b.x) <= 1
    ), reached AS (
        SELECT a AS seed, a AS id FROM touches GROUP BY a HAVING min(b) = a
        UNION SELECT seed, b FROM reached JOIN touches ON a = id WHERE b > seed
    )
    SELECT min(start_time) AS start_time, arg_min(y, id) AS first_lat_cell, arg_min(x, id) AS first_long_cell,
        max(start_time) + INTERVAL 10 MINUTES AS end_time, count(*) AS cell_count, sum(rides)::BIGINT AS ride_count,
        sum(lat) / ride_count AS center_lat, sum(long) / ride_count AS center_long
    FROM cells JOIN (SELECT id, min(seed) AS region FROM reached GROUP BY id) USING (id) GROUP BY region"""

REQUEST_BURSTS = f"""
    SELECT user_id, min(asked) AS first_request, max(asked) AS last_request, count(*) AS request_count
    FROM (
        SELECT *, count(*) FILTER (pause > 300) OVER (PARTITION BY user_id ORDER BY asked) AS burst FROM (
            SELECT *, {seconds("lag(asked) OVER (PARTITION BY user_id ORDER BY asked)", "asked")} AS pause
            FROM (SELECT user_id, min(event_time) AS asked FROM {clean_rides()} GROUP BY user_id, ride_id)
        )
    ) GROUP BY user_id, burst HAVING count(*) > 1"""

EXACT_ZONE_RIDERS = f"""
    SELECT coalesce(zone_id, 'all') AS zone_id, coalesce(day, 'all') AS period, count(*) AS ride_count,
        count(DISTINCT user_id) AS riders
    FROM (SELECT *, event_time::DATE::VARCHAR AS day FROM {clean_rides()})
    GROUP BY CUBE (zone_id, day) HAVING count(*) > 0"""

DISTINCT_PICKUPS = f"SELECT DISTINCT zone_id, message_id, pickup_lat, pickup_long FROM {with_zone(valid_rides())}"

BUSIEST_ZONE_CENTRES = f"""
    SELECT zone_center_lat, zone_center_long FROM ({zone_ranking(valid_rides())}) WHERE demand_rank <= 25"""

RECOMMENDATION_HITS = f"""
    WITH counts AS (
        SELECT {slot("received_at", 120)} AS window_start, {ZONE}, count(*) AS rides
        FROM {with_zone(RIDE_ARCHIVE)} WHERE ride_id IS NOT NULL GROUP BY ALL
    ), filled AS (
        SELECT window_start, {ZONE}, sum(rides) AS rides
        FROM (
            FROM counts UNION ALL
            SELECT *, 0 FROM (SELECT DISTINCT window_start FROM counts), (SELECT DISTINCT {ZONE} FROM counts)
        ) GROUP BY ALL
    ), remembered AS (
        UNPIVOT (
            SELECT *, sum(rides) OVER in_zone - rides AS "all",
                sum(rides) OVER (in_zone RANGE INTERVAL 60 MINUTES PRECEDING) - rides AS "60 minutes",
                sum(rides) OVER (in_zone RANGE INTERVAL 10 MINUTES PRECEDING) - rides AS "10 minutes"
            FROM filled WINDOW in_zone AS (PARTITION BY {ZONE} ORDER BY window_start)
        ) ON "all", "60 minutes", "10 minutes" INTO NAME lookback VALUE ride_demand
    )
    SELECT window_start, lookback, sum(rides)::BIGINT AS ride_count,
        sum(if(past_rank <= 10 AND ride_demand > 0, rides, 0))::BIGINT AS top_rides,
        sum(if(own_rank <= 10, rides, 0))::BIGINT AS best_rides,
        count(*) FILTER (ride_demand >= 5) AS advised_zones,
        sum(if(ride_demand >= 5, rides, 0))::BIGINT AS advised_rides,
        count(*) FILTER (ride_demand >= 5 AND rides = 0) AS empty_advised_zones
    FROM (
        SELECT *, row_number() OVER (PARTITION BY window_start, lookback {DEMAND_SORT_ORDER}) AS past_rank,
            row_number() OVER (PARTITION BY window_start, lookback ORDER BY rides DESC) AS own_rank
        FROM remembered WHERE ride_demand > 0 OR rides > 0
    ) GROUP BY ALL"""
