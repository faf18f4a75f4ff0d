"""DuckDB reference queries for the fleet jobs."""

from curbflow.plans.inputs_sql import great_circle_km, seconds, slot, tracks, with_zone

_DRIVER_WINDOW = "(PARTITION BY driver_id ORDER BY event_time)"

_TRACK_SEGMENTS = f"""(
    SELECT *, {great_circle_km("previous_lat", "previous_long", "driver_lat", "driver_long")} AS distance_km,
        distance_km / ({seconds("previous_time", "event_time")} / 3600) AS speed_kmh
    FROM (
        SELECT *, lag(event_time) OVER w AS previous_time, lag(status) OVER w AS previous_status,
            lag(driver_lat) OVER w AS previous_lat, lag(driver_long) OVER w AS previous_long,
            lead(event_time) OVER w AS next_time
        FROM {tracks()} WINDOW w AS {_DRIVER_WINDOW}
    )
)"""

STATUS_HISTORY = f"""
    SELECT driver_id, min(event_time) AS valid_from,
        lead(valid_from) OVER (PARTITION BY driver_id ORDER BY valid_from) AS valid_to,
        status, count(*) AS report_count, valid_to IS NULL AS is_current
    FROM (SELECT *, count(*) FILTER (status <> previous_status) OVER {_DRIVER_WINDOW} AS period FROM {_TRACK_SEGMENTS})
    GROUP BY driver_id, period, status"""

DAILY_UTILIZATION = f"""
    SELECT driver_id, event_time::DATE AS work_date, count(*) AS report_count,
        sum(if(status = 'available', held, 0)) AS available_seconds,
        sum(if(status = 'on_trip', held, 0)) AS on_trip_seconds,
        sum(if(status = 'offline', held, 0)) AS offline_seconds,
        on_trip_seconds / nullif(available_seconds + on_trip_seconds, 0) AS utilization
    FROM (SELECT *, least(coalesce({seconds("event_time", "next_time")}, 0), 300) AS held FROM {_TRACK_SEGMENTS})
    GROUP BY driver_id, work_date"""

STATUS_TIMELINE = f"""
    SELECT as_of, count(*) FILTER (status = 'available') AS available_drivers,
        count(*) FILTER (status = 'on_trip') AS on_trip_drivers, count(*) FILTER (status = 'offline') AS offline_drivers
    FROM (SELECT *, {slot("event_time", 120)} + to_minutes(unnest([0, 2, 4, 6])) AS as_of FROM {_TRACK_SEGMENTS})
    WHERE as_of BETWEEN event_time AND event_time + INTERVAL 300 SECONDS AND (next_time IS NULL OR as_of < next_time)
    GROUP BY as_of"""

POSITION_JUMPS = f"""
    SELECT driver_id, event_time, message_id, previous_time, distance_km, speed_kmh
    FROM {_TRACK_SEGMENTS} WHERE speed_kmh > 150"""

TRIPS = f"""
    SELECT driver_id, min(event_time) AS start_time, max(event_time) AS end_time,
        arg_min(zone_id, event_time) AS start_zone_id, arg_max(zone_id, event_time) AS end_zone_id,
        count(*) AS report_count, sum(distance_km) FILTER (linked) AS distance_km,
        {great_circle_km(*(f"arg_{agg}(driver_{axis}, event_time)" for agg in ("min", "max") for axis in ("lat", "long")))}
            AS direct_km
    FROM (
        SELECT *, count(*) FILTER (linked IS NOT TRUE) OVER {_DRIVER_WINDOW} AS trip FROM (
            SELECT *, status = 'on_trip' AND previous_status = 'on_trip' AND speed_kmh <= 150
                AND {seconds("previous_time", "event_time")} <= 300 AS linked
            FROM {_TRACK_SEGMENTS}
        )
    ) GROUP BY driver_id, trip HAVING count(*) > 1"""

ZONE_FLOWS = f"""
    SELECT start_zone_id, end_zone_id, count(*) AS trip_count, count(DISTINCT driver_id) AS driver_count,
        avg(distance_km) AS mean_km, median(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS median_seconds,
        count(*) / sum(count(*)) OVER (PARTITION BY start_zone_id) AS origin_share
    FROM ({TRIPS}) GROUP BY start_zone_id, end_zone_id"""

# Path cost is encoded as seconds * 1000 + link count, which relies on paths having fewer than 1000 links.
TRAVEL_TIMES = f"""
    WITH RECURSIVE links AS (
        SELECT start_zone_id AS a, end_zone_id AS b, ceil(median_seconds)::BIGINT AS direct_seconds
        FROM ({ZONE_FLOWS}) WHERE a <> b
    ), paths(a, b, cost) USING KEY (a, b) AS (
        SELECT a, b, direct_seconds * 1000 + 1 FROM links
        UNION ALL
        SELECT paths.a, links.b, min(paths.cost + direct_seconds * 1000 + 1)
        FROM paths JOIN links ON links.a = paths.b AND links.b <> paths.a
        LEFT JOIN recurring.paths AS known ON known.a = paths.a AND known.b = links.b
        WHERE known.cost IS NULL OR paths.cost + direct_seconds * 1000 + 1 < known.cost
        GROUP BY paths.a, links.b
    )
    SELECT a AS start_zone_id, b AS end_zone_id, cost // 1000 AS travel_seconds, (cost % 1000)::INT AS link_count,
        direct_seconds
    FROM paths LEFT JOIN links USING (a, b)"""

WAIT_CURVES = f"""
    WITH steps AS (
        SELECT *,
            coalesce(lag(status) OVER w = 'available' AND {seconds("lag(event_time) OVER w", "event_time")} <= 300,
                false) AS continued,
            if(lead(status) OVER w = 'on_trip' AND {seconds("event_time", "lead(event_time) OVER w")} <= 300,
                lead(event_time) OVER w, NULL) AS hired_at
        FROM {with_zone(tracks(), "driver")} WINDOW w AS (PARTITION BY driver_id ORDER BY event_time)),
    numbered AS (
        SELECT *, count_if(NOT continued) OVER (PARTITION BY driver_id ORDER BY event_time) AS wait
        FROM steps WHERE status = 'available'),
    waits AS (
        SELECT arg_min(zone_id, event_time) AS zone_id, max(hired_at) IS NOT NULL AS hired,
            ceil({seconds("min(event_time)", "coalesce(max(hired_at), max(event_time))")} / 60)::BIGINT AS wait_minutes
        FROM numbered GROUP BY driver_id, wait),
    lengths AS (
        SELECT zone_id, wait_minutes,
            (sum(count(*)) OVER (PARTITION BY zone_id ORDER BY wait_minutes DESC))::BIGINT AS waits_at_risk,
            count(*) FILTER (hired) AS hired_waits, count(*) FILTER (NOT hired) AS censored_waits
        FROM waits GROUP BY zone_id, wait_minutes)
    SELECT *,
        product(1 - hired_waits / waits_at_risk) OVER (PARTITION BY zone_id ORDER BY wait_minutes) AS still_waiting
    FROM lengths"""
