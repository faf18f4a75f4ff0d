"""DuckDB reference queries for the load jobs."""

from curbflow.plans.inputs_sql import (
    ALL_FIELDS,
    DRIVER_ARCHIVE,
    DRIVER_RULES,
    REPORT_IS_VALID,
    RIDE_ARCHIVE,
    RIDE_FIELDS,
    RIDE_IS_VALID,
    RIDE_MESSAGES,
    RIDE_RULES,
    with_event_time,
    valid_reports,
    valid_rides,
    with_zone,
)

LAKE_DAYS = f"""
    SELECT table_name, year(received_at)::INT AS year, month(received_at)::INT AS month, day(received_at)::INT AS day,
        count(*) AS row_count, count(DISTINCT sender) AS sender_count
    FROM (
        SELECT 'fact_rides' AS table_name, user_id AS sender, received_at FROM {valid_rides()}
        UNION ALL SELECT 'fact_driver_locations', driver_id, received_at FROM {valid_reports()}
    ) GROUP BY ALL"""

ZONE_DIMENSION = f"""
    SELECT zone_id, lat_cell, long_cell, zone_center_lat, zone_center_long, count(ride_id) AS ride_rows,
        count(driver_id) AS driver_rows, min(received_at) AS first_received
    FROM (FROM {with_zone(valid_rides())} UNION ALL BY NAME FROM {with_zone(valid_reports(), "driver")}) GROUP BY ALL"""

CURRENT_RIDES = f"""
    SELECT {RIDE_FIELDS}, message_id, received_at,
        CASE WHEN archived THEN 'unchanged' WHEN bool_or(archived) OVER (PARTITION BY ride_id, user_id) THEN 'updated'
            ELSE 'inserted' END AS action
    FROM (
        SELECT *, true AS archived FROM {valid_rides()}
        UNION ALL BY NAME SELECT *, false AS archived FROM {valid_rides(RIDE_MESSAGES)}
    )
    QUALIFY row_number() OVER (
        PARTITION BY ride_id, user_id ORDER BY received_at DESC, message_id DESC, archived DESC
    ) = 1"""


def _fix_swapped_coordinates(lat: str, long: str) -> str:
    is_swapped = f"{lat} BETWEEN 78.9 AND 79.2 AND {long} BETWEEN 21.0 AND 21.3"
    return f"if({is_swapped}, {long}, {lat}) AS {lat}, if({is_swapped}, {lat}, {long}) AS {long}"


REPAIRED_DEAD_LETTERS = f"""
    SELECT *, source = 'ride_events' AND {RIDE_IS_VALID} OR source = 'driver_events' AND {REPORT_IS_VALID} AS recovered
    FROM (
        SELECT * REPLACE (
            {_fix_swapped_coordinates("pickup_lat", "pickup_long")}, {_fix_swapped_coordinates("driver_lat", "driver_long")},
            translate(trim(status, ' '), ' -ABCDEFGHIJKLMNOPQRSTUVWXYZ', '__abcdefghijklmnopqrstuvwxyz') AS status
        )
        FROM (SELECT DISTINCT source, epoch_id, {ALL_FIELDS} FROM dead_letter_queue)
    )"""


def _load_checks(source: str, archive: str, rules: tuple[str, ...]) -> str:
    failure_counts = ", ".join(
        f"count(*) FILTER (NOT coalesce({rule}, false)) AS {rule.split()[0]}"
        for rule in rules
    )
    return f"""
    SELECT '{source}' AS source, load_date, check_name, row_count, failed_rows, 20 * failed_rows <= row_count AS passed,
        if(bool_and(passed) OVER (PARTITION BY load_date), valid_rows, 0) AS published_rows
    FROM (
        UNPIVOT (
            SELECT received_at::DATE AS load_date, count(*) AS row_count,
                count(*) FILTER ({" AND ".join(rules)}) AS valid_rows, {failure_counts},
                count(*) - count(event_time) AS "timestamp",
                count(*) FILTER (received_at > event_time + INTERVAL 30 SECONDS) AS on_time,
                count(*) - count(DISTINCT message_id) AS "unique"
            FROM {with_event_time(archive, keep_unreadable=True)} GROUP BY 1)
        ON COLUMNS(* EXCLUDE (load_date, row_count, valid_rows)) INTO NAME check_name VALUE failed_rows)"""


LOAD_CHECKS = f"""
    {_load_checks("ride_events", RIDE_ARCHIVE, RIDE_RULES)}
    UNION ALL {_load_checks("driver_events", DRIVER_ARCHIVE, DRIVER_RULES)}"""
