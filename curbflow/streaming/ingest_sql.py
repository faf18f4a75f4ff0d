"""DuckDB SQL equivalents of the ingestion streams' output for a backlog."""

from curbflow.plans.inputs_sql import (
    ALL_FIELDS,
    DRIVER_FIELDS,
    DRIVER_MESSAGES,
    REPORT_IS_VALID,
    RIDE_FIELDS,
    RIDE_IS_VALID,
    RIDE_MESSAGES,
    valid_reports,
    valid_rides,
)

PARSED_RIDES = f"SELECT message_id, {RIDE_FIELDS} FROM {RIDE_MESSAGES}"

PARSED_REPORTS = f"SELECT message_id, {DRIVER_FIELDS} FROM {DRIVER_MESSAGES}"

STORED_RIDES = f"SELECT {RIDE_FIELDS} FROM {valid_rides(RIDE_MESSAGES)}"

STORED_REPORTS = f"SELECT {DRIVER_FIELDS} FROM {valid_reports(DRIVER_MESSAGES)}"

UNIQUE_RIDES = f"SELECT DISTINCT * FROM ({STORED_RIDES})"

# Excludes the write timestamp and batch ID, which vary between runs.
DISTINCT_REJECTS = f"""
    SELECT DISTINCT source, {ALL_FIELDS} FROM (
        SELECT 'ride_events' AS source, * FROM {RIDE_MESSAGES} WHERE NOT {RIDE_IS_VALID}
        UNION ALL BY NAME SELECT 'driver_events' AS source, * FROM {DRIVER_MESSAGES} WHERE NOT {REPORT_IS_VALID}
    )"""
