"""DuckDB SQL for the fact table metrics at and after the archive-to-stream handover."""

from curbflow.plans.inputs_sql import (
    RECOMMENDATION,
    DRIVER_FIELDS,
    DRIVER_MESSAGES,
    PRICE,
    RIDE_FIELDS,
    RIDE_MESSAGES,
    ZONE,
    slot,
    with_event_time,
    valid_reports,
    valid_rides,
    with_zone,
)


def _union_deduplicated(archive: str, messages: str, fields: str) -> str:
    return f"""(
        SELECT DISTINCT message_id, {fields}, true AS archived FROM {archive}
        UNION ALL SELECT message_id, {fields}, false FROM {messages} ANTI JOIN {archive} USING (message_id)
    )"""


def _counts(column: str) -> str:
    return f"""if(bool_or(archived), count({column}) FILTER (archived), NULL) AS count_at_handover,
        count({column}) AS final_count"""


_RIDES = _union_deduplicated("ride_events", RIDE_MESSAGES, RIDE_FIELDS)
_REPORTS = _union_deduplicated("driver_events", DRIVER_MESSAGES, DRIVER_FIELDS)

HANDOVER_METRICS = f"""
    SELECT table_name, window_start, {ZONE}, count_at_handover, final_count,
        coalesce(pricing_status, recommendation) AS label
    FROM (
        SELECT 'fact_surge_pricing' AS table_name, {slot("event_time", 120)} AS window_start, {_counts("ride_id")},
            final_count AS ride_count, {PRICE}
        FROM {with_event_time(_RIDES)} GROUP BY window_start
        UNION ALL BY NAME
        SELECT 'fact_zone_demand' AS table_name, {ZONE}, {_counts("ride_id")}, final_count AS ride_demand, {RECOMMENDATION}
        FROM {with_zone(_RIDES)} GROUP BY {ZONE}
        UNION ALL BY NAME
        SELECT 'fact_rides' AS table_name, {ZONE}, {_counts("*")} FROM {with_zone(valid_rides(_RIDES))} GROUP BY {ZONE}
        UNION ALL BY NAME
        SELECT 'fact_driver_locations' AS table_name, {ZONE}, {_counts("*")}
        FROM {with_zone(valid_reports(_REPORTS), "driver")} GROUP BY {ZONE}
    )"""
