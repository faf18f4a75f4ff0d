"""DuckDB SQL equivalents of the data quality jobs."""

from curbflow.plans.inputs_sql import (
    ALL_FIELDS,
    DRIVER_ARCHIVE,
    DRIVER_FIELDS,
    DRIVER_MESSAGES,
    DRIVER_RULES,
    REPORT_IS_VALID,
    RIDE_ARCHIVE,
    RIDE_FIELDS,
    RIDE_IS_VALID,
    RIDE_MESSAGES,
    RIDE_RULES,
    with_payload,
    seconds,
    slot,
    with_event_time,
    valid_reports,
    valid_rides,
)

COMBINED_ARCHIVES = with_event_time(
    f"""(
        SELECT 'ride_events' AS source, message_id, user_id AS sender_id, "timestamp", received_at FROM {RIDE_ARCHIVE}
        UNION ALL SELECT 'driver_events', message_id, driver_id, "timestamp", received_at FROM {DRIVER_ARCHIVE}
    )""",
    keep_unreadable=True,
)


def _failed_rules(rules: tuple[str, ...]) -> str:
    rule_exprs = (f"if({rule}, NULL, '{rule.split()[0]}')" for rule in rules)
    return f"concat_ws(',', {', '.join(rule_exprs)})"


VALID_RIDES = f"SELECT {RIDE_FIELDS} FROM {valid_rides()}"

VALID_REPORTS = f"SELECT {DRIVER_FIELDS} FROM {valid_reports()}"

REJECTED_RIDES = f"""
    SELECT {RIDE_FIELDS}, {_failed_rules(RIDE_RULES)} AS failed_rules, count(*) AS row_count
    FROM ride_events WHERE NOT {RIDE_IS_VALID} GROUP BY ALL"""

REJECTED_REPORTS = f"""
    SELECT {DRIVER_FIELDS}, {_failed_rules(DRIVER_RULES)} AS failed_rules, count(*) AS row_count
    FROM driver_events WHERE NOT {REPORT_IS_VALID} GROUP BY ALL"""

REJECTED_MESSAGES = f"""
    SELECT 'ride_events' AS source, message_id, received_at, {_failed_rules(RIDE_RULES)} AS failed_rules, value
    FROM {RIDE_MESSAGES} JOIN (SELECT message_id, value FROM ride_requests) USING (message_id)
    WHERE NOT {RIDE_IS_VALID}
    UNION ALL SELECT 'driver_events', message_id, received_at, {_failed_rules(DRIVER_RULES)}, value
    FROM {DRIVER_MESSAGES} JOIN (SELECT message_id, value FROM driver_locations) USING (message_id)
    WHERE NOT {REPORT_IS_VALID}"""

FAST_CLOCKS = f"""
    SELECT source, sender_id, count(DISTINCT message_id) AS message_count,
        max({seconds("received_at", "event_time")}) AS max_lead_seconds,
        min(received_at) AS first_received, max(received_at) AS last_received
    FROM {COMBINED_ARCHIVES} WHERE event_time > received_at + INTERVAL 30 SECONDS GROUP BY ALL"""

EVENT_TIMES = f"SELECT source, message_id, event_time FROM {COMBINED_ARCHIVES}"


def _batch_quality(
    source: str, messages: str, valid_condition: str, fields: str
) -> str:
    return f"""
        SELECT '{source}' AS source, {slot("received_at", 5)} AS batch_start, count(*) AS rows_in,
            count(*) FILTER ({valid_condition}) AS rows_valid,
            count(*) FILTER (NOT {valid_condition}) AS rows_rejected,
            count(DISTINCT row({fields})) FILTER (NOT {valid_condition}) AS dead_letter_rows,
            count(*) FILTER ({" AND ".join(f"{name} IS NULL" for name in fields.split(", "))}) AS all_null_rows
        FROM {messages} GROUP BY ALL"""


BATCH_QUALITY = f"""
    {_batch_quality("ride_events", RIDE_MESSAGES, RIDE_IS_VALID, RIDE_FIELDS)}
    UNION ALL {_batch_quality("driver_events", DRIVER_MESSAGES, REPORT_IS_VALID, DRIVER_FIELDS)}"""


def _payload_fields(topic: str, fields: str) -> str:
    field_names = fields.replace('"', "").split(", ")
    return f"""
        SELECT '{topic}' AS topic, field_name, json_type, field_name IN {tuple(field_names)} AS in_schema,
            count(*) AS message_count, min(received_at) AS first_received, max(received_at) AS last_received
        FROM (
            SELECT field.key AS field_name, received_at,
                CASE field.type WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'VARCHAR' THEN 'string'
                    WHEN 'DOUBLE' THEN if(field.value::VARCHAR SIMILAR TO '-?[0-9]+', 'integer', 'decimal')
                    ELSE lower(field.type) END AS json_type
            FROM {with_payload(topic)}, json_each(payload) AS field
            UNION ALL SELECT '', received_at, 'unreadable' FROM {with_payload(topic)} WHERE payload IS NULL
        ) GROUP BY ALL"""


PAYLOAD_FIELDS = f"""
    {_payload_fields("ride_requests", RIDE_FIELDS)} UNION ALL {_payload_fields("driver_locations", DRIVER_FIELDS)}"""

RIDE_ID_CONFLICTS = """
    SELECT ride_id, count(*) AS row_count, count(DISTINCT message_id) AS message_count,
        count(DISTINCT row(user_id, pickup_lat, pickup_long, "timestamp")) AS version_count,
        count(DISTINCT user_id) AS user_count,
        CASE WHEN user_count > 1 THEN 'id_reused' WHEN version_count > 1 THEN 'amended'
             WHEN message_count > 1 THEN 'resent' ELSE 'replayed' END AS kind
    FROM ride_events WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) > 1"""

OUTAGES = f"""
    WITH records AS {COMBINED_ARCHIVES}, gaps AS (
        SELECT source, lag(received_at) OVER (PARTITION BY source ORDER BY received_at) AS gap_start,
            received_at AS gap_end, {seconds("gap_start", "gap_end")} AS gap_seconds
        FROM records QUALIFY gap_seconds > 300
    )
    SELECT gaps.*, count(DISTINCT message_id) AS delayed_messages
    FROM gaps LEFT JOIN records
        ON records.source = gaps.source AND event_time > gap_start AND event_time < gap_end AND received_at >= gap_end
    GROUP BY ALL"""


def _reconciliation(source: str, topic: str, archive: str) -> str:
    return f"""
        SELECT '{source}' AS source, message_id, received_at,
            (SELECT count(*) FROM {source} WHERE message_id = message.message_id) AS stored_rows
        FROM {with_payload(topic)} AS message
        WHERE received_at <= (SELECT max(received_at) FROM {archive})"""


RECONCILIATION = f"""
    SELECT *, if(stored_rows = 0, 'lost', 'duplicated') AS finding FROM (
        {_reconciliation("ride_events", "ride_requests", RIDE_ARCHIVE)}
        UNION ALL {_reconciliation("driver_events", "driver_locations", DRIVER_ARCHIVE)}
    ) WHERE stored_rows <> 1"""

DEAD_LETTER_TRIAGE = f"""
    SELECT source, left(failed_at, 10) AS failed_date,
        CASE source WHEN 'ride_events' THEN {_failed_rules(RIDE_RULES)} WHEN 'driver_events' THEN {_failed_rules(DRIVER_RULES)}
            ELSE 'unknown_source' END AS failed_rules,
        count(*) AS row_count, count(DISTINCT row(epoch_id, {ALL_FIELDS})) AS record_count
    FROM dead_letter_queue GROUP BY ALL"""

HEAVY_SENDERS = """
    SELECT source, sender_id, (sum(count(*)) OVER (PARTITION BY source))::BIGINT AS source_rows,
        count(*) AS row_estimate
    FROM (
        SELECT 'ride_events' AS source, user_id AS sender_id FROM ride_events
        UNION ALL SELECT 'driver_events', driver_id FROM driver_events
    )
    WHERE sender_id IS NOT NULL GROUP BY source, sender_id QUALIFY row_estimate * 200 >= source_rows"""

SORTED_DELAYS = f"""
    SELECT source, received_at::DATE AS received_date, list_sort(list({seconds("event_time", "received_at")})) AS delays
    FROM {COMBINED_ARCHIVES} WHERE event_time IS NOT NULL GROUP BY ALL"""
