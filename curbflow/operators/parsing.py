"""Parse raw messages into typed records, for both batch and streaming DataFrames.

Payloads and timestamps are parsed inside a one-row generator. Spark does not push filters through a generator,
so it cannot duplicate the expensive parse in each downstream filter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.clock import parse_timestamp
from curbflow.sources.feeds import Feed


def parse_messages(
    messages: DataFrame, feed: Feed, keep_payload: bool = False
) -> DataFrame:
    """Parse each message into a record. Fields of the wrong type are null, as are all fields of a malformed payload.

    Spark would keep the leading fields of a truncated payload, so the few payloads that it flags
    as corrupt records are also checked for well-formed JSON.
    """
    payload = F.from_json(
        "value",
        f"{feed.schema}, complaint STRING",
        {"columnNameOfCorruptRecord": "complaint"},
    )
    is_well_formed = F.isnull("complaint") | F.json_object_keys("complaint").isNotNull()
    return messages.select("*", F.inline(F.array(payload))).select(
        "message_id",
        *(F.when(is_well_formed, F.col(field)).alias(field) for field in feed.fields),
        "received_at",
        *(["value"] if keep_payload else []),
    )


def with_event_time(records: DataFrame) -> DataFrame:
    """Add ``event_time``, parsed from the sender's timestamp; null if it cannot be parsed."""
    return records.withColumn("event_time", parse_timestamp("timestamp"))


def filter_valid_event_time(records: DataFrame) -> DataFrame:
    """Add ``event_time`` and drop the records whose timestamp cannot be parsed."""
    event_time = F.explode(F.array(parse_timestamp("timestamp")))
    return records.withColumn("event_time", event_time).where(F.isnotnull("event_time"))


def profile_payload_fields(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return the message count and first and last arrival time per top-level field and JSON type.

    A payload that is not a JSON object is counted as ``unreadable`` with an empty field name.
    """
    fields = F.try_parse_json("value").try_cast("MAP<STRING, VARIANT>")
    sql_types = F.transform_values(
        fields, lambda name, value: F.schema_of_variant(value)
    )
    placeholder = F.create_map(F.lit(""), F.lit(None))
    return (
        messages.select(
            "*",
            F.explode(F.coalesce(sql_types, placeholder)).alias(
                "field_name", "sql_type"
            ),
        )
        .groupBy("field_name", _json_type(F.col("sql_type")).alias("json_type"))
        .agg(
            F.col("field_name").isin(*feed.fields).alias("in_schema"),
            F.count("*").alias("message_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def _json_type(sql_type: Column) -> Column:
    """Map a variant's SQL type to its JSON type.

    Variants do not distinguish ``1.0`` or ``1e3`` from a very large integer, so those rare cases use the raw text.
    """
    raw_text = F.from_json("value", "MAP<STRING, STRING>")[F.col("field_name")]
    return (
        F.when(sql_type.isNull(), "unreadable")
        .when(sql_type == "BIGINT", "integer")
        .when(sql_type == "STRING", "string")
        .when(sql_type.startswith("DECIMAL") & ~sql_type.endswith(",0)"), "decimal")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type == "VOID", "null")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type.startswith("OBJECT"), "object")
        .when(raw_text.rlike("^-?[0-9]+$"), "integer")
        .otherwise("decimal")
    )
