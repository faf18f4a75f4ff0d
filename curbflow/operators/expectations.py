"""Data quality expectations that a daily load must meet before it is published."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.clock import MICROS_PER_SECOND, micros_between, parse_timestamp
from curbflow.settings import LATENESS_SECONDS
from curbflow.sources.feeds import Feed

MAX_FAILURE_PERCENT = 5


def check_loads(
    records: DataFrame, feed: Feed, max_failure_percent: int = MAX_FAILURE_PERCENT
) -> DataFrame:
    """Count failed rows per ``load_date`` and check, and flag whether they are within ``max_failure_percent``.

    Checks cover the feed's rules, a parseable timestamp, arrival within the allowed lateness, and unique message ids.
    """
    event_time = F.col("event_time")
    failures = {
        name: F.count_if(~rule(F.col(name)).eqNullSafe(True))
        for name, rule in feed.rules.items()
    } | {
        "timestamp": F.count_if(event_time.isNull()),
        "on_time": F.count_if(
            micros_between(event_time, "received_at")
            > LATENESS_SECONDS * MICROS_PER_SECOND
        ),
        "unique": F.count("*") - F.count_distinct("message_id"),
    }
    failures_by_check = F.map_from_arrays(
        F.lit(list(failures)), F.array(*failures.values())
    ).alias("failures")
    return (
        records.withColumn("event_time", parse_timestamp("timestamp"))
        .groupBy("load_date")
        .agg(F.count("*").alias("row_count"), failures_by_check)
        .select(
            "load_date",
            "row_count",
            F.explode("failures").alias("check_name", "failed_rows"),
        )
        .select("load_date", "check_name", "row_count", "failed_rows")
        .withColumn(
            "passed",
            100 * F.col("failed_rows") <= max_failure_percent * F.col("row_count"),
        )
    )
