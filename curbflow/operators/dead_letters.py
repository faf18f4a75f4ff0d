"""Build, inspect and repair the rejected records in the dead-letter queue."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.operators.validation import failed_rules, is_valid, rejected
from curbflow.sources.feeds import (
    DRIVERS,
    FEEDS,
    RIDES,
    Feed,
    is_town_latitude,
    is_town_longitude,
)

DEAD_LETTER_TABLE = "dead_letter_queue"

# The fields of both feeds, with the shared field last.
PAYLOAD_FIELDS = {
    **{
        name: dtype
        for name, dtype in RIDES.fields.items()
        if name not in DRIVERS.fields
    },
    **DRIVERS.fields,
}

# Rows that match on these columns are duplicates of one record, written by a replayed batch.
RECORD_COLUMNS = ("source", "epoch_id", *PAYLOAD_FIELDS)


def to_dead_letters(
    records: DataFrame, feed: Feed, failed_at: str, epoch_id: int
) -> DataFrame:
    """Return a batch's distinct rejected records in the schema of the shared dead-letter table."""
    rejected_records = rejected(records, feed).select(*feed.fields).distinct()
    return rejected_records.select(
        F.lit(feed.source).alias("source"),
        F.lit(failed_at).alias("failed_at"),
        F.lit(epoch_id).cast("bigint").alias("epoch_id"),
        *(
            name if name in feed.fields else F.lit(None).cast(dtype).alias(name)
            for name, dtype in PAYLOAD_FIELDS.items()
        ),
    )


def deduplicate_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Deduplicate by source and payload, keeping the time and batch of the first failure."""
    first_failure = F.min(F.struct("failed_at", "epoch_id")).alias("first")
    return (
        dead_letters.groupBy("source", *PAYLOAD_FIELDS)
        .agg(first_failure)
        .select("source", *PAYLOAD_FIELDS, "first.*")
    )


def _check_by_source(check: Callable[[Feed], Column], default: str | bool) -> Column:
    """Apply ``check`` using each row's source feed, falling back to ``default``."""
    return F.coalesce(
        *(F.when(F.col("source") == feed.source, check(feed)) for feed in FEEDS),
        F.lit(default),
    )


def summarize_failures(dead_letters: DataFrame) -> DataFrame:
    """Count rows and distinct records per source, date and set of failed rules."""
    return (
        dead_letters.groupBy(
            *RECORD_COLUMNS, F.substring("failed_at", 1, 10).alias("failed_date")
        )
        .agg(F.count("*").alias("copies"))
        .groupBy(
            "source",
            "failed_date",
            _check_by_source(failed_rules, "unknown_source").alias("failed_rules"),
        )
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("record_count"))
    )


def repair_records(records: DataFrame) -> DataFrame:
    """Fix swapped coordinates and normalize ``status``; ``recovered`` flags the records that are now valid."""
    repairs = {
        "status": F.translate(
            F.trim("status"), f"{ascii_uppercase} -", f"{ascii_lowercase}__"
        )
    }
    for feed in FEEDS:
        lat, long = F.col(feed.lat), F.col(feed.long)
        is_swapped = is_town_longitude(lat) & is_town_latitude(long)
        repairs[feed.lat] = F.when(is_swapped, long).otherwise(lat)
        repairs[feed.long] = F.when(is_swapped, lat).otherwise(long)
    return records.withColumns(repairs).withColumn(
        "recovered", _check_by_source(is_valid, False)
    )
