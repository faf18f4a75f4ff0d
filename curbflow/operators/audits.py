"""Data quality audits for the feeds and the tables loaded from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.clock import seconds_between, slot_number, slot_start, utc_date
from curbflow.functions.columns import all_of, sum_if
from curbflow.operators.joins import LookupTable
from curbflow.operators.ordering import with_previous
from curbflow.operators.parsing import filter_valid_event_time
from curbflow.operators.validation import is_valid
from curbflow.settings import EVENT_REFRESH_SECONDS, HOUR, LATENESS_SECONDS
from curbflow.sources.feeds import Feed


def summarize_batch_quality(
    records: DataFrame, feed: Feed, batch_seconds: int = EVENT_REFRESH_SECONDS
) -> DataFrame:
    """Count received, valid, rejected, dead-lettered and all-null messages per arrival interval.

    The first aggregation produces one row for all valid messages in an interval, and one per distinct rejected record.
    """
    rejected_payload = F.when(~is_valid(feed), F.struct(*feed.fields)).alias("reject")
    is_rejected = F.isnotnull("reject")
    all_null = all_of(F.isnull(f"reject.{field}") for field in feed.fields)
    return (
        records.select(
            slot_start("received_at", batch_seconds).alias("batch_start"),
            rejected_payload,
        )
        .groupBy("batch_start", "reject")
        .agg(F.count("*").alias("messages"))
        .groupBy("batch_start")
        .agg(
            F.sum("messages").alias("rows_in"),
            sum_if(~is_rejected, "messages").alias("rows_valid"),
            sum_if(is_rejected, "messages").alias("rows_rejected"),
            F.count("reject").alias("dead_letter_rows"),
            sum_if(is_rejected & all_null, "messages").alias("all_null_rows"),
        )
    )


def find_id_conflicts(rides: DataFrame) -> DataFrame:
    """Find duplicate ride ids and classify the cause. Most ids are unique, so an id-only count filters them first."""
    duplicates = (
        rides.where(F.isnotnull("ride_id"))
        .groupBy("ride_id")
        .count()
        .where(F.col("count") > 1)
    )
    kind = (
        F.when(F.col("user_count") > 1, "id_reused")
        .when(F.col("version_count") > 1, "amended")
        .when(F.col("message_count") > 1, "resent")
        .otherwise("replayed")
    )
    return (
        LookupTable(duplicates.select("ride_id"), ["ride_id"])
        .joined_to(rides, "left_semi")
        .groupBy("ride_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("message_id").alias("message_count"),
            F.count_distinct(
                F.struct("user_id", "pickup_lat", "pickup_long", "timestamp")
            ).alias("version_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
        .withColumn("kind", kind)
    )


def detect_outages(records: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Find arrival gaps longer than ``threshold_seconds`` per ``source``, and count the messages each one delayed.

    Such a gap cannot fit inside a slot of that length, so only each slot's first and last arrival are needed.
    Messages are joined to gaps on the hour of their event time, and only a few gaps can overlap any hour.
    """
    slots = (
        records.groupBy(
            "source", slot_number("received_at", threshold_seconds).alias("slot")
        )
        .agg(
            F.min("received_at").alias("gap_end"),
            F.max("received_at").alias("last_arrival"),
        )
        .drop("slot")
    )
    gap_columns = ["source", "gap_start", "gap_end", "gap_seconds"]
    gap_hours = (
        with_previous(slots, "source", "gap_end", {"gap_start": "last_arrival"})
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .where(F.col("gap_seconds") > threshold_seconds)
        .select(
            *gap_columns,
            F.explode(
                F.sequence(slot_number("gap_start", HOUR), slot_number("gap_end", HOUR))
            ).alias("hour"),
        )
    )
    gaps = LookupTable(gap_hours, ["source", "hour"])
    sent_at = F.col("event_time")
    gap_end = F.col("gap_end")
    is_delayed = (
        (sent_at > F.col("gap_start"))
        & (sent_at < gap_end)
        & (F.col("received_at") >= gap_end)
    )
    delayed = gaps.joined_to(
        filter_valid_event_time(records).withColumn("hour", slot_number(sent_at, HOUR))
    ).where(is_delayed)
    return (
        delayed.select(*gap_columns, "message_id")
        .unionByName(gaps.rows.select(*gap_columns), allowMissingColumns=True)
        .groupBy(*gap_columns)
        .agg(F.count_distinct("message_id").alias("delayed_messages"))
    )


def reconcile(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """Return topic messages that should already be archived but are missing or duplicated in the archive.

    Topic retention is limited, so the archive is read from the topic's earliest id onwards. Both sides are unioned
    and compared in one aggregation, in which only the topic's rows have a ``received_at``.
    """
    expected = messages.where(
        F.col("received_at") <= archive.agg(F.max("received_at")).scalar()
    )
    stored = archive.where(
        F.col("message_id") >= messages.agg(F.min("message_id")).scalar()
    )
    return (
        expected.select("message_id", "received_at")
        .unionByName(stored.select("message_id"), allowMissingColumns=True)
        .groupBy("message_id")
        .agg(
            F.max("received_at").alias("received_at"),
            F.count_if(F.isnull("received_at")).alias("stored_rows"),
        )
        .where(F.isnotnull("received_at") & (F.col("stored_rows") != 1))
        .withColumn(
            "finding", F.when(F.col("stored_rows") == 0, "lost").otherwise("duplicated")
        )
    )


def agreement(warehouse: DataFrame, lake: DataFrame) -> DataFrame:
    """Return one row counting a table's rows in each store and those missing from the other, including duplicates."""
    combined = warehouse.withColumn("_in_lake", F.lit(False)).unionByName(
        lake.withColumn("_in_lake", F.lit(True))
    )
    occurrences = combined.groupBy(*warehouse.columns).agg(
        F.count_if(~F.col("_in_lake")).alias("_warehouse"),
        F.count_if("_in_lake").alias("_lake"),
    )
    shared_count = F.least("_warehouse", "_lake")
    counts = {
        "warehouse_rows": F.col("_warehouse"),
        "lake_rows": F.col("_lake"),
        "only_in_warehouse": F.col("_warehouse") - shared_count,
        "only_in_lake": F.col("_lake") - shared_count,
    }
    return occurrences.agg(
        *(F.zeroifnull(F.sum(count)).alias(name) for name, count in counts.items())
    )


def detect_clock_skew(
    records: DataFrame, feed: Feed, tolerance_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Summarize, per sender, messages whose event time is more than ``tolerance_seconds`` after their arrival."""
    lead_seconds = seconds_between("received_at", "event_time")
    return (
        filter_valid_event_time(records)
        .where(lead_seconds > tolerance_seconds)
        .groupBy(F.col(feed.sender).alias("sender_id"))
        .agg(
            F.count_distinct("message_id").alias("message_count"),
            F.max(lead_seconds).alias("max_lead_seconds"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def delay_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 95, 99), accuracy: int = 4000
) -> DataFrame:
    """Estimate delay quantiles per ``source`` and arrival date, with a rank error of at most ``1 / accuracy``."""
    delay = seconds_between("event_time", "received_at")
    quantiles = F.percentile_approx(
        delay, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        filter_valid_event_time(records)
        .groupBy("source", utc_date("received_at").alias("received_date"))
        .agg(F.count("*").alias("row_count"), quantiles.alias("delays"))
        .withColumns(
            {
                f"p{percentile}_seconds": F.get("delays", index)
                for index, percentile in enumerate(percentiles)
            }
        )
        .drop("delays")
    )


def find_heavy_hitters(
    records: DataFrame, feed: Feed, min_share: float = 0.005
) -> DataFrame:
    """Return the senders that account for at least ``min_share`` of a feed's rows.

    Partial aggregation before the shuffle makes exact counts about as cheap as a sketch.
    """
    senders = (
        records.where(F.isnotnull(feed.sender))
        .groupBy(F.col(feed.sender).alias("sender_id"))
        .agg(F.count("*").alias("row_estimate"))
    )
    source_rows = senders.agg(F.sum("row_estimate")).scalar().alias("source_rows")
    is_heavy_hitter = F.col("row_estimate") / F.col("source_rows") >= min_share
    return senders.select("sender_id", source_rows, "row_estimate").where(
        is_heavy_hitter
    )
