"""Data quality jobs: validation results, payload profiling and data loss audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators import audits, dead_letters
from curbflow.operators.parsing import (
    parse_messages,
    profile_payload_fields,
    with_event_time,
)
from curbflow.operators.validation import get_rejects_with_reasons, build_reject_report
from curbflow.plans.inputs import (
    read_combined_archives,
    read_topic_records,
    read_valid_records,
)
from curbflow.sources.feeds import DRIVERS, FEEDS, RIDES, Feed
from curbflow.sources.tables import (
    union_feeds,
    read_archive,
    read_dead_letters,
    read_topic,
)


def rides_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived rides with a ride ID, a user ID and a pickup in the service area, including duplicates."""
    return read_valid_records(spark, data_dir, RIDES).select(*RIDES.fields)


def drivers_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived reports with a driver ID, a known status and a position in the service area."""
    return read_valid_records(spark, data_dir, DRIVERS).select(*DRIVERS.fields)


def rides_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct invalid ride in the archive with its failed rules and occurrence count."""
    return build_reject_report(read_archive(spark, data_dir, RIDES), RIDES)


def drivers_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct invalid driver report in the archive with its failed rules and occurrence count."""
    return build_reject_report(read_archive(spark, data_dir, DRIVERS), DRIVERS)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid message from both topics with its failed rules and raw payload.

    Dead letters store only parsed fields, so unparseable messages are indistinguishable there. The raw payload lets
    senders diagnose the failure.
    """

    def read_rejects(feed: Feed) -> DataFrame:
        records = parse_messages(
            read_topic(spark, data_dir, feed), feed, keep_payload=True
        )
        return get_rejects_with_reasons(records, feed).select(
            "message_id", "received_at", "failed_rules", "value"
        )

    return union_feeds(read_rejects)


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived record's timestamp string into an event time, or null if it is missing or unparseable.

    Supports fractional seconds, ``T``, ``Z``, offsets and omitted trailing components. The time zone defaults to UTC.
    """
    return with_event_time(read_combined_archives(spark, data_dir)).select(
        "source", "message_id", "event_time"
    )


def batch_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, valid and quarantined messages per feed and five-second arrival window.

    Each window corresponds to one streaming ingest micro-batch. ``dead_letter_rows`` deduplicates rejects within a
    batch, as the quarantine does, and ``all_null_rows`` counts messages with no parseable fields.
    """
    return union_feeds(
        lambda feed: audits.summarize_batch_quality(
            read_topic_records(spark, data_dir, feed), feed
        )
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload fields and JSON types per topic to show what the fixed schemas drop or parse as null."""
    ride_profile, driver_profile = (
        profile_payload_fields(read_topic(spark, data_dir, feed), feed).select(
            F.lit(feed.topic).alias("topic"), "*"
        )
        for feed in FEEDS
    )
    return ride_profile.unionByName(driver_profile)


def ride_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate ride IDs by cause: stored twice, sent twice, amended, or reused for another rider.

    ``kind`` is the most severe cause that applies: ``id_reused``, ``amended``, ``resent`` or ``replayed``.
    """
    return audits.find_id_conflicts(read_archive(spark, data_dir, RIDES))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect arrival gaps longer than five minutes in each feed and count the messages that arrived afterwards.

    ``delayed_messages`` counts messages sent during the gap and received after it. A high count indicates a backlog;
    zero means the feed was idle or its messages were lost.
    """
    return audits.detect_outages(read_combined_archives(spark, data_dir))


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the messages in each topic that are missing from or duplicated in its archive.

    Messages are matched by ID. Those newer than the archive's latest arrival are not expected yet, and archived
    messages that have expired from the topic cannot be checked.
    """
    return union_feeds(
        lambda feed: audits.reconcile(
            read_topic(spark, data_dir, feed), read_archive(spark, data_dir, feed)
        )
    )


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows by source, day and failed rules, with and without duplicates from replays.

    The dead letter queue stores no failure reason, so each record is revalidated against its source's rules.
    """
    return dead_letters.summarize_failures(read_dead_letters(spark, data_dir))


def fast_clock_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find riders and drivers whose clocks run ahead by more than the allowed lateness.

    One future-dated ride advances the pricing stream's watermark, causing on-time rides to be dropped until event
    time catches up. Both valid and invalid messages are checked; those without a sender are grouped into one row.
    """
    return union_feeds(
        lambda feed: audits.detect_clock_skew(read_archive(spark, data_dir, feed), feed)
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p95 and p99 delay from event time to arrival, per feed and day.

    Each value is an observed delay whose rank is approximate. Skewed clocks are not filtered out, so
    delays can be negative.
    """
    return audits.delay_quantiles(read_combined_archives(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: rider accounts and driver logins that send at least 0.5% of their feed's messages."""
    return union_feeds(
        lambda feed: audits.find_heavy_hitters(
            read_archive(spark, data_dir, feed), feed
        )
    )
