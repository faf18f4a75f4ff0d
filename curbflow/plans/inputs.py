"""Input readers shared by the batch jobs."""

from pyspark.sql import DataFrame, SparkSession

from curbflow.operators.parsing import parse_messages, filter_valid_event_time
from curbflow.operators.validation import accepted
from curbflow.sources.feeds import Feed
from curbflow.sources.tables import union_feeds, read_archive, read_topic


def read_topic_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read and parse all messages retained in the feed's topic."""
    return parse_messages(read_topic(spark, data_dir, feed), feed)


def read_timestamped_records(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    """Read archived records that have an event time, without applying the validation rules."""
    return filter_valid_event_time(read_archive(spark, data_dir, feed))


def read_valid_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read archived records that pass the feed's validation rules."""
    return accepted(read_archive(spark, data_dir, feed), feed)


def read_clean_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read archived records that pass validation and have an event time."""
    return filter_valid_event_time(read_valid_records(spark, data_dir, feed))


def read_combined_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archives on their common columns, tagging each row with its ``source``."""
    return union_feeds(
        lambda feed: read_archive(spark, data_dir, feed).select(
            "message_id", "timestamp", "received_at"
        )
    )
