"""Batch readers. Each table is a ``<table>.parquet`` file or directory in the data directory."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.sources.feeds import FEEDS, Feed

TOPIC_SCHEMA = "message_id BIGINT, value STRING, received_at TIMESTAMP"


def dead_letter_schema(id_type: str) -> str:
    """Return the dead-letter queue schema shared by both feeds. Each row populates only its own feed's fields."""
    return (
        f"source STRING, failed_at STRING, epoch_id BIGINT, "
        f"ride_id {id_type}, user_id {id_type}, pickup_lat DOUBLE, pickup_long DOUBLE, "
        f"driver_id {id_type}, driver_lat DOUBLE, driver_long DOUBLE, status STRING, timestamp STRING"
    )


def read_topic(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw messages."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{data_dir}/{feed.topic}.parquet")


def read_archive(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's parsed but unvalidated records. Rows with the same ``message_id`` are duplicates."""
    schema = f"message_id BIGINT, {feed.wide_schema}, received_at TIMESTAMP"
    return spark.read.schema(schema).parquet(f"{data_dir}/{feed.source}.parquet")


def read_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dead-letter records of both feeds."""
    return spark.read.schema(dead_letter_schema("BIGINT")).parquet(
        f"{data_dir}/dead_letter_queue.parquet"
    )


def union_feeds(build_df: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union the results of ``build_df`` for each feed, adding a leading ``source`` column."""
    feed_dfs = (
        build_df(feed).select(F.lit(feed.source).alias("source"), "*") for feed in FEEDS
    )
    return reduce(DataFrame.unionByName, feed_dfs)
