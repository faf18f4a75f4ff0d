"""Streaming readers. Each returns the ``message_id``, ``value`` and ``received_at`` columns for a feed."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.sources.feeds import Feed
from curbflow.sources.tables import TOPIC_SCHEMA
from curbflow.workspace import get_target_parallelism

# Micro-batch size limits for processing a backlog, per concurrent task.
PORTION_BYTES_PER_TASK = 256 * 1024 * 1024
MAX_CHUNK_MESSAGES_PER_TASK = 5_000_000

_PARTITION_BITS = 16


class TopicSource(Protocol):
    """A streaming source for the feeds."""

    def __call__(self, feed: Feed, in_portions: bool = False) -> DataFrame:
        """Stream a feed's messages. A backlog is one micro-batch unless ``in_portions`` limits the batch size."""


def create_file_source(
    spark: SparkSession, data_dir: str, options: Mapping[str, str] | None = None
) -> TopicSource:
    """Create a source that reads topics from Parquet files. ``options`` are passed to Spark's file source."""
    options = options or {}

    def subscribe(feed: Feed, in_portions: bool = False) -> DataFrame:
        reader = spark.readStream.schema(TOPIC_SCHEMA)
        if in_portions and "maxfilespertrigger" not in map(str.lower, options):
            reader = reader.option(
                "maxBytesPerTrigger",
                PORTION_BYTES_PER_TASK * get_target_parallelism(spark),
            )
        # The braces make the path a glob, so the file source accepts a single file as well as a directory.
        return reader.options(**options).parquet(f"{data_dir}/{{{feed.topic}.parquet}}")

    return subscribe


def create_kafka_source(
    spark: SparkSession, servers: str, options: Mapping[str, str] | None = None
) -> TopicSource:
    """Create a source that reads topics from Kafka. A stream without a checkpoint starts at the latest offsets.

    The session needs the ``spark-sql-kafka`` connector; ``options`` are passed to it.
    """

    def subscribe(feed: Feed, in_portions: bool = False) -> DataFrame:
        defaults = {
            "kafka.bootstrap.servers": servers,
            "subscribe": feed.topic,
            "startingOffsets": "latest",
        }
        if in_portions:
            defaults["maxOffsetsPerTrigger"] = str(
                MAX_CHUNK_MESSAGES_PER_TASK * get_target_parallelism(spark)
            )
        return decode_records(
            spark.readStream.format("kafka")
            .options(**{**defaults, **(options or {})})
            .load()
        )

    return subscribe


def decode_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the topic schema, deriving ``message_id`` from the offset and partition."""
    return kafka_df.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("value").cast("string"),
        F.col("timestamp").alias("received_at"),
    )
