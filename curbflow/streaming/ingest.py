"""Ingestion streams: parsing, validation with quarantine, and deduplication."""

import logging
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbflow.operators.dead_letters import (
    DEAD_LETTER_TABLE,
    to_dead_letters,
    deduplicate_dead_letters,
)
from curbflow.operators.validation import accepted, is_valid
from curbflow.settings import EVENT_REFRESH_SECONDS
from curbflow.sinks.parquet import coalesce_for_write, repartition_for_write
from curbflow.sinks.stores import WAREHOUSE, Stores
from curbflow.sinks.warehouse import Store
from curbflow.sources.feeds import DRIVERS, FEEDS, RIDES, Feed
from curbflow.sources.tables import dead_letter_schema
from curbflow.sources.topics import TopicSource, create_file_source
from curbflow.streaming.runner import MicroBatch, Stream, read_parsed_stream, run
from curbflow.workspace import run_in_parallel

log = logging.getLogger(__name__)


class Archiver(Stream):
    """Archives every message in a feed, valid or not, as a typed record in the layout that batch jobs read."""

    refresh_seconds = EVENT_REFRESH_SECONDS
    in_portions = True

    def __init__(self, stores: Stores, feed: Feed):
        super().__init__(stores)
        self.feed = feed
        self.name = f"archive_{feed.topic}"
        self.table = stores.table(
            f"{feed.source}.parquet",
            f"message_id BIGINT, {feed.schema}, received_at TIMESTAMP",
        )

    def transform(self, topics: TopicSource) -> DataFrame:
        return read_parsed_stream(topics, self.feed)

    def store(self, batch: MicroBatch) -> None:
        self.table.append(coalesce_for_write(batch.rows, batch.size), batch.load_id)

    def stored(self) -> DataFrame:
        return self.table.read()


class Quarantine(Stream):
    """Writes a feed's invalid records to the dead-letter table, deduplicated within each micro-batch."""

    refresh_seconds = EVENT_REFRESH_SECONDS
    in_portions = True

    def __init__(self, stores: Stores, feed: Feed):
        super().__init__(stores)
        self.feed = feed
        self.name = f"quarantine_{feed.topic}"

    def transform(self, topics: TopicSource) -> DataFrame:
        return (
            read_parsed_stream(topics, self.feed)
            .select(*self.feed.fields)
            .where(~is_valid(self.feed))
        )

    def counters(self) -> list[Column]:
        invalid_record = F.when(~is_valid(self.feed), F.struct(*self.feed.fields))
        return [
            F.count(invalid_record).alias("rejects"),
            F.count_distinct(invalid_record).alias("distinct_rejects"),
        ]

    def store(self, batch: MicroBatch) -> None:
        if not batch.counts["rejects"]:
            return
        failed_at = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
        row_count = batch.counts["distinct_rejects"]
        dead_letters = repartition_for_write(
            to_dead_letters(batch.rows, self.feed, failed_at, batch.epoch_id), row_count
        )
        self.stores.append_to(
            WAREHOUSE, DEAD_LETTER_TABLE, dead_letters, row_count, batch.load_id
        )
        log.warning(
            "%s: batch %d had %d rejects",
            self.feed.source,
            batch.epoch_id,
            batch.counts["rejects"],
        )

    def stored(self) -> DataFrame:
        return self.dead_letters()

    def dead_letters(self) -> DataFrame:
        """Return this feed's rows from the dead-letter table."""
        return read_stored_dead_letters(self.stores).where(
            F.col("source") == self.feed.source
        )


class Ingest(Quarantine):
    """Extends ``Quarantine`` to also write valid records to the feed's fact table in the warehouse and the lake."""

    def __init__(self, stores: Stores, feed: Feed):
        super().__init__(stores, feed)
        self.name = f"ingest_{feed.topic}"

    def transform(self, topics: TopicSource) -> DataFrame:
        return read_parsed_stream(topics, self.feed).select(*self.feed.fields)

    def store(self, batch: MicroBatch) -> None:
        run_in_parallel(
            self.stores.spark,
            lambda write: write(batch),
            [self._store_facts, super().store],
        )

    def _store_facts(self, batch: MicroBatch) -> None:
        facts = accepted(batch.rows, self.feed).to(
            StructType.fromDDL(self.feed.wide_schema)
        )
        self.stores.append_facts(
            self.feed.fact_table,
            facts,
            batch.size - batch.counts["rejects"],
            batch.load_id,
        )

    def stored(self) -> DataFrame:
        return self.facts_in(self.stores.warehouse)

    def facts_in(self, store: Store) -> DataFrame:
        """Read the feed's fact table from the warehouse or the lake, cast to the payload schema."""
        return store.read(self.feed.fact_table, self.feed.wide_schema).to(
            StructType.fromDDL(self.feed.schema)
        )


class RideDedup(Stream):
    """Deduplicates valid ride requests. Duplicates can be arbitrarily late, so state is kept on disk with no TTL."""

    name = "unique_rides"
    output_mode = "update"
    refresh_seconds = EVENT_REFRESH_SECONDS
    in_portions = True
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def transform(self, topics: TopicSource) -> DataFrame:
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle, so a heavily
        # duplicated request does not cause skew. A request is new if it has appeared in only one batch.
        return (
            accepted(read_parsed_stream(topics, RIDES), RIDES)
            .withColumn("batch_time", F.current_timestamp())
            .groupBy(*RIDES.fields)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .where(F.col("is_new"))
            .drop("is_new")
        )

    def store(self, batch: MicroBatch) -> None:
        self.stores.append_to(
            WAREHOUSE, self.name, batch.rows, batch.size, batch.load_id
        )

    def stored(self) -> DataFrame:
        return self.stores.warehouse.read(self.name, RIDES.schema)


def read_stored_dead_letters(stores: Stores) -> DataFrame:
    """Read the dead-letter table shared by both feeds."""
    return stores.warehouse.read(DEAD_LETTER_TABLE, dead_letter_schema("INT"))


def parse_ride_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each ride message into a typed row. Malformed values become null instead of failing the stream."""
    return (
        Archiver(Stores.open(spark, out_dir), RIDES)
        .catch_up(data_dir)
        .drop("received_at")
    )


def parse_driver_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each driver message into a typed row. Malformed values become null instead of failing the stream."""
    return (
        Archiver(Stores.open(spark, out_dir), DRIVERS)
        .catch_up(data_dir)
        .drop("received_at")
    )


def ride_ingest_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid rides to the warehouse and the lake, quarantine the rest, and return the stored rides.

    Each valid message produces one row, so duplicates are retained. The timestamp string is stored as received,
    without validation.
    """
    return Ingest(Stores.open(spark, out_dir), RIDES).catch_up(data_dir)


def driver_ingest_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid position reports to the warehouse and the lake, quarantine the rest, and return the stored reports.

    Each valid message produces one row, so duplicates are retained. The status must match an allowed value exactly;
    the timestamp string is not validated.
    """
    return Ingest(Stores.open(spark, out_dir), DRIVERS).catch_up(data_dir)


def dead_letter_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid records from both feeds in one table and return the first stored occurrence of each.

    Each row populates only the fields of its own ``source``. All unparseable messages in a feed are deduplicated
    to a single row of nulls.
    """
    stores = Stores.open(spark, out_dir)
    run(
        [Quarantine(stores, feed) for feed in FEEDS],
        create_file_source(spark, data_dir),
    )
    return deduplicate_dead_letters(read_stored_dead_letters(stores))


def ride_dedup_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store and return valid rides, deduplicated on all five payload fields.

    Duplicates are dropped no matter how late they arrive, including after a restart. An existing ride ID with a
    different rider, pickup location or timestamp string is treated as a new request.
    """
    return RideDedup(Stores.open(spark, out_dir)).catch_up(data_dir)
