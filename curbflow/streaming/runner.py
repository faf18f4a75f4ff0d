"""Start and monitor streaming queries, and write their micro-batches to the stores."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.operators.parsing import parse_messages, filter_valid_event_time
from curbflow.operators.validation import accepted
from curbflow.settings import SUMMARY_REFRESH_SECONDS
from curbflow.sinks.stores import Stores
from curbflow.sources.feeds import Feed
from curbflow.sources.topics import TopicSource, create_file_source

_POLL_SECONDS = 0.25


@dataclass(frozen=True)
class MicroBatch:
    """A cached, non-empty micro-batch. ``load_id`` is stable across replays."""

    rows: DataFrame
    size: int
    counts: Mapping[str, int]
    epoch_id: int
    load_id: str


class Stream(ABC):
    """Base class for streaming jobs, which transform the topics and write each resulting micro-batch.

    Jobs whose result does not depend on batch boundaries set ``in_portions`` to split a large backlog into smaller
    batches. This bounds how much is cached at once and reprocessed after a failure. ``settings`` holds Spark configs
    that apply only to this job; values already set on the session take precedence.
    """

    name: str
    output_mode = "append"
    refresh_seconds = SUMMARY_REFRESH_SECONDS
    in_portions = False
    settings: Mapping[str, str] = {}

    def __init__(self, stores: Stores):
        self.stores = stores

    @abstractmethod
    def transform(self, topics: TopicSource) -> DataFrame:
        """Build the streaming DataFrame to write."""

    @abstractmethod
    def store(self, batch: MicroBatch) -> None:
        """Write one micro-batch. Must be idempotent."""

    @abstractmethod
    def stored(self) -> DataFrame:
        """Read the job's current output from its stores."""

    def counters(self) -> list[Column]:
        """Return named aggregates to compute in the same pass as the batch row count; see ``MicroBatch.counts``."""
        return []

    def catch_up(self, data_dir: str) -> DataFrame:
        """Process the topic backlog in ``data_dir`` and return the stored output."""
        run([self], create_file_source(self.stores.spark, data_dir))
        return self.stored()


def read_parsed_stream(topics: TopicSource, feed: Feed) -> DataFrame:
    """Read all of a feed's messages as a stream of parsed records."""
    return parse_messages(topics(feed), feed)


def read_clean_stream(topics: TopicSource, feed: Feed) -> DataFrame:
    """Read a feed as a stream, keeping only valid records that have an event time."""
    return filter_valid_event_time(accepted(read_parsed_stream(topics, feed), feed))


def make_load_id(query_id: object, epoch_id: int) -> str:
    """Build a batch's load ID. Epoch IDs reset with a new checkpoint, but the query ID is unique per checkpoint."""
    return f"{query_id}_{epoch_id}"


def store_batch(
    stream: Stream,
    batch_df: DataFrame,
    epoch_id: int,
    load_id: str,
    console: bool = False,
) -> None:
    """Cache and count ``batch_df``, then pass it to ``stream.store`` unless it is empty."""
    batch_df.persist()
    try:
        counts = (
            batch_df.agg(F.count("*").alias("size"), *stream.counters())
            .collect()[0]
            .asDict()
        )
        if row_count := counts.pop("size"):
            if console:
                print(f"{stream.name}, batch {epoch_id}: {row_count} rows")
                batch_df.show(truncate=False)
            stream.store(MicroBatch(batch_df, row_count, counts, epoch_id, load_id))
    finally:
        batch_df.unpersist()


def start(
    stream: Stream, topics: TopicSource, live: bool = False, console: bool = False
) -> StreamingQuery:
    """Start a query with its own name and checkpoint. Unless ``live``, it stops after processing available data."""

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        sc = batch_df.sparkSession.sparkContext
        sc.setLocalProperty("spark.scheduler.pool", stream.name)
        query_id = sc.getLocalProperty("sql.streaming.queryId")
        store_batch(
            stream, batch_df, epoch_id, make_load_id(query_id, epoch_id), console
        )

    trigger = (
        {"processingTime": f"{stream.refresh_seconds} seconds"}
        if live
        else {"availableNow": True}
    )
    output = stream.transform(partial(topics, in_portions=stream.in_portions))
    writer = output.writeStream.foreachBatch(process_batch).trigger(**trigger)
    checkpoint = stream.stores.checkpoint(stream.name)
    # A query copies the session config when it starts, so its settings can be unset afterwards.
    conf = output.sparkSession.conf
    keys_to_set = [key for key in stream.settings if conf.get(key, None) is None]
    try:
        for key in keys_to_set:
            conf.set(key, stream.settings[key])
        return writer.start(
            queryName=stream.name,
            outputMode=stream.output_mode,
            checkpointLocation=checkpoint,
        )
    finally:
        for key in keys_to_set:
            conf.unset(key)


def run(
    streams: Sequence[Stream],
    topics: TopicSource,
    live: bool = False,
    console: bool = False,
    watch: Callable[[Sequence[StreamingQuery]], None] = lambda queries: None,
) -> None:
    """Run streams concurrently until all terminate. The first failure stops the other streams and is re-raised.

    ``watch`` is called periodically while the queries run, and once more after all have stopped.
    """
    queries: list[StreamingQuery] = []
    try:
        for stream in streams:
            queries.append(start(stream, topics, live, console))
        running = queries
        while running := [
            query for query in running if not query.awaitTermination(_POLL_SECONDS)
        ]:
            watch(queries)
    finally:
        for query in queries:
            query.stop()
        watch(queries)
