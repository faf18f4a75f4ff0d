"""Archive-to-stream handover: backfill the fact tables from the archives, then continue with streaming ingestion."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.bands import recommendation
from curbflow.functions.columns import sum_if
from curbflow.functions.grid import CELL, ZONE, zone_columns
from curbflow.operators.joins import LookupTable
from curbflow.operators.parsing import filter_valid_event_time
from curbflow.operators.surge import PRICE_TABLE, compute_window_prices, with_price
from curbflow.operators.validation import accepted, is_valid
from curbflow.operators.zones import ZONE_TABLE, with_cell, compute_zone_demand
from curbflow.sinks.files import HadoopFileSystem
from curbflow.sinks.parquet import ParquetTable
from curbflow.sinks.stores import Stores
from curbflow.sources.feeds import FEEDS, RIDES, Feed
from curbflow.sources.tables import read_archive
from curbflow.sources.topics import TopicSource, create_file_source
from curbflow.streaming.demand import ZoneRanking
from curbflow.streaming.ingest import Quarantine
from curbflow.streaming.pricing import SurgePricing
from curbflow.streaming.runner import MicroBatch, Stream, store_batch
from curbflow.streaming.service import Service
from curbflow.workspace import run_in_parallel, materialize

# The backfill uses a fixed load ID and is treated as the batch preceding the first micro-batch.
_LOAD_ID, _EPOCH_ID = "archive", -1

_METRIC_KEY = ("table_name", "window_start", *ZONE)
_METRIC_SCHEMA = (
    "table_name STRING, window_start TIMESTAMP, zone_id STRING, zone_center_lat DOUBLE, zone_center_long DOUBLE, "
    "count_at_handover BIGINT"
)


class ArchiveSnapshot:
    """Snapshot of the archives and the fact table metrics (``figures``) at handover time.

    Each archive is copied first and all outputs are derived from that copy, so an interrupted backfill resumes
    with the same messages even if the archive has grown since.
    """

    def __init__(self, stores: Stores):
        self.stores = stores
        self.figures = stores.table("handover_figures", _METRIC_SCHEMA)

    def is_loaded(self) -> bool:
        return self.figures.folder.holds(_LOAD_ID)

    def is_begun(self) -> bool:
        return any(self._frozen(feed).folder.exists() for feed in FEEDS)

    def load(self, data_dir: str) -> None:
        """Backfill facts, prices, the zone ranking and dead letters from the archives. No-op if already loaded."""
        if self.is_loaded():
            return
        spark = self.stores.spark
        checkpoint = self.stores.checkpoint(SurgePricing.name)
        if HadoopFileSystem(spark, checkpoint).exists(checkpoint):
            raise RuntimeError(
                f"Streams have already run in {self.stores.root}; history could count twice there."
            )
        cell_counts = run_in_parallel(
            spark,
            lambda feed: self._load_feed(feed, read_archive(spark, data_dir, feed)),
            FEEDS,
        )
        metrics = _read_stored_metrics(
            self.stores, dict(zip((feed.fact_table for feed in FEEDS), cell_counts))
        )
        self.figures.append(
            metrics.select(
                *_METRIC_KEY, F.col("final_count").alias("count_at_handover")
            ),
            _LOAD_ID,
        )

    def totals(self, table_name: str) -> DataFrame:
        """Return the handover metrics for one fact table."""
        return self.figures.read().where(F.col("table_name") == table_name)

    def unseen(self, topics: TopicSource) -> TopicSource:
        """Wrap ``topics`` to filter out archived messages, using a bitmap that holds 64 message IDs per row."""
        block = F.shiftright("message_id", 6)
        bit_mask = F.expr("shiftleft(1L, int(message_id & 63))")

        def build_id_bitmap(feed: Feed) -> LookupTable:
            blocks = self._frozen(feed).read().groupBy(block.alias("block"))
            return LookupTable(blocks.agg(F.bit_or(bit_mask).alias("bits")), ["block"])

        bitmaps = dict(
            zip(
                (feed.topic for feed in FEEDS),
                run_in_parallel(self.stores.spark, build_id_bitmap, FEEDS),
            )
        )

        def subscribe(feed: Feed, in_portions: bool = False) -> DataFrame:
            messages = topics(feed, in_portions)
            joined = bitmaps[feed.topic].joined_to(
                messages.withColumn("block", block), "left", skewed=False
            )
            return joined.where(F.zeroifnull("bits").bitwiseAND(bit_mask) == 0).select(
                messages.columns
            )

        return subscribe

    def _frozen(self, feed: Feed) -> ParquetTable:
        return self.stores.table(
            f"handover_{feed.source}", f"message_id BIGINT, {feed.wide_schema}"
        )

    def _load_feed(self, feed: Feed, archive: DataFrame) -> DataFrame:
        """Snapshot one archive, backfill the tables derived from it, and return its fact ``count`` per grid cell."""
        self._frozen(feed).append(
            archive.select("message_id", *feed.fields).distinct(), _LOAD_ID
        )
        records = self._frozen(feed).read().drop("message_id")
        group_counts = materialize(_count_facts_and_rejects(records, feed))
        is_fact = F.col("is_fact")
        totals = group_counts.agg(
            F.zeroifnull(sum_if(is_fact, "count")).alias("facts"),
            F.zeroifnull(sum_if(~is_fact, "count")).alias("rejects"),
            F.count_if(~is_fact).alias("distinct_rejects"),
        ).first()

        # Both feeds write to the dead-letter table, so each needs its own load ID.
        load_id = f"{_LOAD_ID}_{feed.source}"
        self.stores.append_facts(
            feed.fact_table, accepted(records, feed), totals.facts, load_id
        )
        if totals.rejects:
            rejects = MicroBatch(
                group_counts.where(~is_fact),
                totals.distinct_rejects,
                totals.asDict(),
                _EPOCH_ID,
                load_id,
            )
            Quarantine(self.stores, feed).store(rejects)
        if feed is RIDES:
            batches = {
                SurgePricing(self.stores): compute_window_prices(
                    filter_valid_event_time(records)
                )
            }
            # The Unix epoch sorts before every streamed ranking and is deterministic across retries.
            ranked_at = F.timestamp_seconds(F.lit(0))
            batches[ZoneRanking(self.stores)] = compute_zone_demand(records).withColumn(
                "ranked_at", ranked_at
            )
            run_in_parallel(
                self.stores.spark,
                lambda job: store_batch(job, batches[job], _EPOCH_ID, load_id),
                batches,
            )
        return group_counts.where(is_fact).select(*CELL, "count")


def _count_facts_and_rejects(records: DataFrame, feed: Feed) -> DataFrame:
    """Count facts per grid cell and occurrences of each rejected record in one pass, distinguished by ``is_fact``.

    Dead letters use the payload's data types, so a rejected record's ID becomes null here too if it overflows.
    """
    is_fact = F.col("is_fact")
    cell_cols = (F.when(is_fact, F.col(name)).alias(name) for name in CELL)
    payload_cols = (
        F.when(~is_fact, F.col(name).try_cast(dtype)).alias(name)
        for name, dtype in feed.fields.items()
    )
    return (
        with_cell(records, feed)
        .withColumn("is_fact", is_valid(feed))
        .groupBy(is_fact, *cell_cols, *payload_cols)
        .count()
    )


class _ResumedPricing(SurgePricing):
    """Adds each window's backfilled ride count to the streaming count before pricing it."""

    def store(self, batch: MicroBatch) -> None:
        archived = (
            ArchiveSnapshot(self.stores)
            .totals(PRICE_TABLE)
            .select("window_start", "count_at_handover")
        )
        ride_count = F.col("ride_count") + F.zeroifnull("count_at_handover")
        counts = batch.rows.join(archived, "window_start", "left").withColumn(
            "ride_count", ride_count
        )
        prices = with_price(counts).select(batch.rows.columns)
        store_batch(SurgePricing(self.stores), prices, batch.epoch_id, batch.load_id)


class _ResumedRanking(ZoneRanking):
    """Ranks zones by combined archived and streamed demand, including zones that appear only in the archive."""

    def store(self, batch: MicroBatch) -> None:
        archived = (
            ArchiveSnapshot(self.stores)
            .totals(ZONE_TABLE)
            .select(*ZONE, F.col("count_at_handover").alias("ride_demand"))
        )
        combined = batch.rows.select(archived.columns).union(archived)
        ranked_at = F.timestamp_micros(
            F.lit(batch.rows.select(F.unix_micros("ranked_at")).first()[0])
        )
        demand = combined.groupBy(*ZONE).agg(
            F.sum("ride_demand").alias("ride_demand"), ranked_at.alias("ranked_at")
        )
        recommendations = demand.withColumn(
            "recommendation", recommendation("ride_demand")
        )
        store_batch(
            ZoneRanking(self.stores), recommendations, batch.epoch_id, batch.load_id
        )


class ResumedService(Service):
    """Runs the four streams on stores that were backfilled from an ``ArchiveSnapshot``."""

    def __init__(self, stores: Stores):
        super().__init__(stores)
        self.prices = _ResumedPricing(stores)
        self.zones = _ResumedRanking(stores)

    def run(
        self,
        topics: TopicSource,
        live: bool = False,
        console: bool = False,
        also: Sequence[Stream] = (),
    ) -> None:
        """Like ``Service.run``, but skip backfilled messages in every stream, including those in ``also``."""
        snapshot = ArchiveSnapshot(self.stores)
        if not snapshot.is_loaded():
            raise RuntimeError(
                f"The history in {self.stores.root} is incomplete; load it again before streaming."
            )
        super().run(snapshot.unseen(topics), live, console, also)


def open_service(stores: Stores) -> Service:
    """Return a ``ResumedService`` if a backfill has been started in ``stores``, otherwise a ``Service``."""
    return (
        ResumedService(stores)
        if ArchiveSnapshot(stores).is_begun()
        else Service(stores)
    )


def _count_stored_facts_per_cell(stores: Stores, feed: Feed) -> DataFrame:
    return (
        with_cell(stores.warehouse.read(feed.fact_table, feed.wide_schema), feed)
        .groupBy(*CELL)
        .count()
    )


def _read_stored_metrics(
    stores: Stores, facts_per_cell: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the warehouse's current ``final_count`` and ``label`` per price window, and per zone for other tables.

    ``facts_per_cell`` maps each feed's fact table name to its ``count`` per grid cell.
    """
    prices = SurgePricing(stores).stored()
    zones = ZoneRanking(stores).stored()
    metrics = {
        PRICE_TABLE: prices.selectExpr(
            "window_start", "ride_count AS final_count", "pricing_status AS label"
        ),
        ZONE_TABLE: zones.selectExpr(
            *ZONE, "ride_demand AS final_count", "recommendation AS label"
        ),
    }
    for name, cell_counts in facts_per_cell.items():
        metrics[name] = (
            cell_counts.withColumnRenamed("count", "final_count")
            .withColumns(zone_columns())
            .drop(*CELL)
        )
    tagged_metrics = (
        df.withColumn("table_name", F.lit(name)) for name, df in metrics.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_metrics
    )


def archive_stream_handover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the four fact tables from the archives, then run the streams, counting each message exactly once.

    A topic message is skipped if its ``message_id`` is in the feed's archive. Returns one row per price window and
    per zone of each other table, with the count after the backfill (null if added later) and the final count.
    Rerunning with the same ``out_dir`` processes only new topic messages.
    """
    stores = Stores.open(spark, out_dir)
    snapshot = ArchiveSnapshot(stores)
    snapshot.load(data_dir)
    ResumedService(stores).run(create_file_source(spark, data_dir))
    facts_per_cell = {
        feed.fact_table: _count_stored_facts_per_cell(stores, feed) for feed in FEEDS
    }
    all_metrics = _read_stored_metrics(stores, facts_per_cell).unionByName(
        snapshot.figures.read(), allowMissingColumns=True
    )
    agg_exprs = (
        F.max(name).alias(name)
        for name in ("count_at_handover", "final_count", "label")
    )
    return all_metrics.groupBy(*_METRIC_KEY).agg(*agg_exprs)
