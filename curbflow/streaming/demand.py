"""Streaming jobs for demand per zone: all-time ranking, surge pricing and ten-minute sliding windows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbflow.functions.bands import recommendation
from curbflow.functions.grid import CELL, zone_id
from curbflow.operators.surge import PRICE_SCHEMA, with_price
from curbflow.operators.windows import aggregate_by_window
from curbflow.operators.zones import (
    ZONE_SCHEMA,
    ZONE_TABLE,
    rank_zones,
    with_cell,
    compute_zone_demand,
)
from curbflow.settings import WINDOW_SECONDS
from curbflow.sinks.parquet import coalesce_for_write, repartition_for_write
from curbflow.sinks.stores import Stores
from curbflow.sources.feeds import RIDES
from curbflow.sources.topics import TopicSource
from curbflow.streaming.runner import (
    MicroBatch,
    Stream,
    read_parsed_stream,
    read_clean_stream,
)


class ZoneRanking(Stream):
    """Appends a full ranking snapshot to the warehouse and lake after each batch, timestamped with ``ranked_at``."""

    name = "zone_ranking"
    output_mode = "complete"
    in_portions = True
    schema = f"ranked_at TIMESTAMP, demand_rank BIGINT, {ZONE_SCHEMA}"

    def transform(self, source: TopicSource) -> DataFrame:
        return compute_zone_demand(read_parsed_stream(source, RIDES)).withColumn(
            "ranked_at", F.current_timestamp()
        )

    def store(self, batch: MicroBatch) -> None:
        ranking_df = rank_zones(batch.rows, "ranked_at", known_rows=batch.size)
        self.stores.append_facts(
            ZONE_TABLE,
            repartition_for_write(ranking_df, batch.size),
            batch.size,
            batch.load_id,
        )

    def stored(self) -> DataFrame:
        snapshots_df = self.stores.warehouse.read(ZONE_TABLE, self.schema)
        return snapshots_df.where(
            F.col("ranked_at") == snapshots_df.agg(F.max("ranked_at")).scalar()
        ).drop("ranked_at")


class _ZoneWindowStream(Stream):
    """Maintains one current row per zone and window. Each batch upserts only the changed rows."""

    output_mode = "update"
    schema: str

    def __init__(self, stores: Stores):
        super().__init__(stores)
        self.table = stores.keyed_table(
            self.name, self.schema, ["window_start", "zone_id"]
        )

    def store(self, batch: MicroBatch) -> None:
        self.table.put(
            coalesce_for_write(batch.rows, batch.size).withColumn("zone_id", zone_id()),
            batch.load_id,
        )

    def stored(self) -> DataFrame:
        return self.table.read()


class ZonePrices(_ZoneWindowStream):
    """Computes each zone's surge price from its count of valid rides."""

    name = "zone_prices"
    schema = f"zone_id STRING, {PRICE_SCHEMA}"

    def transform(self, source: TopicSource) -> DataFrame:
        rides_df = with_cell(read_clean_stream(source, RIDES))
        return with_price(
            aggregate_by_window(rides_df, F.count("*").alias("ride_count"), keys=CELL)
        )


class RecentDemand(_ZoneWindowStream):
    """Counts valid rides per zone in sliding windows. Ranks are computed on read, as any update can change them."""

    name = "recent_zone_demand"
    schema = "window_start TIMESTAMP, window_end TIMESTAMP, zone_id STRING, ride_demand BIGINT, recommendation STRING"
    span_seconds = 600

    def transform(self, source: TopicSource) -> DataFrame:
        rides_df = with_cell(read_clean_stream(source, RIDES))
        demand_df = aggregate_by_window(
            rides_df,
            F.count("*").alias("ride_demand"),
            keys=CELL,
            seconds=self.span_seconds,
            slide_seconds=WINDOW_SECONDS,
        )
        return demand_df.withColumn("recommendation", recommendation("ride_demand"))

    def stored(self) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("window_start").orderBy(F.desc("ride_demand"), "zone_id")
        )
        return super().stored().withColumn("demand_rank", rank.cast("bigint"))


def zone_demand_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank zones by cumulative ride requests, with driver recommendations, and return the latest snapshot.

    Every message with a ride id is counted, regardless of validity or event time. Messages with a missing coordinate
    are grouped into zones without a centre.
    """
    return ZoneRanking(Stores.open(spark, out_dir)).catch_up(data_dir)


def zone_surge_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a price per zone and two-minute window, so that a local demand spike does not raise fares elsewhere.

    Only valid rides are counted. The output table has one current row for each zone and window with a valid ride.
    """
    return ZonePrices(Stores.open(spark, out_dir)).catch_up(data_dir)


def zone_sliding_demand_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank zones by rides in a ten-minute window sliding every two minutes, to keep recommendations current.

    Only valid rides are counted, each in five overlapping windows. Ties are broken by zone id.
    """
    return RecentDemand(Stores.open(spark, out_dir)).catch_up(data_dir)
