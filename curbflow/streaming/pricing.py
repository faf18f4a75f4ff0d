"""Citywide surge pricing streams: running prices, final prices for billing, and price band change alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.bands import surge_multiplier
from curbflow.functions.clock import add_seconds, slot_number, utc_date
from curbflow.operators.parsing import filter_valid_event_time
from curbflow.operators.surge import (
    PRICE_SCHEMA,
    PRICE_TABLE,
    get_latest_prices,
    compute_window_prices,
)
from curbflow.operators.windows import aggregate_by_window
from curbflow.settings import WINDOW_SECONDS
from curbflow.sinks.parquet import coalesce_for_write, repartition_for_write
from curbflow.sinks.stores import WAREHOUSE, Stores
from curbflow.sources.feeds import RIDES
from curbflow.sources.topics import TopicSource
from curbflow.streaming.runner import MicroBatch, Stream, read_parsed_stream


class SurgePricing(Stream):
    """Appends a new version of each window updated by a micro-batch to the warehouse and the lake."""

    name = "surge_pricing"
    output_mode = "update"

    def transform(self, topics: TopicSource) -> DataFrame:
        return compute_window_prices(
            filter_valid_event_time(read_parsed_stream(topics, RIDES))
        )

    def store(self, batch: MicroBatch) -> None:
        self.stores.append_facts(PRICE_TABLE, batch.rows, batch.size, batch.load_id)

    def stored(self) -> DataFrame:
        return get_latest_prices(
            self.stores.warehouse.read(PRICE_TABLE, PRICE_SCHEMA)
        ).drop("stored_versions")


class FinalPrices(Stream):
    """Appends each window once, after the watermark closes it. Open windows remain in checkpointed state."""

    name = "final_prices"

    def transform(self, topics: TopicSource) -> DataFrame:
        return compute_window_prices(
            filter_valid_event_time(read_parsed_stream(topics, RIDES))
        )

    def store(self, batch: MicroBatch) -> None:
        self.stores.append_to(
            WAREHOUSE, self.name, batch.rows, batch.size, batch.load_id
        )

    def stored(self) -> DataFrame:
        return self.stores.warehouse.read(self.name, PRICE_SCHEMA)


class PriceAlerts(Stream):
    """Appends an alert for each closed window whose multiplier differs from the previous window's.

    Ride counts for closed windows are persisted to a table so that any later batch or run can look up the
    previous window.
    """

    name = "price_alerts"

    def __init__(self, stores: Stores):
        super().__init__(stores)
        self.closed = stores.table(
            "closed_windows",
            "window_end TIMESTAMP, rides BIGINT, end_date DATE",
            ["end_date"],
        )
        self.alerts = stores.table(
            self.name,
            "window_start TIMESTAMP, ride_count BIGINT, previous_multiplier DOUBLE, surge_multiplier DOUBLE, "
            "direction STRING",
        )

    def transform(self, topics: TopicSource) -> DataFrame:
        # The price can also drop in an empty window. To emit those, each pricing window is computed as the
        # second half of a sliding window twice as long, which messages in the previous window also create.
        # The two halves are distinguished by window number: one is even and the other odd.
        def count_rides_if(condition: Column) -> Column:
            return F.count(F.when(condition, F.col("ride_id")))

        sliding_windows = aggregate_by_window(
            filter_valid_event_time(read_parsed_stream(topics, RIDES)),
            count_rides_if(_in_even_window("event_time")).alias("even_rides"),
            count_rides_if(~_in_even_window("event_time")).alias("odd_rides"),
            seconds=2 * WINDOW_SECONDS,
            slide_seconds=WINDOW_SECONDS,
        )
        second_halves = sliding_windows.withColumn(
            "window_start", add_seconds("window_start", WINDOW_SECONDS)
        )
        ride_count = F.when(
            _in_even_window("window_start"), F.col("even_rides")
        ).otherwise(F.col("odd_rides"))
        return second_halves.select(
            "window_start", "window_end", ride_count.alias("ride_count")
        )

    def store(self, batch: MicroBatch) -> None:
        counts = coalesce_for_write(batch.rows, batch.size).select(
            "window_end", F.col("ride_count").alias("rides")
        )
        self.closed.append(
            counts.withColumn("end_date", utc_date("window_end")), batch.load_id
        )

        start_dates = batch.rows.select(utc_date("window_start").alias("end_date"))
        prev_windows = self.closed.read(
            self.closed.touched_by(start_dates)
        ).withColumnRenamed("window_end", "window_start")
        prev_multiplier = surge_multiplier(F.zeroifnull("rides"))
        multiplier = surge_multiplier("ride_count")
        changes = (
            batch.rows.join(prev_windows, "window_start", "left")
            .where(multiplier != prev_multiplier)
            .select(
                "window_start",
                "ride_count",
                prev_multiplier.alias("previous_multiplier"),
                multiplier.alias("surge_multiplier"),
                F.when(multiplier > prev_multiplier, "up")
                .otherwise("down")
                .alias("direction"),
            )
        )
        self.alerts.append(repartition_for_write(changes, batch.size), batch.load_id)

    def stored(self) -> DataFrame:
        return self.alerts.read()


def _in_even_window(time_col: str) -> Column:
    return slot_number(time_col, WINDOW_SECONDS) % 2 == 0


def surge_pricing_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Price each two-minute window by its ride request count and return the latest price per window.

    Any request with a ride ID and a parseable timestamp is counted, valid or not. Nothing in the initial backlog is
    dropped as late; after that, a window closes once event time is 30 seconds past its end.
    """
    return SurgePricing(Stores.open(spark, out_dir)).catch_up(data_dir)


def surge_closed_windows_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return final prices for billing. Each window is emitted once, after the watermark closes it.

    A window closes once any ride's event time is 30 seconds past the window's end. Open windows are not returned.
    """
    return FinalPrices(Stores.open(spark, out_dir)).catch_up(data_dir)


def surge_change_alerts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return an alert for each closed window in which the price changed, including empty windows.

    An empty window has the base price, so the end of a surge also triggers an alert.
    """
    return PriceAlerts(Stores.open(spark, out_dir)).catch_up(data_dir)
