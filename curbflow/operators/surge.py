"""City-wide surge pricing per window. All inputs are unvalidated ride records with an ``event_time``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.bands import pricing_status, surge_multiplier
from curbflow.functions.clock import slot_number, slot_start, utc_hour
from curbflow.functions.columns import sum_if
from curbflow.operators.ordering import with_row_number
from curbflow.operators.validation import is_valid
from curbflow.operators.windows import aggregate_by_window
from curbflow.settings import (
    LATENESS_SECONDS,
    PRICE_BANDS,
    SURGE_MIN_RIDES,
    WINDOW_SECONDS,
    PriceBand,
)
from curbflow.sources.feeds import RIDES

PRICE_TABLE = "fact_surge_pricing"
PRICE_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, ride_count BIGINT, surge_multiplier DOUBLE, pricing_status STRING"


def count_rides_per_window(
    rides: DataFrame,
    seconds: int = WINDOW_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Compute ``ride_count`` per window. A record with a null ride id creates its window but is not counted."""
    return aggregate_by_window(
        rides,
        F.count("ride_id").alias("ride_count"),
        seconds=seconds,
        lateness_seconds=lateness_seconds,
    )


def with_price(
    counts: DataFrame, bands: Sequence[PriceBand] = PRICE_BANDS
) -> DataFrame:
    """Add the surge multiplier and pricing status derived from ``ride_count``."""
    return counts.withColumns(
        {
            "surge_multiplier": surge_multiplier("ride_count", bands),
            "pricing_status": pricing_status("ride_count", bands),
        }
    )


def compute_window_prices(
    rides: DataFrame,
    bands: Sequence[PriceBand] = PRICE_BANDS,
    seconds: int = WINDOW_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Compute the price of every non-empty window, for batch or streaming input."""
    return with_price(count_rides_per_window(rides, seconds, lateness_seconds), bands)


def get_latest_prices(price_history: DataFrame) -> DataFrame:
    """Return the latest row per window from an append-only price table, with its ``stored_versions`` count.

    There is no version column, but ride counts never decrease, so the highest count identifies the latest row.
    """
    latest = F.max(
        F.struct("ride_count", "window_end", "surge_multiplier", "pricing_status")
    )
    fields = ("window_end", "ride_count", "surge_multiplier", "pricing_status")
    return price_history.groupBy("window_start").agg(
        *(latest[field].alias(field) for field in fields),
        F.count("*").alias("stored_versions"),
    )


def filter_newer_prices(price_history: DataFrame, prices: DataFrame) -> DataFrame:
    """Keep the ``prices`` whose window is new to the append-only price table or exceeds its stored ride counts."""
    stored_counts = price_history.groupBy("window_start").agg(
        F.max("ride_count").alias("stored_count")
    )
    is_newer = F.isnull("stored_count") | (F.col("ride_count") > F.col("stored_count"))
    return (
        prices.join(stored_counts, "window_start", "left")
        .where(is_newer)
        .drop("stored_count")
    )


def find_surge_episodes(rides: DataFrame) -> DataFrame:
    """Group consecutive surge windows into episodes and find the peak window of each.

    Uses gaps and islands: within an episode, the difference between a window's slot number and its row number
    among the surge windows is constant.
    """
    surge_windows = count_rides_per_window(rides).where(
        F.col("ride_count") >= SURGE_MIN_RIDES
    )
    return (
        with_row_number(surge_windows, "place", ["window_start"])
        .groupBy(
            (slot_number("window_start", WINDOW_SECONDS) - F.col("place")).alias(
                "episode"
            )
        )
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.count("*").alias("window_count"),
            F.sum("ride_count").alias("ride_count"),
            F.min_by(
                "window_start", F.struct(-F.col("ride_count"), "window_start")
            ).alias("peak_start"),
            surge_multiplier(F.max("ride_count")).alias("peak_multiplier"),
        )
        .drop("episode")
    )


def compute_band_usage(
    rides: DataFrame, percentiles: Sequence[int] = (50, 80, 95)
) -> DataFrame:
    """Compute window counts per price band and exact ride count percentiles for each hour of day.

    The percentiles are derived from a cumulative histogram of the ride counts.
    """
    hour_window = Window.partitionBy("hour_of_day")
    histogram = (
        count_rides_per_window(rides)
        .groupBy(utc_hour("window_start").alias("hour_of_day"), "ride_count")
        .agg(F.count("*").alias("windows"))
        .withColumns(
            {
                "status": pricing_status("ride_count"),
                "so_far": F.sum("windows").over(hour_window.orderBy("ride_count")),
                "in_all": F.sum("windows").over(hour_window),
            }
        )
    )
    agg_exprs = {"window_count": F.sum("windows")}
    for band in PRICE_BANDS:
        agg_exprs[f"{band.status.split()[0].lower()}_windows"] = sum_if(
            F.col("status") == band.status, "windows"
        )
    for percentile in percentiles:
        reaches_percentile = F.col("so_far") * 100 >= F.col("in_all") * percentile
        agg_exprs[f"p{percentile}_rides"] = F.min(
            F.when(reaches_percentile, F.col("ride_count"))
        )
    return histogram.groupBy("hour_of_day").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def compute_validation_impact(rides: DataFrame) -> DataFrame:
    """Compare each window's price from raw records with its price from deduplicated valid rides."""
    valid = is_valid(RIDES)
    counts_per_ride = rides.groupBy(
        slot_start("event_time", WINDOW_SECONDS).alias("window_start"),
        F.when(valid, F.col("ride_id")).alias("clean_ride"),
        F.when(valid, F.col("user_id")).alias("clean_user"),
    ).agg(F.count("ride_id").alias("records"))
    return (
        counts_per_ride.groupBy("window_start")
        .agg(
            F.sum("records").alias("raw_count"),
            F.count("clean_ride").alias("clean_count"),
        )
        .withColumns(
            {
                f"{prefix}_multiplier": surge_multiplier(f"{prefix}_count")
                for prefix in ("raw", "clean")
            }
        )
        .withColumn("overpriced", F.col("raw_multiplier") > F.col("clean_multiplier"))
    )


def compute_ride_quotes(rides: DataFrame) -> DataFrame:
    """Compute each valid message's multiplier at arrival time and the final multiplier of its window."""
    window_start = slot_start("event_time", WINDOW_SECONDS).alias("window_start")
    messages = (
        rides.where(F.isnotnull("ride_id"))
        .select(
            "message_id",
            "ride_id",
            "received_at",
            window_start,
            is_valid(RIDES).alias("valid"),
        )
        .distinct()
    )
    ranked = with_row_number(
        messages,
        "rides_so_far",
        ["received_at", "message_id"],
        ["window_start"],
        "window_rides",
    )
    return ranked.where(F.col("valid")).select(
        "message_id",
        "ride_id",
        "window_start",
        "rides_so_far",
        surge_multiplier("rides_so_far").alias("quoted_multiplier"),
        surge_multiplier("window_rides").alias("final_multiplier"),
    )
