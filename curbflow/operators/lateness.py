"""Reconstruct from arrival times how the streaming pricing job handled late rides.

The streaming job processes one micro-batch per trigger interval (tick). Each batch drops late rides using the
previous batch's watermark, so a tick's cutoff depends on the rides that arrived at least two ticks earlier.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.bands import surge_multiplier
from curbflow.functions.clock import add_seconds, seconds_between, slot_start
from curbflow.functions.columns import sum_if
from curbflow.operators.joins import LookupTable
from curbflow.operators.ordering import with_running_max
from curbflow.operators.surge import with_price
from curbflow.operators.windows import aggregate_by_window
from curbflow.settings import (
    LATENESS_SECONDS,
    NORMAL_MULTIPLIER,
    SUMMARY_REFRESH_SECONDS,
    WINDOW_SECONDS,
)
from curbflow.workspace import materialize

TRIGGER_SECONDS = SUMMARY_REFRESH_SECONDS


def aggregate_arrivals(rides: DataFrame) -> DataFrame:
    """Count ``messages`` and ``rides`` per tick and window, and add ``clock``, the event time that sets the watermark.

    This is the only aggregation over the raw rides; the other functions in this module build on its result.
    """
    counts = materialize(
        aggregate_by_window(
            rides.withColumn("tick_start", slot_start("received_at", TRIGGER_SECONDS)),
            F.count("*").alias("messages"),
            F.count("ride_id").alias("rides"),
            F.max("event_time").alias("newest"),
            keys=["tick_start"],
        )
    )
    watermark_updates = counts.select(
        add_seconds("tick_start", 2 * TRIGGER_SECONDS).alias("tick_start"), "newest"
    )
    timeline = counts.drop("newest").unionByName(
        watermark_updates, allowMissingColumns=True
    )
    return (
        with_running_max(timeline, "clock", "newest", "tick_start")
        .where(F.isnotnull("messages"))
        .drop("newest")
    )


def _is_dropped(lateness_seconds: Column | int) -> Column:
    """Return whether the watermark has closed the row's window. False in the first ticks, which have no watermark."""
    return (seconds_between("window_end", "clock") >= lateness_seconds).eqNullSafe(True)


def build_update_log(
    arrivals: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Return every version of each window's price, with the tick that published it."""
    running_count = F.sum("rides").over(
        Window.partitionBy("window_start").orderBy("tick_start")
    )
    accepted = arrivals.where(~_is_dropped(lateness_seconds))
    return with_price(
        accepted.select(
            "tick_start",
            "window_start",
            "window_end",
            running_count.alias("ride_count"),
        )
    )


def window_outcomes(
    arrivals: DataFrame, lateness_values: Sequence[int] = (LATENESS_SECONDS,)
) -> DataFrame:
    """Compare published results with results that include late messages, per allowed lateness and window."""
    is_dropped = _is_dropped(F.col("lateness_seconds"))
    return (
        arrivals.withColumn("lateness_seconds", F.explode(F.lit(list(lateness_values))))
        .groupBy("lateness_seconds", "window_start", "window_end")
        .agg(
            sum_if(~is_dropped, "messages").alias("kept_messages"),
            sum_if(is_dropped, "messages").alias("late_messages"),
            F.sum(F.when(~is_dropped, F.col("rides"))).alias("published_count"),
            F.sum("rides").alias("corrected_count"),
        )
        .withColumns(
            {
                f"{kind}_multiplier": surge_multiplier(f"{kind}_count")
                for kind in ("published", "corrected")
            }
        )
    )


def compute_corrections(outcomes: DataFrame) -> DataFrame:
    """Return the windows with dropped messages, with their published and corrected counts and prices."""
    return outcomes.where(F.col("late_messages") > 0).select(
        "window_start",
        "late_messages",
        "published_count",
        "corrected_count",
        "published_multiplier",
        "corrected_multiplier",
        (~F.equal_null("published_multiplier", "corrected_multiplier")).alias(
            "price_changed"
        ),
    )


def find_dropped_rides(
    rides: DataFrame, arrivals: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Return the records that arrived after their window had closed, with their tick and window."""
    join_keys = {
        "tick_start": slot_start("received_at", TRIGGER_SECONDS),
        "window_start": slot_start("event_time", WINDOW_SECONDS),
    }
    closed_windows = arrivals.where(_is_dropped(lateness_seconds)).select(*join_keys)
    return LookupTable(closed_windows, list(join_keys)).joined_to(
        rides.withColumns(join_keys), "left_semi"
    )


def sweep_allowed_lateness(
    arrivals: DataFrame, lateness_values: Sequence[int]
) -> DataFrame:
    """Count the dropped messages and underpriced windows for each allowed lateness value."""
    is_underpriced = F.coalesce(
        "published_multiplier", F.lit(NORMAL_MULTIPLIER)
    ) < F.col("corrected_multiplier")
    totals = (
        window_outcomes(arrivals, lateness_values)
        .groupBy("lateness_seconds")
        .agg(
            F.sum("kept_messages").alias("kept_messages"),
            F.sum("late_messages").alias("dropped_messages"),
            F.count_if(F.col("late_messages") > 0).alias("affected_windows"),
            F.count_if(is_underpriced).alias("underpriced_windows"),
        )
    )
    all_lateness_values = arrivals.sparkSession.tvf.explode(
        F.lit(list(lateness_values))
    ).toDF("lateness_seconds")
    return all_lateness_values.join(totals, "lateness_seconds", "left").fillna(0)
