"""Dashboard datasets built from unvalidated ride and driver records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.operators.ordering import with_row_number
from curbflow.operators.parsing import with_event_time
from curbflow.operators.surge import with_price
from curbflow.operators.validation import accepted
from curbflow.operators.zones import demand_sort_order
from curbflow.settings import NORMAL_MULTIPLIER
from curbflow.sources.feeds import DRIVERS, RIDES


def total_rides(rides: DataFrame) -> DataFrame:
    """Return the number of accepted rides as a single row."""
    return accepted(rides, RIDES).agg(F.count("*").alias("total_rides"))


def build_current_surge(window_counts: DataFrame) -> DataFrame:
    """Compare the latest window's surge multiplier with the normal multiplier."""
    target = F.lit(NORMAL_MULTIPLIER)
    latest = with_price(window_counts.orderBy(F.desc("window_start")).limit(1))
    return latest.withColumns(
        {
            "target_multiplier": target,
            "above_target": F.col("surge_multiplier") - target,
        }
    )


def build_status_shares(reports: DataFrame) -> DataFrame:
    """Compute the count and share of accepted reports for each of the three statuses."""
    counts = (
        accepted(reports, DRIVERS)
        .groupBy("status")
        .agg(F.count("*").alias("report_count"))
    )
    return counts.withColumn(
        "share",
        F.col("report_count") / F.sum("report_count").over(Window.partitionBy()),
    )


def build_demand_trend(window_counts: DataFrame) -> DataFrame:
    """Return ride counts per window as a time series of numbered points."""
    numbered = with_row_number(window_counts, "point_no", ["window_start"])
    return numbered.select("point_no", "window_start", "window_end", "ride_count")


def build_top_zones(zone_demand: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` zones by demand, with their rank."""
    sort_order = demand_sort_order()
    rank = F.row_number().over(Window.orderBy(*sort_order)).cast("bigint")
    return (
        zone_demand.orderBy(*sort_order)
        .limit(limit)
        .select(rank.alias("demand_rank"), "*")
    )


def build_zone_map(zone_demand: DataFrame) -> DataFrame:
    """Return the zones with non-null centre coordinates for plotting."""
    has_coordinates = F.isnotnull("zone_center_lat") & F.isnotnull("zone_center_long")
    return zone_demand.where(has_coordinates).drop("recommendation")


def build_latest_rides(rides: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` accepted rides by event time, with row numbers."""
    sort_order = [
        F.desc_nulls_last("event_time"),
        F.desc("ride_id"),
        F.desc("message_id"),
    ]
    latest = with_event_time(accepted(rides, RIDES)).orderBy(*sort_order).limit(limit)
    return latest.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("row_no"),
        *RIDES.fields,
        "event_time"
    )
