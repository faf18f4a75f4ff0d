"""Spatial and temporal analysis of ride demand.

All inputs must be valid rides. These lie within the service area, which bounds the number of cells, so after
the first aggregation the cost depends on the time range rather than the number of rides.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.clock import (
    slot_number,
    slot_start,
    utc_date,
    utc_hour,
    utc_weekday,
)
from curbflow.functions.columns import sum_if
from curbflow.functions.grid import CELL, neighbour_offsets, zone_id
from curbflow.operators.runs import merge_sessions, build_partial_sessions
from curbflow.operators.zones import with_cell
from curbflow.settings import BURST_GAP_SECONDS, DAY, HOUR, SERVICE_AREA, ZONE_DEGREES
from curbflow.workspace import materialize

LAT_CELLS = range(
    math.floor(SERVICE_AREA.south / ZONE_DEGREES),
    math.floor(SERVICE_AREA.north / ZONE_DEGREES) + 1,
)
LONG_CELLS = range(
    math.floor(SERVICE_AREA.west / ZONE_DEGREES),
    math.floor(SERVICE_AREA.east / ZONE_DEGREES) + 1,
)
CITY_ZONE_COUNT = len(LAT_CELLS) * len(LONG_CELLS)


def _explode_range(numbers: range) -> Column:
    return F.explode(F.sequence(F.lit(numbers[0]), F.lit(numbers[-1])))


def count_rides_per_slot(
    rides: DataFrame, slot_seconds: int, slot_column: str
) -> DataFrame:
    """Return ``ride_count`` per ``zone_id`` and event-time slot, with the slot's start in ``slot_column``."""
    grouped = with_cell(rides).groupBy(
        *CELL, slot_start("event_time", slot_seconds).alias(slot_column)
    )
    return grouped.agg(F.count("*").alias("ride_count")).select(
        zone_id().alias("zone_id"), slot_column, "ride_count"
    )


def weekly_profile(rides: DataFrame) -> DataFrame:
    """Return each zone's ride count, mean per date, share of its total and peak flag, by weekday and hour."""
    hourly = materialize(count_rides_per_slot(rides, HOUR, "hour_start")).withColumns(
        {"weekday": utc_weekday("hour_start"), "hour_of_day": utc_hour("hour_start")}
    )
    dates_per_weekday = hourly.groupBy("weekday").agg(
        F.count_distinct(utc_date("hour_start")).alias("dates")
    )
    by_zone = Window.partitionBy("zone_id")
    rank = F.row_number().over(
        by_zone.orderBy(F.desc("ride_count"), "weekday", "hour_of_day")
    )
    return (
        hourly.groupBy("zone_id", "weekday", "hour_of_day")
        .agg(F.sum("ride_count").alias("ride_count"))
        .join(F.broadcast(dates_per_weekday), "weekday")
        .select(
            "zone_id",
            "weekday",
            "hour_of_day",
            "ride_count",
            (F.col("ride_count") / F.col("dates")).alias("mean_rides"),
            (F.col("ride_count") / F.sum("ride_count").over(by_zone)).alias(
                "zone_share"
            ),
            (rank == 1).alias("is_peak"),
        )
    )


def grid_pyramid(
    rides: DataFrame, finest_degrees: float = 0.005, levels: int = 5
) -> DataFrame:
    """Count rides and exact distinct riders per cell on ``levels`` grids, each twice as coarse as the previous one.

    Doubling a divisor is exact in floating point, so the coarser cells can be derived from the finest one.
    """
    cells_per_side = F.get(F.lit([2**level for level in range(levels)]), "zoom_level")
    by_parent_cell = Window.partitionBy(
        "zoom_level", *(F.shiftright(cell, 1) for cell in CELL)
    )
    parent_share = F.col("ride_count") / F.sum("ride_count").over(by_parent_cell)
    return (
        with_cell(rides, degrees=finest_degrees)
        .groupBy(*CELL, "user_id")
        .agg(F.count("*").alias("rides"))
        .withColumn("zoom_level", _explode_range(range(levels)))
        .groupBy(
            "zoom_level",
            *(F.floor(F.col(cell) / cells_per_side).alias(cell) for cell in CELL),
        )
        .agg(
            F.sum("rides").alias("ride_count"),
            F.count_distinct("user_id").alias("rider_count"),
        )
        .withColumn(
            "parent_share", F.when(F.col("zoom_level") < levels - 1, parent_share)
        )
    )


def hotspot_scores(rides: DataFrame, threshold: float = 1.96) -> DataFrame:
    """Compute the Getis-Ord statistic for every zone and date, over the block of the zone and its neighbours."""
    is_centre = (F.col("lat_step") == 0) & (F.col("long_step") == 0)
    blocks = (
        _dense_daily_zone_counts(rides)
        .select("*", neighbour_offsets())
        .withColumns(
            {
                f"{axis}_cell": F.col(f"{axis}_cell") + F.col(f"{axis}_step")
                for axis in ("lat", "long")
            }
        )
        .where(F.col("lat_cell").between(LAT_CELLS[0], LAT_CELLS[-1]))
        .where(F.col("long_cell").between(LONG_CELLS[0], LONG_CELLS[-1]))
        .groupBy("ride_date", *CELL)
        .agg(
            sum_if(is_centre, "rides").alias("ride_demand"),
            F.sum("rides").alias("block_demand"),
            F.count("*").alias("block_zones"),
        )
    )
    by_date = Window.partitionBy("ride_date")
    block_size = F.col("block_zones")
    excess_demand = F.col("block_demand") - block_size * F.avg("ride_demand").over(
        by_date
    )
    stddev = F.stddev_pop("ride_demand").over(by_date) * F.sqrt(
        block_size * (CITY_ZONE_COUNT - block_size) / (CITY_ZONE_COUNT - 1)
    )
    score = F.try_divide(excess_demand, stddev).alias("hotspot_score")
    scored = blocks.select(
        "ride_date", zone_id().alias("zone_id"), "ride_demand", "block_demand", score
    )
    return scored.withColumn(
        "is_hotspot", (F.col("hotspot_score") >= threshold).eqNullSafe(True)
    )


def _dense_daily_zone_counts(rides: DataFrame) -> DataFrame:
    """Count ``rides`` for every zone in the service area on each date with a ride, zero-filling empty zones."""
    return (
        with_cell(rides)
        .groupBy(utc_date("event_time").alias("ride_date"), *CELL)
        .count()
        .groupBy("ride_date")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(zone_id(), "count"))).alias(
                "town"
            )
        )
        .withColumn("lat_cell", _explode_range(LAT_CELLS))
        .withColumn("long_cell", _explode_range(LONG_CELLS))
        .select(
            "ride_date",
            *CELL,
            F.zeroifnull(F.try_element_at("town", zone_id())).alias("rides"),
        )
    )


def detect_anomalies(rides: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Find hours when a zone is at least ``threshold`` Poisson standard deviations from its hour-of-day median.

    The median covers all dates with a ride in any zone, so a series has at most one entry per date. Empty hours
    are treated as implicit zeros after the counts in descending order. Rows are generated for them only
    where a zero count is anomalous.
    """
    hourly = materialize(count_rides_per_slot(rides, HOUR, "hour_start")).withColumn(
        "day", slot_number("hour_start", DAY)
    )
    all_days = hourly.agg(F.collect_set("day")).scalar()
    series = hourly.groupBy("zone_id", utc_hour("hour_start").alias("hour_of_day")).agg(
        F.map_from_entries(F.collect_list(F.struct("day", "ride_count"))).alias(
            "per_day"
        ),
        F.sort_array(F.collect_list("ride_count"), asc=False).alias("descending"),
    )
    median_high, median_low = (
        F.zeroifnull(F.get("descending", F.shiftright(F.size(all_days) - n, 1)))
        for n in (1, 0)
    )

    def score(ride_count: Column) -> Column:
        return (ride_count - F.col("usual_rides")) / F.sqrt(F.col("usual_rides") + 1)

    days_to_score = F.when(score(F.lit(0)) <= -threshold, all_days).otherwise(
        F.map_keys("per_day")
    )
    return (
        series.withColumn("usual_rides", (median_high + median_low) / 2)
        .withColumn("days", days_to_score)
        .withColumn("day", F.explode("days"))
        .select(
            "zone_id",
            F.timestamp_seconds(F.col("day") * DAY + F.col("hour_of_day") * HOUR).alias(
                "hour_start"
            ),
            F.zeroifnull(F.try_element_at("per_day", "day")).alias("ride_count"),
            "usual_rides",
        )
        .withColumn("score", score(F.col("ride_count")))
        .where(F.abs("score") >= threshold)
    )


def sample_per_zone(rides: DataFrame, sample_size: int = 20) -> DataFrame:
    """Take a deterministic uniform sample of each zone: the ``sample_size`` messages with the lowest hash.

    Spark applies the rank limit in every task before the shuffle, so a busy zone does not cause skew.
    """
    pickup_columns = ("message_id", "pickup_lat", "pickup_long")
    messages = with_cell(rides.select(*pickup_columns).distinct())
    zone_counts = messages.groupBy(*CELL).agg(F.count("*").alias("zone_rides"))
    sample_window = Window.partitionBy(*CELL).orderBy(
        F.xxhash64("message_id"), "message_id"
    )
    weight = F.col("zone_rides") / F.least("zone_rides", F.lit(sample_size))
    return (
        messages.withColumn("sample_no", F.row_number().over(sample_window))
        .where(F.col("sample_no") <= sample_size)
        .join(F.broadcast(zone_counts), list(CELL))
        .select(
            zone_id().alias("zone_id"),
            "sample_no",
            *pickup_columns,
            "zone_rides",
            weight.alias("weight"),
        )
    )


def rider_sketches(rides: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return the ride count and a HyperLogLog sketch of riders (at most 16 KB by default) per zone and date."""
    return (
        with_cell(rides)
        .groupBy(*CELL, utc_date("event_time").alias("ride_date"))
        .agg(
            F.count("*").alias("ride_count"),
            F.hll_sketch_agg("user_id", precision_bits).alias("riders"),
        )
        .select(zone_id().alias("zone_id"), "ride_date", "ride_count", "riders")
    )


def rollup_rider_totals(sketches: DataFrame) -> DataFrame:
    """Return ride counts and estimated riders per zone and date, with totals over ``all`` zones, dates or both."""
    rider_estimate = F.hll_sketch_estimate(F.hll_union_agg("riders"))
    return (
        sketches.withColumn("period", F.col("ride_date").cast("string"))
        .cube("zone_id", "period")
        .agg(
            F.sum("ride_count").alias("ride_count"),
            rider_estimate.alias("rider_estimate"),
        )
        .fillna("all", ["zone_id", "period"])
        .where(F.col("ride_count") > 0)
    )


def find_request_bursts(
    rides: DataFrame, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Find each rider's sessions of two or more distinct requests, each within ``gap_seconds`` of the previous one."""
    requests = rides.groupBy("user_id", "ride_id").agg(
        F.min("event_time").alias("event_time")
    )
    partial_sessions = build_partial_sessions(
        requests, "user_id", gap_seconds, F.count("*").alias("requests")
    )
    return (
        merge_sessions(
            partial_sessions,
            "user_id",
            gap_seconds,
            F.sum("requests").alias("request_count"),
        )
        .where(F.col("request_count") > 1)
        .withColumnsRenamed(
            {"first_time": "first_request", "last_time": "last_request"}
        )
    )
