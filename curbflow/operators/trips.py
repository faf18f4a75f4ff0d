"""Trips reconstructed from position reports, and the zone graph derived from them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.clock import MICROS_PER_SECOND, micros_between, seconds_between
from curbflow.functions.geo import distance_km
from curbflow.functions.grid import zone_at
from curbflow.operators.ordering import with_row_number
from curbflow.operators.runs import collapse_runs
from curbflow.operators.tracks import speed_kmh, tracks
from curbflow.settings import MAX_SPEED_KMH, REPORT_TTL_SECONDS
from curbflow.workspace import materialize, repartition_across_cores

ROUTE_KEY = ("start_zone_id", "end_zone_id")


def build_trips(reports: DataFrame) -> DataFrame:
    """Sessionize reports into trips: two or more consecutive ``on_trip`` reports with no long gap or GPS jump.

    Reports with any other status only act as trip boundaries. They are marked by nulling their position, so the
    status column does not have to be shuffled.
    """
    position_cols = ["driver_lat", "driver_long"]
    masked = reports.withColumns(
        {
            name: F.when(F.col("status") == "on_trip", F.col(name))
            for name in position_cols
        }
    )
    start = ("first_driver_lat", "first_driver_long")
    end = ("last_driver_lat", "last_driver_long")
    return collapse_runs(
        tracks(masked), "driver_id", position_cols, _trip_segment_km, min_rows=2
    ).select(
        "driver_id",
        F.col("first_event_time").alias("start_time"),
        F.col("last_event_time").alias("end_time"),
        zone_at(*start).alias("start_zone_id"),
        zone_at(*end).alias("end_zone_id"),
        F.col("row_count").alias("report_count"),
        F.col("length").alias("distance_km"),
        distance_km(*start, *end).alias("direct_km"),
    )


def _trip_segment_km(
    earlier: Mapping[str, Column], later: Mapping[str, Column]
) -> Column:
    """Return the distance between consecutive reports if both have a position and belong to one trip, else null."""
    times = earlier["event_time"], later["event_time"]
    km = distance_km(
        earlier["driver_lat"],
        earlier["driver_long"],
        later["driver_lat"],
        later["driver_long"],
    )
    is_same_trip = (seconds_between(*times) <= REPORT_TTL_SECONDS) & (
        speed_kmh(km, *times) <= MAX_SPEED_KMH
    )
    return F.when(is_same_trip, km)


def aggregate_zone_flows(trips: DataFrame) -> DataFrame:
    """Compute trip and driver counts, mean distance and exact median duration per origin-destination pair.

    The median is selected by rank to avoid collecting all durations of a hot key in a single task.
    """
    micros = micros_between("start_time", "end_time").alias("micros")
    # Materialize because ranking scans its input twice, the first time to choose bucket boundaries.
    durations = materialize(
        trips.select(*ROUTE_KEY, "driver_id", "start_time", "distance_km", micros)
    )
    is_median_row = (2 * F.col("place") - F.col("route_trips")).between(0, 2)
    trips_from_zone = F.sum("trip_count").over(Window.partitionBy("start_zone_id"))
    return (
        with_row_number(
            durations,
            "place",
            ["micros", "driver_id", "start_time"],
            ROUTE_KEY,
            "route_trips",
        )
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("trip_count"),
            F.count_distinct("driver_id").alias("driver_count"),
            F.avg("distance_km").alias("mean_km"),
            (F.avg(F.when(is_median_row, F.col("micros"))) / MICROS_PER_SECOND).alias(
                "median_seconds"
            ),
        )
        .withColumn("origin_share", F.col("trip_count") / trips_from_zone)
    )


def compute_shortest_paths(flows: DataFrame) -> DataFrame:
    """Compute the shortest travel time between all pairs of connected zones using path doubling.

    A shortest path of more than n edges has a shortest path of exactly n as its prefix, so only those are extended,
    and iteration stops when there are none. The service area's 256 zones bound this to eight iterations and
    65,536 paths.
    """
    edges = flows.where(F.col("start_zone_id") != F.col("end_zone_id"))
    seconds = F.ceil("median_seconds")
    cost_cols = (
        seconds.alias("travel_seconds"),
        F.lit(1).alias("link_count"),
        seconds.alias("direct_seconds"),
    )
    paths = materialize(edges.select(*ROUTE_KEY, *cost_cols))
    length = 1
    while not paths.where(F.col("link_count") == length).isEmpty():
        paths = materialize(_extend_paths(paths, length))
        length *= 2
    return paths


def _extend_paths(paths: DataFrame, length: int) -> DataFrame:
    """Extend the shortest paths of up to ``length`` edges to those of up to ``2 * length`` edges."""
    prefixes = paths.where(F.col("link_count") == length).select(
        "start_zone_id",
        F.col("end_zone_id").alias("via"),
        F.col("travel_seconds").alias("head_seconds"),
    )
    extended_paths = (
        repartition_across_cores(prefixes, "start_zone_id")
        .join(F.broadcast(paths.withColumnRenamed("start_zone_id", "via")), "via")
        .where(F.col("start_zone_id") != F.col("end_zone_id"))
        .select(
            *ROUTE_KEY,
            (F.col("head_seconds") + F.col("travel_seconds")).alias("travel_seconds"),
            (F.col("link_count") + length).alias("link_count"),
        )
    )
    by_time_then_hops = F.col("travel_seconds") * (2 * length) + F.col("link_count")
    return (
        paths.unionByName(extended_paths, allowMissingColumns=True)
        .groupBy(*ROUTE_KEY)
        .agg(
            F.min("travel_seconds").alias("travel_seconds"),
            F.min_by("link_count", by_time_then_hops).alias("link_count"),
            F.min("direct_seconds").alias("direct_seconds"),
        )
    )
