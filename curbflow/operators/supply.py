"""Ride demand versus driver supply. Inputs are valid rides and valid reports with an ``event_time``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.bands import recommendation
from curbflow.functions.clock import slot_start
from curbflow.functions.columns import sum_if
from curbflow.functions.grid import CELL, neighbour_offsets, zone_id
from curbflow.operators import solvers
from curbflow.operators.joins import LookupTable
from curbflow.operators.tracks import free_drivers
from curbflow.operators.zones import with_cell
from curbflow.settings import HOUR, WINDOW_SECONDS
from curbflow.sources.feeds import DRIVERS
from curbflow.workspace import repartition_across_cores

_MOVES_TYPE = "ARRAY<STRUCT<source: INT, target: INT, drivers: BIGINT, steps: INT>>"


def compute_supply_demand(rides: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute ``ride_count``, ``free_drivers`` and their difference, ``shortage``, per window and cell."""
    demand = with_cell(rides).select(
        slot_start("event_time", WINDOW_SECONDS).alias("window_start"), *CELL
    )
    supply = with_cell(
        free_drivers(reports, WINDOW_SECONDS, "window_start"), DRIVERS
    ).select("window_start", *CELL)
    return (
        demand.withColumn("is_ride", F.lit(True))
        .unionByName(supply.withColumn("is_ride", F.lit(False)))
        .groupBy("window_start", *CELL)
        .agg(
            F.count_if("is_ride").alias("ride_count"),
            F.count_if(~F.col("is_ride")).alias("free_drivers"),
        )
        .withColumn("shortage", F.col("ride_count") - F.col("free_drivers"))
    )


def recommend_nearby_zones(rides: DataFrame, reports: DataFrame) -> DataFrame:
    """Recommend the busiest of the current and neighbouring zones to each driver available at the end of an hour.

    Ties go to the driver's current zone, then to the lowest cell index. The recommendation is computed once per
    zone and hour, then joined to the drivers as a lookup table.
    """
    requires_move = (F.col("lat_step") != 0) | (F.col("long_step") != 0)
    target_zones = (
        with_cell(rides)
        .groupBy(slot_start("event_time", HOUR).alias("hour_start"), *CELL)
        .agg(F.count("*").alias("rides"))
        .select("*", neighbour_offsets())
        .withColumn("target", F.struct(-F.col("rides"), requires_move, *CELL, "rides"))
        .withColumns(
            {
                f"{axis}_cell": F.col(f"{axis}_cell") + F.col(f"{axis}_step")
                for axis in ("lat", "long")
            }
        )
        .groupBy("hour_start", *CELL)
        .agg(F.min("target").alias("target"))
    )
    drivers = with_cell(free_drivers(reports, HOUR, "hour_start"), DRIVERS)
    demand = F.zeroifnull("target.rides")
    recommendations = LookupTable(target_zones, ["hour_start", *CELL]).joined_to(
        drivers, "left"
    )
    return recommendations.select(
        "driver_id",
        "hour_start",
        zone_id().alias("zone_id"),
        zone_id(*(F.coalesce(f"target.{cell}", cell) for cell in CELL)).alias(
            "target_zone_id"
        ),
        demand.alias("ride_demand"),
        recommendation(demand).alias("recommendation"),
    )


def build_rebalancing_plans(supply_demand: DataFrame) -> DataFrame:
    """Compute the totals and minimum-cost ``moves`` for each window with both driver shortages and surpluses.

    Each plan solves a transportation problem whose size is bounded by the number of zones in the service area,
    regardless of the number of drivers.
    """
    shortage = F.col("shortage")
    min_cost_moves_udf = solvers.make_solver_udf(solvers.cheapest_moves, _MOVES_TYPE)
    return (
        repartition_across_cores(supply_demand.where(shortage != 0), "window_start")
        .groupBy("window_start")
        .agg(
            sum_if(shortage > 0, shortage).alias("lacking_drivers"),
            sum_if(shortage < 0, -shortage).alias("spare_drivers"),
            F.sort_array(F.collect_list(F.struct(*CELL, "shortage"))).alias("zones"),
        )
        .where(F.least("lacking_drivers", "spare_drivers") > 0)
        .withColumn(
            "moves",
            min_cost_moves_udf("zones.lat_cell", "zones.long_cell", "zones.shortage"),
        )
    )


def explode_plan_moves(plans: DataFrame) -> DataFrame:
    """Explode each plan's moves into one row per window, source zone and target zone."""

    def get_zone_id(index_col: str) -> Column:
        return zone_id(*(F.get("zones", index_col)[cell] for cell in CELL))

    endpoints = get_zone_id("source").alias("from_zone_id"), get_zone_id(
        "target"
    ).alias("to_zone_id")
    return plans.select("window_start", "zones", F.inline("moves")).select(
        "window_start", *endpoints, "drivers", "steps"
    )


def summarize_plans(plans: DataFrame) -> DataFrame:
    """Summarize each window's plan with the number of drivers moved and their total distance in grid steps."""
    zero = F.lit(0).cast("bigint")
    return plans.select(
        "window_start",
        "lacking_drivers",
        "spare_drivers",
        F.aggregate("moves", zero, lambda acc, move: acc + move.drivers).alias(
            "moved_drivers"
        ),
        F.aggregate(
            "moves", zero, lambda acc, move: acc + move.drivers * move.steps
        ).alias("total_steps"),
    )
