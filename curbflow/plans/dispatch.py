"""Jobs that match ride demand with available drivers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.grid import zone_id
from curbflow.operators import supply
from curbflow.operators.assignment import assign_drivers
from curbflow.plans.inputs import read_clean_records
from curbflow.sinks.parquet import publish_table
from curbflow.sources.feeds import DRIVERS, RIDES
from curbflow.workspace import materialize, resolve_output_dir


def _read_rides_and_reports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_clean_records(spark, data_dir, RIDES), read_clean_records(
        spark, data_dir, DRIVERS
    )


def zone_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rides with available drivers per zone and two-minute window to identify shortages.

    A driver is counted in the zone of their latest report in the window if its status is available. A negative
    ``shortage`` means a driver surplus.
    """
    return supply.compute_supply_demand(
        *_read_rides_and_reports(spark, data_dir)
    ).select(
        "window_start",
        zone_id().alias("zone_id"),
        "ride_count",
        "free_drivers",
        "shortage",
        F.try_divide("ride_count", "free_drivers").alias("rides_per_driver"),
    )


def driver_zone_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the hour's busiest zone within one grid step to each driver available at the end of that hour.

    Ties go to the driver's current zone.
    """
    return supply.recommend_nearby_zones(*_read_rides_and_reports(spark, data_dir))


def ride_driver_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rides to available drivers one-to-one within each window, nearest first and up to 2 km apart.

    Each valid ride message gets one row. Unmatched rides represent unmet demand.
    """
    return assign_drivers(*_read_rides_and_reports(spark, data_dir))


def fleet_rebalancing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Plan minimum-distance moves of surplus drivers to zones with a shortage; return each window's totals.

    The individual moves are written to ``rebalancing_moves``.
    """
    plans = materialize(
        supply.build_rebalancing_plans(
            supply.compute_supply_demand(*_read_rides_and_reports(spark, data_dir))
        )
    )
    publish_table(
        supply.explode_plan_moves(plans),
        f"{resolve_output_dir(spark, out_dir)}/rebalancing_moves",
    )
    return supply.summarize_plans(plans)
