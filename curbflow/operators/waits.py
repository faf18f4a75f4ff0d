"""Survival analysis of how long available drivers wait for a trip."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.clock import MICROS_PER_SECOND, micros_between
from curbflow.functions.grid import zone_at
from curbflow.operators.runs import collapse_runs
from curbflow.operators.tracks import STATUS_CODES, tracks
from curbflow.settings import MINUTE, REPORT_TTL_SECONDS


def build_wait_periods(reports: DataFrame) -> DataFrame:
    """Sessionize consecutive ``available`` reports into wait periods.

    Each row has the starting zone, the duration in minutes (rounded up) and whether the wait ended in a trip.
    """

    def link_same_wait(
        earlier: Mapping[str, Column], later: Mapping[str, Column]
    ) -> Column:
        within_ttl = (
            micros_between(earlier["event_time"], later["event_time"])
            <= REPORT_TTL_SECONDS * MICROS_PER_SECOND
        )
        is_waiting = (earlier["status_no"] == STATUS_CODES["available"]) & (
            later["status_no"] != STATUS_CODES["offline"]
        )
        return F.when(within_ttl & is_waiting, 0)

    runs = collapse_runs(
        tracks(reports),
        "driver_id",
        ["status_no", "driver_lat", "driver_long"],
        link_same_wait,
    )
    return runs.where(F.col("first_status_no") == STATUS_CODES["available"]).select(
        zone_at("first_driver_lat", "first_driver_long").alias("zone_id"),
        F.ceil(
            micros_between("first_event_time", "last_event_time")
            / (MINUTE * MICROS_PER_SECOND)
        ).alias("wait_minutes"),
        (F.col("last_status_no") == STATUS_CODES["on_trip"]).alias("hired"),
    )


def compute_wait_curves(reports: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of drivers still waiting, per zone and wait duration."""
    outcome_counts = F.count_if("hired").alias("hired_waits"), F.count_if(
        ~F.col("hired")
    ).alias("censored_waits")
    zone_window = Window.partitionBy("zone_id")
    at_risk = F.sum(F.col("hired_waits") + F.col("censored_waits")).over(
        zone_window.orderBy(F.desc("wait_minutes"))
    )
    survival_prob = F.product(1 - F.col("hired_waits") / F.col("waits_at_risk")).over(
        zone_window.orderBy("wait_minutes")
    )
    return (
        build_wait_periods(reports)
        .groupBy("zone_id", "wait_minutes")
        .agg(*outcome_counts)
        .select(
            "zone_id",
            "wait_minutes",
            at_risk.alias("waits_at_risk"),
            "hired_waits",
            "censored_waits",
        )
        .withColumn("still_waiting", survival_prob)
    )
