"""Driver activity derived from position reports. Inputs are valid reports with an ``event_time``.

A driver's track is deduplicated to one report per timestamp, keeping the highest ``message_id``.
Order-dependent operations split a skewed driver id (one login shared by many cars) into time buckets.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    slot_start,
    utc_date,
)
from curbflow.functions.columns import ColumnOrName, sum_if
from curbflow.functions.geo import distance_km
from curbflow.operators.ordering import with_next, with_previous
from curbflow.operators.runs import collapse_runs
from curbflow.settings import (
    DRIVER_STATUSES,
    HOUR,
    MAX_SPEED_KMH,
    REPORT_TTL_SECONDS,
    WINDOW_SECONDS,
)

# Tracks encode status as an integer: Spark uses hash aggregation for numbers but falls back to sorting for strings.
STATUS_CODES = {status: code for code, status in enumerate(DRIVER_STATUSES)}


def latest_report(*columns: ColumnOrName) -> Column:
    """Aggregate reports to a struct of the latest report's ``event_time``, ``message_id`` and ``columns``."""
    return F.max(F.struct("event_time", "message_id", *columns))


def tracks(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by driver and event time, returning each one's position and ``status_no``."""
    status_code = F.coalesce(
        *(
            F.when(F.col("status") == status, code)
            for status, code in STATUS_CODES.items()
        )
    )
    return reports.groupBy("driver_id", "event_time").agg(
        F.max("message_id").alias("message_id"),
        F.max_by("driver_lat", "message_id").alias("driver_lat"),
        F.max_by("driver_long", "message_id").alias("driver_long"),
        F.max_by(status_code, "message_id").alias("status_no"),
    )


def free_drivers(reports: DataFrame, slot_seconds: int, slot_col: str) -> DataFrame:
    """Return the drivers whose latest status in each time slot is available, with their positions.

    ``slot_col`` names the output column that holds the slot's start time.
    """
    is_available = (F.col("status") == "available").alias("is_free")
    return (
        reports.groupBy(
            "driver_id", slot_start("event_time", slot_seconds).alias(slot_col)
        )
        .agg(latest_report(is_available, "driver_lat", "driver_long").alias("last"))
        .where(F.col("last.is_free"))
        .select("driver_id", slot_col, "last.driver_lat", "last.driver_long")
    )


def speed_kmh(km: Column, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Compute the average speed over a distance between two distinct timestamps."""
    return km / (seconds_between(start, end) / HOUR)


def detect_gps_jumps(
    reports: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Return the track reports whose implied speed since the previous report exceeds ``max_speed_kmh``."""
    lag_cols = {
        "previous_time": "event_time",
        "previous_lat": "driver_lat",
        "previous_long": "driver_long",
    }
    return (
        with_previous(tracks(reports), "driver_id", "event_time", lag_cols)
        .withColumn(
            "distance_km",
            distance_km("previous_lat", "previous_long", "driver_lat", "driver_long"),
        )
        .withColumn(
            "speed_kmh", speed_kmh(F.col("distance_km"), "previous_time", "event_time")
        )
        .where(F.col("speed_kmh") > max_speed_kmh)
        .select(
            "driver_id",
            "event_time",
            "message_id",
            "previous_time",
            "distance_km",
            "speed_kmh",
        )
    )


def build_status_history(reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history, with each row valid until the driver's next status change."""

    def link_same_status(
        earlier: Mapping[str, Column], later: Mapping[str, Column]
    ) -> Column:
        return F.when(earlier["status_no"] == later["status_no"], 0)

    return collapse_runs(
        tracks(reports), "driver_id", ["status_no"], link_same_status
    ).select(
        "driver_id",
        F.col("first_event_time").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        F.get(F.lit(list(DRIVER_STATUSES)), "first_status_no").alias("status"),
        F.col("row_count").alias("report_count"),
        F.isnull("next_time").alias("is_current"),
    )


def compute_daily_utilization(
    reports: DataFrame, ttl_seconds: int = REPORT_TTL_SECONDS
) -> DataFrame:
    """Sum seconds per status for each driver and date. A report applies until the next, up to ``ttl_seconds``."""
    duration_micros = F.least(
        F.zeroifnull(micros_between("event_time", "next_time")),
        F.lit(ttl_seconds * MICROS_PER_SECOND),
    )
    seconds_per_status = (
        (sum_if(F.col("status_no") == code, duration_micros) / MICROS_PER_SECOND).alias(
            f"{status}_seconds"
        )
        for status, code in STATUS_CODES.items()
    )
    working_seconds = F.col("available_seconds") + F.col("on_trip_seconds")
    return (
        with_next(
            tracks(reports), "driver_id", "event_time", {"next_time": "event_time"}
        )
        .groupBy("driver_id", utc_date("event_time").alias("work_date"))
        .agg(F.count("*").alias("report_count"), *seconds_per_status)
        .withColumn("utilization", F.try_divide("on_trip_seconds", working_seconds))
    )


def build_status_timeline(
    reports: DataFrame,
    step_seconds: int = WINDOW_SECONDS,
    ttl_seconds: int = REPORT_TTL_SECONDS,
) -> DataFrame:
    """Count drivers by last known status at each time step.

    Each report is exploded to the few steps within its TTL, then the latest report per driver and step is kept.
    """
    step_micros = step_seconds * MICROS_PER_SECOND
    event_micros = F.unix_micros("event_time")
    age_micros = (
        F.pmod(-event_micros, step_micros)
        + F.col("steps_ahead").cast("bigint") * step_micros
    )
    return (
        reports.withColumn(
            "steps_ahead",
            F.explode(F.sequence(F.lit(0), F.lit(ttl_seconds // step_seconds))),
        )
        .where(age_micros <= ttl_seconds * MICROS_PER_SECOND)
        .groupBy(
            "driver_id", F.timestamp_micros(event_micros + age_micros).alias("as_of")
        )
        .agg(latest_report("status")["status"].alias("status"))
        .groupBy("as_of")
        .agg(
            *(
                F.count_if(F.col("status") == status).alias(f"{status}_drivers")
                for status in DRIVER_STATUSES
            )
        )
    )
