"""Jobs that analyze driver activity: status history, utilization and trips."""

from pyspark.sql import DataFrame, SparkSession

from curbflow.operators import tracks, trips
from curbflow.operators.waits import compute_wait_curves
from curbflow.plans.inputs import read_clean_records
from curbflow.sinks.parquet import publish_table
from curbflow.sources.feeds import DRIVERS
from curbflow.workspace import resolve_output_dir


def driver_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each driver's status history as contiguous, non-overlapping validity periods (SCD Type 2).

    A period lasts until the driver reports a different status, regardless of reporting gaps. The latest period is
    open-ended and flagged ``is_current``.
    """
    history = tracks.build_status_history(read_clean_records(spark, data_dir, DRIVERS))
    return publish_table(
        history, f"{resolve_output_dir(spark, out_dir)}/driver_status_history"
    )


def driver_utilization_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute available, on-trip and offline time per driver and day, and the share of working time spent on trips.

    A reported status applies until the driver's next report, capped at five minutes. Its duration is attributed to
    the report's event date.
    """
    return tracks.compute_daily_utilization(
        read_clean_records(spark, data_dir, DRIVERS)
    )


def fleet_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drivers by status every two minutes, based on reports from the preceding five minutes."""
    return tracks.build_status_timeline(read_clean_records(spark, data_dir, DRIVERS))


def driver_gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that pass validation but imply a speed above 150 km/h.

    Each report is compared with the driver's previous report. Isolated jumps suggest a bad GPS fix, while frequent
    jumps suggest a shared login.
    """
    return tracks.detect_gps_jumps(read_clean_records(spark, data_dir, DRIVERS))


def driver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize position reports into trips with their times, zones, and driven and straight-line distances.

    A trip is two or more consecutive ``on_trip`` reports. It ends at a status change, a reporting gap of more than
    five minutes or a GPS jump.
    """
    return trips.build_trips(read_clean_records(spark, data_dir, DRIVERS))


def trip_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts, distances and durations by origin and destination zone.

    Returns one row per origin-destination pair with at least one trip. ``origin_share`` is the pair's share of all
    trips from that origin.
    """
    return trips.aggregate_zone_flows(driver_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest travel times between zones, using median trip durations as edge weights.

    ``direct_seconds`` is the duration of direct trips between the pair, if any. Ties are broken by the fewest
    edges. Unreachable pairs are omitted.
    """
    return trips.compute_shortest_paths(trip_zone_flows(spark, data_dir))


def zone_driver_wait_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of available drivers still waiting for a trip, by zone and minutes waited.

    Uses the Kaplan-Meier estimator. Waits that end in a sign-off or a reporting gap are right-censored.
    """
    return compute_wait_curves(read_clean_records(spark, data_dir, DRIVERS))
