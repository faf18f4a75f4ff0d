"""Jobs that build each dashboard visual from the archives, and one that publishes all of them from the topics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators import visuals
from curbflow.operators.parsing import filter_valid_event_time
from curbflow.operators.surge import count_rides_per_window
from curbflow.operators.zones import compute_zone_demand
from curbflow.plans.inputs import read_timestamped_records, read_topic_records
from curbflow.sinks.parquet import publish_tables_atomically
from curbflow.sources.feeds import DRIVERS, RIDES
from curbflow.sources.tables import read_archive
from curbflow.workspace import materialize, resolve_output_dir


def dash_total_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted ride requests for the KPI card.

    Duplicate rows are counted, as they are in the fact table.
    """
    return visuals.total_rides(read_archive(spark, data_dir, RIDES))


def dash_current_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest window's multiplier and how far it is above normal, for the KPI card and indicator.

    The latest window is chosen by event time, not arrival time. The result is empty if no timestamp can be parsed.
    """
    return visuals.build_current_surge(
        count_rides_per_window(read_timestamped_records(spark, data_dir, RIDES))
    )


def dash_driver_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted position reports by status for the donut chart.

    This counts reports, not drivers. For drivers by status, see ``fleet_status_timeline``.
    """
    return visuals.build_status_shares(read_archive(spark, data_dir, DRIVERS))


def dash_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ride requests per two-minute window for the line chart.

    As in pricing, both valid and invalid records are counted. Empty windows are omitted.
    """
    return visuals.build_demand_trend(
        count_rides_per_window(read_timestamped_records(spark, data_dir, RIDES))
    )


def dash_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten zones by demand for the bar chart.

    Every record with a ride id is counted, valid or not. Ties are broken by zone id.
    """
    return visuals.build_top_zones(
        compute_zone_demand(read_archive(spark, data_dir, RIDES))
    )


def dash_zone_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's demand and centre coordinates for the map.

    Zones outside the service area are included; zones without a centre are excluded.
    """
    return visuals.build_zone_map(
        compute_zone_demand(read_archive(spark, data_dir, RIDES))
    )


def dash_latest_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest accepted ride requests for the table visual.

    They are ordered by event time, then ride id and message id. Rides with an unparseable timestamp sort last.
    """
    return visuals.build_latest_rides(read_archive(spark, data_dir, RIDES))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all dashboard tables from a single read of the topics, and return one row of headline metrics.

    The tables are replaced atomically, so the visuals always show a consistent snapshot.
    """
    rides = materialize(read_topic_records(spark, data_dir, RIDES).drop("received_at"))
    windows = materialize(count_rides_per_window(filter_valid_event_time(rides)))
    zones = materialize(compute_zone_demand(rides))
    tables = {
        "dash_total_rides": visuals.total_rides(rides),
        "dash_current_surge": visuals.build_current_surge(windows),
        "dash_driver_status": visuals.build_status_shares(
            read_topic_records(spark, data_dir, DRIVERS)
        ),
        "dash_demand_trend": visuals.build_demand_trend(windows),
        "dash_top_zones": visuals.build_top_zones(zones),
        "dash_zone_map": visuals.build_zone_map(zones),
        "dash_latest_rides": visuals.build_latest_rides(rides),
    }
    published = publish_tables_atomically(
        spark, tables, f"{resolve_output_dir(spark, out_dir)}/dashboard"
    )
    metrics = {
        name: published[name].agg(F.struct(*agg_exprs)).scalar()
        for name, agg_exprs in _headline_metrics().items()
    }
    return (
        spark.range(1, numPartitions=1)
        .withColumns(metrics)
        .select(*(f"{name}.*" for name in metrics))
    )


def _headline_metrics() -> dict[str, list[Column]]:
    """Return the aggregate expressions for the headline metrics, keyed by the published table they read."""
    available_share = F.when(F.col("status") == "available", F.col("share"))
    return {
        "dash_total_rides": [F.max("total_rides").alias("total_rides")],
        "dash_current_surge": [
            F.max(name).alias(name) for name in ("window_start", "surge_multiplier")
        ],
        "dash_driver_status": [F.max(available_share).alias("available_share")],
        "dash_demand_trend": [F.count("*").alias("trend_points")],
        "dash_top_zones": [
            F.min_by("zone_id", "demand_rank").alias("top_zone_id"),
            F.max("ride_demand").alias("top_zone_demand"),
        ],
        "dash_zone_map": [F.count("*").alias("map_zones")],
        "dash_latest_rides": [
            F.min_by("ride_id", "row_no").cast("bigint").alias("latest_ride_id")
        ],
    }
