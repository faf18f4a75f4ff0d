"""Jobs that analyse ride demand by zone and time."""

from pyspark.sql import DataFrame, SparkSession

from curbflow.functions.grid import CELL, zone_columns
from curbflow.operators import backtest, demand, regions, zones
from curbflow.plans.inputs import (
    read_topic_records,
    read_clean_records,
    read_valid_records,
)
from curbflow.sinks.parquet import publish_table
from curbflow.sinks.stores import Stores
from curbflow.sources.feeds import RIDES
from curbflow.sources.tables import read_archive
from curbflow.workspace import resolve_output_dir


def zone_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a grid cell, zone ID and zone centre to every archived ride, including invalid rides.

    A missing or out-of-range coordinate yields a null cell and centre, and is omitted from the zone ID.
    """
    cells_df = zones.with_cell(read_archive(spark, data_dir, RIDES)).select(
        "message_id", *CELL
    )
    return cells_df.withColumns(zone_columns())


def zone_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all zones in the archive by demand and add a driver recommendation."""
    return zones.rank_zones(
        zones.compute_zone_demand(read_archive(spark, data_dir, RIDES))
    )


def zone_snapshot_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the topic's cumulative zone ranking at the end of each hour that has messages.

    Hours are based on arrival time. Each snapshot lists every zone seen so far, including unchanged zones.
    """
    return zones.rank_zones(
        zones.build_hourly_snapshots(read_topic_records(spark, data_dir, RIDES)),
        "snapshot_end",
    )


def zone_advice_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest zone recommendations against subsequent rides, using long and short lookback periods.

    All archived records with a ride ID are counted by arrival time. For each two-minute window and ``lookback``,
    ``top_rides`` counts rides in the ten zones with the highest past demand, and ``best_rides`` counts those in
    the window's own ten busiest zones. A zone is recommended once it has at least five past rides;
    ``empty_advised_zones`` counts recommended zones that had no rides in the window.
    """
    return backtest.backtest_recommendations(read_archive(spark, data_dir, RIDES))


def publish_current_zones(stores: Stores) -> DataFrame:
    """Deduplicate the warehouse's zone snapshots to one row per zone and publish them as ``current_zones``."""
    snapshots_df = stores.warehouse.read(zones.ZONE_TABLE, zones.ZONE_SCHEMA)
    return publish_table(
        zones.current_zones(snapshots_df), f"{stores.root}/current_zones"
    )


def demand_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's average demand by weekday and hour and flag its peak, for shift planning.

    ``mean_rides`` averages over the dates of that weekday with a valid ride anywhere in the service area.
    Monday is 1.
    """
    return demand.weekly_profile(read_clean_records(spark, data_dir, RIDES))


def zone_grid_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides and riders per grid cell at five zoom levels, from half a kilometre to district size.

    Only valid rides are counted. Level 2 matches the standard zones, and ``parent_share`` is a cell's share of
    the rides in its parent cell.
    """
    return demand.grid_pyramid(read_valid_records(spark, data_dir, RIDES))


def zone_hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score daily demand in each zone and its neighbours against the service area, normalized for daily volume.

    All 256 zones are scored, including empty ones. A zone with a z-score of at least 1.96 is a hotspot.
    """
    return demand.hotspot_scores(read_clean_records(spark, data_dir, RIDES))


def zone_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a zone's ride count is far above or below its baseline for that hour of day.

    The baseline is the median over all dates with a valid ride, counting hours without rides as 0.
    """
    return demand.detect_anomalies(read_clean_records(spark, data_dir, RIDES))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions of dense demand as connected components in space and time, ignoring zone boundaries.

    A cell spans half a kilometre and ten minutes, and is dense if it has at least three valid rides. Adjacent
    dense cells are connected, including diagonally. A region is identified by its first cell and centred on the
    centroid of its pickups.
    """
    return regions.find_dense_regions(read_clean_records(spark, data_dir, RIDES))


def zone_map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample up to twenty pickups per zone, each weighted by the number of rides it represents.

    Stratifying by zone lets the map show individual rides in both quiet and busy zones. The sample is deterministic.
    """
    return demand.sample_per_zone(read_valid_records(spark, data_dir, RIDES))


def approx_zone_riders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a compact rider sketch per zone and day, then roll the sketches up to estimate distinct riders.

    Totals across zones or dates are labelled ``all``. Ride counts are exact; rider estimates are typically within
    one percent.
    """
    sketches_df = demand.rider_sketches(read_clean_records(spark, data_dir, RIDES))
    return demand.rollup_rider_totals(
        publish_table(
            sketches_df, f"{resolve_output_dir(spark, out_dir)}/rider_sketches"
        )
    )


def rider_repeat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of distinct requests from one rider at most five minutes apart, a sign of unmet demand.

    Resent and amended requests are deduplicated to their earliest event time.
    """
    return demand.find_request_bursts(read_clean_records(spark, data_dir, RIDES))
