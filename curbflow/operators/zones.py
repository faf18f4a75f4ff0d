"""Ride demand and ranking per zone. Records outside the service area or without a position also form zones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.bands import recommendation
from curbflow.functions.clock import slot_end
from curbflow.functions.grid import CELL, ZONE, cell_columns, zone_columns
from curbflow.operators.ordering import with_row_number
from curbflow.settings import (
    RECOMMENDATION_BANDS,
    HOUR,
    ZONE_DEGREES,
    RecommendationBand,
)
from curbflow.sources.feeds import RIDES, Feed
from curbflow.workspace import materialize

ZONE_TABLE = "fact_zone_demand"
ZONE_SCHEMA = "zone_id STRING, zone_center_lat DOUBLE, zone_center_long DOUBLE, ride_demand BIGINT, recommendation STRING"
DEMAND_COLUMNS = (*ZONE, "ride_demand", "recommendation")


def with_cell(
    records: DataFrame, feed: Feed = RIDES, degrees: float = ZONE_DEGREES
) -> DataFrame:
    """Add ``lat_cell`` and ``long_cell`` for the position of each record."""
    return records.withColumns(cell_columns(feed.lat, feed.long, degrees))


def compute_zone_demand(
    rides: DataFrame,
    degrees: float = ZONE_DEGREES,
    bands: Sequence[RecommendationBand] = RECOMMENDATION_BANDS,
) -> DataFrame:
    """Compute each zone's all-time ride count and recommendation, for batch or streaming input."""
    return (
        with_cell(rides, degrees=degrees)
        .groupBy(*CELL)
        .agg(F.count("ride_id").alias("ride_demand"))
        .withColumns(
            {
                **zone_columns(degrees),
                "recommendation": recommendation("ride_demand", bands),
            }
        )
        .select(*DEMAND_COLUMNS)
    )


def demand_sort_order() -> list[Column]:
    """Return the sort order for ranking zones by demand.

    Latitude is the final tiebreaker because two zones that each lack a different coordinate can share an id.
    """
    return [
        F.desc("ride_demand"),
        F.asc("zone_id"),
        F.asc_nulls_first("zone_center_lat"),
    ]


def rank_zones(
    zones: DataFrame, *partition_by: str, known_rows: int | None = None
) -> DataFrame:
    """Assign each zone a ``demand_rank``. Invalid positions make zone cardinality unbounded."""
    ranked = with_row_number(
        zones, "demand_rank", demand_sort_order(), partition_by, known_rows=known_rows
    )
    return ranked.select(*partition_by, "demand_rank", *DEMAND_COLUMNS)


def current_zones(snapshots: DataFrame) -> DataFrame:
    """Return the latest row per zone from an append-only snapshot table, with its ``stored_versions`` count.

    Demand never decreases, so the highest demand identifies the latest row even without a version column.
    """
    return (
        snapshots.groupBy(*ZONE)
        .agg(
            F.max(F.struct("ride_demand", "recommendation")).alias("newest"),
            F.count("*").alias("stored_versions"),
        )
        .select(*ZONE, "newest.*", "stored_versions")
    )


def build_hourly_snapshots(rides: DataFrame) -> DataFrame:
    """Snapshot the cumulative demand of all zones seen so far, at the end of each hour in which a record arrived.

    A zone's total is valid until its next change, so totals are forward-filled by exploding each change
    rather than by cross joining zones with hours.
    """
    hourly_counts = materialize(
        with_cell(rides)
        .groupBy(slot_end("received_at", HOUR).alias("snapshot_end"), *CELL)
        .agg(F.count("ride_id").alias("rides"))
    )
    # One row per hour. Numbering back from the latest snapshot (age 1) gives every zone's forward fill a known end.
    age = F.row_number().over(Window.orderBy(F.desc("snapshot_end")))
    calendar = hourly_counts.select("snapshot_end").distinct().withColumn("age", age)
    zone_window = Window.partitionBy(*CELL).orderBy(F.desc("age"))
    running_totals = hourly_counts.join(calendar, "snapshot_end").withColumns(
        {
            "ride_demand": F.sum("rides").over(zone_window),
            "holds_to_age": F.lead("age", default=0).over(zone_window) + 1,
        }
    )
    return (
        running_totals.withColumns(
            {**zone_columns(), "recommendation": recommendation("ride_demand")}
        )
        .select(
            *DEMAND_COLUMNS, F.explode(F.sequence("holds_to_age", "age")).alias("age")
        )
        .join(calendar, "age")
        .select("snapshot_end", *DEMAND_COLUMNS)
    )
