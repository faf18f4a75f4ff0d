"""Taxi stand placement using k-means clustering of pickup locations.

MLlib's k-means does not accept initial centroids, and its result depends on partitioning. This implementation of
Lloyd's algorithm initializes from the busiest zones and runs one aggregation over all rides per iteration. To reduce
the number of full passes, it first converges on a pickup histogram, whose size is bounded by the service area.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from curbflow.functions.grid import CELL
from curbflow.operators.zones import with_cell
from curbflow.settings import SERVICE_AREA, ZONE_DEGREES
from curbflow.workspace import create_local_dataframe

Position = tuple[float, float]

STAND_SCHEMA = "stand_no INT, stand_lat DOUBLE, stand_long DOUBLE, ride_count BIGINT, squared_error DOUBLE"

# 8 x 8 bins per zone, or 121 x 121 for the whole service area.
_BINS_PER_SIDE = 8
_MAX_HISTOGRAM_ITERATIONS = 300

# Coordinates are summed as integer microdegrees from the southwest corner, so sums do not depend on row order.
_UNITS_PER_DEGREE = 1_000_000
_ORIGIN = np.array([SERVICE_AREA.south, SERVICE_AREA.west])


def place_stands(
    rides: DataFrame, max_stands: int = 25, tolerance_degrees: float = 0.0005
) -> DataFrame:
    """Cluster valid rides into up to ``max_stands`` stands, each within ``tolerance_degrees`` of its cluster mean."""
    bins = (
        with_cell(rides, degrees=ZONE_DEGREES / _BINS_PER_SIDE)
        .groupBy(*CELL)
        .agg(*_cluster_aggregates())
    )
    histogram = bins.toArrow().to_pandas().sort_values(list(CELL))
    rows = []
    if not histogram.empty:
        initial_stands = _run_kmeans_on_histogram(
            histogram, _busiest_zone_centres(histogram, max_stands)
        )
        stands, clusters = _run_kmeans(rides, initial_stands, tolerance_degrees)
        rows = [
            (row.stand + 1, *stands[row.stand], row.rides, row.squared_error)
            for row in clusters
        ]
    return create_local_dataframe(rides.sparkSession, sorted(rows), STAND_SCHEMA)


def _cluster_aggregates() -> list[Column]:
    """Return aggregates for the ``rides`` count and the summed ``north`` and ``east`` offsets from the origin."""
    offsets = {
        "north": F.col("pickup_lat") - SERVICE_AREA.south,
        "east": F.col("pickup_long") - SERVICE_AREA.west,
    }
    sums = (
        F.sum(F.rint(offset * _UNITS_PER_DEGREE).cast("bigint")).alias(name)
        for name, offset in offsets.items()
    )
    return [F.count("*").alias("rides"), *sums]


def _busiest_zone_centres(histogram: pd.DataFrame, max_zones: int) -> np.ndarray:
    rides_per_zone = histogram.groupby(
        [histogram[cell_col] // _BINS_PER_SIDE for cell_col in CELL]
    )["rides"].sum()
    top_zones = rides_per_zone.sort_values(ascending=False, kind="stable").head(
        max_zones
    )
    return (np.array(top_zones.index.tolist()) + 0.5) * ZONE_DEGREES


def _run_kmeans_on_histogram(
    histogram: pd.DataFrame, stands: np.ndarray
) -> list[Position]:
    """Run Lloyd's algorithm, treating each bin as one point weighted by its ride count."""
    weights = histogram["rides"].to_numpy()
    points = (
        _ORIGIN
        + histogram[["north", "east"]].to_numpy() / weights[:, None] / _UNITS_PER_DEGREE
    )
    prev_labels = None
    for _ in range(_MAX_HISTOGRAM_ITERATIONS):
        labels = (
            (points[:, :1] - stands[:, 0]) ** 2 + (points[:, 1:] - stands[:, 1]) ** 2
        ).argmin(axis=1)
        if np.array_equal(labels, prev_labels):
            break
        for label in np.unique(labels):
            stands[label] = np.average(
                points[labels == label], axis=0, weights=weights[labels == label]
            )
        prev_labels = labels
    return sorted(map(_to_position, stands))


def _run_kmeans(
    rides: DataFrame, stands: list[Position], tolerance: float
) -> tuple[list[Position], list[Row]]:
    """Run Lloyd's algorithm on all rides until every stand is within ``tolerance`` of its cluster mean."""
    while True:
        assigned = _assign_nearest_stand(rides, stands)
        clusters = (
            assigned.groupBy("stand")
            .agg(*_cluster_aggregates(), F.sum("square").alias("squared_error"))
            .collect()
        )
        means = {row.stand: _centroid(row) for row in clusters}
        if len(means) < len(stands):
            # Reseed an empty cluster at the pickup farthest from its assigned stand, which also reduces the error.
            empty_idx = min(set(range(len(stands))).difference(means))
            means[empty_idx] = tuple(
                assigned.agg(
                    F.max(F.struct("square", "pickup_lat", "pickup_long"))
                ).first()[0][1:]
            )
        elif all(math.dist(stands[i], mean) <= tolerance for i, mean in means.items()):
            return stands, clusters
        stands = sorted(means.get(i, position) for i, position in enumerate(stands))


def _assign_nearest_stand(rides: DataFrame, stands: Sequence[Position]) -> DataFrame:
    """Add the nearest stand's index (``stand``) and squared distance (``square``). Ties go to the lowest index."""
    offsets = (
        (F.col("pickup_lat") - lat, F.col("pickup_long") - long) for lat, long in stands
    )
    return (
        rides.withColumn(
            "squares",
            F.array(*(north * north + east * east for north, east in offsets)),
        )
        .withColumn("square", F.array_min("squares"))
        .withColumn("stand", F.array_position("squares", F.col("square")) - 1)
    )


def _centroid(cluster: Row) -> Position:
    return _to_position(
        _ORIGIN
        + np.array([cluster.north, cluster.east]) / cluster.rides / _UNITS_PER_DEGREE
    )


def _to_position(point: np.ndarray) -> Position:
    lat, long = point.round(7).tolist()
    return lat, long
