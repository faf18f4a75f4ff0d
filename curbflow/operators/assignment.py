"""Greedy one-to-one matching of rides and free drivers per window, nearest pairs first.

Rides and drivers share one schema and are both called *points*. A window that fits in a single task is matched
directly. A larger one is reduced until it fits, without changing the result. This is safe because removing
competitors never worsens a point's match: matching a chunk of one side on its own against all candidates within
the radius gives each of its points a *best-case match*. The reduction uses these properties:

* A point that is unmatched even in the best case cannot affect the result, and is pruned.
* A ride and a driver that are each other's best-case match are a final pair.
* Matching the drivers with the shortest best-case distances as one chunk gives final pairs, up to the first
  distance at which another driver could compete.
* A cluster of points with identical coordinates (a ``crowd``) is matched in id order to candidates in distance
  order, as long as no competitor could be as close to them. This is one join on rank, whatever the cluster size.
* Shorter pairs do not depend on longer ones, so a dense window is processed in passes of increasing radius.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.clock import slot_start
from curbflow.functions.geo import distance_km, rounded_distance_metres
from curbflow.functions.grid import CELL, cell_columns
from curbflow.operators import solvers
from curbflow.operators.joins import LookupTable
from curbflow.operators.nearest import explode_to_nearby_cells
from curbflow.operators.ordering import with_row_number
from curbflow.operators.tracks import free_drivers
from curbflow.settings import PICKUP_RADIUS_METRES, WINDOW_SECONDS
from curbflow.sources.feeds import DRIVERS, RIDES, Feed
from curbflow.workspace import (
    materialize,
    materialize_with_size_stats,
    repartition_across_cores,
)

POINTS_PER_TASK = 100_000

_PAIR_COLUMNS = ["window_start", "message_id", "driver_id", "distance_m"]
_PAIR_ORDER = ["distance_m", "message_id", "driver_id"]
_OUTPUT_COLUMNS = ["message_id", "ride_id", "window_start", "driver_id", "distance_m"]
_TILE_KEY = ["window_start", *CELL]
_COMPONENT_KEY = ["window_start", "crowd"]
_COMPONENTS_PER_PASS = 4
_CHUNK_KEY = ["window_start", "chunk"]
# A tile is slightly wider than twice the radius, so a point's radius overlaps at most four tiles.
_TILE_DEGREES_PER_METRE = 2e-5


def assign_drivers(
    rides: DataFrame,
    reports: DataFrame,
    radius_metres: int = PICKUP_RADIUS_METRES,
    limit: int = POINTS_PER_TASK,
) -> DataFrame:
    """Return one row per ride message with its assigned driver and distance, or nulls if it is unmatched.

    Inputs must be valid records with an ``event_time``. Pairs are selected by distance in whole metres, then
    ``message_id``, then ``driver_id``. ``limit`` is the approximate maximum of points a task handles at once.
    """
    requests = rides.withColumn(
        "window_start", slot_start("event_time", WINDOW_SECONDS)
    )
    drivers = free_drivers(reports, WINDOW_SECONDS, "window_start")
    points = materialize(
        _to_points(requests, RIDES).distinct().unionByName(_to_points(drivers, DRIVERS))
    )
    small, large = _split_by_size(points, limit)
    assigned = _match_groups(small, ["window_start"], radius_metres).select(
        *_OUTPUT_COLUMNS
    )
    if large is None:
        return assigned
    pairs = _match_large_windows(large, radius_metres, limit)
    pending = large.where(F.col("is_ride")).withColumnRenamed("id", "message_id")
    return assigned.unionByName(
        pending.join(pairs, ["window_start", "message_id"], "left").select(
            *_OUTPUT_COLUMNS
        )
    )


def _to_points(df: DataFrame, side: Feed, *extra_columns: str) -> DataFrame:
    """Project rides, drivers or one side of matched pairs onto the shared point schema."""
    is_ride = side is RIDES
    return df.select(
        "window_start",
        *extra_columns,
        F.lit(is_ride).alias("is_ride"),
        F.col("message_id" if is_ride else "driver_id").alias("id"),
        F.col(side.lat).alias("lat"),
        F.col(side.long).alias("long"),
        (F.col("ride_id") if is_ride else F.lit(None)).alias("ride_id"),
    )


def _drop_matched_points(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the points that do not appear in any pair."""
    endpoints = F.stack(
        F.lit(2), F.lit(True), "message_id", F.lit(False), "driver_id"
    ).alias("is_ride", "id")
    matched = pairs.select("window_start", endpoints)
    return materialize(points.join(matched, matched.columns, "left_anti"))


def _split_by_size(points: DataFrame, limit: int) -> tuple[DataFrame, DataFrame | None]:
    """Split points into windows of at most ``limit`` points and oversized windows (``None`` if there are none)."""
    oversized = LookupTable(
        points.groupBy("window_start").count().where(F.col("count") > limit),
        ["window_start"],
    )
    if not oversized.size:
        return points, None
    return oversized.joined_to(points, "left_anti"), oversized.joined_to(
        points, "left_semi"
    )


def _match_groups(
    points: DataFrame, group_keys: Sequence[str], radius: int
) -> DataFrame:
    """Match each group independently, returning one row per ride with its driver, if any. Groups must fit in a task."""

    def collect_sorted_by_id(side_filter: Column) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(side_filter, F.struct("id", "lat", "long", "ride_id"))
            )
        )

    solver_udf = solvers.make_solver_udf(solvers.nearest_first, "ARRAY<INT>")
    pairs = F.zip_with(
        "rides",
        "partners",
        lambda ride, driver_index: F.struct(ride, F.get("drivers", driver_index)),
    )
    return (
        repartition_across_cores(points, *group_keys)
        .groupBy(*group_keys)
        .agg(
            collect_sorted_by_id(F.col("is_ride")).alias("rides"),
            collect_sorted_by_id(~F.col("is_ride")).alias("drivers"),
        )
        .withColumn(
            "partners",
            solver_udf(
                "rides.lat", "rides.long", "drivers.lat", "drivers.long", F.lit(radius)
            ),
        )
        .select(*group_keys, F.inline(pairs).alias("ride", "driver"))
        .select(
            *group_keys,
            F.col("ride.id").alias("message_id"),
            "ride.ride_id",
            F.col("ride.lat").alias("pickup_lat"),
            F.col("ride.long").alias("pickup_long"),
            F.col("driver.id").alias("driver_id"),
            F.col("driver.lat").alias("driver_lat"),
            F.col("driver.long").alias("driver_long"),
            rounded_distance_metres(
                "ride.lat", "ride.long", "driver.lat", "driver.long"
            ).alias("distance_m"),
        )
    )


def _match_large_windows(points: DataFrame, radius: int, limit: int) -> DataFrame:
    """Match in passes of 4x the previous radius (16x the tile area), starting where a tile fits in a task."""
    smaller_side = F.least(F.count_if("is_ride"), F.count_if(~F.col("is_ride"))).alias(
        "size"
    )
    size_ratio = (
        points.groupBy("window_start").agg(smaller_side).agg(F.max("size")).first()[0]
        / limit
    )
    num_reductions = math.ceil(math.log(size_ratio, 16)) if size_ratio > 1 else 0
    matches: list[DataFrame] = []
    for step_radius in sorted(
        {max(radius // 4**step, 1) for step in range(num_reductions + 1)}
    ):
        if matches:
            points = _drop_matched_points(points, matches[-1])
        matches.append(
            materialize(_PartitionedMatcher(step_radius, limit).pairs(points))
        )
    return reduce(DataFrame.unionByName, matches)


@dataclass(frozen=True)
class _PartitionedMatcher:
    """Finds all matches within ``reach`` metres in windows of any size, using groups of about ``limit`` points."""

    reach: int
    limit: int

    @property
    def chunk_size(self) -> int:
        """Points per chunk. A group holds one chunk and four times as many candidates from the other side."""
        return max(self.limit // 5, 1)

    def pairs(self, points: DataFrame) -> DataFrame:
        """Match clusters, prune unmatchable rides, then unmatchable drivers and final pairs, until all windows fit."""
        matches = []
        best_for_rides = None
        clusters_checked = False
        while True:
            small, large = _split_by_size(points, self.limit)
            matches.append(
                _match_groups(small, ["window_start"], self.reach)
                .where(F.isnotnull("driver_id"))
                .select(*_PAIR_COLUMNS)
            )
            if large is None:
                return reduce(DataFrame.unionByName, matches)
            if not clusters_checked:
                clusters_checked = True
                if (pairs := self._crowd_pairs(large)) is not None:
                    matches.append(pairs)
                    points = _drop_matched_points(large, pairs)
                    continue
            rides = large.where(F.col("is_ride"))
            drivers = large.where(~F.col("is_ride"))
            if best_for_rides is None:
                best_for_rides = self._best_cases(rides, drivers, other_side=DRIVERS)
                points = _to_points(best_for_rides, RIDES).unionByName(drivers)
                continue
            best_for_drivers = self._best_cases(drivers, rides, other_side=RIDES)
            mutual = best_for_drivers.select(*_PAIR_COLUMNS).join(
                best_for_rides, _PAIR_COLUMNS, "left_semi"
            )
            matches.append(
                materialize(
                    mutual.unionByName(
                        self._front_pairs(best_for_drivers, rides)
                    ).distinct()
                )
            )
            points = _drop_matched_points(
                rides.unionByName(_to_points(best_for_drivers, DRIVERS)), matches[-1]
            )
            best_for_rides, clusters_checked = None, False

    def _crowd_pairs(self, points: DataFrame) -> DataFrame | None:
        """Return the final pairs of each window's largest clusters, or ``None`` if none exceeds ``chunk_size``."""
        location = F.struct("is_ride", "lat", "long")
        sizes = (
            points.groupBy("window_start", location.alias("spot"))
            .count()
            .where(F.col("count") > self.chunk_size)
        )
        rank = F.row_number().over(
            Window.partitionBy("window_start").orderBy(F.desc("count"), "spot")
        )
        clusters = LookupTable(
            sizes.withColumn("crowd", rank).where(
                F.col("crowd") <= _COMPONENTS_PER_PASS
            ),
            ["window_start"],
        )
        if not clusters.size:
            return None

        coords = "lat", "long", "spot.lat", "spot.long"
        metres = 1000 * distance_km(*coords)
        is_candidate = F.expr("is_ride != spot.is_ride")
        in_cluster = location == F.col("spot")
        distances = clusters.joined_to(points).withColumn(
            "distance_m", rounded_distance_metres(*coords)
        )
        gap = F.min(F.when(~is_candidate & ~in_cluster, metres)).alias("gap")
        distances = LookupTable(
            distances.groupBy(*_COMPONENT_KEY).agg(gap), _COMPONENT_KEY
        ).joined_to(distances)
        # Triangle inequality: with the nearest competitor `gap` away, none is closer to a candidate than gap - metres.
        could_tie = F.col("gap") - metres < F.col("distance_m") + 0.501
        cutoff = F.least(
            F.min(F.when(is_candidate & could_tie, F.col("distance_m"))),
            F.lit(self.reach + 1),
        )
        distances = LookupTable(
            distances.groupBy(*_COMPONENT_KEY).agg(cutoff.alias("contested")),
            _COMPONENT_KEY,
        ).joined_to(distances)
        eligible = distances.where(
            in_cluster | is_candidate & (F.col("distance_m") < F.col("contested"))
        )
        eligible = materialize_with_size_stats(
            eligible.select(*_COMPONENT_KEY, "is_ride", "id", "distance_m")
        )
        pairs = (
            with_row_number(
                eligible, "place", ["distance_m", "id"], [*_COMPONENT_KEY, "is_ride"]
            )
            .groupBy(*_COMPONENT_KEY, "place")
            .agg(
                F.max(F.when(F.col("is_ride"), F.col("id"))).alias("message_id"),
                F.max(F.when(~F.col("is_ride"), F.col("id"))).alias("driver_id"),
                F.max("distance_m").alias("distance_m"),
            )
        )
        return materialize_with_size_stats(
            pairs.dropna().select(*_PAIR_COLUMNS).distinct()
        )

    def _best_cases(
        self, points: DataFrame, candidates: DataFrame, other_side: Feed
    ) -> DataFrame:
        """Return each point's best-case match, where it competes only with its own chunk of its map tile."""
        degrees = self.reach * _TILE_DEGREES_PER_METRE
        tiled = points.withColumns(cell_columns("lat", "long", degrees))
        index = F.col("place") - 1
        chunked = with_row_number(
            tiled, "place", ["lat", "long", "id"], _TILE_KEY
        ).withColumn(
            "chunk", F.struct(*CELL, F.floor(index / self.chunk_size).alias("number"))
        )
        chunks = chunked.where(index % self.chunk_size == 0).select(*_TILE_KEY, "chunk")
        nearby = LookupTable(chunks, _TILE_KEY).joined_to(
            explode_to_nearby_cells(candidates, "lat", "long", self.reach, degrees)
        )
        return self._solve_chunks(
            chunked.drop("place", *CELL), nearby.drop(*CELL), other_side
        )

    def _front_pairs(self, best_for_drivers: DataFrame, rides: DataFrame) -> DataFrame:
        """Return final pairs for each window's top drivers, ensuring progress even if all compete for the same rides."""
        ranked = with_row_number(
            best_for_drivers, "place", _PAIR_ORDER, ["window_start"]
        )
        sort_key = F.struct(*_PAIR_ORDER)
        top_drivers = _to_points(
            ranked.where(F.col("place") <= self.chunk_size), DRIVERS
        )
        cutoff = ranked.where(F.col("place") == self.chunk_size + 1).select(
            "window_start", sort_key.alias("rival")
        )
        return (
            self._solve_chunks(
                top_drivers.withColumn("chunk", F.lit(0)),
                rides.withColumn("chunk", F.lit(0)),
                RIDES,
            )
            .join(cutoff, "window_start", "left")
            .where(F.isnull("rival") | (sort_key < F.col("rival")))
            .select(*_PAIR_COLUMNS)
        )

    def _solve_chunks(
        self, chunked: DataFrame, candidates: DataFrame, other_side: Feed
    ) -> DataFrame:
        """Match each chunk to its candidates. If there are too many, hash them into buckets and repeat on the matches."""
        bucket_count = F.ceil(F.count("*") / (4 * self.chunk_size)).alias("heats")
        bucket_ids = F.explode(F.sequence(F.lit(0), F.col("heats") - 1))
        while True:
            buckets = LookupTable(
                candidates.groupBy(*_CHUNK_KEY).agg(bucket_count), _CHUNK_KEY
            )
            bucketed = buckets.joined_to(candidates).withColumn(
                "heat", F.pmod(F.xxhash64("id", "heats"), "heats")
            )
            replicated = buckets.joined_to(chunked, skewed=False).withColumn(
                "heat", bucket_ids
            )
            solved = _match_groups(
                bucketed.unionByName(replicated), [*_CHUNK_KEY, "heat"], self.reach
            )
            pairs = materialize_with_size_stats(solved.where(F.isnotnull("driver_id")))
            if buckets.rows.where(F.col("heats") > 1).isEmpty():
                return pairs.drop("chunk", "heat")
            candidates = _to_points(pairs, other_side, "chunk")
