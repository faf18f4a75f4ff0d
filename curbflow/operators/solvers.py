"""Three sequential algorithms that SQL cannot express. Each runs within a task, on one group of bounded size."""

import math
import sys
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from curbflow.functions.geo import EARTH_RADIUS_KM

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EARTH_RADIUS_METRES = 1000.0 * EARTH_RADIUS_KM
# The initial number of points searched on each side of the query latitude.
_FIRST_BAND = 512


def make_solver_udf(solver: Callable, result_type: str) -> Callable[..., Column]:
    """Wrap a solver in a pandas UDF. Each row holds one group as arrays, so many groups share an Arrow batch."""

    def solve(*columns: pd.Series) -> pd.Series:
        return pd.Series([solver(*group) for group in zip(*columns)], dtype=object)

    # Marked as nondeterministic only so that Spark does not run it a second time inside a filter.
    return F.pandas_udf(solve, result_type).asNondeterministic()


def least_connected(links: pd.DataFrame) -> pd.DataFrame:
    """Map each ``label`` in one block's ``a``-``b`` edges to ``least``, the minimum of its connected component."""
    labels, endpoints = np.unique(
        np.concatenate([links["a"], links["b"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(labels))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pd.DataFrame(
        {"block": links["block"].iat[0], "label": labels, "least": labels[root]}
    )


class _Points:
    """Nearest-neighbour index over a group's rides or drivers, searched in expanding latitude bands."""

    def __init__(self, lat: np.ndarray, long: np.ndarray, origin: np.ndarray):
        self._by_lat = np.argsort(lat)
        self._place = np.argsort(self._by_lat)
        self._north = (_EARTH_RADIUS_METRES * np.radians(lat[self._by_lat])).tolist()
        # One product of _as_start and _as_end gives the squared chord lengths |p - q|^2 = -2 p.q + |q|^2 + |p|^2.
        coords = _to_cartesian(lat[self._by_lat], long[self._by_lat]) - origin
        sq_norms = (coords * coords).sum(axis=0)
        ones = np.ones(len(lat))
        self._as_start = np.array([*(-2 * coords), ones, sq_norms]).T
        self._as_end = np.array([*coords, sq_norms, ones])
        self.unpaired = set(range(len(lat)))

    def remove(self, index: int) -> None:
        """Exclude a matched point from future searches by giving it a very large distance."""
        self.unpaired.remove(index)
        self._as_end[3, self._place[index]] = _EARTH_RADIUS_METRES**2

    def nearest_to(
        self, query_points: "_Points", index: int, reach: int
    ) -> tuple[int, int]:
        """Return the nearest point's distance in whole metres and its index (lowest on ties); exact up to ``reach``."""
        position = query_points._place[index]
        northing = query_points._north[position]
        query_vector = query_points._as_start[position]
        middle = bisect_left(self._north, northing)
        width = _FIRST_BAND
        while True:
            low, high = max(middle - width, 0), middle + width
            sq_chords = query_vector @ self._as_end[:, low:high]
            min_sq = max(sq_chords[sq_chords.argmin()], 0.0)
            metres = int(
                2
                * _EARTH_RADIUS_METRES
                * math.asin(math.sqrt(min_sq) / (2 * _EARTH_RADIUS_METRES))
                + 0.5
            )
            south_gap = northing - self._north[low - 1] if low else math.inf
            north_gap = (
                self._north[high] - northing if high < len(self._north) else math.inf
            )
            if min(south_gap, north_gap) > min(metres, reach) + 1:
                tie_limit = max(
                    (
                        2
                        * _EARTH_RADIUS_METRES
                        * math.sin((metres + 0.5) / (2 * _EARTH_RADIUS_METRES))
                    )
                    ** 2,
                    min_sq,
                )
                candidates = self._by_lat[low:high][sq_chords <= tie_limit]
                return metres, int(candidates[candidates.argmin()])
            width *= 4


def _to_cartesian(lat: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Convert latitudes and longitudes to rows of x, y and z in metres from the centre of the earth."""
    lat, long = np.radians(lat), np.radians(long)
    return _EARTH_RADIUS_METRES * np.array(
        [np.cos(lat) * np.cos(long), np.cos(lat) * np.sin(long), np.sin(lat)]
    )


def nearest_first(
    ride_lat: np.ndarray,
    ride_long: np.ndarray,
    driver_lat: np.ndarray,
    driver_long: np.ndarray,
    reach: int,
) -> np.ndarray:
    """Match greedily in (metres, ride, driver) order and return each ride's driver index, or -1 if unmatched.

    A nearest-neighbour chain over the unmatched points ends at two mutual nearest neighbours, which no shorter
    pair can displace. This avoids enumerating all pairs and takes only a few steps per match.
    """
    matches = np.full(len(ride_lat), -1, dtype=np.int32)
    if not len(ride_lat) or not len(driver_lat):
        return matches
    origin = _to_cartesian(ride_lat[:1], ride_long[:1])
    rides = _Points(ride_lat, ride_long, origin)
    drivers = _Points(driver_lat, driver_long, origin)
    smaller_side = rides if len(ride_lat) <= len(driver_lat) else drivers
    for start in sorted(smaller_side.unpaired):
        # Each entry holds a point and the pair that led to it, as (metres, ride, driver).
        chain = (
            [(smaller_side, start, (int(reach) + 1, 0, 0))]
            if start in smaller_side.unpaired
            else []
        )
        while chain:
            side, index, previous_pair = chain[-1]
            opposite_side = drivers if side is rides else rides
            metres, neighbour = opposite_side.nearest_to(side, index, previous_pair[0])
            pair = (
                (metres, index, neighbour)
                if side is rides
                else (metres, neighbour, index)
            )
            if pair < previous_pair:
                chain.append((opposite_side, neighbour, pair))
                continue
            if len(chain) > 1:
                _, ride, driver = previous_pair
                matches[ride] = driver
                rides.remove(ride)
                drivers.remove(driver)
            del chain[-2:]
    return matches


class _TransportSolver:
    """Primal-dual solver for the transportation problem.

    Drivers are sent along routes with zero slack (reduced cost), reversing earlier flow where that helps.
    The dual prices are raised whenever no such route leads to a zone with unmet demand.
    """

    def __init__(self, supply: list[int], demand: list[int], costs: np.ndarray):
        self._spare = supply
        self._lacking = demand
        self._slack = costs.copy()
        self._routes: list[list[int]] = [[] for _ in supply]
        self._received: list[Counter[int]] = [Counter() for _ in demand]

    def solve(self) -> list[Counter[int]]:
        """Return the number of drivers that each target receives from each source."""
        while any(self._spare) and any(self._lacking):
            via_target, via_source = self._search()
            unmet_targets = [target for target in via_source if self._lacking[target]]
            for target in unmet_targets:
                self._send(target, via_target, via_source)
            if not unmet_targets:
                self._raise_prices(list(via_target), list(via_source))
        return self._received

    def _search(self) -> tuple[dict[int, int | None], dict[int, int]]:
        """Search breadth-first from all sources with supply left; return predecessor maps for sources and targets."""
        via_target = {
            source: None for source, supply in enumerate(self._spare) if supply
        }
        via_source, queue = {}, list(via_target)
        for source in queue:
            for target in self._routes[source]:
                if target not in via_source:
                    via_source[target] = source
                    inflows = self._received[target]
                    new_sources = [
                        other
                        for other in inflows
                        if inflows[other] and other not in via_target
                    ]
                    via_target.update(dict.fromkeys(new_sources, target))
                    queue += new_sources
        return via_target, via_source

    def _send(
        self, target: int, via_target: dict[int, int | None], via_source: dict[int, int]
    ) -> None:
        """Move as many drivers as the augmenting path to ``target`` allows."""
        forward_edges = [(via_source[target], target)]
        reverse_edges = []
        while (
            previous_target := via_target[origin := forward_edges[-1][0]]
        ) is not None:
            reverse_edges.append((origin, previous_target))
            forward_edges.append((via_source[previous_target], previous_target))
        flow = min(
            self._lacking[target],
            self._spare[origin],
            *(self._received[dst][src] for src, dst in reverse_edges),
        )
        for src, dst in forward_edges:
            self._received[dst][src] += flow
        for src, dst in reverse_edges:
            self._received[dst][src] -= flow
        self._lacking[target] -= flow
        self._spare[origin] -= flow

    def _raise_prices(self, sources: list[int], targets: list[int]) -> None:
        """Reduce the slack on routes from visited sources to unvisited targets until one reaches zero."""
        min_slack = np.delete(self._slack[sources], targets, axis=1).min()
        self._slack[sources] -= min_slack
        self._slack[:, targets] += min_slack
        self._routes = [[] for _ in self._spare]
        for source, target in np.argwhere(self._slack == 0).tolist():
            self._routes[source].append(target)


def cheapest_moves(
    lat_cell: np.ndarray, long_cell: np.ndarray, shortage: np.ndarray
) -> list[dict[str, int]]:
    """Move as many surplus drivers as possible to zones with a shortage, minimising total Manhattan distance.

    Zones are identified by their index in the input arrays.
    """
    sources = np.flatnonzero(shortage < 0)
    targets = np.flatnonzero(shortage > 0)
    distances = abs(lat_cell[sources, None] - lat_cell[targets]) + abs(
        long_cell[sources, None] - long_cell[targets]
    )
    flows = _TransportSolver(
        (-shortage[sources]).tolist(), shortage[targets].tolist(), distances
    ).solve()
    return [
        {
            "source": sources[source],
            "target": targets[target],
            "drivers": drivers,
            "steps": distances[source, target],
        }
        for target, inflows in enumerate(flows)
        for source, drivers in inflows.items()
        if drivers
    ]
