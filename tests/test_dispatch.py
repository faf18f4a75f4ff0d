"""Test matching, assignment and rebalancing against brute force, including the partitioned paths for large inputs."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbflow.operators import assignment, joins, nearest, solvers
from curbflow.operators.assignment import assign_drivers
from curbflow.operators.nearest import nearest_drivers
from curbflow.operators.parsing import filter_valid_event_time
from curbflow.operators.validation import accepted
from curbflow.plans import dispatch, dispatch_sql
from curbflow.plans.inputs import read_topic_records, read_clean_records
from curbflow.sources.feeds import DRIVERS, FEEDS, RIDES
from curbflow.streaming import matching_sql
from tests.compare import assert_matches_sql, assert_same_rows, to_row_tuples, run_sql
from tests.tables import make_report, ride, write_tables


def match_pairs_greedily(data_dir: str) -> list[tuple]:
    """Scan all candidate pairs in order and accept those whose ride and driver are both unassigned."""
    assignments, assigned_drivers = {}, set()
    for message_id, ride_id, window, driver_id, metres in to_row_tuples(
        run_sql(dispatch_sql.CANDIDATE_PAIRS, data_dir)
    ):
        assignments.setdefault(message_id, (message_id, ride_id, window, None, None))
        if (
            driver_id is not None
            and assignments[message_id][3] is None
            and (window, driver_id) not in assigned_drivers
        ):
            assignments[message_id] = (message_id, ride_id, window, driver_id, metres)
            assigned_drivers.add((window, driver_id))
    return list(assignments.values())


def spot(rng: random.Random, layout: str) -> tuple[float, float]:
    """Return a random position: town-wide, in a cluster a few hundred metres across, or at one of two stands."""
    if layout == "mixed":
        layout = rng.choice(["town", "crowd", "stands"])
    if layout == "stands":
        return rng.choice([(21.15, 79.05), (21.151, 79.05)])
    spread = 0.05 if layout == "town" else 0.002
    return 21.15 + rng.uniform(-spread, spread), 79.05 + rng.uniform(-spread, spread)


def write_dense_dispatch_tables(
    directory, layout: str, rides: int, drivers: int, seconds: float
) -> str:
    rng = random.Random(0)

    def with_random_position(record: dict, feed) -> dict:
        return record | dict(zip((feed.lat, feed.long), spot(rng, layout)))

    def random_time_offset() -> float:
        return rng.choice([rng.randrange(int(seconds)), rng.uniform(0, seconds)])

    statuses = ["available"] * 5 + ["on_trip"]
    requests = [
        with_random_position(ride(random_time_offset(), ride_id=n), RIDES)
        for n in range(rides)
    ]
    reports = [
        with_random_position(
            make_report(
                random_time_offset(), driver_id=n - 5, status=rng.choice(statuses)
            ),
            DRIVERS,
        )
        for n in range(drivers)
        for _ in range(2)
    ]
    return write_tables(directory, requests, reports)


def test_assignment_matches_greedy_reference(spark, data_dir):
    assert_same_rows(
        to_row_tuples(dispatch.ride_driver_assignment(spark, data_dir)),
        match_pairs_greedily(data_dir),
    )


@pytest.mark.parametrize(
    "layout, rides, drivers",
    [("mixed", 150, 130), ("stands", 60, 90), ("crowd", 200, 40)],
)
def test_assignment_matches_reference_when_window_exceeds_task_limit(
    spark, tmp_path, capsys, layout, rides, drivers
):
    data_dir = write_dense_dispatch_tables(
        tmp_path, layout, rides, drivers, seconds=130
    )
    assignments_df = assign_drivers(
        *(read_clean_records(spark, data_dir, feed) for feed in FEEDS), limit=100
    )
    assert_same_rows(to_row_tuples(assignments_df), match_pairs_greedily(data_dir))

    # Size estimates that grew with every pass would stall the planner on larger windows.
    assignments_df.explain("cost")
    size_exponents = re.findall(r"sizeInBytes=[\d.]+E\+(\d+)", capsys.readouterr().out)
    assert max(map(int, size_exponents), default=0) < 100


@pytest.mark.parametrize(
    "crowded, size", [(FEEDS, 150), (FEEDS, 600), ([RIDES], 400), ([DRIVERS], 400)]
)
def test_pass_count_does_not_grow_with_records_at_same_position(
    spark, tmp_path, crowded, size
):
    rng = random.Random(0)

    def with_position(record: dict, feed, index: int) -> dict:
        if feed in crowded and index >= 5:
            return record
        return record | dict(
            zip((feed.lat, feed.long), spot(rng, "town" if index < 5 else "crowd"))
        )

    rides = [with_position(ride(ride_id=index), RIDES, index) for index in range(size)]
    reports = [
        with_position(make_report(driver_id=size - index), DRIVERS, index)
        for index in range(size + 10)
    ]
    data_dir = write_tables(tmp_path, rides, reports)
    matcher_cls = assignment._PartitionedMatcher
    with patch.object(
        matcher_cls, "_front_pairs", autospec=True, side_effect=matcher_cls._front_pairs
    ) as front_pairs_spy:
        assignments_df = assign_drivers(
            *(read_clean_records(spark, data_dir, feed) for feed in FEEDS), limit=100
        )
    assert_same_rows(to_row_tuples(assignments_df), match_pairs_greedily(data_dir))
    assert front_pairs_spy.call_count <= 1


def test_nearest_drivers_match_sql_when_offers_exceed_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    data_dir = write_dense_dispatch_tables(
        tmp_path, "town", rides=200, drivers=150, seconds=400
    )
    rides_df, reports_df = (
        filter_valid_event_time(
            accepted(read_topic_records(spark, data_dir, feed), feed)
        )
        for feed in FEEDS
    )
    assert_matches_sql(
        nearest_drivers(rides_df, reports_df, crowd=8),
        matching_sql.NEAREST_DRIVERS,
        data_dir,
    )


@pytest.mark.parametrize("layout", ["mixed", "crowd", "stands"])
def test_nearest_drivers_match_sql_when_dense_cells_are_split(
    spark, tmp_path, monkeypatch, layout
):
    monkeypatch.setattr(nearest, "_EARLY_RANK_LIMIT", 4)
    data_dir = write_dense_dispatch_tables(
        tmp_path, layout, rides=200, drivers=150, seconds=400
    )
    rides_df, reports_df = (
        filter_valid_event_time(
            accepted(read_topic_records(spark, data_dir, feed), feed)
        )
        for feed in FEEDS
    )
    assert_matches_sql(
        nearest_drivers(rides_df, reports_df, crowd=4),
        matching_sql.NEAREST_DRIVERS,
        data_dir,
    )


def test_nearest_drivers_match_sql_with_short_lived_offers_from_shared_driver_id(
    spark, tmp_path
):
    rng = random.Random(0)

    def with_clustered_position(record: dict, feed) -> dict:
        return record | dict(zip((feed.lat, feed.long), spot(rng, "crowd")))

    requests = [
        with_clustered_position(ride(55 + n / 10, ride_id=n), RIDES) for n in range(100)
    ]
    shared_id_reports = [
        with_clustered_position(
            make_report(55 + rng.randrange(1000) / 100, driver_id=777), DRIVERS
        )
        for _ in range(300)
    ]
    other_reports = [
        with_clustered_position(make_report(50, driver_id=driver_id), DRIVERS)
        for driver_id in (1, 900)
    ]
    data_dir = write_tables(tmp_path, requests, shared_id_reports + other_reports)
    rides_df, reports_df = (
        filter_valid_event_time(
            accepted(read_topic_records(spark, data_dir, feed), feed)
        )
        for feed in FEEDS
    )
    assert_matches_sql(
        nearest_drivers(rides_df, reports_df, crowd=16),
        matching_sql.NEAREST_DRIVERS,
        data_dir,
    )


def haversine_metres(first: tuple[float, float], second: tuple[float, float]) -> int:
    (lat_a, long_a), (lat_b, long_b) = (
        map(math.radians, position) for position in (first, second)
    )
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlong = math.sin((long_b - long_a) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlong**2
    return int(2 * 6_371_000 * math.asin(math.sqrt(haversine)) + 0.5)


lattice_positions = st.lists(
    st.tuples(st.integers(0, 6), st.integers(0, 6)).map(
        lambda cell: (21.1 + cell[0] / 200, 79 + cell[1] / 200)
    ),
    max_size=12,
)


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(lattice_positions, lattice_positions, st.sampled_from([1, 2, 512]))
def test_solver_breaks_ties_by_ride_and_then_by_driver(rides, drivers, first_band):
    expected = [-1] * len(rides)
    pairs = sorted(
        (haversine_metres(a, b), r, d)
        for r, a in enumerate(rides)
        for d, b in enumerate(drivers)
    )
    for distance, ride_index, driver_index in pairs:
        if (
            distance <= 2000
            and expected[ride_index] < 0
            and driver_index not in expected
        ):
            expected[ride_index] = driver_index
    columns = (
        np.array([position[axis] for position in positions])
        for positions in (rides, drivers)
        for axis in (0, 1)
    )
    with patch.object(solvers, "_FIRST_BAND", first_band):
        assert solvers.nearest_first(*columns, 2000).tolist() == expected


def steps_between(first: tuple[int, int], second: tuple[int, int]) -> int:
    return abs(first[0] - second[0]) + abs(first[1] - second[1])


def find_min_steps_brute_force(shortages: dict[tuple[int, int], int]) -> int:
    """Return the minimum total steps over all surplus-to-deficit matchings that cover the smaller side."""
    sides = (
        [cell for cell, shortage in shortages.items() for _ in range(sign * shortage)]
        for sign in (1, -1)
    )
    smaller_side, larger_side = sorted(sides, key=len)
    return min(
        sum(map(steps_between, smaller_side, matches))
        for matches in set(permutations(larger_side, len(smaller_side)))
    )


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 7), st.integers(0, 7)),
        st.sampled_from([-2, -1, 1, 2]),
        max_size=6,
    )
)
def test_solver_finds_min_cost_moves(shortages):
    lat_cell, long_cell = (
        np.array([cell[axis] for cell in shortages], dtype=int) for axis in (0, 1)
    )
    moves = solvers.cheapest_moves(
        lat_cell, long_cell, np.array(list(shortages.values()), dtype=int)
    )
    assert sum(
        move["drivers"] * move["steps"] for move in moves
    ) == find_min_steps_brute_force(shortages)


def parse_zone_id(zone_id: str) -> tuple[int, int]:
    _, lat_cell, long_cell = zone_id.split("_")
    return int(lat_cell), int(long_cell)


def has_cheaper_plan(shortages: dict, moves: list[tuple]) -> bool:
    """Return whether a cheaper plan exists, which holds if and only if the residual graph has a negative-cost cycle."""
    flow_by_cell = Counter()
    for source, target, drivers in moves:
        flow_by_cell.update({source: drivers, target: drivers})
    surplus_cells, deficit_cells = (
        [cell for cell in shortages if sign * shortages[cell] > 0] for sign in (-1, 1)
    )
    residual_edges = [
        (source, target, steps_between(source, target))
        for source in surplus_cells
        for target in deficit_cells
    ]
    residual_edges += [
        (target, source, -steps_between(source, target)) for source, target, _ in moves
    ]
    residual_edges += [
        ("idle", cell, 0)
        for cell in surplus_cells
        if flow_by_cell[cell] < -shortages[cell]
    ]
    residual_edges += [
        (cell, "idle", 0) for cell in surplus_cells if flow_by_cell[cell]
    ]
    residual_edges += [
        (cell, "unserved", 0)
        for cell in deficit_cells
        if flow_by_cell[cell] < shortages[cell]
    ]
    residual_edges += [
        ("unserved", cell, 0) for cell in deficit_cells if flow_by_cell[cell]
    ]
    cost = defaultdict(int)
    for _ in range(len(shortages) + 3):
        previous_cost = dict(cost)
        for start, end, steps in residual_edges:
            cost[end] = min(cost[end], cost[start] + steps)
        if cost == previous_cost:
            return False
    return True


def test_stored_rebalancing_plans_are_feasible_and_optimal(spark, data_dir, tmp_path):
    totals = {
        row[0]: row[1:]
        for row in to_row_tuples(
            dispatch.fleet_rebalancing(spark, data_dir, str(tmp_path))
        )
    }
    shortages = defaultdict(dict)
    plans = defaultdict(list)
    for window, zone_id, _, _, shortage, _ in to_row_tuples(
        run_sql(dispatch_sql.SUPPLY_AND_DEMAND, data_dir)
    ):
        shortages[window][parse_zone_id(zone_id)] = shortage
    for window, source, target, drivers, _ in to_row_tuples(
        spark.read.parquet(f"{tmp_path}/rebalancing_moves")
    ):
        plans[window].append((parse_zone_id(source), parse_zone_id(target), drivers))

    unbalanced_windows = {
        window
        for window, zones in shortages.items()
        if min(zones.values()) < 0 < max(zones.values())
    }
    assert set(totals) == set(plans) == unbalanced_windows
    for window, moves in plans.items():
        zones, flow_by_cell = shortages[window], Counter()
        for source, target, drivers in moves:
            assert zones[source] < 0 < zones[target] and drivers > 0
            flow_by_cell.update({source: drivers, target: drivers})
        assert all(
            drivers <= abs(zones[cell]) for cell, drivers in flow_by_cell.items()
        )
        deficit, surplus = (
            sum(max(sign * shortage, 0) for shortage in zones.values())
            for sign in (1, -1)
        )
        steps = sum(
            drivers * steps_between(source, target) for source, target, drivers in moves
        )
        assert totals[window] == (deficit, surplus, min(deficit, surplus), steps)
        assert flow_by_cell.total() == 2 * min(
            deficit, surplus
        ) and not has_cheaper_plan(zones, moves)
