"""Test that sketches and samples stay within their error bounds relative to exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from curbflow.operators.demand import sample_per_zone
from curbflow.plans import quality, quality_sql, zones, zones_sql
from curbflow.plans.inputs import read_valid_records
from curbflow.sources.feeds import RIDES
from curbflow.streaming import fleet, fleet_sql
from tests.compare import assert_same_rows, to_row_tuples, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Use the large dataset instead of the default one, since sketches are exact for small groups."""
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job, exact_sql",
    [
        (zones.approx_zone_riders, zones_sql.EXACT_ZONE_RIDERS),
        (fleet.approx_active_drivers_stream, fleet_sql.EXACT_ACTIVE_DRIVERS),
    ],
    ids=["riders", "drivers"],
)
def test_distinct_counts_are_within_five_percent(spark, data_dir, job, exact_sql):
    estimated = sorted(to_row_tuples(job(spark, data_dir)))
    exact = sorted(to_row_tuples(run_sql(exact_sql, data_dir)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = {
        (source, day): delays
        for source, day, delays in to_row_tuples(
            run_sql(quality_sql.SORTED_DELAYS, data_dir)
        )
    }
    estimated = to_row_tuples(quality.approx_delay_quantiles(spark, data_dir))
    assert len(estimated) == len(exact)
    for source, day, row_count, *quantiles in estimated:
        delays, tolerance = exact[source, day], 0.001 * row_count + 1
        assert row_count == len(delays) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * row_count
                <= max_rank + tolerance
            )


def test_sample_is_unbiased_and_weighted(spark, data_dir):
    pickups = defaultdict(list)
    samples = defaultdict(list)
    for zone_id, *pickup in sorted(
        to_row_tuples(run_sql(zones_sql.DISTINCT_PICKUPS, data_dir))
    ):
        pickups[zone_id].append(tuple(pickup))
    for zone_id, *row in sorted(to_row_tuples(zones.zone_map_sample(spark, data_dir))):
        samples[zone_id].append(row)

    assert set(samples) == set(pickups)
    relative_ranks = []
    for zone_id, rows in samples.items():
        total, sample_size = len(pickups[zone_id]), min(len(pickups[zone_id]), 20)
        assert [(row[0], *row[4:]) for row in rows] == [
            (n + 1, total, total / sample_size) for n in range(sample_size)
        ]
        assert len({row[1] for row in rows}) == sample_size
        relative_ranks += [
            (pickups[zone_id].index(tuple(row[1:4])) + 0.5) / total for row in rows
        ]
    assert abs(sum(relative_ranks) - len(relative_ranks) / 2) <= 2 * math.sqrt(
        len(relative_ranks)
    )


def test_sample_does_not_depend_on_row_order_or_duplicates(spark, awkward_dir):
    rides_df = read_valid_records(spark, awkward_dir, RIDES)
    assert_same_rows(
        to_row_tuples(sample_per_zone(rides_df.union(rides_df).repartition(5))),
        to_row_tuples(sample_per_zone(rides_df)),
    )
