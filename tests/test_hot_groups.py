"""Test that operators that split skewed groups return the same results as processing each group in one pass."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from curbflow.operators import joins
from curbflow.operators.ordering import (
    with_next,
    with_previous,
    with_row_number,
    with_running_max,
)
from curbflow.operators.regions import find_dense_regions
from curbflow.operators.tracks import build_status_history
from curbflow.operators.trips import compute_shortest_paths, build_trips
from curbflow.plans import fleet_sql, zones_sql
from curbflow.plans.inputs import read_clean_records
from curbflow.settings import HOUR
from curbflow.sources.feeds import DRIVERS, RIDES
from curbflow.workspace import create_local_dataframe
from tests.compare import assert_matches_sql, assert_same_rows, to_row_tuples
from tests.tables import timestamp_at, make_report, ride, write_tables


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Prevent AQE from coalescing the small test datasets into a single partition."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame skewed towards key 0, with some empty and some single-row (key, hour) buckets."""
    rng = random.Random(0)
    offsets = rng.sample(range(-3 * HOUR, 9 * HOUR), 300)
    rows = [
        (
            rng.choice([0] * 20 + [1, 2, 3]),
            timestamp_at(offset),
            rng.choice([None, *range(5)]),
        )
        for offset in offsets
    ]
    return create_local_dataframe(spark, rows, "key INT, time TIMESTAMP, value INT")


@pytest.mark.parametrize("known_rows", [None, 300])
@pytest.mark.parametrize("group", [[], ["key"]], ids=["whole", "per_key"])
def test_row_numbers_match_native_window(skewed, group, known_rows):
    numbered_df = with_row_number(
        skewed, "place", [F.desc("value"), "time"], group, "size", known_rows
    )
    partition_clause = "PARTITION BY key" if group else ""
    expected_df = skewed.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY value DESC, time)",
        f"count(*) OVER ({partition_clause})",
    )
    assert_same_rows(
        to_row_tuples(numbered_df.select(*skewed.columns, "place", "size")),
        to_row_tuples(expected_df),
    )


@pytest.mark.parametrize(
    "operator, function", [(with_previous, "lag"), (with_next, "lead")]
)
def test_lag_and_lead_match_native_window(skewed, operator, function):
    expected_df = skewed.selectExpr(
        "*", f"{function}(value) OVER (PARTITION BY key ORDER BY time)"
    )
    assert_same_rows(
        to_row_tuples(operator(skewed, "key", "time", {"neighbour": "value"})),
        to_row_tuples(expected_df),
    )


def test_running_max_matches_native_window(skewed):
    trending_df = skewed.selectExpr(
        "time", "unix_seconds(time) + value * 5000 AS value"
    )
    expected_df = trending_df.selectExpr("*", "max(value) OVER (ORDER BY time)")
    assert_same_rows(
        to_row_tuples(with_running_max(trending_df, "most", "value", "time")),
        to_row_tuples(expected_df),
    )


@pytest.fixture
def large_lookup(spark, monkeypatch) -> joins.LookupTable:
    """Return a lookup with two rows per key, omitting keys 1 and 3.

    The full table exceeds the broadcast threshold, but the rows for the hottest key do not.
    """
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    monkeypatch.setattr(joins, "HOT_KEYS", 1)
    rows = [(key, note) for key in (0, 2, 9, None) for note in "ab"]
    return joins.LookupTable(
        create_local_dataframe(spark, rows, "key INT, note STRING"), ["key"]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_matches_native_join(skewed, large_lookup, how):
    df = skewed.withColumn("key", F.nullif("key", F.lit(3)))
    assert_same_rows(
        to_row_tuples(large_lookup.joined_to(df, how)),
        to_row_tuples(df.join(large_lookup.rows, "key", how)),
    )


def test_join_keeps_hot_key_distributed_across_partitions(spark, large_lookup):
    df = spark.range(1200, numPartitions=8).select(
        F.when(F.col("id") % 100 == 0, 2).otherwise(0).alias("key")
    )
    by_partition = (
        large_lookup.joined_to(df, "left_semi")
        .withColumn("task", F.spark_partition_id())
        .groupBy("task")
    )
    assert (
        max(row_count for _, row_count in to_row_tuples(by_partition.count()))
        <= 1200 / 8
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_hot_key_stays_distributed_when_its_lookup_exceeds_broadcast_threshold(
    spark, large_lookup, monkeypatch, how
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    df = spark.range(1200, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 100 == 0, 3).otherwise(0)
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        joined_rows = to_row_tuples(
            large_lookup.joined_to(df, how).withColumn("task", F.spark_partition_id())
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(
        [row[:-1] for row in joined_rows],
        to_row_tuples(df.join(large_lookup.rows, "key", how)),
    )
    assert max(Counter(row[-1] for row in joined_rows).values()) < len(joined_rows) / 2


def test_lookup_size_is_weighted_by_array_length(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    arrays_df = spark.range(2).withColumn("items", F.sequence(F.lit(1), F.lit(10)))
    lookup = joins.LookupTable(arrays_df, ["id"], weight=F.size("items"))
    assert lookup.size == 20
    assert lookup.joined_to(spark.range(3)).count() == 2


def test_status_runs_span_multiple_time_buckets(spark, tmp_path):
    def get_status(step: int) -> str:
        return "available" if step in (0, 14, 15, 70) or step > 100 else "on_trip"

    reports = [
        make_report(240 * step, status=get_status(step), driver_lat=21.1 + step / 1000)
        for step in range(130)
    ]
    sparse_reports = [
        make_report(HOUR * hour, driver_id=2, status="on_trip") for hour in range(4)
    ]
    data_dir = write_tables(tmp_path, reports=reports + sparse_reports)
    assert_matches_sql(
        build_trips(read_clean_records(spark, data_dir, DRIVERS)),
        fleet_sql.TRIPS,
        data_dir,
    )
    assert_matches_sql(
        build_status_history(read_clean_records(spark, data_dir, DRIVERS)),
        fleet_sql.STATUS_HISTORY,
        data_dir,
    )


def test_region_spanning_multiple_blocks_stays_connected(spark, tmp_path):
    # Two clusters persist for hours and connect only in the last slot; a third stays disconnected.
    cells = [(slot, column) for slot in range(20) for column in (0, 2, 6)] + [(20, 1)]
    rides = [
        ride(600 * slot, pickup_long=79.0025 + 0.005 * column) for slot, column in cells
    ] * 3
    data_dir = write_tables(tmp_path, rides)
    regions_df = find_dense_regions(
        read_clean_records(spark, data_dir, RIDES), fan_in=4
    )

    assert sorted(to_row_tuples(regions_df.select("cell_count"))) == [(20,), (41,)]
    assert_matches_sql(regions_df, zones_sql.DENSE_REGIONS, data_dir)


def test_shortest_paths_follow_long_chains_and_prefer_fewer_hops(spark):
    chain = [(f"{n:02}", f"{n + 1:02}", 9.5) for n in range(12)]
    edges = [*chain, ("00", "02", 20.0), ("00", "12", 500.0), ("05", "05", 1.0)]
    paths_df = compute_shortest_paths(
        create_local_dataframe(
            spark,
            edges,
            "start_zone_id STRING, end_zone_id STRING, median_seconds DOUBLE",
        )
    )
    paths_by_pair = {row[:2]: row[2:] for row in to_row_tuples(paths_df)}

    assert len(paths_by_pair) == 13 * 12 // 2
    assert (
        paths_by_pair["00", "02"],
        paths_by_pair["00", "12"],
        paths_by_pair["01", "12"],
    ) == ((20, 1, 20), (120, 11, 500), (110, 11, None))
