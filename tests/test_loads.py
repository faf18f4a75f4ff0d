"""Test that load jobs are idempotent, modify only the targeted data and produce the expected tables."""

import logging
from datetime import date
from pathlib import Path

import pytest
from curbflow.operators.zones import ZONE_SCHEMA, ZONE_TABLE
from curbflow.plans import dashboard, dashboard_sql, loads, zones
from curbflow.settings import DAY
from curbflow.sources.feeds import DRIVERS, RIDES
from curbflow.streaming.ingest import Ingest
from curbflow.workspace import create_local_dataframe
from tests.compare import assert_matches_sql, assert_same_rows, to_row_tuples
from tests.tables import (
    make_archive_df,
    timestamp_at,
    make_dead_letter,
    make_dead_letter_table,
    make_report,
    ride,
    write_tables,
)


def list_parquet_files(*parts: str) -> list[Path]:
    return sorted(Path(*parts).rglob("*.parquet"))


def test_single_day_backfill_overwrites_only_that_partition(spark, stores):
    initial_rides = [
        ride(0),
        ride(DAY),
        ride(2 * DAY - 0.000001, user_id=None),
        ride(2 * DAY),
    ]
    fact_table = loads.backfill(
        stores, RIDES, make_archive_df(spark, RIDES, initial_rides)
    )
    reject_table = stores.lake.table(
        "rejected_ride_events", f"{RIDES.wide_schema}, failed_rules STRING"
    )
    assert to_row_tuples(reject_table.read().select("day", "failed_rules")) == [
        (10, "user_id")
    ]
    other_partition_files = [
        file
        for file in list_parquet_files(fact_table.path)
        if file.parent.name != "day=10"
    ]

    corrected_rides = [
        ride(0, ride_id=9),
        ride(DAY, ride_id=2),
        ride(2 * DAY - 0.000001, ride_id=3),
    ]
    loads.backfill(
        stores, RIDES, make_archive_df(spark, RIDES, corrected_rides), date(2025, 3, 10)
    )
    assert sorted(to_row_tuples(fact_table.read().select("day", "ride_id"))) == [
        (9, 1),
        (10, 2),
        (10, 3),
        (11, 1),
    ]
    assert set(other_partition_files) < set(list_parquet_files(fact_table.path))
    assert to_row_tuples(reject_table.read()) == []


def test_backfill_of_corrected_archive_leaves_no_stale_facts_or_rejects(spark, stores):
    loads.backfill(
        stores,
        RIDES,
        make_archive_df(
            spark, RIDES, [ride(0), ride(DAY, user_id=None), ride(2 * DAY)]
        ),
    )
    fact_table = loads.backfill(
        stores, RIDES, make_archive_df(spark, RIDES, [ride(0, ride_id=None), ride(DAY)])
    )
    reject_table = stores.lake.table(
        "rejected_ride_events", f"{RIDES.wide_schema}, failed_rules STRING"
    )
    assert sorted(to_row_tuples(fact_table.read().select("day"))) == [(10,), (11,)]
    assert to_row_tuples(reject_table.read().select("day", "failed_rules")) == [
        (9, "ride_id")
    ]


def test_quality_gate_publishes_day_at_threshold_and_withholds_entire_day_above_it(
    spark, stores
):
    rides = (
        [ride(0)] * 19
        + [ride(0, user_id=None)]
        + [ride(DAY)] * 18
        + [ride(DAY, user_id=None)]
    )
    checks_df = loads.apply_quality_gate(
        stores, RIDES, make_archive_df(spark, RIDES, rides)
    ).where("check_name = 'user_id'")
    assert sorted(to_row_tuples(checks_df.select("passed", "published_rows"))) == [
        (False, 0),
        (True, 19),
    ]
    unpublished_counts = [
        stores.lake.read(f"{prefix}_ride_events", RIDES.wide_schema).count()
        for prefix in ("rejected", "held")
    ]
    assert unpublished_counts == [1, 19]


def test_stream_backfill_and_compaction_share_one_lake(spark, stores, inbox):
    ingest = Ingest(stores, RIDES)
    for ride_id in (1, 2):
        inbox.deliver(RIDES, [ride(ride_id=ride_id)])
        ingest.catch_up(inbox.folder)
    loads.backfill(stores, RIDES, make_archive_df(spark, RIDES, [ride(ride_id=3)]))
    compaction_stats_df = loads.compact_facts(stores, RIDES)

    assert to_row_tuples(
        compaction_stats_df.selectExpr(
            "sum(row_count)", "sum(files_before)", "max(files_after)"
        )
    ) == [(3, 3, 1)]
    assert sorted(to_row_tuples(ingest.facts_in(stores.lake).select("ride_id"))) == [
        (1,),
        (2,),
        (3,),
    ]


def test_upsert_applies_only_strictly_newer_versions_and_is_idempotent(spark, stores):
    table = loads.get_ride_table(stores)
    loads.upsert_rides(
        table,
        make_archive_df(
            spark, RIDES, [ride(10, ride_id=n, message_id=5) for n in (1, 2, 3)]
        ),
    )
    updates = [
        ride(10, ride_id=1, message_id=6, timestamp=None),
        ride(9, ride_id=2, message_id=7),
        ride(10, ride_id=3, message_id=5, pickup_lat=21.2),
        ride(0, ride_id=3, user_id=2, message_id=8),
    ]
    loads.upsert_rides(table, make_archive_df(spark, RIDES, updates))
    merged_rows = to_row_tuples(table.read())
    assert sorted(
        to_row_tuples(
            table.read().select(
                "ride_id", "user_id", "message_id", "pickup_lat", "timestamp"
            )
        )
    ) == [
        (1, 1, 6, 21.15, None),
        (2, 1, 5, 21.15, str(timestamp_at(10))),
        (3, 1, 5, 21.15, str(timestamp_at(10))),
        (3, 2, 8, 21.15, str(timestamp_at(0))),
    ]

    loads.upsert_rides(table, make_archive_df(spark, RIDES, updates))
    assert_same_rows(to_row_tuples(table.read()), merged_rows)


def test_upsert_rewrites_only_affected_partitions(spark, stores):
    table = loads.get_ride_table(stores)
    loads.upsert_rides(
        table, make_archive_df(spark, RIDES, [ride(0, ride_id=1), ride(DAY, ride_id=2)])
    )
    other_partition_files = list_parquet_files(table.path, "received_date=2025-03-10")

    loads.upsert_rides(
        table,
        make_archive_df(spark, RIDES, [ride(2 * DAY, ride_id=1), ride(0, ride_id=2)]),
    )
    ride_dates = to_row_tuples(table.read().select("ride_id", "received_date"))
    assert sorted(ride_dates) == [(1, date(2025, 3, 11)), (2, date(2025, 3, 10))]
    assert (
        other_partition_files
        and list_parquet_files(table.path, "received_date=2025-03-10")
        == other_partition_files
    )


def test_dead_letters_are_reprocessed_exactly_once_as_queue_grows(spark, stores):
    dead_letters = [
        make_dead_letter(ride(pickup_lat=79.05, pickup_long=21.15)),
        make_dead_letter(
            ride(pickup_lat=79.05, pickup_long=21.15), failed_at="2025-03-02 00:00:00"
        ),
        make_dead_letter(ride(pickup_lat=float("nan"))),
        make_dead_letter(make_report(status="ON TRIP")),
    ]
    for queue in (
        dead_letters,
        dead_letters,
        [*dead_letters, make_dead_letter(make_report(status="on-trip"))],
    ):
        loads.reprocess_dead_letters(
            stores, spark.createDataFrame(make_dead_letter_table(queue))
        )

    for store in (stores.warehouse, stores.lake):
        assert to_row_tuples(store.read(RIDES.fact_table, RIDES.wide_schema)) == [
            (1, 1, 21.15, 79.05, str(timestamp_at(0)))
        ]
        assert (
            to_row_tuples(
                store.read(DRIVERS.fact_table, DRIVERS.wide_schema).select("status")
            )
            == [("on_trip",)] * 2
        )
    assert spark.read.parquet(f"{stores.root}/quarantine").count() == 1


def test_star_schema_rejects_facts_without_exactly_one_zone(spark):
    facts_df = create_local_dataframe(spark, [("Z_1_1",)], "zone_id STRING")
    loads.check_zone_integrity(facts_df, facts_df)
    for dimension_df in (facts_df.limit(0), facts_df.union(facts_df)):
        with pytest.raises(ValueError, match="Z_1_1"):
            loads.check_zone_integrity(facts_df, dimension_df)


def test_refresh_overwrites_all_dashboard_tables(spark, awkward_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    dashboard.dashboard_refresh(spark, awkward_dir, out_dir)
    data_dir = write_tables(
        tmp_path / "later", [ride(0), ride(500, pickup_lat=None)], [make_report()]
    )
    dashboard.dashboard_refresh(spark, data_dir, out_dir)

    sql_by_table = {
        "dash_total_rides": dashboard_sql.TOTAL_RIDES,
        "dash_current_surge": dashboard_sql.CURRENT_SURGE,
        "dash_driver_status": dashboard_sql.STATUS_SHARES,
        "dash_demand_trend": dashboard_sql.DEMAND_TREND,
        "dash_top_zones": dashboard_sql.TOP_ZONES,
        "dash_zone_map": dashboard_sql.ZONE_MAP,
    }
    for name, sql in sql_by_table.items():
        assert_matches_sql(
            spark.read.parquet(f"{out_dir}/dashboard/{name}"), sql, data_dir
        )
    assert spark.read.parquet(f"{out_dir}/dashboard/dash_latest_rides").count() == 1
