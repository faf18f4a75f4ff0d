"""Tests that trip building minimizes shuffled data without changing results. All reports are synthetic."""

import re

import pytest

from curbflow.operators import trips
from curbflow.plans import fleet, fleet_sql
from curbflow.settings import HOUR
from curbflow.sources.feeds import DRIVERS
from tests.compare import assert_matches_sql, assert_same_rows, to_row_tuples
from tests.tables import timestamp_at, make_report, make_valid_df, write_tables


def make_on_trip_report(seconds: float, **overrides: object) -> dict:
    return make_report(
        seconds,
        **{"status": "on_trip", "driver_lat": 21.1 + seconds / 100_000, **overrides},
    )


def test_coordinates_are_shuffled_only_for_on_trip_reports(spark, monkeypatch, capsys):
    original_tracks, positions = trips.tracks, []

    def capture_positions(reports_df):
        positions.extend(to_row_tuples(reports_df.select("driver_lat", "driver_long")))
        return original_tracks(reports_df)

    monkeypatch.setattr(trips, "tracks", capture_positions)
    trips.build_trips(
        make_valid_df(
            spark,
            DRIVERS,
            [
                make_on_trip_report(0),
                make_report(60),
                make_report(120, status="offline"),
            ],
        )
    ).explain()
    assert_same_rows(positions, [(21.1, 79.05), (None, None), (None, None)])
    assert "status_no" not in capsys.readouterr().out


def test_duplicates_are_combined_map_side_and_slices_use_fixed_partition_count(
    spark, capsys
):
    trips.build_trips(
        make_valid_df(spark, DRIVERS, [make_on_trip_report(0)] * 3)
    ).explain()
    _, _, slice_exchange, dedup_exchange = capsys.readouterr().out.split("Exchange ")
    assert "partial_max_by" in dedup_exchange and "REPARTITION_BY_NUM" in slice_exchange


def test_ranking_durations_does_not_recompute_trips(spark, monkeypatch, capsys):
    original_with_row_number = trips.with_row_number

    def explain_and_rank(durations_df, *args):
        durations_df.explain()
        return original_with_row_number(durations_df, *args)

    monkeypatch.setattr(trips, "with_row_number", explain_and_rank)
    assert (
        trips.aggregate_zone_flows(
            trips.build_trips(
                make_valid_df(
                    spark, DRIVERS, [make_on_trip_report(0), make_on_trip_report(60)]
                )
            )
        ).count()
        == 1
    )
    assert not re.search("Exchange|Window", capsys.readouterr().out)


@pytest.mark.parametrize(
    "start",
    [0, HOUR - 120, HOUR - 121],
    ids=["within_an_hour", "break_opens", "break_closes"],
)
def test_status_change_splits_trip_despite_duplicates_ties_and_nulls(
    spark, tmp_path, start
):
    reports = [
        *[make_on_trip_report(start, message_id=-1)] * 2,
        make_report(start + 60),
        make_on_trip_report(start + 60),
        make_on_trip_report(start + 120),
        make_report(start + 120),
        make_on_trip_report(start + 180),
        *(make_report(start + 200, **{field: None}) for field in DRIVERS.fields),
        make_report(start + 210, status=""),
        make_on_trip_report(start + 220, driver_long=None),
        make_on_trip_report(start + 240),
    ]
    data_dir = write_tables(tmp_path, reports=reports)
    actual_trips = to_row_tuples(
        fleet.driver_trips(spark, data_dir).select("start_time", "end_time")
    )
    assert_same_rows(
        actual_trips,
        [
            (timestamp_at(start), timestamp_at(start + 60)),
            (timestamp_at(start + 180), timestamp_at(start + 240)),
        ],
    )
    assert_matches_sql(
        fleet.trip_zone_flows(spark, data_dir), fleet_sql.ZONE_FLOWS, data_dir
    )
