"""Test that the matching stream minimises passes over each batch, including on replay. All messages are synthetic."""

import pytest

from curbflow.operators import nearest
from curbflow.settings import HOUR, OFFER_TTL_SECONDS
from curbflow.sources.feeds import DRIVERS, RIDES
from curbflow.sources.tables import read_topic
from curbflow.streaming import matching
from curbflow.streaming.matching import RideOffers, ride_driver_match_stream
from curbflow.streaming.matching_sql import NEAREST_DRIVERS
from curbflow.streaming.runner import store_batch
from tests.compare import assert_matches_sql, to_row_tuples
from tests.tables import make_report, ride, make_valid_df, write_tables


def test_search_does_not_reread_current_batch_or_reshuffle_rides(
    stores, inbox, monkeypatch, capsys
):
    original_search = matching.nearest_drivers
    files_read = []

    def search_spy(rides_df, reports_df):
        rides_df.explain()
        files_read.extend(reports_df.inputFiles())
        return original_search(rides_df, reports_df)

    monkeypatch.setattr(matching, "nearest_drivers", search_spy)
    stream = RideOffers(stores)
    inbox.deliver(DRIVERS, [make_report(driver_id=1), make_report(driver_id=2)])
    stream.catch_up(inbox.folder)
    previous_batch_files = stream.reports.read().inputFiles()

    inbox.deliver(DRIVERS, [make_report(5, driver_id=1, status="on_trip")])
    inbox.deliver(RIDES, [ride(10)])
    assert to_row_tuples(stream.catch_up(inbox.folder).select("driver_id")) == [(2,)]
    assert sorted(files_read) == sorted(previous_batch_files)
    assert "Exchange" not in capsys.readouterr().out
    assert stream.reports.read().count() == 3


@pytest.mark.parametrize("stored_first", ["reports", "offers"])
def test_replayed_edge_case_batch_stores_reports_and_offers_exactly_once(
    spark, stores, tmp_path, stored_first
):
    rides = [
        ride(10),
        ride(10),
        ride(30, ride_id=2),
        ride(500),
        ride(ride_id=None),
        ride(timestamp=None),
    ]
    reports = [
        make_report(),
        make_report(),
        make_report(20),
        make_report(20, status="offline"),
        make_report(driver_id=2, driver_lat=21.151),
    ]
    invalid_reports = [
        make_report(driver_id=None),
        make_report(25, status=None),
        make_report(value=None),
        make_report(value=""),
    ]
    data_dir = write_tables(tmp_path / "data", rides, reports + invalid_reports)
    interrupted_stream = RideOffers(stores)
    resumed_stream = RideOffers(stores)
    if stored_first == "reports":
        interrupted_stream.offers.put = lambda df, load_id: None
    else:
        interrupted_stream.reports.append = lambda df, load_id: False

    for stream in (interrupted_stream, resumed_stream):
        store_batch(
            stream,
            stream.transform(lambda feed: read_topic(spark, data_dir, feed)),
            0,
            "load",
        )
    assert_matches_sql(resumed_stream.stored(), NEAREST_DRIVERS, data_dir)
    assert resumed_stream.reports.read().count() == len(reports)


def test_offers_are_built_in_one_pass_over_driver_reports(spark, capsys):
    nearest._build_offers(
        make_valid_df(spark, DRIVERS, [make_report()]), OFFER_TTL_SECONDS
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Window "), plan.count("Exchange ")) == (1, 2)


def test_report_in_next_hour_expires_offer_with_microsecond_precision(spark, tmp_path):
    rides, reports = [], []
    for hour, gap in enumerate((119.999999, 120, 120.000001, 200, HOUR / 2)):
        offer_start = hour * HOUR - OFFER_TTL_SECONDS
        reports += [
            make_report(offer_start),
            make_report(offer_start + gap, status="on_trip"),
        ]
        rides += [
            ride(offer_start + age) for age in (119.999998, 119.999999, 120, 120.000001)
        ]
    reports += [
        make_report(9 * HOUR - 10),
        make_report(9 * HOUR + 10, driver_lat=21.151),
        make_report(9 * HOUR + 125),
    ]
    rides += [ride(9 * HOUR + seconds) for seconds in (9, 10, 124, 125)]
    data_dir = write_tables(tmp_path, rides, reports)
    assert_matches_sql(
        ride_driver_match_stream(spark, data_dir), NEAREST_DRIVERS, data_dir
    )
