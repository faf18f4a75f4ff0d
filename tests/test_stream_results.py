"""Tests that stream output matches the reference SQL, whether messages arrive in one backlog or over several runs."""

import random
from datetime import datetime

import pytest

from curbflow.settings import DAY
from curbflow.sources.feeds import DRIVERS, RIDES
from curbflow.streaming import (
    demand,
    demand_sql,
    fleet,
    fleet_sql,
    ingest,
    ingest_sql,
    matching,
    matching_sql,
    pricing,
    pricing_sql,
    service,
    service_sql,
)
from tests.awkward import (
    to_topic_messages,
    generate_edge_case_reports,
    generate_edge_case_rides,
    drop_nan_records,
)
from tests.compare import assert_matches_sql, to_row_tuples
from tests.tables import ride

EXPECTED_SQL = {
    ingest.parse_ride_json: ingest_sql.PARSED_RIDES,
    ingest.parse_driver_json: ingest_sql.PARSED_REPORTS,
    ingest.ride_ingest_stream: ingest_sql.STORED_RIDES,
    ingest.driver_ingest_stream: ingest_sql.STORED_REPORTS,
    ingest.ride_dedup_stream: ingest_sql.UNIQUE_RIDES,
    pricing.surge_pricing_stream: pricing_sql.CURRENT_PRICES,
    pricing.surge_closed_windows_stream: pricing_sql.FINAL_PRICES,
    pricing.surge_change_alerts_stream: pricing_sql.PRICE_ALERTS,
    demand.zone_demand_stream: demand_sql.ZONE_RANKING,
    demand.zone_surge_stream: demand_sql.ZONE_PRICES,
    demand.zone_sliding_demand_stream: demand_sql.RECENT_DEMAND,
    fleet.driver_state_upsert_stream: fleet_sql.DRIVER_STATE,
    fleet.driver_sessions_stream: fleet_sql.SESSIONS,
    fleet.driver_silence_alerts_stream: fleet_sql.SILENCE_ALERTS,
    matching.ride_driver_match_stream: matching_sql.NEAREST_DRIVERS,
    service.all_streams_run: service_sql.OUTPUT_SUMMARY,
    service.fact_store_agreement: service_sql.STORE_RECONCILIATION,
}

STREAMS_WITHOUT_WATERMARK = {
    ingest.ride_ingest_stream: RIDES,
    ingest.ride_dedup_stream: RIDES,
    demand.zone_demand_stream: RIDES,
    fleet.driver_state_upsert_stream: DRIVERS,
    fleet.driver_sessions_stream: DRIVERS,
    fleet.driver_silence_alerts_stream: DRIVERS,
}

STREAMS_WITH_WATERMARK = [
    pricing.surge_pricing_stream,
    pricing.surge_closed_windows_stream,
    pricing.surge_change_alerts_stream,
    demand.zone_surge_stream,
    demand.zone_sliding_demand_stream,
]


def name_of(job) -> str:
    return job.__name__


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=name_of)
def test_backlog_output_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), EXPECTED_SQL[job], data_dir)


def test_dead_letter_queue_contains_all_distinct_rejects(spark, data_dir):
    dead_letters_df = ingest.dead_letter_stream(spark, data_dir)
    assert_matches_sql(
        dead_letters_df.drop("failed_at", "epoch_id"),
        ingest_sql.DISTINCT_REJECTS,
        data_dir,
    )
    for failed_at, epoch_id in set(
        to_row_tuples(dead_letters_df.select("failed_at", "epoch_id"))
    ):
        assert datetime.fromisoformat(failed_at) and epoch_id == 0


@pytest.mark.parametrize("job", STREAMS_WITHOUT_WATERMARK, ids=name_of)
def test_result_does_not_depend_on_arrival_order(spark, inbox, tmp_path, job):
    feed = STREAMS_WITHOUT_WATERMARK[job]
    messages = to_topic_messages(
        generate_edge_case_rides() if feed is RIDES else generate_edge_case_reports()
    )
    random.Random(0).shuffle(messages)
    for batch_index in range(3):
        inbox.deliver(feed, messages[batch_index::3])
        result_df = job(spark, inbox.folder, str(tmp_path / "out"))
    assert_matches_sql(result_df, EXPECTED_SQL[job], inbox.folder)


@pytest.mark.parametrize(
    "job",
    [fleet.driver_sessions_stream, fleet.driver_silence_alerts_stream],
    ids=name_of,
)
def test_out_of_order_days_are_merged_with_stored_results(spark, inbox, tmp_path, job):
    reports = drop_nan_records(generate_edge_case_reports())
    for days in ((13,), (9,), (16, 14), (10, 15), (11, 8)):
        inbox.deliver(
            DRIVERS, [row for row in reports if row["received_at"].day in days]
        )
        assert_matches_sql(
            job(spark, inbox.folder, str(tmp_path / "out")),
            EXPECTED_SQL[job],
            inbox.folder,
        )


@pytest.mark.parametrize("job", STREAMS_WITH_WATERMARK, ids=name_of)
def test_windows_spanning_multiple_runs_are_fully_aggregated(
    spark, inbox, tmp_path, job
):
    rng = random.Random(0)
    counts_by_window = dict(
        zip(range(DAY - 600, 2 * DAY, 120), [4, 11, 0, 0, 7, 7, 2, 12, 3, 0, 1])
    )
    event_times = sorted(
        start + rng.randrange(120)
        for start, count in counts_by_window.items()
        for _ in range(count)
    )
    rides = [
        ride(seconds, pickup_lat=rng.choice([21.11, 21.15])) for seconds in event_times
    ]
    for batch in (rides[:9], rides[9:25], rides[25:]):
        inbox.deliver(RIDES, batch)
        result_df = job(spark, inbox.folder, str(tmp_path / "out"))
    assert_matches_sql(result_df, EXPECTED_SQL[job], inbox.folder)
