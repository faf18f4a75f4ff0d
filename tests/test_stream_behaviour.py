"""Tests for streaming behaviour with late data, failures, restarts and concurrent queries."""

import logging
import time
from datetime import UTC, datetime
from functools import partial
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from curbflow.operators import nearest
from curbflow.operators.surge import PRICE_SCHEMA, PRICE_TABLE
from curbflow.operators.zones import ZONE_TABLE
from curbflow.plans.dashboard import dash_total_rides
from curbflow.sinks.parquet import ParquetTable
from curbflow.sinks.stores import Stores
from curbflow.sinks.warehouse import Database
from curbflow.sources import topics
from curbflow.sources.feeds import DRIVERS, RIDES
from curbflow.sources.topics import (
    create_kafka_source,
    decode_records,
    create_file_source,
)
from curbflow.streaming import runner, service_sql
from curbflow.streaming.demand import ZonePrices, ZoneRanking
from curbflow.streaming.fleet import DriverSessions, DriverState, SilenceAlerts
from curbflow.streaming.ingest import (
    Archiver,
    Ingest,
    Quarantine,
    RideDedup,
    read_stored_dead_letters,
)
from curbflow.streaming.matching import RideOffers
from curbflow.streaming.pricing import PriceAlerts, SurgePricing
from curbflow.streaming.service import Service, stream_health_metrics
from tests.compare import assert_matches_sql, assert_same_rows, to_row_tuples
from tests.tables import timestamp_at, make_report, ride


def fail_once(monkeypatch, target, method_name: str, after_doing_it: bool) -> None:
    """Patch a method to raise on its next call, running the original first if ``after_doing_it`` is True."""
    original_method = getattr(target, method_name)

    def inject_failure(*args):
        monkeypatch.setattr(target, method_name, original_method)
        if after_doing_it:
            original_method(*args)
        raise OSError("planned failure")

    monkeypatch.setattr(target, method_name, inject_failure)


def test_pricing_emits_updated_windows_and_drops_late_rides_for_closed_windows(
    stores, inbox
):
    pricing = SurgePricing(stores)
    for rides in (
        [ride(10), ride(125), ride(149)],
        [ride(20), ride(150)],
        [ride(30), ride(130, ride_id=None)],
    ):
        inbox.deliver(RIDES, rides)
        current_prices_df = pricing.catch_up(inbox.folder)

    for store in (stores.warehouse, stores.lake):
        versions = to_row_tuples(
            store.read(PRICE_TABLE, PRICE_SCHEMA).select("window_start", "ride_count")
        )
        assert_same_rows(
            versions,
            [
                (timestamp_at(0), 1),
                (timestamp_at(120), 2),
                (timestamp_at(0), 2),
                (timestamp_at(120), 3),
                (timestamp_at(120), 3),
            ],
        )
    assert sorted(to_row_tuples(current_prices_df)) == [
        (timestamp_at(0), timestamp_at(120), 2, 1.0, "NORMAL"),
        (timestamp_at(120), timestamp_at(240), 3, 1.5, "MODERATE SURGE"),
    ]


def test_ranking_writes_full_snapshot_after_each_batch(stores, inbox):
    ranking = ZoneRanking(stores)
    inbox.deliver(RIDES, [ride(), ride(), ride(pickup_lat=21.11)])
    ranking.catch_up(inbox.folder)
    inbox.deliver(RIDES, [ride(pickup_lat=21.11, timestamp=None)] * 2)
    current_ranking_df = ranking.catch_up(inbox.folder).select(
        "demand_rank", "zone_id", "ride_demand"
    )

    assert sorted(to_row_tuples(current_ranking_df)) == [
        (1, "Z_1055_3952", 3),
        (2, "Z_1057_3952", 2),
    ]
    assert stores.lake.read(ZONE_TABLE, ranking.schema).count() == 4


def test_rejects_are_deduplicated_per_batch_and_logged(stores, inbox, caplog):
    ingest = Ingest(stores, RIDES)
    for _ in range(2):
        inbox.deliver(RIDES, [ride(), ride(user_id=None), ride(user_id=None)])
        with caplog.at_level(logging.INFO, "curbflow"):
            ingest.catch_up(inbox.folder)

    dead_letters_df = read_stored_dead_letters(stores).select(
        "source", "epoch_id", "ride_id", "user_id", "driver_id"
    )
    assert sorted(to_row_tuples(dead_letters_df)) == [
        ("ride_events", 0, 1, None, None),
        ("ride_events", 1, 1, None, None),
    ]
    assert "ride_events: batch 1 had 2 rejects" in caplog.messages
    assert (
        sum(
            "lake.fact_rides" in message and "added 1 rows" in message
            for message in caplog.messages
        )
        == 2
    )


def test_lake_is_partitioned_by_processing_date_and_empty_loads_create_no_tables(
    stores, inbox
):
    started_at = datetime.now(UTC)
    inbox.deliver(DRIVERS, [make_report()])
    Ingest(stores, DRIVERS).catch_up(inbox.folder)
    Ingest(stores, RIDES).catch_up(inbox.folder)

    (file,) = Path(stores.root, "lake", DRIVERS.fact_table).glob("*/*/*/*.parquet")
    expected_partitions = {
        (f"year={day.year}", f"month={day.month}", f"day={day.day}")
        for day in (started_at, datetime.now(UTC))
    }
    assert file.parts[-4:-1] in expected_partitions
    assert {path.name for path in Path(stores.root, "warehouse").iterdir()} == {
        "_loads",
        DRIVERS.fact_table,
    }


@pytest.mark.parametrize("in_database", [False, True], ids=["parquet", "database"])
def test_retry_after_failed_lake_write_creates_no_duplicates(
    spark, inbox, tmp_path, monkeypatch, in_database
):
    stores = Stores.open(
        spark, str(tmp_path / "out"), Database.embedded(spark) if in_database else None
    )
    ingest = Ingest(stores, DRIVERS)
    inbox.deliver(DRIVERS, [make_report(), make_report(), make_report(status="parked")])
    fail_once(monkeypatch, stores.lake, "append", after_doing_it=False)
    with pytest.raises(StreamingQueryException, match="planned failure"):
        ingest.catch_up(inbox.folder)
    assert (ingest.stored().count(), ingest.facts_in(stores.lake).count()) == (2, 0)

    ingest.catch_up(inbox.folder)
    assert to_row_tuples(ingest.stored()) == to_row_tuples(ingest.facts_in(stores.lake))
    assert (ingest.stored().count(), read_stored_dead_letters(stores).count()) == (2, 1)


@pytest.mark.parametrize(
    "kind",
    [
        RideDedup,
        ZoneRanking,
        ZonePrices,
        PriceAlerts,
        DriverState,
        DriverSessions,
        SilenceAlerts,
        RideOffers,
    ],
    ids=lambda kind: kind.name,
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, inbox, tmp_path, monkeypatch, kind
):
    inbox.deliver(RIDES, [ride(5), ride(5), ride(6), ride(900)])
    inbox.deliver(
        DRIVERS, [make_report(0), make_report(60), make_report(900, driver_id=2)]
    )
    stream = kind(Stores.open(spark, str(tmp_path / "out")))
    fail_once(monkeypatch, stream, "store", after_doing_it=True)
    with pytest.raises(StreamingQueryException, match="planned failure"):
        stream.catch_up(inbox.folder)
    rows_at_crash = to_row_tuples(stream.stored())

    assert rows_at_crash
    assert_same_rows(to_row_tuples(stream.catch_up(inbox.folder)), rows_at_crash)


@pytest.mark.parametrize(
    "kind, table, work",
    [
        (PriceAlerts, "price_alerts", "Join"),
        (partial(Quarantine, feed=RIDES), "warehouse/dead_letter_queue", "Aggregate"),
        (ZoneRanking, f"warehouse/{ZONE_TABLE}", "Window"),
    ],
    ids=["alerts", "dead_letters", "ranking"],
)
def test_small_result_is_computed_before_shuffle_to_single_file(
    stores, inbox, monkeypatch, capsys, kind, table, work
):
    original_append = ParquetTable.append

    def explain_and_append(target, df, load_id):
        if target.path == f"{stores.root}/{table}":
            df.explain()
        return original_append(target, df, load_id)

    monkeypatch.setattr(ParquetTable, "append", explain_and_append)
    inbox.deliver(
        RIDES, [ride(240 * i, ride_id=i + 1, user_id=None) for i in range(10)] * 3
    )
    kind(stores).catch_up(inbox.folder)
    write_stage_plan, upstream_plan = capsys.readouterr().out.split("Exchange", 1)

    assert work not in write_stage_plan
    assert work in upstream_plan
    assert len(list(Path(stores.root, table).glob("*.parquet"))) == 1


def test_silence_alert_is_raised_immediately_then_resolved_or_retracted(stores, inbox):
    def process_and_get_alerts(*reports) -> list[tuple]:
        inbox.deliver(DRIVERS, reports)
        alerts_df = SilenceAlerts(stores).catch_up(inbox.folder).where("driver_id = 1")
        return to_row_tuples(alerts_df.select("last_seen", "resumed_at"))

    assert process_and_get_alerts(make_report(0), make_report(300, driver_id=2)) == []
    assert process_and_get_alerts(make_report(301, driver_id=2)) == [
        (timestamp_at(0), None)
    ]
    assert process_and_get_alerts(make_report(500)) == [
        (timestamp_at(0), timestamp_at(500))
    ]
    assert process_and_get_alerts(make_report(250)) == []


def test_ride_is_matched_to_driver_report_from_earlier_run(stores, inbox):
    midnight = 24 * 3600
    inbox.deliver(
        DRIVERS,
        [
            make_report(midnight - 30, driver_id=7),
            make_report(midnight - 200, driver_id=3),
        ],
    )
    RideOffers(stores).catch_up(inbox.folder)
    inbox.deliver(RIDES, [ride(midnight + 90), ride(midnight + 91, ride_id=2)])
    offers_df = RideOffers(stores).catch_up(inbox.folder).drop("message_id")
    assert_same_rows(
        to_row_tuples(offers_df),
        [(1, 7, 0, timestamp_at(midnight - 30)), (2, None, None, None)],
    )


def test_ride_is_rematched_for_reports_within_allowed_lateness(stores, inbox):
    def process_and_get_offers(feed, *records) -> list[tuple]:
        inbox.deliver(feed, records)
        return to_row_tuples(
            RideOffers(stores).catch_up(inbox.folder).select("driver_id", "distance_m")
        )

    assert process_and_get_offers(RIDES, ride(100)) == [(None, None)]
    assert process_and_get_offers(
        DRIVERS, make_report(98, driver_id=7, received_at=timestamp_at(105))
    ) == [(7, 0)]
    assert process_and_get_offers(
        DRIVERS,
        make_report(99, driver_id=7, status="on_trip", received_at=timestamp_at(130)),
    ) == [(None, None)]
    assert process_and_get_offers(
        DRIVERS, make_report(99, driver_id=8, received_at=timestamp_at(131))
    ) == [(None, None)]


def test_join_on_skewed_pickup_location_is_spread_across_partitions(
    stores, inbox, monkeypatch
):
    original_join = nearest._meet
    partition_counts = []

    def join_and_count_partitions(*args):
        pairs_df = original_join(*args)
        partition_counts.append(
            pairs_df.select(F.spark_partition_id()).distinct().count()
        )
        return pairs_df

    monkeypatch.setattr(nearest, "_meet", join_and_count_partitions)
    inbox.deliver(RIDES, [ride(10, ride_id=ride_id) for ride_id in range(400)])
    inbox.deliver(DRIVERS, [make_report(driver_id=driver_id) for driver_id in range(5)])
    assert (
        RideOffers(stores).catch_up(inbox.folder).where("driver_id = 0").count() == 400
    )
    assert min(partition_counts) >= 8


@pytest.mark.parametrize(
    "kind", [DriverState, DriverSessions, SilenceAlerts], ids=lambda kind: kind.name
)
def test_batch_writes_only_changed_rows_regardless_of_fleet_size(stores, inbox, kind):
    def process_and_count_rows_on_disk(*reports) -> int:
        inbox.deliver(DRIVERS, reports)
        assert kind(stores).catch_up(inbox.folder).count() >= 20_000
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(stores.root).rglob("*.parquet")
        )

    initial_count = process_and_count_rows_on_disk(
        *(make_report(driver_id=driver_id) for driver_id in range(20_000)),
        make_report(400, driver_id=-1),
    )
    assert 0 < process_and_count_rows_on_disk(make_report(410)) - initial_count <= 2


def test_dedup_state_persists_in_rocksdb_across_restarts(stores, inbox):
    for rides in ([ride(), ride()], [ride(), ride(ride_id=2)]):
        inbox.deliver(RIDES, rides)
        deduplicated_df = RideDedup(stores).catch_up(inbox.folder)
    assert sorted(to_row_tuples(deduplicated_df.select("ride_id"))) == [(1,), (2,)]
    assert (
        "RocksDBStateStoreProvider"
        in Path(stores.checkpoint(RideDedup.name), "offsets", "1").read_text()
    )
    assert all(stores.spark.conf.get(key, None) is None for key in RideDedup.settings)


def test_batch_jobs_can_read_archive_written_by_stream(stores, inbox):
    inbox.deliver(RIDES, [ride(), ride(), ride(user_id=None)])
    Archiver(stores, RIDES).catch_up(inbox.folder)
    assert to_row_tuples(dash_total_rides(stores.spark, stores.root)) == [(2,)]


def test_live_stream_processes_new_messages(stores, inbox):
    ingest = Ingest(stores, RIDES)
    ingest.refresh_seconds = 1
    query = runner.start(
        ingest, create_file_source(stores.spark, inbox.folder), live=True
    )
    try:
        query.processAllAvailable()
        inbox.deliver(RIDES, [ride()])
        deadline = time.monotonic() + 120
        while ingest.stored().isEmpty():
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.2)
    finally:
        query.stop()


def test_ingest_streams_trigger_twice_as_often_as_price_and_zone_streams(stores):
    service = Service(stores)
    streams = (service.rides, service.drivers, service.prices, service.zones)
    assert [stream.refresh_seconds for stream in streams] == [5, 5, 10, 10]
    assert len({stores.checkpoint(stream.name) for stream in streams}) == 4


def test_stream_failure_stops_live_run_and_is_recorded_in_health_table(
    stores, inbox, monkeypatch
):
    inbox.deliver(DRIVERS, [make_report()])
    fail_once(monkeypatch, stores.lake, "append", after_doing_it=False)
    service = Service(stores)
    with pytest.raises(StreamingQueryException, match="planned failure"):
        service.run(create_file_source(stores.spark, inbox.folder), live=True)

    assert not stores.spark.streams.active
    failures_df = service.health.table.read().where("failed_writes > 0")
    assert to_row_tuples(
        failures_df.select("stream", "completed", "warehouse_rows", "lake_rows")
    ) == [("ingest_driver_locations", False, 1, 0)]


def test_health_table_retains_batches_beyond_recent_progress_limit(stores, inbox):
    for seconds in range(5):
        inbox.deliver(DRIVERS, [make_report(seconds)])
    service = Service(stores)
    stores.spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 2)
    try:
        service.run(
            create_file_source(stores.spark, inbox.folder, {"maxFilesPerTrigger": "1"})
        )
    finally:
        stores.spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    batches_df = service.health.table.read().where(
        "stream = 'ingest_driver_locations' AND completed"
    )
    assert sorted(to_row_tuples(batches_df.select("batch_id"))) == [
        (batch_id,) for batch_id in range(6)
    ]
    assert batches_df.where("input_rows_per_second > 0").count() >= 4


def test_large_backlog_is_ingested_in_multiple_batches_but_priced_in_one(
    stores, inbox, monkeypatch
):
    monkeypatch.setattr(topics, "PORTION_BYTES_PER_TASK", 1)
    for seconds in (900, 901, 0):
        inbox.deliver(RIDES, [ride(seconds), ride(seconds, user_id=None)])

    assert Ingest(stores, RIDES).catch_up(inbox.folder).count() == 3
    assert read_stored_dead_letters(stores).select("epoch_id").distinct().count() == 3
    prices_df = SurgePricing(stores).catch_up(inbox.folder)
    assert sorted(to_row_tuples(prices_df.select("window_start", "ride_count"))) == [
        (timestamp_at(0), 2),
        (timestamp_at(840), 4),
    ]


def test_four_streams_share_one_database(spark, awkward_dir, tmp_path):
    service = Service(
        Stores.open(spark, str(tmp_path / "out"), Database.embedded(spark))
    )
    service.run(create_file_source(spark, awkward_dir))
    assert_matches_sql(service.summary(), service_sql.OUTPUT_SUMMARY, awkward_dir)
    assert_matches_sql(
        service.agreement(), service_sql.STORE_RECONCILIATION, awkward_dir
    )


def test_kafka_source_starts_from_latest_offsets():
    spark = MagicMock()
    create_kafka_source(spark, "broker.invalid:9092", {"maxOffsetsPerTrigger": "1000"})(
        DRIVERS
    )
    spark.readStream.format.assert_called_once_with("kafka")
    assert spark.readStream.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "driver_locations",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
    }


def test_kafka_records_decode_to_messages_with_distinct_ids(spark):
    records_df = spark.sql(
        "SELECT *, TIMESTAMP '2025-03-09 00:00:00Z' AS timestamp "
        "FROM VALUES (0, 1L, binary('é')), (1, 1L, NULL), (1, 0L, binary('{}')) AS records(partition, offset, value)"
    )
    message_ids, payloads, timestamps = zip(*to_row_tuples(decode_records(records_df)))
    assert (len(set(message_ids)), payloads, set(timestamps)) == (
        3,
        ("é", None, "{}"),
        {timestamp_at(0)},
    )
