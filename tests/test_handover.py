"""Test that archive history and topic messages reconcile when the handover is interrupted or rerun."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from curbflow.cli import main
from curbflow.operators.zones import ZONE_TABLE
from curbflow.sinks.lake import Lake
from curbflow.sources.feeds import DRIVERS, RIDES
from curbflow.streaming.handover import (
    ArchiveSnapshot,
    archive_stream_handover,
    open_service,
)
from curbflow.streaming.handover_sql import HANDOVER_METRICS
from curbflow.streaming.ingest import read_stored_dead_letters
from curbflow.streaming.pricing import SurgePricing
from tests.compare import assert_matches_sql, assert_same_rows, to_row_tuples
from tests.tables import make_archive_table, make_report, ride


def archive(inbox, rides, reports=()) -> None:
    for feed, records in ((RIDES, rides), (DRIVERS, reports)):
        pq.write_table(
            make_archive_table(feed, records),
            Path(inbox.folder, f"{feed.source}.parquet"),
        )


def test_handover_metrics_match_sql(spark, data_dir):
    assert_matches_sql(
        archive_stream_handover(spark, data_dir), HANDOVER_METRICS, data_dir
    )


def test_interrupted_load_resumes_and_restarts_preserve_history(
    spark, inbox, stores, monkeypatch
):
    rides = [ride(message_id=message_id) for message_id in (-1, 63, 63, 2**40)] + [
        ride(message_id=7, user_id=None)
    ]
    reports = [make_report(), make_report(status="asleep")]
    archive(inbox, rides, reports)
    inbox.deliver(
        RIDES, [ride(message_id=message_id) for message_id in (-1, 63, 64, 7, 2**40)]
    )
    original_append = Lake.append

    def fail_on_zone_append(lake, name, df, load_id):
        if name == ZONE_TABLE:
            raise OSError("The lake is out of reach.")
        return original_append(lake, name, df, load_id)

    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(Lake, "append", fail_on_zone_append)
        ArchiveSnapshot(stores).load(inbox.folder)
    serve_args = [
        "serve",
        "--data-dir",
        inbox.folder,
        "--out-dir",
        stores.root,
        "--backlog",
    ]
    with pytest.raises(RuntimeError, match="incomplete"):
        main(serve_args)

    archive(inbox, [*rides, ride(message_id=64)], reports)
    main([*serve_args, "--history", inbox.folder])
    inbox.deliver(RIDES, [ride(10, message_id=65)])
    main(serve_args)
    ArchiveSnapshot(stores).load(inbox.folder)

    service = open_service(stores)
    assert to_row_tuples(
        service.prices.stored().select("ride_count", "pricing_status")
    ) == [(6, "HIGH SURGE")]
    assert to_row_tuples(service.zones.stored().select("ride_demand")) == [(6,)]
    assert (service.rides.stored().count(), service.drivers.stored().count()) == (5, 1)
    dead_letters = to_row_tuples(
        read_stored_dead_letters(stores).select("source", "epoch_id")
    )
    assert sorted(dead_letters) == [(DRIVERS.source, -1), (RIDES.source, -1)]
    assert set(
        to_row_tuples(service.agreement().select("only_in_warehouse", "only_in_lake"))
    ) == {(0, 0)}


def test_history_load_raises_if_streams_have_already_run(inbox, stores):
    archive(inbox, [ride()])
    SurgePricing(stores).catch_up(inbox.folder)
    with pytest.raises(RuntimeError, match="twice"):
        ArchiveSnapshot(stores).load(inbox.folder)


def test_load_counts_archive_in_one_pass_without_rereading_facts(
    spark, inbox, stores, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    scanned_dirs = []

    def track_reads(action):
        def wrapper(df):
            scanned_dirs.extend({Path(file).parent.name for file in df.inputFiles()})
            return action(df)

        return wrapper

    for name in ("count", "collect", "persist", "checkpoint"):
        monkeypatch.setattr(
            dataframe_cls, name, track_reads(getattr(dataframe_cls, name))
        )
    monkeypatch.setattr(
        dataframe_cls, "write", property(track_reads(dataframe_cls.write.fget))
    )
    archive(inbox, [ride()], [make_report(), make_report(status="asleep")])
    ArchiveSnapshot(stores).load(inbox.folder)

    read_counts = Counter(scanned_dirs)
    # One read each for the counts, the warehouse write and the lake write.
    assert read_counts[f"handover_{DRIVERS.source}"] == 3
    assert read_counts[RIDES.fact_table] == read_counts[DRIVERS.fact_table] == 0


def test_load_counts_redelivered_facts_once_and_deduplicates_rejects(
    inbox, stores, caplog
):
    # Synthetic invalid records. The last two differ only in an ID that overflows the message schema.
    invalid_overrides = [
        dict.fromkeys(DRIVERS.fields),
        {"status": ""},
        {"driver_lat": float("nan")},
    ] * 2
    invalid_overrides += [
        {"driver_id": driver_id, "status": "asleep"} for driver_id in (2**40, 2**41)
    ]
    facts = [
        make_report(message_id=-1),
        make_report(message_id=-1),
        make_report(),
        make_report(driver_id=2**40, timestamp=None),
    ]
    archive(
        inbox, [], facts + [make_report(**overrides) for overrides in invalid_overrides]
    )
    snapshot = ArchiveSnapshot(stores)
    snapshot.load(inbox.folder)

    assert to_row_tuples(
        snapshot.figures.read().select("table_name", "count_at_handover")
    ) == [(DRIVERS.fact_table, 3)]
    assert stores.warehouse.read(DRIVERS.fact_table, DRIVERS.wide_schema).count() == 3
    dead_letters = to_row_tuples(
        read_stored_dead_letters(stores).select("driver_id", "status")
    )
    assert_same_rows(
        dead_letters, [(None, None), (1, ""), (1, "available"), (None, "asleep")]
    )
    assert "had 8 rejects" in caplog.text
