"""Helpers for building test records, tables and topics. Timestamps are timezone-naive UTC."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from curbflow.operators.dead_letters import PAYLOAD_FIELDS
from curbflow.operators.parsing import filter_valid_event_time
from curbflow.operators.validation import accepted
from curbflow.sources.feeds import DRIVERS, FEEDS, RIDES, Feed

Record = dict[str, object]

START = datetime(2025, 3, 9)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ARROW_TYPES = {"INT": pa.int64(), "DOUBLE": pa.float64(), "STRING": pa.string()}
_TOPIC_SCHEMA = pa.schema(
    {"message_id": pa.int64(), "value": pa.string(), "received_at": _TIMESTAMP_TYPE}
)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def ride(seconds: float = 0, **overrides: object) -> Record:
    """Build a valid ride record, sent and received ``seconds`` after ``START``."""
    fields = {"ride_id": 1, "user_id": 1, "pickup_lat": 21.15, "pickup_long": 79.05}
    return {
        **fields,
        "timestamp": str(timestamp_at(seconds)),
        "received_at": timestamp_at(seconds),
        **overrides,
    }


def make_report(seconds: float = 0, **overrides: object) -> Record:
    """Build a valid driver position report, sent and received ``seconds`` after ``START``."""
    fields = {
        "driver_id": 1,
        "driver_lat": 21.15,
        "driver_long": 79.05,
        "status": "available",
    }
    return {
        **fields,
        "timestamp": str(timestamp_at(seconds)),
        "received_at": timestamp_at(seconds),
        **overrides,
    }


def make_dead_letter(
    record: Record,
    failed_at: str = "2025-03-01 10:00:00",
    epoch_id: int = 0,
    **overrides: object,
) -> Record:
    """Return a copy of the record with dead-letter queue metadata."""
    source = RIDES.source if "ride_id" in record else DRIVERS.source
    return {
        "source": source,
        "failed_at": failed_at,
        "epoch_id": epoch_id,
        **record,
        **overrides,
    }


def assign_message_ids(records: Sequence[Record], first_id: int = 0) -> list[Record]:
    """Return the records with each missing ``message_id`` set to ``first_id`` plus the record's index."""
    return [
        {"message_id": first_id + index, **record}
        for index, record in enumerate(records)
    ]


def _to_arrow_fields(fields: Mapping[str, str]) -> dict[str, pa.DataType]:
    return {name: _ARROW_TYPES[sql_type] for name, sql_type in fields.items()}


def make_archive_table(feed: Feed, records: Sequence[Record]) -> pa.Table:
    schema = pa.schema(
        {
            "message_id": pa.int64(),
            **_to_arrow_fields(feed.fields),
            "received_at": _TIMESTAMP_TYPE,
        }
    )
    return pa.Table.from_pylist(assign_message_ids(records), schema)


def make_topic_table(feed: Feed, records: Sequence[Record]) -> pa.Table:
    """Build a topic table. Each payload is the record's ``value`` if present, otherwise its fields as JSON."""
    payloads = (
        json.dumps({name: record.get(name) for name in feed.fields})
        for record in records
    )
    return pa.Table.from_pylist(
        [
            {"value": payload, **row}
            for payload, row in zip(payloads, assign_message_ids(records))
        ],
        _TOPIC_SCHEMA,
    )


def make_dead_letter_table(dead_letters: Sequence[Record]) -> pa.Table:
    metadata_fields = {
        "source": pa.string(),
        "failed_at": pa.string(),
        "epoch_id": pa.int64(),
    }
    return pa.Table.from_pylist(
        list(dead_letters),
        pa.schema({**metadata_fields, **_to_arrow_fields(PAYLOAD_FIELDS)}),
    )


def make_archive_df(
    spark: SparkSession, feed: Feed, records: Sequence[Record]
) -> DataFrame:
    """Build a DataFrame of records with the feed's archive schema."""
    return spark.createDataFrame(make_archive_table(feed, records))


def make_valid_df(
    spark: SparkSession, feed: Feed, records: Sequence[Record]
) -> DataFrame:
    """Build a DataFrame of valid records with an event time, the input most operators expect."""
    return filter_valid_event_time(
        accepted(make_archive_df(spark, feed, records), feed)
    )


def write_tables(
    folder: Path,
    rides: Sequence[Record] = (),
    reports: Sequence[Record] = (),
    dead_letters: Sequence[Record] = (),
    topics: Mapping[str, Sequence[Record]] | None = None,
) -> str:
    """Write all five tables as Parquet. Each topic defaults to its archive's records unless set in ``topics``."""
    folder.mkdir(exist_ok=True)
    for feed, records in ((RIDES, rides), (DRIVERS, reports)):
        messages = (topics or {}).get(feed.topic, records)
        pq.write_table(
            make_archive_table(feed, records), folder / f"{feed.source}.parquet"
        )
        pq.write_table(
            make_topic_table(feed, messages), folder / f"{feed.topic}.parquet"
        )
    pq.write_table(
        make_dead_letter_table(dead_letters), folder / "dead_letter_queue.parquet"
    )
    return str(folder)


class TopicFolder:
    """A directory of file-backed topics that receive messages incrementally."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._deliveries = 0
        self._next_id = 0
        for feed in FEEDS:
            Path(folder, f"{feed.topic}.parquet").mkdir(parents=True)
            self.deliver(feed, [])

    def deliver(self, feed: Feed, records: Sequence[Record]) -> None:
        """Append the records to the feed's topic as one Parquet file.

        The file is written under a hidden name and then renamed, so a running stream never reads a partial file.
        """
        topic_dir = Path(self.folder, f"{feed.topic}.parquet")
        pq.write_table(
            make_topic_table(feed, assign_message_ids(records, self._next_id)),
            topic_dir / "_incoming",
        )
        (topic_dir / "_incoming").rename(topic_dir / f"part-{self._deliveries}.parquet")
        self._deliveries += 1
        self._next_id += len(records)
