"""Streaming job that matches each ride request to the nearest available driver."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.clock import MICROS_PER_SECOND, add_seconds, slot_number
from curbflow.operators.joins import LookupTable
from curbflow.operators.nearest import nearest_drivers
from curbflow.operators.periods import compute_covering_ranges, overlaps_any_range
from curbflow.settings import (
    DAY,
    EVENT_REFRESH_SECONDS,
    LATENESS_SECONDS,
    MINUTE,
    OFFER_TTL_SECONDS,
)
from curbflow.sinks.parquet import coalesce_for_write
from curbflow.sinks.stores import Stores
from curbflow.sources.feeds import DRIVERS, RIDES
from curbflow.sources.topics import TopicSource
from curbflow.streaming.runner import MicroBatch, Stream, read_clean_stream
from curbflow.workspace import materialize, repartition_across_cores

_RIDE_COLUMNS = (
    "message_id",
    "ride_id",
    "pickup_lat",
    "pickup_long",
    "event_time",
    "arrival",
)
_REPORT_COLUMNS = (
    "message_id",
    "driver_id",
    "driver_lat",
    "driver_long",
    "status",
    "event_time",
)


class RideOffers(Stream):
    """Reads both topics under one checkpoint and matches each ride against the position reports received so far.

    Reports are stored in a table partitioned by day, and each batch reads only the minutes preceding its rides. A
    stream-stream join would instead pair every ride with every nearby report from the previous two minutes.

    A ride stays open for the allowed lateness after it arrives. It is rematched if more reports arrive in that
    period, so the result does not depend on micro-batch boundaries.
    """

    name = "ride_offers"
    refresh_seconds = EVENT_REFRESH_SECONDS

    def __init__(self, stores: Stores):
        super().__init__(stores)
        self.reports = stores.table(
            "position_reports",
            "message_id BIGINT, driver_id INT, driver_lat DOUBLE, driver_long DOUBLE, status STRING, "
            "event_time TIMESTAMP, minute BIGINT, day BIGINT",
            ["day"],
        )
        self.offers = stores.keyed_table(
            self.name,
            "message_id BIGINT, ride_id INT, driver_id INT, distance_m INT, reported_at TIMESTAMP",
            ["message_id"],
        )
        self.rides = stores.table(
            "offered_rides",
            "message_id BIGINT, ride_id INT, pickup_lat DOUBLE, pickup_long DOUBLE, "
            "event_time TIMESTAMP, arrival BIGINT",
        )

    def transform(self, topics: TopicSource) -> DataFrame:
        events = read_clean_stream(topics, RIDES).unionByName(
            read_clean_stream(topics, DRIVERS), allowMissingColumns=True
        )
        return events.withColumn("arrival", F.unix_micros("received_at")).drop(
            "user_id", "timestamp", "received_at"
        )

    def counters(self) -> list[Column]:
        first_arrival = F.min(F.when(F.isnotnull("driver_id"), F.col("arrival")))
        return [
            F.count("driver_id").alias("reports"),
            first_arrival.alias("first_arrival"),
        ]

    def store(self, batch: MicroBatch) -> None:
        rides = new_rides = batch.rows.where(F.isnotnull("ride_id")).select(
            *_RIDE_COLUMNS
        )
        time_buckets = {
            "minute": slot_number("event_time", MINUTE),
            "day": slot_number("event_time", DAY),
        }
        new_reports = (
            batch.rows.where(F.isnotnull("driver_id"))
            .select(*_REPORT_COLUMNS)
            .withColumns(time_buckets)
        )
        report_count = batch.counts["reports"]
        needs_rematch = False
        if report_count:
            open_rides = self.rides.read().where(
                F.col("arrival")
                >= batch.counts["first_arrival"] - LATENESS_SECONDS * MICROS_PER_SECOND
            )
            if needs_rematch := not open_rides.isEmpty():
                rides = rides.unionByName(open_rides).distinct()
        if report_count < batch.size:
            self.rides.append(
                coalesce_for_write(new_rides, batch.size - report_count), batch.load_id
            )
        if report_count < batch.size or needs_rematch:
            # The search scans the rides several times; materialize them to avoid repeating the filter and shuffle.
            rides = materialize(
                repartition_across_cores(rides.drop("arrival"), "message_id")
            )
            matches = nearest_drivers(rides, self._reports_around(rides, new_reports))
            self.offers.put(matches, batch.load_id)
        # Write the reports last so the search does not reread rows that are already in this batch.
        if report_count:
            self.reports.append(
                coalesce_for_write(new_reports, report_count), batch.load_id
            )

    def stored(self) -> DataFrame:
        return self.offers.read()

    def _reports_around(self, rides: DataFrame, new_reports: DataFrame) -> DataFrame:
        """Return the stored and new reports from the minutes that overlap the rides' lookback windows.

        A few minute ranges drive partition pruning and file skipping, then a semi join selects the rows. On replay,
        ``new_reports`` may already be stored; this is safe because a driver's track keeps one report per timestamp.
        """
        lookback_start = add_seconds("event_time", -OFFER_TTL_SECONDS)
        lookback_minutes = F.sequence(
            slot_number(lookback_start, MINUTE), slot_number("event_time", MINUTE)
        )
        minute_lookup = LookupTable(
            rides.select(F.explode(lookback_minutes).alias("minute")).distinct(),
            ["minute"],
        )
        minute_ranges = compute_covering_ranges(minute_lookup.rows, "minute")
        day_ranges = [
            range(first * MINUTE // DAY, last * MINUTE // DAY + 1)
            for first, last in minute_ranges
        ]
        stored_reports = self.reports.read(
            lambda partition: any(int(partition["day"]) in days for days in day_ranges)
        )
        reports = stored_reports.unionByName(new_reports)
        return minute_lookup.joined_to(
            reports.where(overlaps_any_range("minute", "minute", minute_ranges)),
            "left_semi",
        )


def ride_driver_match_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each valid ride to the nearest driver within 2 km who reported as available in the preceding two minutes.

    Only each driver's latest report as of the request is considered. Unmatched rides are retained with nulls.
    Matches are non-exclusive offers, so one driver can be matched to multiple rides.
    """
    return RideOffers(Stores.open(spark, out_dir)).catch_up(data_dir)
