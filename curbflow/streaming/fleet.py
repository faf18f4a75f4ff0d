"""Streaming jobs that track drivers. Late reports are never dropped, so results do not depend on arrival order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbflow.functions.clock import seconds_between, slot_number, slot_start
from curbflow.functions.grid import zone_at
from curbflow.operators.periods import compute_covering_ranges, overlaps_any_range
from curbflow.operators.runs import merge_sessions, build_partial_sessions
from curbflow.operators.tracks import latest_report
from curbflow.settings import (
    EVENT_REFRESH_SECONDS,
    HOUR,
    REPORT_TTL_SECONDS,
    SESSION_GAP_SECONDS,
)
from curbflow.sinks.parquet import coalesce_for_write
from curbflow.sinks.stores import Stores
from curbflow.sources.feeds import DRIVERS
from curbflow.sources.topics import TopicSource
from curbflow.streaming.runner import MicroBatch, Stream, read_clean_stream
from curbflow.workspace import materialize


class DriverState(Stream):
    """Upserts each driver's latest report. Each batch writes only the drivers who reported in it."""

    name = "driver_state"
    output_mode = "update"
    in_portions = True
    refresh_seconds = EVENT_REFRESH_SECONDS

    def __init__(self, stores: Stores):
        super().__init__(stores)
        self.table = stores.keyed_table(
            self.name,
            "driver_id INT, status STRING, driver_lat DOUBLE, driver_long DOUBLE, zone_id STRING, "
            "last_seen TIMESTAMP, report_count BIGINT",
            ["driver_id"],
        )

    def transform(self, source: TopicSource) -> DataFrame:
        return (
            read_clean_stream(source, DRIVERS)
            .groupBy("driver_id")
            .agg(
                latest_report("status", "driver_lat", "driver_long").alias("last"),
                F.count("*").alias("report_count"),
            )
            .select(
                "driver_id",
                "last.status",
                "last.driver_lat",
                "last.driver_long",
                zone_at("last.driver_lat", "last.driver_long").alias("zone_id"),
                F.col("last.event_time").alias("last_seen"),
                "report_count",
            )
        )

    def store(self, batch: MicroBatch) -> None:
        self.table.put(coalesce_for_write(batch.rows, batch.size), batch.load_id)

    def stored(self) -> DataFrame:
        return self.table.read()


class DriverSessions(Stream):
    """Merges each batch into its drivers' stored sessions in overlapping or adjacent time ranges.

    State is kept in the output table. Spark's session windows would either withhold open sessions or emit the full
    history with every batch, and they would drop a late report that bridges two closed sessions.
    """

    name = "driver_sessions"
    in_portions = True
    gap_seconds = SESSION_GAP_SECONDS

    def __init__(self, stores: Stores):
        super().__init__(stores)
        self.table = stores.keyed_table(
            self.name,
            "driver_id INT, session_start TIMESTAMP, session_end TIMESTAMP, report_count BIGINT, "
            "on_trip_reports BIGINT, first_slot BIGINT, last_slot BIGINT",
            ["driver_id", "session_start"],
        )

    def transform(self, source: TopicSource) -> DataFrame:
        return (
            read_clean_stream(source, DRIVERS)
            .where(F.col("status") != "offline")
            .select("driver_id", "event_time", "status")
        )

    def store(self, batch: MicroBatch) -> None:
        counts = F.count("*").alias("report_count"), F.count_if(
            F.col("status") == "on_trip"
        ).alias("on_trip_reports")
        sums = [F.sum(name).alias(name) for name in ("report_count", "on_trip_reports")]
        partial_df = build_partial_sessions(
            batch.rows, "driver_id", self.gap_seconds, *counts
        )
        slots = {
            f"{bound}_slot": slot_number(f"{bound}_time", self.gap_seconds)
            for bound in ("first", "last")
        }

        ranges = (
            []
            if self.table.is_empty()
            else compute_covering_ranges(partial_df.withColumns(slots), "first_slot")
        )
        overlaps_batch = overlaps_any_range(
            "first_slot", "last_slot", [(low - 1, high + 1) for low, high in ranges]
        )
        stored_df = self.table.read(
            lambda df: df.where(overlaps_batch).join(
                partial_df, "driver_id", "left_semi"
            )
        )
        aligned_df = stored_df.drop(*slots).withColumnsRenamed(
            {"session_start": "first_time", "session_end": "last_time"}
        )
        merged_df = (
            merge_sessions(
                aligned_df.unionByName(partial_df), "driver_id", self.gap_seconds, *sums
            )
            .withColumns(slots)
            .withColumnsRenamed(
                {"first_time": "session_start", "last_time": "session_end"}
            )
        )
        self.table.update(stored_df, merged_df, batch.load_id)

    def stored(self) -> DataFrame:
        return self.table.read().drop("first_slot", "last_slot")


class SilenceAlerts(Stream):
    """Sessionizes driver reports and stores an alert for each session that times out without an offline report.

    The current time is the latest event time across all drivers, so a timeout is detected even if the driver never
    reports again. A subsequent report sets ``resumed_at``, and a late report that closes the gap retracts the alert.
    Each batch recomputes the drivers who reported in it or had not yet timed out, and writes only the changed rows.
    """

    name = "silence_alerts"
    in_portions = True
    gap_seconds = REPORT_TTL_SECONDS

    def __init__(self, stores: Stores):
        super().__init__(stores)
        self.spells = stores.keyed_table(
            "reporting_spells",
            "driver_id INT, first_time TIMESTAMP, last_time TIMESTAMP, last STRUCT<"
            "event_time: TIMESTAMP, message_id: BIGINT, status: STRING, driver_lat: DOUBLE, driver_long: DOUBLE>",
            ["driver_id", "first_time"],
        )
        self.alerts = stores.keyed_table(
            self.name,
            "driver_id INT, last_seen TIMESTAMP, status STRING, zone_id STRING, resumed_at TIMESTAMP",
            ["driver_id", "last_seen"],
        )

    def transform(self, source: TopicSource) -> DataFrame:
        return read_clean_stream(source, DRIVERS).drop("timestamp", "received_at")

    def store(self, batch: MicroBatch) -> None:
        latest = latest_report("status", "driver_lat", "driver_long").alias("last")
        partial_df = build_partial_sessions(
            batch.rows, "driver_id", self.gap_seconds, latest
        )
        log_df = self.spells.log.read()
        recent_df = log_df.where(
            seconds_between("last_time", log_df.agg(F.max("last_time")).scalar())
            <= self.gap_seconds
        )
        affected_drivers_df = (
            partial_df.select("driver_id")
            .union(recent_df.select("driver_id"))
            .distinct()
        )

        def filter_affected_drivers(df: DataFrame) -> DataFrame:
            return df.join(affected_drivers_df, "driver_id", "left_semi")

        stored_df = self.spells.read(filter_affected_drivers)
        combined_df = stored_df.unionByName(partial_df)
        merged_df = materialize(
            merge_sessions(
                combined_df, "driver_id", self.gap_seconds, F.max("last").alias("last")
            )
        )
        # Write the sessions last, because a replayed batch uses them to find the drivers who had not yet timed out.
        self.alerts.update(
            self.alerts.read(filter_affected_drivers),
            self._alerts(merged_df),
            batch.load_id,
        )
        self.spells.update(stored_df, merged_df, batch.load_id)

    def stored(self) -> DataFrame:
        return self.alerts.read()

    def _alerts(self, sessions_df: DataFrame) -> DataFrame:
        """Build alerts for sessions with no final offline report that are followed by a gap over ``gap_seconds``."""
        max_event_time = sessions_df.agg(F.max("last_time")).scalar()
        resumed_at = F.lead("first_time").over(
            Window.partitionBy("driver_id").orderBy("first_time")
        )
        silent_seconds = seconds_between(
            "last_time", F.coalesce("resumed_at", max_event_time)
        )
        gaps_df = sessions_df.withColumn("resumed_at", resumed_at)
        return gaps_df.where(
            (silent_seconds > self.gap_seconds) & (F.col("last.status") != "offline")
        ).select(
            "driver_id",
            F.col("last_time").alias("last_seen"),
            "last.status",
            zone_at("last.driver_lat", "last.driver_long").alias("zone_id"),
            "resumed_at",
        )


class ActiveDrivers(Stream):
    """Keeps a HyperLogLog sketch of at most 16 KB per hour and status, and upserts its estimate."""

    name = "active_drivers"
    output_mode = "update"
    in_portions = True
    precision_bits = 14

    def __init__(self, stores: Stores):
        super().__init__(stores)
        self.table = stores.keyed_table(
            self.name,
            "hour_start TIMESTAMP, status STRING, report_count BIGINT, driver_estimate BIGINT",
            ["hour_start", "status"],
        )

    def transform(self, source: TopicSource) -> DataFrame:
        estimate = F.hll_sketch_estimate(
            F.hll_sketch_agg("driver_id", self.precision_bits)
        )
        return (
            read_clean_stream(source, DRIVERS)
            .groupBy(slot_start("event_time", HOUR).alias("hour_start"), "status")
            .agg(F.count("*").alias("report_count"), estimate.alias("driver_estimate"))
        )

    def store(self, batch: MicroBatch) -> None:
        self.table.put(coalesce_for_write(batch.rows, batch.size), batch.load_id)

    def stored(self) -> DataFrame:
        return self.table.read()


def driver_state_upsert_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each driver's current status, position and zone. Late reports are counted but never overwrite newer state.

    The current state comes from the valid report with the latest event time. Ties go to the highest message id.
    """
    return DriverState(Stores.open(spark, out_dir)).catch_up(data_dir)


def driver_sessions_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute drivers' working sessions, including open ones. A gap of more than ten minutes ends a session.

    Offline reports are ignored. A session runs from its first report to its last, and includes total and on-trip
    report counts.
    """
    return DriverSessions(Stores.open(spark, out_dir)).catch_up(data_dir)


def driver_silence_alerts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a driver stops reporting for over five minutes without going offline.

    Each alert records when and where the driver was last seen, and ``resumed_at`` is null until they report again.
    Timeouts are measured against the latest event time across all drivers, not processing time.
    """
    return SilenceAlerts(Stores.open(spark, out_dir)).catch_up(data_dir)


def approx_active_drivers_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the exact report count and approximate distinct driver count per hour and status.

    A driver is counted under each status that they reported in the hour. The typical error is below one percent.
    """
    return ActiveDrivers(Stores.open(spark, out_dir)).catch_up(data_dir)
