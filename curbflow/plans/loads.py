"""Idempotent jobs that load and maintain stored tables."""

from datetime import UTC, date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.clock import utc_date
from curbflow.functions.grid import CELL, zone_at, zone_columns
from curbflow.operators import dead_letters
from curbflow.operators.expectations import check_loads
from curbflow.operators.joins import LookupTable
from curbflow.operators.merging import RIDE_KEY, get_ride_upserts
from curbflow.operators.validation import accepted, get_rejects_with_reasons
from curbflow.operators.zones import with_cell
from curbflow.plans.inputs import read_topic_records, read_valid_records
from curbflow.sinks.lake import (
    DAY_COLUMNS,
    DAY_SCHEMA,
    compact,
    get_daily_stats,
    make_day_filter,
    with_day_columns,
)
from curbflow.sinks.parquet import ParquetTable, publish_table
from curbflow.sinks.staging import new_load_id
from curbflow.sinks.stores import Stores
from curbflow.sources.feeds import DRIVERS, FEEDS, RIDES, Feed
from curbflow.sources.tables import union_feeds, read_archive, read_dead_letters
from curbflow.workspace import (
    run_in_parallel,
    create_local_dataframe,
    materialize,
    resolve_output_dir,
)


def backfill(
    stores: Stores, feed: Feed, records: DataFrame, day: date | None = None
) -> ParquetTable:
    """Overwrite the lake's arrival-date partitions with valid records, for all dates in ``records`` or only ``day``.

    Rejects and their failed rules go to the matching partitions of ``rejected_<source>``. Returns the fact table.
    """
    if day:
        day_start, day_end = (
            datetime.combine(day, bound, UTC) for bound in (time.min, time.max)
        )
        records = records.where(F.col("received_at").between(day_start, day_end))
    dated_df = with_day_columns(records, "received_at").select(
        *feed.fields, *DAY_COLUMNS
    )
    fact_table = stores.lake.table(feed.fact_table, feed.wide_schema)
    reject_table = stores.lake.table(
        f"rejected_{feed.source}", f"{feed.wide_schema}, failed_rules STRING"
    )
    writes = {
        fact_table: accepted(dated_df, feed),
        reject_table: get_rejects_with_reasons(dated_df, feed),
    }
    day_filter = make_day_filter(day) if day else fact_table.touched_by(dated_df)
    run_in_parallel(
        stores.spark,
        lambda table: table.replace(table.clustered(writes[table]), clear=day_filter),
        writes,
    )
    return fact_table


def _compute_daily_totals(fact_table: ParquetTable, feed: Feed) -> DataFrame:
    """Count the rows and distinct senders in each daily partition of a lake table."""
    aggregations = F.count("*").alias("row_count"), F.count_distinct(feed.sender).alias(
        "sender_count"
    )
    return fact_table.read().groupBy(*DAY_COLUMNS).agg(*aggregations)


def lake_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild both lake fact tables from the archives and return row and sender counts per daily partition.

    The latest partition is reloaded at the end, since more records may have arrived during the backfill.
    """
    stores = Stores.open(spark, out_dir)

    def backfill_feed(feed: Feed) -> DataFrame:
        fact_table = backfill(stores, feed, read_archive(spark, data_dir, feed))
        archive = read_archive(spark, data_dir, feed)
        if latest_day := archive.agg(utc_date(F.max("received_at"))).first()[0]:
            backfill(stores, feed, archive, latest_day)
        return _compute_daily_totals(fact_table, feed).select(
            F.lit(feed.fact_table).alias("table_name"), "*"
        )

    return reduce(DataFrame.unionByName, run_in_parallel(spark, backfill_feed, FEEDS))


def apply_quality_gate(stores: Stores, feed: Feed, records: DataFrame) -> DataFrame:
    """Publish daily partitions that pass all checks, quarantine the rest in ``held_<source>``, and return results."""
    dated_df = with_day_columns(records, "received_at").withColumn(
        "load_date", utc_date("received_at")
    )
    check_results = materialize(check_loads(dated_df, feed))
    history_table = stores.table(
        f"checks_{feed.source}", check_results.schema, ["load_date"]
    )
    history_table.replace(history_table.clustered(check_results))
    day_status = LookupTable(
        check_results.groupBy("load_date").agg(F.bool_and("passed").alias("passed")),
        ["load_date"],
    )
    passed_df, failed_df = (
        day_status.joined_to(dated_df).where(F.col("passed") == passed)
        for passed in (True, False)
    )

    fact_table = stores.lake.table(feed.fact_table, feed.wide_schema)
    reject_table = stores.lake.table(
        f"rejected_{feed.source}", f"{feed.wide_schema}, failed_rules STRING"
    )
    quarantine_table = stores.lake.table(
        f"held_{feed.source}",
        f"message_id BIGINT, {feed.wide_schema}, received_at TIMESTAMP",
    )
    passed_df = passed_df.select(*feed.fields, *DAY_COLUMNS)
    day_filter = fact_table.touched_by(dated_df)
    writes = {
        fact_table: accepted(passed_df, feed),
        reject_table: get_rejects_with_reasons(passed_df, feed),
    }
    writes[quarantine_table] = failed_df.select(*records.columns, *DAY_COLUMNS)
    run_in_parallel(
        stores.spark,
        lambda table: table.replace(table.clustered(writes[table]), clear=day_filter),
        writes,
    )

    published_counts = (
        fact_table.read().groupBy(F.make_date(*DAY_COLUMNS).alias("load_date")).count()
    )
    return (
        check_results.join(published_counts, "load_date", "left")
        .withColumn("published_rows", F.zeroifnull("count"))
        .drop("count")
    )


def daily_quality_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run seven data quality checks per archive and day, publish the days that pass all, and quarantine the rest.

    Each check allows up to 5% of rows to fail. Returns every check result with the day's published row count.
    """
    stores = Stores.open(spark, out_dir)
    return union_feeds(
        lambda feed: apply_quality_gate(
            stores, feed, read_archive(spark, data_dir, feed)
        )
    )


def compact_facts(stores: Stores, feed: Feed, before: date = date.max) -> DataFrame:
    """Compact small files in a feed's fact table and return daily row, sender and before/after file counts."""
    table = stores.lake.table(feed.fact_table, feed.wide_schema)
    stats_before = compact(table, before)
    file_counts = [
        (day.year, day.month, day.day, stats_before[day].files, stats.files)
        for day, stats in get_daily_stats(table).items()
    ]
    schema = f"{DAY_SCHEMA}, files_before BIGINT, files_after BIGINT"
    return _compute_daily_totals(table, feed).join(
        create_local_dataframe(stores.spark, file_counts, schema), list(DAY_COLUMNS)
    )


def star_schema_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the ride and driver fact tables and the zone dimension, and return the zones with usage statistics.

    Facts are the valid records, including duplicates. The load fails unless each fact matches exactly one zone.
    """
    root = f"{resolve_output_dir(spark, out_dir)}/star"

    def load_facts(feed: Feed) -> tuple[str, DataFrame]:
        fact_df = read_valid_records(spark, data_dir, feed).withColumn(
            "zone_id", zone_at(feed.lat, feed.long)
        )
        return feed.source, publish_table(fact_df, f"{root}/{feed.fact_table}")

    facts_by_source = dict(run_in_parallel(spark, load_facts, FEEDS))
    fact_zones = union_feeds(
        lambda feed: with_cell(facts_by_source[feed.source], feed).select(
            "zone_id", *CELL, "received_at"
        )
    )
    zone_stats = materialize(
        fact_zones.groupBy("zone_id", *CELL).agg(
            F.count_if(F.col("source") == RIDES.source).alias("ride_rows"),
            F.count_if(F.col("source") == DRIVERS.source).alias("driver_rows"),
            F.min("received_at").alias("first_received"),
        )
    )
    dim_zones = publish_table(
        zone_stats.select(*CELL).withColumns(zone_columns()), f"{root}/dim_zones"
    )
    check_zone_integrity(zone_stats, dim_zones)
    return dim_zones.join(zone_stats.drop(*CELL), "zone_id")


def check_zone_integrity(facts: DataFrame, dim_zones: DataFrame) -> None:
    """Raise ``ValueError`` unless every ``zone_id`` in the facts matches exactly one dimension row."""
    unique_zones = dim_zones.groupBy("zone_id").count().where(F.col("count") == 1)
    if orphan := facts.join(unique_zones, "zone_id", "left_anti").first():
        raise ValueError(
            f"Zone {orphan.zone_id} does not have exactly one row in dim_zones."
        )


def get_ride_table(stores: Stores) -> ParquetTable:
    """Return the current rides table, partitioned by arrival date. Each row records its last merge ID and action."""
    record_schema = f"{RIDES.wide_schema}, message_id BIGINT, received_at TIMESTAMP"
    schema = f"{record_schema}, action STRING, merge_id STRING, received_date DATE"
    return stores.table("current_rides", schema, ["received_date"])


def upsert_rides(table: ParquetTable, rides: DataFrame) -> str:
    """Insert new valid rides, update existing ones with strictly newer versions, and return the merge ID.

    Only the affected daily partitions are rewritten.
    """
    merge_id = new_load_id()
    table.folder.recover()
    changes = get_ride_upserts(table.read(), rides)
    changes = changes.withColumns(
        {"merge_id": F.lit(merge_id), "received_date": utc_date("received_at")}
    )
    table.upsert(
        materialize(changes) if table.folder.exists() else changes, RIDE_KEY, merge_id
    )
    return merge_id


def ride_fact_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the archive and then the topic, keeping the latest row per ride and rider.

    Returns the table with an ``action`` column showing how the topic merge affected each row.
    """
    table = get_ride_table(Stores.open(spark, out_dir))
    upsert_rides(table, read_valid_records(spark, data_dir, RIDES))
    merge_id = upsert_rides(
        table, accepted(read_topic_records(spark, data_dir, RIDES), RIDES)
    )
    action = F.when(F.col("merge_id") == merge_id, F.col("action")).otherwise(
        "unchanged"
    )
    return table.read().withColumn("action", action).drop("merge_id", "received_date")


def reprocess_dead_letters(stores: Stores, dead_letter_df: DataFrame) -> DataFrame:
    """Repair dead letters, append those that become valid to the fact tables, and return every record's outcome.

    A ledger table tracks each record under the run that first processed it, and facts are appended from the ledger.
    This prevents duplicate loads, even if the queue has grown or an earlier run was interrupted.
    """
    run_id = new_load_id()
    records = (
        dead_letter_df.select(*dead_letters.RECORD_COLUMNS)
        .distinct()
        .withColumn("original", F.struct(*dead_letters.RECORD_COLUMNS))
    )
    repair_results = dead_letters.repair_records(records).withColumn(
        "run_id", F.lit(run_id)
    )
    ledger_table = stores.table("dead_letter_ledger", repair_results.schema, ["run_id"])
    ledger_table.append(
        repair_results.join(
            ledger_table.read().select("original"), "original", "left_anti"
        ),
        run_id,
    )

    ledger_df = ledger_table.read()
    recovered_df = ledger_df.where(F.col("recovered"))
    feeds_by_source = {feed.source: feed for feed in FEEDS}

    def append_recovered(batch: Row) -> None:
        feed = feeds_by_source[batch.source]
        batch_df = recovered_df.where(
            (F.col("run_id") == batch.run_id) & (F.col("source") == batch.source)
        )
        stores.append_facts(
            feed.fact_table,
            batch_df.select(*feed.fields),
            batch["count"],
            f"recovered-{batch.run_id}",
        )

    run_in_parallel(
        stores.spark,
        append_recovered,
        recovered_df.groupBy("run_id", "source").count().collect(),
    )
    result = ledger_df.drop("original", "run_id")
    publish_table(
        result.where(~F.col("recovered")).drop("recovered"), f"{stores.root}/quarantine"
    )
    return result


def dead_letter_reprocess(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fix swapped coordinates and malformed statuses in dead letters, and load recovered records into the fact tables.

    Returns each record after repair with a ``recovered`` flag, deduplicating rows from replayed batches.
    Records that are still invalid stay in ``quarantine``. Rerunning the job adds no rows.
    """
    return reprocess_dead_letters(
        Stores.open(spark, out_dir), read_dead_letters(spark, data_dir)
    )
