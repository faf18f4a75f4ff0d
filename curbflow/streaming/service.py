"""Run the dashboard's four streams together: ride ingestion, driver ingestion, surge pricing and zone ranking."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators import audits
from curbflow.operators.dead_letters import deduplicate_dead_letters
from curbflow.operators.surge import PRICE_SCHEMA, PRICE_TABLE
from curbflow.operators.zones import ZONE_TABLE
from curbflow.sinks.stores import Stores
from curbflow.sources.feeds import DRIVERS, RIDES
from curbflow.sources.topics import TopicSource, create_file_source
from curbflow.streaming.demand import ZoneRanking
from curbflow.streaming.health import HealthLog
from curbflow.streaming.ingest import Ingest
from curbflow.streaming.pricing import SurgePricing
from curbflow.streaming.runner import Stream, run


class Service:
    """Runs the four core streams against shared stores and logs their health metrics."""

    def __init__(self, stores: Stores):
        self.stores = stores
        self.rides = Ingest(stores, RIDES)
        self.drivers = Ingest(stores, DRIVERS)
        self.prices = SurgePricing(stores)
        self.zones = ZoneRanking(stores)
        self.health = HealthLog(stores)

    def run(
        self,
        topics: TopicSource,
        live: bool = False,
        console: bool = False,
        also: Sequence[Stream] = (),
    ) -> None:
        """Process the backlog, then keep running if ``live`` is set.

        ``console`` also prints each micro-batch. A failure in any stream stops all streams.
        """
        with self.health:
            run(
                [self.prices, self.zones, self.rides, self.drivers, *also],
                topics,
                live,
                console,
                watch=self.health,
            )

    def summary(self) -> DataFrame:
        """Return row counts and ride totals per output, using current versions and deduplicated dead letters."""
        null_total = F.lit(None).cast("bigint")
        outputs = [
            (RIDES.fact_table, self.rides.stored(), null_total),
            (DRIVERS.fact_table, self.drivers.stored(), null_total),
            (PRICE_TABLE, self.prices.stored(), F.zeroifnull(F.sum("ride_count"))),
            (ZONE_TABLE, self.zones.stored(), F.zeroifnull(F.sum("ride_demand"))),
            (
                "dead_letter_rides",
                deduplicate_dead_letters(self.rides.dead_letters()),
                null_total,
            ),
            (
                "dead_letter_drivers",
                deduplicate_dead_letters(self.drivers.dead_letters()),
                null_total,
            ),
        ]
        summary_dfs = (
            df.agg(
                F.lit(name).alias("output_name"),
                F.count("*").alias("row_count"),
                total.alias("ride_total"),
            )
            for name, df, total in outputs
        )
        return reduce(DataFrame.unionByName, summary_dfs)

    def agreement(self) -> DataFrame:
        """Return warehouse and lake row counts per fact table, plus the number of rows found in only one store."""
        schemas = {
            RIDES.fact_table: RIDES.wide_schema,
            DRIVERS.fact_table: DRIVERS.wide_schema,
            PRICE_TABLE: PRICE_SCHEMA,
            ZONE_TABLE: self.zones.schema,
        }

        def reconcile_table(table: str) -> DataFrame:
            store_dfs = (
                store.read(table, schemas[table])
                for store in (self.stores.warehouse, self.stores.lake)
            )
            return audits.agreement(*store_dfs).select(
                F.lit(table).alias("table_name"), "*"
            )

        return reduce(DataFrame.unionByName, map(reconcile_table, schemas))


def _run_until_caught_up(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Service:
    service = Service(Stores.open(spark, out_dir))
    service.run(create_file_source(spark, data_dir))
    return service


def all_streams_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the backlog with all four streams and return the row count of each output.

    The result has six rows: one per fact table and one for each feed's dead letters. The pricing and zone rows
    count only current versions and also include the total number of rides.
    """
    return _run_until_caught_up(spark, data_dir, out_dir).summary()


def fact_store_agreement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the backlog with all four streams, then reconcile warehouse and lake fact tables row by row.

    The streams keep both stores in sync. A mismatch indicates either a backfill, which rebuilds only the lake,
    or an external modification.
    """
    return _run_until_caught_up(spark, data_dir, out_dir).agreement()


def stream_health_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the four streams and return input rate, write times, state size and failures per stream and micro-batch.

    ``completed`` is false for a batch whose write failed. The metrics are persisted in ``stream_health``.
    """
    return _run_until_caught_up(spark, data_dir, out_dir).health.table.read()
