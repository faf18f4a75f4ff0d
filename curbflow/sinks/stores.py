"""The output stores of a deployment, with logging of write attempts."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbflow.sinks.lake import Lake
from curbflow.sinks.parquet import ParquetTable, coalesce_for_write
from curbflow.sinks.versioned import VersionedTable
from curbflow.sinks.warehouse import Database, JdbcWarehouse, ParquetWarehouse, Store
from curbflow.workspace import run_in_parallel, resolve_output_dir

log = logging.getLogger(__name__)

WAREHOUSE = "warehouse"
LAKE = "lake"


class WriteAttempt(NamedTuple):
    """The outcome of one attempt to write a load. Failed and replayed loads report zero rows written."""

    load_id: str
    store: str
    table: str
    rows_written: int
    seconds: float
    failed: bool


@dataclass
class Stores:
    """The warehouse, lake, keyed tables and stream checkpoints. ``on_write`` is called after each write attempt."""

    spark: SparkSession
    root: str
    warehouse: Store
    lake: Lake
    on_write: Callable[[WriteAttempt], None] | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        out_dir: str | None = None,
        database: Database | None = None,
    ) -> "Stores":
        """Open the stores under ``out_dir``. The warehouse uses JDBC if a database is given or set in the environment."""
        root = resolve_output_dir(spark, out_dir)
        database = database or Database.from_environment()
        warehouse = (
            JdbcWarehouse(spark, database)
            if database
            else ParquetWarehouse(spark, f"{root}/warehouse")
        )
        return cls(spark, root, warehouse, Lake(spark, f"{root}/lake"))

    def table(
        self, name: str, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> ParquetTable:
        """Return a Parquet table owned by a single job."""
        return ParquetTable(self.spark, f"{self.root}/{name}", schema, partition_by)

    def keyed_table(
        self, name: str, schema: str, key_cols: Sequence[str]
    ) -> VersionedTable:
        """Return a versioned table in which a single stream maintains the latest row per key."""
        return VersionedTable(self.spark, f"{self.root}/{name}", schema, key_cols)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/checkpoints/{stream_name}"

    def by_kind(self) -> dict[str, Store]:
        """Return the two stores that hold the fact tables, keyed by kind."""
        return {WAREHOUSE: self.warehouse, LAKE: self.lake}

    def append_facts(
        self, table: str, df: DataFrame, row_count: int, load_id: str
    ) -> None:
        """Append a load to the warehouse and the lake in parallel. If one write fails, the other still completes."""
        run_in_parallel(
            self.spark,
            lambda kind: self.append_to(kind, table, df, row_count, load_id),
            self.by_kind(),
        )

    def append_to(
        self, kind: str, table: str, df: DataFrame, row_count: int, load_id: str
    ) -> None:
        """Append a load to one store, skipping empty loads. Errors propagate so that the load is retried."""
        if not row_count:
            return
        start_time = time.perf_counter()
        rows_written = 0
        failed = True
        try:
            rows_written = (
                row_count
                if self.by_kind()[kind].append(
                    table, coalesce_for_write(df, row_count), load_id
                )
                else 0
            )
            failed = False
        finally:
            attempt = WriteAttempt(
                load_id,
                kind,
                table,
                rows_written,
                time.perf_counter() - start_time,
                failed,
            )
            if failed:
                log.error(
                    "%s.%s: load %s failed after %.3f s",
                    kind,
                    table,
                    load_id,
                    attempt.seconds,
                )
            else:
                log.info(
                    "%s.%s: load %s added %d rows in %.3f s",
                    kind,
                    table,
                    load_id,
                    rows_written,
                    attempt.seconds,
                )
            if self.on_write:
                self.on_write(attempt)
