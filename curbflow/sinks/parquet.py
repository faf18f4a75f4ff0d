"""Tables stored as plain Parquet directories, with idempotent appends, overwrites and upserts."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbflow.sinks.staging import StagedFolder, new_load_id
from curbflow.workspace import run_in_parallel

ROWS_PER_WRITE_TASK = 250_000

PartitionFilter = Callable[[Mapping[str, str]], bool]


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema, for reading a table before its first load."""
    return spark.createDataFrame([], schema).limit(0)


def coalesce_for_write(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a cached or stored DataFrame to the write tasks needed for ``row_count`` rows, without a shuffle."""
    return df.coalesce(_num_write_tasks(row_count))


def repartition_for_write(df: DataFrame, row_count: int) -> DataFrame:
    """Like ``coalesce_for_write``, but for a DataFrame with an unevaluated join, aggregation or window.

    The shuffle preserves upstream parallelism. Coalescing would push all of that work into the few write tasks.
    """
    return df.repartition(_num_write_tasks(row_count))


def _num_write_tasks(row_count: int) -> int:
    return math.ceil(row_count / ROWS_PER_WRITE_TASK)


def parse_partition_values(suffix: str) -> dict[str, str]:
    """Parse a partition path such as ``/year=2025/month=3`` into a mapping of column names to values."""
    return dict(part.split("=") for part in suffix.split("/")[1:])


class ParquetTable:
    """A Parquet table at ``path``. Partition filters receive a mapping of column names to string values."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self.folder = StagedFolder(spark, path, len(partition_by))

    def read(self, partition_filter: PartitionFilter | None = None) -> DataFrame:
        """Read the table. If given, ``partition_filter`` prunes partitions before their files are listed."""
        paths = defaultdict(list)
        if partition_filter or self.folder.is_changing():
            for partition, base in self.folder.locations().items():
                if not partition_filter or partition_filter(
                    parse_partition_values(partition)
                ):
                    paths[base].append(base + partition)
        elif self.folder.exists():
            paths[self.path].append(self.path)
        dfs = [
            self.spark.read.schema(self.schema)
            .option("basePath", base)
            .parquet(*paths[base])
            for base in paths
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else create_empty_df(self.spark, self.schema)
        )

    def append(self, df: DataFrame, load_id: str) -> bool:
        """Append rows. Return False if this load was already written."""
        return self.folder.add(
            lambda staging_dir: self._write(df, staging_dir), load_id
        )

    def replace(
        self,
        df: DataFrame,
        load_id: str | None = None,
        clear: PartitionFilter | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others that match ``clear``."""
        self.folder.replace(
            lambda staging_dir: self._write(df, staging_dir),
            load_id or new_load_id(),
            lambda: self._partitions(clear) if clear else [],
        )

    def rewrite(
        self,
        partition_filter: PartitionFilter,
        transform: Callable[[DataFrame], DataFrame],
        load_id: str,
    ) -> None:
        """Apply ``transform`` to the partitions matching ``partition_filter`` and overwrite them with the result.

        The transformed rows must stay within partitions that match ``partition_filter``.
        """
        self.folder.replace(
            lambda staging_dir: self._write(
                self.clustered(transform(self.read(partition_filter))), staging_dir
            ),
            load_id,
            lambda: self._partitions(partition_filter),
        )

    def upsert(
        self, updates_df: DataFrame, key_cols: Sequence[str], load_id: str
    ) -> None:
        """Upsert rows by ``key_cols``, rewriting only the affected partitions.

        Unless the key includes the partition columns, a row can move between partitions, so the existing keys are
        scanned to find its old partition. ``updates_df`` is evaluated more than once if the table has data, so it
        should be cached or materialized.
        """
        self.folder.recover()
        partitions_df = updates_df.select(*self.partition_by)
        if not set(self.partition_by) <= set(key_cols):
            partitions_df = (
                self.read()
                .join(updates_df, list(key_cols), "left_semi")
                .select(*self.partition_by)
                .union(partitions_df)
            )

        def merge(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(
                updates_df, list(key_cols), "left_anti"
            ).unionByName(updates_df)

        self.rewrite(self.touched_by(partitions_df), merge, load_id)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns, so small partitions become one file and large ones span many tasks."""
        return df.hint("rebalance", *self.partition_by)

    def touched_by(self, df: DataFrame) -> PartitionFilter:
        """Return a filter matching the partitions present in ``df``. Their values are collected lazily on first use."""

        @cache
        def collect_partition_values() -> set[tuple[str, ...]]:
            values_df = df.select(
                *(F.col(name).cast("string") for name in self.partition_by)
            )
            return set(map(tuple, values_df.distinct().collect()))

        return lambda partition: tuple(partition.values()) in collect_partition_values()

    def _partitions(self, partition_filter: PartitionFilter) -> list[str]:
        return [
            suffix
            for suffix in self.folder.partitions()
            if partition_filter(parse_partition_values(suffix))
        ]

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path, partitionBy=self.partition_by or None)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = ParquetTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def publish_tables_atomically(
    spark: SparkSession, tables: Mapping[str, DataFrame], path: str
) -> dict[str, DataFrame]:
    """Atomically replace the directory at ``path`` with the given tables and read them back."""

    def write_tables(staging_dir: str) -> None:
        run_in_parallel(
            spark,
            lambda name: tables[name].write.parquet(f"{staging_dir}/{name}"),
            tables,
        )

    StagedFolder(spark, path).replace(write_tables, new_load_id())
    return read_published_tables(
        spark, {name: df.schema for name, df in tables.items()}, path
    )


def read_published_tables(
    spark: SparkSession, schemas: Mapping[str, StructType | str], path: str
) -> dict[str, DataFrame]:
    """Read the tables last published together at ``path``, even if publishing was interrupted after the commit."""
    location = StagedFolder(spark, path).locations().get("", path)
    return {
        name: spark.read.schema(schema).parquet(f"{location}/{name}")
        for name, schema in schemas.items()
    }
