"""Parquet data lake with one directory per table, partitioned by processing date as ``year=/month=/day=``."""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.clock import utc_date
from curbflow.functions.columns import ColumnOrName
from curbflow.sinks.files import HadoopFileSystem, FolderStats
from curbflow.sinks.parquet import ParquetTable, PartitionFilter, parse_partition_values
from curbflow.sinks.staging import new_load_id
from curbflow.workspace import run_in_parallel

DAY_COLUMNS = ("year", "month", "day")
DAY_SCHEMA = "year INT, month INT, day INT"
TARGET_FILE_BYTES = 128 * 1024 * 1024

_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def with_day_columns(df: DataFrame, timestamp_col: ColumnOrName) -> DataFrame:
    """Add the lake's partition columns, derived from the UTC date of ``timestamp_col``."""
    date_col = utc_date(timestamp_col)
    return df.withColumns(
        {"year": F.year(date_col), "month": F.month(date_col), "day": F.day(date_col)}
    )


def _parse_partition_date(partition: Mapping[str, str]) -> date:
    return date(*(int(partition[name]) for name in DAY_COLUMNS))


def make_day_filter(*days: date) -> PartitionFilter:
    """Return a partition filter that matches the given days."""
    return lambda partition: _parse_partition_date(partition) in days


class Lake:
    """A data lake rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def table(self, name: str, schema: str) -> ParquetTable:
        """Return the table ``name``. ``schema`` is the DDL schema of its files, without the partition columns."""
        return ParquetTable(
            self._spark, f"{self._root}/{name}", f"{schema}, {DAY_SCHEMA}", DAY_COLUMNS
        )

    def append(self, name: str, df: DataFrame, load_id: str) -> bool:
        """Append rows to today's partition. Return False if this load was already written on any day."""
        dated_df = with_day_columns(df, F.current_timestamp())
        return ParquetTable(
            self._spark, f"{self._root}/{name}", dated_df.schema, DAY_COLUMNS
        ).append(dated_df, load_id)

    def read(self, name: str, schema: str) -> DataFrame:
        """Read all partitions of a table and drop the partition columns."""
        return self.table(name, schema).read().drop(*DAY_COLUMNS)


def get_daily_stats(table: ParquetTable) -> dict[date, FolderStats]:
    """Return the file count and size in bytes of each daily partition."""
    fs = HadoopFileSystem(table.spark, table.path)
    locations = table.folder.locations()
    return {
        _parse_partition_date(parse_partition_values(suffix)): fs.size(base + suffix)
        for suffix, base in locations.items()
    }


def compact(
    table: ParquetTable, before: date = date.max, file_bytes: int = TARGET_FILE_BYTES
) -> dict[date, FolderStats]:
    """Compact small files in the daily partitions earlier than ``before`` and return the pre-compaction stats.

    The caller must exclude partitions that streams are still appending to. Each partition is coalesced to its
    target file count, which merges the small files without a shuffle.
    """
    table.folder.recover()
    daily_stats = get_daily_stats(table)
    target_file_counts = {
        day: math.ceil(stats.bytes / file_bytes)
        for day, stats in daily_stats.items()
        if day < before
    }
    days_to_compact = [
        day
        for day, target_count in target_file_counts.items()
        if target_count < daily_stats[day].files
    ]

    def write_partition(day: date, staging_dir: str) -> None:
        suffix = f"/year={day.year}/month={day.month}/day={day.day}"
        df = (
            table.spark.read.schema(table.schema)
            .parquet(table.path + suffix)
            .drop(*DAY_COLUMNS)
        )
        df.coalesce(target_file_counts[day]).write.options(
            **_NO_SUCCESS_FILE_OPTIONS
        ).parquet(staging_dir + suffix)

    def write_compacted(staging_dir: str) -> None:
        run_in_parallel(
            table.spark, lambda day: write_partition(day, staging_dir), days_to_compact
        )

    if days_to_compact:
        table.folder.replace(write_compacted, new_load_id())
    return daily_stats
