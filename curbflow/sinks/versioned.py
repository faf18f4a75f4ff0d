"""Keyed tables for streaming jobs, where write cost scales with the changed rows rather than the table size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbflow.sinks.files import HadoopFileSystem
from curbflow.sinks.parquet import ParquetTable, parse_partition_values
from curbflow.sinks.staging import new_load_id

# Number of versions that triggers compaction of the most recent ones.
MAX_VERSIONS = 64


class VersionedTable:
    """Merge-on-read table with one current row per ``key``. Each load appends its changes as a new version."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.log = ParquetTable(
            spark, path, f"{schema}, removed BOOLEAN, version BIGINT", ["version"]
        )
        self._columns = StructType.fromDDL(schema).names
        self._key = list(key)

    def is_empty(self) -> bool:
        """Return whether no version has been written yet."""
        return not self._versions()

    def read(
        self, scan_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return the current rows. If ``scan_filter`` keeps a version of a row, it must keep all later versions."""
        log_df = scan_filter(self.log.read())
        latest_df = self._newest(log_df) if len(self._versions()) > 1 else log_df
        return latest_df.where(~F.col("removed")).select(*self._columns)

    def put(self, rows: DataFrame, load_id: str) -> None:
        """Upsert rows, unless this load has already been committed."""
        self._append(rows.withColumn("removed", F.lit(False)), load_id)

    def update(self, before: DataFrame, after: DataFrame, load_id: str) -> None:
        """Replace the stored rows ``before`` with ``after``, writing only the inserts, updates and deletes."""
        if self.is_empty():
            return self.put(after, load_id)
        old_df, new_df = (
            df.select(*self._key, F.struct(*self._columns).alias(name))
            for name, df in (("old", before), ("new", after))
        )
        diff_df = old_df.join(new_df, self._key, "full").where(
            ~F.col("old").eqNullSafe(F.col("new"))
        )
        changes_df = diff_df.select(
            F.coalesce("new", "old").alias("row"), F.isnull("new").alias("removed")
        )
        return self._append(changes_df.select("row.*", "removed"), load_id)

    def _versions(self) -> list[int]:
        return sorted(
            int(parse_partition_values(suffix)["version"])
            for suffix in self.log.folder.partitions()
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        row_struct = F.struct(*self._columns, "removed")
        return (
            rows.groupBy(*self._key)
            .agg(F.max_by(row_struct, "version").alias("row"))
            .select("row.*")
        )

    def _append(self, changes_df: DataFrame, load_id: str) -> None:
        self.log.folder.recover()
        next_version = F.lit(max(self._versions(), default=0) + 1)
        self.log.append(
            changes_df.select(*self._columns, "removed", next_version.alias("version")),
            load_id,
        )
        if len(self._versions()) >= MAX_VERSIONS:
            self._merge_recent()

    def _merge_recent(self) -> None:
        """Compact the most recent versions into one.

        To limit write amplification, an older version is included only once the newer ones add up to its size.
        """
        fs = HadoopFileSystem(self.log.spark, self.log.path)
        older_versions = self._versions()
        sizes = {
            version: fs.size(f"{self.log.path}/version={version}").bytes
            for version in older_versions
        }
        recent_versions = [older_versions.pop(), older_versions.pop()]
        while older_versions and sizes[older_versions[-1]] <= sum(
            sizes[version] for version in recent_versions
        ):
            recent_versions.append(older_versions.pop())

        def compact(rows: DataFrame) -> DataFrame:
            latest_df = self._newest(rows).withColumn(
                "version", F.lit(recent_versions[0])
            )
            return latest_df if older_versions else latest_df.where(~F.col("removed"))

        self.log.rewrite(
            lambda partition: int(partition["version"]) in recent_versions,
            compact,
            new_load_id(),
        )
