"""DataFrame helpers shared by the operators: hashing, materialization, sampling and joins."""

import math
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.columns import ColumnOrName
from curbflow.operators.joins import LookupTable
from curbflow.workspace import resolve_output_dir


def sanitize_text(column: str) -> Column:
    """Cast a column to string, converting nulls to empty strings and replacing invalid UTF-8 bytes."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def digest(*columns: ColumnOrName) -> Column:
    """Return a 128-bit hash of the columns as a struct of ``high`` and ``low``, for use as a shuffle or join key."""
    return F.struct(
        F.xxhash64(*columns).alias("high"),
        F.xxhash64(F.lit("low"), *columns).alias("low"),
    )


def draw(*columns: ColumnOrName) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("draw"), *columns), 11) / 2.0**53


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def shard_count(total: int | None, per_shard: int) -> int:
    """Return the number of shards needed to split ``total`` into at most about ``per_shard`` each."""
    return max(1, math.ceil((total or 0) / per_shard))


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a new Parquet table in the shared directory and read it back.

    The result survives executor loss and gives Spark size statistics for join planning. When both sides of a join
    are materialized, adaptive query execution can also split skewed partitions.
    """
    path = resolve_output_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample(df: DataFrame, size: int, *key_columns: str) -> DataFrame:
    """Sample up to ``size`` rows by hashing a unique key. A prefilter limits the shuffle to about twice that many."""
    fraction = 2 * size / max(df.count(), 1)
    return (
        df.where(draw(*key_columns) < fraction).orderBy(draw(*key_columns)).limit(size)
    )


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Compute ``value`` once per row and add the columns derived from it, replacing any with the same names."""
    temp_name = temp_column_name()
    return (
        df.withColumn(temp_name, value)
        .withColumns(dict(derive(F.col(temp_name))))
        .drop(temp_name)
    )


def with_lookup_column(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    name: str,
    weight: Column | None = None,
) -> DataFrame:
    """Left join ``lookup_df`` on ``key`` and add its ``value`` as column ``name``, which is null for unmatched rows.

    A small lookup table avoids shuffling ``df`` and its text. See ``LookupTable`` for details and for ``weight``.
    """
    key_name = temp_column_name()
    lookup = LookupTable(
        lookup_df.select(F.col("key").alias(key_name), F.col("value").alias(name)),
        [key_name],
        weight,
    )
    return lookup.joined_to(df.withColumn(key_name, key), "left").drop(key_name)
