"""Window functions for groups too large for one task.

A plain window sends a whole group to one task. These operators split it into slices, process the
slices in parallel, and reconcile the slice boundaries using one or two rows per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.clock import add_seconds, slot_number
from curbflow.functions.columns import ColumnOrName
from curbflow.operators.joins import LookupTable
from curbflow.settings import HOUR
from curbflow.workspace import materialize

TIME_BUCKET_SECONDS = HOUR
MAX_SINGLE_TASK_ROWS = 250_000


def with_row_number(
    rows: DataFrame,
    name: str,
    order: Sequence[ColumnOrName],
    group: Sequence[str] = (),
    group_size: str | None = None,
    known_rows: int | None = None,
) -> DataFrame:
    """Number the rows of each group from 1 and optionally add the group size.

    Rows are range-partitioned on the full sort key, so slices stay balanced even when groups are skewed.
    Pass the row count as ``known_rows`` to skip the range partitioning when the rows fit in one task.
    ``order`` must have no ties, and the ``group`` columns must not be null.
    """
    group_window = Window.partitionBy(*group)
    if known_rows is not None and known_rows <= MAX_SINGLE_TASK_ROWS:
        size_cols = {group_size: F.count("*").over(group_window)} if group_size else {}
        return rows.withColumns(
            {
                **size_cols,
                name: F.row_number().over(group_window.orderBy(*order)).cast("bigint"),
            }
        )

    # Ids are consecutive within a partition. Materialize them so that a task retry cannot change them.
    sorted_rows = rows.repartitionByRange(*group, *order).sortWithinPartitions(
        *group, *order
    )
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    sliced = materialize(sorted_rows.withColumns(position_cols))
    slice_stats = sliced.groupBy(*group, "_slice").agg(
        F.count("*").alias("_rows"), F.min("_id").alias("_first_id")
    )
    rows_before = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_rows")
    size_cols = (
        [F.sum("_rows").over(group_window).alias(group_size)] if group_size else []
    )
    offsets = slice_stats.select(
        *group,
        "_slice",
        (rows_before + 1 - F.col("_first_id")).alias("_offset"),
        *size_cols,
    )
    if group:
        numbered = LookupTable(offsets, [*group, "_slice"]).joined_to(
            sliced, skewed=False
        )
    else:
        # Safe to broadcast: there is one offset per slice, regardless of the row count.
        numbered = sliced.join(F.broadcast(offsets), "_slice")
    return numbered.withColumn(name, F.col("_id") + F.col("_offset")).drop(
        "_slice", "_id", "_offset"
    )


def with_previous(
    rows: DataFrame, key: str, time: str, columns: Mapping[str, str]
) -> DataFrame:
    """Add ``columns`` (output name to source name) from the key's previous row. Times must be unique per key."""
    return _with_adjacent_row(rows, key, time, F.asc(time), columns)


def with_next(
    rows: DataFrame,
    key: str,
    time: str,
    columns: Mapping[str, str],
    within_seconds: int | None = None,
) -> DataFrame:
    """Add ``columns`` (output name to source name) from the key's next row. Times must be unique per key.

    Limiting the lookahead with ``within_seconds`` avoids a second pass over ``rows``, but the added columns
    may be null when the next row is further away than that.
    """
    overlap_start = (
        None if within_seconds is None else add_seconds(time, -within_seconds)
    )
    return _with_adjacent_row(rows, key, time, F.desc(time), columns, overlap_start)


def _with_adjacent_row(
    rows: DataFrame,
    key: str,
    time: str,
    order: Column,
    columns: Mapping[str, str],
    overlap_start: Column | None = None,
) -> DataFrame:
    """Lag ``columns`` within each slice, then fill in each slice's first row from the key's preceding slice.

    With ``overlap_start``, a row is replicated to every slice from that time to its own, so no boundary pass is needed.
    """
    slice_id = slot_number(time, TIME_BUCKET_SECONDS)
    slice_window = Window.partitionBy(key, "_slice").orderBy(order)
    lag_cols = {
        alias: F.lag(source).over(slice_window) for alias, source in columns.items()
    }
    if overlap_start is not None:
        replicated = rows.withColumn(
            "_slice",
            F.explode(
                F.sequence(slot_number(overlap_start, TIME_BUCKET_SECONDS), slice_id)
            ),
        )
        return (
            replicated.withColumns(lag_cols)
            .where(F.col("_slice") == slice_id)
            .drop("_slice")
        )

    key_window = Window.partitionBy(key).orderBy(order)
    flagged = rows.withColumn("_slice", slice_id).withColumns(
        {
            **lag_cols,
            "_opens": F.lag(time).over(slice_window).isNull(),
            "_closes": F.lead(time).over(slice_window).isNull(),
        }
    )
    is_slice_start = F.col("_opens")
    boundary_rows = (
        flagged.where(is_slice_start | F.col("_closes"))
        .withColumns(
            {alias: F.lag(source).over(key_window) for alias, source in columns.items()}
        )
        .where(is_slice_start)
    )
    return (
        flagged.where(~is_slice_start)
        .unionByName(boundary_rows)
        .drop("_slice", "_opens", "_closes")
    )


def with_running_max(rows: DataFrame, name: str, value: str, time: str) -> DataFrame:
    """Add the maximum ``value`` over all rows at or before each row's time. ``rows`` is read twice.

    Only one row per slice goes through the unpartitioned window.
    """
    sliced = rows.withColumn("_slice", slot_number(time, TIME_BUCKET_SECONDS))
    earlier_slices = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    prior_max = sliced.groupBy("_slice").agg(
        F.max(F.max(value)).over(earlier_slices).alias("_carried")
    )
    running_max = F.greatest(
        "_carried", F.max(value).over(Window.partitionBy("_slice").orderBy(time))
    )
    return (
        sliced.join(prior_max, "_slice")
        .withColumn(name, running_max)
        .drop("_slice", "_carried")
    )
