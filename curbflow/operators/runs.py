"""Aggregate timestamped rows into runs and sessions without sending all of a key's rows to one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbflow.functions.clock import seconds_between, slot_number
from curbflow.operators.ordering import TIME_BUCKET_SECONDS
from curbflow.workspace import get_target_parallelism

# Takes the columns of two consecutive rows by name and returns the length of their link, or null if they are unlinked.
LinkFunction = Callable[[Mapping[str, Column], Mapping[str, Column]], Column]


def collapse_runs(
    rows: DataFrame,
    key: str,
    columns: Sequence[str],
    link_fn: LinkFunction,
    min_rows: int = 1,
) -> DataFrame:
    """Return one row per maximal run of at least ``min_rows`` linked rows. Event times must be unique per key.

    For ``event_time`` and each of ``columns``, a run has ``first_<name>`` and ``last_<name>``. It also has its
    ``row_count``, the total ``length`` of its links, and ``next_time``, the event time of the key's next row.

    Runs are built within time slices first. Only those that touch a slice boundary are then merged per key.
    """
    names = ["event_time", *columns]
    slice_window = Window.partitionBy(key, "_slice").orderBy("first_event_time")
    link_length = link_fn(
        *(
            {name: F.col(f"{prefix}_{name}") for name in names}
            for prefix in ("previous", "first")
        )
    )
    slice_id = slot_number("event_time", TIME_BUCKET_SECONDS)
    # Rows get much wider after this shuffle, so AQE must not coalesce its partitions by size.
    single_row_runs = (
        rows.repartition(get_target_parallelism(rows.sparkSession), key, slice_id)
        .withColumn("_slice", slice_id)
        .select(
            key,
            "_slice",
            *(
                F.col(name).alias(f"{prefix}_{name}")
                for prefix in ("first", "last")
                for name in names
            ),
        )
        .withColumns(
            {
                "row_count": F.lit(1),
                "length": F.lit(0.0),
                "next_time": F.lit(None).cast("timestamp"),
                "_opens": F.lag("first_event_time").over(slice_window).isNull(),
                "_closes": F.lead("first_event_time").over(slice_window).isNull(),
            }
        )
    )
    has_min_rows = F.col("row_count") >= min_rows
    at_boundary = F.col("_opens") | F.col("_closes")
    partial_runs = _merge_partial_runs(
        single_row_runs, key, names, slice_window, link_length
    ).where(has_min_rows | at_boundary)
    # Set the slice of boundary runs to null so that they share one window partition per key.
    regrouped = partial_runs.withColumn("_slice", F.when(~at_boundary, F.col("_slice")))
    runs = _merge_partial_runs(
        regrouped, key, names, slice_window, F.when(F.col("_opens"), link_length)
    )
    return runs.where(has_min_rows).drop("_slice", "_opens", "_closes")


def _merge_partial_runs(
    runs: DataFrame,
    key: str,
    names: Sequence[str],
    slice_window: WindowSpec,
    link_length: Column,
) -> DataFrame:
    """Merge each partial run with the previous one in its slice, unless ``link_length`` is null."""
    lag_cols = {
        f"previous_{name}": F.lag(f"last_{name}").over(slice_window) for name in names
    }
    return (
        runs.withColumns(
            {**lag_cols, "_following": F.lead("first_event_time").over(slice_window)}
        )
        .withColumn("_link", link_length)
        .withColumn("_run", F.count_if(F.isnull("_link")).over(slice_window))
        .groupBy(key, "_slice", "_run")
        .agg(
            *(
                F.min_by(f"first_{name}", "first_event_time").alias(f"first_{name}")
                for name in names
            ),
            *(
                F.max_by(f"last_{name}", "first_event_time").alias(f"last_{name}")
                for name in names
            ),
            F.sum("row_count").alias("row_count"),
            F.sum(F.col("length") + F.zeroifnull("_link")).alias("length"),
            F.max_by(F.coalesce("next_time", "_following"), "first_event_time").alias(
                "next_time"
            ),
            F.bool_or("_opens").alias("_opens"),
            F.bool_or("_closes").alias("_closes"),
        )
        .drop("_run")
    )


def build_partial_sessions(
    rows: DataFrame, key: str, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Compute ``first_time``, ``last_time`` and ``aggregates`` per key and time bucket of ``gap_seconds``.

    A session break cannot fall between rows of one bucket. Rows are partially aggregated before the shuffle,
    so the output per key is bounded by its time span rather than its row count.
    """
    return (
        rows.groupBy(key, slot_number("event_time", gap_seconds).alias("_slot"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            *aggregates,
        )
        .drop("_slot")
    )


def merge_sessions(
    sessions: DataFrame, key: str, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Merge partial or existing sessions that overlap or are at most ``gap_seconds`` apart."""
    key_window = Window.partitionBy(key).orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "_breaks", seconds_between(max_previous_end, "first_time") > gap_seconds
        )
        .withColumn("_session", F.count_if("_breaks").over(key_window))
        .groupBy(key, "_session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *aggregates,
        )
        .drop("_session")
    )
