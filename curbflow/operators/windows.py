"""Event-time window aggregation for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.clock import add_seconds, slot_number, slot_start
from curbflow.settings import LATENESS_SECONDS, WINDOW_SECONDS


def aggregate_by_window(
    df: DataFrame,
    *agg_exprs: Column,
    keys: Sequence[str] = (),
    seconds: int = WINDOW_SECONDS,
    slide_seconds: int | None = None,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Compute ``agg_exprs`` over ``event_time`` windows, per ``window_start``, ``window_end`` and ``keys``.

    Windows are aligned to the epoch. In streaming, the watermark closes a window once event time has advanced
    ``lateness_seconds`` past its end, and any further rows for that window are dropped.
    """
    slide = slide_seconds or seconds
    if slide == seconds and not df.isStreaming:
        # Grouping by a single timestamp is faster than grouping by Spark's window struct.
        windows = df.groupBy(
            slot_start("event_time", seconds).alias("window_start"), *keys
        ).agg(*agg_exprs)
        window_end = add_seconds("window_start", seconds).alias("window_end")
        return windows.select("window_start", window_end, *windows.columns[1:])

    # A new stream's watermark starts at the epoch and would drop pre-1970 timestamps from faulty clocks. Windows
    # that start earlier are therefore shifted to start at the epoch, then shifted back after aggregation.
    # For every other row the only shift is 0.
    last_start = slot_number("event_time", slide) * slide
    first_start = last_start - (seconds - slide)
    shifts = F.sequence(
        F.least(first_start, F.lit(0)), F.least(last_start, F.lit(0)), F.lit(slide)
    )
    shift = F.col("_shift")
    start_seconds = F.unix_seconds("window.start")
    windows = (
        df.withColumn("_shift", F.explode(shifts))
        .withColumn("_shifted_time", add_seconds("event_time", -shift))
        .withWatermark("_shifted_time", f"{lateness_seconds} seconds")
        .groupBy(
            F.window("_shifted_time", f"{seconds} seconds", f"{slide} seconds"),
            shift,
            *keys,
        )
        .agg(*agg_exprs)
        .where((start_seconds == 0) | ((start_seconds > 0) & (shift == 0)))
    )
    bounds = (
        add_seconds(f"window.{bound}", shift).alias(f"window_{bound}")
        for bound in ("start", "end")
    )
    return windows.select(*bounds, *windows.columns[2:])
