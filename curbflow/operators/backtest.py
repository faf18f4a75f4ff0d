"""Backtest zone recommendations against the rides that followed them.

Windows with at least one ride get a sequential index, ``turn``. A zone's historical demand changes only when one of
its windows enters or leaves the lookback, so it is stored as index intervals, avoiding a cross join of zones and
windows. After the first aggregation, no group has more than a few rows per time window, regardless of ride volume.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.clock import slot_start
from curbflow.functions.columns import sum_if
from curbflow.functions.grid import CELL, zone_columns
from curbflow.operators.zones import demand_sort_order, with_cell
from curbflow.settings import RECOMMENDATION_BANDS, HOUR, MINUTE, WINDOW_SECONDS
from curbflow.workspace import materialize

# Lookback durations in seconds, by name. None means unbounded.
Lookbacks = Mapping[str, int | None]
LOOKBACKS: Lookbacks = {"all": None, "60 minutes": HOUR, "10 minutes": 10 * MINUTE}


def backtest_recommendations(
    rides: DataFrame,
    lookbacks: Lookbacks = LOOKBACKS,
    top_n: int = 10,
    min_demand: int = RECOMMENDATION_BANDS[-1].from_rides,
) -> DataFrame:
    """Count the rides from zones recommended by historical demand, per arrival window and lookback."""
    counts = materialize(
        with_cell(rides.where(F.isnotnull("ride_id")))
        .groupBy(slot_start("received_at", WINDOW_SECONDS).alias("window_start"), *CELL)
        .agg(F.count("*").alias("rides"))
    )
    intervals = materialize(
        _build_demand_intervals(
            counts.join(_build_window_index(counts, lookbacks), "window_start")
        )
    )
    unbounded_lookbacks = [
        name for name, seconds in lookbacks.items() if seconds is None
    ]
    predicted = _select_top_zones(
        _explode_intervals(
            _filter_top_candidates(intervals, unbounded_lookbacks, top_n)
        ),
        top_n,
    )
    actual = _select_top_zones(
        intervals.where(F.col("rides") > 0).withColumn("ride_demand", F.col("rides")),
        top_n,
    )

    is_recommended = F.col("ride_demand") >= min_demand
    was_recommended = F.col("ride_demand") - F.col("change") >= min_demand
    window_metrics = (
        intervals.unionByName(
            predicted.selectExpr("lookback", "turn", "rides AS foreseen"),
            allowMissingColumns=True,
        )
        .unionByName(
            actual.selectExpr("lookback", "turn", "rides AS best"),
            allowMissingColumns=True,
        )
        .groupBy("lookback", "turn")
        .agg(
            F.max("window_start").alias("window_start"),
            F.sum("rides").alias("ride_count"),
            F.zeroifnull(F.sum("foreseen")).alias("top_rides"),
            F.sum("best").alias("best_rides"),
            sum_if(is_recommended, "rides").alias("advised_rides"),
            F.count_if(is_recommended & (F.col("rides") > 0)).alias("visited"),
            (F.count_if(is_recommended) - F.count_if(was_recommended)).alias("gained"),
        )
    )
    recommended_zone_count = F.sum("gained").over(
        Window.partitionBy("lookback").orderBy("turn")
    )
    return window_metrics.where(F.col("ride_count") > 0).select(
        "window_start",
        "lookback",
        "ride_count",
        "top_rides",
        "best_rides",
        recommended_zone_count.alias("advised_zones"),
        "advised_rides",
        (recommended_zone_count - F.col("visited")).alias("empty_advised_zones"),
    )


def _build_window_index(counts: DataFrame, lookbacks: Lookbacks) -> DataFrame:
    """Return each window's zero-based index (``turn``) and its rides' expiry index per lookback (``forgotten``)."""
    by_time = Window.orderBy(F.unix_seconds("window_start"))

    def count_windows_until(offset_seconds: int | None) -> Column:
        end = Window.unboundedFollowing if offset_seconds is None else offset_seconds
        return F.count("*").over(by_time.rangeBetween(Window.unboundedPreceding, end))

    expiries = F.map_from_arrays(
        F.lit(list(lookbacks)), F.array(*map(count_windows_until, lookbacks.values()))
    )
    return (
        counts.select("window_start")
        .distinct()
        .withColumns({"turn": count_windows_until(0) - 1, "forgotten": expiries})
    )


def _build_demand_intervals(counts: DataFrame) -> DataFrame:
    """Return each zone's past ``ride_demand`` from ``turn`` to ``last_turn``, with the first window's ``rides``."""
    events = counts.select(
        "*", F.explode("forgotten").alias("lookback", "expiry")
    ).selectExpr(
        "lookback",
        *CELL,
        """stack(3, turn, window_start, rides, 0L,
                    turn + 1, NULL, 0L, rides,
                    expiry, NULL, 0L, -rides) AS (turn, window_start, rides, change)""",
    )
    by_zone = Window.partitionBy("lookback", *CELL).orderBy("turn")
    interval_end = F.coalesce(F.lead("turn").over(by_zone) - 1, "turn")
    return (
        events.groupBy("lookback", *CELL, "turn")
        .agg(
            F.max("window_start").alias("window_start"),
            *(F.sum(name).alias(name) for name in ("rides", "change")),
        )
        .withColumns(
            {"ride_demand": F.sum("change").over(by_zone), "last_turn": interval_end}
        )
    )


def _filter_top_candidates(
    intervals: DataFrame, unbounded_lookbacks: list[str], top_n: int
) -> DataFrame:
    """Keep intervals that could rank in the top N. With an unbounded lookback, one starting outside it never enters."""
    with_demand = intervals.where(F.col("ride_demand") > 0)
    is_unbounded = F.col("lookback").isin(unbounded_lookbacks)
    return _select_top_zones(with_demand.where(is_unbounded), top_n).unionByName(
        with_demand.where(~is_unbounded)
    )


def _explode_intervals(intervals: DataFrame) -> DataFrame:
    steps = intervals.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.col("last_turn") - F.col("turn"))).alias(
            "step"
        ),
    )
    return steps.selectExpr(
        "lookback",
        *CELL,
        "ride_demand",
        "turn + step AS turn",
        "if(step = 0, rides, 0) AS rides",
    )


def _select_top_zones(zones: DataFrame, top_n: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("lookback", "turn").orderBy(*demand_sort_order())
    )
    return (
        zones.withColumns(zone_columns())
        .withColumn("rank", rank)
        .where(F.col("rank") <= top_n)
        .select(zones.columns)
    )
