"""Per-zone demand forecasting. Inputs are valid rides with an ``event_time``; cutoffs are in epoch seconds."""

from collections.abc import Sequence
from statistics import median_high

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.clock import slot_number, utc_hour
from curbflow.models import linear
from curbflow.operators.demand import count_rides_per_slot
from curbflow.settings import DAY, HOUR, SURGE_MIN_RIDES, WINDOW_SECONDS
from curbflow.workspace import materialize

# Days below this fraction of the median daily ride count are attributed to bad timestamps or an outage.
_SPARSE_DAY_RATIO = 0.1
# Top fraction of days to winsorize (cap at the next highest count), so that spikes do not skew the seasonal rates.
_PEAK_DAY_FRACTION = 0.1
# Weight of the citywide seasonal prior, in equivalent days of a zone's own history.
_CITY_PRIOR_WEIGHT = 2

# Lookback lengths for the rolling ride counts, in windows, including the current one.
_RECENT_WINDOWS = (1, 2, 5, 20)
# Label smoothing margin, which keeps the coefficients finite when all examples have the same label.
_LABEL_MARGIN = 0.0001


def forecast_hourly_demand(
    rides: DataFrame, cutoff: int, hours_ahead: int = 72
) -> DataFrame:
    """Return hourly forecasts from ``cutoff`` for each known zone, with actual counts and a historical mean baseline.

    The forecast blends the zone's hour-of-day rate with the citywide hourly profile, scaled to the zone's volume.
    """
    hourly_counts = materialize(count_rides_per_slot(rides, HOUR, "hour_start"))
    train = hourly_counts.where(F.unix_seconds("hour_start") < cutoff).withColumn(
        "day", slot_number("hour_start", DAY)
    )
    rides_per_day = dict(train.groupBy("day").sum("ride_count").collect())
    median_rides = median_high(rides_per_day.values() or [0])
    valid_days = [
        day
        for day, count in rides_per_day.items()
        if count >= _SPARSE_DAY_RATIO * median_rides
    ]

    def sum_across_zones(col_name: str) -> Column:
        """Return the citywide total per hour, summed as decimals so that it does not depend on row order."""
        return (
            F.sum(F.col(col_name).cast("decimal(28, 9)"))
            .over(Window.partitionBy("hour_start"))
            .cast("double")
        )

    prior = F.col("daily_rate") * F.zeroifnull(
        F.try_divide(sum_across_zones("own_rate"), sum_across_zones("daily_rate"))
    )
    shrinkage = _CITY_PRIOR_WEIGHT / (len(valid_days) + _CITY_PRIOR_WEIGHT)
    return (
        _compute_seasonal_rates(train, valid_days)
        .withColumn("hours_on", F.explode(F.sequence(F.lit(0), F.lit(hours_ahead - 1))))
        .withColumn(
            "hour_start",
            F.timestamp_seconds(F.col("hours_on").cast("bigint") * HOUR + cutoff),
        )
        .withColumn(
            "own_rate",
            F.zeroifnull(F.try_element_at("hourly_rates", utc_hour("hour_start"))),
        )
        .withColumn(
            "forecast_rides", (1 - shrinkage) * F.col("own_rate") + shrinkage * prior
        )
        .join(hourly_counts, ["zone_id", "hour_start"], "left")
        .select(
            "zone_id",
            "hour_start",
            F.zeroifnull("ride_count").alias("actual_rides"),
            F.try_divide(F.col("past_rides") / 24, F.lit(len(rides_per_day))).alias(
                "baseline_rides"
            ),
            "forecast_rides",
        )
    )


def _compute_seasonal_rates(train: DataFrame, valid_days: Sequence[int]) -> DataFrame:
    """Compute each zone's winsorized ``hourly_rates`` and ``daily_rate``, plus its unfiltered ``past_rides`` total."""
    valid_counts = F.collect_list(
        F.when(F.col("day").isin(valid_days), F.col("ride_count"))
    )
    cap = F.zeroifnull(F.get("descending", int(len(valid_days) * _PEAK_DAY_FRACTION)))
    winsorized_sum = F.aggregate(
        "descending", F.lit(0.0), lambda acc, count: acc + F.least(count, cap)
    )
    num_days = F.lit(len(valid_days))
    return (
        train.groupBy("zone_id", utc_hour("hour_start").alias("hour_of_day"))
        .agg(
            F.sort_array(valid_counts, asc=False).alias("descending"),
            F.sum("ride_count").alias("rides"),
        )
        .withColumn("calm_rides", winsorized_sum)
        .withColumn("rate", F.try_divide("calm_rides", num_days))
        .groupBy("zone_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour_of_day", "rate"))).alias(
                "hourly_rates"
            ),
            F.try_divide(F.sum("calm_rides"), num_days).alias("daily_rate"),
            F.sum("rides").alias("past_rides"),
        )
    )


def predict_surges(rides: DataFrame, cutoff: int) -> DataFrame:
    """Predict the next-window surge probability for each zone and non-empty window from ``cutoff`` onward.

    Fits a logistic regression on rolling ride counts and the zone's historical demand for that hour of day. Without
    training data, the odds fall back to the window's ride count divided by the surge threshold.
    """
    window_counts = materialize(
        count_rides_per_slot(rides, WINDOW_SECONDS, "window_start")
    ).withColumns(
        {
            "slot": slot_number("window_start", WINDOW_SECONDS),
            "hour_of_day": utc_hour("window_start"),
        }
    )
    slot = F.col("slot")
    cutoff_slot = cutoff // WINDOW_SECONDS
    # Small enough to broadcast: at most one row per zone and hour of day.
    hourly_demand = window_counts.where(slot < cutoff_slot).groupBy(
        "zone_id", "hour_of_day"
    )
    hourly_demand = F.broadcast(
        hourly_demand.agg(F.sum("ride_count").alias("past_rides"))
    )

    def sum_rides_between(start: int, end: int) -> Column:
        window_spec = (
            Window.partitionBy("zone_id").orderBy("slot").rangeBetween(start, end)
        )
        return F.zeroifnull(F.sum("ride_count").over(window_spec))

    rolling_counts = {
        f"last_{count}": sum_rides_between(1 - count, 0) for count in _RECENT_WINDOWS
    }
    examples = window_counts.withColumns(
        {**rolling_counts, "surges_next": sum_rides_between(1, 1) >= SURGE_MIN_RIDES}
    )
    examples = examples.join(hourly_demand, ["zone_id", "hour_of_day"], "left").fillna(
        0, "past_rides"
    )

    label = F.when(F.col("surges_next"), 1 - _LABEL_MARGIN).otherwise(_LABEL_MARGIN)
    features = [F.log1p(name) for name in (*rolling_counts, "past_rides")]
    log_odds = linear.fit(
        examples.where(slot + 1 < cutoff_slot), label, features, "binomial"
    )
    if log_odds is None:
        log_odds = F.ln(F.col("ride_count") / SURGE_MIN_RIDES)
    return examples.where(slot >= cutoff_slot).select(
        "zone_id",
        "window_start",
        "ride_count",
        "surges_next",
        (1 / (1 + F.exp(-log_odds))).alias("surge_probability"),
    )
