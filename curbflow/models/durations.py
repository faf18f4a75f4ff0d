"""Trip duration prediction from straight-line distance and time of day."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.clock import seconds_between
from curbflow.models import linear
from curbflow.settings import DAY
from curbflow.workspace import materialize

# Four daily Fourier harmonics are enough to capture the morning and evening rush hours.
_DAILY_HARMONICS = 4
# Accounts for the fixed time overhead of even the shortest trip.
_DISTANCE_OFFSET_KM = 0.2


def predict_durations(trips: DataFrame, cutoff: int) -> DataFrame:
    """Train on trips that ended before ``cutoff`` (epoch seconds) and score those that started at or after it.

    The model fits log duration, so predictions are positive and traffic effects are multiplicative. Samples are
    weighted by distance because longer trips have larger errors in seconds.
    """
    duration = seconds_between("start_time", "end_time").alias("actual_seconds")
    trips = materialize(
        trips.select("driver_id", "start_time", "end_time", "direct_km", duration)
    )
    train = trips.where(F.unix_seconds("end_time") < cutoff)

    dist_km = F.col("direct_km") + _DISTANCE_OFFSET_KM
    day_angle = F.pmod(F.unix_seconds("start_time"), DAY) * (math.tau / DAY)
    fourier_terms = (
        trig_fn(n * day_angle)
        for n in range(1, _DAILY_HARMONICS + 1)
        for trig_fn in (F.sin, F.cos)
    )
    log_seconds = linear.fit(
        train,
        F.ln("actual_seconds"),
        [F.ln(dist_km), *fourier_terms],
        "gaussian",
        weight=dist_km,
    )
    return trips.where(F.unix_seconds("start_time") >= cutoff).select(
        "driver_id",
        "start_time",
        "actual_seconds",
        train.agg(F.avg("actual_seconds")).scalar().alias("baseline_seconds"),
        F.exp(F.lit(log_seconds)).alias("predicted_seconds"),
    )
