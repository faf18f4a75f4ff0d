"""Model training jobs. Forecasts hold out the last three days of the archive for evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.clock import slot_number
from curbflow.models.demand import forecast_hourly_demand, predict_surges
from curbflow.models.durations import predict_durations
from curbflow.models.stands import place_stands
from curbflow.operators.trips import build_trips
from curbflow.plans.inputs import read_clean_records, read_valid_records
from curbflow.settings import DAY, HOUR
from curbflow.sources.feeds import DRIVERS, RIDES, Feed
from curbflow.sources.tables import read_archive

HOLDOUT_DAYS = 3


def _get_holdout_cutoff(spark: SparkSession, data_dir: str, feed: Feed) -> int:
    """Return the holdout start (midnight) in epoch seconds. Uses arrival time because sender clocks may be skewed."""
    last_day = (
        read_archive(spark, data_dir, feed)
        .agg(slot_number(F.max("received_at"), DAY))
        .first()[0]
        or 0
    )
    return (last_day + 1 - HOLDOUT_DAYS) * DAY


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly demand per zone three days ahead, alongside actual ride counts and a constant baseline.

    The model is trained only on valid rides before the holdout period and covers the zones in that training set.
    """
    rides = read_clean_records(spark, data_dir, RIDES)
    return forecast_hourly_demand(
        rides, _get_holdout_cutoff(spark, data_dir, RIDES), HOLDOUT_DAYS * DAY // HOUR
    )


def zone_surge_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active zone's surge probability for the next two-minute window, alongside the actual outcome.

    Returns one row per zone and holdout window with a valid ride. Predictions use no rides from after that
    window.
    """
    return predict_surges(
        read_clean_records(spark, data_dir, RIDES),
        _get_holdout_cutoff(spark, data_dir, RIDES),
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout trip's duration, alongside the actual duration and a historical mean baseline.

    Features use only the start time, origin and destination, so the model can estimate when a busy driver will
    become available. Predictions are null if there are no earlier trips to train on.
    """
    return predict_durations(
        build_trips(read_clean_records(spark, data_dir, DRIVERS)),
        _get_holdout_cutoff(spark, data_dir, DRIVERS),
    )


def pickup_stand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickups into 25 driver stands that minimize pickup distance, and count the rides each would serve.

    Stands are numbered from south to north, and ``squared_error`` is in square degrees. If fewer than 25 zones have
    rides, the number of stands equals the number of those zones.
    """
    return place_stands(read_valid_records(spark, data_dir, RIDES))
