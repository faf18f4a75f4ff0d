"""Test that models beat their baselines on holdout days, have no data leakage and are deterministic."""

import math
from calendar import timegm

import numpy as np
import pandas as pd
import pytest

from curbflow.models.demand import forecast_hourly_demand, predict_surges
from curbflow.models.stands import place_stands
from curbflow.plans import learning, learning_sql, quality_sql, zones_sql
from curbflow.plans.inputs import read_clean_records, read_valid_records
from curbflow.settings import DAY, HOUR
from curbflow.sources.feeds import RIDES
from tests.compare import assert_matches_sql, assert_same_rows, to_row_tuples, run_sql
from tests.tables import make_archive_df, timestamp_at, make_report, ride, write_tables

CUTOFF = timegm(timestamp_at(5 * DAY).timetuple())


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.mark.parametrize(
    "job, sql, prediction, most",
    [
        (
            learning.zone_demand_forecast,
            learning_sql.HOLDOUT_HOURS,
            "forecast_rides",
            math.inf,
        ),
        (
            learning.zone_surge_prediction,
            learning_sql.HOLDOUT_WINDOWS,
            "surge_probability",
            1,
        ),
        (
            learning.trip_duration_model,
            learning_sql.HOLDOUT_TRIPS,
            "predicted_seconds",
            math.inf,
        ),
    ],
    ids=["demand", "surges", "durations"],
)
def test_every_holdout_row_has_finite_prediction(
    spark, data_dir, job, sql, prediction, most
):
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df.drop(prediction), sql, data_dir)
    assert all(
        math.isfinite(value) and 0 <= value <= most
        for (value,) in to_row_tuples(result_df.select(prediction))
    )


def test_forecast_beats_mean_baseline(spark, large_dir):
    forecasts = to_pandas(learning.zone_demand_forecast(spark, large_dir))
    errors = (
        forecasts[["forecast_rides", "baseline_rides"]]
        .sub(forecasts.actual_rides, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_rides <= 0.8 * errors.baseline_rides


def test_surge_prediction_meets_roc_auc_threshold(spark, large_dir):
    predictions = to_pandas(learning.zone_surge_prediction(spark, large_dir))
    positive_ranks = predictions.surge_probability.rank()[predictions.surges_next]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(predictions) - len(positive_ranks)
    )
    assert roc_auc >= 0.85


def test_duration_model_beats_mean_baseline(spark, large_dir):
    trips = to_pandas(learning.trip_duration_model(spark, large_dir))
    errors = (
        trips[["predicted_seconds", "baseline_seconds"]]
        .sub(trips.actual_seconds, axis=0)
        .abs()
        .sum()
    )
    assert errors.predicted_seconds <= 0.6 * errors.baseline_seconds


def test_duration_predictions_are_null_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        reports=[make_report(seconds, status="on_trip") for seconds in (0, 60)],
    )
    assert to_row_tuples(learning.trip_duration_model(spark, data_dir)) == [
        (1, timestamp_at(0), 60.0, None, None)
    ]


def test_forecast_does_not_depend_on_holdout_rides_or_partitioning(spark, awkward_dir):
    rides_df = read_clean_records(spark, awkward_dir, RIDES)
    train_df = rides_df.where(f"unix_seconds(event_time) < {CUTOFF}").repartition(5)
    full_result, train_only_result = (
        to_row_tuples(forecast_hourly_demand(df, CUTOFF).drop("actual_rides"))
        for df in (rides_df, train_df)
    )
    assert full_result and sorted(full_result) == sorted(train_only_result)


def test_surge_probability_does_not_depend_on_future_rides(spark, awkward_dir):
    rides_df = read_clean_records(spark, awkward_dir, RIDES)
    as_of = CUTOFF + DAY - HOUR // 6
    history_df = rides_df.where(f"unix_seconds(event_time) < {as_of}").repartition(5)
    full_result, history_only_result = (
        to_row_tuples(
            predict_surges(df, CUTOFF)
            .where(f"unix_seconds(window_start) < {as_of}")
            .drop("surges_next")
        )
        for df in (rides_df, history_df)
    )
    assert full_result and sorted(full_result) == sorted(history_only_result)


def squared_distances(points: np.ndarray, stands: np.ndarray) -> np.ndarray:
    return ((points[:, None] - stands[None]) ** 2).sum(axis=2)


def test_stands_are_cluster_centroids_and_beat_busiest_zone_baseline(spark, data_dir):
    stands = to_pandas(learning.pickup_stand_clusters(spark, data_dir))
    points = (
        run_sql(quality_sql.VALID_RIDES, data_dir)
        .to_pandas()[["pickup_lat", "pickup_long"]]
        .to_numpy()
    )
    baseline_centres = np.array(
        to_row_tuples(run_sql(zones_sql.BUSIEST_ZONE_CENTRES, data_dir))
    )
    assert stands.stand_no.tolist() == list(range(1, len(baseline_centres) + 1))
    if stands.empty:
        return

    centroids = stands[["stand_lat", "stand_long"]].to_numpy()
    assert centroids.tolist() == sorted(centroids.tolist())
    sq_distances = squared_distances(points, centroids)
    for index, stand in stands.iterrows():
        in_cluster = sq_distances.argmin(axis=1) == index
        assert (stand.ride_count, stand.squared_error) == (
            in_cluster.sum(),
            pytest.approx(sq_distances[in_cluster, index].sum()),
        )
        assert math.dist(points[in_cluster].mean(axis=0), centroids[index]) <= 0.001
    assert (
        stands.squared_error.sum()
        <= squared_distances(points, baseline_centres).min(axis=1).sum()
    )


def test_stands_do_not_depend_on_partitioning(spark, awkward_dir):
    rides_df = read_valid_records(spark, awkward_dir, RIDES)
    assert_same_rows(
        to_row_tuples(place_stands(rides_df.repartition(7))),
        to_row_tuples(place_stands(rides_df)),
    )


def test_places_one_stand_per_zone_when_zone_count_is_small(spark):
    rides_df = make_archive_df(
        spark, RIDES, [ride(pickup_lat=21.0, pickup_long=78.9), ride(), ride()]
    )
    assert_same_rows(
        to_row_tuples(place_stands(rides_df)),
        [(1, 21.0, 78.9, 1, 0.0), (2, 21.15, 79.05, 2, 0.0)],
    )
