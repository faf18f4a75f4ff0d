"""Tests for physical plan properties that determine performance at scale."""

import re
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrame

from curbflow.operators import joins
from curbflow.plans import quality, zones
from curbflow.workspace import materialize, get_shared_dir


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_validation_filters_are_pushed_down_to_scan(spark, sample_dir, capsys):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*",
        get_query_plan(quality.rides_valid(spark, sample_dir), capsys),
    )
    assert (
        "IsNotNull(user_id)" in pushed_filters
        and "LessThanOrEqual(pickup_long,79.2)" in pushed_filters
    )


def test_each_payload_is_parsed_once(spark, sample_dir, capsys):
    assert (
        get_query_plan(quality.batch_quality_metrics(spark, sample_dir), capsys).count(
            "from_json"
        )
        == 2
    )


@pytest.mark.parametrize(
    "max_rows, join", [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_row_threshold(
    spark, capsys, monkeypatch, max_rows, join
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", max_rows)
    assert join in get_query_plan(
        joins.LookupTable(spark.range(10), ["id"]).joined_to(spark.range(100)), capsys
    )


def test_materialize_checkpoints_to_shared_dir(spark):
    assert materialize(spark.range(3)).count() == 3
    assert get_shared_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark = MagicMock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(spark)
