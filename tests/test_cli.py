"""Tests for the CLI, run in the test suite's Spark session."""

from pathlib import Path

import pytest

from curbflow import catalog
from curbflow.cli import main
from tests.tables import write_tables


def test_every_job_is_listed_with_description(capsys):
    main(["jobs"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        listed_jobs.keys()
        == catalog.jobs().keys()
        >= {"all_streams_run", "dash_top_zones", "trip_duration_model"}
    )


def test_every_job_is_documented():
    documentation = (Path(__file__).parents[1] / "JOBS.md").read_text()
    assert [name for name in catalog.jobs() if f"`{name}`" not in documentation] == []


def test_conf_option_sets_spark_session_config(spark, tmp_path):
    main(
        [
            "--conf",
            "spark.curbflow.note=a=b",
            "run",
            "dash_total_rides",
            write_tables(tmp_path),
        ]
    )
    assert spark.conf.get("spark.curbflow.note") == "a=b"
