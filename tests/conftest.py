"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from curbflow.session import get_or_create_session
from curbflow.sinks.stores import Stores
from tests.awkward import write_edge_case_tables
from tests.tables import TopicFolder, write_tables

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "2g",
    # On a local filesystem, the default checkpoint file manager spawns a process for every file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # The tests run hundreds of jobs too short to benefit from the optimizing JIT compiler or a large heap.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseSerialGC -Xmn192m",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_or_create_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def no_outside_database(monkeypatch: pytest.MonkeyPatch) -> None:
    """Prevent tests from writing to a database configured in the developer's environment."""
    monkeypatch.delenv("CURBFLOW_JDBC_URL", raising=False)


@pytest.fixture
def far_time_zone(spark: SparkSession) -> Iterator[None]:
    """Use a session time zone with a half-hour offset and a DST transition on 9 March 2025."""
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def get_tables_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_tables_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the datasets. The edge-case dataset uses a non-UTC session time zone."""
    if request.param == "awkward":
        request.getfixturevalue("far_time_zone")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def stores(spark: SparkSession, tmp_path) -> Stores:
    return Stores.open(spark, str(tmp_path / "out"))


@pytest.fixture
def inbox(tmp_path) -> TopicFolder:
    return TopicFolder(tmp_path / "inbox")
