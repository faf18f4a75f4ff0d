"""Tests that sink writes are atomic and idempotent regardless of where a job crashes."""

from datetime import date
from itertools import count
from pathlib import Path

import pytest

from curbflow.sinks import versioned, warehouse
from curbflow.sinks.files import HadoopFileSystem
from curbflow.sinks.lake import compact, get_daily_stats, make_day_filter
from curbflow.sinks.parquet import (
    ParquetTable,
    publish_tables_atomically,
    read_published_tables,
)
from curbflow.sinks.staging import StagedFolder
from curbflow.sinks.warehouse import Database, JdbcWarehouse
from curbflow.workspace import create_local_dataframe
from tests.compare import assert_same_rows, to_row_tuples
from tests.tables import timestamp_at


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def make_text_file_writer(file_contents: dict[str, str]):
    """Return a ``StagedFolder`` writer that creates text files without running a Spark job."""

    def write(folder: str) -> None:
        for relative_path, text in file_contents.items():
            Path(folder, relative_path).parent.mkdir(parents=True, exist_ok=True)
            Path(folder, relative_path).write_text(text)

    return write


def content(folder: Path) -> dict[str, str]:
    return {
        str(file.relative_to(folder)): file.read_text()
        for file in folder.rglob("*")
        if file.is_file()
    }


def crash_at_rename(action, rename_no: int) -> bool:
    """Run ``action``, crashing just before rename ``rename_no`` (zero-based). Return False if it finishes first."""
    original_move = HadoopFileSystem.move
    rename_counter = count()

    def move_or_crash(fs: HadoopFileSystem, source: str, target: str) -> None:
        if next(rename_counter) == rename_no:
            raise SimulatedCrash
        original_move(fs, source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopFileSystem, "move", move_or_crash)
        try:
            action()
        except SimulatedCrash:
            return True
    return False


@pytest.mark.parametrize("rename_no", range(5))
def test_interrupted_append_completes_on_retry(spark, tmp_path, rename_no):
    folder = StagedFolder(spark, str(tmp_path / "table"), depth=1)
    first_writer = make_text_file_writer({"day=1/first": "a", "day=2/first": "b"})
    assert crash_at_rename(lambda: folder.add(first_writer, "load"), rename_no) == (
        rename_no < 4
    )

    folder.add(make_text_file_writer({"day=1/again": "a", "day=2/again": "b"}), "load")
    assert sorted(content(tmp_path / "table").values()) == ["a", "b"]
    assert not folder.add(first_writer, "load")


@pytest.mark.parametrize("rename_no", range(7))
def test_interrupted_partition_overwrite_recovers_atomically(
    spark, tmp_path, rename_no
):
    folder = StagedFolder(spark, str(tmp_path / "table"), depth=1)
    old_files = {"day=1/file": "old", "day=2/file": "old", "day=3/file": "old"}
    folder.add(make_text_file_writer(old_files), "first")
    writer = make_text_file_writer({"day=1/file": "new", "day=4/file": "new"})
    assert crash_at_rename(
        lambda: folder.replace(writer, "second", lambda: ["/day=2"]), rename_no
    ) == (rename_no < 6)

    folder.recover()
    new_files = {"day=1/file": "new", "day=3/file": "old", "day=4/file": "new"}
    assert content(tmp_path / "table") == (new_files if rename_no else old_files)


def test_upsert_replaces_matching_keys_without_rewriting_other_partitions(
    spark, tmp_path
):
    schema = "key INT, value STRING, day INT"
    table = ParquetTable(spark, str(tmp_path / "table"), schema, ["day"])
    assert to_row_tuples(table.read()) == []
    table.upsert(
        create_local_dataframe(spark, [(1, "a", 1), (2, "b", 1), (3, "c", 2)], schema),
        ["key"],
        "first",
    )
    other_partition_files = sorted((tmp_path / "table" / "day=2").iterdir())

    table.upsert(
        create_local_dataframe(spark, [(2, None, 1), (4, "d", 1)], schema),
        ["key"],
        "second",
    )
    table.upsert(
        create_local_dataframe(spark, [(2, "replayed", 1)], schema), ["key"], "second"
    )
    assert_same_rows(
        to_row_tuples(table.read()),
        [(1, "a", 1), (2, None, 1), (3, "c", 2), (4, "d", 1)],
    )
    assert sorted((tmp_path / "table" / "day=2").iterdir()) == other_partition_files


def test_atomic_publish_keeps_previous_tables_if_one_write_fails(spark, tmp_path):
    path = str(tmp_path / "served")
    publish_tables_atomically(
        spark, {"left": spark.range(1), "right": spark.range(2)}, path
    )
    with pytest.raises(Exception, match="planned failure"):
        failing_df = spark.range(1).selectExpr(
            "bigint(raise_error('planned failure')) AS id"
        )
        publish_tables_atomically(
            spark, {"left": spark.range(5), "right": failing_df}, path
        )
    assert spark.read.parquet(f"{path}/left").count() == 1


@pytest.mark.parametrize("rename_no", range(4))
def test_interrupted_publish_leaves_tables_readable_and_consistent(
    spark, tmp_path, rename_no
):
    path = str(tmp_path / "served")
    table_names = ("left", "right")
    publish_tables_atomically(spark, dict.fromkeys(table_names, spark.range(1)), path)
    assert crash_at_rename(
        lambda: publish_tables_atomically(
            spark, dict.fromkeys(table_names, spark.range(2)), path
        ),
        rename_no,
    )
    tables = read_published_tables(spark, dict.fromkeys(table_names, "id BIGINT"), path)
    assert [df.count() for df in tables.values()] == [2 if rename_no else 1] * 2


def test_keyed_table_compacts_recent_versions_without_rewriting_base_files(
    spark, stores, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_VERSIONS", 4)
    table = stores.keyed_table("keyed", "id BIGINT, value INT", ["id"])
    table.put(spark.range(20_000).selectExpr("id", "0 AS value"), "bulk")
    base_files = set(table.log.read().inputFiles())
    table.update(
        table.read().where("id < 2"),
        spark.range(1).selectExpr("id", "0 AS value"),
        "removal",
    )
    for value in (1, 2, 3, 4, 5, 2):
        table.put(
            spark.range(2, 3).selectExpr("id", f"{value} AS value"), f"load-{value}"
        )

    assert sorted(to_row_tuples(table.read().where("id < 4"))) == [
        (0, 0),
        (2, 5),
        (3, 0),
    ]
    assert len(table.log.folder.partitions()) < 4 and base_files < set(
        table.log.read().inputFiles()
    )


@pytest.fixture
def scattered(spark, stores) -> ParquetTable:
    """Return a lake table with three daily partitions of six files each and many duplicate rows."""
    table = stores.lake.table("facts", "value BIGINT")
    column_exprs = (
        "id % 2 AS value",
        "2025 AS year",
        "3 AS month",
        "int(id % 3 + 1) AS day",
    )
    table.append(spark.range(1800, numPartitions=6).selectExpr(*column_exprs), "load")
    return table


def count_files_per_day(table: ParquetTable) -> list[int]:
    return [stats.files for _, stats in sorted(get_daily_stats(table).items())]


def test_compaction_preserves_rows_and_only_rewrites_days_before_cutoff(scattered):
    original_rows = to_row_tuples(scattered.read())
    compact(scattered, before=date(2025, 3, 3))
    assert count_files_per_day(scattered) == [1, 1, 6]
    assert_same_rows(to_row_tuples(scattered.read()), original_rows)


def test_compaction_splits_large_partitions_into_multiple_files(scattered):
    compact(
        scattered,
        file_bytes=get_daily_stats(scattered)[date(2025, 3, 1)].bytes * 4 // 10,
    )
    assert count_files_per_day(scattered) == [3, 3, 3]
    assert scattered.read().count() == 1800


@pytest.mark.parametrize("rename_no", range(8))
def test_interrupted_compaction_keeps_all_partitions_intact_and_readable(
    scattered, rename_no
):
    original_rows = to_row_tuples(scattered.read())
    assert crash_at_rename(lambda: compact(scattered), rename_no)
    assert_same_rows(to_row_tuples(scattered.read()), original_rows)
    assert scattered.read(make_day_filter(date(2025, 3, 2))).count() == 600

    compact(scattered)
    assert count_files_per_day(scattered) == [1, 1, 1]
    assert_same_rows(to_row_tuples(scattered.read()), original_rows)


def test_day_filter_prunes_other_partitions(scattered):
    assert all(
        "day=2" in file
        for file in scattered.read(make_day_filter(date(2025, 3, 2))).inputFiles()
    )


@pytest.fixture
def database(spark) -> JdbcWarehouse:
    return JdbcWarehouse(spark, Database.embedded(spark))


def test_database_append_round_trips_rows_and_is_idempotent(
    spark, database, far_time_zone
):
    schema = "id BIGINT, price DOUBLE, note STRING, timestamp TIMESTAMP"
    # Half-hourly timestamps spanning the start of daylight saving time in the session time zone.
    rows = [
        (n, n / 3, "it's" if n % 2 else None, timestamp_at(1800 * n + 0.000001))
        for n in range(16)
    ] * 2
    assert to_row_tuples(database.read("facts", schema)) == []
    assert database.append("facts", create_local_dataframe(spark, rows, schema), "load")
    assert not database.append(
        "facts", create_local_dataframe(spark, rows, schema), "load"
    )
    assert_same_rows(to_row_tuples(database.read("facts", schema)), rows)


def test_database_append_writes_no_duplicates_on_task_retry(
    spark, database, monkeypatch
):
    original_insert = database._insert

    def insert_with_task_retry(df, table_name):
        if table_name.startswith("staging"):
            monkeypatch.setattr(database, "_insert", original_insert)
            original_insert(df.limit(2), table_name)
        original_insert(df, table_name)

    monkeypatch.setattr(database, "_insert", insert_with_task_retry)
    database.append("facts", spark.range(5), "load")
    assert sorted(to_row_tuples(database.read("facts", "id BIGINT"))) == [
        (n,) for n in range(5)
    ]


def test_database_append_rolls_back_if_receipt_insert_fails(
    spark, database, monkeypatch
):
    original_execute = warehouse._execute

    def fail_on_receipt_insert(connection, sql, *parameters):
        if sql.startswith(f"INSERT INTO {warehouse.RECEIPTS_TABLE}"):
            raise SimulatedCrash
        return original_execute(connection, sql, *parameters)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(warehouse, "_execute", fail_on_receipt_insert)
        database.append("facts", spark.range(5), "load")
    assert database.read("facts", "id BIGINT").count() == 0
    assert database.append("facts", spark.range(5), "load")


def test_database_settings_load_from_environment_and_hide_password_in_repr():
    # The URL and credentials are dummy values.
    environment = {
        "CURBFLOW_JDBC_URL": "jdbc:postgresql://db.invalid/rides",
        "CURBFLOW_JDBC_USER": "loader",
        "CURBFLOW_JDBC_PASSWORD": "made-up",
    }
    settings = Database.from_environment(environment)
    assert settings.options == {
        "url": "jdbc:postgresql://db.invalid/rides",
        "user": "loader",
        "password": "made-up",
        "driver": "org.postgresql.Driver",
    }
    assert "made-up" not in repr(settings)
    assert Database.from_environment({}) is None
