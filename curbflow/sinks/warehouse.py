"""Warehouse sinks for dashboards: a relational database, or Parquet tables as a fallback."""

import os
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from threading import Lock
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from curbflow.sinks.parquet import ParquetTable, create_empty_df
from curbflow.sinks.staging import new_load_id
from curbflow.workspace import is_local

# Rows per insert batch, and the maximum number of connections per read or write.
INSERT_BATCH_SIZE = 1000
MAX_CONNECTIONS = 4

RECEIPTS_TABLE = "load_receipts"
STAGING_ATTEMPTS = 4


class Store(Protocol):
    """A set of named tables with idempotent appends, keyed by load id."""

    def append(self, name: str, rows: DataFrame, load_id: str) -> bool:
        """Append rows to a table, creating it if needed. Return False if this load was already committed."""

    def read(self, name: str, schema: str) -> DataFrame:
        """Read a table with the given DDL schema. The result is empty before the first load."""


@dataclass(frozen=True)
class Database:
    """JDBC connection settings for a relational database."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver_class: str | None = None

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "Database | None":
        """Read the settings from the ``CURBFLOW_JDBC_*`` variables, or return None if no URL is set."""
        url = environment.get("CURBFLOW_JDBC_URL")
        if not url:
            return None
        default_driver_class = (
            "org.postgresql.Driver" if url.startswith("jdbc:postgresql:") else None
        )
        return cls(
            url,
            environment.get("CURBFLOW_JDBC_USER"),
            environment.get("CURBFLOW_JDBC_PASSWORD"),
            environment.get("CURBFLOW_JDBC_DRIVER_CLASS", default_driver_class),
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return the settings for a new in-memory Derby database, for trying out jobs in local mode."""
        if not is_local(spark):
            raise RuntimeError(
                "Executors cannot reach an embedded database: set CURBFLOW_JDBC_URL."
            )
        return cls(f"jdbc:derby:memory:curbflow_{new_load_id()};create=true")

    @property
    def options(self) -> dict[str, str]:
        """The connection settings as options for Spark's JDBC source."""
        options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "driver": self.driver_class,
        }
        if self.url.startswith("jdbc:derby:"):
            # Spark writes strings to Derby as CLOB, which Derby cannot compare.
            options["pushDownPredicate"] = "false"
        return {name: value for name, value in options.items() if value is not None}


class ParquetWarehouse:
    """Warehouse tables stored as unpartitioned Parquet directories under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def append(self, name: str, rows: DataFrame, load_id: str) -> bool:
        return ParquetTable(self._spark, f"{self._root}/{name}", rows.schema).append(
            rows, load_id
        )

    def read(self, name: str, schema: str) -> DataFrame:
        return ParquetTable(self._spark, f"{self._root}/{name}", schema).read()


class JdbcWarehouse:
    """Warehouse tables in a relational database.

    Spark tasks commit independently, so they write to a staging table. A single transaction then copies it into
    the target table and records the load id, so each load is applied atomically and exactly once.
    """

    def __init__(self, spark: SparkSession, database: Database):
        self._spark = spark
        self._database = database
        self._known_tables: set[str] = set()
        self._creating = Lock()

    def append(self, name: str, rows: DataFrame, load_id: str) -> bool:
        """Append a load idempotently. ``rows`` is both counted and written, so it should be cached or materialized."""
        self._create_tables(name, rows)
        load_key = f"{name}/{load_id}"
        with self._transaction() as connection:
            if _execute(
                connection,
                f"SELECT 1 FROM {RECEIPTS_TABLE} WHERE load_id = ?",
                load_key,
            ).next():
                return False
        with self._staged(rows) as staging_table, self._transaction() as connection:
            columns = ", ".join(
                _quote_identifier(connection, column) for column in rows.columns
            )
            _execute(
                connection,
                f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {staging_table}",
            )
            _execute(
                connection,
                f"INSERT INTO {RECEIPTS_TABLE} (load_id) VALUES (?)",
                load_key,
            )
        return True

    def read(self, name: str, schema: str) -> DataFrame:
        empty_df = create_empty_df(self._spark, schema)
        if not self._exists(name):
            return empty_df
        reader = self._spark.read.options(
            fetchsize=INSERT_BATCH_SIZE, **self._database.options
        )
        table_df = reader.jdbc(
            self._database.url, name, predicates=self._shares(name, empty_df.schema)
        )
        return table_df.select(
            *(table_df[column.name].cast(column.dataType) for column in empty_df.schema)
        )

    def _shares(self, name: str, schema: StructType) -> list[str] | None:
        """Build predicates that range-partition a JDBC read on the table's first integer column, if any."""
        integer_columns = [
            column.name
            for column in schema
            if isinstance(column.dataType, IntegralType)
        ]
        if not integer_columns:
            return None
        with self._transaction() as connection:
            split_column = _quote_identifier(connection, integer_columns[0])
            bounds = _execute(
                connection,
                f"SELECT MIN({split_column}), MAX({split_column}) FROM {name}",
            )
            bounds.next()
            min_value = bounds.getLong(1)
            max_value = bounds.getLong(2)
        splits = [
            min_value + (max_value - min_value) * i // MAX_CONNECTIONS
            for i in range(1, MAX_CONNECTIONS)
        ]
        ranges = [
            f"{split_column} >= {low} AND {split_column} < {high}"
            for low, high in pairwise(splits)
        ]
        return [
            f"({split_column} < {splits[0]} OR {split_column} IS NULL)",
            *ranges,
            f"{split_column} >= {splits[-1]}",
        ]

    def _insert(self, rows: DataFrame, name: str) -> None:
        writer = rows.write.format("jdbc").options(**self._database.options)
        writer.save(
            mode="append",
            dbtable=name,
            batchsize=INSERT_BATCH_SIZE,
            numPartitions=MAX_CONNECTIONS,
        )

    def _create_tables(self, name: str, rows: DataFrame) -> None:
        with self._creating:
            if name in self._known_tables:
                return
            self._insert(rows.limit(0), name)
            if not self._exists(RECEIPTS_TABLE):
                with self._transaction() as connection:
                    _execute(
                        connection,
                        f"CREATE TABLE {RECEIPTS_TABLE} (load_id VARCHAR(255) PRIMARY KEY)",
                    )
            self._known_tables.add(name)

    def _exists(self, name: str) -> bool:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            return metadata.getTables(
                connection.getCatalog(), connection.getSchema(), stored_name, None
            ).next()

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        """Write ``rows`` to a unique staging table, yield its name and drop it on exit.

        A task that fails after committing but before reporting success is rerun and inserts duplicates.
        A row count check detects this, and the write is retried with a new staging table.
        """
        expected_count = rows.count()
        for _ in range(STAGING_ATTEMPTS):
            staging_table = f"staging_{new_load_id()}"
            try:
                self._insert(rows, staging_table)
                if self._count(staging_table) == expected_count:
                    yield staging_table
                    return
            finally:
                if self._exists(staging_table):
                    with self._transaction() as connection:
                        _execute(connection, f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"Could not stage exactly {expected_count} rows in {STAGING_ATTEMPTS} attempts."
        )

    def _count(self, name: str) -> int:
        with self._transaction() as connection:
            result = _execute(connection, f"SELECT count(*) FROM {name}")
            result.next()
            return result.getLong(1)

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        jvm, database = self._spark._jvm, self._database
        if database.driver_class:
            # Jars added with --jars or --packages are invisible to DriverManager until Spark registers them.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                database.driver_class
            )
        with closing(
            jvm.java.sql.DriverManager.getConnection(
                database.url, database.user, database.password
            )
        ) as conn:
            conn.setAutoCommit(False)
            try:
                yield conn
            except BaseException:
                conn.rollback()
                raise
            conn.commit()


def _quote_identifier(connection: Any, column: str) -> str:
    """Quote a column name the way Spark did when it created the table."""
    quote = connection.getMetaData().getIdentifierQuoteString()
    return quote + column + quote


def _execute(connection: Any, sql: str, *parameters: str) -> Any:
    """Execute a statement and return its result set, if any. Both are closed with the connection."""
    statement = connection.prepareStatement(sql)
    for position, parameter in enumerate(parameters, start=1):
        statement.setString(position, parameter)
    statement.execute()
    return statement.getResultSet()
