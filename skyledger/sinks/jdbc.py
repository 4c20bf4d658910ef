"""JDBC sink that commits each batch to a relational table in a single transaction."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampType

from skyledger.folders import persisted
from skyledger.sinks.base import (
    DELETED_COLUMN,
    drain_batch,
    coalesce_to_writers,
    repartition_for_writers,
)

DEFAULT_WRITERS = 3


class JdbcTable:
    """A :class:`~skyledger.sinks.base.Table` accessed over JDBC.

    Executors load a batch into a staging table over ``writers`` connections. A single transaction then merges it
    into the target and records its token in ``<name>_batches``, so writes are atomic and idempotent.
    With hidden columns, rows are stored in ``<name>_keyed`` and ``name`` is a view of the visible columns.
    ``properties`` are JDBC connection properties, such as ``user``, ``password`` and the ``driver`` class.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        writers: int = DEFAULT_WRITERS,
        properties: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.name = name
        self.writers = writers
        self.properties = dict(properties or {})
        self._ledger = f"{name}_batches"
        self._stored = name
        self._keys: Sequence[str] = ()

    def create(
        self,
        schema: StructType,
        keys: Sequence[str] = (),
        hidden: Sequence[str] = (),
        time_key: str | None = None,
    ) -> None:
        self._keys = keys
        self._stored = f"{self.name}_keyed" if hidden else self.name
        self._load(
            self.spark.createDataFrame([], schema).limit(0).drop(DELETED_COLUMN),
            self._stored,
            mode="ignore",
        )
        with self._transaction() as database:
            if database.has_table(self._ledger):
                return
            if keys:
                database.run(
                    f"CREATE UNIQUE INDEX {_unqualified_name(self._stored)}_key ON {self._stored} ({database.list(keys)})"
                )
            if hidden:
                visible_columns = database.list(
                    [
                        name
                        for name in schema.names
                        if name not in (*hidden, DELETED_COLUMN)
                    ]
                )
                database.run(
                    f"CREATE VIEW {self.name} AS SELECT {visible_columns} FROM {self._stored}"
                )
            database.run(
                f"CREATE TABLE {self._ledger} (token VARCHAR(200) NOT NULL PRIMARY KEY)"
            )

    def write(self, df: DataFrame, token: str) -> None:
        with self._transaction() as database:
            is_committed = database.count(f"{self._ledger} WHERE token = ?", token) > 0
        if is_committed:
            drain_batch(df)
            return
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        try:
            with persisted(repartition_for_writers(df, self.writers)) as batch_df:
                expected_count = batch_df.count()
                self._load(
                    coalesce_to_writers(batch_df, self.writers),
                    staging_table,
                    mode="errorifexists",
                )
            self._move(staging_table, df.columns, expected_count, token)
        finally:
            with self._transaction() as database:
                if database.has_table(staging_table):
                    database.run(f"DROP TABLE {staging_table}")

    def read(self, partition_column: str | None = None) -> DataFrame:
        """Read the table, in parallel over ``writers`` connections if a numeric ``partition_column`` is given."""
        reader = self.spark.read.format("jdbc").options(
            url=self.url, dbtable=self.name, **self.properties
        )
        if partition_column is None:
            return reader.load()
        with self._transaction() as database:
            lower_bound, upper_bound = database.bounds(self.name, partition_column)
        return reader.options(
            partitionColumn=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.writers,
        ).load()

    def _load(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.option("batchsize", 10_000)
        # MySQL's TIMESTAMP range starts after the Unix epoch, but zero-filled readings produce earlier window starts.
        column_types = [
            f"{field.name} TIMESTAMP_NTZ"
            for field in df.schema
            if field.dataType == TimestampType()
        ]
        if column_types:
            writer = writer.option("createTableColumnTypes", ", ".join(column_types))
        writer.jdbc(self.url, table, mode, self.properties)

    def _move(
        self,
        staging_table: str,
        columns: Sequence[str],
        expected_count: int,
        token: str,
    ) -> None:
        with self._transaction() as database:
            # A task that is lost right after committing is retried, which duplicates its rows in the staging table.
            if database.count(staging_table) != expected_count:
                raise RuntimeError(
                    f"{staging_table} does not hold the {expected_count} rows of the batch"
                )
            if self._keys:
                database.run(
                    f"CREATE INDEX {_unqualified_name(staging_table)}_key ON {staging_table} ({database.list(self._keys)})"
                )
                quoted_keys = [database.list([key]) for key in self._keys]
                join_condition = " AND ".join(
                    f"s.{key} = {self._stored}.{key}" for key in quoted_keys
                )
                database.run(
                    f"DELETE FROM {self._stored} WHERE EXISTS (SELECT 1 FROM {staging_table} s WHERE {join_condition})"
                )
            column_list = database.list(
                [name for name in columns if name != DELETED_COLUMN]
            )
            where_clause = (
                f" WHERE NOT {database.list([DELETED_COLUMN])}"
                if DELETED_COLUMN in columns
                else ""
            )
            database.run(
                f"INSERT INTO {self._stored} ({column_list}) SELECT {column_list} FROM {staging_table}{where_clause}"
            )
            database.run(f"INSERT INTO {self._ledger} VALUES (?)", token)

    @contextmanager
    def _transaction(self) -> Iterator["_Database"]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        if "driver" in self.properties:
            registry = (
                self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.properties["driver"])
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        connection.setAutoCommit(False)
        try:
            yield _Database(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class _Database:
    """A thin wrapper around an open JDBC connection for the statements that :class:`JdbcTable` executes."""

    def __init__(self, connection):
        self._connection = connection
        self._metadata = connection.getMetaData()
        self._quote = self._metadata.getIdentifierQuoteString()

    def list(self, columns: Sequence[str]) -> str:
        return ", ".join(f"{self._quote}{name}{self._quote}" for name in columns)

    def run(self, sql: str, *parameters: str):
        statement = self._connection.prepareStatement(sql)
        for position, value in enumerate(parameters, start=1):
            statement.setString(position, value)
        return statement.getResultSet() if statement.execute() else None

    def count(self, source: str, *parameters: str) -> int:
        return self._numbers(f"SELECT COUNT(*) FROM {source}", 1, *parameters)[0]

    def bounds(self, table: str, column: str) -> tuple[int, ...]:
        return self._numbers(
            f"SELECT MIN({self.list([column])}), MAX({self.list([column])}) FROM {table}",
            2,
        )

    def has_table(self, name: str) -> bool:
        if self._metadata.storesUpperCaseIdentifiers():
            name = name.upper()
        elif self._metadata.storesLowerCaseIdentifiers():
            name = name.lower()
        schema, _, table = name.rpartition(".")
        result_set = self._metadata.getTables(
            self._connection.getCatalog(), schema or None, table, None
        )
        exists = result_set.next()
        result_set.close()
        return exists

    def _numbers(self, sql: str, num_columns: int, *parameters: str) -> tuple[int, ...]:
        result_set = self.run(sql, *parameters)
        result_set.next()
        values = tuple(
            result_set.getLong(position + 1) for position in range(num_columns)
        )
        result_set.close()
        return values


def _unqualified_name(table: str) -> str:
    return table.rpartition(".")[2]
