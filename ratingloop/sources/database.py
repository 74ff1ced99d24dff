"""Parallel JDBC reads and writes for relational databases."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, spark_partition_id, to_json
from pyspark.sql.types import IntegralType

from ratingloop.errors import JobError
from ratingloop.execution import is_local_mode, create_scratch_path
from ratingloop.functions.numbers import finite
from ratingloop.sources import files
from ratingloop.sources.external import conform
from ratingloop.tables import DOUBLE, VECTOR, Table

JDBC_URL_KEY = "spark.ratingloop.jdbc.url"

READ_SLOT_COLUMN = "read_slot"

# Candidate columns for partitioning reads of an external table, highest cardinality first.
_PARTITION_COLUMN_CANDIDATES = (
    "id",
    "ts",
    "timestamp",
    "item_id",
    "movieId",
    "user_id",
    "userId",
)


@dataclass(frozen=True)
class Transaction:
    """An atomic JDBC transaction for driver-side statements. Bulk data is transferred by Spark tasks instead."""

    connection: Any

    def execute(self, sql: str, *params: str) -> int:
        """Execute a statement with ``params`` bound to its ``?`` placeholders and return the affected row count."""
        with self._prepared(sql, params) as statement:
            return statement.executeLargeUpdate()

    def number(self, sql: str, *params: str) -> int | None:
        """Run a scalar query and return the first value of its first row, or None if there are no rows."""
        with self._prepared(sql, params) as statement:
            result_set = statement.executeQuery()
            return result_set.getObject(1) if result_set.next() else None

    def indexed_columns(self, table_name: str) -> set[str]:
        """Return the leading column of each index on the table."""
        metadata = self.connection.getMetaData()
        leading_columns = set()
        stored_name = (
            table_name.upper() if metadata.storesUpperCaseIdentifiers() else table_name
        )
        with closing(
            metadata.getIndexInfo(
                None, None, stored_name.rpartition(".")[2], False, True
            )
        ) as index_info:
            while index_info.next():
                if index_info.getInt("ORDINAL_POSITION") == 1:
                    leading_columns.add(index_info.getString("COLUMN_NAME"))
        return leading_columns

    @contextmanager
    def _prepared(self, sql: str, params: tuple[str, ...]) -> Iterator[Any]:
        with closing(self.connection.prepareStatement(sql)) as statement:
            for index, value in enumerate(params, 1):
                statement.setString(index, value)
            yield statement


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``connections`` limits how many tasks access the database concurrently."""

    url: str | None = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_trip: int = 10_000

    def __post_init__(self) -> None:
        if not self.url:
            raise JobError(
                f"no database connection: give a JDBC URL or set {JDBC_URL_KEY}"
            )

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        return cls(spark.conf.get(JDBC_URL_KEY, None))

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create a temporary in-process Derby database for experimenting in local mode."""
        if not is_local_mode(spark):
            raise JobError(
                f"executors cannot reach an embedded database: set {JDBC_URL_KEY}"
            )
        location = urlparse(
            files.qualify_path(spark, create_scratch_path(spark, "database"))
        )
        subprotocol = "directory" if location.scheme == "file" else "memory"
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            f"jdbc:derby:{subprotocol}:{location.path};create=true", connections=4
        )

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        """Open a serializable transaction that commits when the ``with`` block exits, or rolls back if it raises."""
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setTransactionIsolation(
                spark._jvm.java.sql.Connection.TRANSACTION_SERIALIZABLE
            )
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
                connection.commit()
            finally:
                connection.rollback()


@dataclass(frozen=True)
class DatabaseTable:
    """A database copy of a declared ``table``, stored under ``name``.

    Many databases reject NaN and infinity. These are written as null, except in the ``exact_numbers`` columns,
    where they are preserved as strings in a companion column. ``labels`` are short, non-null string columns that
    the database can filter and group by; other strings may have any length. Vectors are stored as JSON.

    Each row also has an indexed ``read_slot`` holding the ID of the partition that wrote it, so each connection
    in a parallel read fetches its own partition without a full table scan.
    """

    spark: SparkSession
    database: Database
    table: Table
    name: str
    exact_numbers: Collection[str] = ()
    labels: Collection[str] = ()

    def replace(self, rows: DataFrame) -> None:
        """Recreate the table with its full schema and load ``rows`` into it."""
        self._write(rows.repartition(self.database.connections), "overwrite")
        self.create_index("slot", READ_SLOT_COLUMN)

    def create_index(self, suffix: str, *columns: str) -> None:
        with self.database.transaction(self.spark) as transaction:
            index_name = f"{self.name.rpartition('.')[2]}_by_{suffix}"
            transaction.execute(
                f"CREATE INDEX {index_name} ON {self.name} ({quote_columns(*columns)})"
            )

    def append(self, rows: DataFrame) -> None:
        self._write(rows.repartition(self.database.connections), "append")

    def read(self) -> DataFrame:
        """Read the table in its declared schema. Filters are pushed down to the database."""
        n_partitions = self.database.connections
        properties = dict(self.database.properties)
        reader = _jdbc_reader(self.spark, self.database)
        df = reader.jdbc(
            self.database.url,
            self.name,
            READ_SLOT_COLUMN,
            0,
            n_partitions,
            numPartitions=n_partitions,
            properties=properties,
        )
        restored_columns = {
            name: coalesce(name, col(f"odd_{name}").try_cast("double"))
            for name in self.exact_numbers
        }
        return conform(df.withColumns(restored_columns), self.table)

    def count_by(self, label: str) -> dict[str, int]:
        """Count the rows per value of one of the ``labels`` columns, aggregating in the database."""
        subquery = f'(SELECT "{label}", COUNT(*) AS n FROM {self.name} GROUP BY "{label}") counted'
        counts = self.spark.read.jdbc(
            self.database.url, subquery, properties=dict(self.database.properties)
        )
        return dict(counts.collect())

    def _short_texts(self) -> dict[str, Column]:
        """Build the companion string columns that preserve the non-finite values of ``exact_numbers``."""
        return {
            f"odd_{name}": F.expr(
                f"if(abs({name}) >= double('inf'), string({name}), '')"
            )
            for name in self.exact_numbers
        }

    def _write(self, rows: DataFrame, mode: str) -> None:
        """Write each partition in its own transaction, with the partition ID as its read slot."""
        converters = {DOUBLE: finite, VECTOR: to_json}
        companion_columns = self._short_texts()
        columns = [
            converters.get(column.dataType, col)(column.name).alias(column.name)
            for column in self.table.schema
        ]
        columns += [expr.alias(name) for name, expr in companion_columns.items()]
        with_read_slot = rows.select(
            *columns, spark_partition_id().alias(READ_SLOT_COLUMN)
        )
        writer = with_read_slot.write.option("batchsize", self.database.rows_per_trip)
        if varchar_columns := [*self.labels, *companion_columns]:
            writer = writer.option(
                "createTableColumnTypes",
                ", ".join(f"{name} VARCHAR(255)" for name in varchar_columns),
            )
        writer.jdbc(self.database.url, self.name, mode, dict(self.database.properties))


def quote_columns(*columns: str) -> str:
    return ", ".join(f'"{name}"' for name in columns)


def read_external_table(
    spark: SparkSession, database: Database, table: Table
) -> DataFrame:
    """Read a database table owned by another application, conformed to its declared schema.

    If a timestamp or ID column is indexed, the read is range-partitioned on it, with an extra partition for nulls.
    Otherwise it is partitioned by such a column modulo the connection count, and each connection scans the table.
    """
    reader = _jdbc_reader(spark, database)
    properties = dict(database.properties)
    source_schema = reader.jdbc(database.url, table.name, properties=properties).schema
    integer_columns = {
        column.name
        for column in source_schema
        if isinstance(column.dataType, IntegralType)
    }
    keys = [name for name in _PARTITION_COLUMN_CANDIDATES if name in integer_columns]
    n_partitions = database.connections
    predicates = None
    with database.transaction(spark) as transaction:
        indexed_columns = transaction.indexed_columns(table.name)
        if key := next((name for name in keys if name in indexed_columns), None):
            predicates = _build_range_predicates(
                transaction, table.name, quote_columns(key), n_partitions
            )
        elif keys:
            predicates = [
                f"ABS(MOD(COALESCE({quote_columns(keys[0])}, 0), {n_partitions})) = {remainder}"
                for remainder in range(n_partitions)
            ]
    return conform(
        reader.jdbc(
            database.url, table.name, predicates=predicates, properties=properties
        ),
        table,
    )


def _build_range_predicates(
    transaction: Transaction, table_name: str, key: str, n_partitions: int
) -> list[str]:
    """Build predicates that partition a table at quantiles of ``key``, found in a single pass over its index."""
    step = transaction.number(f"SELECT COUNT({key}) FROM {table_name}") // n_partitions
    boundaries = []
    while step and len(boundaries) < n_partitions - 1:
        condition = f"{key} > {boundaries[-1]}" if boundaries else f"{key} IS NOT NULL"
        query = f"SELECT {key} FROM {table_name} WHERE {condition} ORDER BY {key} OFFSET {step - 1} ROWS FETCH FIRST ROW ONLY"
        if (boundary := transaction.number(query)) is None:
            break
        boundaries.append(boundary)
    inner_ranges = [
        f"{key} > {lower} AND {key} <= {upper}" for lower, upper in pairwise(boundaries)
    ]
    ranges = (
        [f"{key} <= {boundaries[0]}", *inner_ranges, f"{key} > {boundaries[-1]}"]
        if boundaries
        else [f"{key} IS NOT NULL"]
    )
    return [f"{key} IS NULL", *ranges]


def _jdbc_reader(spark: SparkSession, database: Database) -> DataFrameReader:
    return spark.read.options(preferTimestampNTZ=True, fetchsize=database.rows_per_trip)
