"""Helpers for running jobs against a read-only snapshot directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratingloop.config import TRAIN
from ratingloop.execution import create_scratch_path
from ratingloop.operators.cleaning import select_split
from ratingloop.sources.database import JDBC_URL_KEY, Database
from ratingloop.sources.parquet import read_table, table_path
from ratingloop.sources.store import Store
from ratingloop.tables import RATINGS, Table

# Default as-of timestamp, which queries use in place of the current time.
AS_OF = datetime(2024, 1, 31)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_tables_by_name(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[str, DataFrame]:
    return {table.name: read_table(spark, data_dir, table) for table in tables}


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_split(read_table(spark, data_dir, RATINGS), TRAIN)


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a scratch store that references the given snapshot tables without copying their data."""
    store = Store(spark, create_scratch_path(spark, "store"))
    with store.change() as txn:
        for table in tables:
            txn.adopt(table, table_path(data_dir, table))
    return store


def get_or_create_database(spark: SparkSession) -> Database:
    """Return the session's configured database, or a temporary embedded one if no JDBC URL is set."""
    return (
        Database.from_session(spark)
        if spark.conf.get(JDBC_URL_KEY, None)
        else Database.embedded(spark)
    )
