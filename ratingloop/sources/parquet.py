"""Parquet readers and writers. Data is always read with an explicit schema."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingloop.sources import files
from ratingloop.tables import Table


@dataclass(frozen=True)
class WriteResult:
    """The output path of a write, a DataFrame that reads it back, the row count and the observed metrics."""

    path: str
    rows: DataFrame
    count: int
    measures: dict[str, Any]


def table_path(base_dir: str, table: Table) -> str:
    """Return the path of ``table`` under ``base_dir``. It may be a file or a directory."""
    return files.join(base_dir, f"{table.name}.parquet")


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read ``path`` with the schema of ``table``. Raises if the path does not exist."""
    return spark.read.schema(table.schema).parquet(str(path))


def read_table(spark: SparkSession, base_dir: str, table: Table) -> DataFrame:
    return read_parquet(spark, table_path(base_dir, table), table)


def read_merged_schema(spark: SparkSession, path: str) -> StructType:
    """Return the actual schema at ``path``, merged from the footers of all files."""
    return spark.read.option("mergeSchema", True).parquet(str(path)).schema


def stream_parquet(
    spark: SparkSession, path: str, table: Table, files_per_trigger: int | None = None
) -> DataFrame:
    """Read a directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(table.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The file stream source only accepts a single file if its path is a glob pattern.
    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    compact: bool = False,
    **measures: Column,
) -> WriteResult:
    """Write ``rows`` to a new directory. Raises if the path already exists.

    The row count and the aggregates in ``measures`` are observed during the write, avoiding a second scan.
    If ``compact`` is set, files are compressed with Zstandard regardless of the session's codec.
    """
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in measures.items()]
    writer = rows.observe(observation, F.count("*").alias("_rows"), *metric_exprs).write
    writer.parquet(
        str(path), partitionBy=partition_by, compression="zstd" if compact else None
    )
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(str(path))
    metrics = dict(observation.get)
    row_count = metrics.pop("_rows")
    return WriteResult(
        str(path),
        written_df.select(rows.columns) if partition_by else written_df,
        row_count,
        metrics,
    )
