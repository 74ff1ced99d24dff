"""CSV I/O: read raw input files as lines, and write exports that round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from ratingloop.execution import materialize

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}


def read_raw_csv_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read every line of a directory's CSV files as ``line_id``, ``file_name`` and ``line``.

    The IDs are unique but not consecutive. The result is materialized so that they stay stable downstream.
    """
    lines = spark.read.text(str(directory), pathGlobFilter="*.csv").select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_name").alias("file_name", metadata={}),
        col("value").alias("line"),
    )
    return materialize(lines)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write RFC 4180 files with a header. Null is written as an empty field, and an empty string as ``""``."""
    rows.write.options(**_CSV_OPTIONS).csv(
        str(path), ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    # Use a null marker that never occurs, so that only unquoted empty fields are read as null.
    return spark.read.options(**_CSV_OPTIONS).csv(
        str(path), schema, multiLine=True, nullValue="\0\0"
    )
