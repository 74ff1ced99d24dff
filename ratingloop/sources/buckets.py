"""Bucketed Parquet directories, which Spark can join and aggregate on the bucket keys without a shuffle.

Spark only reads bucketing metadata from its catalog. A directory is registered as an external table just long
enough to write it or plan a scan, so it remains a plain directory that needs no metastore.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratingloop.sources import files
from ratingloop.tables import USER_ITEM_KEY

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

# A single task sorts, aggregates or joins an entire bucket, using up to about 300 bytes of memory per row.
ROWS_PER_BUCKET = 500_000


def choose_bucket_count(
    spark: SparkSession, n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET
) -> int:
    """Return enough buckets for ``n_rows``, with at least one per core and at most ``MAX_BUCKETS``."""
    return min(
        max(math.ceil(n_rows / rows_per_bucket), spark.sparkContext.defaultParallelism),
        MAX_BUCKETS,
    )


@dataclass(frozen=True)
class BucketSpec:
    """Hash partitioning of rows into ``count`` buckets by ``keys``."""

    count: int
    keys: Sequence[str] = USER_ITEM_KEY

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition rows so that each partition is one bucket."""
        return rows.repartition(self.count, *self.keys)

    def write(
        self,
        rows: DataFrame,
        path: str,
        sort_columns: Sequence[str],
        prepartitioned: bool = False,
    ) -> None:
        """Write a new directory with one file per bucket, each sorted by ``sort_columns``.

        Set ``prepartitioned`` to skip the shuffle when each bucket is already contained in a single partition.
        """
        spark = rows.sparkSession
        if files.exists(spark, path):
            raise FileExistsError(path)
        with _temp_catalog_table(spark) as table_name:
            writer = (
                (rows if prepartitioned else self.deal(rows))
                .write.bucketBy(self.count, *self.keys)
                .sortBy(*sort_columns)
            )
            writer.saveAsTable(
                table_name, "parquet", path=files.qualify_path(spark, path)
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        location = (
            files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        layout = f"USING parquet CLUSTERED BY ({', '.join(self.keys)}) INTO {self.count} BUCKETS"
        with _temp_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) {layout} LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table keeps its files."""
    table_name = f"ratingloop_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
