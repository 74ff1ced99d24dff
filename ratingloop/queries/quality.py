"""Data quality checks for each pipeline stage, from raw files to the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratingloop.execution import create_scratch_path
from ratingloop.operators import profiles, quality
from ratingloop.operators.joins import union_with_label
from ratingloop.plans import loading
from ratingloop.queries.snapshot import read_tables_by_name, create_scratch_store
from ratingloop.sources.parquet import read_table, read_merged_schema, table_path
from ratingloop.tables import (
    BATCH_FEED,
    BUFFER,
    CORE_TABLES,
    MOVIES,
    RATING_COLUMNS,
    RATINGS,
    RAW_RATINGS,
)

_STAGE_TABLES = (RAW_RATINGS, BATCH_FEED, RATINGS, BUFFER)


def check_payload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the file schema of each rating source with the expected buffer schema."""
    sources = (BATCH_FEED, RAW_RATINGS, BUFFER)
    schemas = {
        table.name: read_merged_schema(spark, table_path(data_dir, table))
        for table in sources
    }
    return quality.check_schemas(spark, schemas)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the rating columns at each pipeline stage."""
    return quality.null_profile(read_tables_by_name(spark, data_dir, *_STAGE_TABLES))


def rating_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ratings are within range and in increments of 0.5 at each pipeline stage."""
    return quality.range_check(read_tables_by_name(spark, data_dir, *_STAGE_TABLES))


def validate_stored_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored and buffered ratings that fail validation, with the failure reasons."""
    store = create_scratch_store(spark, data_dir, RATINGS, BUFFER)
    return loading.validate_stored_ratings(
        store, create_scratch_path(spark, "validated")
    ).result


def duplicate_rating_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate rating keys in the buffer."""
    return quality.duplicate_keys(read_table(spark, data_dir, BUFFER))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored and buffered ratings with no matching row in the movies table."""
    ratings_by_table = {
        table.name: read_table(spark, data_dir, table).select(
            *RATING_COLUMNS, col(label_col).alias("label")
        )
        for table, label_col in ((RATINGS, "data_split"), (BUFFER, "batch_id"))
    }
    return quality.orphans(
        union_with_label("table_name", ratings_by_table),
        read_table(spark, data_dir, MOVIES),
    )


def check_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, percentage and rating statistics of each split, to verify a load."""
    return profiles.split_statistics(read_table(spark, data_dir, RATINGS))


def temporal_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all training ratings precede the test ratings, and count the violations."""
    return quality.temporal_continuity(read_table(spark, data_dir, RATINGS))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the store's core tables by row count."""
    return quality.table_counts(read_tables_by_name(spark, data_dir, *CORE_TABLES))
