"""Queries that prepare raw CSV files and historical ratings and load them into the store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from ratingloop.execution import create_scratch_path
from ratingloop.functions.text import distinct_genres
from ratingloop.operators import activity, cleaning, profiles, splitting
from ratingloop.operators.delivery import MOVIES_CSV, RATINGS_CSV
from ratingloop.plans import loading, preparation
from ratingloop.queries.snapshot import (
    AS_OF,
    read_tables,
    create_scratch_store,
    get_or_create_database,
)
from ratingloop.sources.parquet import read_table
from ratingloop.tables import BUFFER, MOVIES, RATINGS, RAW_CSV_LINES, RAW_RATINGS


def _read_valid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_rows(read_table(spark, data_dir, RAW_RATINGS))


def load_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV files and return the loaded, rejected and skipped line counts per file."""
    lines = read_table(spark, data_dir, RAW_CSV_LINES)
    return preparation.load_delivery(
        lines, create_scratch_path(spark, "delivery")
    ).result


def read_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ratings CSV into typed rows, flagging malformed lines."""
    lines = read_table(spark, data_dir, RAW_CSV_LINES)
    return preparation.read_delivered_file(
        lines, RATINGS_CSV, create_scratch_path(spark, "delivery")
    ).result


def read_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the movies CSV into typed rows with a genre count, flagging malformed lines."""
    lines = read_table(spark, data_dir, RAW_CSV_LINES)
    movies = preparation.read_delivered_file(
        lines, MOVIES_CSV, create_scratch_path(spark, "delivery")
    ).result
    return movies.withColumn(
        "n_genres", when(col("well_formed"), size(distinct_genres()))
    )


def explore_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw ratings: row counts, missing values, sparsity, most active user and most rated movie."""
    return profiles.matrix_overview(*read_tables(spark, data_dir, RAW_RATINGS, MOVIES))


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of raw rating counts per user and per movie."""
    return activity.activity_distribution(read_table(spark, data_dir, RAW_RATINGS))


def ratings_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw ratings by month: row count, active users and mean rating."""
    return profiles.ratings_over_time(read_table(spark, data_dir, RAW_RATINGS))


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invalid raw ratings, deduplicate the rest and add timestamp and date columns."""
    return cleaning.with_calendar_time(
        cleaning.deduplicate(_read_valid_history(spark, data_dir))
    )


def filter_low_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter low-activity users and movies out of the valid raw ratings in a single pass."""
    return activity.filter_low_activity(_read_valid_history(spark, data_dir))


def activity_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core of the valid raw ratings, where every user and movie meets its minimum rating count."""
    return activity.filter_to_k_core(_read_valid_history(spark, data_dir))


def prepare_rating_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw ratings and split them chronologically into 70% train, 20% test and 10% buffer."""
    history = read_table(spark, data_dir, RAW_RATINGS)
    return preparation.prepare_rating_sets(
        history, create_scratch_path(spark, "prepared")
    ).result


def approx_split_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cutoff timestamps for a 70/20/10 split using approximate quantiles."""
    return splitting.approximate_cutoffs(_read_valid_history(spark, data_dir))


def extract_recent_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest one million raw ratings, ranked newest first."""
    history = read_table(spark, data_dir, RAW_RATINGS)
    sample = preparation.extract_recent_sample(
        history, create_scratch_path(spark, "sample")
    ).result
    return splitting.with_recency_rank(sample)


def sample_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distributions of the latest million and latest 4% of valid ratings with the full dataset."""
    history = _read_valid_history(spark, data_dir)
    n_rows = history.count()
    sizes = {
        "full": n_rows,
        "newest_million": preparation.RECENT_SAMPLE_ROWS,
        "newest_4_percent": n_rows // 25,
    }
    return profiles.sample_fidelity(history, sizes, n_rows)


def split_buffer_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw ratings into five equal-sized chronological batches."""
    raw_ratings = read_table(spark, data_dir, RAW_RATINGS)
    return preparation.split_buffer_batches(
        raw_ratings, create_scratch_path(spark, "batches")
    ).result


def initial_load(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Initialise a new store from the raw ratings and movies, and return its ratings table."""
    ratings, movies = read_tables(spark, data_dir, RAW_RATINGS, MOVIES)
    return loading.initial_load(
        create_scratch_store(spark, data_dir), ratings, movies, as_of
    ).result


def build_store_from_csv(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build a store from CSV and return each cleaned rating's destination: train, test or one of five pending batches."""
    lines = read_table(spark, data_dir, RAW_CSV_LINES)
    return loading.build_store(
        create_scratch_store(spark, data_dir),
        lines,
        create_scratch_path(spark, "landing"),
        as_of,
    ).result


def database_load_and_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the training ratings through a scratch table in the configured or embedded database."""
    ratings = read_table(spark, data_dir, RATINGS)
    return loading.load_database(
        ratings, get_or_create_database(spark), "ratings_dry_run"
    ).result


def database_load_movies_and_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the movies and buffered ratings through two scratch tables in the configured or embedded database."""
    movies, buffer = read_tables(spark, data_dir, MOVIES, BUFFER)
    return loading.load_movies_and_buffer(
        movies, buffer, get_or_create_database(spark), "_dry_run"
    ).result
