"""Weekly store maintenance, and the jobs that benefit from the bucketed tables it produces."""

from pyspark.sql import DataFrame, SparkSession

from ratingloop.operators import arranged
from ratingloop.operators.cleaning import valid_rows
from ratingloop.plans import maintenance
from ratingloop.queries.snapshot import create_scratch_store
from ratingloop.tables import (
    BUFFER,
    MOVIES,
    RATING_KEY,
    RATINGS,
    SERVED_PREDICTIONS,
    Table,
)


def _read_bucketed_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> list[arranged.Arranged]:
    store = create_scratch_store(spark, data_dir, *tables)
    maintenance.maintain_store(store)
    return [store.read_arranged(table) for table in tables]


def maintain_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the ratings, buffer, served predictions and movies tables and return their column statistics."""
    store = create_scratch_store(
        spark, data_dir, RATINGS, BUFFER, SERVED_PREDICTIONS, MOVIES
    )
    return maintenance.maintain_store(store).result


def attach_predictions_in_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each buffered rating to its latest prediction, using the bucketed tables of a maintained store."""
    scored = arranged.attach_predictions(
        *_read_bucketed_tables(spark, data_dir, BUFFER, SERVED_PREDICTIONS)
    )
    return scored.selectExpr(
        "batch_id",
        *RATING_KEY,
        "rating AS actual_rating",
        "prediction AS predicted_rating"
    )


def unique_ratings_in_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid ratings within each bucket of a maintained store."""
    [ratings] = _read_bucketed_tables(spark, data_dir, RATINGS)
    return arranged.deduplicate(ratings.map(valid_rows))
