"""Filter, validate and deduplicate rating rows."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull

from ratingloop.config import TEST, TRAIN
from ratingloop.functions.columns import holds
from ratingloop.functions.ratings import (
    batch_name_column,
    get_validation_checks,
    is_valid,
)
from ratingloop.functions.text import join_true_condition_names
from ratingloop.functions.times import epoch_to_date, epoch_to_timestamp
from ratingloop.tables import RATING_COLUMNS, RATING_KEY


def select_split(ratings: DataFrame, split: str) -> DataFrame:
    """Return the ratings whose ``data_split`` exactly matches ``split``."""
    return ratings.filter(col("data_split") == split)


def valid_rows(ratings: DataFrame) -> DataFrame:
    return ratings.filter(is_valid())


def select_training_rows(ratings: DataFrame, buffer: DataFrame) -> DataFrame:
    """Return the retraining input: the union of the train split and the whole buffer, including duplicates."""
    return (
        select_split(ratings, TRAIN)
        .select(*RATING_COLUMNS)
        .union(buffer.select(*RATING_COLUMNS))
    )


def _build_validation_columns(checks: dict[str, Column]) -> dict[str, Column]:
    """Build ``broken`` and ``reasons``. Filtering on ``broken`` first skips string building for the valid majority."""
    return {
        "broken": holds(reduce(or_, checks.values())),
        "reasons": join_true_condition_names(checks),
    }


def flag_invalid_rows(ratings: DataFrame) -> DataFrame:
    """Flag the rows that fail a validation check, for use with ``select_accepted`` and ``select_rejected``.

    If the ``data_split`` column is present, its value must be train or test.
    """
    checks = get_validation_checks()
    if "data_split" in ratings.columns:
        checks["bad_split"] = isnull("data_split") | ~col("data_split").isin(
            TRAIN, TEST
        )
    return ratings.withColumns(_build_validation_columns(checks))


def validate_feed(feed: DataFrame) -> DataFrame:
    """Derive each row's ``batch_id`` from its batch file's number and flag invalid rows, as in ``flag_invalid_rows``.

    The incoming ``batch_id`` may be null, but must otherwise match the derived one. It is
    preserved as ``claimed_batch_id``.
    """
    labelled = feed.withColumnRenamed("batch_id", "claimed_batch_id").withColumn(
        "batch_id", batch_name_column()
    )
    return labelled.withColumns(
        _build_validation_columns(
            get_validation_checks()
            | {"wrong_batch": expr("claimed_batch_id != batch_id")}
        )
    )


def select_accepted(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.filter("NOT broken").drop("broken", "reasons", "claimed_batch_id")


def select_rejected(flagged_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with every failed check listed in ``reasons``."""
    return flagged_df.filter("broken").drop("broken")


def deduplicate(ratings: DataFrame) -> DataFrame:
    """Return one row per user, movie and timestamp, with the highest rating and the input row count (``n_copies``)."""
    deduplicated = ratings.groupBy(*RATING_KEY).agg(
        F.max("rating").alias("rating"), count("*").alias("n_copies")
    )
    return deduplicated.select(*RATING_COLUMNS, "n_copies")


def with_calendar_time(ratings: DataFrame) -> DataFrame:
    """Add the ``rated_at`` timestamp and ``rated_on`` date. Both are null if ``ts`` is out of range."""
    return ratings.withColumns(
        {"rated_at": epoch_to_timestamp("ts"), "rated_on": epoch_to_date("ts")}
    )
