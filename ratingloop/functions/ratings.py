"""Rating validation rules and batch naming helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from ratingloop.config import BATCH_PREFIX, MAX_RATING, MIN_RATING
from ratingloop.functions.numbers import nan_to_null


def is_in_rating_range(rating_col: str = "rating") -> Column:
    """Check whether a rating is within the valid range. False for NaN."""
    return col(rating_col).between(MIN_RATING, MAX_RATING)


def is_valid() -> Column:
    """Check for non-null ids and timestamp and an in-range rating. Supports Parquet predicate pushdown."""
    return (
        isnotnull("user_id")
        & isnotnull("item_id")
        & isnotnull("ts")
        & is_in_rating_range()
    )


def get_validation_checks() -> dict[str, Column]:
    """Return the validation failure conditions, keyed by the name used in reports."""
    is_rating_missing = nan_to_null("rating").isNull()
    return {
        "null_user_id": isnull("user_id"),
        "null_item_id": isnull("item_id"),
        "null_rating": is_rating_missing,
        "null_ts": isnull("ts"),
        "rating_out_of_range": ~is_rating_missing & ~is_in_rating_range(),
    }


def clip_to_scale(value: Column) -> Column:
    """Clip a value to the valid rating range, preserving nulls."""
    return when(
        value.isNotNull(), least(greatest(value, lit(MIN_RATING)), lit(MAX_RATING))
    )


def format_batch_name(batch_number: int) -> str:
    return f"{BATCH_PREFIX}{batch_number}"


def batch_name_column(number_col: str = "file_no") -> Column:
    """Build batch names from a column of file numbers, in the same format as ``format_batch_name``."""
    return concat(lit(BATCH_PREFIX), col(number_col).cast("string"))
