"""Numeric column helpers that handle null, NaN and infinite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, try_divide, when

from ratingloop.functions.columns import as_column


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def nan_to_null(value: Column | str) -> Column:
    return nanvl(value, lit(None))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def percent(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded half up, or null if ``denominator`` is 0."""
    return F.round(try_divide(as_column(numerator) * 100.0, denominator), decimals)
