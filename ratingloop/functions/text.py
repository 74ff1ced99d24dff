"""Helpers for display formatting and genre list parsing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    format_number,
    lit,
    split,
    translate,
    when,
)

from ratingloop.functions.numbers import finite

NOT_AVAILABLE = "N/A"


def join_true_condition_names(
    conditions: Mapping[str, Column], separator: str = ","
) -> Column:
    """Concatenate the names of all true conditions in order, or return an empty string if none is true."""
    return concat_ws(
        separator, *[when(condition, name) for name, condition in conditions.items()]
    )


def format_fixed_point(value: Column | str, decimals: int) -> Column:
    """Format a number like ``1234.0970``, rounding half to even. Returns ``N/A`` for null, NaN or infinity."""
    formatted = translate(format_number(finite(value), decimals), ",", "")
    return coalesce(formatted, lit(NOT_AVAILABLE))


def round_as_formatted(value: Column | str, decimals: int) -> Column:
    """Round to the value shown by ``format_fixed_point``. Unlike ``bround``, only exact binary halves count as ties."""
    return coalesce(format_fixed_point(value, decimals).try_cast("double"), value)


def format_thousands(value: Column | str) -> Column:
    """Format an integer with thousands separators, like ``52,300``. Returns ``N/A`` for null."""
    return coalesce(format_number(value, 0), lit(NOT_AVAILABLE))


def split_genres(genres: Column | str = "genres") -> Column:
    """Split a pipe-delimited list into its non-empty values, untrimmed and with duplicates. Null gives an empty array."""
    return array_remove(split(coalesce(genres, lit("")), r"\|"), "")


def distinct_genres(genres: Column | str = "genres") -> Column:
    return array_distinct(split_genres(genres))
