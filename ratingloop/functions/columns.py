"""Helpers for columns of any type."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, explode_outer, lit


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def holds(condition: Column | str) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so that the optimizer does not inline it at every reference."""
    return explode_outer(array(value))
