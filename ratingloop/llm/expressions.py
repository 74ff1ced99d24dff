"""Text column expressions shared by several operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract_all,
    size,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Articles, prepositions, conjunctions and auxiliary verbs of English, German, French and Spanish.
_STOP_WORDS_TEXT = """
    a an and are as at be been by for from had has have in is it of on or that the this to was were with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
"""
STOP_WORDS = _STOP_WORDS_TEXT.split()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def unpack(rows: DataFrame, struct_col: str, **overrides: Column) -> DataFrame:
    """Expand ``struct_col`` into top-level columns, replacing or appending the columns in ``overrides``.

    Operators nest the caller's columns in a struct to avoid name collisions with their internal columns.
    """
    projected = rows.select(
        struct_col, *(value.alias(name) for name, value in overrides.items())
    )
    fields = {
        name: col(struct_col)[name].alias(name)
        for name in rows.schema[struct_col].dataType.names
    }
    return projected.select(
        *(fields | {name: col(name) for name in overrides}).values()
    )


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern``, by default words delimited by ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    return size(extract_words(text)).cast("long")


def long_array_literal(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal from a single SQL expression, avoiding one JVM call per element."""
    return expr(f"array({','.join(f'{int(value)}L' for value in values)})").cast(
        "array<bigint>"
    )
