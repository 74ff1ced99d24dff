"""Vector arithmetic on array columns of a known dimension.

Operations on low-dimensional vectors are unrolled element by element to stay within whole-stage codegen. For higher
dimensions the generated code would be too large for the JVM to compile, so Spark's generic functions are used.
"""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import expr

_MAX_UNROLLED_DOT_WIDTH = 12

# Summarizer.sum keeps an object per group, and with many groups falls back to sorting all rows with their vectors.
_MAX_UNROLLED_SUM_WIDTH = 128


def to_sql_array(values: Iterable[float]) -> str:
    """Format finite numbers as a SQL array expression, which is much faster to pass to Spark than a list of literals."""
    return f"cast(array({', '.join(f'{float(value)!r}D' for value in values)}) AS ARRAY<DOUBLE>)"


def dot(left: str, right: str, dim: int) -> Column:
    if 0 < dim <= _MAX_UNROLLED_DOT_WIDTH:
        return expr(
            " + ".join(
                f"get({left}, {index}) * get({right}, {index})" for index in range(dim)
            )
        )
    return expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (sum, x) -> sum + x)"
    )


def scale_vector(vector: str, factor: str) -> Column:
    return expr(f"transform({vector}, x -> x * {factor})")


def weighted_sum(vector: str, weight: str, dim: int) -> Column:
    """Sum ``weight * vector`` per group, with partial aggregation before the shuffle."""
    if 0 < dim <= _MAX_UNROLLED_SUM_WIDTH:
        return expr(
            f"array({', '.join(f'sum(get({vector}, {index}) * {weight})' for index in range(dim))})"
        )
    return vector_to_array(
        Summarizer.sum(array_to_vector(scale_vector(vector, weight)))
    )
