"""Exact two-sample statistics computed from a paired histogram.

A *paired histogram* has one row per group and ``value`` with the counts ``base_n`` and ``new_n``.
Building it is the only pass over the data, and it is partially aggregated before the shuffle.
The histogram is not assumed to be small, so continuous values work as well as discrete ratings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from ratingloop.functions.numbers import finite, nan_to_null
from ratingloop.operators.ordering import RunningAggregate, with_running_aggregates

SIDES = ("base", "new")

# The Kolmogorov series converges slowly below this argument, where it equals 1 to 12 decimal places.
_MIN_KS_ARGUMENT = 0.2
_KS_SERIES_TERMS = 100


def union_samples(base_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union both samples, adding an ``is_new`` flag to distinguish them."""
    return base_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True)), allowMissingColumns=True
    )


def paired_histogram(
    samples_df: DataFrame,
    value: str = "rating",
    by: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Count rows, or sum their ``weight``, per value and sample. NaN is counted as null."""
    return samples_df.groupBy(*by, nan_to_null(value).alias("value")).agg(
        expr(f"sum(if(is_new, 0, {weight})) AS base_n"),
        expr(f"sum(if(is_new, {weight}, 0)) AS new_n"),
    )


def compare_samples(histogram_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with the two-sample Kolmogorov-Smirnov ``ks_statistic`` and summary statistics.

    For each sample, ``<side>_rows`` counts all rows, while ``<side>_count``, ``_mean``, ``_std`` (sample
    standard deviation), ``_min``, ``_max`` and ``_median`` cover only finite values.
    """
    finite_counts_df = histogram_df.withColumn("x", finite("value")).selectExpr(
        "*", *[f"if(x IS NULL, 0, {side}_n) AS {side}_finite" for side in SIDES]
    )
    running_aggs = {}
    for side in SIDES:
        running_aggs[f"{side}_so_far"] = RunningAggregate("sum", f"{side}_finite")
        running_aggs[f"{side}_size"] = RunningAggregate("sum", f"{side}_finite", "all")
        running_aggs[f"{side}_sum"] = RunningAggregate(
            "sum", expr(f"{side}_finite * x"), "all"
        )
    # Divide only once, so that rounding cannot push a CDF difference that equals a threshold above it.
    cdf_diff = "try_divide(abs(1D * base_so_far * new_size - 1D * new_so_far * base_size), 1D * base_size * new_size)"
    agg_exprs = [
        f"max({cdf_diff}) AS ks_statistic",
        *_profile_expressions("base"),
        *_profile_expressions("new"),
    ]
    return (
        with_running_aggregates(finite_counts_df, ["value"], by, **running_aggs)
        .groupBy(*by)
        .agg(*map(expr, agg_exprs))
    )


def _profile_expressions(side: str) -> list[str]:
    minimum, maximum = (
        f"{agg_func}(x) FILTER (WHERE {side}_finite > 0)" for agg_func in ("min", "max")
    )
    count = f"sum({side}_finite)"
    mean = f"try_divide({side}_sum, {side}_size)"
    variance = f"sum({side}_finite * pow(x - {mean}, 2)) FILTER (WHERE {side}_finite > 0) / ({count} - 1)"
    lower_median, upper_median = (
        f"min(x) FILTER (WHERE {side}_finite > 0 AND 2 * {side}_so_far {op} {side}_size)"
        for op in (">=", ">")
    )
    # Rounding error can give a constant sample a standard deviation of 1e-16, but it must be exactly 0.
    return [
        f"coalesce(sum({side}_n), 0) AS {side}_rows",
        f"coalesce({count}, 0) AS {side}_count",
        f"if({minimum} = {maximum}, {minimum}, max({mean})) AS {side}_mean",
        f"CASE WHEN {count} > 1 THEN if({minimum} = {maximum}, 0D, sqrt({variance})) END AS {side}_std",
        f"{minimum} AS {side}_min",
        f"{maximum} AS {side}_max",
        f"{lower_median} / 2 + {upper_median} / 2 AS {side}_median",
    ]


def ks_pvalue(
    statistic: str = "ks_statistic", n: str = "base_count", m: str = "new_count"
) -> Column:
    """Return the two-sided p-value for sample sizes ``n`` and ``m``, or null if the statistic is null.

    Uses the asymptotic Kolmogorov distribution with the small-sample correction of Stephens (1970).
    """
    sqrt_effective_n = f"sqrt(double({n}) * {m} / ({n} + {m}))"
    argument = (
        f"(({sqrt_effective_n} + 0.12D + 0.11D / {sqrt_effective_n}) * {statistic})"
    )
    term = f"if(k % 2 = 1, 2, -2) * exp(-2 * k * k * pow({argument}, 2))"
    series = f"aggregate(sequence(1, {_KS_SERIES_TERMS}), 0D, (sum, k) -> sum + {term})"
    return expr(
        f"CASE WHEN {statistic} IS NULL THEN NULL WHEN {argument} < {_MIN_KS_ARGUMENT}D THEN 1D "
        f"ELSE least(greatest({series}, 0D), 1D) END"
    )
