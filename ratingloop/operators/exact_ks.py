"""The two-sample Kolmogorov-Smirnov test with its exact finite-sample p-value.

Each split of ``n + m`` ordered values into two samples is a lattice path from (0, 0) to (n, m), whose statistic is
the maximum of ``|i * m - j * n| / (n * m)``. The p-value is the fraction of paths that reach the observed ``gap``,
the statistic scaled by ``n * m``. Fractions are computed one diagonal at a time (Viehmann, 2021): each point's is the
mean of its two predecessors', weighted by ``i`` and ``j``, and is 1 outside the band defined by ``gap``. Only that
band is evaluated, gaps are compared as integers, and fractions are never subtracted, so tiny p-values stay precise.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from ratingloop.execution import materialize, get_shuffle_partitions
from ratingloop.functions.numbers import finite
from ratingloop.operators.distributions import SIDES, paired_histogram
from ratingloop.operators.joins import lookup
from ratingloop.operators.ordering import RunningAggregate, with_running_aggregates

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Smaller p-values are reported as 0.
MIN_PVALUE = 1e-9

# Bands with more points are evaluated in NumPy instead of SQL, one diagonal at a time, with the same arithmetic.
POINTS_PER_EXPRESSION = 100_000

_BAND_COLUMNS = ["n", "m", "gap"]

# At least one sample must deviate from the true CDF by its portion of the statistic. The Dvoretzky-Kiefer-Wolfowitz
# inequality bounds that probability at every sample size.
_PVALUE_UPPER_BOUND_SQL = (
    "4 * exp(-2 * pow(ks_statistic / (1 / sqrt(n) + 1 / sqrt(m)), 2))"
)

_BAND_START_SQL = "greatest(0, {k} - m, ({k} * n - gap + n + m) DIV (n + m))"
_BAND_END_SQL = "least(n, k, (k * n + gap - 1) DIV (n + m))"
_PATH_FRACTION_SQL = f"""aggregate(
    transform(sequence(1, n + m), k -> named_struct(
        'k', double(k),
        'first', double({_BAND_START_SQL.format(k="k")}),
        'width', int({_BAND_END_SQL} - {_BAND_START_SQL.format(k="k")} + 1),
        'shift', int({_BAND_START_SQL.format(k="k")} - {_BAND_START_SQL.format(k="(k - 1)")}))),
    array(0D),
    (shares, next) -> transform(array_repeat(0, next.width), (_, place) -> (
        (next.first + place) * coalesce(get(shares, place + next.shift - 1), 1D)
        + (next.k - next.first - place) * coalesce(get(shares, place + next.shift), 1D)) / next.k),
    shares -> coalesce(get(shares, 0), 1D))"""


def exact_ks_test(samples_df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return ``n_base``, ``n_new``, ``ks_statistic`` and ``ks_pvalue`` for groups with finite values in both samples.

    The p-value is two-sided and not corrected for ties. It is computed once per distinct combination of sample sizes
    and ``gap``, and skipped when it is guaranteed to be below ``MIN_PVALUE``. For ``N`` values, the computation takes
    at most ``O(N ** 1.5)`` time and ``O(N ** 0.5)`` memory.
    """
    stats_df = materialize(
        _compute_ks_statistics(
            paired_histogram(samples_df.filter(finite(value).isNotNull()), value, by),
            by,
        )
    )
    bands_df = materialize(stats_df.filter("gap > 0").select(*_BAND_COLUMNS).distinct())
    n_partitions = get_shuffle_partitions(samples_df.sparkSession)
    is_small = expr(f"2 * gap + n + m <= {POINTS_PER_EXPRESSION}")
    small_bands_df = (
        bands_df.filter(is_small)
        .repartition(n_partitions)
        .withColumn("share", expr(_PATH_FRACTION_SQL))
    )
    large_bands_df = (
        bands_df.filter(~is_small)
        .repartition(n_partitions)
        .mapInArrow(_append_path_fractions, small_bands_df.schema)
    )
    pvalue = (
        when(col("gap") == 0, 1.0)
        .when(col("share") >= MIN_PVALUE, col("share"))
        .otherwise(0.0)
    )
    joined_df = lookup(
        stats_df, materialize(small_bands_df.union(large_bands_df)), _BAND_COLUMNS
    )
    return joined_df.select(
        *by, "n_base", "n_new", "ks_statistic", pvalue.alias("ks_pvalue")
    )


def _compute_ks_statistics(histogram_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's sample sizes and statistic. ``gap`` is null if the p-value must be below ``MIN_PVALUE``."""
    cumulative_counts = {
        f"{side}_so_far": RunningAggregate("sum", f"{side}_n") for side in SIDES
    }
    sizes = {f"n_{side}": RunningAggregate("sum", f"{side}_n", "all") for side in SIDES}
    cumulative_df = with_running_aggregates(
        histogram_df, ["value"], by, **cumulative_counts, **sizes
    ).filter("n_base > 0 AND n_new > 0")
    scaled_cdf_diff = "abs(cast(base_so_far AS DECIMAL(18)) * n_new - cast(new_so_far AS DECIMAL(18)) * n_base)"
    max_diff_df = cumulative_df.groupBy(*by, *sizes).agg(
        expr(f"max({scaled_cdf_diff}) AS gap")
    )
    statistic = "double(gap) / (double(n_base) * n_new) AS ks_statistic"
    stats_df = max_diff_df.selectExpr(
        "*", "least(n_base, n_new) AS n", "greatest(n_base, n_new) AS m", statistic
    )
    return stats_df.withColumn(
        "gap", expr(f"if({_PVALUE_UPPER_BOUND_SQL} < {MIN_PVALUE}, NULL, bigint(gap))")
    )


def _append_path_fractions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "share",
            pa.array(
                [_compute_path_fraction(**band) for band in batch.to_pylist()],
                pa.float64(),
            ),
        )


def _compute_path_fraction(n: int, m: int, gap: int) -> float:
    fractions = np.zeros(1)
    prev_start = 0
    boundary = np.ones(1)
    for k in range(1, n + m + 1):
        start = max(0, k - m, (k * n - gap) // (n + m) + 1)
        end = min(n, k, (k * n + gap - 1) // (n + m))
        if start > end:
            return 1.0
        i = np.arange(start, end + 1.0)
        prev_diagonal = np.concatenate([boundary, fractions, boundary])[
            start - prev_start :
        ]
        fractions = (
            i * prev_diagonal[: len(i)] + (k - i) * prev_diagonal[1 : len(i) + 1]
        ) / k
        prev_start = start
    return float(fractions[0])
