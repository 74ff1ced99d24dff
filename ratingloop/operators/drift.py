"""Detect drift from the baseline by testing the distribution, mean and standard deviation of new data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    format_string,
    get,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from ratingloop.config import KS_FEATURE, MEAN_FEATURE, STD_FEATURE, DriftThresholds
from ratingloop.execution import checkpoint_aggregate
from ratingloop.functions.columns import holds
from ratingloop.functions.numbers import finite
from ratingloop.functions.text import (
    format_fixed_point,
    distinct_genres,
    join_true_condition_names,
)
from ratingloop.functions.vectors import to_sql_array
from ratingloop.operators.distributions import (
    SIDES,
    union_samples,
    compare_samples,
    ks_pvalue,
    paired_histogram,
)
from ratingloop.operators.joins import lookup
from ratingloop.operators.ordering import RunningAggregate, with_running_aggregates

INSUFFICIENT_DATA = "insufficient_data"
SCORE_COLUMNS = ("ks_statistic", "mean_change", "std_change")

# Maps each reported drift reason to its test's flag column.
_FLAG_BY_REASON = {
    "Distribution shift": "ks_exceeded",
    "Mean change": "mean_exceeded",
    "Variance change": "std_exceeded",
}

# Templates for the notes column of the alert log.
_KS_NOTE_TEMPLATE = "KS test p-value: %s"
_CHANGE_NOTE_TEMPLATE = "Baseline: %s, New: %s"

# Each sample is summarised by this many evenly spaced quantiles, with a rank error of at most 1 / accuracy.
_NUM_QUANTILES = 500
_QUANTILE_ACCURACY = 2_000


def drift_tests(
    histogram_df: DataFrame,
    thresholds: DriftThresholds = DriftThresholds(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return summary statistics, ``SCORE_COLUMNS``, flags, votes and status for each group of a paired histogram.

    If a baseline statistic is 0, its relative change is null and any change exceeds the threshold.
    """
    scored_df = compare_samples(histogram_df, by).selectExpr(
        "*",
        *[
            f"try_divide(abs(new_{s} - base_{s}), abs(base_{s})) AS {s}_change"
            for s in ("mean", "std")
        ],
    )

    def exceeds_threshold(statistic: str, threshold: float) -> Column:
        changed_from_zero = expr(f"base_{statistic} = 0 AND new_{statistic} != 0")
        return holds((col(f"{statistic}_change") > threshold) | changed_from_zero)

    flagged_df = scored_df.withColumns(
        {
            "ks_exceeded": holds(col("ks_statistic") > thresholds.ks_statistic),
            "mean_exceeded": exceeds_threshold("mean", thresholds.mean_change),
            "std_exceeded": exceeds_threshold("std", thresholds.std_change),
        }
    )
    votes = expr(" + ".join(f"int({flag})" for flag in _FLAG_BY_REASON.values()))
    status = (
        when(
            (col("new_rows") < thresholds.min_rows) | isnull("ks_statistic"),
            INSUFFICIENT_DATA,
        )
        .when(votes >= thresholds.min_votes, "drift")
        .otherwise("no_drift")
    )
    return flagged_df.withColumns(
        {"votes": votes, "status": status, "ks_pvalue": ks_pvalue()}
    )


def summarise_drift_tests(results_df: DataFrame) -> DataFrame:
    """Summarise ``drift_tests`` results. Scores and reasons are null when there is insufficient data."""
    reasons = join_true_condition_names(
        {reason: col(flag) for reason, flag in _FLAG_BY_REASON.items()}, ", "
    )
    detail_columns = (
        "ks_statistic",
        "ks_pvalue",
        "mean_change",
        "std_change",
        "reasons",
    )
    return results_df.withColumn("reasons", reasons).selectExpr(
        "status",
        "base_rows",
        "new_rows",
        *[
            f"if(status = '{INSUFFICIENT_DATA}', NULL, {name}) AS {name}"
            for name in detail_columns
        ],
    )


def build_drift_alerts(
    results_df: DataFrame, thresholds: DriftThresholds = DriftThresholds()
) -> DataFrame:
    """Convert ``drift_tests`` results to three alert log rows with ``id`` 1 to 3, whether triggered or not."""

    def build_alert(
        alert_id: int, feature: str, score_col: str, flag_col: str, notes: Column
    ) -> Column:
        return struct(
            lit(alert_id).alias("id"),
            lit(feature).alias("feature_name"),
            col(score_col).alias("drift_score"),
            lit(float(getattr(thresholds, score_col))).alias("threshold"),
            col(flag_col).alias("alert_triggered"),
            notes.alias("notes"),
        )

    def format_change_note(statistic: str) -> Column:
        return format_string(
            _CHANGE_NOTE_TEMPLATE,
            *[format_fixed_point(f"{side}_{statistic}", 3) for side in SIDES],
        )

    alerts = array(
        build_alert(
            1,
            KS_FEATURE,
            "ks_statistic",
            "ks_exceeded",
            format_string(_KS_NOTE_TEMPLATE, format_fixed_point("ks_pvalue", 4)),
        ),
        build_alert(
            2, MEAN_FEATURE, "mean_change", "mean_exceeded", format_change_note("mean")
        ),
        build_alert(
            3, STD_FEATURE, "std_change", "std_exceeded", format_change_note("std")
        ),
    )
    return results_df.select("new_rows", inline(alerts))


def drift_per_batch(
    baseline_df: DataFrame,
    buffer_df: DataFrame,
    thresholds: DriftThresholds = DriftThresholds(),
    cumulative: bool = False,
) -> DataFrame:
    """Run ``drift_tests`` for each batch, including all earlier batches if ``cumulative`` is set.

    ``step`` numbers the batches by their earliest ingestion time. The ratings are scanned once, and
    only their histograms are replicated to the steps that include them.
    """
    counts_df, _ = checkpoint_aggregate(
        union_samples(
            baseline_df.select("rating"),
            buffer_df.select("rating", "batch_id", "ingested_at"),
        )
        .groupBy("is_new", "batch_id", finite("rating").alias("rating"))
        .agg(count("*").alias("n"), F.min("ingested_at").alias("ingested_at"))
        .withColumn("batch", struct("is_new", "batch_id"))
    )
    is_batch = expr("bigint(batch.is_new)")
    steps_df = with_running_aggregates(
        counts_df.groupBy("batch").agg(F.min("ingested_at").alias("since")),
        ["batch.is_new", asc_nulls_last("since"), asc_nulls_last("batch.batch_id")],
        own_step=RunningAggregate("sum", is_batch),
        last_step=RunningAggregate("sum", is_batch, "all"),
    ).filter("last_step > 0")
    end_step = "last_step" if cumulative else "if(is_new, own_step, last_step)"
    exploded_df = lookup(counts_df, steps_df, ["batch"], "inner").selectExpr(
        "is_new",
        "rating",
        "n",
        f"explode(sequence(greatest(own_step, 1), {end_step})) AS step",
    )
    results_df = drift_tests(
        paired_histogram(exploded_df, by=["step"], weight="n"), thresholds, ["step"]
    )
    return results_df.join(
        steps_df.selectExpr("own_step AS step", "batch.batch_id"), "step"
    )


def drift_per_genre(
    baseline_df: DataFrame,
    buffer_df: DataFrame,
    movies: DataFrame,
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Run ``drift_tests`` for each genre. A rating counts once for each genre of its movie."""
    samples_df = union_samples(
        baseline_df.select("item_id", "rating"), buffer_df.select("item_id", "rating")
    )
    genres_df = movies.select("item_id", distinct_genres().alias("genres"))
    genre_histogram_df = (
        lookup(
            paired_histogram(samples_df, by=["item_id"]),
            genres_df,
            ["item_id"],
            "inner",
            keys_like=samples_df,
        )
        .withColumn("genre", explode("genres"))
        .groupBy("genre", "value")
        .agg(F.sum("base_n").alias("base_n"), F.sum("new_n").alias("new_n"))
    )
    return drift_tests(genre_histogram_df, thresholds, ["genre"])


def ks_test(
    samples_df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Run the exact, unbinned Kolmogorov-Smirnov test on the finite values of any numeric column."""
    histogram_df = paired_histogram(
        samples_df.filter(finite(value).isNotNull()), value, by
    )
    return compare_samples(histogram_df, by).select(
        *by,
        col("base_count").alias("n_base"),
        col("new_count").alias("n_new"),
        "ks_statistic",
        ks_pvalue().alias("ks_pvalue"),
        holds(col("ks_statistic") > thresholds.ks_statistic).alias("drift"),
    )


def approximate_ks_test(
    base_df: DataFrame,
    new_df: DataFrame,
    value: str,
    by: str,
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Estimate the KS statistic of each group in ``new_df`` against all of ``base_df`` using quantile sketches.

    Each sample's CDF is accurate to within 0.0015, so ``approx_ks`` is within 0.003 of the exact
    statistic. Only the fixed-size sketches are shuffled.
    """
    probabilities = to_sql_array(
        (index + 0.5) / _NUM_QUANTILES for index in range(_NUM_QUANTILES)
    )
    sketch_aggs = [
        count("*").alias("n_new"),
        expr(
            f"percentile_approx({value}, {probabilities}, {_QUANTILE_ACCURACY}) AS quantiles"
        ),
    ]
    is_finite = finite(value).isNotNull()
    n_base, base_quantiles = base_df.filter(is_finite).agg(*sketch_aggs).first()
    # Merge both quantile lists in value order and track the CDF difference: +1 for base, -1 for new.
    # Ties must be applied together, so the maximum is only updated when the value changes.
    max_cdf_diff_sql = f"""aggregate(
        sort_array(concat(
            transform({to_sql_array(base_quantiles or [])}, x -> named_struct('x', x, 'step', 1)),
            transform(quantiles, x -> named_struct('x', x, 'step', -1)))),
        named_struct('x', double(NULL), 'height', 0, 'widest', 0),
        (walk, next) -> named_struct(
            'x', next.x,
            'height', walk.height + next.step,
            'widest', if(next.x = walk.x, walk.widest, greatest(walk.widest, abs(walk.height)))),
        walk -> walk.widest / {_NUM_QUANTILES})"""
    estimate = expr(max_cdf_diff_sql if n_base else "double(NULL)")
    estimates_df = (
        new_df.filter(is_finite)
        .groupBy(by)
        .agg(*sketch_aggs)
        .select(
            by,
            lit(n_base).cast("long").alias("n_base"),
            "n_new",
            estimate.alias("approx_ks"),
            get("quantiles", _NUM_QUANTILES // 2).alias("approx_median"),
        )
    )
    return estimates_df.withColumn(
        "drift", holds(col("approx_ks") > thresholds.ks_statistic)
    )
