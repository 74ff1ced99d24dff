"""Join ratings to predictions and compute evaluation metrics.

A *scored* DataFrame has a ``prediction`` column, which is null for rows without a prediction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    format_string,
    inline,
    isnull,
    lit,
    max_by,
    spark_partition_id,
    sqrt,
    struct,
    when,
)

from ratingloop.config import LIKED_RATING, ErrorBudget
from ratingloop.functions.columns import holds
from ratingloop.functions.numbers import finite, nan_to_null, total
from ratingloop.functions.text import format_fixed_point
from ratingloop.functions.times import epoch_to_date
from ratingloop.operators.joins import join_users_and_items, salted_lookup_join
from ratingloop.operators.ordering import (
    RunningAggregate,
    top_k,
    with_row_number,
    with_running_aggregates,
)
from ratingloop.sources.buckets import choose_bucket_count
from ratingloop.tables import USER_ITEM_KEY

DEGRADED = "degraded"

# Identifies a prediction request. The user and item ids come first because they resolve most sort comparisons.
REQUEST_KEY = (*USER_ITEM_KEY, "batch_id")


def latest_answers(answers: DataFrame, *measures: Column) -> DataFrame:
    """Return the latest response per request, even if invalid, plus ``measures`` aggregated over all its responses."""
    latest_rating = max_by("predicted_rating", "prediction_id").alias(
        "predicted_rating"
    )
    return answers.groupBy(*REQUEST_KEY).agg(
        F.max("prediction_id").alias("prediction_id"), latest_rating, *measures
    )


def latest_predictions(answers: DataFrame) -> DataFrame:
    """Return the latest prediction per request, dropping requests whose latest prediction is not finite."""
    latest_df = answers.groupBy(*REQUEST_KEY).agg(
        max_by("predicted_rating", "prediction_id").alias("prediction")
    )
    return latest_df.filter(finite("prediction").isNotNull())


def attach_predictions(rows: DataFrame, answers: DataFrame) -> DataFrame:
    """Join each row to its latest prediction without dropping or duplicating rows."""
    # Both sides are about the same size, so a broadcast join would not help.
    return salted_lookup_join(rows, latest_predictions(answers), REQUEST_KEY).select(
        *rows.columns, "prediction"
    )


def find_pending_requests(buffer: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the distinct request keys in the buffer that have no prediction yet."""
    requests_df = buffer.select(*REQUEST_KEY).dropna().distinct()
    return requests_df.join(latest_predictions(answers), list(REQUEST_KEY), "anti")


def merge_predictions(scored_df: DataFrame) -> DataFrame:
    """Overwrite ``predicted_rating`` with the new prediction, keeping the stored value where there is none."""
    return scored_df.withColumn(
        "predicted_rating", coalesce("prediction", "predicted_rating")
    )


def errors_in_time_order(scored_df: DataFrame) -> DataFrame:
    """Return each row's chronological ``position``, actual and predicted rating, and absolute error."""
    errors_df = scored_df.select(
        *USER_ITEM_KEY,
        "ts",
        nan_to_null("rating").alias("actual_rating"),
        col("prediction").alias("predicted_rating"),
        F.abs(col("prediction") - finite("rating")).alias("abs_error"),
    )
    order = [asc_nulls_last(name) for name in ("ts", *USER_ITEM_KEY, "actual_rating")]
    return with_row_number(errors_df, order).select("position", *errors_df.columns)


def error_aggregates(prediction: Column | str = "prediction") -> list[Column]:
    """Return coverage and error aggregates. Error metrics include only rows with a finite prediction and rating."""
    finite_prediction = finite(prediction)
    error = finite_prediction - finite("rating")
    return [
        count("*").alias("n_rows"),
        count(finite_prediction).alias("n_predicted"),
        count(error).alias("n_evaluated"),
        avg(error).alias("mean_error"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    ]


def _expected_errors(budget: ErrorBudget) -> dict[str, float]:
    return {"mae": budget.expected_mae, "rmse": budget.expected_rmse}


def _is_over_budget(metric: str, budget: ErrorBudget) -> Column:
    return col(metric) > _expected_errors(budget)[metric] * (1 + budget.tolerance)


def is_degraded(budget: ErrorBudget) -> Column:
    """Return whether ``mae`` or ``rmse`` exceeds the error budget. Improvements are never flagged."""
    return holds(_is_over_budget("mae", budget) | _is_over_budget("rmse", budget))


def performance_status(budget: ErrorBudget) -> Column:
    return (
        when(isnull("mae"), "no_predictions")
        .when(is_degraded(budget), DEGRADED)
        .otherwise("stable")
    )


def batch_performance(
    scored_df: DataFrame, budget: ErrorBudget = ErrorBudget()
) -> DataFrame:
    """Compute user and item counts, coverage, error metrics, percentage degradation and status per batch."""
    metrics_df = scored_df.groupBy("batch_id").agg(
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_items"),
        *error_aggregates(),
    )
    return metrics_df.select(
        "batch_id",
        "n_rows",
        "n_users",
        "n_items",
        "n_predicted",
        expr("n_rows - n_predicted AS n_missing"),
        "mae",
        "rmse",
        *[
            ((col(metric) / expected - 1) * 100).alias(f"{metric}_degradation_pct")
            for metric, expected in _expected_errors(budget).items()
        ],
        performance_status(budget).alias("status"),
    )


def build_performance_alerts(
    buffer: DataFrame, budget: ErrorBudget = ErrorBudget()
) -> DataFrame:
    """Build an MAE and an RMSE alert log row per batch from the stored predictions, with ``id`` starting at 1."""
    batched_df = buffer.filter("batch_id IS NOT NULL")
    metrics_df = (
        batched_df.groupBy("batch_id")
        .agg(*error_aggregates("predicted_rating"))
        .filter("n_evaluated > 0")
    )
    alert_structs = [
        struct(
            lit(f"model_{metric}").alias("feature_name"),
            (col(metric) / expected - 1).alias("drift_score"),
            lit(float(budget.tolerance)).alias("threshold"),
            _is_over_budget(metric, budget).alias("alert_triggered"),
            format_string(
                f"Batch: %s, {metric}: %s", "batch_id", format_fixed_point(metric, 4)
            ).alias("notes"),
        )
        for metric, expected in _expected_errors(budget).items()
    ]
    alerts_df = metrics_df.select(inline(array(*alert_structs)), "batch_id")
    return with_running_aggregates(
        alerts_df, ["batch_id", "feature_name"], id=RunningAggregate("sum", lit(1))
    )


def daily_error(buffer: DataFrame, budget: ErrorBudget = ErrorBudget()) -> DataFrame:
    """Compute coverage and error metrics for the stored predictions by rating date."""
    daily_df = buffer.groupBy(epoch_to_date("ts").alias("day")).agg(
        *error_aggregates("predicted_rating")
    )
    return daily_df.withColumn("degraded", is_degraded(budget))


def cold_start_error(buffer: DataFrame, train: DataFrame) -> DataFrame:
    """Compute coverage and error of the stored predictions by batch and by whether the user and item occur in ``train``."""
    known_users_df = (
        train.select("user_id").distinct().withColumn("known_user", lit(True))
    )
    known_items_df = (
        train.select("item_id").distinct().withColumn("known_item", lit(True))
    )
    group_cols = ["batch_id", "known_user", "known_item"]
    return (
        join_users_and_items(
            buffer.select(*REQUEST_KEY, "rating", "predicted_rating"),
            known_users_df,
            known_items_df,
        )
        .fillna(False, ["known_user", "known_item"])
        .groupBy(group_cols)
        .agg(*error_aggregates("predicted_rating"))
        .select(*group_cols, "n_rows", "n_predicted", "mae", "rmse")
    )


def precision_at_k(
    pairs_df: DataFrame, k: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision@k, averaged over users who liked at least one movie.

    ``pairs_df`` has one row per group, user and movie, with a ``prediction`` and a ``liked`` flag.
    The denominator is always ``k``, even for users with fewer or no recommendations.
    """
    user_keys = ["user_id", *by]
    # Each liked pair also emits a marker row, used only to detect users who liked at least one movie.
    # Marker rows omit the movie and the prediction, which would make up most of the shuffled data.
    stack_expr = "stack(2, true, item_id, prediction, false, NULL, NULL) AS (listed, item_id, prediction)"
    stacked_df = pairs_df.select(*user_keys, "liked", expr(stack_expr))
    entries_df = stacked_df.filter("if(listed, prediction IS NOT NULL, liked)")
    user_stats_df = (
        top_k(entries_df, [desc("prediction"), "item_id"], k, [*user_keys, "listed"])
        .groupBy(user_keys)
        .agg(
            expr("bool_or(NOT listed) AS likes_any"),
            expr("bool_or(listed) AS served"),
            expr("count_if(listed AND liked) AS hits"),
        )
    )
    return (
        user_stats_df.filter("likes_any")
        .groupBy(*by)
        .agg(
            count("*").alias("n_users"),
            count_if("served").alias("n_users_served"),
            total("hits").alias("hits"),
        )
        .withColumn(f"precision_at_{k}", expr(f"try_divide(hits, {k:d} * n_users)"))
    )


def served_precision(answers: DataFrame, buffer: DataFrame, k: int = 10) -> DataFrame:
    """Compute ``precision_at_k`` per batch for the latest served predictions.

    Request keys are nearly unique, so an aggregation task holds almost all of its rows in memory. The partition
    count is therefore based on row count rather than size in bytes. Rows are aggregated in two stages: first
    salted by source partition to split hot keys, then by request key alone.
    """
    liked_df = (
        buffer.filter(finite("rating") >= LIKED_RATING).select(*REQUEST_KEY).dropna()
    )
    combined_df = answers.unionByName(
        liked_df.withColumn("liked", lit(True)), allowMissingColumns=True
    )
    n_partitions = choose_bucket_count(combined_df.sparkSession, combined_df.count())
    latest_rating = max_by("predicted_rating", "prediction_id").alias(
        "predicted_rating"
    )
    pairs_df = (
        combined_df.withColumn("_origin", spark_partition_id())
        .repartition(n_partitions, *REQUEST_KEY, "_origin")
        .groupBy(*REQUEST_KEY, "_origin")
        .agg(
            latest_rating,
            F.max("prediction_id").alias("prediction_id"),
            bool_or("liked").alias("liked"),
        )
        .repartition(n_partitions, *REQUEST_KEY)
        .groupBy(*REQUEST_KEY)
        .agg(
            finite(max_by("predicted_rating", "prediction_id")).alias("prediction"),
            bool_or("liked").alias("liked"),
        )
    )
    return precision_at_k(pairs_df, k, ["batch_id"])
