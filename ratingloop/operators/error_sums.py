"""Incremental prediction error sums that support exact retraction when a response is updated.

In floating point, adding and later subtracting one extreme outlier would erase all other contributions. Each error
is therefore split into a base-2 exponent (``magnitude``) and a mantissa near 1, and the mantissas are summed as
decimals per exponent. The sums are then identical for any order of additions and retractions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    log2,
    max_by,
    nanvl,
    when,
)

from ratingloop.config import ErrorBudget
from ratingloop.functions.numbers import finite
from ratingloop.operators.scoring import REQUEST_KEY, performance_status
from ratingloop.tables import ERROR_SUMS

_COUNT_COLUMNS = ("n_rows", "n_waiting", "n_predicted", "unmatched_answers")
_SUM_COLUMNS = (*_COUNT_COLUMNS, "n_evaluated", "absolute", "squared")

# An error that overflows is assigned the smallest base-2 exponent that also overflows a double.
_INFINITE_MAGNITUDE = 1024


def merge_request_aggregates(aggregates_df: DataFrame) -> DataFrame:
    """Return one row per request and rating with its total ``n_rows``, total ``n_answers`` and latest response.

    In the input, a rating is an aggregate with no responses, and a response is an aggregate with no rating.
    """
    return aggregates_df.groupBy(*REQUEST_KEY, "rating").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_answers").alias("n_answers"),
        F.max("prediction_id").alias("prediction_id"),
        max_by("predicted_rating", "prediction_id").alias("predicted_rating"),
    )


def with_latest_responses(aggregates_df: DataFrame) -> DataFrame:
    """Attach the latest response per request and ``sign``, and set ``matched`` if the request has rating rows.

    A request key containing a null never matches. Window partitions are small because rows are pre-aggregated.
    """
    request_window = Window.partitionBy(*REQUEST_KEY, "sign")
    has_complete_key = expr(" AND ".join(f"{k} IS NOT NULL" for k in REQUEST_KEY))
    return aggregates_df.withColumns(
        {
            "prediction_id": when(
                has_complete_key, F.max("prediction_id").over(request_window)
            ),
            "predicted_rating": when(
                has_complete_key,
                max_by("predicted_rating", "prediction_id").over(request_window),
            ),
            "matched": has_complete_key & (F.sum("n_rows").over(request_window) > 0),
        }
    )


def update_error_sums(sums_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply the output of ``with_latest_responses`` to ``sums_df``, adding or retracting each row by its ``sign``."""
    error = F.abs(finite("predicted_rating") - col("rating"))
    magnitude = (
        when(error > 0, floor(least(log2(error), lit(_INFINITE_MAGNITUDE))))
        .otherwise(0)
        .cast("int")
    )
    mantissa = nanvl(coalesce(error, lit(0.0)) / F.pow(2.0, magnitude), lit(1.0))
    errors_df = changes_df.select(
        "*",
        error.alias("error"),
        magnitude.alias("magnitude"),
        mantissa.alias("factor"),
    )
    deltas_df = errors_df.withColumn("n", expr("sign * n_rows")).selectExpr(
        "batch_id",
        "magnitude",
        "n AS n_rows",
        "if(prediction_id IS NULL, n, 0) AS n_waiting",
        "if(abs(predicted_rating) < double('inf'), n, 0) AS n_predicted",
        "if(matched, 0, sign * n_answers) AS unmatched_answers",
        "if(error IS NULL, 0, n) AS n_evaluated",
        "cast(n AS DECIMAL(19, 0)) * cast(factor AS DECIMAL(17, 16)) AS absolute",
        "cast(n AS DECIMAL(19, 0)) * cast(factor * factor AS DECIMAL(17, 16)) AS squared",
    )
    updated_df = (
        sums_df.unionByName(deltas_df)
        .groupBy("batch_id", "magnitude")
        .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
    )
    return updated_df.filter("n_rows > 0 OR unmatched_answers > 0").to(
        ERROR_SUMS.schema
    )


def compute_batch_errors(
    sums_df: DataFrame, budget: ErrorBudget = ErrorBudget()
) -> DataFrame:
    """Return each batch's counts, ``mae``, ``rmse`` and status."""
    scale = "pow(2, magnitude)"
    metrics_df = sums_df.groupBy("batch_id").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        expr(f"try_divide(sum(absolute * {scale}), sum(n_evaluated)) AS mae"),
        expr(
            f"sqrt(try_divide(sum(squared * {scale} * {scale}), sum(n_evaluated))) AS rmse"
        ),
    )
    return metrics_df.withColumn("status", performance_status(budget))
