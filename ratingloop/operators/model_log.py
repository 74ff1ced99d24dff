"""Views over the training run log. Non-finite error metrics are treated as null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, struct

from ratingloop.functions.numbers import finite
from ratingloop.operators.ordering import RunningAggregate, with_running_aggregates


def should_promote(rmse: str, best_earlier_rmse: str) -> Column:
    """Return whether a model's RMSE is non-null and strictly lower than that of every earlier model."""
    return expr(
        f"{rmse} IS NOT NULL AND ({best_earlier_rmse} IS NULL OR {rmse} < {best_earlier_rmse})"
    )


def model_history(metrics_df: DataFrame) -> DataFrame:
    """Compare each run's RMSE with that of the previous run and of the best earlier run."""
    runs_df = with_running_aggregates(
        metrics_df.select(
            "id", "model_version", "training_date", finite("rmse").alias("rmse")
        ),
        [asc_nulls_last("training_date"), "id"],
        # Wrap the RMSE in a struct so that "last" does not skip nulls.
        previous=RunningAggregate("last", struct("rmse"), "before"),
        best_earlier_rmse=RunningAggregate("min", "rmse", "before"),
    )
    return runs_df.selectExpr(
        "id",
        "model_version",
        "training_date",
        "rmse",
        "previous.rmse AS prev_rmse",
        "rmse - previous.rmse AS rmse_change",
        "best_earlier_rmse",
    ).withColumn("promoted", should_promote("rmse", "best_earlier_rmse"))


def best_model(metrics_df: DataFrame) -> DataFrame:
    """Return the run with the lowest RMSE, breaking ties in favour of the first one logged."""
    metric_columns = [
        finite(name).alias(name) for name in ("rmse", "mae", "precision_at_10")
    ]
    return (
        metrics_df.select("id", "model_version", *metric_columns)
        .orderBy(asc_nulls_last("rmse"), "id")
        .limit(1)
    )
