"""Summary metrics for the monitoring dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from ratingloop.config import TRAIN
from ratingloop.operators.alerts import health
from ratingloop.operators.batches import buffer_status
from ratingloop.operators.cleaning import select_split
from ratingloop.operators.joins import combine_summaries


def overview(
    ratings_df: DataFrame, buffer_df: DataFrame, alerts_df: DataFrame
) -> DataFrame:
    """Return one row with the training row counts, the latest batch and the health status."""
    baseline_count_df = select_split(ratings_df, TRAIN).agg(
        count("*").alias("baseline_count")
    )
    return combine_summaries(
        baseline_count_df, buffer_status(buffer_df), health(alerts_df)
    ).selectExpr(
        "baseline_count",
        "buffer_count",
        "baseline_count + buffer_count AS total_count",
        "* EXCEPT (baseline_count, buffer_count)",
    )
