"""Monitoring dashboard queries for alerts, retraining decisions and model quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratingloop.execution import create_scratch_path
from ratingloop.operators import alerts, dashboard, decisions, model_log
from ratingloop.plans import maintenance, monitoring
from ratingloop.queries.snapshot import AS_OF, read_tables, create_scratch_store
from ratingloop.sources.parquet import read_table
from ratingloop.tables import ALERTS, BUFFER, DECISIONS, MODEL_METRICS, RATINGS


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard overview: row counts, latest batch, alert count and health status."""
    return dashboard.overview(*read_tables(spark, data_dir, RATINGS, BUFFER, ALERTS))


def alert_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return summary metrics for the alert log and whether the last day's alerts require retraining."""
    return alerts.alert_summary(read_table(spark, data_dir, ALERTS), as_of)


def recent_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last week's alerts, newest first. These are the input to the next retraining decision."""
    return alerts.recent_alerts(read_table(spark, data_dir, ALERTS), as_of)


def latest_drift_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest drift score, threshold and alert flag for each monitored feature."""
    return alerts.latest_per_feature(read_table(spark, data_dir, ALERTS))


def drift_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's drift scores as a numbered time series."""
    return alerts.drift_series(read_table(spark, data_dir, ALERTS))


def daily_drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean drift score per feature and day, and whether any alert triggered."""
    return alerts.daily_trend(read_table(spark, data_dir, ALERTS))


def export_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the triggered drift alerts to CSV and return the rows read back from the export."""
    return monitoring.export_alert_log(
        read_table(spark, data_dir, ALERTS), create_scratch_path(spark, "alerts")
    ).result


def archive_old_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Archive alerts older than 30 days and return every alert with its location (live or archive)."""
    return alerts.without_nan(
        maintenance.archive_alerts(
            create_scratch_store(spark, data_dir, ALERTS), as_of
        ).result
    )


def decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retraining decisions that triggered, failed or resulted in no action."""
    return decisions.decision_summary(read_table(spark, data_dir, DECISIONS))


def decision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retraining decisions, newest first and formatted for display."""
    return decisions.decision_history(read_table(spark, data_dir, DECISIONS))


def model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training run's RMSE change from the previous run and whether it qualified for promotion."""
    return model_log.model_history(read_table(spark, data_dir, MODEL_METRICS))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged model with the lowest RMSE."""
    return model_log.best_model(read_table(spark, data_dir, MODEL_METRICS))
