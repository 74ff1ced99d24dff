"""Backtest the daily jobs on historical weeks to see when they would have triggered retraining."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from ratingloop.config import (
    BATCHES_PER_CYCLE,
    DriftThresholds,
    ErrorBudget,
    RetrainingCriteria,
)
from ratingloop.execution import create_local_df
from ratingloop.functions.ratings import format_batch_name
from ratingloop.operators import decisions, scoring
from ratingloop.operators.drift import INSUFFICIENT_DATA
from ratingloop.plans.ingestion import ingest_batch
from ratingloop.plans.maintenance import move_buffer_to_train
from ratingloop.plans.monitoring import monitor_drift
from ratingloop.plans.outcome import Outcome, finish_job
from ratingloop.plans.retraining import decide
from ratingloop.plans.scorers import Scorer
from ratingloop.sources.store import Store
from ratingloop.tables import BATCH_FEED, BOOLEAN, DOUBLE, INT, LONG, schema_of

_WEEKLY_RESULT_SCHEMA = schema_of(
    week=INT,
    records_ingested=LONG,
    mae=DOUBLE,
    rmse=DOUBLE,
    buffer_size=LONG,
    baseline_size=LONG,
    ks_statistic=DOUBLE,
    drift=BOOLEAN,
    retrain=BOOLEAN,
)


def build_weekly_feed(
    feed: DataFrame, buffer: DataFrame, weeks: int = BATCHES_PER_CYCLE
) -> DataFrame:
    """Build a feed with one file per week, backfilling missing weeks from the matching batch in ``buffer``."""
    delivered_df = feed.filter(col("file_no").between(1, weeks))
    delivered_weeks = {
        row.file_no for row in delivered_df.select("file_no").distinct().collect()
    }
    week_number = array_position(
        lit([format_batch_name(week) for week in range(1, weeks + 1)]), col("batch_id")
    )
    missing_batches = [
        format_batch_name(week)
        for week in range(1, weeks + 1)
        if week not in delivered_weeks
    ]
    backfill_df = buffer.filter(col("batch_id").isin(missing_batches)).withColumn(
        "file_no", week_number.cast("int")
    )
    return delivered_df.select(BATCH_FEED.columns).union(
        backfill_df.select(BATCH_FEED.columns)
    )


def replay_weeks(
    store: Store,
    feed: DataFrame,
    scorer: Scorer,
    until: datetime,
    thresholds: DriftThresholds = DriftThresholds(),
    criteria: RetrainingCriteria = RetrainingCriteria(),
    budget: ErrorBudget = ErrorBudget(),
    weeks: int = BATCHES_PER_CYCLE,
) -> Outcome:
    """Run ingestion, scoring, the drift check and the retraining decision for each week, ending at ``until``.

    The store must initially contain only ratings. No model is trained: when retraining is triggered, the buffer
    is just merged into the baseline. Each step is committed once, so a rerun resumes where the last run stopped.
    """
    weekly_results = []
    for week in range(1, weeks + 1):
        as_of = until - timedelta(weeks=weeks - week)
        idempotency_key = f"replayed/{as_of.isoformat()}"
        if idempotency_key not in store.marks:
            metrics_df = ingest_batch(store, feed, week, as_of, scorer).agg(
                *scoring.error_aggregates("predicted_rating")
            )
            metrics = metrics_df.select(
                "n_rows", "mae", "rmse", scoring.is_degraded(budget).alias("degraded")
            ).first()
            drift_report = monitor_drift(store, as_of, thresholds).report
            decision = decide(
                store,
                as_of,
                criteria,
                lambda: (decisions.TRIGGER_MOCK, "Replayed without training."),
            )
            with store.change() as txn:
                if decision["retrain"]:
                    move_buffer_to_train(txn, as_of)
                txn.marks[idempotency_key] = {
                    "week": week,
                    "records_ingested": metrics.n_rows,
                    **{name: metrics[name] for name in ("mae", "rmse", "degraded")},
                    "buffer_size": drift_report["new_rows"],
                    "baseline_size": drift_report["base_count"],
                    "ks_statistic": (
                        None
                        if drift_report["status"] == INSUFFICIENT_DATA
                        else drift_report["ks_statistic"]
                    ),
                    "drift": drift_report["status"] == "drift",
                    "retrain": decision["retrain"],
                }
        weekly_results.append(store.marks[idempotency_key])
    return finish_job(
        "replay_weeks",
        create_local_df(store.spark, weekly_results, _WEEKLY_RESULT_SCHEMA),
        weeks=weekly_results,
    )
