"""Jobs that write predictions to the buffer and monitor prediction error."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, desc, isnotnull

from ratingloop.config import ErrorBudget
from ratingloop.execution import run_concurrently, materialize
from ratingloop.functions.numbers import finite, total
from ratingloop.functions.times import timestamp_literal
from ratingloop.operators import scoring
from ratingloop.operators.batches import select_batch
from ratingloop.plans.audit import append_to_log, last_id
from ratingloop.plans.outcome import MAX_REPORTED_BATCHES, Outcome, finish_job, logger
from ratingloop.plans.scorers import Scorer
from ratingloop.plans.summaries import keeping_summaries
from ratingloop.sources.outputs import Output
from ratingloop.sources.service import read_requests, write_requests
from ratingloop.sources.slices import Labels
from ratingloop.sources.store import StoreTransaction, Store
from ratingloop.tables import ALERTS, BATCH_STATUS, BUFFER


class _ScoredBuffer:
    """Scores the whole buffer or a single batch and exposes the result as ``rows``."""

    def __init__(self, store: Store, scorer: Scorer, batch_id: str | None):
        buffer_df = (
            store.read(BUFFER)
            if batch_id is None
            else select_batch(store.read(BUFFER), batch_id)
        )
        self._covered = (
            scorer.covered(buffer_df) if batch_id is None else Labels([batch_id])
        )
        self._scored = materialize(
            scoring.merge_predictions(scorer.score_buffer(store, self._covered)),
            compact=True,
        )
        self.rows = self._scored.unionByName(
            self._covered.outside(buffer_df), allowMissingColumns=True
        )

    def save(self, txn: StoreTransaction) -> None:
        """Overwrite the batches that may have received predictions."""
        with keeping_summaries(txn):
            self._covered.replace(txn, BUFFER, self._scored.select(BUFFER.columns))


def request_predictions(
    store: Store, predictions_df: DataFrame, output_dir: str
) -> Outcome:
    """Write ``requests`` for buffered user-item pairs that have no valid prediction from the scoring service yet."""
    output = Output(store.spark, output_dir, "requests")
    requests_df = scoring.find_pending_requests(store.read(BUFFER), predictions_df)
    write_requests(requests_df, output.draft())
    outcome = finish_job("request_predictions", requests_df).published(output)
    return replace(outcome, result=read_requests(store.spark, output.folder))


def write_back_predictions(
    store: Store, scorer: Scorer, batch_id: str | None = None
) -> Outcome:
    """Write new predictions to the whole buffer or a single batch. The result flags the ``updated`` rows."""
    scored_buffer = _ScoredBuffer(store, scorer, batch_id)
    with store.change() as txn:
        scored_buffer.save(txn)
    result_df = scored_buffer.rows.select(
        *BUFFER.columns, isnotnull("prediction").alias("updated")
    )
    update_counts_df = (
        result_df.filter("updated")
        .groupBy("batch_id")
        .count()
        .orderBy(desc("count"), "batch_id")
    )
    return finish_job(
        "write_back_predictions",
        result_df,
        rows_updated=dict(update_counts_df.take(MAX_REPORTED_BATCHES)),
    )


def score_batches(
    store: Store,
    scorer: Scorer,
    batch_id: str | None = None,
    budget: ErrorBudget = ErrorBudget(),
) -> Outcome:
    """Score all batches with a non-null ID, or a single batch, then save and evaluate the predictions.

    Degraded batches signal that retraining is needed, both in the report and in the ``batch_status`` table.
    """
    return _save_and_evaluate(
        store, _ScoredBuffer(store, scorer, batch_id), batch_id, budget
    )


def score_named_batch(
    store: Store, scorer: Scorer, batch_id: str, budget: ErrorBudget = ErrorBudget()
) -> Outcome:
    """Score one batch as ``score_batches`` does, and return its ratings and errors in chronological order.

    A batch that is not in the buffer yields no rows. A missing or empty ``batch_id`` raises an error.
    """
    scored_buffer = _ScoredBuffer(store, scorer, batch_id or "")
    evaluation = _save_and_evaluate(store, scored_buffer, batch_id, budget)
    metrics = evaluation.result.first()
    report = (
        metrics.asDict() if metrics else {"batch_id": batch_id, "n_rows": 0}
    ) | evaluation.report
    report["mean_rating"] = scored_buffer.rows.agg(avg(finite("rating"))).first()[0]
    return finish_job(
        "score_named_batch", scoring.errors_in_time_order(scored_buffer.rows), **report
    )


def _save_and_evaluate(
    store: Store,
    scored_buffer: _ScoredBuffer,
    batch_id: str | None,
    budget: ErrorBudget,
) -> Outcome:
    def update_batch_status() -> DataFrame:
        performance_df = materialize(
            scoring.batch_performance(
                scored_buffer.rows.filter("batch_id IS NOT NULL"), budget
            )
        )
        if batch_id is None:
            txn.replace(BATCH_STATUS, performance_df.select(BATCH_STATUS.columns))
        else:
            txn.replace_slices(
                BATCH_STATUS, performance_df.select(BATCH_STATUS.columns), [batch_id]
            )
        return performance_df

    with store.change() as txn:
        status_df, _ = run_concurrently(
            store.spark, update_batch_status, lambda: scored_buffer.save(txn)
        )
    degraded_df = status_df.filter(col("status") == scoring.DEGRADED).orderBy(
        "batch_id"
    )
    degraded_ids = [batch.batch_id for batch in degraded_df.take(MAX_REPORTED_BATCHES)]
    if degraded_ids:
        logger.warning(
            "retraining is needed: the model has degraded on %s",
            ", ".join(degraded_ids),
        )
    n_updated = status_df.agg(total("n_predicted")).first()[0]
    return finish_job(
        "score_batches",
        status_df,
        rows_updated=n_updated,
        degraded_batches=degraded_ids,
        retraining_needed=bool(degraded_ids),
    )


def log_performance_alerts(
    store: Store, as_of: datetime, budget: ErrorBudget = ErrorBudget()
) -> Outcome:
    """Append each batch's prediction error metrics to the drift alert log. Idempotent per ``as_of``.

    The result contains the rows appended by this run.
    """
    idempotency_key = f"performance_alerts/{as_of.isoformat()}"
    alerts_df, max_id = run_concurrently(
        store.spark,
        lambda: scoring.build_performance_alerts(store.read(BUFFER), budget),
        lambda: last_id(store, ALERTS),
    )
    entries_df = alerts_df.withColumn("alert_date", timestamp_literal(as_of)).select(
        *ALERTS.columns, "batch_id"
    )
    if idempotency_key in store.marks:
        return finish_job(
            "log_performance_alerts", entries_df.filter("false"), already_logged=True
        )
    with store.change() as txn:
        appended_df = append_to_log(txn, ALERTS, entries_df, max_id)
        txn.marks[idempotency_key] = max_id + 1
    return finish_job(
        "log_performance_alerts", appended_df, already_logged=False, first_id=max_id + 1
    )
