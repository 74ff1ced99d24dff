"""Registry of monitoring dashboard reports over a live store, keyed by report name."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from ratingloop.config import TRAIN
from ratingloop.operators import (
    alerts,
    batches,
    catalogue,
    dashboard,
    decisions,
    drift,
    ledger,
    model_log,
    profiles,
    quality,
    scoring,
)
from ratingloop.operators.cleaning import select_split
from ratingloop.plans.monitoring import rating_histogram
from ratingloop.sources.store import Store
from ratingloop.tables import (
    ALERTS,
    BUFFER,
    DECISIONS,
    LEDGER,
    MODEL_METRICS,
    MOVIES,
    RATINGS,
)


def _read_train_split(store: Store) -> DataFrame:
    return select_split(store.read(RATINGS), TRAIN)


def _read_rating_tables(store: Store) -> dict[str, DataFrame]:
    return {table.name: store.read(table) for table in (RATINGS, BUFFER)}


REPORTS: dict[str, Callable[[Store, datetime], DataFrame]] = {
    "overview": lambda store, _: dashboard.overview(
        store.read(RATINGS), store.read(BUFFER), store.read(ALERTS)
    ),
    "splits": lambda store, _: profiles.split_statistics(store.read(RATINGS)),
    "continuity": lambda store, _: quality.temporal_continuity(store.read(RATINGS)),
    "nulls": lambda store, _: quality.null_profile(_read_rating_tables(store)),
    "rating-range": lambda store, _: quality.range_check(_read_rating_tables(store)),
    "duplicates": lambda store, _: quality.duplicate_keys(store.read(BUFFER)),
    "orphans": lambda store, _: quality.orphans(store.read(BUFFER), store.read(MOVIES)),
    "batches": lambda store, _: batches.batch_statistics(store.read(BUFFER)),
    "growth": lambda store, _: batches.buffer_growth(store.read(BUFFER)),
    "freshness": lambda store, as_of: batches.buffer_freshness(
        store.read(BUFFER), as_of
    ),
    "reconciliation": lambda store, _: ledger.reconcile(
        store.read(BUFFER), store.read(LEDGER)
    ),
    "ingestion-history": lambda store, as_of: ledger.ingestion_history(
        store.read(LEDGER), as_of
    ),
    "ingestion-totals": lambda store, _: ledger.ingestion_totals(store.read(LEDGER)),
    "histograms": lambda store, _: profiles.value_shares(
        rating_histogram(store.read(RATINGS), store.read(BUFFER))
    ),
    "drift-progression": lambda store, _: drift.drift_per_batch(
        _read_train_split(store), store.read(BUFFER), cumulative=True
    ),
    "drift-by-genre": lambda store, _: drift.drift_per_genre(
        _read_train_split(store), store.read(BUFFER), store.read(MOVIES)
    ),
    "daily-error": lambda store, _: scoring.daily_error(store.read(BUFFER)),
    "cold-start-error": lambda store, _: scoring.cold_start_error(
        store.read(BUFFER), _read_train_split(store)
    ),
    "alert-summary": lambda store, as_of: alerts.alert_summary(
        store.read(ALERTS), as_of
    ),
    "recent-alerts": lambda store, as_of: alerts.recent_alerts(
        store.read(ALERTS), as_of
    ),
    "latest-drift": lambda store, _: alerts.latest_per_feature(store.read(ALERTS)),
    "drift-series": lambda store, _: alerts.drift_series(store.read(ALERTS)),
    "drift-trend": lambda store, _: alerts.daily_trend(store.read(ALERTS)),
    "decision-summary": lambda store, _: decisions.decision_summary(
        store.read_or_empty(DECISIONS)
    ),
    "decision-history": lambda store, _: decisions.decision_history(
        store.read_or_empty(DECISIONS)
    ),
    "backtest": lambda store, as_of: decisions.backtest(
        store.read(ALERTS), store.read(BUFFER), as_of
    ),
    "model-history": lambda store, _: model_log.model_history(
        store.read(MODEL_METRICS)
    ),
    "best-model": lambda store, _: model_log.best_model(store.read(MODEL_METRICS)),
    "popular-movies": lambda store, _: catalogue.popular_movies(
        _read_train_split(store), store.read(MOVIES)
    ),
    "top-genres": lambda store, _: catalogue.top_genres(store.read(MOVIES)),
}
