"""Queries that run each streaming job over a snapshot table and return its stored output."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id

from ratingloop.execution import create_scratch_path
from ratingloop.plans.scorers import ServedScorer
from ratingloop.queries.snapshot import AS_OF, read_train, create_scratch_store
from ratingloop.sources.parquet import (
    read_parquet,
    read_table,
    stream_parquet,
    table_path,
)
from ratingloop.streaming import ingestion, late_answers, monitoring
from ratingloop.streaming.sink import StreamSettings, create_stateful_session
from ratingloop.tables import (
    ALERT_STATUS,
    ALERTS,
    BATCH_ERRORS,
    BATCH_FEED,
    BUFFER,
    DAILY_RATINGS,
    DRIFT_STATUS,
    LEDGER,
    LIVE_ERRORS,
    QUARANTINE,
    SERVED_PREDICTIONS,
    UNIQUE_RATINGS,
    Table,
)

_AVAILABLE_NOW_SETTINGS = StreamSettings(clock=lambda: AS_OF)


def _stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, table), table)


def _stream_in_micro_batches(
    spark: SparkSession, data_dir: str, table: Table, arrivals: int
) -> DataFrame:
    """Stream a table in ``arrivals`` micro-batches, each with every nth row and one file per scan task."""
    df = read_table(spark, data_dir, table)
    path = create_scratch_path(spark, table.name)
    for batch_index in range(arrivals):
        df.filter(
            monotonically_increasing_id() % arrivals == batch_index
        ).write.parquet(path, mode="append")
    n_files = len(read_parquet(spark, path, table).inputFiles())
    return stream_parquet(spark, path, table, math.ceil(n_files / arrivals))


def stream_ingest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed as a stream and summarize the ledger, buffer and quarantine per batch."""
    store = create_scratch_store(spark, data_dir)
    ingestion.start_ingestion_stream(
        _stream_table(spark, data_dir, BATCH_FEED), store, _AVAILABLE_NOW_SETTINGS
    ).awaitTermination()
    rejected = (
        store.read_or_empty(QUARANTINE)
        .groupBy("batch_id")
        .agg(count("*").alias("rejected_count"))
    )
    accepted = (
        store.read_or_empty(BUFFER)
        .groupBy("batch_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("rating").alias("rating_sum"),
        )
    )
    return (
        store.read_or_empty(LEDGER)
        .join(rejected, "batch_id", "left")
        .join(accepted, "batch_id", "left")
        .fillna(0, ["rejected_count"])
        .select(
            "batch_id",
            "record_count",
            "rejected_count",
            "first_ts",
            "last_ts",
            "rating_sum",
            "status",
        )
    )


def stream_score_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed as a stream and return each batch's prediction error and status."""
    store = create_scratch_store(spark, data_dir)
    scorer = ServedScorer(read_table(spark, data_dir, SERVED_PREDICTIONS))
    feed = _stream_table(spark, data_dir, BATCH_FEED)
    ingestion.start_scoring_stream(
        feed, store, scorer, settings=_AVAILABLE_NOW_SETTINGS
    ).awaitTermination()
    return store.read_or_empty(BATCH_ERRORS)


def stream_score_late_answers(
    spark: SparkSession, data_dir: str, arrivals: int = 3
) -> DataFrame:
    """Join the buffer and served prediction streams and return each batch's coverage and error.

    Each stream is split into ``arrivals`` micro-batches, so a prediction may arrive before, with or after its
    ratings and its revisions.
    """
    store = create_scratch_store(spark, data_dir)
    ratings, predictions = (
        _stream_in_micro_batches(spark, data_dir, table, arrivals)
        for table in (BUFFER, SERVED_PREDICTIONS)
    )
    late_answers.start_prediction_join_stream(
        ratings, predictions, store
    ).awaitTermination()
    late_answers.compact_late_predictions(store)
    return store.read_or_empty(LIVE_ERRORS)


def stream_unique_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's valid ratings as a stream and return the compacted result."""
    store = create_scratch_store(spark, data_dir)
    ingestion.start_deduplication_stream(
        _stream_table(spark, data_dir, BATCH_FEED), store, _AVAILABLE_NOW_SETTINGS
    ).awaitTermination()
    return ingestion.compact_unique_ratings(store).result.drop(
        UNIQUE_RATINGS.slice_column
    )


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the buffer through the drift monitor and return the latest drift check."""
    store = create_scratch_store(spark, data_dir)
    ratings = _stream_table(create_stateful_session(spark), data_dir, BUFFER)
    baseline = read_train(spark, data_dir)
    monitoring.start_drift_stream(
        ratings, baseline, store, settings=_AVAILABLE_NOW_SETTINGS
    ).awaitTermination()
    return store.read_or_empty(DRIFT_STATUS)


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed as a stream and return the daily rating statistics."""
    store = create_scratch_store(spark, data_dir)
    monitoring.start_daily_stats_stream(
        _stream_table(create_stateful_session(spark), data_dir, BATCH_FEED),
        store,
        _AVAILABLE_NOW_SETTINGS,
    ).awaitTermination()
    return store.read_or_empty(DAILY_RATINGS)


def stream_alert_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alert log and return each feature's status for the monitoring dashboard."""
    store = create_scratch_store(spark, data_dir)
    monitoring.start_alert_status_stream(
        _stream_table(create_stateful_session(spark), data_dir, ALERTS),
        store,
        _AVAILABLE_NOW_SETTINGS,
    ).awaitTermination()
    return store.read_or_empty(ALERT_STATUS)
