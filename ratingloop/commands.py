"""CLI commands. Each public function defines one command, and its parameters become the command's options."""

import inspect
from dataclasses import replace
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratingloop import tables
from ratingloop.config import (
    DRIFT_FEATURES,
    TRAIN,
    AcceptanceThresholds,
    GradientDescentSettings,
    DriftThresholds,
    ErrorBudget,
    RetrainingCriteria,
)
from ratingloop.errors import JobError
from ratingloop.models import evaluation
from ratingloop.models.collaborative import RatingModel
from ratingloop.models.hybrid import COLLABORATIVE_WEIGHT
from ratingloop.models.neighbours import MIN_SHARED_FANS
from ratingloop.operators.cleaning import select_split, select_training_rows
from ratingloop.plans import (
    catalogue,
    database,
    ingestion,
    loading,
    maintenance,
    monitoring,
    preparation,
    retraining,
    scoring,
    summaries,
    training,
)
from ratingloop.plans.outcome import MAX_REPORTED_BATCHES, Outcome, finish_job
from ratingloop.plans.replay import replay_weeks
from ratingloop.plans.reports import REPORTS
from ratingloop.plans.scorers import ModelScorer, Scorer, ServedScorer, StoredScorer
from ratingloop.queries.index import QUERIES
from ratingloop.sources.buckets import ROWS_PER_BUCKET
from ratingloop.sources.csv import read_raw_csv_lines
from ratingloop.sources.database import Database
from ratingloop.sources.external import read_external
from ratingloop.sources.landing import read_landing, stream_landing
from ratingloop.sources.outputs import Output
from ratingloop.sources.parquet import stream_parquet, write_parquet
from ratingloop.sources.service import read_served_predictions
from ratingloop.sources.store import Store
from ratingloop.streaming import ingestion as feed_streams
from ratingloop.streaming import late_answers
from ratingloop.streaming import monitoring as board_streams
from ratingloop.streaming.sink import StreamSettings, create_stateful_session

_STORE_TABLES = {table.name: table for table in tables.STORE_TABLES}
_DATABASE_TABLES = tuple(table.name for table in tables.CORE_TABLES)

# Sentinel passed instead of a served predictions path to use the predictions saved in the store.
_STORED_ANSWERS = "stored"


def _read_served_predictions(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".json"):
        return read_served_predictions(spark, path)
    return read_external(spark, path, tables.SERVED_PREDICTIONS)


def _build_scorer(store: Store, answers: str | None) -> Scorer:
    if answers == _STORED_ANSWERS:
        return StoredScorer.of(store)
    return (
        ServedScorer(_read_served_predictions(store.spark, answers))
        if answers
        else ModelScorer(training.load_model(store))
    )


def _open_database_store(spark: SparkSession, suffix: str) -> database.DatabaseStore:
    return database.DatabaseStore(spark, Database.from_session(spark), suffix)


def _publish_report(
    name: str, rows: DataFrame, target: str | None, show: int
) -> Outcome:
    if not target:
        return finish_job(
            name, rows, first_rows=[row.asDict() for row in rows.take(show)]
        )
    output = Output(rows.sparkSession, target, name)
    write_result = write_parquet(rows, output.draft())
    return _publish_report(name, write_result.rows, None, show).published(
        output, write_result
    )


def build_store(store: Store, source: str, landing: str, as_of: datetime) -> Outcome:
    """Build a store and a landing directory with five batches from a directory of raw CSV files."""
    return loading.build_store(
        store, read_raw_csv_lines(store.spark, source), landing, as_of
    )


def load_delivery(spark: SparkSession, source: str, target: str) -> Outcome:
    """Load a directory of raw CSV files into typed tables. Fails if a required file is missing."""
    return preparation.load_delivery(read_raw_csv_lines(spark, source), target)


def load_csv(
    spark: SparkSession, source: str, columns: str, target: str, name: str = "csv"
) -> Outcome:
    """Load CSV files that may have multiline quoted fields, using a DDL schema such as "id bigint, notes string"."""
    return preparation.load_csv(
        spark, source, StructType.fromDDL(columns), target, name
    )


def prepare_sets(spark: SparkSession, source: str, target: str) -> Outcome:
    """Clean a rating history and split it chronologically into train, test and buffer sets."""
    return preparation.prepare_rating_sets(
        read_external(spark, source, tables.RAW_RATINGS), target
    )


def extract_sample(
    spark: SparkSession,
    source: str,
    target: str,
    size: int = preparation.RECENT_SAMPLE_ROWS,
) -> Outcome:
    """Extract the most recent rows of a rating history."""
    return preparation.extract_recent_sample(
        read_external(spark, source, tables.RAW_RATINGS), target, size
    )


def split_batches(
    spark: SparkSession, source: str, target: str, batches: int = 5
) -> Outcome:
    """Split held-out ratings into equally sized batches in a landing directory."""
    return preparation.split_buffer_batches(
        read_external(spark, source, tables.RAW_RATINGS), target, batches
    )


def build_features(
    spark: SparkSession, source: str, target: str, components: int = 10
) -> Outcome:
    """Build a low-dimensional genre feature vector for each movie."""
    return preparation.build_movie_features(
        read_external(spark, source, tables.MOVIES), target, components
    )


def initial_load(
    store: Store,
    ratings: str,
    movies: str,
    as_of: datetime,
    train_fraction: float = loading.TRAIN_FRACTION,
) -> Outcome:
    """Initialize a store from prepared ratings and movies."""
    ratings_df = read_external(store.spark, ratings, tables.RAW_RATINGS)
    movies_df = read_external(store.spark, movies, tables.MOVIES_WITH_FEATURES)
    return loading.initial_load(store, ratings_df, movies_df, as_of, train_fraction)


def adopt_tables(store: Store, source: str) -> Outcome:
    """Initialize a store by registering a directory of existing Parquet tables, without copying or modifying them."""
    return loading.adopt_tables(store, source)


def validate_ratings(store: Store, target: str) -> Outcome:
    """Split the stored ratings into valid and invalid rows."""
    return loading.validate_stored_ratings(store, target)


def load_database(store: Store, table: str = tables.RATINGS.name) -> Outcome:
    """Copy the ratings to the database configured by spark.ratingloop.jdbc.url."""
    return loading.load_database(
        store.read(tables.RATINGS), Database.from_session(store.spark), table
    )


def load_movies_and_buffer(store: Store, suffix: str = "") -> Outcome:
    """Copy the movies and buffer tables to the database configured by spark.ratingloop.jdbc.url."""
    movies_df = store.read(tables.MOVIES)
    buffer_df = store.read(tables.BUFFER)
    return loading.load_movies_and_buffer(
        movies_df, buffer_df, Database.from_session(store.spark), suffix
    )


def import_database(store: Store, names: tuple[str, ...] = _DATABASE_TABLES) -> Outcome:
    """Import tables into the store from the database configured by spark.ratingloop.jdbc.url."""
    if unknown_names := set(names) - set(_STORE_TABLES):
        raise JobError(f"the store has no place for {', '.join(sorted(unknown_names))}")
    selected_tables = [_STORE_TABLES[name] for name in names]
    return loading.import_database(
        store, Database.from_session(store.spark), selected_tables
    )


def database_set_up(store: Store, suffix: str = "") -> Outcome:
    """Copy the buffer and ledger to the database configured by spark.ratingloop.jdbc.url, to be maintained there."""
    return _open_database_store(store.spark, suffix).set_up(
        store.read(tables.BUFFER), store.read_or_empty(tables.LEDGER)
    )


def database_ingest(
    spark: SparkSession, landing: str, as_of: datetime, suffix: str = ""
) -> Outcome:
    """Ingest all landed batches into the database, committing each batch and its ledger row in one transaction."""
    return database.ingest_batches(
        _open_database_store(spark, suffix), read_landing(spark, landing), as_of
    )


def database_write_back(spark: SparkSession, answers: str, suffix: str = "") -> Outcome:
    """Update the database's buffer table in place with the latest served predictions."""
    return database.write_back_predictions(
        _open_database_store(spark, suffix), _read_served_predictions(spark, answers)
    )


def ingest_all(store: Store, landing: str, as_of: datetime) -> Outcome:
    """Ingest every landed file, overwriting any buffer rows from the same batch."""
    return ingestion.ingest_all_files(store, read_landing(store.spark, landing), as_of)


def ingest_next(store: Store, landing: str, as_of: datetime) -> Outcome:
    """Ingest the next weekly batch. Fails if its file has not arrived."""
    return ingestion.ingest_next_batch(store, read_landing(store.spark, landing), as_of)


def ingest_and_score(
    store: Store,
    landing: str,
    as_of: datetime,
    budget: ErrorBudget,
    answers: str | None = None,
) -> Outcome:
    """Ingest all pending batches and score them with served predictions if given, otherwise with the current model."""
    feed = read_landing(store.spark, landing)
    return ingestion.ingest_outstanding(
        store, feed, as_of, _build_scorer(store, answers), budget
    )


def reload_failed(store: Store, landing: str, as_of: datetime) -> Outcome:
    """Remove incomplete batches and reload those whose source file is available."""
    return ingestion.reload_failed_batches(
        store, read_landing(store.spark, landing), as_of
    )


def request_predictions(store: Store, answers: str, target: str) -> Outcome:
    """Write JSON prediction requests for the buffered user-movie pairs that have no served prediction."""
    return scoring.request_predictions(
        store, _read_served_predictions(store.spark, answers), target
    )


def score(
    store: Store,
    budget: ErrorBudget,
    answers: str | None = None,
    batch: str | None = None,
) -> Outcome:
    """Save predictions for one or all batches, using served predictions if given, otherwise the current model."""
    return scoring.score_batches(store, _build_scorer(store, answers), batch, budget)


def score_batch(
    store: Store,
    batch: str,
    budget: ErrorBudget,
    answers: str | None = None,
    target: str | None = None,
    show: int = 20,
) -> Outcome:
    """Score one batch and list its ratings by time. Prints the first rows, and writes all to the target if given."""
    scoring_outcome = scoring.score_named_batch(
        store, _build_scorer(store, answers), batch, budget
    )
    report_outcome = _publish_report(
        "scored_batch", scoring_outcome.result, target, show
    )
    return replace(
        report_outcome, report=scoring_outcome.report | report_outcome.report
    )


def log_performance(store: Store, as_of: datetime, budget: ErrorBudget) -> Outcome:
    """Write each batch's prediction error metrics to the alert log."""
    return scoring.log_performance_alerts(store, as_of, budget)


def monitor_drift(
    store: Store, as_of: datetime, thresholds: DriftThresholds
) -> Outcome:
    """Check the buffer for drift from the training ratings and log the result."""
    return monitoring.monitor_drift(store, as_of, thresholds)


def summarise(store: Store) -> Outcome:
    """Start maintaining pre-aggregated rating counts for the baseline and batches, so drift checks scan no ratings."""
    return summaries.summarise(store)


def export_alerts(
    store: Store,
    target: str,
    features: tuple[str, ...] = DRIFT_FEATURES,
    untriggered: bool = False,
) -> Outcome:
    """Export the alert log as CSV."""
    return monitoring.export_alert_log(
        store.read(tables.ALERTS), target, features, untriggered
    )


def trigger_retraining(
    store: Store,
    as_of: datetime,
    export_to: str,
    criteria: RetrainingCriteria,
    train: bool = True,
) -> Outcome:
    """Evaluate the retraining criteria, trigger retraining if they are met, and log the decision."""
    return retraining.trigger_retraining(store, as_of, export_to, criteria, train)


def cycle(
    store: Store,
    landing: str,
    as_of: datetime,
    export_to: str,
    thresholds: DriftThresholds,
    criteria: RetrainingCriteria,
    budget: ErrorBudget,
    answers: str | None = None,
    train: bool = False,
) -> Outcome:
    """Ingest pending batches, check for drift and decide whether to retrain. Batches are scored with served
    predictions if given, otherwise with the current model if one exists."""
    feed = read_landing(store.spark, landing)
    scorer = (
        _build_scorer(store, answers)
        if answers or training.CURRENT_MODEL in store.marks
        else None
    )
    return retraining.monitoring_cycle(
        store, feed, as_of, export_to, scorer, thresholds, criteria, train, budget
    )


def release(
    store: Store,
    as_of: datetime,
    export_to: str,
    criteria: RetrainingCriteria,
    budget: ErrorBudget,
) -> Outcome:
    """Retrain if the criteria are met. If the model passes validation and is the best so far, promote it and merge
    the buffer into the train split."""
    return retraining.retrain_and_release(
        store, as_of, export_to, criteria, budget=budget
    )


def replay(
    store: Store,
    landing: str,
    answers: str,
    as_of: datetime,
    thresholds: DriftThresholds,
    criteria: RetrainingCriteria,
    budget: ErrorBudget,
) -> Outcome:
    """Backtest the retraining trigger by replaying the eight weeks up to a date in a scratch store."""
    feed = read_landing(store.spark, landing)
    return replay_weeks(
        store, feed, _build_scorer(store, answers), as_of, thresholds, criteria, budget
    )


def export_sets(store: Store, target: str) -> Outcome:
    """Export the train, buffer, test and combined sets."""
    return training.export_training_sets(store, target)


def retrain(
    store: Store,
    training_set: str,
    test_set: str,
    as_of: datetime,
    jointly: bool = False,
) -> Outcome:
    """Train and evaluate a model, and promote it if it is the best so far and passes validation. Biases and factors
    are fitted sequentially, or jointly by gradient descent."""
    datasets = [
        read_external(store.spark, path, tables.RAW_RATINGS)
        for path in (training_set, test_set)
    ]
    return training.retrain_and_promote(
        store, *datasets, as_of, GradientDescentSettings() if jointly else None
    )


def train_factor_model(
    spark: SparkSession,
    training_set: str,
    test_set: str,
    target: str,
    settings: GradientDescentSettings,
) -> Outcome:
    """Fit biases and factors jointly, save the model to the target, and report its training and test errors."""
    datasets = [
        read_external(spark, path, tables.RAW_RATINGS)
        for path in (training_set, test_set)
    ]
    return training.build_biased_factor_model(*datasets, target, settings)


def validate_model(
    store: Store, thresholds: AcceptanceThresholds, budget: ErrorBudget
) -> Outcome:
    """Run the acceptance checks on the latest model. Fails if any check fails."""
    return training.validate_model(store, thresholds, budget)


def tune(
    store: Store,
    as_of: datetime,
    factors: tuple[int, ...] = evaluation.FACTOR_CHOICES,
    penalties: tuple[float, ...] = evaluation.PENALTY_CHOICES,
) -> Outcome:
    """Tune hyperparameters and save the best combination for future retraining."""
    return training.tune_model(store, as_of, factors, penalties)


def predict(store: Store, target: str, model: str | None = None) -> Outcome:
    """Predict ratings for all buffered user-movie pairs, using the model at the given path or the current model."""
    rating_model = (
        RatingModel.load(store.spark, model) if model else training.load_model(store)
    )
    return training.predict_buffer(store, target, rating_model)


def recommend(store: Store, target: str, length: int = 10) -> Outcome:
    """Write each user's top-N unrated movies, ranked by the current model."""
    return training.write_recommendations(
        store, target, length, training.load_model(store)
    )


def recommend_to_newcomers(store: Store, target: str, length: int = 50) -> Outcome:
    """Write recommendations for cold-start users in the buffer, without retraining the current model."""
    return training.recommend_to_newcomers(
        training.load_model(store), store.read(tables.BUFFER), target, length
    )


def train_hybrid(
    store: Store, genome_scores: str, target: str, weight: float = COLLABORATIVE_WEIGHT
) -> Outcome:
    """Train a hybrid collaborative filtering and content-based model, and report its test errors."""
    genome_scores_df = read_external(store.spark, genome_scores, tables.GENOME_SCORES)
    return training.build_hybrid_model(store, genome_scores_df, target, weight)


def similar_movies(
    store: Store, target: str, length: int = 10, min_shared_fans: int = MIN_SHARED_FANS
) -> Outcome:
    """Write each movie's nearest neighbours, based on the users who liked both movies."""
    ratings = select_training_rows(
        store.read(tables.RATINGS), store.read(tables.BUFFER)
    )
    return catalogue.write_similar_movies(ratings, target, length, min_shared_fans)


def build_search_index(store: Store, target: str) -> Outcome:
    """Build a search index over movie titles and genres."""
    return catalogue.build_search_index(store.read(tables.MOVIES), target)


def search(
    spark: SparkSession,
    index: str,
    phrases: str,
    target: str | None = None,
    show: int = 20,
) -> Outcome:
    """Query a saved index with each line of a text file. Prints the first hits, and writes all to the target if given."""
    return _publish_report(
        "hits",
        catalogue.search_phrases(index, spark.read.text(phrases).toDF("phrase")),
        target,
        show,
    )


def merge_buffer(store: Store, as_of: datetime) -> Outcome:
    """Move the buffer into the train split to begin a new cycle."""
    return maintenance.merge_buffer(store, as_of)


def clear_buffer(store: Store) -> Outcome:
    """Discard the buffered ratings, without merging them, to begin a new cycle."""
    return maintenance.clear_buffer(store)


def fold_unique_ratings(store: Store) -> Outcome:
    """Compact the output of a running deduplication stream into the unique ratings table."""
    return feed_streams.compact_unique_ratings(store)


def fold_late_answers(store: Store) -> Outcome:
    """Merge the late prediction updates recorded by a running match-streams job into the stored ratings."""
    return late_answers.compact_late_predictions(store)


def drop_unfinished(store: Store) -> Outcome:
    """Remove failed and incomplete batches from the buffer and ledger."""
    return maintenance.drop_unfinished_batches(store)


def drop_batches(store: Store, batches: tuple[str, ...]) -> Outcome:
    """Remove the given batches from the buffer and ledger so that they can be reloaded."""
    return maintenance.drop_batches(store, list(batches))


def archive_alerts(
    store: Store, as_of: datetime, days: int = maintenance.ALERT_RETENTION_DAYS
) -> Outcome:
    """Archive alerts older than the retention period."""
    return maintenance.archive_alerts(store, as_of, days)


def compact(store: Store, table: Literal[*_STORE_TABLES]) -> Outcome:
    """Compact a table into evenly sized files, and list the directories that are no longer referenced."""
    return maintenance.compact(store, _STORE_TABLES[table])


def maintain(store: Store, rows_per_bucket: int = ROWS_PER_BUCKET) -> Outcome:
    """Compact the large tables, bucket them by user and movie, and refresh their statistics."""
    return maintenance.maintain_store(store, rows_per_bucket)


def report(
    store: Store,
    name: Literal[*REPORTS],
    as_of: datetime,
    target: str | None = None,
    show: int = 20,
) -> Outcome:
    """Compute a monitoring dashboard report. Prints the first rows, and writes all to the target if given."""
    return _publish_report(name, REPORTS[name](store, as_of), target, show)


def query(
    spark: SparkSession,
    name: Literal[*QUERIES],
    source: str,
    as_of: datetime,
    target: str | None = None,
    show: int = 20,
) -> Outcome:
    """Run a predefined query on a directory of tables. Prints the first rows, and writes all to the target if given."""
    query_kwargs = (
        {"as_of": as_of}
        if "as_of" in inspect.signature(QUERIES[name]).parameters
        else {}
    )
    return _publish_report(
        name, QUERIES[name](spark, source, **query_kwargs), target, show
    )


def stream(
    store: Store,
    job: Literal["ingest", "score", "unique", "daily", "drift", "alert-status"],
    source: str,
    thresholds: DriftThresholds,
    budget: ErrorBudget,
    answers: str | None = None,
    interval: str | None = None,
    files_per_trigger: int | None = None,
) -> Outcome:
    """Run a streaming job on a landing directory, or on a directory of alerts for alert-status. Stops after
    processing all available data, unless a trigger interval such as "1 minute" is given.
    """
    settings = StreamSettings(interval)
    session = (
        create_stateful_session(store.spark)
        if job in ("daily", "drift", "alert-status")
        else store.spark
    )
    if job == "alert-status":
        stream_df = stream_parquet(session, source, tables.ALERTS, files_per_trigger)
    else:
        stream_df = stream_landing(session, source, files_per_trigger)
    match job:
        case "ingest":
            streaming_query = feed_streams.start_ingestion_stream(
                stream_df, store, settings
            )
            table = tables.LEDGER
        case "score":
            scorer = _build_scorer(store, answers)
            streaming_query = feed_streams.start_scoring_stream(
                stream_df, store, scorer, budget, settings
            )
            table = tables.BATCH_ERRORS
        case "unique":
            streaming_query = feed_streams.start_deduplication_stream(
                stream_df, store, settings
            )
            table = tables.UNIQUE_RATINGS
        case "daily":
            streaming_query = board_streams.start_daily_stats_stream(
                stream_df, store, settings
            )
            table = tables.DAILY_RATINGS
        case "drift":
            baseline_df = select_split(store.read(tables.RATINGS), TRAIN)
            streaming_query = board_streams.start_drift_stream(
                stream_df, baseline_df, store, thresholds, settings
            )
            table = tables.DRIFT_STATUS
        case "alert-status":
            streaming_query = board_streams.start_alert_status_stream(
                stream_df, store, settings
            )
            table = tables.ALERT_STATUS
    streaming_query.awaitTermination()
    if job == "unique":
        feed_streams.compact_unique_ratings(store)
    return finish_job(
        f"stream {job}",
        store.read_or_empty(table),
        table=table.name,
        store_version=store.version,
    )


def match_streams(
    store: Store,
    ratings: str,
    answers: str,
    budget: ErrorBudget,
    interval: str | None = None,
    files_per_trigger: int | None = None,
) -> Outcome:
    """Join a stream of ratings with a stream of served predictions, and keep each batch's error metrics up to date.
    Stops after processing all available data, unless a trigger interval is given."""
    source_paths = {tables.BUFFER: ratings, tables.SERVED_PREDICTIONS: answers}
    streams = [
        stream_parquet(store.spark, path, table, files_per_trigger)
        for table, path in source_paths.items()
    ]
    late_answers.start_prediction_join_stream(
        *streams, store, budget, StreamSettings(interval)
    ).awaitTermination()
    late_answers.compact_late_predictions(store)
    return _publish_report(
        "match_streams",
        store.read_or_empty(tables.LIVE_ERRORS),
        None,
        MAX_REPORTED_BATCHES,
    )
