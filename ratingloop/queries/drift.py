"""Queries that measure drift between the buffered ratings and the training baseline."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratingloop.config import DriftThresholds
from ratingloop.functions.times import timestamp_literal
from ratingloop.operators import drift, profiles
from ratingloop.operators.alerts import without_nan
from ratingloop.operators.distributions import union_samples, compare_samples
from ratingloop.operators.exact_ks import exact_ks_test
from ratingloop.plans import ingestion, maintenance, monitoring
from ratingloop.plans.summaries import summarise
from ratingloop.queries.snapshot import (
    AS_OF,
    read_tables,
    read_train,
    create_scratch_store,
)
from ratingloop.sources.parquet import read_table
from ratingloop.tables import (
    ALERTS,
    BATCH_FEED,
    BUFFER,
    EVENTS,
    LEDGER,
    MOVIES,
    RATINGS,
    SERVED_PREDICTIONS,
)

# Events before this cutoff form the baseline; events at or after it are tested for drift.
EVENTS_BASELINE_END = datetime(2024, 1, 22)


def _load_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.rating_histogram(*read_tables(spark, data_dir, RATINGS, BUFFER))


def monitor_drift(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    limits: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Run the daily drift check on the buffer's rating distribution, mean and standard deviation."""
    store = create_scratch_store(spark, data_dir, RATINGS, BUFFER, ALERTS)
    return monitoring.monitor_drift(store, as_of, limits).result


def log_drift_check(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the alert log after the daily drift check has appended its three rows."""
    store = create_scratch_store(spark, data_dir, RATINGS, BUFFER, ALERTS)
    monitoring.monitor_drift(store, as_of)
    return without_nan(store.read(ALERTS)).drop("notes")


def drift_from_summaries(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the drift check from the stored summaries alone, initially and after each step of one pipeline cycle.

    The steps drop unfinished batches, merge the buffer into the baseline and load the pending files.
    """
    store = create_scratch_store(spark, data_dir, RATINGS, BUFFER, LEDGER)
    jobs = {
        "start": summarise,
        "drop": maintenance.drop_unfinished_batches,
        "merge": partial(maintenance.merge_buffer, as_of=as_of),
        "load": partial(
            ingestion.ingest_all_files,
            feed=read_table(spark, data_dir, BATCH_FEED),
            as_of=as_of,
        ),
    }
    result_dfs = []
    for step, (name, job) in enumerate(jobs.items(), 1):
        job(store)
        drift_df = drift.summarise_drift_tests(
            drift.drift_tests(summarise(store).result)
        )
        result_dfs.append(
            drift_df.withColumns({"step": lit(step), "change": lit(name)})
        )
    return reduce(DataFrame.union, result_dfs).select(
        "step", "change", "base_rows", "new_rows", *drift.SCORE_COLUMNS, "status"
    )


def rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, mean, standard deviation, range and median for the baseline and buffer."""
    return profiles.rating_profiles(
        compare_samples(_load_rating_histogram(spark, data_dir))
    )


def rating_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each rating value in the baseline and buffer."""
    return profiles.value_shares(_load_rating_histogram(spark, data_dir))


def histogram_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline count minus the buffer count for each rating value in the baseline."""
    return profiles.histogram_difference(_load_rating_histogram(spark, data_dir))


def drift_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative drift after each batch, in ingestion order."""
    buffer_df = read_table(spark, data_dir, BUFFER)
    drift_df = drift.drift_per_batch(
        read_train(spark, data_dir), buffer_df, cumulative=True
    )
    return drift_df.selectExpr(
        "step",
        "batch_id",
        "new_rows AS cumulative_rows",
        *drift.SCORE_COLUMNS,
        "status"
    )


def drift_vote_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch with the baseline, flagging drift only when at least two of the three tests detect it."""
    buffer_df = read_table(spark, data_dir, BUFFER)
    drift_df = drift.drift_per_batch(
        read_train(spark, data_dir), buffer_df, DriftThresholds(min_votes=2)
    )
    return drift_df.selectExpr(
        "batch_id", "new_rows AS n_rows", *drift.SCORE_COLUMNS, "votes", "status"
    )


def drift_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three drift tests per genre to show which parts of the catalogue have drifted."""
    drift_df = drift.drift_per_genre(
        read_train(spark, data_dir), *read_tables(spark, data_dir, BUFFER, MOVIES)
    )
    return drift_df.select(
        "genre", "base_rows", "new_rows", *drift.SCORE_COLUMNS, "status"
    )


def continuous_value_drift(
    spark: SparkSession, data_dir: str, baseline_end: datetime = EVENTS_BASELINE_END
) -> DataFrame:
    """Run the exact Kolmogorov-Smirnov (KS) test on new versus baseline event values, per event type."""
    events_df = read_table(spark, data_dir, EVENTS).filter("ts IS NOT NULL")
    return drift.ks_test(
        events_df.withColumn("is_new", col("ts") >= timestamp_literal(baseline_end)),
        "value",
        ["event_type"],
    )


def exact_drift_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's buffered and training ratings, using an exact KS p-value that is valid for small samples."""
    samples_df = union_samples(
        read_train(spark, data_dir), read_table(spark, data_dir, BUFFER)
    )
    return exact_ks_test(
        samples_df.filter("item_id IS NOT NULL"), "rating", ["item_id"]
    )


def approx_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the drift of each batch's served predictions from the stored ones. Needs no ground-truth ratings."""
    stored_df, served_df = read_tables(spark, data_dir, BUFFER, SERVED_PREDICTIONS)
    return drift.approximate_ks_test(
        stored_df, served_df, "predicted_rating", "batch_id"
    )
