"""Streaming jobs that update the monitoring metrics, each from a small stateful aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from ratingloop.config import DriftThresholds
from ratingloop.execution import materialize
from ratingloop.functions.numbers import finite
from ratingloop.functions.ratings import is_valid
from ratingloop.functions.times import epoch_to_date
from ratingloop.operators.alerts import feature_status
from ratingloop.operators.distributions import union_samples, paired_histogram
from ratingloop.plans.monitoring import DriftCheck
from ratingloop.sources.store import StoreTransaction, Store
from ratingloop.streaming.sink import StreamSettings, upsert, write_to_store
from ratingloop.tables import ALERT_STATUS, DAILY_RATINGS, DRIFT_STATUS


def start_drift_stream(
    ratings_df: DataFrame,
    baseline_df: DataFrame,
    store: Store,
    thresholds: DriftThresholds = DriftThresholds(),
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """After each micro-batch, check all ratings received so far for drift against the baseline.

    The state is a histogram. ``drift_status`` always shows the latest check, and once there is enough
    data every check is also appended to the alert log.
    """

    def build_histogram(df: DataFrame) -> DataFrame:
        return df.groupBy(finite("rating").alias("rating")).agg(count("*").alias("n"))

    baseline_counts_df = materialize(build_histogram(baseline_df))

    def process_batch(txn: StoreTransaction, current_counts_df: DataFrame) -> None:
        check = DriftCheck.of(
            paired_histogram(
                union_samples(baseline_counts_df, current_counts_df), weight="n"
            ),
            thresholds,
        )
        status_df = check.alerts
        if check.has_verdict:
            check.log(txn, settings.clock())
        else:
            status_df = status_df.withColumns(
                {"drift_score": expr("double(NULL)"), "alert_triggered": lit(False)}
            )
        txn.replace(DRIFT_STATUS, status_df.select(DRIFT_STATUS.columns))

    return write_to_store(
        build_histogram(ratings_df), store, "drift", process_batch, settings, "complete"
    )


def start_daily_stats_stream(
    feed: DataFrame, store: Store, settings: StreamSettings = StreamSettings()
) -> StreamingQuery:
    """Maintain one row of statistics per day. Late rows update the day of their event time."""
    valid_condition = is_valid()
    daily_stats_df = feed.groupBy(epoch_to_date("ts").alias("day")).agg(
        count("*").alias("n_rows"),
        count_if(valid_condition).alias("n_valid"),
        avg(when(valid_condition, col("rating"))).alias("mean_rating"),
    )

    def process_batch(txn: StoreTransaction, updates_df: DataFrame) -> None:
        upsert(txn, DAILY_RATINGS, updates_df, ["day"])

    return write_to_store(
        daily_stats_df, store, "daily", process_batch, settings, "update"
    )


def start_alert_status_stream(
    alerts_df: DataFrame, store: Store, settings: StreamSettings = StreamSettings()
) -> StreamingQuery:
    """Maintain one status row per feature. An out-of-order alert is counted but does not replace a newer one."""

    def process_batch(txn: StoreTransaction, updates_df: DataFrame) -> None:
        upsert(txn, ALERT_STATUS, updates_df, ["feature_name"])

    return write_to_store(
        feature_status(alerts_df),
        store,
        "alert_status",
        process_batch,
        settings,
        "update",
    )
