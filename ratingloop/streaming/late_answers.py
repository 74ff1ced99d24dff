"""Join a stream of ratings with a stream of scoring service responses, where either side may arrive first.

State is keyed by request (batch, user and movie) and holds the request's rating counts and latest response.
Responses can be arbitrarily late, so keys never expire, and keys can be heavily skewed. Spark's built-in
stream-stream join would retain every row and match each one with every response. State is therefore kept in a
store table and committed together with the results. Each micro-batch loads the state of the affected requests,
retracts their previous contribution to the per-batch error metrics, and adds the updated one. It only scans the
state of the affected batches, and shuffle and write volume scale with the size of the micro-batch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, expr, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from ratingloop.config import ErrorBudget
from ratingloop.execution import run_concurrently, materialize, create_scratch_path
from ratingloop.functions.numbers import finite
from ratingloop.operators.error_sums import (
    update_error_sums,
    compute_batch_errors,
    merge_request_aggregates,
    with_latest_responses,
)
from ratingloop.operators.joins import bloom_semi_join, lookup
from ratingloop.operators.scoring import REQUEST_KEY, latest_answers
from ratingloop.plans.outcome import Outcome, finish_job
from ratingloop.sources.parquet import write_parquet
from ratingloop.sources.slices import Labels
from ratingloop.sources.store import StoreTransaction, StoreSnapshot, Store
from ratingloop.streaming.sink import StreamSettings, write_to_store
from ratingloop.tables import (
    ERROR_SUMS,
    LATE_ANSWERS,
    LIVE_ERRORS,
    MATCHED_RATINGS,
    RATING_COLUMNS,
    REQUEST_TALLIES,
)

_INGESTED_COLUMNS = (*RATING_COLUMNS, "batch_id", "ingested_at")

# Pre-filtering the state moves more data than it saves unless the state is over this many times the micro-batch size.
_FETCH_THRESHOLD = 3


def start_prediction_join_stream(
    ratings_df: DataFrame,
    responses_df: DataFrame,
    store: Store,
    budget: ErrorBudget = ErrorBudget(),
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Store every rating with its current prediction, and update the per-batch metrics in ``live_errors``.

    The response with the highest ID is used, regardless of arrival order. Ratings without a response are stored with
    a null prediction, and a response for already stored ratings is recorded as a correction.
    ``read_current_predictions`` applies corrections on read, and ``compact_late_predictions`` persists them in bulk.
    """

    def process_batch(txn: StoreTransaction, micro_batch_df: DataFrame) -> None:
        aggregates_df = merge_request_aggregates(
            micro_batch_df.withColumn("rating", finite("rating"))
        ).select(REQUEST_TALLIES.columns)
        staged = write_parquet(
            aggregates_df,
            create_scratch_path(store.spark, "tallies"),
            unlabelled=bool_or(isnull("batch_id")),
        )
        batch_ids = Labels.of(staged.rows)
        signed_counts_df = _build_signed_counts(
            batch_ids.read(txn, REQUEST_TALLIES), staged.rows, staged.count
        )
        matched_df = materialize(with_latest_responses(signed_counts_df))

        def update_errors() -> None:
            error_sums_df = txn.replace(
                ERROR_SUMS, update_error_sums(txn.read_or_empty(ERROR_SUMS), matched_df)
            ).rows
            txn.replace(LIVE_ERRORS, compute_batch_errors(error_sums_df, budget))

        def append_ratings() -> None:
            latest_df = latest_answers(
                matched_df.filter(
                    "NOT stored AND n_rows > 0 AND prediction_id IS NOT NULL"
                )
            )
            joined_df = lookup(
                micro_batch_df.filter("n_rows > 0").select(*_INGESTED_COLUMNS),
                latest_df,
                REQUEST_KEY,
                table_rows=staged.count,
            )
            partition_values = (
                None if staged.measures["unlabelled"] else batch_ids.listed
            )
            txn.append(
                MATCHED_RATINGS,
                joined_df.select(MATCHED_RATINGS.columns),
                partition_values,
            )

        run_concurrently(
            store.spark,
            update_errors,
            append_ratings,
            lambda: txn.append(LATE_ANSWERS, _find_corrections(matched_df)),
            lambda: txn.append(
                REQUEST_TALLIES,
                staged.rows.dropna(subset=REQUEST_KEY),
                batch_ids.listed,
            ),
        )

    rating_events_df = ratings_df.selectExpr(
        *_INGESTED_COLUMNS, "1L AS n_rows", "0L AS n_answers"
    )
    cleaned_responses_df = responses_df.withColumn(
        "predicted_rating", finite("predicted_rating")
    )
    response_events_df = cleaned_responses_df.selectExpr(
        *LATE_ANSWERS.columns, "0L AS n_rows", "1L AS n_answers"
    )
    return write_to_store(
        rating_events_df.unionByName(response_events_df, allowMissingColumns=True),
        store,
        "match",
        process_batch,
        settings,
    )


def read_current_predictions(store: StoreSnapshot) -> DataFrame:
    """Return every rating with its latest prediction ID (null while pending) and predicted value (if finite)."""
    return _apply_corrections(store.read_or_empty(MATCHED_RATINGS), store)


def compact_late_predictions(store: Store) -> Outcome:
    """Apply pending corrections to the stored ratings, and compact the request aggregates of the affected batches."""
    store.refresh()
    batch_ids = Labels.of(store.read_or_empty(LATE_ANSWERS))
    corrected_df = _apply_corrections(batch_ids.read(store, MATCHED_RATINGS), store)
    aggregates_df = merge_request_aggregates(
        batch_ids.read(store, REQUEST_TALLIES)
    ).select(REQUEST_TALLIES.columns)
    with store.change() as txn:
        run_concurrently(
            store.spark,
            lambda: batch_ids.replace(txn, MATCHED_RATINGS, corrected_df),
            lambda: batch_ids.replace(txn, REQUEST_TALLIES, aggregates_df),
        )
        txn.clear(LATE_ANSWERS)
    return finish_job(
        "fold_late_answers", store.read(MATCHED_RATINGS), batches=batch_ids.listed
    )


def _build_signed_counts(
    state_df: DataFrame, new_df: DataFrame, new_count: int
) -> DataFrame:
    """Return the new aggregates with ``sign`` 1, and their requests' stored aggregates twice, with -1 and 1."""
    if state_df.count() > _FETCH_THRESHOLD * new_count:
        state_df = bloom_semi_join(state_df, new_df, new_count, REQUEST_KEY)
    combined_df = state_df.withColumn("stored", lit(True)).unionByName(
        new_df.withColumn("stored", lit(False))
    )
    affected_df = (
        combined_df.withColumn(
            "idle", F.min("stored").over(Window.partitionBy(*REQUEST_KEY))
        )
        .filter("NOT idle")
        .drop("idle")
    )
    return affected_df.selectExpr(
        "*", "explode(if(stored, array(-1, 1), array(1))) AS sign"
    )


def _find_corrections(matched_df: DataFrame) -> DataFrame:
    """Return the new response for each request whose stored ratings had a different response, or none."""
    previous_id = expr("max(prediction_id) FILTER (WHERE sign < 0) AS previous_id")
    latest_df = latest_answers(matched_df.filter("stored AND n_rows > 0"), previous_id)
    return latest_df.filter("NOT prediction_id <=> previous_id").select(
        LATE_ANSWERS.columns
    )


def _apply_corrections(rows: DataFrame, store: StoreSnapshot) -> DataFrame:
    """Apply each request's latest correction. It is never stale, since every change to a stored prediction is recorded."""
    corrections_df = latest_answers(store.read_or_empty(LATE_ANSWERS))
    joined_df = lookup(
        rows,
        corrections_df.selectExpr(
            *REQUEST_KEY, "prediction_id AS late_id", "predicted_rating AS late"
        ),
        REQUEST_KEY,
    )
    corrected_columns = {
        "predicted_rating": expr("if(late_id IS NULL, predicted_rating, late)"),
        "prediction_id": coalesce("late_id", "prediction_id"),
    }
    return joined_df.withColumns(corrected_columns).select(MATCHED_RATINGS.columns)
