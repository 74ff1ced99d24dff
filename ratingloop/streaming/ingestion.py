"""Streaming jobs over the batch feed. A batch may be split across any number of micro-batches, in any order.

Shuffle and write volume scale with the size of the micro-batch, not with the size of the store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from ratingloop.config import ErrorBudget
from ratingloop.execution import run_concurrently, materialize
from ratingloop.functions.times import SECONDS_PER_DAY
from ratingloop.operators import cleaning, scoring
from ratingloop.operators.batches import count_rows_per_batch
from ratingloop.plans.ingestion import (
    add_to_buffer,
    count_files,
    record_loads,
    stamp_rows,
)
from ratingloop.plans.outcome import Outcome, finish_job
from ratingloop.plans.scorers import Scorer
from ratingloop.sources.slices import Labels
from ratingloop.sources.store import StoreTransaction, StoreSnapshot, Store
from ratingloop.streaming.sink import StreamSettings, write_to_store
from ratingloop.tables import (
    BATCH_ERRORS,
    BUFFER,
    BUFFER_SIZES,
    QUARANTINE,
    RATING_KEY,
    SCORED_RATINGS,
    UNIQUE_ARRIVALS,
    UNIQUE_RATINGS,
)

# Unique ratings are partitioned and rewritten by week, modulo this value. That bounds the number of
# partitions regardless of the input timestamps.
_WEEK_SLOTS = 1_024

# Marker that records the buffer revision for which ``buffer_sizes`` was computed.
_BUFFER_COUNTED_MARKER = "counted_buffer"


def start_ingestion_stream(
    feed: DataFrame, store: Store, settings: StreamSettings = StreamSettings()
) -> StreamingQuery:
    """Append incoming rows to the buffer or the quarantine, and update each batch's record count in the ledger.

    Counts are updated incrementally. The buffer is only recounted after another job has modified it.
    """

    def process_batch(txn: StoreTransaction, micro_batch_df: DataFrame) -> None:
        now = settings.clock()
        file_counts_df = materialize(count_files(micro_batch_df))
        batch_ids = Labels.of(file_counts_df)
        sizes_are_current = txn.marks.get(_BUFFER_COUNTED_MARKER) == txn.revision(
            BUFFER
        )
        previous_sizes_df = (
            txn.read_or_empty(BUFFER_SIZES)
            if sizes_are_current
            else count_rows_per_batch(txn.read_or_empty(BUFFER))
        )

        def update_ledger() -> None:
            grouped_counts = previous_sizes_df.union(
                file_counts_df.select("batch_id", "accepted")
            ).groupBy("batch_id")
            sizes_df = txn.replace(
                BUFFER_SIZES, grouped_counts.agg(F.sum("records").alias("records"))
            ).rows
            record_loads(
                txn,
                file_counts_df.join(sizes_df, "batch_id").selectExpr(
                    "file_no", "records AS record_count"
                ),
                now,
            )

        accepted_df, rejected_df = stamp_rows(micro_batch_df, now)
        run_concurrently(
            store.spark,
            lambda: add_to_buffer(txn, accepted_df, batch_ids),
            lambda: txn.append(QUARANTINE, rejected_df, batch_ids.listed),
            update_ledger,
        )
        txn.marks[_BUFFER_COUNTED_MARKER] = txn.revision(BUFFER)

    return write_to_store(feed, store, "ingest", process_batch, settings)


def start_scoring_stream(
    feed: DataFrame,
    store: Store,
    scorer: Scorer,
    budget: ErrorBudget = ErrorBudget(),
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Store each accepted row with its prediction, and incrementally update the per-batch error metrics."""
    score = scorer.for_arrivals()

    def process_batch(txn: StoreTransaction, micro_batch_df: DataFrame) -> None:
        scored_df = score(
            cleaning.select_accepted(cleaning.validate_feed(micro_batch_df))
        )
        output_df = scored_df.withColumnRenamed(
            "prediction", "predicted_rating"
        ).select(SCORED_RATINGS.columns)
        written_df = txn.append(SCORED_RATINGS, output_df).rows
        new_metrics_df = written_df.groupBy("batch_id").agg(
            *scoring.error_aggregates("predicted_rating")
        )
        merged_df = (
            txn.read_or_empty(BATCH_ERRORS)
            .unionByName(new_metrics_df, allowMissingColumns=True)
            .groupBy("batch_id")
            .agg(
                expr("sum(n_rows) AS n_rows"),
                expr("sum(n_predicted) AS n_predicted"),
                expr("try_divide(sum(n_predicted * mae), sum(n_predicted)) AS mae"),
                expr(
                    "sqrt(try_divide(sum(n_predicted * rmse * rmse), sum(n_predicted))) AS rmse"
                ),
            )
        )
        txn.replace(
            BATCH_ERRORS,
            merged_df.withColumn("status", scoring.performance_status(budget)),
        )

    return write_to_store(feed, store, "score", process_batch, settings)


def start_deduplication_stream(
    feed: DataFrame, store: Store, settings: StreamSettings = StreamSettings()
) -> StreamingQuery:
    """Deduplicate by user, movie and timestamp, keeping the highest rating, however late duplicates arrive.

    Streaming state would have to retain every key forever, and upserting each late row would rewrite its whole
    week partition. Instead, each micro-batch is only deduplicated and appended. ``read_unique_ratings`` merges
    on read, and ``compact_unique_ratings`` merges many micro-batches into the table at once.
    """

    def process_batch(txn: StoreTransaction, micro_batch_df: DataFrame) -> None:
        txn.append(UNIQUE_ARRIVALS, _merge_duplicates(micro_batch_df))

    valid_df = cleaning.valid_rows(feed).selectExpr(
        *RATING_KEY,
        "rating",
        "1L AS n_copies",
        "file_no AS first_file_no",
        f"pmod(ts DIV {7 * SECONDS_PER_DAY}, {_WEEK_SLOTS}) AS week_slot",
    )
    return write_to_store(valid_df, store, "unique", process_batch, settings)


def read_unique_ratings(store: StoreSnapshot) -> DataFrame:
    """Return one row per key for everything ``start_deduplication_stream`` has received, compacted or not."""
    week_slots, merged_df = _merge_affected_weeks(store)
    return (
        store.read_or_empty(UNIQUE_RATINGS)
        .filter(~col("week_slot").isin(week_slots))
        .unionByName(merged_df)
    )


def compact_unique_ratings(store: Store) -> Outcome:
    """Merge pending rows into ``unique_ratings``, rewriting only the affected week partitions."""
    store.refresh()
    week_slots, merged_df = _merge_affected_weeks(store)
    with store.change() as txn:
        write_result = txn.replace_slices(UNIQUE_RATINGS, merged_df, week_slots)
        txn.clear(UNIQUE_ARRIVALS)
    return finish_job(
        "fold_unique_ratings",
        store.read(UNIQUE_RATINGS),
        weeks=len(week_slots),
        rows_written=write_result.count,
    )


def _merge_affected_weeks(store: StoreSnapshot) -> tuple[list[int], DataFrame]:
    pending_df = store.read_or_empty(UNIQUE_ARRIVALS)
    week_slots = [
        row.week_slot for row in pending_df.select("week_slot").distinct().collect()
    ]
    return week_slots, _merge_duplicates(
        store.read_slices(UNIQUE_RATINGS, week_slots).unionByName(pending_df)
    )


def _merge_duplicates(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*RATING_KEY, "week_slot").agg(
        F.max("rating").alias("rating"),
        F.sum("n_copies").alias("n_copies"),
        F.min("first_file_no").alias("first_file_no"),
    )
