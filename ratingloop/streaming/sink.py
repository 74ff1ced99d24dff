"""An exactly-once streaming sink for the store."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratingloop.errors import ConcurrentModificationError
from ratingloop.execution import (
    SHUFFLE_PARTITIONS,
    run_with_scratch_cleanup,
    checkpoint_aggregate,
    clone_session,
)
from ratingloop.sources import files
from ratingloop.sources.store import StoreTransaction, Store
from ratingloop.tables import Table


def create_stateful_session(
    spark: SparkSession, num_partitions: int = 4
) -> SparkSession:
    """Clone ``spark`` with ``num_partitions`` shuffle partitions, for reading a stream with a stateful aggregation.

    The state is one row per day, feature or rating value and is pre-aggregated map-side, so a few partitions
    are enough for any volume. A query takes its partition count from the session when it first starts.
    """
    return clone_session(spark, {SHUFFLE_PARTITIONS: num_partitions})


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and clock settings for a streaming query.

    With a trigger ``interval`` such as ``"1 minute"`` the query keeps running; without one, it processes
    the available data and stops. ``clock`` supplies the timestamps for written rows.
    """

    interval: str | None = None
    clock: Callable[[], datetime] = utc_now


def write_to_store(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[StoreTransaction, DataFrame], None],
    settings: StreamSettings = StreamSettings(),
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that commits each micro-batch in a single store transaction.

    The commit also records the epoch ID, so a micro-batch that Spark replays after a restart is skipped.
    The checkpoint is kept inside the store, since neither is usable without the other. Concurrent
    queries each need their own ``Store`` instance, and retry on commit conflicts.
    """
    marker_key = f"stream/{name}"
    is_stateful = output_mode != "append"

    def commit_batch(micro_batch_df: DataFrame, epoch_id: int) -> None:
        store.refresh()
        while epoch_id > store.marks.get(marker_key, -1):
            try:
                with store.change() as txn:
                    process_batch(txn, micro_batch_df)
                    txn.marks[marker_key] = epoch_id
            except ConcurrentModificationError:
                store.refresh()

    def write_batch(micro_batch_df: DataFrame, epoch_id: int) -> None:
        # Spark commits its state while evaluating the micro-batch, so evaluate it exactly once, even on replay.
        cached_df = (
            checkpoint_aggregate(micro_batch_df)[0]
            if is_stateful
            else micro_batch_df.persist()
        )
        try:
            run_with_scratch_cleanup(
                store.spark,
                lambda: commit_batch(cached_df, epoch_id),
                keep=lambda _: None,
            )
        finally:
            cached_df.unpersist()

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=files.join(store.root, "_streams", name))


def upsert(
    txn: StoreTransaction, table: Table, rows: DataFrame, key_columns: Sequence[str]
) -> None:
    """Upsert ``rows`` into a small table by rewriting it, using null-safe equality on ``key_columns``."""
    existing_df = txn.read_or_empty(table)
    unchanged_df = existing_df.join(
        rows, [existing_df[name].eqNullSafe(rows[name]) for name in key_columns], "anti"
    )
    txn.replace(
        table, unchanged_df.unionByName(rows.select(table.columns)).hint("rebalance")
    )
