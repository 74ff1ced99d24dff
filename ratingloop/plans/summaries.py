"""Pre-aggregated rating counts for the baseline and buffer, so drift checks do not have to scan the ratings.

Counts are additive, so they can be maintained incrementally. Once a store has been summarised, jobs that load,
drop or merge batches update the summaries in the same transaction as the rows. A marker records the source table
revision for each summary, so a summary made stale by another writer is recomputed rather than used.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ratingloop.config import TRAIN
from ratingloop.execution import run_concurrently
from ratingloop.functions.numbers import nan_to_null
from ratingloop.operators.cleaning import select_split
from ratingloop.operators.distributions import union_samples, paired_histogram
from ratingloop.plans.outcome import Outcome, finish_job
from ratingloop.sources.slices import Labels
from ratingloop.sources.store import StoreTransaction, StoreSnapshot, Store
from ratingloop.tables import BASELINE_SUMMARY, BATCH_SUMMARIES, BUFFER, RATINGS, Table

_SUMMARY_BY_TABLE = {RATINGS: BASELINE_SUMMARY, BUFFER: BATCH_SUMMARIES}


def summarise(store: Store) -> Outcome:
    """Recompute the rating counts for the train split and each buffer batch if they are missing or stale.

    The result is the paired histogram of the baseline and buffer, computed from the summaries alone.
    """
    stale_tables = [
        table for table in _SUMMARY_BY_TABLE if not _is_current(store, table)
    ]

    def refresh_summary(table: Table) -> None:
        rows = (
            select_split(store.read(RATINGS), TRAIN)
            if table is RATINGS
            else store.read(BUFFER)
        )
        change.replace(
            _SUMMARY_BY_TABLE[table], _count_ratings(rows, _SUMMARY_BY_TABLE[table])
        )
        _mark_current(change, table)

    with store.change() as change:
        run_concurrently(
            store.spark, *[partial(refresh_summary, table) for table in stale_tables]
        )
    samples_df = union_samples(
        store.read(BASELINE_SUMMARY), store.read(BATCH_SUMMARIES)
    )
    return finish_job(
        "summarise",
        paired_histogram(samples_df, weight="n_rows"),
        counted=[table.name for table in stale_tables],
    )


def has_summaries(store: StoreSnapshot) -> bool:
    return store.has(BASELINE_SUMMARY)


class SummaryUpdater:
    """Incrementally applies a transaction's rating changes to the summaries of the tables in ``current``."""

    def __init__(self, change: StoreTransaction):
        self._change = change
        self.current = {
            table for table in _SUMMARY_BY_TABLE if _is_current(change, table)
        }

    def add_batches(self, rows: DataFrame, batch_ids: Labels) -> None:
        if BUFFER in self.current:
            self._change.append(
                BATCH_SUMMARIES, _count_ratings(rows, BATCH_SUMMARIES), batch_ids.listed
            )

    def drop_batches(self, batch_ids: Labels) -> None:
        if BUFFER in self.current:
            batch_ids.drop(self._change, BATCH_SUMMARIES)

    def clear_buffer(self) -> None:
        if has_summaries(self._change):
            self._change.clear(BATCH_SUMMARIES)
            self.current.add(BUFFER)

    def merge_buffer(self) -> None:
        if self.current == {RATINGS, BUFFER}:
            combined_df = self._change.read(BASELINE_SUMMARY).union(
                self._change.read(BATCH_SUMMARIES).drop("batch_id")
            )
            self._change.replace(
                BASELINE_SUMMARY,
                combined_df.groupBy("rating").agg(F.sum("n_rows").alias("n_rows")),
            )
        else:
            self.current.discard(RATINGS)
        self.clear_buffer()


@contextmanager
def keeping_summaries(change: StoreTransaction) -> Iterator[SummaryUpdater]:
    """Keep up-to-date summaries in sync with the writes made in the ``with`` block.

    The block must report every rating it adds or removes to the yielded updater.
    """
    updater = SummaryUpdater(change)
    yield updater
    for table in updater.current:
        _mark_current(change, table)


def _count_ratings(rows: DataFrame, summary_table: Table) -> DataFrame:
    """Count rows by the summary table's key columns, including rows with a null rating or batch ID."""
    normalised_df = rows.withColumn("rating", nan_to_null("rating"))
    return normalised_df.groupBy(*summary_table.without("n_rows").names).agg(
        count("*").alias("n_rows")
    )


def _is_current(store: StoreSnapshot, table: Table) -> bool:
    return store.marks.get(f"summarised_{table.name}") == store.revision(table)


def _mark_current(change: StoreTransaction, table: Table) -> None:
    change.marks[f"summarised_{table.name}"] = change.revision(table)
