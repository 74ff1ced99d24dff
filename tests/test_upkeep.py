"""Store maintenance preserves rows and enables shuffle-free joins and deduplication."""

from pathlib import Path

import pytest
from ratingloop.operators import arranged, cleaning, scoring
from ratingloop.operators.statistics import column_statistics
from ratingloop.plans.scoring import write_back_predictions
from ratingloop.sources.buckets import BucketSpec, choose_bucket_count
from ratingloop.sources.store import Store
from ratingloop.tables import BUFFER, MOVIES_WITH_FEATURES, SERVED_PREDICTIONS
from tests.building import (
    ACTION,
    NAN,
    NOW,
    count_rows,
    populate_store,
    frame,
    get_physical_plan,
    rows_moved,
)
from tests.comparing import assert_same_table

BATCH_IDS = ["batch_w1", "batch_w1 ", "batch_w2", ""]
UNIFORM_ROWS = [
    (n % 97, n % 13, n % 10 / 2, n % 3, [None, *BATCH_IDS][n % 5], NOW)
    for n in range(6_000)
]
NULL_KEY_ROWS = [(None, 1, 3.0, 0, "batch_w1"), (1, None, NAN, None, "batch_w1")]
HOT_KEY_ROWS = [(5, 5, 4.0, n % 7, "batch_w1") for n in range(3_000)]
PREDICTION_ROWS = [
    (n, BATCH_IDS[n % 4], n % 97, n % 13, [1.5, 9.0, NAN, None, 3.0][n % 5])
    for n in range(9_000)
]


def assert_matches_unbucketed(store: Store) -> None:
    buffer = store.read_arranged(BUFFER)
    predictions = store.read_arranged(SERVED_PREDICTIONS)
    expected_df = scoring.attach_predictions(
        store.read(BUFFER), store.read(SERVED_PREDICTIONS)
    )
    assert_same_table(arranged.attach_predictions(buffer, predictions), expected_df)
    assert_same_table(
        arranged.deduplicate(buffer), cleaning.deduplicate(store.read(BUFFER))
    )


def test_bucketed_operators_return_same_rows_for_unbucketed_tables(store):
    assert_matches_unbucketed(
        populate_store(
            store,
            {
                BUFFER: UNIFORM_ROWS[:50] + NULL_KEY_ROWS,
                SERVED_PREDICTIONS: PREDICTION_ROWS[:50],
            },
        )
    )


def test_large_table_buckets_fit_in_task_memory(spark):
    assert 50_000_000 / choose_bucket_count(spark, 50_000_000) <= 500_000


def test_detects_hot_keys_without_counting_every_key(spark, tmp_path):
    skewed_df = frame(spark, BUFFER, [(n, n + 1) for n in range(6_000)] + HOT_KEY_ROWS)
    with rows_moved(spark, tmp_path / "log", per=ACTION) as moved_row_counts:
        split_table = arranged.Arranged.divide(skewed_df, 9_000, BucketSpec(4))
    assert count_rows(split_table.loose, "user_id", "item_id") == {
        (5, 5): len(HOT_KEY_ROWS)
    }
    assert moved_row_counts.total() < 3_000


def test_column_statistics_repartitions_large_single_partition_input(spark):
    statistics_df = column_statistics(
        spark.range(0, 1_000, 1, 1).selectExpr("id % 10 AS digit"), n_rows=18_500_000
    )
    assert (
        f"{choose_bucket_count(spark, 18_500_000)}), REPARTITION_BY_NUM"
        in get_physical_plan(statistics_df)
    )
    assert count_rows(statistics_df) == {("digit", 1_000, 0, 10, 100): 1}
