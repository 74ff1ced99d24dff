"""Keyed writes to an embedded database: exact batch ID matching, atomic batches and idempotent retries."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id
from ratingloop.sources import database
from ratingloop.sources.database import Database, read_external_table
from ratingloop.tables import (
    BATCH_FEED,
    BUFFER,
    LEDGER,
    RAW_RATINGS,
    SERVED_PREDICTIONS,
)
from tests.building import NAN, NOW, count_rows, frame

EARLIER = NOW - timedelta(days=3, microseconds=1)
LARGE_ID = 2**62

BUFFER_ROWS = [
    (LARGE_ID, 1, 4.0, 10, "batch_w1", EARLIER, 1.0),
    (LARGE_ID, 1, 4.0, 10, "batch_w1", EARLIER, 1.0),
    (LARGE_ID, 2, 3.0, 11, "batch_w1", EARLIER, 1.5),
    (None, 1, 3.0, 12, "batch_w1", EARLIER, None),
    (LARGE_ID, 1, 2.0, 13, "batch_w1 ", EARLIER, 2.0),
    (LARGE_ID, 1, 2.0, 14, "BATCH_W1", None, None),
    (LARGE_ID, 1, 2.0, 15, None, EARLIER, None),
    (7, 1, 5.0, 16, "batch_w2", EARLIER, None),
]
LEDGER_ROWS = [
    (4, "batch_w1", EARLIER, 9, "failed", "broke off"),
    (8, "batch_w3 ", None, None, None, None),
]
FEED_ROWS = [
    (1, 5, 5, 3.5, 20),
    (1, 5, 5, 3.5, 20, "batch_w1"),
    (1, 5, 5, NAN, 20),
    (10, 6, 6, 1.0, 21),
    (3, 6, 6, 1.0, 22, "batch_w3 "),
]
PREDICTION_ROWS = [
    (1, "batch_w1", LARGE_ID, 1, 3.0),
    (5, "batch_w1", LARGE_ID, 1, 7.5),
    (2, "batch_w1", LARGE_ID, 2, 3.0),
    (6, "batch_w1", LARGE_ID, 2, NAN),
    (3, "batch_w2", 7, 1, 4.5),
    (4, "unknown", 7, 1, 4.5),
]


def test_indexed_external_table_is_read_in_balanced_partitions_despite_outliers(spark):
    embedded_db = Database.embedded(spark)
    timestamps = [None, -(2**63), 2**63 - 1, *range(0, 4 * 398, 4)]
    rows = [(1, 2, 3.0, ts) for ts in timestamps]
    frame(spark, RAW_RATINGS, rows).write.jdbc(embedded_db.url, RAW_RATINGS.name)
    with embedded_db.transaction(spark) as transaction:
        transaction.execute(f'CREATE INDEX by_time ON {RAW_RATINGS.name} ("ts")')
        predicates = database._build_range_predicates(
            transaction, RAW_RATINGS.name, '"ts"', 4
        )
        sizes = [
            transaction.number(
                f"SELECT COUNT(*) FROM {RAW_RATINGS.name} WHERE {predicate}"
            )
            for predicate in predicates
        ]
    assert sizes == [1, 100, 100, 100, 100]
    loaded_df = read_external_table(spark, embedded_db, RAW_RATINGS)
    assert count_rows(loaded_df) == Counter(rows)
    assert max(count_rows(loaded_df.select(spark_partition_id())).values()) <= 101
