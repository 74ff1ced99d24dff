"""The rating-prediction stream join matches a Python reference regardless of arrival order, batching or restarts."""

import math
import random
from collections import Counter
from pathlib import Path
from statistics import fmean

import pytest

from ratingloop.sources.parquet import stream_parquet
from ratingloop.sources.store import Store
from ratingloop.streaming.late_answers import (
    read_current_predictions,
    compact_late_predictions,
    start_prediction_join_stream,
)
from ratingloop.tables import (
    BUFFER,
    LATE_ANSWERS,
    LIVE_ERRORS,
    MATCHED_RATINGS,
    SERVED_PREDICTIONS,
)
from tests.building import (
    ARRIVAL,
    INF,
    NAN,
    count_rows,
    rows_moved,
    stopping_at_publication,
    write_parquet_file,
)

OUTPUT_COLUMNS = (
    "batch_id",
    "user_id",
    "item_id",
    "ts",
    "prediction_id",
    "predicted_rating",
)


class Feeds:
    """Test harness that writes files to both source directories and checks the store against the expected state."""

    def __init__(self, store: Store, folder: Path):
        self.store = store
        self.folder = folder
        self.ratings = []
        self.answers = []

    def deliver(self, ratings: list[tuple] = (), answers: list[tuple] = ()) -> "Feeds":
        for table, delivered, rows in (
            (BUFFER, self.ratings, ratings),
            (SERVED_PREDICTIONS, self.answers, answers),
        ):
            (self.folder / table.name).mkdir(exist_ok=True)
            if rows:
                write_parquet_file(
                    self.folder / table.name / f"{len(delivered):09}.parquet",
                    table,
                    rows,
                )
                delivered += rows
        return self

    def catch_up(self) -> None:
        spark = self.store.spark
        tables = (BUFFER, SERVED_PREDICTIONS)
        streams = [
            stream_parquet(spark, str(self.folder / table.name), table, 1)
            for table in tables
        ]
        start_prediction_join_stream(*streams, self.store).awaitTermination()

    def scored(self) -> list[tuple]:
        latest_by_key = {
            pred[1:4]: pred for pred in sorted(self.answers) if None not in pred[1:4]
        }
        rows = []
        for user, item, rating, ts, batch_id in self.ratings:
            prediction_id, *_, predicted = latest_by_key.get(
                (batch_id, user, item), (None, None)
            )
            rows.append(
                (
                    batch_id,
                    user,
                    item,
                    ts,
                    prediction_id,
                    finite_or_none(predicted),
                    finite_or_none(rating),
                )
            )
        return rows

    def assert_current(self) -> None:
        expected = self.scored()
        stored_metrics = {
            row.batch_id: row[1:7] for row in self.store.read(LIVE_ERRORS).collect()
        }
        assert count_rows(
            read_current_predictions(self.store), *OUTPUT_COLUMNS
        ) == Counter(row[:6] for row in expected)
        assert set(stored_metrics) == {row[0] for row in expected} | {
            pred[1] for pred in self.answers
        }
        rating_keys = {row[:3] for row in expected if None not in row[:3]}
        for batch_id, metrics in stored_metrics.items():
            rows = [row[4:] for row in expected if row[0] == batch_id]
            errors = [
                abs(predicted - rating)
                for _, predicted, rating in rows
                if None not in (predicted, rating)
            ]
            assert metrics[:4] == (
                len(rows),
                sum(prediction_id is None for prediction_id, _, _ in rows),
                sum(predicted is not None for _, predicted, _ in rows),
                sum(
                    pred[1] == batch_id and pred[1:4] not in rating_keys
                    for pred in self.answers
                ),
            )
            if errors:
                mae = fmean(errors)
                rmse = math.sqrt(fmean(error * error for error in errors))
                assert metrics[4:] == pytest.approx((mae, rmse), rel=1e-13)
            else:
                assert metrics[4:] == (None, None)


def finite_or_none(value: float | None) -> float | None:
    return value if value is not None and math.isfinite(value) else None


@pytest.fixture
def feeds(store, tmp_path) -> Feeds:
    return Feeds(store, tmp_path)


def test_superseded_outlier_prediction_does_not_affect_metrics(feeds):
    def run_and_get_status() -> str:
        feeds.catch_up()
        feeds.assert_current()
        return feeds.store.read(LIVE_ERRORS).first().status

    feeds.deliver([(1, 1, 4.0, 0, "w"), (1, 1, 3.0, 1, "w"), (2, 1, 2.0, 2, "w")])
    assert run_and_get_status() == "no_predictions"
    feeds.deliver(answers=[(5, "w", 1, 1, 1e150), (6, "w", 2, 1, 2.1)])
    assert run_and_get_status() == "degraded"
    feeds.deliver([(1, 1, 3.5, 3, "w")], [(7, "w", 1, 1, 3.5), (1, "w", 2, 1, 5.0)])
    assert run_and_get_status() == "stable"


def test_handles_out_of_order_edge_case_rows_across_restart_and_compaction(
    feeds, as_if_huge
):
    rng = random.Random(3)
    ids = [None, 1, 2, 2**40]
    batch_ids = [None, "w", "w ", ""]
    values = [None, NAN, INF, -7.0, 0.5, 3.0, 3.0, 3.3, 5.0]
    ratings = [
        (*rng.choices(ids, k=2), rng.choice(values), n % 9, rng.choice(batch_ids))
        for n in range(150)
    ]
    ratings += [(1, 1, 4.0, 0, "w")] * 75
    prediction_batch_ids = [*batch_ids, "unrated"]
    predictions = [
        (
            n,
            rng.choice(prediction_batch_ids),
            *rng.choices(ids, k=2),
            rng.choice(values),
        )
        for n in range(120)
    ]
    rng.shuffle(ratings)
    rng.shuffle(predictions)

    feeds.deliver(ratings[0::3], predictions[0::3]).deliver(
        ratings[1::3], predictions[1::3]
    )
    with stopping_at_publication(2):
        feeds.catch_up()
    feeds.catch_up()
    assert not feeds.store.read(LATE_ANSWERS).isEmpty()
    compact_late_predictions(feeds.store)
    assert count_rows(feeds.store.read(MATCHED_RATINGS), *OUTPUT_COLUMNS) == Counter(
        row[:6] for row in feeds.scored()
    )
    feeds.deliver(ratings[2::3], predictions[2::3]).catch_up()
    feeds.assert_current()


def test_late_prediction_transfers_few_rows_regardless_of_match_count(
    spark, feeds, tmp_path, either_size
):
    ratings = [(n, 1, 3.0, 0, "w") for n in range(2, 5_000)] + [
        (1, 1, 4.0, n, "w") for n in range(5_000)
    ]
    feeds.deliver(ratings, [(n, "w", n, 1, 3.5) for n in range(1, 5_000)]).catch_up()
    with rows_moved(spark, tmp_path / "log", per=ARRIVAL) as rows_transferred:
        feeds.deliver(answers=[(10**6, "w", 1, 1, 1.0)]).catch_up()
    assert 0 < rows_transferred[1] < 50
    feeds.assert_current()


def test_predictions_for_all_stored_ratings_transfer_bounded_rows_per_key(
    spark, feeds, tmp_path, as_if_huge
):
    feeds.deliver([(n, 1, 3.0, 0, "w") for n in range(1_000)]).catch_up()
    with rows_moved(spark, tmp_path / "log", per=ARRIVAL) as rows_transferred:
        feeds.deliver(answers=[(n, "w", n, 1, 3.5) for n in range(1_000)]).catch_up()
    assert rows_transferred[1] < 12 * 1_000
    feeds.assert_current()
