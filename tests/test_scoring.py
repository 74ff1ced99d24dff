import json
from pathlib import Path

import pytest

from ratingloop.errors import JobError
from ratingloop.operators import scoring as operators
from ratingloop.plans import scoring
from ratingloop.plans.scorers import ServedScorer
from ratingloop.sources.service import read_served_predictions
from ratingloop.tables import ALERTS, BATCH_STATUS, BUFFER, SERVED_PREDICTIONS
from tests.building import (
    NAN,
    NOW,
    count_rows,
    populate_store,
    frame,
    stopping_at_publication,
)

BUFFER_ROWS = [
    (1, 1, 4.0, 0, "a", NOW, None),
    (1, 2, 5.0, 0, "a", NOW, 1.0),
    (1, 3, 3.5, 0, "a", NOW, 3.0),
    (1, 1, 1.0, 0, "b", NOW, None),
    (1, 1, 1.0, 0, "quiet", NOW, 2.0),
]
PREDICTION_ROWS = [
    (1, "a", 1, 1, 1.0),
    (2, "a", 1, 1, 3.5),
    (3, "a", 1, 2, 4.0),
    (4, "a", 1, 3, 3.5),
    (5, "a", 1, 3, NAN),
]


@pytest.fixture
def scorer(spark, store):
    populate_store(store, {BUFFER: BUFFER_ROWS})
    return ServedScorer(
        frame(spark, SERVED_PREDICTIONS, [*PREDICTION_ROWS, (6, "b", 1, 1, 6.0)])
    )


def test_error_metrics_cover_predicted_rows_and_degradation_signals_retraining(
    store, scorer
):
    outcome = scoring.score_batches(store, scorer)
    batch_a, batch_b, unscored_batch = sorted(outcome.result.collect())
    assert (batch_a.n_predicted, batch_a.n_missing, batch_a.mae, batch_a.rmse) == (
        2,
        1,
        0.75,
        pytest.approx(0.790569),
    )
    assert [batch.status for batch in (batch_a, batch_b, unscored_batch)] == [
        "stable",
        "degraded",
        "no_predictions",
    ]
    assert outcome.report == {
        "rows_updated": 3,
        "degraded_batches": ["b"],
        "retraining_needed": True,
    }
    assert count_rows(
        store.read(BATCH_STATUS).filter("status = 'degraded'"), "batch_id"
    ) == {("b",): 1}


def test_write_back_falls_back_to_existing_values_and_skips_batches_without_predictions(
    store, scorer
):
    with stopping_at_publication():
        scoring.write_back_predictions(store, scorer)
    assert count_rows(store.read(BUFFER)) == dict.fromkeys(BUFFER_ROWS, 1)
    for _ in range(2):
        assert scoring.write_back_predictions(store, scorer).report == {
            "rows_updated": {"a": 2, "b": 1}
        }
        saved_rows = store.read(BUFFER).orderBy("batch_id", "item_id").collect()
        assert [row.predicted_rating for row in saved_rows] == [3.5, 4.0, 3.0, 6.0, 2.0]
    assert "quiet" not in {
        row.batch_id
        for row in store.spark.read.parquet(f"{store.root}/{BUFFER.name}/*").collect()
    }


def test_scores_only_the_requested_batch(store, scorer):
    assert count_rows(scoring.score_batches(store, scorer, "b").result, "batch_id") == {
        ("b",): 1
    }
    assert count_rows(store.read(BUFFER).filter("batch_id = 'a'")) == dict.fromkeys(
        BUFFER_ROWS[:3], 1
    )
    assert scoring.score_batches(store, scorer, "unknown").result.isEmpty()
    assert count_rows(
        store.read(BATCH_STATUS).filter("status = 'degraded'"), "batch_id"
    ) == {("b",): 1}
    with pytest.raises(JobError, match="empty"):
        scoring.score_batches(store, scorer, "")


def test_score_named_batch_lists_rows_in_time_order_and_reports_metrics(store, scorer):
    for _ in range(2):
        outcome = scoring.score_named_batch(store, scorer, "a")
    expected_rows = [
        (1, 1, 1, 0, 4.0, 3.5, 0.5),
        (2, 1, 2, 0, 5.0, 4.0, 1.0),
        (3, 1, 3, 0, 3.5, None, None),
    ]
    assert sorted(outcome.result.collect()) == expected_rows
    metric_names = (
        "n_rows",
        "n_users",
        "n_items",
        "mean_rating",
        "mae",
        "retraining_needed",
    )
    metrics = [outcome.report[name] for name in metric_names]
    assert metrics == [3, 1, 3, 12.5 / 3, 0.75, False]
    assert count_rows(store.read(BUFFER), "predicted_rating") == {
        (value,): 1 for value in (3.5, 4.0, 3.0, None, 2.0)
    }
    assert (
        store.spark.read.parquet(f"{store.root}/{BUFFER.name}/*").columns
        == BUFFER.columns
    )
    assert scoring.score_named_batch(store, scorer, "unknown").result.isEmpty()
    with pytest.raises(JobError, match="empty"):
        scoring.score_named_batch(store, scorer, None)


def test_degradation_threshold_is_ten_percent(spark):
    buffer_df = frame(
        spark,
        BUFFER,
        [(1, 1, 3.0, 0, "a", NOW, 3.86), (1, 1, 3.0, 86_400, "a", NOW, 2.13)],
    )
    assert [
        day.degraded for day in sorted(operators.daily_error(buffer_df).collect())
    ] == [False, True]


def test_performance_alerts_are_logged_once_and_include_batch_id(store):
    populate_store(store, {BUFFER: BUFFER_ROWS[3:], ALERTS: [(40, NOW)]})
    assert [
        scoring.log_performance_alerts(store, NOW).result.count() for _ in range(2)
    ] == [2, 0]
    assert sorted(count_rows(store.read(ALERTS), "id", "alert_triggered", "notes"))[
        1:
    ] == [
        (41, True, "Batch: quiet, mae: 1.0000"),
        (42, False, "Batch: quiet, rmse: 1.0000"),
    ]


def test_prediction_requests_and_responses_round_trip_as_json(
    spark, store, scorer, tmp_path
):
    requests_dir = Path(
        scoring.request_predictions(store, scorer.answers, tmp_path / "requests").folder
    )
    lines = [
        line
        for path in requests_dir.glob("part-*.json")
        for line in path.read_text().splitlines()
    ]
    requests = sorted(map(json.loads, lines), key=str)
    assert requests == [
        {"userId": 1, "movieId": 1, "batch_id": "quiet"},
        {"userId": 1, "movieId": 3, "batch_id": "a"},
    ]

    responses = [
        request | {"prediction_id": 10 + n, "predicted_rating": 3.0}
        for n, request in enumerate(requests)
    ]
    (tmp_path / "answers.json").write_text("\n".join(map(json.dumps, responses)))
    predictions_df = scorer.answers.unionByName(
        read_served_predictions(spark, tmp_path / "answers.json")
    )
    assert operators.find_pending_requests(store.read(BUFFER), predictions_df).isEmpty()
