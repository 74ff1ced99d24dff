import pyarrow.parquet as pq
import pytest

from ratingloop.config import DriftThresholds, RetrainingCriteria
from ratingloop.plans import replay
from ratingloop.plans.scorers import ServedScorer
from ratingloop.tables import (
    ALERTS,
    BATCH_FEED,
    BUFFER,
    DECISIONS,
    LEDGER,
    MODEL_METRICS,
    QUARANTINE,
    RATINGS,
    SERVED_PREDICTIONS,
)
from tests.building import NOW, populate_store, frame, stopping_at_publication

MIN_ONE_ROW_CRITERIA = RetrainingCriteria(min_buffer_rows=1)
TRIGGERED_ALERT = (1, NOW, "rating_distribution_ks", 0.0975, 0.05, True)
UNTRIGGERED_ALERT = (2, NOW, "rating_mean", 0.01, 0.1, False)


@pytest.fixture
def stocked(store):
    ratings = [
        (n % 3, n % 4, 1.0 + n % 5, (n * 7) % 20, "test" if n > 14 else "train", NOW)
        for n in range(20)
    ]
    return populate_store(
        store,
        {
            RATINGS: ratings,
            BUFFER: [(1, 1, 5.0, None, "batch_w1")],
            ALERTS: [TRIGGERED_ALERT],
        },
    )


def test_replay_merges_buffer_on_retraining_trigger_and_resumes_without_reloading(
    spark, store
):
    populate_store(
        store,
        {RATINGS: [(1, 1, rating, 0, "train", NOW) for rating in (2.0, 4.0, None)]},
    )
    feed_df = frame(
        spark,
        BATCH_FEED,
        [(2, 1, 1, 5.0, 0), (2, 1, 2, 5.0, 0), (2, 1, 3, 7.0, 0), (9, 1, 1, 1.0, 0)],
    )
    buffer_df = frame(
        spark,
        BUFFER,
        [
            (1, 1, 2.0, 0, "batch_w1"),
            (1, 1, 4.0, 0, "batch_w1"),
            (1, 1, 1.0, 0, "batch_w2"),
        ],
    )
    scorer = ServedScorer(
        frame(spark, SERVED_PREDICTIONS, [(1, "batch_w2", 1, 1, 3.0)])
    )

    def run_replay():
        weekly_feed = replay.build_weekly_feed(feed_df, buffer_df, 3)
        return replay.replay_weeks(
            store,
            weekly_feed,
            scorer,
            NOW,
            DriftThresholds(min_rows=2),
            MIN_ONE_ROW_CRITERIA,
            weeks=3,
        )

    with stopping_at_publication(9):
        run_replay()
    outcome = run_replay()
    assert sorted(outcome.result.collect()) == [
        (1, 2, None, None, 2, 2, 0.0, False, False),
        (2, 2, 2.0, 2.0, 4, 2, 0.5, True, True),
        (3, 0, None, None, 0, 6, None, False, False),
    ]
    assert [week["degraded"] for week in outcome.report["weeks"]] == [
        False,
        True,
        False,
    ]
    decisions = [row.decision for row in sorted(store.read(DECISIONS).collect())]
    assert decisions == ["no_action", "trigger_mock", "no_action"]
    assert [
        store.read(table).count() for table in (RATINGS, LEDGER, QUARANTINE, ALERTS)
    ] == [7, 2, 1, 6]
