import csv
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from ratingloop.config import DriftThresholds
from ratingloop.operators import drift
from ratingloop.operators.distributions import union_samples, paired_histogram
from ratingloop.plans import monitoring
from ratingloop.tables import ALERTS, BUFFER, DRIFT_HISTOGRAMS, RATINGS, RAW_RATINGS
from tests.building import (
    INF,
    NAN,
    NOW,
    count_rows,
    populate_store,
    frame,
    stopping_at_publication,
)

MIN_ONE_ROW_LIMITS = DriftThresholds(min_rows=1)


def run_drift_tests(spark, base, new, thresholds=MIN_ONE_ROW_LIMITS):
    sample_dfs = [
        frame(spark, RAW_RATINGS, [(1, 1, value) for value in values])
        for values in (base, new)
    ]
    return drift.drift_tests(
        paired_histogram(union_samples(*sample_dfs)), thresholds
    ).first()


@pytest.mark.parametrize(
    "base, new, expected",
    [
        ([1, 2, 2, 3], [2, 3, 3, 4], {"ks_statistic": 0.5}),
        (
            [1, 2],
            [2, 1, None, NAN, INF],
            {"ks_statistic": 0, "ks_pvalue": 1, "new_rows": 5, "status": "no_drift"},
        ),
        ([1] * 11 + [2] * 9, [1, 2], {"ks_statistic": 0.05, "ks_exceeded": False}),
        ([1, 2], [3, 4], {"ks_statistic": 1, "votes": 2}),
        ([2, 3, 4], [1, 3, 5], {"mean_change": 0, "std_change": 1}),
        (
            [4, 5, 3.5],
            [1],
            {
                "base_mean": 4.166667,
                "base_std": 0.763763,
                "base_median": 4,
                "std_change": None,
            },
        ),
        ([-1, 1], [-1, 2], {"mean_change": None, "mean_exceeded": True}),
        (
            [3.7] * 3,
            [3.7] * 7,
            {"std_change": None, "std_exceeded": False, "status": "no_drift"},
        ),
        ([3.7] * 3, [3.7, 3.8], {"std_change": None, "std_exceeded": True}),
        (
            [NAN],
            [1, 2],
            {"ks_statistic": None, "votes": 0, "status": "insufficient_data"},
        ),
    ],
)
def test_small_samples(spark, base, new, expected):
    result = run_drift_tests(spark, base, new)
    assert {name: result[name] for name in expected} == pytest.approx(expected)


def test_score_thresholds_are_exclusive_and_min_rows_is_inclusive(spark):
    thresholds = DriftThresholds(
        ks_statistic=0.5, mean_change=0.5, std_change=0.0, min_rows=4
    )
    assert (
        run_drift_tests(spark, [1, 2, 2, 3], [2, 3, 3, 4], thresholds).status
        == "no_drift"
    )
    assert (
        run_drift_tests(spark, [1, 2, 2, 3], [2, 3, 4], thresholds).status
        == "insufficient_data"
    )


def test_continuous_sample_statistics_match_numpy(spark, either_size):
    rng = np.random.default_rng(3)
    base = np.sort(rng.normal(1e6, 1, 700))
    new = np.sort(rng.normal(1e6 + 0.1, 1.2, 500))
    values = np.concatenate([base, new])
    expected_ks = np.abs(
        base.searchsorted(values, "right") / 700
        - new.searchsorted(values, "right") / 500
    ).max()
    result = run_drift_tests(spark, base, new)
    swapped = run_drift_tests(spark, new, base)
    assert (result.ks_statistic, result.new_std, result.new_median) == pytest.approx(
        (expected_ks, new.std(ddof=1), np.median(new)), rel=1e-9
    )
    assert (swapped.ks_statistic, swapped.ks_pvalue) == pytest.approx(
        (expected_ks, result.ks_pvalue)
    )


def test_per_batch_drift_is_independent_and_last_cumulative_step_covers_full_buffer(
    spark,
):
    base = [1.0, 2.0, 2.0, 4.0]
    batches = {"b": [2.0, 5.0, 5.0], None: [0.5, 3.0], "a": [1.0, 1.5]}
    baseline_df = frame(spark, RAW_RATINGS, [(1, 1, value) for value in base])
    buffer_df = frame(
        spark,
        BUFFER,
        [
            (1, 1, value, 0, batch_id)
            for batch_id, values in batches.items()
            for value in values
        ],
    )

    def get_scores(row) -> list[float]:
        return [row[name] for name in drift.SCORE_COLUMNS]

    single_batch = (
        drift.drift_per_batch(baseline_df, buffer_df).filter("batch_id = 'b'").first()
    )
    last_step = (
        drift.drift_per_batch(baseline_df, buffer_df, cumulative=True)
        .filter("step = 3")
        .first()
    )
    assert get_scores(single_batch) == pytest.approx(
        get_scores(run_drift_tests(spark, base, batches["b"]))
    )
    assert get_scores(last_step) == pytest.approx(
        get_scores(run_drift_tests(spark, base, sum(batches.values(), [])))
    )
    assert last_step.batch_id is None


@pytest.fixture
def drifted(store):
    ratings = [(1, 1, value, 0, "train", NOW) for value in (2.0, 3.0, 4.0)] + [
        (1, 1, 0.5, 0, "test", NOW)
    ]
    buffer = [(1, 1, value, 0) for value in (1.0, 3.0, 5.0)]
    return populate_store(
        store,
        {
            RATINGS: ratings,
            BUFFER: buffer,
            ALERTS: [(10, NOW - timedelta(days=31), "rating_mean")],
        },
    )


def test_drift_check_is_logged_once_per_date_with_notes(drifted):
    with stopping_at_publication():
        monitoring.monitor_drift(drifted, NOW, MIN_ONE_ROW_LIMITS)
    for _ in range(2):
        outcome = monitoring.monitor_drift(drifted, NOW, MIN_ONE_ROW_LIMITS)
    assert outcome.result.first().reasons == "Distribution shift, Variance change"
    assert [outcome.report[name] for name in ("base_median", "new_min", "new_max")] == [
        3.0,
        1.0,
        5.0,
    ]
    assert sorted(count_rows(drifted.read(ALERTS), "id", "alert_triggered", "notes"))[
        1:
    ] == [
        (11, True, "KS test p-value: 0.9762"),
        (12, False, "Baseline: 3.000, New: 3.000"),
        (13, True, "Baseline: 1.000, New: 2.000"),
    ]
    assert count_rows(drifted.read(DRIFT_HISTOGRAMS), "source", "share") == {
        ("Baseline", 1 / 3): 3,
        ("Buffer", 1 / 3): 3,
    }


def test_no_alerts_are_logged_on_insufficient_data(drifted):
    alerts_before = count_rows(drifted.read(ALERTS))
    assert (
        monitoring.monitor_drift(drifted, NOW).report["status"] == "insufficient_data"
    )
    assert (count_rows(drifted.read(ALERTS)), drifted.marks) == (alerts_before, {})
    assert drifted.read(DRIFT_HISTOGRAMS).count() == 6


def test_alert_log_is_exported_as_standard_csv_newest_first(
    spark, as_if_huge, tmp_path
):
    notes = 'a "quote", a comma\nand a line'
    rows = [
        (
            n,
            NOW - timedelta(seconds=n),
            "rating_mean",
            0.03125,
            0.1,
            [True, None][n % 2],
            notes,
        )
        for n in range(20)
    ]
    alerts_df = frame(spark, ALERTS, reversed(rows))
    export_dir = Path(
        monitoring.export_alert_log(
            alerts_df, tmp_path / "log", include_untriggered=True
        ).folder
    )
    exported = []
    for path in sorted(export_dir.glob("*.csv")):
        with path.open(newline="") as file:
            exported += csv.DictReader(file)
    assert [(int(row["id"]), row["status"]) for row in exported] == [
        (n, ["ALERT", "OK"][n % 2]) for n in range(20)
    ]
    assert {(row["drift_score"], row["notes"]) for row in exported} == {
        ("0.0312", notes)
    }
    assert monitoring.export_alert_log(
        alerts_df, tmp_path / "log", features=[]
    ).result.isEmpty()
