"""Jobs for drift monitoring and alert log export."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame

from ratingloop.config import DRIFT_FEATURES, TRAIN, DriftThresholds
from ratingloop.execution import run_concurrently, create_local_df, checkpoint_aggregate
from ratingloop.functions.times import timestamp_literal
from ratingloop.operators import drift, profiles
from ratingloop.operators.alerts import readable_log
from ratingloop.operators.cleaning import select_split
from ratingloop.operators.distributions import union_samples, paired_histogram
from ratingloop.plans.audit import append_to_log, last_id
from ratingloop.plans.outcome import Outcome, finish_job
from ratingloop.plans.summaries import has_summaries, summarise
from ratingloop.sources.csv import read_csv, write_csv
from ratingloop.sources.outputs import Output
from ratingloop.sources.parquet import WriteResult
from ratingloop.sources.store import StoreTransaction, Store
from ratingloop.tables import ALERTS, BUFFER, DRIFT_HISTOGRAMS, RATINGS


def rating_histogram(ratings: DataFrame, buffer: DataFrame) -> DataFrame:
    """Build the paired rating histogram of the train split (the baseline) and the entire buffer."""
    return paired_histogram(
        union_samples(
            select_split(ratings, TRAIN).select("rating"), buffer.select("rating")
        )
    )


@dataclass(frozen=True)
class DriftCheck:
    """The single-row ``drift_tests`` result for a whole histogram, computed once and held as a dict and a DataFrame."""

    figures: dict[str, Any]
    tests: DataFrame
    limits: DriftThresholds

    @classmethod
    def of(cls, histogram: DataFrame, thresholds: DriftThresholds) -> "DriftCheck":
        tests_df = drift.drift_tests(histogram, thresholds)
        metrics = tests_df.first().asDict()
        return cls(
            metrics,
            create_local_df(histogram.sparkSession, [metrics], tests_df.schema),
            thresholds,
        )

    @property
    def has_verdict(self) -> bool:
        return self.figures["status"] != drift.INSUFFICIENT_DATA

    @cached_property
    def alerts(self) -> DataFrame:
        return drift.build_drift_alerts(self.tests, self.limits)

    def log(self, txn: StoreTransaction, as_of: datetime) -> None:
        """Append the three drift test results to the alert log."""
        alerts_df = self.alerts.withColumn(
            "alert_date", timestamp_literal(as_of)
        ).select(ALERTS.columns)
        append_to_log(txn, ALERTS, alerts_df, last_id(txn, ALERTS))


def monitor_drift(
    store: Store, as_of: datetime, thresholds: DriftThresholds = DriftThresholds()
) -> Outcome:
    """Compare the buffer with the training baseline and log the three drift test results, once per ``as_of``.

    The report profiles both samples, and their relative frequencies overwrite the ``drift_histograms`` table.
    No alerts are logged if there is insufficient data. Precomputed summaries are used if the store has them.
    """
    use_summaries = has_summaries(store)
    histogram, _ = checkpoint_aggregate(
        summarise(store).result
        if use_summaries
        else rating_histogram(*map(store.read, (RATINGS, BUFFER)))
    )
    idempotency_key = f"drift_check/{as_of.isoformat()}"

    def run_and_log_check() -> DriftCheck:
        check = DriftCheck.of(histogram, thresholds)
        if check.has_verdict and idempotency_key not in txn.marks:
            check.log(txn, as_of)
            txn.marks[idempotency_key] = check.figures["votes"]
        return check

    def write_histograms() -> WriteResult:
        frequencies_df = profiles.value_shares(histogram).withColumn(
            "checked_at", timestamp_literal(as_of)
        )
        return txn.replace(DRIFT_HISTOGRAMS, frequencies_df)

    with store.change() as txn:
        check, write_result = run_concurrently(
            store.spark, run_and_log_check, write_histograms
        )
    return finish_job(
        "monitor_drift",
        drift.summarise_drift_tests(check.tests),
        **check.figures,
        value_shares=write_result.path,
        alerts_triggered=store.marks.get(idempotency_key, 0),
    )


def export_alert_log(
    alerts: DataFrame,
    target: str,
    features: Sequence[str] = DRIFT_FEATURES,
    include_untriggered: bool = False,
) -> Outcome:
    """Export the log to ``alerts`` as CSV, newest first in file name order. The result is read back from the files."""
    output = Output(alerts.sparkSession, target, "alerts")
    log_df = readable_log(alerts, features, include_untriggered)
    write_csv(log_df, output.draft())
    outcome = finish_job("export_alert_log", log_df, features=list(features)).published(
        output
    )
    return replace(
        outcome, result=read_csv(alerts.sparkSession, output.folder, log_df.schema)
    )
