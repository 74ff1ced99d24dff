"""DuckDB reference SQL for the expected output of the streaming jobs once all input is processed."""

from ratingloop.queries.dashboard_sql import LATEST_DRIFT_PER_FEATURE
from ratingloop.queries.shared_sql import (
    BUFFER_ALERTS,
    EVENT_TIME,
    LATEST_PREDICTIONS,
    PERFORMANCE_STATUS,
    VALIDATED_FEED,
    IS_VALID_RATING,
    error_metrics_sql,
    finite_or_null,
)

STREAM_INGEST_BATCHES = f"""
SELECT batch_id, count(*) FILTER (ok) AS record_count, count(*) FILTER (NOT ok) AS rejected_count,
       min(ts) FILTER (ok) AS first_ts, max(ts) FILTER (ok) AS last_ts, sum(rating) FILTER (ok) AS rating_sum,
       'completed' AS status
FROM {VALIDATED_FEED} GROUP BY batch_id"""

STREAM_SCORE_BATCHES = f"""
SELECT batch_id, count(*) AS n_rows, count(prediction) AS n_predicted, {error_metrics_sql("prediction")}, {PERFORMANCE_STATUS} AS status
FROM {VALIDATED_FEED} LEFT JOIN {LATEST_PREDICTIONS} USING (batch_id, user_id, item_id)
WHERE ok GROUP BY batch_id"""

STREAM_UNIQUE_RATINGS = f"""
SELECT user_id, item_id, max(rating) AS rating, ts, count(*) AS n_copies, min(file_no) AS first_file_no
FROM batch_feed WHERE {IS_VALID_RATING} GROUP BY user_id, item_id, ts"""

STREAM_DRIFT_MONITOR = f"""
SELECT feature_name, new_rows, CASE WHEN enough THEN drift_score END AS drift_score, threshold,
       enough AND alert_triggered AS alert_triggered
FROM {BUFFER_ALERTS}"""

STREAM_DAILY_RATINGS = f"""
SELECT ({EVENT_TIME})::DATE AS day, count(*) AS n_rows, count(*) FILTER ({IS_VALID_RATING}) AS n_valid,
       avg(rating) FILTER ({IS_VALID_RATING}) AS mean_rating
FROM batch_feed GROUP BY 1"""

STREAM_ALERT_STATUS = f"""
SELECT feature_name, n_checks, n_triggered, max_score, id AS latest_id, alert_date AS latest_date,
       drift_score AS latest_score, alert_triggered AS latest_triggered
FROM ({LATEST_DRIFT_PER_FEATURE}) JOIN (
    SELECT feature_name, count(*) AS n_checks, count(*) FILTER (alert_triggered) AS n_triggered,
           max({finite_or_null("drift_score")}) AS max_score
    FROM drift_alerts GROUP BY feature_name) USING (feature_name)"""

STREAM_SCORE_LATE_ANSWERS = f"""
WITH latest AS (
    SELECT *, count(*) OVER request AS n_answers FROM served_predictions
    WINDOW request AS (PARTITION BY batch_id, user_id, item_id)
    QUALIFY prediction_id = max(prediction_id) OVER request),
measured AS (
    SELECT batch_id, count(rated) AS n_rows, count(rated) FILTER (prediction_id IS NULL) AS n_waiting,
           count({finite_or_null("predicted_rating")}) FILTER (rated) AS n_predicted,
           coalesce(sum(n_answers) FILTER (rated IS NULL), 0)::BIGINT AS unmatched_answers, {error_metrics_sql("predicted_rating")}
    FROM (SELECT batch_id, user_id, item_id, rating, true AS rated FROM ratings_buffer)
    FULL JOIN latest USING (batch_id, user_id, item_id) GROUP BY batch_id)
SELECT *, {PERFORMANCE_STATUS} AS status FROM measured"""
