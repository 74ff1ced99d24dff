"""DuckDB reference SQL defining the expected results of the dashboard queries."""

from ratingloop.queries.shared_sql import TRAIN_RATINGS, finite_or_null, nan_to_null

_ALERTS = f"""(
    SELECT * REPLACE ({nan_to_null("drift_score")} AS drift_score, {nan_to_null("threshold")} AS threshold)
    FROM drift_alerts)"""
_SCORE = finite_or_null("drift_score")

DASHBOARD_OVERVIEW = f"""
WITH volumes AS (
    SELECT (SELECT count(*) FROM {TRAIN_RATINGS}) AS baseline_count, count(*) AS buffer_count,
           count(DISTINCT batch_id) AS batch_count, max(ingested_at) AS latest_ingestion,
           (SELECT count(*) FROM drift_alerts WHERE alert_triggered) AS triggered_alerts
    FROM ratings_buffer),
newest AS (SELECT * FROM {_ALERTS} WHERE alert_triggered ORDER BY alert_date DESC, id DESC LIMIT 1)
SELECT baseline_count, buffer_count, baseline_count + buffer_count AS total_count, batch_count,
       coalesce((SELECT max(batch_id) FROM ratings_buffer WHERE ingested_at = latest_ingestion), 'N/A')
           AS latest_batch,
       latest_ingestion, triggered_alerts,
       CASE WHEN triggered_alerts > 0 THEN 'drift_detected' ELSE 'healthy' END AS health,
       alert_date, feature_name AS alert_feature, drift_score AS alert_score, threshold AS alert_threshold
FROM volumes POSITIONAL JOIN newest"""

ALERT_SUMMARY = f"""
SELECT count(*) AS total_checks, count(*) FILTER (alert_triggered) AS triggered,
       max({_SCORE}) AS max_drift_score, max(alert_date) AS latest_check,
       count(*) FILTER (alert_triggered AND alert_date > TIMESTAMP '2024-01-30') AS triggered_last_day,
       triggered_last_day > 0 AS retraining_needed
FROM drift_alerts"""

RECENT_ALERTS = f"""
SELECT row_number() OVER (ORDER BY alert_date DESC, id DESC) AS position,
       feature_name, id, alert_date, drift_score, threshold, alert_triggered
FROM {_ALERTS} WHERE alert_date > TIMESTAMP '2024-01-24'"""

LATEST_DRIFT_PER_FEATURE = f"""
SELECT feature_name, id, alert_date, drift_score, threshold, alert_triggered
FROM {_ALERTS} WHERE feature_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feature_name ORDER BY alert_date DESC, id DESC) = 1"""

DRIFT_SERIES = f"""
SELECT feature_name, row_number() OVER (PARTITION BY feature_name ORDER BY alert_date, id) AS position,
       id, alert_date, drift_score, threshold, alert_triggered
FROM {_ALERTS} WHERE feature_name IS NOT NULL AND alert_date IS NOT NULL"""

DAILY_DRIFT_TREND = f"""
SELECT alert_date::DATE AS day, feature_name, count(*) AS n_checks, avg({_SCORE}) AS avg_drift_score,
       bool_or(alert_triggered) AS any_alerts
FROM drift_alerts GROUP BY ALL"""

EXPORT_ALERT_LOG = f"""
SELECT id, strftime(alert_date, '%Y-%m-%d %H:%M') AS alert_date, feature_name,
       printf('%.4f', drift_score)::DOUBLE AS drift_score, printf('%.4f', threshold)::DOUBLE AS threshold,
       'ALERT' AS status, notes
FROM {_ALERTS}
WHERE alert_triggered AND feature_name IN ('rating_distribution_ks', 'rating_mean', 'rating_std')"""

ARCHIVE_OLD_ALERTS = f"""
SELECT *, CASE WHEN alert_date < TIMESTAMP '2024-01-01' THEN 'archive' ELSE 'live' END AS location FROM {_ALERTS}"""

DECISION_SUMMARY = """
SELECT count(*) AS total_decisions, count(*) FILTER (decision ILIKE '%trigger%') AS triggered,
       count(*) FILTER (decision = 'trigger_failed') AS failed, count(*) FILTER (decision = 'no_action') AS no_action
FROM retraining_decisions"""

DECISION_HISTORY = f"""
SELECT row_number() OVER (ORDER BY decision_date DESC, id DESC) AS position, id,
       strftime(decision_date, '%Y-%m-%d %H:%M') AS date_text, decision, reason,
       coalesce(printf('%,d', buffer_size), 'N/A') AS buffer_text,
       coalesce(printf('%.4f', {_SCORE}), 'N/A') AS score_text, notes
FROM retraining_decisions"""

_RUNS = f"""(
    SELECT id, model_version, training_date, {finite_or_null("rmse")} AS rmse, {finite_or_null("mae")} AS mae,
           {finite_or_null("precision_at_10")} AS precision_at_10
    FROM model_metrics)"""

MODEL_HISTORY = f"""
SELECT id, model_version, training_date, rmse, lag(rmse) OVER by_time AS prev_rmse, rmse - prev_rmse AS rmse_change,
       min(rmse) OVER (by_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_earlier_rmse,
       coalesce(rmse < coalesce(best_earlier_rmse, 'inf'), false) AS promoted
FROM {_RUNS} WINDOW by_time AS (ORDER BY training_date, id)"""

BEST_MODEL = f"SELECT * EXCLUDE (training_date) FROM {_RUNS} ORDER BY rmse, id LIMIT 1"
