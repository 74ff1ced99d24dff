"""DuckDB reference SQL for the scoring queries."""

from ratingloop.queries.shared_sql import (
    AS_OF,
    IS_DEGRADED,
    EVENT_TIME,
    LATEST_PREDICTIONS,
    PERFORMANCE_STATUS,
    FINITE_RATING,
    TRAIN_RATINGS,
    error_metrics_sql,
    finite_or_null,
    nan_to_null,
)

_SCORED = (
    f"ratings_buffer LEFT JOIN {LATEST_PREDICTIONS} USING (batch_id, user_id, item_id)"
)
_STORED_PREDICTION = finite_or_null("predicted_rating")

REQUEST_PREDICTIONS = f"""
SELECT DISTINCT user_id, item_id, batch_id FROM {_SCORED}
WHERE prediction IS NULL AND user_id IS NOT NULL AND item_id IS NOT NULL AND batch_id IS NOT NULL"""

ATTACH_PREDICTIONS = f"""
SELECT batch_id, user_id, item_id, ts, rating AS actual_rating, prediction AS predicted_rating FROM {_SCORED}"""

WRITE_BACK_PREDICTIONS = f"""
SELECT user_id, item_id, rating, ts, batch_id, ingested_at,
       coalesce(prediction, predicted_rating) AS predicted_rating, prediction IS NOT NULL AS updated
FROM {_SCORED}"""

DATABASE_WRITE_BACK_PREDICTIONS = f"""
SELECT * REPLACE ({FINITE_RATING} AS rating, {_STORED_PREDICTION} AS predicted_rating) FROM ({WRITE_BACK_PREDICTIONS})"""

SCORE_BUFFER_BATCHES = f"""
SELECT batch_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(prediction) AS n_predicted, n_rows - n_predicted AS n_missing, {error_metrics_sql("prediction")},
       (mae / 0.79 - 1) * 100 AS mae_degradation_pct, (rmse / 1.02 - 1) * 100 AS rmse_degradation_pct,
       {PERFORMANCE_STATUS} AS status
FROM {_SCORED} WHERE batch_id IS NOT NULL GROUP BY batch_id"""

LOG_PERFORMANCE_ALERTS = f"""
WITH batches AS (SELECT batch_id, {error_metrics_sql("predicted_rating")} FROM ratings_buffer GROUP BY batch_id),
measured AS (
    SELECT batch_id, 'model_mae' AS feature_name, mae AS error, 0.79::DOUBLE AS expected FROM batches
    UNION ALL SELECT batch_id, 'model_rmse', rmse, 1.02 FROM batches)
SELECT (SELECT coalesce(max(id), 0) FROM drift_alerts) + row_number() OVER (ORDER BY batch_id, feature_name) AS id,
       {AS_OF} AS alert_date, feature_name, error / expected - 1 AS drift_score, 0.1::DOUBLE AS threshold,
       error > expected * 1.1 AS alert_triggered, batch_id
FROM measured WHERE batch_id IS NOT NULL AND error IS NOT NULL"""

DAILY_PREDICTION_ERROR = f"""
SELECT ({EVENT_TIME})::DATE AS day, count(*) AS n_rows, count({_STORED_PREDICTION}) AS n_predicted,
       count({_STORED_PREDICTION} - {FINITE_RATING}) AS n_evaluated, avg({_STORED_PREDICTION} - {FINITE_RATING}) AS mean_error,
       {error_metrics_sql("predicted_rating")}, coalesce({IS_DEGRADED}, false) AS degraded
FROM ratings_buffer GROUP BY 1"""

COLD_START_ERROR = f"""
SELECT batch_id, known_user, known_item, count(*) AS n_rows, count({_STORED_PREDICTION}) AS n_predicted,
       {error_metrics_sql("predicted_rating")}
FROM (SELECT *, coalesce(user_id IN (SELECT user_id FROM {TRAIN_RATINGS}), false) AS known_user,
             coalesce(item_id IN (SELECT item_id FROM {TRAIN_RATINGS}), false) AS known_item
      FROM ratings_buffer)
GROUP BY ALL"""

PRECISION_AT_10 = f"""
WITH listed AS (
    SELECT * FROM {LATEST_PREDICTIONS} WHERE prediction IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_id, user_id ORDER BY prediction DESC, item_id) <= 10),
served AS (SELECT DISTINCT batch_id, user_id, true AS has_list FROM listed),
liked AS (
    SELECT DISTINCT batch_id, user_id, item_id FROM ratings_buffer
    WHERE batch_id IS NOT NULL AND user_id IS NOT NULL AND item_id IS NOT NULL AND {FINITE_RATING} >= 4)
SELECT batch_id, count(DISTINCT user_id) AS n_users, count(DISTINCT user_id) FILTER (has_list) AS n_users_served,
       count(prediction) AS hits, hits / (10 * n_users) AS precision_at_10
FROM liked LEFT JOIN served USING (batch_id, user_id) LEFT JOIN listed USING (batch_id, user_id, item_id)
GROUP BY batch_id"""

SCORE_NAMED_BATCH = f"""
SELECT row_number() OVER (ORDER BY ts, user_id, item_id, {nan_to_null("rating")}) AS position, user_id, item_id, ts,
       {nan_to_null("rating")} AS actual_rating, prediction AS predicted_rating, abs(prediction - {FINITE_RATING}) AS abs_error
FROM {_SCORED} WHERE batch_id = 'batch_w7'"""
