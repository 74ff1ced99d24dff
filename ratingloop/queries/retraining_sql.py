"""DuckDB reference SQL for the retraining queries. For fitted models, only count-based outputs are covered."""

from ratingloop.queries.shared_sql import (
    AS_OF,
    LATEST_PREDICTIONS,
    PENDING_FILES,
    FINITE_RATING,
    VALIDATED_FEED,
    TRAIN_RATINGS,
    IS_VALID_RATING,
    buffer_drift_sql,
    error_metrics_sql,
    nan_to_null,
)

_RECENT_ALERTS = (
    "(SELECT * FROM drift_alerts WHERE alert_date > TIMESTAMP '2024-01-24')"
)

MONITORING_CYCLE = f"""
WITH arrived AS (SELECT rating FROM {VALIDATED_FEED} JOIN {PENDING_FILES} USING (file_no) WHERE ok),
grown AS (SELECT rating FROM ratings_buffer UNION ALL SELECT rating FROM arrived)
SELECT *, new_triggered + earlier_triggered > 0 AND buffer_size >= 50000 AS retrain FROM (
    SELECT (SELECT count(*) FROM arrived) AS records_ingested, new_rows AS buffer_size,
           CASE WHEN enough THEN ks_statistic END AS ks_statistic,
           CASE WHEN enough THEN mean_change END AS mean_change,
           CASE WHEN enough THEN std_change END AS std_change,
           CASE WHEN enough THEN votes ELSE 0 END::BIGINT AS new_triggered,
           (SELECT count(*) FROM {_RECENT_ALERTS} WHERE alert_triggered) AS earlier_triggered
    FROM {buffer_drift_sql("grown")})"""

TRIGGER_RETRAINING = f"""
WITH evidence AS (
    SELECT count(*) AS recent_alerts, count(*) FILTER (alert_triggered) AS triggered_alerts,
           (SELECT count(*) FROM ratings_buffer) AS buffer_size
    FROM {_RECENT_ALERTS}),
judged AS (
    SELECT *, concat_ws(',', CASE WHEN recent_alerts = 0 THEN 'no_recent_checks' END,
                        CASE WHEN triggered_alerts = 0 THEN 'no_triggered_alerts' END,
                        CASE WHEN buffer_size < 50000 THEN 'buffer_too_small' END) AS failed_criteria
    FROM evidence),
cause AS (SELECT * FROM {_RECENT_ALERTS} WHERE alert_triggered ORDER BY alert_date DESC, id DESC LIMIT 1)
SELECT (SELECT coalesce(max(id), 0) + 1 FROM retraining_decisions) AS id, {AS_OF} AS decision_date,
       CASE WHEN failed_criteria = '' THEN 'trigger_actual' ELSE 'no_action' END AS decision,
       CASE WHEN failed_criteria = '' THEN 'drift_detected' ELSE 'criteria_not_met' END AS reason, judged.*,
       CASE WHEN failed_criteria = '' THEN {nan_to_null("drift_score")} END AS drift_score,
       CASE WHEN failed_criteria = '' THEN feature_name END AS feature_name
FROM judged POSITIONAL JOIN cause"""

RETRAINING_BACKTEST = f"""
SELECT t::DATE AS day, recent_alerts, triggered_alerts, buffer_size,
       triggered_alerts >= 1 AND buffer_size >= 50000 AS would_retrain, quick_alerts > 0 AS quick_check
FROM generate_series(TIMESTAMP '2023-12-03', {AS_OF}, INTERVAL 1 DAY) days(t),
LATERAL (SELECT count(*) AS recent_alerts, count(*) FILTER (alert_triggered) AS triggered_alerts
         FROM drift_alerts WHERE alert_date > t - INTERVAL 168 HOUR AND alert_date <= t),
LATERAL (SELECT count(*) AS quick_alerts
         FROM drift_alerts WHERE alert_triggered AND alert_date > t - INTERVAL 24 HOUR AND alert_date <= t),
LATERAL (SELECT count(*) AS buffer_size FROM ratings_buffer WHERE ingested_at <= t)"""

_DATASETS = {
    "train": TRAIN_RATINGS,
    "buffer": "ratings_buffer",
    "test": "(SELECT * FROM ratings WHERE data_split = 'test')",
    "combined": f"(SELECT * FROM {TRAIN_RATINGS} UNION ALL BY NAME SELECT * FROM ratings_buffer)",
}

EXPORT_TRAINING_SETS = " UNION ALL ".join(f"""
SELECT '{name}' AS set_name, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items, min(ts) AS first_ts, max(ts) AS last_ts, sum({FINITE_RATING}) AS rating_sum
FROM {rows}""" for name, rows in _DATASETS.items())

_BIAS_ITERATION_CTES = "".join(
    f""",
items_{iteration} AS MATERIALIZED (
    SELECT item_id, count(*) AS n_rows, sum(excess - bias) / (10 + count(*)) AS bias
    FROM centred JOIN users_{iteration - 1} USING (user_id) GROUP BY item_id),
users_{iteration} AS MATERIALIZED (
    SELECT user_id, count(*) AS n_rows, sum(excess - bias) / (15 + count(*)) AS bias
    FROM centred JOIN items_{iteration} USING (item_id) GROUP BY user_id)"""
    for iteration in range(1, 11)
)

BIAS_BASELINE_MODEL = f"""
WITH centred AS MATERIALIZED (SELECT *, rating - avg(rating) OVER () AS excess FROM {TRAIN_RATINGS} WHERE {IS_VALID_RATING}),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM centred){_BIAS_ITERATION_CTES}
SELECT *, (SELECT avg(rating) FROM centred) AS global_mean FROM (
    SELECT 'user' AS entity, user_id AS entity_id, n_rows, bias FROM users_10
    UNION ALL SELECT 'movie', item_id, n_rows, bias FROM items_10)"""

_VALID_TRAIN = f"(SELECT user_id, item_id, rating, ts FROM {TRAIN_RATINGS} WHERE {IS_VALID_RATING})"
_VALID_BUFFER = (
    f"(SELECT user_id, item_id, rating, ts FROM ratings_buffer WHERE {IS_VALID_RATING})"
)
_VALID_TEST = f"(SELECT * FROM {_DATASETS['test']} WHERE {IS_VALID_RATING})"
_VALID_COMBINED = f"({_VALID_TRAIN} UNION ALL {_VALID_BUFFER})"


def _seen_in_training_sql(train_sql: str) -> str:
    condition = f"user_id IN (SELECT user_id FROM {train_sql}) AND item_id IN (SELECT item_id FROM {train_sql})"
    return f"coalesce({condition}, false)"


def _temporal_split_sql(rows: str, fraction: float) -> list[str]:
    """Return two subqueries: the oldest ``fraction`` of ``rows`` and the remainder."""
    row_number = "row_number() OVER (ORDER BY ts, user_id, item_id, rating)"
    cutoff = f"floor({fraction}::DOUBLE * count(*) OVER ())"
    return [
        f"(SELECT * FROM {rows} QUALIFY {row_number} {op} {cutoff})"
        for op in ("<=", ">")
    ]


TRAINING_RUN_SIZES = f"""
SELECT (SELECT coalesce(max(id), 0) + 1 FROM model_metrics) AS id,
       (SELECT count(*) FROM {_VALID_COMBINED}) AS data_size,
       count(*) AS test_rows, count(*) FILTER ({_seen_in_training_sql(_VALID_COMBINED)}) AS scored_rows
FROM {_VALID_TEST}"""

_FIT_ROWS, _HOLDOUT = _temporal_split_sql(_VALID_TRAIN, 0.8)

TUNING_SIZES = f"""
SELECT factors, penalty, (SELECT count(*) FROM {_FIT_ROWS}) AS fit_rows,
       (SELECT count(*) FROM {_HOLDOUT} WHERE {_seen_in_training_sql(_FIT_ROWS)}) AS scored_rows
FROM unnest([10, 100]) choices(factors), unnest([0.02, 0.1, 0.3]::DOUBLE[]) strengths(penalty)"""

_OLDER_BUFFER, _NEWEST_BUFFER = _temporal_split_sql(_VALID_BUFFER, 0.7)

COMPARISON_SIZES = " UNION ALL ".join(
    f"""
SELECT '{model}' AS model, (SELECT count(*) FROM {train_sql}) AS train_rows,
       count(*) FILTER ({_seen_in_training_sql(train_sql)}) AS covered_rows,
       count(*) FILTER ({_seen_in_training_sql(_VALID_TRAIN)}) AS compared_rows
FROM {_NEWEST_BUFFER}"""
    for model, train_sql in {
        "current": _VALID_TRAIN,
        "retrained": f"({_VALID_TRAIN} UNION ALL {_OLDER_BUFFER})",
    }.items()
)

COLD_BUFFER_PAIRS = f"""
SELECT DISTINCT user_id, item_id, NOT {_seen_in_training_sql(_VALID_TRAIN)} AS cold_start
FROM ratings_buffer WHERE user_id IS NOT NULL AND item_id IS NOT NULL"""

COLD_TEST_PAIRS = f"SELECT DISTINCT user_id, item_id, NOT {_seen_in_training_sql(_VALID_TRAIN)} AS cold_start FROM {_VALID_TEST}"

MODEL_COVERAGE = f"""
SELECT batch_id, count(*) AS n_rows, count(*) FILTER ({_seen_in_training_sql(_VALID_TRAIN)}) AS n_predicted
FROM ratings_buffer WHERE batch_id IS NOT NULL GROUP BY batch_id"""

WEEKLY_LOADS = f"""
WITH weeks AS (SELECT week::INT AS week, 'batch_w' || week AS batch_id FROM range(1, 9) numbers(week)),
offered AS (
    SELECT batch_id, user_id, item_id, rating FROM {VALIDATED_FEED} WHERE ok
    UNION ALL
    SELECT batch_id, user_id, item_id, rating FROM ratings_buffer
    WHERE {IS_VALID_RATING} AND batch_id NOT IN (SELECT batch_id FROM {VALIDATED_FEED}))
SELECT week, count(rating) AS records_ingested, {error_metrics_sql("prediction")}
FROM weeks LEFT JOIN offered USING (batch_id) LEFT JOIN {LATEST_PREDICTIONS} USING (batch_id, user_id, item_id)
GROUP BY week"""

TRAINED_ENTITIES = f"""
SELECT entity, entity_id, count(*) AS n_rows, sum(sum(rating)) OVER () / sum(count(*)) OVER () AS global_mean
FROM (SELECT unnest(['user', 'movie']) AS entity, unnest([user_id, item_id]) AS entity_id, rating
      FROM {TRAIN_RATINGS} WHERE {IS_VALID_RATING})
GROUP BY entity, entity_id"""
