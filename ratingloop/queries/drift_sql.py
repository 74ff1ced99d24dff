"""DuckDB reference SQL defining the expected results of the drift queries."""

from ratingloop.queries.shared_sql import (
    AS_OF,
    BUFFER_ALERTS,
    MOVIE_GENRES,
    FINITE_RATING,
    VALIDATED_FEED,
    TRAIN_RATINGS,
    buffer_drift_sql,
    drift_tests_sql,
    nan_to_null,
    rounded_percent,
)

_SOURCES = {"Baseline": TRAIN_RATINGS, "Buffer": "ratings_buffer"}
_BATCH_STEPS = """(
    SELECT batch_id, row_number() OVER (ORDER BY min(ingested_at), batch_id) AS step
    FROM ratings_buffer GROUP BY batch_id)"""


def _status_sql(min_votes: int) -> str:
    return f"CASE WHEN NOT enough THEN 'insufficient_data' WHEN votes >= {min_votes} THEN 'drift' ELSE 'no_drift' END"


def _drift_per_step_sql(join_condition: str) -> str:
    samples_sql = f"""
        SELECT step AS grp, false AS is_new, rating FROM {TRAIN_RATINGS}, {_BATCH_STEPS}
        UNION ALL
        SELECT tested.step, true, rating
        FROM ratings_buffer stored JOIN {_BATCH_STEPS} own ON stored.batch_id IS NOT DISTINCT FROM own.batch_id
        JOIN {_BATCH_STEPS} tested ON {join_condition}"""
    return f"{drift_tests_sql(samples_sql)} JOIN {_BATCH_STEPS} ON step = grp"


MONITOR_DRIFT = f"""
SELECT {_status_sql(1)} AS status, base_rows, new_rows,
       CASE WHEN enough THEN ks_statistic END AS ks_statistic, CASE WHEN enough THEN ks_pvalue END AS ks_pvalue,
       CASE WHEN enough THEN mean_change END AS mean_change, CASE WHEN enough THEN std_change END AS std_change,
       CASE WHEN enough THEN concat_ws(', ',
           CASE WHEN ks_flag THEN 'Distribution shift' END, CASE WHEN mean_flag THEN 'Mean change' END,
           CASE WHEN std_flag THEN 'Variance change' END) END AS reasons
FROM {buffer_drift_sql()}"""

LOG_DRIFT_CHECK = f"""
SELECT id, alert_date, feature_name, {nan_to_null("drift_score")} AS drift_score,
       {nan_to_null("threshold")} AS threshold, alert_triggered
FROM drift_alerts
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM drift_alerts) + place, {AS_OF},
       feature_name, drift_score, threshold, alert_triggered
FROM {BUFFER_ALERTS} WHERE enough"""

RATING_PROFILES = " UNION ALL ".join(
    f"""
SELECT '{source}' AS source, count(*) AS n_rows, count(x) AS n_rated, avg(x) AS mean_rating,
       stddev_samp(x) AS std_rating, min(x) AS min_rating, max(x) AS max_rating, median(x) AS median_rating
FROM (SELECT {FINITE_RATING} AS x FROM {table})""" for source, table in _SOURCES.items()
)

_VALUE_COUNTS = " UNION ALL ".join(
    f"SELECT '{source}' AS source, {nan_to_null('rating')} AS rating, count(*) AS n_rows FROM {table} GROUP BY 2"
    for source, table in _SOURCES.items()
)

RATING_HISTOGRAMS = f"""
SELECT *, CASE WHEN rating IS NOT NULL THEN n_rows / sum(n_rows) FILTER (rating IS NOT NULL) OVER whole END AS share,
       {rounded_percent("n_rows", "sum(n_rows) OVER whole", 2)} AS pct_of_rows
FROM ({_VALUE_COUNTS}) WINDOW whole AS (PARTITION BY source)"""

HISTOGRAM_DIFFERENCE = f"""
WITH counts AS ({_VALUE_COUNTS})
SELECT base.rating, base.n_rows AS baseline_count, coalesce(new.n_rows, 0) AS buffer_count,
       baseline_count - buffer_count AS difference
FROM counts base LEFT JOIN counts new ON new.source = 'Buffer' AND new.rating = base.rating
WHERE base.source = 'Baseline'"""

DRIFT_PROGRESSION = f"""
SELECT step, batch_id, new_rows AS cumulative_rows, ks_statistic, mean_change, std_change, {_status_sql(1)} AS status
FROM {_drift_per_step_sql("own.step <= tested.step")}"""

DRIFT_VOTE_PER_BATCH = f"""
SELECT batch_id, new_rows AS n_rows, ks_statistic, mean_change, std_change, votes, {_status_sql(2)} AS status
FROM {_drift_per_step_sql("own.step = tested.step")}"""

_GENRE_SAMPLES = f"""
    SELECT genre AS grp, false AS is_new, rating FROM {TRAIN_RATINGS} JOIN {MOVIE_GENRES} USING (item_id)
    UNION ALL SELECT genre, true, rating FROM ratings_buffer JOIN {MOVIE_GENRES} USING (item_id)"""

DRIFT_BY_GENRE = f"""
SELECT grp AS genre, base_rows, new_rows, ks_statistic, mean_change, std_change, {_status_sql(1)} AS status
FROM {drift_tests_sql(_GENRE_SAMPLES)}"""

_EVENT_SAMPLES = """
    SELECT event_type AS grp, ts >= TIMESTAMP '2024-01-22' AS is_new, value AS rating
    FROM events WHERE ts IS NOT NULL AND isfinite(value)"""

CONTINUOUS_VALUE_DRIFT = f"""
SELECT grp AS event_type, n_base, n_new, ks_statistic, ks_pvalue, ks_flag AS drift
FROM {drift_tests_sql(_EVENT_SAMPLES)}"""

_FINISHED_BATCH_ROWS = """ratings_buffer ANTI JOIN (
    SELECT batch_id FROM ingestion_metadata WHERE status IN ('failed', 'in_progress')) USING (batch_id)"""
_CYCLE_STEP_SAMPLES = f"""
    SELECT unnest([1, 2, 3, 4]) AS grp, false AS is_new, rating FROM {TRAIN_RATINGS}
    UNION ALL SELECT 1, true, rating FROM ratings_buffer
    UNION ALL SELECT unnest([2, 3, 4]), unnest([true, false, false]), rating FROM {_FINISHED_BATCH_ROWS}
    UNION ALL SELECT 4, true, rating FROM {VALIDATED_FEED} WHERE ok"""

DRIFT_FROM_SUMMARIES = f"""
SELECT step, change, coalesce(base_rows, 0) AS base_rows, coalesce(new_rows, 0) AS new_rows,
       if(enough, ks_statistic, NULL) AS ks_statistic, if(enough, mean_change, NULL) AS mean_change,
       if(enough, std_change, NULL) AS std_change, if(grp IS NULL, 'insufficient_data', {_status_sql(1)}) AS status
FROM (VALUES (1, 'start'), (2, 'drop'), (3, 'merge'), (4, 'load')) steps(step, change)
LEFT JOIN {drift_tests_sql(_CYCLE_STEP_SAMPLES)} ON grp = step"""

_MOVIE_SAMPLES = f"""
    SELECT item_id AS grp, false AS is_new, rating FROM {TRAIN_RATINGS}
    UNION ALL SELECT item_id, true, rating FROM ratings_buffer"""

STATISTIC_PER_MOVIE = f"""
SELECT grp AS item_id, n_base, n_new, ks_statistic FROM {drift_tests_sql(_MOVIE_SAMPLES)}
WHERE grp IS NOT NULL AND n_base > 0 AND n_new > 0"""
