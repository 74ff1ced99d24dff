"""DuckDB reference SQL defining the expected results of the ingestion queries."""

from ratingloop.queries.shared_sql import (
    AS_OF,
    LATEST_PREDICTIONS,
    PENDING_FILES,
    PERFORMANCE_STATUS,
    FINITE_RATING,
    VALIDATED_FEED,
    error_metrics_sql,
    rounded_percent,
)

INGEST_NEXT_BATCH = f"""
WITH next AS (SELECT 'batch_w' || min(file_no) AS batch_id FROM {PENDING_FILES}),
counted AS (
    SELECT batch_id, count(*) FILTER (ok) AS records_ingested, count(*) FILTER (NOT ok) AS records_rejected,
           CASE WHEN batch_id IS NULL THEN 'nothing_to_do' WHEN count(ok) = 0 THEN 'missing_file'
                ELSE 'success' END AS status
    FROM next LEFT JOIN {VALIDATED_FEED} USING (batch_id) GROUP BY batch_id)
SELECT status, batch_id, records_ingested, records_rejected,
       CASE WHEN status <> 'success' THEN NULL
            WHEN batch_id IN (SELECT batch_id FROM ingestion_metadata) THEN 'updated'
            ELSE 'inserted' END AS ledger_action,
       (SELECT count(*) FROM ratings_buffer) + records_ingested AS total_records,
       (SELECT count(DISTINCT batch_id) FROM ratings_buffer) + (records_ingested > 0)::INT AS num_batches
FROM counted"""

INGEST_AND_SCORE = f"""
WITH scored AS (
    SELECT file_no, batch_id, ok, rating, CASE WHEN ok THEN prediction END AS prediction
    FROM {VALIDATED_FEED} JOIN {PENDING_FILES} USING (file_no)
    LEFT JOIN {LATEST_PREDICTIONS} USING (batch_id, user_id, item_id)),
loads AS (
    SELECT file_no, batch_id, count(*) FILTER (ok) AS records_ingested, count(prediction) AS n_predicted,
           {error_metrics_sql("prediction")}
    FROM scored GROUP BY ALL)
SELECT batch_id, records_ingested,
       (SELECT count(*) FROM ratings_buffer) + sum(records_ingested) OVER (ORDER BY file_no)::BIGINT AS buffer_rows,
       n_predicted, mae, rmse, {PERFORMANCE_STATUS} AS status
FROM loads"""

RELOAD_FAILED_BATCHES = f"""
WITH handled AS (
    SELECT batch_id, CASE WHEN count(ok) > 0 THEN 'reloaded' ELSE 'dropped' END AS outcome,
           (SELECT count(*) FROM ratings_buffer stored WHERE stored.batch_id = ledger.batch_id) AS rows_removed,
           count(*) FILTER (ok) AS rows_loaded, count(*) FILTER (NOT ok) AS rows_rejected
    FROM ingestion_metadata ledger LEFT JOIN {VALIDATED_FEED} USING (batch_id)
    WHERE status IN ('failed', 'in_progress') GROUP BY batch_id)
SELECT *, (SELECT count(*) FROM ratings_buffer) + sum(rows_loaded - rows_removed) OVER ()::BIGINT AS buffer_rows_after
FROM handled"""

UPSERT_INGESTION_LEDGER = f"""
WITH entries AS (SELECT file_no, 'batch_w' || file_no AS batch_id, count(*) AS n FROM batch_feed GROUP BY file_no)
SELECT * FROM ingestion_metadata ANTI JOIN entries USING (batch_id)
UNION ALL
SELECT id, batch_id, {AS_OF}, n, 'completed', notes FROM ingestion_metadata JOIN entries USING (batch_id)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM ingestion_metadata) + row_number() OVER (ORDER BY file_no),
       batch_id, {AS_OF}, n, 'completed', 'Weekly batch ' || file_no || ' ingested successfully'
FROM entries ANTI JOIN ingestion_metadata USING (batch_id)"""

MERGE_BUFFER_INTO_RATINGS = f"""
SELECT * FROM ratings UNION ALL SELECT user_id, item_id, rating, ts, 'train', {AS_OF} FROM ratings_buffer"""

RECONCILE_BATCHES = """
SELECT batch_id, coalesce(n, 0) AS buffer_rows, record_count AS ledger_count, status AS ledger_status,
       buffer_rows - record_count AS difference,
       CASE WHEN id IS NULL THEN 'not_in_ledger' WHEN n IS NULL THEN 'not_in_buffer'
            WHEN record_count IS NULL THEN 'no_count' WHEN difference = 0 THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM (SELECT batch_id, count(*) AS n FROM ratings_buffer GROUP BY 1) FULL JOIN ingestion_metadata USING (batch_id)"""

INGESTION_HISTORY = """
SELECT batch_id, position, ingestion_date, record_count, status, elapsed_seconds,
       record_count / nullif(elapsed_seconds, 0) AS records_per_second,
       coalesce(ingestion_date > TIMESTAMP '2024-01-24', false) AS recent
FROM (SELECT *, row_number() OVER by_time AS position,
             (epoch_us(ingestion_date) - lag(epoch_us(ingestion_date)) OVER by_time) / 1e6 AS elapsed_seconds
      FROM ingestion_metadata WINDOW by_time AS (ORDER BY ingestion_date, id))"""

INGESTION_TOTALS = """
SELECT count(*) AS n_batches, count(*) FILTER (status = 'completed') AS n_completed,
       count(*) FILTER (status = 'failed') AS n_failed, count(*) FILTER (status = 'in_progress') AS n_in_progress,
       (sum(record_count) FILTER (status = 'completed'))::BIGINT AS total_ingested,
       n_completed / nullif(n_batches, 0) AS success_rate
FROM ingestion_metadata"""

BATCH_STATISTICS = f"""
SELECT batch_id, count(*) AS ratings_count, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       avg({FINITE_RATING}) AS avg_rating, stddev_samp({FINITE_RATING}) AS std_rating,
       min(ts) AS earliest_ts, max(ts) AS latest_ts, min(ingested_at) AS first_ingested_at
FROM ratings_buffer GROUP BY batch_id"""

BUFFER_GROWTH = f"""
SELECT *, {rounded_percent("records", "grand_total", 1)} AS pct
FROM (SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS position, count(*) AS records,
             sum(count(*)) OVER (ORDER BY batch_id)::BIGINT AS running_total,
             sum(count(*)) OVER ()::BIGINT AS grand_total
      FROM ratings_buffer GROUP BY batch_id)"""

BUFFER_FRESHNESS = f"""
SELECT is_total, batch_id, latest_ingestion,
       CASE WHEN age IS NULL THEN 'no_data' WHEN age < 3600 THEN 'fresh' WHEN age < 86400 THEN 'warning'
            ELSE 'stale' END AS state,
       CASE WHEN age < 0 THEN 0 WHEN age < 3600 THEN age // 60 WHEN age < 86400 THEN age // 3600
            ELSE age // 86400 END AS age_value,
       CASE WHEN age < 3600 THEN 'minutes' WHEN age < 86400 THEN 'hours' WHEN age >= 86400 THEN 'days' END AS age_unit
FROM (SELECT grouping(batch_id) = 1 AS is_total, batch_id, max(ingested_at) AS latest_ingestion,
             (epoch_us({AS_OF}) - epoch_us(latest_ingestion)) // 1000000 AS age
      FROM ratings_buffer GROUP BY ROLLUP (batch_id))"""

CLEAR_BUFFER = """
SELECT batch_id, count(*) AS rows_removed,
       coalesce(batch_id IN (SELECT batch_id FROM ingestion_metadata), false) AS in_ledger,
       0::BIGINT AS buffer_rows_after, (SELECT count(*) FROM ratings) AS ratings_rows_after
FROM ratings_buffer GROUP BY batch_id"""

DATABASE_INGEST_BATCHES = f"""
WITH loads AS (SELECT file_no, batch_id, count(*) FILTER (ok) AS n FROM {VALIDATED_FEED} GROUP BY ALL)
SELECT *, 'unchanged' AS action,
       (SELECT count(*) FROM ratings_buffer stored WHERE stored.batch_id = ledger.batch_id) AS buffer_rows
FROM ingestion_metadata ledger ANTI JOIN loads USING (batch_id)
UNION ALL
SELECT id, batch_id, {AS_OF}, n, 'completed', notes, 'updated', n FROM ingestion_metadata JOIN loads USING (batch_id)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM ingestion_metadata) + row_number() OVER (ORDER BY file_no),
       batch_id, {AS_OF}, n, 'completed', 'Weekly batch ' || file_no || ' ingested successfully', 'inserted', n
FROM loads ANTI JOIN ingestion_metadata USING (batch_id)"""
