"""DuckDB reference SQL for the data quality queries."""

from ratingloop.queries.shared_sql import (
    EVENT_TIME,
    FINITE_RATING,
    nan_to_null,
    rounded_percent,
)

_STAGE_TABLES = ("raw_ratings", "batch_feed", "ratings", "ratings_buffer")
_STORED_RATINGS = """(
    SELECT 'ratings' AS table_name, user_id, item_id, rating, ts, data_split AS label FROM ratings
    UNION ALL SELECT 'ratings_buffer', user_id, item_id, rating, ts, batch_id FROM ratings_buffer)"""

CHECK_PAYLOAD_SCHEMAS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, column_name, expected_family,
       CASE WHEN column_type SIMILAR TO '.*INT(EGER)?' THEN 'integer'
            WHEN column_type IN ('FLOAT', 'DOUBLE') THEN 'float'
            WHEN column_type = 'VARCHAR' THEN 'string'
            WHEN column_type LIKE 'TIMESTAMP%' THEN 'datetime'
            WHEN column_type IS NOT NULL THEN 'other' END AS actual_family,
       CASE WHEN actual_family IS NULL THEN 'missing' WHEN expected_family IS NULL THEN 'unexpected'
            WHEN actual_family = expected_family THEN 'ok' ELSE 'wrong_type' END AS status
FROM (DESCRIBE {table}) FULL JOIN (VALUES
    ('user_id', 'integer'), ('item_id', 'integer'), ('rating', 'float'), ('ts', 'integer'),
    ('batch_id', 'string'), ('ingested_at', 'datetime')) payload(column_name, expected_family) USING (column_name)"""
    for table in ("batch_feed", "raw_ratings", "ratings_buffer")
)

NULL_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
       count({nan_to_null(column)}) AS filled_rows, total_rows - filled_rows AS missing_rows,
       missing_rows = 0 AS complete
FROM {table}"""
    for table in _STAGE_TABLES
    for column in ("user_id", "item_id", "rating", "ts")
)

RATING_RANGE_CHECK = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, count(*) AS n_rated,
       min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating,
       count(*) FILTER (rating < 0.5) AS n_below, count(*) FILTER (rating > 5) AS n_above,
       count(*) FILTER (rating BETWEEN 0.5 AND 5 AND 2 * rating <> floor(2 * rating)) AS n_off_step,
       n_below = 0 AND n_above = 0 AS in_range
FROM {table} WHERE isfinite(rating)""" for table in _STAGE_TABLES)

VALIDATE_STORED_RATINGS = f"""
SELECT *, concat_ws(',',
           CASE WHEN user_id IS NULL THEN 'null_user_id' END,
           CASE WHEN item_id IS NULL THEN 'null_item_id' END,
           CASE WHEN rating IS NULL THEN 'null_rating' END,
           CASE WHEN ts IS NULL THEN 'null_ts' END,
           CASE WHEN rating < 0.5 OR rating > 5 THEN 'rating_out_of_range' END,
           CASE WHEN table_name = 'ratings' AND label NOT IN ('train', 'test') THEN 'bad_split' END) AS reasons
FROM (SELECT * REPLACE ({nan_to_null("rating")} AS rating) FROM {_STORED_RATINGS})
WHERE reasons <> ''"""

DUPLICATE_RATING_KEYS = f"""
SELECT user_id, item_id, ts, count(*) AS n_rows, count(DISTINCT {FINITE_RATING}) AS n_ratings,
       count(DISTINCT batch_id) AS n_batches, count(DISTINCT ingested_at) AS n_loads
FROM ratings_buffer GROUP BY ALL HAVING n_rows > 1"""

ORPHAN_RATINGS = f"SELECT * FROM {_STORED_RATINGS} ANTI JOIN movies USING (item_id)"

CHECK_SPLIT_COUNTS = f"""
SELECT grouping(data_split) = 1 AS is_total, data_split, count(*) AS n_rows,
       {rounded_percent("n_rows", "(SELECT count(*) FROM ratings)", 1)} AS pct,
       min({FINITE_RATING}) AS min_rating, max({FINITE_RATING}) AS max_rating,
       avg({FINITE_RATING}) AS mean_rating, stddev_samp({FINITE_RATING}) AS std_rating
FROM ratings GROUP BY ROLLUP (data_split)"""

TEMPORAL_CONTINUITY = f"""
WITH train AS (SELECT {EVENT_TIME} AS time FROM ratings WHERE data_split = 'train'),
test AS (SELECT {EVENT_TIME} AS time FROM ratings WHERE data_split = 'test')
SELECT *, late_train_rows + early_test_rows = 0 AS in_order FROM (SELECT
    (SELECT min(time) FROM train) AS train_earliest, (SELECT max(time) FROM train) AS train_latest,
    (SELECT min(time) FROM test) AS test_earliest, (SELECT max(time) FROM test) AS test_latest,
    (SELECT count(*) FROM train WHERE time > (SELECT min(time) FROM test)) AS late_train_rows,
    (SELECT count(*) FROM test WHERE time < (SELECT max(time) FROM train)) AS early_test_rows)"""

_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS records FROM {table}"
    for table in (
        "ratings",
        "ratings_buffer",
        "movies",
        "ingestion_metadata",
        "model_metrics",
        "drift_alerts",
    )
)
TABLE_COUNTS = f"SELECT *, row_number() OVER (ORDER BY records DESC, table_name)::INT AS size_rank FROM ({_ROW_COUNTS})"
