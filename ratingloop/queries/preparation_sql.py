"""DuckDB reference SQL for the data preparation queries."""

from ratingloop.queries.shared_sql import (
    AS_OF,
    EVENT_TIME,
    FINITE_RATING,
    TRAIN_RATINGS,
    IS_VALID_RATING,
    drift_tests_sql,
    finite_or_null,
    nan_to_null,
)

_HISTORY = (
    f"(SELECT user_id, item_id, {nan_to_null('rating')} AS rating, ts FROM raw_ratings)"
)
_VALID_HISTORY = f"(SELECT * FROM raw_ratings WHERE {IS_VALID_RATING})"
_NUMBERED_HISTORY = f"""(
    SELECT *, row_number() OVER (ORDER BY ts, user_id, item_id, rating) AS place, count(*) OVER () AS n
    FROM {_HISTORY})"""
_NEWEST_FIRST = "ORDER BY ts DESC, user_id DESC, item_id DESC, rating DESC"

# `kinds` encodes each file's column types: integer (i), decimal (d) or text (t).
_FILES = """(VALUES
    ('ratings.csv', true, 'userId,movieId,rating,timestamp', 'iidi'),
    ('movies.csv', true, 'movieId,title,genres', 'itt'),
    ('genome-scores.csv', true, 'movieId,tagId,relevance', 'iid'),
    ('genome-tags.csv', true, 'tagId,tag', 'it'),
    ('tags.csv', false, 'userId,movieId,tag,timestamp', 'iiti'),
    ('links.csv', false, 'movieId,link', 'it')) files(file_name, required, header, kinds)"""

_LINES = rf"""(
    WITH split AS (
        SELECT *, line IN ('', header) AS skipped,
               regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') AS closed,
               [nullif(CASE WHEN piece LIKE '"%' THEN replace(piece[2:-2], '""', '"') ELSE piece END, '')
                FOR piece IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)] AS fields
        FROM raw_csv_lines JOIN {_FILES} USING (file_name))
    SELECT *, closed AND len(fields) = len(kinds) AND list_bool_and([
               fields[place] IS NULL OR CASE kinds[place]
                   WHEN 'i' THEN regexp_full_match(fields[place], '[+-]?[0-9]+')
                                 AND TRY_CAST(fields[place] AS BIGINT) IS NOT NULL
                   WHEN 'd' THEN regexp_full_match(fields[place], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                   ELSE true END
               FOR place IN range(1, len(kinds) + 1)]) AS well_formed
    FROM split)"""

LOAD_RAW_FILES = f"""
SELECT file_name, files.required, count(line_id) > 0 AS present,
       count(*) FILTER (NOT skipped AND well_formed) AS loaded_lines,
       count(*) FILTER (NOT skipped AND NOT well_formed) AS rejected_lines,
       count(*) FILTER (skipped) AS skipped_lines
FROM {_FILES} LEFT JOIN {_LINES} USING (file_name)
GROUP BY ALL"""

READ_RATINGS_CSV = f"""
SELECT line_id, well_formed, kept[1]::BIGINT AS user_id, kept[2]::BIGINT AS item_id,
       kept[3]::DOUBLE AS rating, kept[4]::BIGINT AS ts
FROM (SELECT *, CASE WHEN well_formed THEN fields END AS kept FROM {_LINES})
WHERE file_name = 'ratings.csv' AND NOT skipped"""

READ_MOVIES_CSV = f"""
SELECT line_id, well_formed, kept[1]::BIGINT AS item_id, kept[2] AS title, kept[3] AS genres,
       CASE WHEN well_formed THEN len(list_distinct(
           [genre FOR genre IN string_split(coalesce(kept[3], ''), '|') IF genre <> '']))::INT END AS n_genres
FROM (SELECT *, CASE WHEN well_formed THEN fields END AS kept FROM {_LINES})
WHERE file_name = 'movies.csv' AND NOT skipped"""

EXPLORE_RATINGS = f"""
WITH totals AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL) AS n_incomplete,
           count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
           count(DISTINCT (user_id, item_id)) FILTER (user_id IS NOT NULL AND item_id IS NOT NULL) AS n_pairs,
           1 - n_pairs / nullif(n_users * n_items, 0) AS sparsity,
           min({FINITE_RATING}) AS min_rating, max({FINITE_RATING}) AS max_rating, avg({FINITE_RATING}) AS mean_rating
    FROM {_HISTORY}),
top_user AS (
    SELECT user_id AS top_user_id, count(*) AS top_user_rows FROM raw_ratings
    WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1),
top_item AS (
    SELECT item_id AS top_item_id, count(*) AS top_item_rows FROM raw_ratings
    WHERE item_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1)
SELECT *, (SELECT title FROM movies WHERE item_id = top_item_id) AS top_item_title
FROM totals POSITIONAL JOIN top_user POSITIONAL JOIN top_item"""

ACTIVITY_DISTRIBUTION = """
WITH ids AS (
    SELECT 'user' AS entity, user_id AS id, count(*) AS n_ratings FROM raw_ratings GROUP BY user_id
    UNION ALL SELECT 'movie', item_id, count(*) FROM raw_ratings GROUP BY item_id)
SELECT entity, n_ratings, count(*) AS n_ids, min(id) AS lowest_id,
       sum(count(*)) OVER up_to / sum(count(*)) OVER whole AS cumulative_id_share,
       sum(sum(n_ratings)) OVER up_to / sum(sum(n_ratings)) OVER whole AS cumulative_row_share
FROM ids WHERE id IS NOT NULL GROUP BY entity, n_ratings
WINDOW whole AS (PARTITION BY entity), up_to AS (PARTITION BY entity ORDER BY n_ratings)"""

RATINGS_OVER_TIME = f"""
SELECT date_trunc('month', {EVENT_TIME})::DATE AS month, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, avg({FINITE_RATING}) AS mean_rating
FROM raw_ratings GROUP BY 1"""

CLEAN_RATINGS = f"""
SELECT user_id, item_id, max(rating) AS rating, ts, count(*) AS n_copies,
       {EVENT_TIME} AS rated_at, ({EVENT_TIME})::DATE AS rated_on
FROM {_VALID_HISTORY} GROUP BY user_id, item_id, ts"""

FILTER_LOW_ACTIVITY = f"""
SELECT *, count(*) OVER (PARTITION BY user_id) AS user_rows, count(*) OVER (PARTITION BY item_id) AS item_rows
FROM {_VALID_HISTORY} QUALIFY user_rows >= 20 AND item_rows >= 10"""

ACTIVITY_CORE = f"""
WITH RECURSIVE passes AS (
    SELECT *, 20::BIGINT AS user_rows, 10::BIGINT AS item_rows, false AS settled FROM {_VALID_HISTORY}
    UNION ALL
    SELECT *, bool_and(user_rows >= 20 AND item_rows >= 10) OVER () FROM (
        SELECT user_id, item_id, rating, ts,
               count(*) OVER (PARTITION BY user_id) AS user_rows, count(*) OVER (PARTITION BY item_id) AS item_rows
        FROM passes WHERE NOT settled AND passes.user_rows >= 20 AND passes.item_rows >= 10))
SELECT * EXCLUDE (settled) FROM passes WHERE settled"""

PREPARE_RATING_SETS = f"""
SELECT user_id, item_id, rating, ts,
       CASE WHEN row_number() OVER by_time <= floor(0.7::DOUBLE * count(*) OVER ()) THEN 'train'
            WHEN row_number() OVER by_time <= floor(0.9::DOUBLE * count(*) OVER ()) THEN 'test'
            ELSE 'buffer' END AS portion
FROM ({CLEAN_RATINGS}) WINDOW by_time AS (ORDER BY ts, user_id, item_id)"""

EXTRACT_RECENT_SAMPLE = f"""
SELECT row_number() OVER ({_NEWEST_FIRST}) AS recency_rank, * FROM {_HISTORY} QUALIFY recency_rank <= 1000000"""

SAMPLE_FIDELITY = f"""
WITH ranked AS (SELECT *, row_number() OVER ({_NEWEST_FIRST}) AS place FROM {_VALID_HISTORY}),
sizes AS (
    SELECT unnest(['full', 'newest_million', 'newest_4_percent']) AS grp, unnest([n, 1000000, n // 25]) AS size
    FROM (SELECT count(*) AS n FROM ranked)),
members AS (SELECT grp, true AS is_new, rating, ts FROM sizes JOIN ranked ON place <= size),
samples AS (SELECT * FROM members UNION ALL SELECT grp, false, rating, ts FROM sizes, ranked),
spans AS (SELECT grp, min(ts) AS first_ts, max(ts) AS last_ts FROM members GROUP BY grp)
SELECT grp AS sample_name, coalesce(new_rows, 0) AS n_rows, first_ts, last_ts,
       new_mean AS mean_rating, ks_statistic AS ks_to_full
FROM sizes LEFT JOIN spans USING (grp) LEFT JOIN {drift_tests_sql("SELECT * FROM samples")} USING (grp)"""

SPLIT_BUFFER_BATCHES = f"""
SELECT user_id, item_id, rating, ts, 'batch_w' || least((place - 1) // (n // 5) + 1, 5) AS batch_id
FROM {_NUMBERED_HISTORY}"""

INITIAL_LOAD = f"""
SELECT user_id, item_id, rating, ts,
       CASE WHEN place <= floor(0.7::DOUBLE * n) THEN 'train' ELSE 'test' END AS data_split, {AS_OF} AS loaded_at
FROM {_NUMBERED_HISTORY}"""

DATABASE_LOAD_AND_READ = f"SELECT * FROM {TRAIN_RATINGS}"

BUILD_STORE_FROM_CSV = f"""
WITH cleaned AS (
    SELECT user_id, item_id, max(rating) AS rating, ts FROM ({READ_RATINGS_CSV}) WHERE {IS_VALID_RATING} GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY ts, user_id, item_id) AS place, count(*) OVER () AS n,
           floor(0.9::DOUBLE * n)::BIGINT AS n_stored
    FROM cleaned)
SELECT user_id, item_id, rating, ts,
       CASE WHEN place <= floor(0.7::DOUBLE * n_stored) THEN 'train' WHEN place <= n_stored THEN 'test'
            ELSE 'batch_w' || least((place - n_stored - 1) // ((n - n_stored) // 5) + 1, 5) END AS destination
FROM numbered"""

DATABASE_LOAD_MOVIES_AND_BUFFER = f"""
SELECT 'movies' AS table_name, item_id, title, genres FROM movies
UNION ALL BY NAME
SELECT 'ratings_buffer' AS table_name,
       * REPLACE ({FINITE_RATING} AS rating, {finite_or_null("predicted_rating")} AS predicted_rating)
FROM ratings_buffer"""
