"""DuckDB SQL fragments shared by the reference queries."""

AS_OF = "TIMESTAMP '2024-01-31'"
IS_VALID_RATING = "user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 0.5 AND 5.0"
TS_IN_RANGE = "ts BETWEEN -62135596800 AND 253402300799"
EVENT_TIME = f"CASE WHEN {TS_IN_RANGE} THEN make_timestamp(ts * 1000000) END"
TRAIN_RATINGS = "(SELECT * FROM ratings WHERE data_split = 'train')"


def finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def nan_to_null(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def rounded_percent(numerator: str, denominator: str, decimals: int) -> str:
    """Return SQL for a rounded percentage, using integer arithmetic for exact half-up rounding."""
    scale = 10**decimals
    return f"(({200 * scale} * {numerator} + {denominator}) // nullif(2 * {denominator}, 0))::DOUBLE / {scale}"


def error_metrics_sql(prediction_col: str) -> str:
    error = f"({finite_or_null(prediction_col)} - {finite_or_null('rating')})"
    return f"avg(abs({error})) AS mae, sqrt(avg({error} * {error})) AS rmse"


FINITE_RATING = finite_or_null("rating")
IS_DEGRADED = "(mae > 0.79::DOUBLE * 1.1 OR rmse > 1.02::DOUBLE * 1.1)"
PERFORMANCE_STATUS = f"CASE WHEN mae IS NULL THEN 'no_predictions' WHEN {IS_DEGRADED} THEN 'degraded' ELSE 'stable' END"

LATEST_PREDICTIONS = f"""(
    SELECT batch_id, user_id, item_id, {finite_or_null("predicted_rating")} AS prediction
    FROM served_predictions
    QUALIFY row_number() OVER (PARTITION BY batch_id, user_id, item_id ORDER BY prediction_id DESC) = 1)"""

VALIDATED_FEED = f"""(
    SELECT file_no, user_id, item_id, rating, ts, 'batch_w' || file_no AS batch_id,
           coalesce({IS_VALID_RATING} AND (feed.batch_id IS NULL OR feed.batch_id = 'batch_w' || file_no), false) AS ok
    FROM batch_feed feed)"""

PENDING_FILES = """(
    SELECT file_no FROM range(1, 9) expected(file_no)
    WHERE NOT EXISTS (SELECT 1 FROM ratings_buffer WHERE batch_id = 'batch_w' || file_no))"""

MOVIE_GENRES = """(
    SELECT DISTINCT * FROM (SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> '')"""


def drift_tests_sql(samples_sql: str) -> str:
    """Return SQL for the KS, mean and standard deviation drift tests per ``grp``.

    ``samples_sql`` must be a query with the columns ``grp``, ``is_new`` and ``rating``.
    """
    return f"""(
    WITH numbers AS (SELECT grp, is_new, {FINITE_RATING} AS x FROM ({samples_sql})),
    gaps AS (
        SELECT *, abs(
            count(x) FILTER (NOT is_new) OVER up_to / nullif(count(x) FILTER (NOT is_new) OVER whole, 0)
            - count(x) FILTER (is_new) OVER up_to / nullif(count(x) FILTER (is_new) OVER whole, 0)) AS gap
        FROM numbers WINDOW whole AS (PARTITION BY grp), up_to AS (PARTITION BY grp ORDER BY x)),
    sides AS (
        SELECT grp, max(gap) AS ks_statistic,
               count(*) FILTER (NOT is_new) AS base_rows, count(*) FILTER (is_new) AS new_rows,
               count(x) FILTER (NOT is_new) AS n_base, count(x) FILTER (is_new) AS n_new,
               avg(x) FILTER (NOT is_new) AS base_mean, avg(x) FILTER (is_new) AS new_mean,
               stddev_samp(x) FILTER (NOT is_new) AS base_std, stddev_samp(x) FILTER (is_new) AS new_std
        FROM gaps GROUP BY grp),
    scores AS (
        SELECT *, abs(new_mean - base_mean) / nullif(abs(base_mean), 0) AS mean_change,
               abs(new_std - base_std) / nullif(base_std, 0) AS std_change,
               sqrt(n_base * n_new / nullif(n_base + n_new, 0)) AS root
        FROM sides),
    flags AS (
        SELECT *, coalesce(ks_statistic > 0.05, false) AS ks_flag,
               coalesce(mean_change > 0.10 OR (base_mean = 0 AND new_mean <> 0), false) AS mean_flag,
               coalesce(std_change > 0.15 OR (base_std = 0 AND new_std <> 0), false) AS std_flag,
               (root + 0.12 + 0.11 / root) * ks_statistic AS scaled
        FROM scores)
    SELECT *, ks_flag::INT + mean_flag::INT + std_flag::INT AS votes,
           new_rows >= 10000 AND ks_statistic IS NOT NULL AS enough,
           CASE WHEN scaled < 0.2 THEN 1 WHEN scaled >= 0.2 THEN least(1, greatest(0, list_sum(
               [2 * pow(-1, k - 1) * exp(-2 * k * k * scaled * scaled) FOR k IN range(1, 101)])))
           END AS ks_pvalue
    FROM flags)"""


def buffer_drift_sql(buffer_table: str = "ratings_buffer") -> str:
    return drift_tests_sql(
        f"SELECT 0 AS grp, false AS is_new, rating FROM {TRAIN_RATINGS} UNION ALL SELECT 0, true, rating FROM {buffer_table}"
    )


BUFFER_ALERTS = f"""(
    SELECT new_rows, enough, unnest([1, 2, 3]) AS place,
           unnest(['rating_distribution_ks', 'rating_mean', 'rating_std']) AS feature_name,
           unnest([ks_statistic, mean_change, std_change]) AS drift_score,
           unnest([0.05, 0.10, 0.15]::DOUBLE[]) AS threshold,
           unnest([ks_flag, mean_flag, std_flag]) AS alert_triggered
    FROM {buffer_drift_sql()})"""
