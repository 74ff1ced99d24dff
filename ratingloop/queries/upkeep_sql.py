"""DuckDB reference SQL for the expected output of the maintenance queries."""

from ratingloop.queries.scoring_sql import ATTACH_PREDICTIONS
from ratingloop.queries.shared_sql import IS_VALID_RATING, nan_to_null
from ratingloop.tables import BUFFER, DOUBLE, MOVIES, RATINGS, SERVED_PREDICTIONS

MAINTAIN_STORE = "\nUNION ALL".join(
    f"""
SELECT '{table.name}' AS table_name, '{column.name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_missing, count(value) AS n_distinct,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT {nan_to_null(column.name) if column.dataType == DOUBLE else column.name} AS value, count(*) AS n
      FROM {table.name} GROUP BY value)"""
    for table in (RATINGS, BUFFER, SERVED_PREDICTIONS, MOVIES)
    for column in table.schema
)

ATTACH_PREDICTIONS_IN_BUCKETS = ATTACH_PREDICTIONS

UNIQUE_RATINGS_IN_BUCKETS = f"""
SELECT user_id, item_id, max(rating) AS rating, ts, count(*) AS n_copies FROM ratings WHERE {IS_VALID_RATING} GROUP BY ALL"""
