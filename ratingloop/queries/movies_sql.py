"""DuckDB reference SQL for the movie catalogue queries."""

from ratingloop.queries.shared_sql import (
    MOVIE_GENRES,
    FINITE_RATING,
    TRAIN_RATINGS,
    IS_VALID_RATING,
)

POPULAR_MOVIES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, item_id)::INT AS rank, item_id, title, genres,
       count(*) AS num_ratings, round(avg({FINITE_RATING})::DECIMAL(30, 12), 2)::DOUBLE AS avg_rating
FROM {TRAIN_RATINGS} JOIN movies USING (item_id) GROUP BY item_id, title, genres QUALIFY rank <= 10"""

TOP_GENRES = """
SELECT row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS rank, genre, count(*) AS movie_count
FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM movies)
WHERE genre <> '' GROUP BY genre QUALIFY rank <= 10"""

SEARCH_MOVIES = """
SELECT 'title' AS search_name, * FROM movies WHERE contains(lower(title), 'harbor')
UNION ALL
SELECT 'genre', * FROM movies WHERE list_has_any(string_split(lower(genres), '|'), ['heist', 'folk tale'])
UNION ALL
SELECT 'both', * FROM movies
WHERE contains(lower(title), 'étoile') AND list_contains(string_split(lower(genres), '|'), 'melodrama')"""

GENRE_MULTI_HOT = f"""
WITH vocabulary AS (SELECT DISTINCT genre FROM {MOVIE_GENRES})
SELECT movies.item_id,
       coalesce(string_agg((listed.genre IS NOT NULL)::INT, '' ORDER BY vocabulary.genre)
                FILTER (vocabulary.genre IS NOT NULL), '') AS flags,
       count(listed.genre)::INT AS n_genres
FROM movies LEFT JOIN vocabulary ON true
LEFT JOIN {MOVIE_GENRES} listed ON listed.item_id = movies.item_id AND listed.genre = vocabulary.genre
GROUP BY movies.item_id"""

CONTENT_SCORES = f"""
WITH cells AS (SELECT item_id, tag_id, avg(relevance) AS x FROM genome_scores WHERE isfinite(relevance) GROUP BY ALL),
tastes AS (
    SELECT user_id, tag_id, sum(rating * x) AS y FROM {TRAIN_RATINGS} JOIN cells USING (item_id)
    WHERE rating BETWEEN 0.5 AND 5 GROUP BY ALL),
movie_lengths AS (SELECT item_id, sqrt(sum(x * x)) AS movie_length FROM cells GROUP BY ALL),
taste_lengths AS (SELECT user_id, sqrt(sum(y * y)) AS taste_length FROM tastes GROUP BY ALL),
pairs AS (SELECT DISTINCT user_id, item_id FROM ratings_buffer WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
products AS (
    SELECT user_id, item_id, sum(x * y) AS product
    FROM pairs JOIN cells USING (item_id) JOIN tastes USING (user_id, tag_id) GROUP BY ALL)
SELECT user_id, item_id, coalesce(product, 0) / nullif(movie_length * taste_length, 0) AS content_score
FROM pairs LEFT JOIN products USING (user_id, item_id)
LEFT JOIN movie_lengths USING (item_id) LEFT JOIN taste_lengths USING (user_id)"""

RECOMMEND_POPULAR_UNSEEN = f"""
WITH chart AS (
    SELECT item_id, count(*) AS num_ratings, row_number() OVER (ORDER BY count(*) DESC, item_id) AS place
    FROM {TRAIN_RATINGS} JOIN movies USING (item_id) GROUP BY item_id),
seen AS (SELECT user_id, item_id FROM {TRAIN_RATINGS} UNION SELECT user_id, item_id FROM ratings_buffer),
audience AS (
    SELECT user_id, count(*) AS n_seen FROM seen WHERE user_id IN (SELECT user_id FROM ratings_buffer) GROUP BY ALL),
reach AS (SELECT user_id, unnest(range(1, n_seen + 11)) AS place FROM audience)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS rank, item_id, num_ratings
FROM reach JOIN chart USING (place) ANTI JOIN seen USING (user_id, item_id) QUALIFY rank <= 10"""

RECOMMENDATION_PLACES = f"""
WITH rated AS (
    SELECT user_id, item_id FROM {TRAIN_RATINGS} WHERE {IS_VALID_RATING}
    UNION SELECT user_id, item_id FROM ratings_buffer WHERE {IS_VALID_RATING}),
choices AS (SELECT user_id, (SELECT count(DISTINCT item_id) FROM rated) - count(*) AS n FROM rated GROUP BY user_id)
SELECT user_id, unnest(range(1, least(n, 10) + 1))::INT AS rank FROM choices"""

NEWCOMER_PLACES = f"""
WITH known AS (SELECT * FROM {TRAIN_RATINGS} WHERE {IS_VALID_RATING}),
newcomers AS (
    SELECT user_id, count(DISTINCT item_id) AS rated FROM ratings_buffer
    WHERE {IS_VALID_RATING} AND item_id IN (SELECT item_id FROM known) AND user_id NOT IN (SELECT user_id FROM known)
    GROUP BY user_id)
SELECT user_id, unnest(range(1, least(50, (SELECT count(DISTINCT item_id) FROM known) - rated) + 1))::INT AS rank
FROM newcomers"""

SIMILAR_MOVIES = f"""
WITH likes AS (
    SELECT user_id, item_id, count(*) OVER (PARTITION BY item_id) AS fans
    FROM (SELECT user_id, item_id, rating FROM {TRAIN_RATINGS} UNION ALL SELECT user_id, item_id, rating FROM ratings_buffer)
    WHERE rating BETWEEN 4 AND 5 AND user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id, item_id)
SELECT a.item_id,
       row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) * count(*) / b.fans DESC, b.item_id)::INT AS rank,
       b.item_id AS similar_item_id, count(*) AS shared_fans, count(*) / sqrt(a.fans * b.fans) AS similarity
FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.item_id <> b.item_id
GROUP BY a.item_id, a.fans, b.item_id, b.fans HAVING count(*) >= 2 QUALIFY rank <= 10"""
