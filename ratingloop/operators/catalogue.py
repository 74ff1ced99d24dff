"""Movie catalogue operators: popularity rankings, search and genre feature encoding."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    avg,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    lower,
    sort_array,
)

from ratingloop.execution import materialize, create_scratch_path
from ratingloop.functions.numbers import finite
from ratingloop.functions.text import distinct_genres, split_genres
from ratingloop.operators.components import PcaProjection, principal_components
from ratingloop.operators.joins import lookup
from ratingloop.operators.ordering import top_k, with_row_number
from ratingloop.sources.parquet import write_parquet


@dataclass(frozen=True)
class GenreEncoding:
    """Movies with a multi-hot ``genre_vector`` and ``genre_positions``, the 1-based indices of its non-zero entries.

    ``vocabulary`` maps each ``genre`` to its ``position`` in sorted order.
    """

    movies: DataFrame
    vocabulary: DataFrame


def movie_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the catalogue movies that have ratings, with ``num_ratings`` and ``avg_rating``."""
    rating_stats = ratings.groupBy("item_id").agg(
        count("*").alias("num_ratings"),
        F.round(avg(finite("rating")), 2).alias("avg_rating"),
    )
    return movies.join(rating_stats, "item_id")


def popular_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` movies with the most ratings."""
    ranked = top_k(
        movie_popularity(ratings, movies), [desc("num_ratings"), "item_id"], k
    )
    return ranked.select(
        "rank", "item_id", "title", "genres", "num_ratings", "avg_rating"
    )


def top_genres(movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent genres."""
    movie_genres = movies.select(explode(split_genres()).alias("genre"))
    counts = movie_genres.groupBy("genre").agg(count("*").alias("movie_count"))
    return top_k(counts, [desc("movie_count"), "genre"], k).select(
        "rank", "genre", "movie_count"
    )


def search_movies(
    movies: DataFrame, text: str | None = None, genres: Sequence[str] = ()
) -> DataFrame:
    """Return movies whose title contains ``text`` and that have any of ``genres``. Matching is case-insensitive."""
    if text is not None:
        movies = movies.filter(lower("title").contains(text.lower()))
    if genres:
        requested_genres = lit([genre.lower() for genre in genres])
        movies = movies.filter(
            arrays_overlap(split_genres(lower("genres")), requested_genres)
        )
    return movies


def encode_genres(movies: DataFrame) -> GenreEncoding:
    """Multi-hot encode the genres, with one feature per distinct genre in ``movies``."""
    movie_genres = movies.select("item_id", explode(distinct_genres()).alias("genre"))
    genre_index = with_row_number(movie_genres.select("genre").distinct(), ["genre"])
    vocabulary = write_parquet(
        genre_index, create_scratch_path(movies.sparkSession, "genres")
    )
    indexed_genres = lookup(movie_genres, vocabulary.rows, ["genre"])
    with_positions = movies.join(
        indexed_genres.groupBy("item_id").agg(collect_set("position").alias("_ones")),
        "item_id",
        "left",
    )
    multi_hot_expr = f"transform(array_repeat(0, {vocabulary.count}), (_, n) -> double(array_contains(genre_positions, n + 1)))"
    encoded = with_positions.withColumn(
        "genre_positions", expr("sort_array(coalesce(_ones, array()))")
    )
    return GenreEncoding(
        encoded.drop("_ones").withColumn("genre_vector", expr(multi_hot_expr)),
        vocabulary.rows,
    )


def compute_genre_pca(movies: DataFrame, components: int = 10) -> PcaProjection:
    """Add the principal components of each movie's genre vector as ``pca_features``.

    The projection is computed once per distinct genre combination.
    """
    keyed_movies = movies.withColumn(
        "_genres", array_join(sort_array(distinct_genres()), "|")
    )
    combinations = keyed_movies.groupBy("_genres").agg(count("*").alias("copies"))
    entries = combinations.select(
        "*",
        explode(distinct_genres("_genres")).alias("feature"),
        lit(1.0).alias("value"),
    )
    projection = principal_components(
        keyed_movies, materialize(entries), "_genres", "pca_features", components
    )
    return replace(projection, rows=projection.rows.drop("_genres"))
