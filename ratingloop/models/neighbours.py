"""Exact item-item nearest neighbours by cosine similarity of each movie's fans (the users who liked it).

Movies are assigned to blocks round-robin by popularity. A *tile* is a pair of blocks, and there are just enough blocks
for each tile's likes to fit in task memory. A block's likes are replicated to its tiles in packed form, at a few bytes
each. A task counts shared fans for one chunk of movies at a time and emits only each movie's top ``k`` neighbours.

Two movies that share ``n`` fans still share one after excluding the ``n - 1`` most active users. Those users, such as
a guest account that likes half the catalogue, are skipped in pair generation and tracked in a per-movie bitmask.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, count, desc, lit, when

from ratingloop.config import LIKED_RATING, MAX_RATING
from ratingloop.execution import materialize
from ratingloop.models.blocks import BucketedBlockStore
from ratingloop.models.packing import coalesce_batches, groups, pack, unpack
from ratingloop.operators.joins import lookup
from ratingloop.operators.ordering import top_k, with_row_number
from ratingloop.tables import USER_ITEM_KEY

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_SHARED_FANS = 2

# Approximate number of pairs a tile counts at a time. Its likes use at most about 256 MB, and its movies 48 MB.
PAIRS_PER_TILE = 4_000_000
_LIKES_PER_BLOCK = 8_000_000
_MOVIES_PER_BLOCK = 1_000_000

_PAIRS_AT_ONCE = 1 << 21
_FLAG_BITS = 63
_MOVIE_COLUMNS = ("item_id", "fans", "flags")
_PAYLOAD_SCHEMA = "block int, left int, right int, origin int, kind string, data binary"
_CANDIDATE_SCHEMA = "item_id bigint, similar_item_id bigint, shared_fans bigint, similarity double, closeness double"


def nearest_movies(
    ratings: DataFrame,
    k: int = 10,
    min_shared_fans: int = MIN_SHARED_FANS,
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Return each movie's ``k`` most similar movies with at least ``min_shared_fans`` shared fans, ranked from 1.

    A fan is a user who liked the movie at least once. ``similarity`` is ``shared_fans`` divided by the geometric
    mean of the two movies' fan counts. Ties are broken by the lower id.
    """
    min_overlap = max(min_shared_fans, 1)
    positive_ratings = ratings.filter(col("rating").between(LIKED_RATING, MAX_RATING))
    likes = materialize(positive_ratings.select(*USER_ITEM_KEY).dropna().distinct())
    user_counts = materialize(likes.groupBy("user_id").count())
    heavy_user_ids = [
        row.user_id
        for row in user_counts.orderBy(desc("count"), "user_id").take(
            min(min_overlap - 1, _FLAG_BITS)
        )
    ]
    is_regular_user = ~col("user_id").isin(heavy_user_ids)

    user_mask = coalesce(
        *[
            when(col("user_id") == user_id, 1 << bit)
            for bit, user_id in enumerate(heavy_user_ids)
        ],
        lit(0),
    )
    fan_counts = likes.groupBy("item_id").agg(
        count("*").alias("fans"), bit_or(user_mask.cast("long")).alias("flags")
    )
    ranked = materialize(
        with_row_number(
            fan_counts.filter(col("fans") >= min_overlap), [desc("fans"), "item_id"]
        )
    )
    spark, (n_movies, n_likes) = (
        ratings.sparkSession,
        ranked.agg(count("*"), F.sum("fans")).first(),
    )
    min_blocks_for_memory = max(
        (n_likes or 0) / _LIKES_PER_BLOCK, n_movies / _MOVIES_PER_BLOCK
    )
    n_blocks = math.ceil(
        max(math.sqrt(2 * spark.sparkContext.defaultParallelism), min_blocks_for_memory)
    )
    movies = ranked.selectExpr(
        "*", f"position % {n_blocks} AS block", f"position DIV {n_blocks} AS place"
    )
    indexed_likes = lookup(
        likes.filter(is_regular_user),
        movies.select("item_id", "block", "place"),
        ["item_id"],
        "inner",
    )

    def build_payloads(kind: str, df: DataFrame, *columns: str) -> DataFrame:
        numeric_df = df.select(
            *[col(name).cast("long") for name in ("block", *columns)]
        )
        return numeric_df.mapInArrow(
            partial(_replicate_to_tiles, kind, n_blocks), _PAYLOAD_SCHEMA
        )

    def rank_tile(tile_payloads: pa.Table) -> pa.Table:
        return _rank_tile_neighbours(
            tile_payloads, n_movies // n_blocks + 1, min_overlap, k, pairs_per_tile
        )

    payloads = build_payloads("likes", indexed_likes, "user_id", "place").union(
        build_payloads("movies", movies, "place", *_MOVIE_COLUMNS)
    )
    tiles = BucketedBlockStore(spark, n_blocks * (n_blocks + 1) // 2).send(payloads)
    neighbours = top_k(
        tiles.applyInArrow(rank_tile, _CANDIDATE_SCHEMA),
        [desc("closeness"), "similar_item_id"],
        k,
        ["item_id"],
    )
    return neighbours.select(
        "item_id", "rank", "similar_item_id", "shared_fans", "similarity"
    )


def _replicate_to_tiles(
    kind: str, n_blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack the columns after ``block`` and emit a copy for every tile that includes that block."""
    for table in coalesce_batches(batches):
        rows = np.column_stack([column.to_numpy() for column in table.columns])
        rows = rows[np.argsort(rows[:, 1])]
        for source_block, indices in groups(rows[:, 0]):
            left = np.minimum(source_block, np.arange(n_blocks))
            right = np.maximum(source_block, np.arange(n_blocks))
            routing_keys = {
                "block": right * (right + 1) // 2 + left,
                "left": left,
                "right": right,
                "origin": source_block,
            }
            payload = {
                "kind": [kind] * n_blocks,
                "data": [pack(rows[indices, 1:])] * n_blocks,
            }
            yield pa.record_batch(
                {
                    name: np.full(n_blocks, value, np.int32)
                    for name, value in routing_keys.items()
                }
                | payload
            )


def _rank_tile_neighbours(
    payloads: pa.Table, block_size: int, min_overlap: int, k: int, pairs_per_chunk: int
) -> pa.Table:
    """Return each movie's top neighbours in a tile. Each edge is a column of (source, target, shared fan count)."""

    def unpack_payloads(side: str, kind: str, n_columns: int) -> np.ndarray:
        mask = (payloads["origin"].to_numpy() == payloads[side].to_numpy()) & (
            payloads["kind"].to_numpy() == kind
        )
        parts = [
            unpack(payloads["data"][row].as_buffer())
            for row in np.flatnonzero(mask).tolist()
        ]
        return np.concatenate([np.zeros((0, n_columns), np.int64), *parts]).T

    left, right = np.zeros((2, len(_MOVIE_COLUMNS), block_size), np.int64)
    for side, movies in (("left", left), ("right", right)):
        indices, *attributes = unpack_payloads(side, "movies", 1 + len(_MOVIE_COLUMNS))
        movies[:, indices] = attributes
    forward_edges = [np.zeros((3, 0), np.int64)]
    reverse_edges = np.zeros((3, 0), np.int64)
    n_retained = 0
    for edges in _count_shared_fans(
        unpack_payloads("left", "likes", 2),
        unpack_payloads("right", "likes", 2),
        block_size,
        pairs_per_chunk,
    ):
        edges[2] += np.bitwise_count(left[-1][edges[0]] & right[-1][edges[1]])
        edges = edges[:, edges[2] >= min_overlap]
        edges = edges[:, left[0][edges[0]] != right[0][edges[1]]]
        forward_edges.append(_top_k_per_movie(edges, right, k))
        if payloads["left"][0] != payloads["right"][0]:
            reverse_edges = np.hstack([reverse_edges, edges[[1, 0, 2]]])
            if reverse_edges.shape[1] > n_retained + _PAIRS_AT_ONCE:
                reverse_edges = _top_k_per_movie(reverse_edges, left, k)
                n_retained = reverse_edges.shape[1]
    tables = [
        _links_to_table(np.hstack(forward_edges), left, right),
        _links_to_table(_top_k_per_movie(reverse_edges, left, k), right, left),
    ]
    return pa.concat_tables(tables)


def _count_shared_fans(
    left: np.ndarray, right: np.ndarray, block_size: int, pairs_per_chunk: int
) -> Iterator[np.ndarray]:
    """Yield the edges between two blocks of (user, movie index) likes, in chunks that never split a left movie."""
    (left_users, rows), (right_users, columns) = (
        likes[:, np.argsort(likes[0])] for likes in (left, right)
    )
    del left, right
    starts = right_users.searchsorted(left_users)
    sizes, movie_order = right_users.searchsorted(
        left_users, "right"
    ) - starts, np.argsort(rows)
    rows, sizes, starts = rows[movie_order], sizes[movie_order], starts[movie_order]
    boundaries = np.unique(
        rows.searchsorted(
            rows[np.flatnonzero(np.diff(np.cumsum(sizes) // pairs_per_chunk)) + 1]
        )
    )
    for chunk_rows, chunk_sizes, chunk_starts in zip(
        *(np.split(values, boundaries) for values in (rows, sizes, starts))
    ):
        match_indices = np.repeat(
            chunk_starts - np.cumsum(chunk_sizes) + chunk_sizes, chunk_sizes
        ) + np.arange(chunk_sizes.sum())
        pair_keys, counts = np.unique(
            np.repeat(chunk_rows * block_size, chunk_sizes) + columns[match_indices],
            return_counts=True,
        )
        yield np.array([*np.divmod(pair_keys, block_size), counts])


def _compute_ranking_score(edges: np.ndarray, target_movies: np.ndarray) -> np.ndarray:
    """Compute the neighbour sort key. It is a single division of whole numbers, so equal similarities tie exactly."""
    return edges[2].astype(float) ** 2 / target_movies[1][edges[1]]


def _top_k_per_movie(
    edges: np.ndarray, target_movies: np.ndarray, k: int
) -> np.ndarray:
    sorted_edges = edges[
        :,
        np.lexsort(
            (
                target_movies[0][edges[1]],
                -_compute_ranking_score(edges, target_movies),
                edges[0],
            )
        ),
    ]
    return sorted_edges[
        :,
        np.arange(sorted_edges.shape[1])
        - np.searchsorted(sorted_edges[0], sorted_edges[0])
        < k,
    ]


def _links_to_table(
    edges: np.ndarray, source_movies: np.ndarray, target_movies: np.ndarray
) -> pa.Table:
    (source_ids, source_fans, _), (target_ids, target_fans, _), shared_fans = (
        source_movies[:, edges[0]],
        target_movies[:, edges[1]],
        edges[2],
    )
    columns = {
        "item_id": source_ids,
        "similar_item_id": target_ids,
        "shared_fans": shared_fans,
    }
    similarity = shared_fans / np.sqrt(source_fans.astype(float) * target_fans)
    return pa.table(
        columns
        | {
            "similarity": similarity,
            "closeness": _compute_ranking_score(edges, target_movies),
        }
    )
