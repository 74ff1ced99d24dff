"""Join rows to their user and item vectors with 2D partitioning, which avoids shuffling a vector per row.

Users and items are each hash-partitioned into bands, and a *tile* is the intersection of a user band and an item
band. Each row goes to one tile, while each vector is replicated to every tile in its band, so the tile count is
kept as low as parallelism and memory allow. Rows are shuffled as packed payloads that tasks unpack incrementally.
As the input grows, existing tiles fill up before more are added.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnotnull, pmod, size, xxhash64
from pyspark.sql.types import StructField, StructType

from ratingloop.execution import run_concurrently, create_local_df
from ratingloop.models.blocks import BucketedBlockStore
from ratingloop.models.packing import (
    coalesce_batches,
    groups,
    pack,
    pack_table,
    unpack_table,
    unpack_vectors,
)
from ratingloop.tables import DOUBLE, INT, schema_of

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each task holds one tile's rows (about ten bytes each when packed) and the vectors of its two bands in memory.
_ROWS_PER_TILE = 24_000_000
_MAX_VALUES_PER_BAND = 24_000_000

# Smaller tiles only add scheduling overhead.
_MIN_ROWS_PER_TILE = 100_000

# Below this many rows, another replica of a skewed tile's vectors is not worth the cost.
_MIN_ROWS_PER_REPLICA = 2_000_000

_VALUES_PER_CHUNK = 1 << 18
_PAYLOAD_SCHEMA = "block int, side string, segment bigint, ids binary, data binary"


class TileGrid:
    """Partitions ``rows`` into tiles by ``user_id`` and ``item_id``.

    Vector tables have an id, a ``segment`` and a ``vector`` of length ``width``; missing segments count as zeros.
    ``users`` and ``items`` are only counted to size the grid, and should have roughly one row per vector.
    """

    def __init__(self, rows: DataFrame, users: DataFrame, items: DataFrame, width: int):
        self._rows = rows
        self._width = width
        spark = rows.sparkSession
        self._n_rows, n_users, n_items = run_concurrently(
            spark, rows.count, users.count, items.count
        )
        parallelism = min(
            spark.sparkContext.defaultParallelism, self._n_rows // _MIN_ROWS_PER_TILE
        )
        n_tiles = max(parallelism, math.ceil(self._n_rows / _ROWS_PER_TILE), 1)
        optimal_item_bands = min(
            round(math.sqrt(n_tiles * n_items / max(n_users, 1))), n_tiles
        )
        item_bands = max(
            optimal_item_bands, math.ceil(n_items * width / _MAX_VALUES_PER_BAND), 1
        )
        user_bands = math.ceil(
            max(n_tiles / item_bands, n_users * width / _MAX_VALUES_PER_BAND)
        )
        self._bands = {"user": user_bands, "item": item_bands}
        self._fair_share = min(
            max(self._n_rows / n_tiles, _MIN_ROWS_PER_REPLICA), _ROWS_PER_TILE
        )
        # Two regular joins would shuffle every vector once, plus one more vector per row.
        self.beats_joins = (
            n_users * (item_bands - 1) + n_items * (user_bands - 1) < self._n_rows
        )

    def products(self, users: DataFrame, items: DataFrame, column: str) -> DataFrame:
        """Add ``column`` with the dot product of each row's user and item vectors, or null if either is missing."""
        schema = StructType(
            [*self._rows.schema.toNullable(), StructField(column, DOUBLE)]
        )
        return self._visit(
            self._rows,
            partial(_compute_dot_products, column=column),
            schema,
            user=users,
            item=items,
        )

    def offset_products(
        self, rows: DataFrame, users: DataFrame, items: DataFrame, column: str
    ) -> DataFrame:
        """Add ``column`` with the sum of both biases (each vector's first element) and the dot product of the rest.

        Missing vectors count as zeros. ``rows`` must be the grid's rows, optionally with extra columns. Only
        segment 0 is used.
        """
        schema = StructType([*rows.schema.toNullable(), StructField(column, DOUBLE)])
        return self._visit(
            rows,
            partial(_compute_biased_dot_products, column=column),
            schema,
            user=users,
            item=items,
        )

    def weighted_sums(self, items: DataFrame, weight: str) -> DataFrame:
        """Return partial sums (``user_id``, ``segment``, ``vector``) of each user's weighted item vectors."""
        schema = "user_id bigint, segment bigint, vector array<double>"
        return self._visit(
            self._rows,
            partial(_compute_weighted_sums, weight=weight),
            schema,
            item=items,
        )

    def _band(self, side: str) -> Column:
        return pmod(xxhash64(col(f"{side}_id").cast("long")), self._bands[side]).cast(
            "int"
        )

    def _visit(
        self,
        rows: DataFrame,
        func: Callable,
        schema: StructType | str,
        **tables: DataFrame,
    ) -> DataFrame:
        """Apply ``func`` to each tile. Tiles skewed by hot keys are salted into several blocks by input partition."""
        spark = rows.sparkSession
        n_item_bands = self._bands["item"]
        tile_id = self._band("user") * n_item_bands + self._band("item")
        tiled_df = rows.withColumn("_tile", tile_id)
        replicas = np.ones(self._bands["user"] * n_item_bands, int)
        if self._n_rows > self._fair_share:
            for tile, count in self._rows.groupBy(tile_id).count().collect():
                replicas[tile] = max(round(count / self._fair_share), 1)
        block = col("_tile")
        if replicas.max() > 1:
            spans = zip(
                range(len(replicas)),
                (np.cumsum(replicas) - replicas).tolist(),
                replicas.tolist(),
            )
            span_schema = schema_of(_tile=INT, _first=INT, _copies=INT)
            spans_df = create_local_df(
                spark,
                [dict(zip(span_schema.names, span)) for span in spans],
                span_schema,
            )
            tiled_df = tiled_df.join(broadcast(spans_df), "_tile")
            block = expr("_first + spark_partition_id() % _copies")
        bands = dict(
            zip(
                ("user", "item"),
                np.divmod(np.repeat(np.arange(len(replicas)), replicas), n_item_bands),
            )
        )

        payloads = tiled_df.select(block.alias("_block"), *rows.columns).mapInArrow(
            _pack_rows, _PAYLOAD_SCHEMA
        )
        for side, table in tables.items():
            valid_df = table.filter(
                isnotnull(f"{side}_id") & (size("vector") == self._width)
            )
            banded_df = valid_df.select(
                col(f"{side}_id").alias("id"),
                "segment",
                "vector",
                self._band(side).alias("band"),
            )
            payloads = payloads.union(
                banded_df.mapInArrow(
                    partial(_replicate_vectors_to_blocks, side, bands[side]),
                    _PAYLOAD_SCHEMA,
                )
            )

        def process_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from func(_Tile(batches))

        return (
            BucketedBlockStore(spark, int(replicas.sum()))
            .send(payloads)
            .applyInArrow(process_block, schema)
        )


def _pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows by block, sorted by user for better compression."""
    for table in coalesce_batches(batches):
        table = table.sort_by("user_id")
        for block, indices in groups(table["_block"].to_numpy()):
            data = pack_table(table.drop_columns("_block").take(indices))
            payload = {"side": ["rows"], "segment": [0], "ids": [b""], "data": [data]}
            yield pa.record_batch({"block": np.array([block], np.int32)} | payload)


def _replicate_vectors_to_blocks(
    side: str, bands: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack vectors and replicate them to every block in their band. Vectors containing nulls count as missing."""
    for table in coalesce_batches(batches):
        values = table["vector"].combine_chunks().flatten()
        vectors, null_mask = (
            np.asarray(flat).reshape(len(table), -1)
            for flat in (values, values.is_null())
        )
        ids = table["id"].to_numpy()
        segments = table["segment"].to_numpy()
        valid_indices = np.flatnonzero(~null_mask.any(axis=1))
        for band, band_indices in groups(table["band"].to_numpy()[valid_indices]):
            for segment, segment_indices in groups(
                segments[valid_indices[band_indices]]
            ):
                rows = valid_indices[band_indices[segment_indices]]
                payload = {
                    "side": side,
                    "segment": segment,
                    "ids": pack(ids[rows]),
                    "data": pack(vectors[rows]),
                }
                columns = {name: pa.array([value]) for name, value in payload.items()}
                for block in np.flatnonzero(bands == band):
                    yield pa.record_batch(
                        {"block": np.array([block], np.int32)} | columns
                    )


class _Tile:
    """The input of one block: its packed rows, plus sorted ids and their ``vectors`` keyed by side and segment."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        packed = defaultdict(list)
        for payload in (payload for batch in batches for payload in batch.to_pylist()):
            packed[payload["side"], payload["segment"]].append(
                (payload["ids"], payload["data"])
            )
        self._rows = packed.pop(("rows", 0), [])
        self.vectors = {"user": {}, "item": {}}
        for (side, segment), payloads in packed.items():
            self.vectors[side][segment] = unpack_vectors(payloads)

    def rows(self) -> Iterator[pa.Table]:
        return coalesce_batches(
            batch for _, data in self._rows for batch in unpack_table(data).to_batches()
        )


class _VectorLookup:
    """Looks up a tile's user or item vectors by id for a batch of rows."""

    def __init__(self, side: str, rows: pa.Table, tile: _Tile):
        row_ids = rows[f"{side}_id"].cast(pa.int64())
        self._ids, self._of_row = np.unique(
            row_ids.fill_null(0).to_numpy(), return_inverse=True
        )
        self._has_id = row_ids.is_valid().to_numpy()
        self.segments = tile.vectors[side]

    def find(self, segment: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's index into the segment's matrix (-1 if missing), and the matrix."""
        if segment not in self.segments:
            return np.full(len(self._of_row), -1), np.empty((0, 1))
        ids, matrix = self.segments[segment]
        indices = ids.searchsorted(self._ids).clip(max=len(ids) - 1)
        return (
            np.where(
                self._has_id,
                np.where(ids[indices] == self._ids, indices, -1)[self._of_row],
                -1,
            ),
            matrix,
        )


def _pieces(indices: np.ndarray, matrix: np.ndarray) -> list[np.ndarray]:
    """Split ``indices`` into chunks to limit how many vectors are copied at once."""
    chunk_size = math.ceil(_VALUES_PER_CHUNK / max(matrix.shape[1], 1))
    return [
        indices[start : start + chunk_size]
        for start in range(0, len(indices), chunk_size)
    ]


def _rowwise_dot(
    user: np.ndarray, left: np.ndarray, item: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the dot product of each row's user and item vectors, or 0 if either is missing."""
    products = np.zeros(len(user))
    for chunk in _pieces(np.flatnonzero((user >= 0) & (item >= 0)), left):
        products[chunk] = (left[user[chunk]] * right[item[chunk]]).sum(axis=1)
    return products


def _compute_dot_products(tile: _Tile, column: str) -> Iterator[pa.RecordBatch]:
    for rows in tile.rows():
        user_lookup, item_lookup = (
            _VectorLookup(side, rows, tile) for side in ("user", "item")
        )
        products = np.zeros(len(rows))
        has_vector = np.zeros((2, len(rows)), bool)
        for segment in sorted({*user_lookup.segments, *item_lookup.segments}):
            (user_idx, user_matrix), (item_idx, item_matrix) = user_lookup.find(
                segment
            ), item_lookup.find(segment)
            has_vector |= np.array([user_idx >= 0, item_idx >= 0])
            products += _rowwise_dot(user_idx, user_matrix, item_idx, item_matrix)
        yield from rows.append_column(
            column, pa.array(products, mask=~has_vector.all(axis=0))
        ).to_batches()


def _compute_biased_dot_products(tile: _Tile, column: str) -> Iterator[pa.RecordBatch]:
    for rows in tile.rows():
        (user_idx, user_matrix), (item_idx, item_matrix) = (
            _VectorLookup(side, rows, tile).find(0) for side in ("user", "item")
        )
        scores = _rowwise_dot(
            user_idx, user_matrix[:, 1:], item_idx, item_matrix[:, 1:]
        )
        for indices, matrix in ((user_idx, user_matrix), (item_idx, item_matrix)):
            scores[indices >= 0] += matrix[indices[indices >= 0], 0]
        yield from rows.append_column(column, pa.array(scores)).to_batches()


def _compute_weighted_sums(tile: _Tile, weight: str) -> Iterator[pa.RecordBatch]:
    user_ids = reduce(
        np.union1d,
        (rows["user_id"].unique().to_numpy() for rows in tile.rows()),
        np.empty(0, np.int64),
    )
    for segment, (_, matrix) in tile.vectors["item"].items():
        sums = np.zeros((len(user_ids), matrix.shape[1]))
        has_terms = np.zeros(len(user_ids), bool)
        for rows in tile.rows():
            rows = rows.sort_by("user_id")
            item_idx, _ = _VectorLookup("item", rows, tile).find(segment)
            user_idx = user_ids.searchsorted(rows["user_id"].to_numpy())
            weights = rows[weight].to_numpy()
            for chunk in _pieces(np.flatnonzero(item_idx >= 0), matrix):
                unique_user_idx, group_starts = np.unique(
                    user_idx[chunk], return_index=True
                )
                sums[unique_user_idx] += np.add.reduceat(
                    matrix[item_idx[chunk]] * weights[chunk, None], group_starts
                )
                has_terms[unique_user_idx] = True
        for chunk in _pieces(np.flatnonzero(has_terms), sums):
            vectors = pa.ListArray.from_arrays(
                np.arange(len(chunk) + 1) * sums.shape[1], sums[chunk].ravel()
            )
            yield pa.record_batch(
                {
                    "user_id": user_ids[chunk],
                    "segment": np.full(len(chunk), segment),
                    "vector": vectors,
                }
            )
