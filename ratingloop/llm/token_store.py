"""On-disk storage for a tokenized corpus that can be read back in full or queried without decoding.

Each shard is a single-row, zstd-compressed Parquet file containing a wavelet matrix of its token ids and the
ids and lengths of its documents. All I/O goes through Spark, so any supported file system works and task
retries leave no partial files. Each shard records its ``offset`` within the partition (``part``) that its task
wrote. The ``parts`` table, written last, records the global start position of each partition.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exists, xxhash64

from ratingloop.llm.arrays import (
    to_binary_array,
    iter_chunks,
    to_list_array,
    lengths_to_offsets,
    cache_per_worker,
    small_batches,
)
from ratingloop.llm.expressions import long_array_literal
from ratingloop.llm.pieces import BYTES_PER_CALL, TOKEN_ID_DTYPE, library_encoder
from ratingloop.llm.wavelet import WaveletMatrix
from ratingloop.operators.ordering import sort_balanced
from ratingloop.sources import files

_SHARDS_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_offsets array<bigint>, "
    "planes binary, ranks binary"
)
_PARTS_SCHEMA = "part int, part_start bigint"


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    matrix: WaveletMatrix

    def place(self, positions: np.ndarray) -> dict:
        doc_indices = np.searchsorted(self.doc_offsets, positions, side="right") - 1
        offsets_in_doc = positions - self.doc_offsets[doc_indices]
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": offsets_in_doc,
        }


@dataclass(frozen=True)
class TokenStore:
    """The token ids of all documents in ascending ``doc_id`` order. Positions are global and zero-based."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_json: str,
        eos_id: int,
        shard_tokens: int = 1 << 22,
    ) -> "TokenStore":
        """Tokenize ``docs`` with ``tokenizer_json``, append ``eos_id`` to each document and write a new store.

        A shard is flushed soon after it reaches ``shard_tokens``, always at a document boundary. Null text is
        treated as empty, null ids sort first, and rows with duplicate ids are all stored in a deterministic order.
        Other columns are ignored. Empty input produces an empty store. Long texts are never truncated or split,
        so they can produce oversized shards.
        """
        get_encoder = cache_per_worker(
            docs.sparkSession, library_encoder, tokenizer_json
        )

        def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
            buffer, n_tokens = [], 0
            for chunk in iter_chunks(batches, size=min(BYTES_PER_CALL, shard_tokens)):
                ids, offsets = get_encoder()(chunk["text"])
                doc_ids = pa.array(chunk["doc_id"].to_pylist(), pa.int64())
                buffer.append(
                    (doc_ids, np.diff(offsets) + 1, np.insert(ids, offsets[1:], eos_id))
                )
                n_tokens += len(ids) + len(chunk)
                if n_tokens >= shard_tokens:
                    yield buffer
                    buffer, n_tokens = [], 0
            if buffer:
                yield buffer

        sorted_docs = sort_balanced(
            docs.select("doc_id", "text"), ["doc_id", xxhash64("text")]
        )
        shards = sorted_docs.mapInArrow(
            lambda batches: _build_shard_rows(encode_shards(batches)), _SHARDS_SCHEMA
        )
        options = {
            "compression": "zstd",
            "maxRecordsPerFile": 1,
            "parquet.enable.dictionary": False,
        }
        with small_batches(docs.sparkSession):
            shards.write.options(**options).parquet(files.join(path, "shards"))

        store = cls(docs.sparkSession, path)
        part_sizes = (
            store._read("shards", _SHARDS_SCHEMA)
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("size"))
        )
        part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
        part_sizes.select("part", part_start.alias("part_start")).write.parquet(
            files.join(path, "parts")
        )
        return store

    def documents(self) -> DataFrame:
        """Return each document's ``start``, ``n_tokens`` and ``token_ids`` (packed little-endian 32-bit integers)."""

        def decode_shard(shard: _Shard) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_offsets[:-1],
                "n_tokens": np.diff(shard.doc_offsets),
                "token_ids": to_binary_array(
                    shard.matrix.decode().astype(TOKEN_ID_DTYPE), shard.doc_offsets
                ),
            }

        return _map_shards(
            self._shards(),
            decode_shard,
            "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id``, ``doc_id`` and in-document ``offset`` at each of ``positions``.

        Out-of-range positions are skipped. Only shards that contain a requested position are read.
        """
        requested = np.unique(np.array(positions, np.int64))
        start = col("start")
        end = col("start") + col("n_tokens")
        matching_shards = self._shards().filter(
            exists(
                long_array_literal(requested), lambda pos: (pos >= start) & (pos < end)
            )
        )
        pruned_shards = self._shards(
            [shard.file for shard in matching_shards.select("file").collect()]
        )

        def lookup_tokens(shard: _Shard) -> dict:
            local_positions = (
                requested[
                    (requested >= shard.start)
                    & (requested < shard.start + shard.matrix.length)
                ]
                - shard.start
            )
            return shard.place(local_positions) | {
                "token_id": shard.matrix.access(local_positions)
            }

        return _map_shards(
            pruned_shards,
            lookup_tokens,
            "position bigint, doc_id bigint, offset bigint, token_id bigint",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the occurrences of each of ``token_ids``. An empty store returns no rows."""
        unique_ids = sorted(set(token_ids))

        def count_in_shard(shard: _Shard) -> dict:
            counts = [shard.matrix.count(token_id) for token_id in unique_ids]
            return {
                "token_id": np.array(unique_ids, np.int64),
                "n": np.array(counts, np.int64),
            }

        shard_counts = _map_shards(
            self._shards(), count_in_shard, "token_id bigint, n bigint"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the ``position``, ``doc_id`` and in-document ``offset`` of every occurrence of a token."""
        schema = "position bigint, doc_id bigint, offset bigint"
        return _map_shards(
            self._shards(),
            lambda shard: shard.place(shard.matrix.occurrences(token_id)),
            schema,
        )

    def _shards(self, file_names: list[str] | None = None) -> DataFrame:
        """Read the shards with their global ``start`` positions, optionally restricted to ``file_names``.

        The ``parts`` table has one row per shuffle partition of the write, so it is small enough to broadcast.
        """
        shards = self._read("shards", _SHARDS_SCHEMA).withColumn(
            "file", col("_metadata.file_name")
        )
        if file_names is not None:
            shards = shards.filter(col("file").isin(file_names))
        joined = shards.join(broadcast(self._read("parts", _PARTS_SCHEMA)), "part")
        return joined.withColumn("start", col("part_start") + col("offset"))

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(files.join(self.path, table))


def _build_shard_rows(shards: Iterator[list[tuple]]) -> Iterator[pa.RecordBatch]:
    """Yield one row per shard in a task. Each shard is a list of (document ids, lengths, token ids) chunks."""
    offset = 0
    for chunks in shards:
        doc_ids, lengths, ids = zip(*chunks)
        matrix = WaveletMatrix.build(np.concatenate(ids))
        doc_offsets = lengths_to_offsets(np.concatenate(lengths))
        row = {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "offset": [offset],
            "n_tokens": [matrix.length],
            "doc_ids": to_list_array(
                pa.concat_arrays(doc_ids), [0, len(doc_offsets) - 1]
            ),
            "doc_offsets": to_list_array(doc_offsets, [0, len(doc_offsets)]),
            "planes": [matrix.planes.tobytes()],
            "ranks": [matrix.ranks.tobytes()],
        }
        yield pa.record_batch(row)
        offset += matrix.length


def _map_shards(
    shards: DataFrame, func: Callable[[_Shard], dict], schema: str
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                length = row["n_tokens"].as_py()
                planes = row["planes"].as_buffer()
                ranks = row["ranks"].as_buffer()
                matrix = WaveletMatrix.from_bytes(length, planes, ranks)
                offsets = row["doc_offsets"].values.to_numpy()
                yield pa.record_batch(
                    func(
                        _Shard(
                            row["start"].as_py(), row["doc_ids"].values, offsets, matrix
                        )
                    )
                )

    return shards.mapInArrow(map_partition, schema)
