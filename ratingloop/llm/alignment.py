"""Align two tokenizers on a corpus, e.g. to transfer embeddings or logits between vocabularies.

A *link* connects a token from tokenizer A to a token from tokenizer B whose byte spans overlap. Token boundaries
shared by both tokenizers split the text into *groups*. The first pass finds the distinct id pairs of all links and
indexes them with a minimal perfect hash, so their counts can be stored as dense vectors and tree-aggregated. The
second pass aligns the texts again and looks up each link. Neither texts nor links are ever shuffled.

The number of pairs is bounded by the vocabulary sizes but may still be too large for one broadcast, so the pairs
are range-partitioned by B id into size-limited shards, and only one shard is held in memory at a time.
"""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, fields
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftright, spark_partition_id
from pyspark.sql.types import StructType

from ratingloop.execution import run_with_scratch_cleanup, materialize
from ratingloop.llm.arrays import iter_chunks, cache_per_worker, small_batches
from ratingloop.llm.perfect_hash import PerfectHash
from ratingloop.llm.pieces import read_tokenizer, read_tokenizer_file
from ratingloop.llm.token_links import TokenAligner, TokenLinks, Tokens
from ratingloop.operators.joins import combine_summaries

# Each pair takes about 18 bytes, so a broadcast shard is roughly 36 MB.
PAIRS_PER_SHARD = 2_000_000

_VECTORS_PER_SUM = 8
_TALLIED_PAIRS = 2_000_000
_CHUNK_BYTES = 3 << 19

# Each shard is stored as one row of packed int64 arrays: the perfect hash fields and the counts.
_HASH_FIELDS = [field.name for field in fields(PerfectHash)]
_HASH_SCHEMA = ", ".join(f"{name} binary" for name in _HASH_FIELDS)

_ALIGNED_SCHEMA = (
    "a_ids binary, b_ids binary, groups string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
    "n_best bigint, count_sum bigint"
)


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level tokenizer (A) as JSON, and a SentencePiece model (B) that prepends a space to each text."""

    byte_level: str
    sentence_piece: bytes

    @classmethod
    def from_files(
        cls, byte_level_file: str, sentence_piece_file: str, folder: str | None = None
    ) -> "TokenizerPair":
        return cls(
            read_tokenizer(byte_level_file, folder),
            read_tokenizer_file(sentence_piece_file, folder),
        )

    def aligner(self, spark: SparkSession) -> Callable[[], TokenAligner]:
        return cache_per_worker(
            spark, TokenAligner, self.byte_level, self.sentence_piece
        )


@dataclass(frozen=True)
class _Shard:
    index: PerfectHash
    counts: np.ndarray
    is_best: np.ndarray

    @classmethod
    def from_row(cls, row: dict) -> "_Shard":
        index = _deserialize_hash(row)
        counts = np.frombuffer(row["counts"], np.int64)
        b_ids = index.keys >> 32
        max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
        np.maximum.at(max_counts, b_ids, counts)
        return cls(index, counts, counts == max_counts[b_ids])

    def score(self, links: TokenLinks) -> dict[str, np.ndarray]:
        """Return this shard's contribution to ``n_best`` and ``count_sum`` for each text."""
        pairs = pa.array(links.pairs()).dictionary_encode()
        slots = self.index.slots(pairs.dictionary.to_numpy())
        pair_indices = pairs.indices.to_numpy()

        def sum_per_text(slot_values: np.ndarray) -> np.ndarray:
            pair_values = np.zeros(len(slots), slot_values.dtype)
            pair_values[slots >= 0] = slot_values[slots[slots >= 0]]
            return links.per_text(pair_values[pair_indices])

        return {
            "n_best": sum_per_text(self.is_best),
            "count_sum": sum_per_text(self.counts),
        }


@dataclass(frozen=True)
class PairCounts:
    """Link counts per token id pair in a corpus. ``shards`` is a materialized table with one row per shard."""

    shards: DataFrame

    def pairs(self) -> DataFrame:
        """Return ``n_links`` per (``a_id``, ``b_id``); ``is_best`` flags the highest count for each B id."""

        def explode_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in map(_Shard.from_row, batch.to_pylist()):
                    b_ids, a_ids = np.divmod(shard.index.keys, 1 << 32)
                    yield pa.record_batch(
                        [a_ids, b_ids, shard.counts, shard.is_best], schema.names
                    )

        schema = StructType.fromDDL(
            "a_id bigint, b_id bigint, n_links bigint, is_best boolean"
        )
        return self.shards.mapInArrow(explode_shards, schema)

    def broadcast(self, shard_id: int) -> Broadcast:
        row = self.shards.filter(col("shard") == shard_id).first()
        empty_row = _serialize_hash(PerfectHash.of(np.zeros(0))) | {"counts": b""}
        return self.shards.sparkSession.sparkContext.broadcast(
            _Shard.from_row(row.asDict() if row else empty_row)
        )


def count_pairs(
    docs: DataFrame, tokenizers: TokenizerPair, pairs_per_shard: int = PAIRS_PER_SHARD
) -> PairCounts:
    """Count links by token id pair across all texts, including duplicate rows. Empty input yields no pairs."""

    def build_shards() -> DataFrame:
        partial_counts = materialize(_count_links_by_pair(docs, tokenizers))
        distinct_pairs = materialize(partial_counts.select("pair").distinct())
        shards = []
        for shard_id, (start, end) in enumerate(
            pairwise(_compute_shard_boundaries(distinct_pairs, pairs_per_shard))
        ):
            in_shard = col("pair").between(start << 32, (end << 32) - 1)
            shard = _count_shard(
                distinct_pairs.filter(in_shard), partial_counts.filter(in_shard)
            )
            shards.append(shard.withColumn("shard", lit(shard_id)))
        return reduce(DataFrame.union, shards)

    with small_batches(docs.sparkSession):
        return PairCounts(run_with_scratch_cleanup(docs.sparkSession, build_shards))


def align_tokens(
    docs: DataFrame, tokenizers: TokenizerPair, counts: PairCounts | None = None
) -> DataFrame:
    """Align each ``text`` and score its links against ``counts``, which are computed from ``docs`` by default.

    Returns one row per input row with its ``doc_id``, which may be null or duplicated. Other input columns are ignored.

    - ``a_ids``, ``b_ids``: token ids as packed little-endian 32-bit integers; ``n_a``, ``n_b``: the token counts.
    - ``groups``: token ids by group, e.g. ``a1,a2|b1;a3|b2,b3``; ``n_groups``: the number of groups.
    - ``n_links``: the number of links; ``count_sum``: the sum of their pair counts, with 0 for unseen pairs.
    - ``n_best``: the number of links whose pair has the highest count for its B id, including ties.

    Special token strings are treated as plain text. A text that is null, empty or not losslessly encodable by both
    tokenizers gets no tokens, empty ``groups`` and zero counts. Empty input yields no rows. Texts are never split
    or truncated, and aligning one temporarily takes about 100 times its size in memory. To minimize memory use,
    evaluate the result under ``arrays.small_batches``.
    """
    counts = counts or count_pairs(docs, tokenizers)
    get_aligner = tokenizers.aligner(docs.sparkSession)
    first_shard = counts.broadcast(0)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
            links = get_aligner().align(chunk["text"])
            columns = {
                "doc_id": chunk["doc_id"],
                "a_ids": links.a.pack(),
                "b_ids": links.b.pack(),
                "groups": get_aligner().write_groups(links),
                "n_a": np.diff(links.a.offsets),
                "n_b": np.diff(links.b.offsets),
                "n_groups": links.per_text(links.closes),
                "n_links": np.diff(links.offsets),
            }
            yield pa.record_batch(columns | first_shard.value.score(links))

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_ALIGNED_SCHEMA}"
    )
    aligned = docs.select("doc_id", "text").mapInArrow(align_batches, schema)
    current_shard = first_shard
    for shard_id in range(1, counts.shards.count()):
        aligned = materialize(aligned)
        current_shard.unpersist()
        current_shard = counts.broadcast(shard_id)
        aligned = _add_scores(aligned, get_aligner, current_shard)
    return aligned


def _add_scores(
    aligned: DataFrame, get_aligner: Callable[[], TokenAligner], shard: Broadcast
) -> DataFrame:
    """Add the scores from another shard. Links are rebuilt from the stored ids to avoid re-tokenizing the texts."""

    def update_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "a_ids"):
            links = get_aligner().link(
                Tokens.unpack(chunk["a_ids"]), Tokens.unpack(chunk["b_ids"])
            )
            scores = {
                name: chunk[name].to_numpy() + delta
                for name, delta in shard.value.score(links).items()
            }
            yield pa.record_batch(
                {name: chunk[name] for name in chunk.column_names} | scores
            )

    return aligned.mapInArrow(update_scores, aligned.schema)


def _count_links_by_pair(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return partial link counts ``n`` per ``pair``, pre-aggregated within each task as far as memory allows."""
    get_aligner = tokenizers.aligner(docs.sparkSession)

    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("pair", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return pa.table({"pair": totals["pair"], "n": totals["n_sum"]}).sort_by("pair")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
            pairs, counts = np.unique(
                get_aligner().align(chunk["text"]).pairs(), return_counts=True
            )
            buffer.append(pa.table({"pair": pairs, "n": counts}))
            if sum(map(len, buffer)) > _TALLIED_PAIRS:
                buffer = [merge_counts(buffer)]
                if 2 * len(buffer[0]) > _TALLIED_PAIRS:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    return docs.select("text").mapInArrow(count_partition, "pair bigint, n bigint")


def _compute_shard_boundaries(
    distinct_pairs: DataFrame, pairs_per_shard: int
) -> list[int]:
    """Return the first B id of each shard, followed by an exclusive upper bound.

    A shard can exceed the limit only if it contains a single B id. One row per B id is collected to the driver,
    so the collect is bounded by the vocabulary size.
    """
    boundaries = [0]
    remaining_capacity = pairs_per_shard
    for b_id, n_pairs in sorted(
        distinct_pairs.groupBy(shiftright("pair", 32)).count().collect()
    ):
        if remaining_capacity < n_pairs and remaining_capacity < pairs_per_shard:
            boundaries.append(b_id)
            remaining_capacity = pairs_per_shard
        remaining_capacity -= n_pairs
    return [*boundaries, 1 << 31]


def _count_shard(distinct_pairs: DataFrame, partial_counts: DataFrame) -> DataFrame:
    """Return one row with the shard's perfect hash and its ``counts`` by slot, or no rows if it has no pairs."""

    def build_hash(pairs: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [_serialize_hash(PerfectHash.of(pairs["pair"].to_numpy()))]
        )

    hash_df = materialize(
        distinct_pairs.withColumn("node", lit(0))
        .groupBy("node")
        .applyInArrow(build_hash, _HASH_SCHEMA)
    )
    row = hash_df.first()
    if not row:
        return hash_df.withColumn("counts", lit(b""))
    index = distinct_pairs.sparkSession.sparkContext.broadcast(
        _deserialize_hash(row.asDict())
    )

    def to_vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(index.value.keys), np.int64)
        for batch in batches:
            slots = index.value.slots(batch["pair"].to_numpy())
            if (slots < 0).any():
                raise ValueError("a tallied pair is missing from the perfect hash")
            np.add.at(vector, slots, batch["n"].to_numpy())
        if vector.any():
            yield pa.record_batch({"counts": [vector.tobytes()]})

    counts_df = _tree_sum(
        partial_counts.mapInArrow(to_vector, "counts binary"),
        partial_counts.rdd.getNumPartitions(),
    )
    shard = materialize(combine_summaries(hash_df, counts_df))
    index.unpersist()
    return shard


def _tree_sum(vectors: DataFrame, n_vectors: int) -> DataFrame:
    """Sum the per-partition ``counts`` vectors by tree aggregation, which limits how many each task receives."""

    def sum_vectors(group: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(counts.as_buffer(), np.int64) for counts in group["counts"]
        )
        return pa.table({"node": group["node"][:1], "counts": [total.tobytes()]})

    partial_sums = vectors.withColumn("node", spark_partition_id().cast("long"))
    while True:
        n_vectors = -(-n_vectors // _VECTORS_PER_SUM) or 1
        repartitioned = partial_sums.withColumn(
            "node", col("node") % n_vectors
        ).repartition(n_vectors, "node")
        partial_sums = repartitioned.groupBy("node").applyInArrow(
            sum_vectors, "node bigint, counts binary"
        )
        if n_vectors == 1:
            return partial_sums


def _serialize_hash(index: PerfectHash) -> dict[str, bytes]:
    return {name: array.tobytes() for name, array in asdict(index).items()}


def _deserialize_hash(row: dict) -> PerfectHash:
    return PerfectHash(*(np.frombuffer(row[name], np.int64) for name in _HASH_FIELDS))
