"""Helpers for processing Arrow batches of text as flat NumPy arrays inside a Spark task."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from ratingloop.execution import materialize

T = TypeVar("T")

# Intermediate arrays are roughly a dozen times larger than the text, so batches are split into chunks of about this size.
_CHUNK_BYTES = 1 << 20
_ROW_BYTES = 128

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that lazily calls ``factory(*args)`` once per Python worker in a job and caches the result."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batch size for jobs run inside the block, unless the session already sets a limit.

    Spark's default batches hold up to 64 MB of text, with several copies in the JVM and in each worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_CONFIG_KEY)


def with_small_batches(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` under ``small_batches``, or return them unchanged if the session already sets a limit.

    Cloning the session would keep evaluation lazy, but executors run separate Python workers for each session.
    """
    if rows.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is not None:
        return rows
    with small_batches(rows.sparkSession):
        return materialize(rows)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty chunks with about ``size`` bytes of ``column`` each."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        n_chunks = max(round(row_sizes.sum() / size), 1)
        chunk_starts = np.flatnonzero(
            np.diff((row_sizes.cumsum() - 1) * n_chunks // row_sizes.sum(), prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array; the inverse of ``flatten_bytes``. Offsets are in elements of ``data``, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sort_and_deduplicate_segments(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each segment and the new offsets. Sorts ``values`` in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


class WordBatch:
    """A batch of texts split into words on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owner[i]``; ``digests[i]`` is the hash of its
    normalized form. Text ``t`` starts at word ``offsets[t]`` and at byte ``byte_offsets[t]``.
    """

    def __init__(self, texts: pa.Array, normalize: Callable[[bytes], bytes]):
        self.data, self.byte_offsets = flatten_bytes(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        after_delimiter = np.concatenate([[True], ~in_word])
        after_delimiter[self.byte_offsets] = True
        before_delimiter = np.concatenate([~in_word, [True]])
        before_delimiter[self.byte_offsets] = True
        self.starts = np.flatnonzero(in_word & after_delimiter[:-1])
        self.ends = np.flatnonzero(in_word & before_delimiter[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.owner = offsets_to_segment_ids(self.offsets)
        encoded = to_binary_array(
            self.data.compress(in_word), lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        normalized = map(normalize, encoded.dictionary.to_numpy(zero_copy_only=False))
        self.digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, normalized), np.uint64
        )[encoded.indices.to_numpy()]

    def begins_run(self, length: int) -> np.ndarray:
        """Return a mask of the words that start a complete n-gram of ``length`` words within their text."""
        return np.arange(len(self.starts)) + length <= self.offsets[1:][self.owner]

    def run_digests(self, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words starting at each word. Only valid where ``begins_run`` is true."""
        if length == 1:
            return self.digests.copy()
        half_digests = self.run_digests(length // 2)
        combined = mix64(
            half_digests * GOLDEN_RATIO_64 + np.roll(half_digests, -(length // 2))
        )
        return (
            mix64(combined * GOLDEN_RATIO_64 + np.roll(self.digests, 1 - length))
            if length % 2
            else combined
        )

    def span_digests(self, offsets: np.ndarray) -> np.ndarray:
        """Hash each span of words delimited by ``offsets``, which must cover all words."""
        positions = (
            np.arange(len(self.starts)) - offsets[offsets_to_segment_ids(offsets)]
        )
        prefix_sums = np.zeros(len(positions) + 1, np.uint64)
        np.cumsum(
            mix64(self.digests + positions.astype(np.uint64) * GOLDEN_RATIO_64),
            out=prefix_sums[1:],
        )
        return np.diff(prefix_sums[offsets])
