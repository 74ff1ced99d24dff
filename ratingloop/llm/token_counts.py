"""Token counting backed by a persistent cache, so each text is encoded only once per tokenizer.

The cache is an append-only directory of Parquet files::

    cache/tokenizer=<version digest>/run=<random name>/part-*.parquet     (digest, n_tokens)

Each row is valid independently of the others, so partial writes and concurrent runs that append the same text
cannot corrupt the cache.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    unhex,
)
from pyspark.sql.types import StructType

from ratingloop.execution import run_with_scratch_cleanup, create_local_df, materialize
from ratingloop.llm.arrays import iter_chunks, cache_per_worker, small_batches
from ratingloop.llm.expressions import null_to_empty
from ratingloop.llm.pieces import (
    BYTES_PER_CALL,
    collapses_whitespace,
    library_encoder,
    read_tokenizer_file,
)
from ratingloop.llm.staging import lookup_join_texts, stage
from ratingloop.operators.joins import lookup
from ratingloop.sources import files
from ratingloop.sources.parquet import write_parquet

_COUNTS_SCHEMA = "digest binary, n_tokens bigint"


@dataclass(frozen=True)
class TokenizerFile:
    """The raw ``contents`` of a SentencePiece model or a ``tokenizers`` JSON file."""

    contents: bytes
    is_sentence_piece: bool = False

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        return cls(read_tokenizer_file(name, directory), name.endswith(".model"))

    @property
    def version(self) -> str:
        """A hash of the file contents and library version, which together determine a text's token count."""
        library = sentencepiece if self.is_sentence_piece else tokenizers
        return hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + self.contents
        ).hexdigest()

    def normalise(self, text: Column | str) -> Column:
        """Replace null with an empty string and collapse whitespace if the tokenizer does. Counts are unaffected."""
        if not self.is_sentence_piece and collapses_whitespace(
            json.loads(self.contents)
        ):
            return regexp_replace(null_to_empty(text), r"[\x20\x09-\x0D]+", " ")
        return null_to_empty(text)


@dataclass(frozen=True)
class CountCache:
    """Token counts cached under ``path`` for one ``tokenizer``. The directory does not need to exist yet."""

    spark: SparkSession
    path: str
    tokenizer: TokenizerFile

    def read(self) -> DataFrame:
        """Return ``n_tokens`` keyed by the SHA-256 ``digest`` of the normalised text. May contain duplicates."""
        if not files.exists(self.spark, self._folder):
            return create_local_df(self.spark, [], StructType.fromDDL(_COUNTS_SCHEMA))
        return self.spark.read.schema(_COUNTS_SCHEMA).parquet(
            self._folder, recursiveFileLookup=True
        )

    def append(self, counts: DataFrame) -> DataFrame:
        """Append counts to the cache and return the written rows."""
        return write_parquet(
            counts, files.join(self._folder, f"run={uuid.uuid4().hex}")
        ).rows

    @property
    def _folder(self) -> str:
        return files.join(self.path, f"tokenizer={self.tokenizer.version}")


def count_tokens(docs: DataFrame, cache: CountCache) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and a ``cached`` flag (true on a cache hit) for each document.

    Cache misses are deduplicated, encoded and appended to the cache. Counts match the tokenizer library's,
    without BOS, EOS or padding tokens and without truncation.

    Null text is treated as empty and has zero tokens. Each input row produces one output row, even if its id is
    null or duplicated; other columns are ignored. Empty input returns no rows and leaves the cache unchanged.
    Texts are encoded in full regardless of length, which temporarily takes about a dozen times their size in memory.
    """
    normalised_text = cache.tokenizer.normalise("text")
    digest = unhex(sha2(normalised_text, 256)).alias("digest")
    doc_digests = materialize(
        docs.select(
            "doc_id",
            octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
            digest,
        )
    )

    def count_distinct_texts() -> DataFrame:
        digest_counts = doc_digests.groupBy("digest").agg(F.count("*").alias("copies"))
        grouped = digest_counts.join(cache.read(), "digest", "left").groupBy(
            "digest", "copies"
        )
        digest_stats = materialize(grouped.agg(F.max("n_tokens").alias("n_tokens")))
        hits = digest_stats.filter("n_tokens IS NOT NULL").selectExpr(
            "digest", "n_tokens", "true AS cached"
        )
        if (
            misses := _find_uncached_texts(
                docs.select(digest, normalised_text.alias("text")), digest_stats
            )
        ) is None:
            return hits
        return hits.union(
            cache.append(_encode(misses, cache.tokenizer)).withColumn(
                "cached", lit(False)
            )
        )

    with small_batches(docs.sparkSession):
        counts = run_with_scratch_cleanup(docs.sparkSession, count_distinct_texts)
    return lookup(doc_digests, counts, ["digest"]).select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _find_uncached_texts(texts: DataFrame, digest_stats: DataFrame) -> DataFrame | None:
    """Return one row per uncached digest, or None if there are no cache misses.

    Texts that occur once are filtered in place with a semi or anti join, whichever needs fewer keys.
    Duplicated texts are deduplicated within each task before the shuffle.
    """
    is_miss = isnull("n_tokens")
    is_unique_miss = is_miss & (col("copies") == 1)
    is_duplicate_miss = is_miss & (col("copies") > 1)
    n_texts, n_unique, n_duplicated = digest_stats.agg(
        F.count("*"), count_if(is_unique_miss), count_if(is_duplicate_miss)
    ).first()
    if not n_unique and not n_duplicated:
        return None

    def filter_texts(condition: Column, how: str) -> DataFrame:
        return lookup_join_texts(
            texts,
            stage(digest_stats.filter(condition).select("digest")),
            ["digest"],
            how,
        )

    misses = (
        filter_texts(is_unique_miss, "semi")
        if 2 * n_unique < n_texts
        else filter_texts(~is_unique_miss, "anti")
    )
    return (
        misses.union(filter_texts(is_duplicate_miss, "semi").distinct())
        if n_duplicated
        else misses
    )


def _encode(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    make_counter = (
        _sentence_piece_counter if tokenizer.is_sentence_piece else _library_counter
    )
    get_counter = cache_per_worker(texts.sparkSession, make_counter, tokenizer.contents)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size=BYTES_PER_CALL):
            yield pa.record_batch(
                {"digest": chunk["digest"], "n_tokens": get_counter()(chunk["text"])}
            )

    return texts.mapInArrow(count_partition, _COUNTS_SCHEMA)


def _library_counter(contents: bytes) -> Callable[[pa.Array], np.ndarray]:
    encode = library_encoder(contents.decode())
    return lambda texts: np.diff(encode(texts)[1])


def _sentence_piece_counter(contents: bytes) -> Callable[[pa.Array], np.ndarray]:
    encode = sentencepiece.SentencePieceProcessor(model_proto=contents).encode

    def count(texts: pa.Array) -> np.ndarray:
        decoded = (
            text.decode(errors="replace")
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return np.fromiter((len(encode(text)) for text in decoded), np.int64)

    return count
