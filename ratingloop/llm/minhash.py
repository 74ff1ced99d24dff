"""Near-duplicate detection using SuperMinHash (Ertl, 2017), LSH banding, pair verification and union-find.

Signatures only generate candidate pairs; every link is verified against the full shingle sets. Bucket sizes are not
capped, so two near-duplicates that share a band always end up in the same connected component. With 32 bands of
4 values, a pair with Jaccard similarity 0.8 shares no band with probability below 1e-7.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, min_by, struct, to_json

from ratingloop.execution import run_with_scratch_cleanup
from ratingloop.llm.arrays import (
    GOLDEN_RATIO_64,
    WordBatch,
    iter_chunks,
    to_list_array,
    offsets_to_segment_ids,
    mix64,
    small_batches,
    sort_and_deduplicate_segments,
)
from ratingloop.llm.components import (
    components_to_links,
    connected_components,
    union_find,
    with_component,
)
from ratingloop.llm.overlap import (
    Buckets,
    deduplicate_by_digest,
    verify_pairs,
    find_cross_component_links,
)
from ratingloop.llm.staging import lookup_join, lookup_join_texts, stage

# A signature value is a rank followed by this many random bits; the remaining hash bits select the position.
_FRACTION_BITS = 40
_INDEX_BITS = 64 - _FRACTION_BITS
_ELEMENTS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents are linked if the Jaccard similarity of their ``shingle_words``-word shingle sets reaches ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_width: int = 4


def find_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in its component) and ``kept`` flag.

    Text is tokenised on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle size forms a single
    shingle. A null text, or one with no words, has no shingles and is never linked. Rows with the same ``doc_id``
    are treated as one document, which can be linked through any of their texts. Rows with a null ``doc_id`` are
    excluded from matching and kept. Other columns are ignored, and empty input returns no rows. Texts are never
    truncated, and shingling one temporarily uses roughly a dozen times its size in memory.
    """
    with small_batches(docs.sparkSession):
        return run_with_scratch_cleanup(
            docs.sparkSession, lambda: _flag_near_duplicates(docs, settings)
        )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, unchanged and deterministically deduplicated by ``doc_id``."""
    id_counts_df = (
        find_near_duplicates(docs, settings).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = stage(
        id_counts_df.filter("not kept or count > 1").select("doc_id", "kept")
    )
    unique_df = lookup_join_texts(docs, duplicate_ids, ["doc_id"], "anti")
    repeated_kept_ids = stage(duplicate_ids.rows.filter("kept"))
    if not repeated_kept_ids.count:
        return unique_df
    repeated_df = lookup_join_texts(docs, repeated_kept_ids, ["doc_id"], "semi").select(
        "doc_id", struct("*").alias("doc")
    )
    return unique_df.union(
        repeated_df.groupBy("doc_id")
        .agg(min_by("doc", to_json("doc")).alias("doc"))
        .select("doc.*")
    )


def super_min_hash(
    elements: np.ndarray, offsets: np.ndarray, signature_length: int
) -> np.ndarray:
    """Compute a signature of ``signature_length`` values for each set of 64-bit ``elements`` delimited by ``offsets``.

    Each element seeds a permutation of the signature positions and assigns the j-th position the candidate value j
    plus a random fraction; each position keeps its minimum. Because one element can supply the minimum for only a few
    positions, the fraction of equal values estimates similarity with as little as half the variance of standard MinHash.
    The permutation is generated incrementally and stops once no later candidate could lower the set's signature.
    """
    signatures = np.full(
        (len(offsets) - 1, signature_length), np.iinfo(np.uint64).max, np.uint64
    )
    all_set_ids = offsets_to_segment_ids(offsets)
    for start in range(0, len(elements), _ELEMENTS_PER_CHUNK):
        rng_states, set_ids = (
            values[start : start + _ELEMENTS_PER_CHUNK]
            for values in (elements, all_set_ids)
        )
        permutations = np.tile(
            np.arange(signature_length, dtype=np.min_scalar_type(signature_length - 1)),
            len(rng_states),
        )
        permutation_starts = np.arange(len(rng_states)) * signature_length
        for rank in range(signature_length):
            rng_states = rng_states + GOLDEN_RATIO_64
            hashes = mix64(rng_states)
            swap_offsets = (
                (hashes & (1 << _INDEX_BITS) - 1) * (signature_length - rank)
                >> _INDEX_BITS
            ).view(np.int64)
            current_indices = permutation_starts + rank
            positions = permutations[current_indices + swap_offsets]
            permutations[current_indices + swap_offsets] = permutations[current_indices]
            np.minimum.at(
                signatures.ravel(),
                set_ids * signature_length + positions,
                rank << _FRACTION_BITS | hashes >> _INDEX_BITS,
            )
            active_indices = np.flatnonzero(
                (signatures.max(axis=1) >> _FRACTION_BITS > rank)[set_ids]
            )
            if not len(active_indices):
                break
            rng_states = rng_states[active_indices]
            set_ids = set_ids[active_indices]
            permutation_starts = permutation_starts[active_indices]
    return signatures


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle digests of each text and the offsets that delimit the texts."""
    words = WordBatch(texts, bytes.lower)
    digests = words.run_digests(shingle_words)
    is_shingle_start = words.begins_run(shingle_words)
    word_counts = np.diff(words.offsets)
    is_short = (word_counts > 0) & (word_counts < shingle_words)
    if is_short.any():
        short_text_starts = words.offsets[:-1][is_short]
        digests[short_text_starts], is_shingle_start[short_text_starts] = (
            words.span_digests(words.offsets)[is_short],
            True,
        )
    shingle_starts = np.flatnonzero(is_shingle_start)
    return sort_and_deduplicate_segments(
        digests[shingle_starts], np.searchsorted(shingle_starts, words.offsets)
    )


def _flag_near_duplicates(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    texts_df = docs.select(col("doc_id").cast("long").alias("id"), "text")
    sketches = stage(_compute_sketches(texts_df, settings))
    deduplicated_df, exact_duplicate_links = deduplicate_by_digest(
        sketches.rows.filter("n_shingles > 0 and id is not null"), sketches
    )
    buckets = Buckets(
        deduplicated_df.select("id", explode("bands").alias("bucket")), sketches
    )
    shingle_sets = stage(
        _build_full_sets(
            lookup_join_texts(texts_df, buckets.ids, ["id"], "semi"), settings
        ).distinct()
    )
    leader_links = verify_pairs(
        buckets.leader_pairs(), shingle_sets, settings.threshold
    )
    leader_components = connected_components(leader_links, union_find, sketches)
    unresolved_df = lookup_join(
        shingle_sets.rows, buckets.unsettled(leader_components), ["id"], "inner"
    )
    cross_component_links = find_cross_component_links(
        unresolved_df, settings.threshold, shingle_sets
    )
    components = connected_components(
        cross_component_links.union(components_to_links(leader_components)).union(
            exact_duplicate_links
        ),
        union_find,
        sketches,
    )
    clustered_df = with_component(sketches.rows.select("id", "n_shingles"), components)
    return clustered_df.selectExpr(
        "id as doc_id",
        "n_shingles",
        "component as component_id",
        "id <=> component as kept",
    )


def _compute_sketches(texts_df: DataFrame, settings: SimilaritySettings) -> DataFrame:
    signature_length = settings.bands * settings.band_width

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, offsets = build_shingle_sets(
                chunk["text"], settings.shingle_words
            )
            signature_hashes = mix64(
                super_min_hash(shingles, offsets, signature_length)
                + np.arange(signature_length, dtype=np.uint64) * GOLDEN_RATIO_64
            )
            band_hashes = (
                signature_hashes.reshape(-1, settings.band_width)
                .sum(axis=1)
                .view(np.int64)
            )
            columns = {
                "id": chunk["id"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets)
                ],
                "bands": to_list_array(
                    band_hashes, np.arange(len(chunk) + 1) * settings.bands
                ),
            }
            yield pa.record_batch(columns)

    return texts_df.mapInArrow(
        sketch_batches,
        "id bigint, n_shingles bigint, digest binary, bands array<bigint>",
    )


def _build_full_sets(texts_df: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Recompute shingle sets for the few documents in candidate pairs, since the sets are larger to store than the texts."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, offsets = build_shingle_sets(
                chunk["text"], settings.shingle_words
            )
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "members": to_list_array(shingles.view(np.int64), offsets),
                }
            )

    return texts_df.mapInArrow(shingle_batches, "id bigint, members array<bigint>")
