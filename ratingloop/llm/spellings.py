"""Group spelling variants by mapping each rare word to a more frequent word at edit distance 1.

Two distinct words are one insertion, deletion or substitution apart if and only if the lengths of their common
prefix and common suffix sum to at least the longer word's length minus one. This check is vectorised over padded
code point matrices, one pair of tiles at a time.

*Blocking* limits comparisons to candidate pairs. The positions of the longer word are split into windows, and a
block holds the words that match before and after one window. A pair is counted only in the block whose window
contains its first mismatch. Oversized blocks are split by subdividing their window, so the work scales linearly
with the vocabulary. Tasks emit one summary per word and block, never individual pairs.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    sort_array,
    struct,
    translate,
    when,
)

from ratingloop.errors import JobError
from ratingloop.execution import (
    run_with_scratch_cleanup,
    materialize,
    create_scratch_path,
)
from ratingloop.functions.columns import evaluate_once
from ratingloop.llm.arrays import flatten_bytes, lengths_to_offsets
from ratingloop.llm.expressions import extract_words
from ratingloop.llm.staging import lookup_join, stage
from ratingloop.operators.joins import lookup
from ratingloop.sources.parquet import write_parquet

# Matches runs of ASCII letters and Latin-1 characters from U+00C0 to U+00FF.
LETTERS_PATTERN = r"[A-Za-zÀ-ÿ]+"

WORDS_PER_BLOCK = 1_024

_WINDOWS = 3
_CELLS_AT_ONCE = 1 << 22
_PADDING = -1

# ``longer`` is the length of the longer word in a pair, and the window covers its positions [``start``, ``end``).
_BLOCK_KEYS = ["longer", "start", "end", "outside"]
_SUMMARY_SCHEMA = "word string, n_near bigint, best string, best_n bigint"


@dataclass(frozen=True)
class SpellingRules:
    """Thresholds for grouping spellings.

    A word needs at least ``min_length`` code points and ``min_count`` occurrences. Its preferred spelling (``form``)
    must be at least ``min_ratio`` times as frequent.
    """

    min_length: int = 5
    min_count: int = 3
    min_ratio: float = 2

    def __post_init__(self) -> None:
        if self.min_ratio <= 1:
            raise JobError(
                "min_ratio must exceed 1, or forms could lead round in a circle"
            )


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LETTERS_PATTERN
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for every match of ``pattern`` in each full text, lowercasing only A to Z.

    Null and empty texts produce no rows, duplicate rows are not deduplicated, and other columns are ignored.
    """
    word = col("word")
    ascii_lowercased = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(octet_length(word) == length(word), lower(word)).otherwise(
        ascii_lowercased
    )
    matches = docs.select(
        "doc_id", explode(extract_words("text", pattern)).alias("word")
    )
    return matches.select("doc_id", evaluate_once(lowercased).alias("word"))


def group_spellings(
    occurrences: DataFrame,
    rules: SpellingRules = SpellingRules(),
    words_per_block: int = WORDS_PER_BLOCK,
) -> DataFrame:
    """Return one row per distinct ``word`` that meets the length and frequency thresholds.

    - ``n``: the word's count, and ``n_near``: its number of neighbours (words at edit distance 1).
    - ``form``, ``form_n``: the most frequent neighbour and its count, or null if it does not meet ``min_ratio``.
      Ties are broken by code point order.
    - ``root``: the last word in the chain of ``form`` links, or the word itself if it has no form.

    Null words are skipped, all other rows are counted, and other columns are ignored. Empty input gives no rows.
    Words of any length and script are compared in full. ``words_per_block`` affects performance, not the result.
    """

    def build_groups() -> DataFrame:
        eligible_words = occurrences.select("word").filter(
            length("word") >= max(rules.min_length, 1)
        )
        word_counts = eligible_words.groupBy("word").agg(count("*").alias("n"))
        words = materialize(word_counts.filter(col("n") >= rules.min_count))
        summaries = _build_blocks(words, words_per_block).mapInArrow(
            _compare_blocks, _SUMMARY_SCHEMA
        )
        best_neighbour = F.min(
            when(isnotnull("best"), struct((-col("best_n")).alias("minus_n"), "best"))
        )
        neighbour_stats = (
            words.unionByName(summaries, allowMissingColumns=True)
            .groupBy("word")
            .agg(
                F.max("n").alias("n"),
                coalesce(F.sum("n_near"), lit(0)).alias("n_near"),
                best_neighbour.alias("top"),
            )
        )
        form = when(-col("top.minus_n") >= col("n") * rules.min_ratio, col("top"))
        words_with_forms = neighbour_stats.select(
            "word",
            form["best"].alias("form"),
            "n",
            "n_near",
            (-form["minus_n"]).alias("form_n"),
        )
        return _with_roots(materialize(words_with_forms)).select(
            "word", "form", "root", "n", "n_near", "form_n"
        )

    return run_with_scratch_cleanup(occurrences.sparkSession, build_groups)


def _build_blocks(words: DataFrame, words_per_block: int) -> DataFrame:
    """Return one row per block, with its ``members`` sorted by descending frequency.

    Only single-position windows cannot be split further. Their blocks have at most one word per letter of the alphabet.
    """
    words_with_lengths = words.selectExpr(
        "word", "n", "explode(array(length(word), length(word) + 1)) AS longer"
    )
    pending = words_with_lengths.selectExpr("*", "0 AS start", "longer AS end")
    finalised = []
    while pending is not None:
        members = _split_windows(pending)
        block_sizes = members.filter("end - start > 1").groupBy(*_BLOCK_KEYS).count()
        oversized_blocks = stage(
            block_sizes.filter(col("count") > words_per_block).select(*_BLOCK_KEYS)
        )
        finalised.append(
            lookup_join(members, oversized_blocks, _BLOCK_KEYS, "anti")
            if oversized_blocks.count
            else members
        )
        pending = (
            materialize(lookup_join(members, oversized_blocks, _BLOCK_KEYS, "semi"))
            if oversized_blocks.count
            else None
        )
    sorted_members = sort_array(
        collect_list(struct((-col("n")).alias("minus_n"), "word"))
    )
    # Nearly all blocks are tiny, so partial aggregation before the shuffle would save nothing.
    blocks = (
        reduce(DataFrame.union, finalised)
        .repartition(*_BLOCK_KEYS)
        .groupBy(*_BLOCK_KEYS)
        .agg(sorted_members.alias("members"))
    )
    return blocks.filter(
        "size(members) > 1 AND exists(members, member -> length(member.word) = longer)"
    )


def _split_windows(members: DataFrame) -> DataFrame:
    """Explode each row into one row per sub-window, with a hash of the characters ``outside`` that sub-window."""
    boundaries = [
        f"int(start + bigint(end - start) * {i} DIV {_WINDOWS})"
        for i in range(_WINDOWS + 1)
    ]
    window_structs = ", ".join(
        f"struct({start} AS start, {end} AS end)"
        for start, end in zip(boundaries, boundaries[1:])
    )
    exploded = members.selectExpr(
        "word", "n", "longer", f"inline(array({window_structs}))"
    ).filter("start < end")
    return exploded.withColumn(
        "outside", expr("xxhash64(left(word, start), right(word, longer - end))")
    )


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and most frequent neighbour of each word that has neighbours in its block."""
    for batch in batches:
        block_sizes = batch["members"].value_lengths().to_numpy()
        members = batch["members"].flatten()
        words = members.field("word")
        counts = -members.field("minus_n").to_numpy()
        block_offsets = lengths_to_offsets(block_sizes)
        widths, start, end = (
            batch[name].to_numpy() for name in ("longer", "start", "end")
        )
        code_points = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<i4"
        )
        word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        n_neighbours, best_indices = np.zeros((2, len(words)), np.int64)
        for block_indices in _batch_blocks_by_shape(block_sizes, widths):
            word_indices = block_offsets[block_indices, None] + np.arange(
                block_sizes[block_indices[0]]
            )
            forward, backward = _pad_code_points(
                code_points,
                word_offsets[word_indices],
                word_offsets[word_indices + 1],
                widths[block_indices[0]],
            )
            n_neighbours[word_indices], first_neighbour = _compare_tiles(
                forward, backward, start[block_indices], end[block_indices]
            )
            best_indices[word_indices] = (
                block_offsets[block_indices, None] + first_neighbour
            )
        matched = np.flatnonzero(n_neighbours)
        summaries = [
            words.take(matched),
            n_neighbours[matched],
            words.take(best_indices[matched]),
            counts[best_indices[matched]],
        ]
        yield pa.record_batch(summaries, ["word", "n_near", "best", "best_n"])


def _batch_blocks_by_shape(
    block_sizes: np.ndarray, widths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices of blocks with the same matrix shape, in batches small enough to compare at once."""
    shape_keys = (block_sizes.astype(np.int64) << 32) | widths
    order = np.argsort(shape_keys)
    for shape_group in filter(
        len, np.split(order, np.flatnonzero(np.diff(shape_keys[order])) + 1)
    ):
        batch_size = max(
            _CELLS_AT_ONCE
            // (int(block_sizes[shape_group[0]]) ** 2 * int(widths[shape_group[0]])),
            1,
        )
        yield from (
            shape_group[offset : offset + batch_size]
            for offset in range(0, len(shape_group), batch_size)
        )


def _pad_code_points(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return forward and reversed padded code point arrays, each indexed by (block, word, position)."""
    positions = np.arange(width)
    in_bounds = positions < (ends - starts)[..., None]
    forward = starts[..., None] + positions
    backward = ends[..., None] - 1 - positions
    return tuple(
        np.where(in_bounds, code_points.take(indices, mode="clip"), _PADDING)
        for indices in (forward, backward)
    )


def _compare_tiles(
    forward: np.ndarray, backward: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per block and word, the count and lowest index of neighbours whose first mismatch is in the window."""
    n_blocks, n_words, width = forward.shape
    tile_size = max(math.isqrt(_CELLS_AT_ONCE // width), 1)
    tiles = [
        slice(offset, offset + tile_size) for offset in range(0, n_words, tile_size)
    ]
    is_longer = forward[:, :, -1] != _PADDING
    word_indices = np.arange(n_words)
    n_neighbours = np.zeros((n_blocks, n_words), np.int64)
    first_neighbour = np.full((n_blocks, n_words), n_words)
    for left, right in product(tiles, tiles):
        prefix_len, suffix_len = (
            (matrix[:, left, None] != matrix[:, None, right]).argmax(axis=-1)
            for matrix in (forward, backward)
        )
        is_neighbour = (
            (prefix_len + suffix_len >= width - 1)
            & (prefix_len >= start[:, None, None])
            & (prefix_len < end[:, None, None])
        )
        is_neighbour &= (is_longer[:, left, None] | is_longer[:, None, right]) & (
            word_indices[left, None] != word_indices[right]
        )
        n_neighbours[:, left] += is_neighbour.sum(axis=-1)
        first_neighbour[:, left] = np.minimum(
            first_neighbour[:, left],
            np.where(is_neighbour, word_indices[right], n_words).min(axis=-1),
        )
    return n_neighbours, first_neighbour


def _with_roots(words: DataFrame) -> DataFrame:
    """Resolve each word's ``root`` by pointer doubling. Counts grow geometrically along a chain, so chains are short."""
    pointers = words.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    changed = True
    while changed:
        with_next_hop = lookup(
            pointers, pointers.selectExpr("word AS root", "root AS beyond"), ["root"]
        )
        updated = with_next_hop.selectExpr(
            "word", "coalesce(beyond, root) AS root", "beyond IS NOT NULL AS moved"
        )
        write_result = write_parquet(
            updated,
            create_scratch_path(words.sparkSession, "roots"),
            moved=bool_or("moved"),
        )
        pointers = write_result.rows.drop("moved")
        changed = write_result.measures["moved"]
    return words.join(pointers, "word", "left").withColumn(
        "root", coalesce("root", "word")
    )
