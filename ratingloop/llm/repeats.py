"""Corpus-wide text deduplication by hashing lines or paragraphs.

Units (lines or paragraphs) are normalised, hashed and grouped by digest across the corpus, and the earliest
occurrence of each is kept. To catch passages pasted into the middle of a line, runs of ``passage_words`` words
(n-grams) are treated as units too. Hashing every run would shuffle one row per word. Instead, each run is
represented by its anchor, the minimum digest of its half-length n-grams, and only runs whose anchor occurs in
multiple documents are compared. Identical runs have identical anchors, so there are no false negatives.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    get,
    inline,
    isnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from ratingloop.execution import run_with_scratch_cleanup
from ratingloop.llm.arrays import (
    WordBatch,
    iter_chunks,
    to_list_array,
    small_batches,
    sort_and_deduplicate_segments,
)
from ratingloop.llm.expressions import let, unpack
from ratingloop.llm.staging import Staged, lookup_join, lookup_join_texts, stage

_DOC_KEYS = ["rank", "version"]
_MAX_RANK = 2**63 - 1
_BREAKS_BEFORE_UNIT = {"line": 1, "paragraph": 2}
_UNIT_SCHEMA = "digest bigint, start int, end int"


@dataclass(frozen=True)
class DedupSettings:
    """Deduplication thresholds. A duplicate unit of type ``kind`` is removed if it has at least ``min_words`` words
    or occurs in at least ``min_documents`` documents. Any run of ``passage_words`` words found in an earlier
    document is also removed.

    Short lines in few documents may repeat by chance, so they are kept. ``min_documents=1`` disables this exemption.
    """

    kind: Literal["line", "paragraph"] = "line"
    min_words: int = 20
    passage_words: int = 50
    min_documents: int = 10


def remove_repeats(
    docs: DataFrame,
    settings: DedupSettings = DedupSettings(),
    rank: Column | str = "doc_id",
) -> DataFrame:
    """Remove duplicate spans from ``text`` and list their original (start, end) UTF-8 byte offsets in ``removed``.

    Units are compared by their words, ignoring case, Unicode form and whitespace. The occurrence with the lowest
    integer ``rank`` is kept (nulls last), and within a document the first line is kept. Duplicate rows count as
    one document and get the same result. Null and empty texts are unchanged, and a text may become empty.
    All rows and other columns are preserved, except that an existing ``removed`` is replaced. Empty input gives
    empty output. Texts up to Spark's 2 GB limit are processed in full, using roughly a dozen times their size in memory.
    """
    keys = [
        coalesce(rank, lit(_MAX_RANK)).cast("long").alias("rank"),
        F.hash("text").alias("version"),
    ]
    with small_batches(docs.sparkSession):
        removal_spans = run_with_scratch_cleanup(
            docs.sparkSession,
            lambda: _find_removal_spans(docs.select(*keys, "text"), settings),
            stage,
        )
    docs_with_spans = lookup_join_texts(
        docs.select(*keys, struct("*").alias("doc")), removal_spans, _DOC_KEYS
    )
    original_bytes = col("doc.text").cast("binary")
    removed = when(isnull("cuts"), array()).otherwise(
        let(original_bytes, _extend_spans_over_empty_lines)
    )
    text = when(size("removed") == 0, col("doc.text")).otherwise(
        let(original_bytes, _strip_removed_spans)
    )
    return unpack(
        docs_with_spans.withColumn("removed", removed),
        "doc",
        text=text,
        removed=col("removed"),
    )


def _find_removal_spans(texts: DataFrame, settings: DedupSettings) -> DataFrame:
    doc_features = stage(_extract_units_and_anchors(texts, settings)).rows
    lines = doc_features.select(*_DOC_KEYS, inline("lines"))
    meets_threshold = (F.max("n_words") >= settings.min_words) | (
        count_distinct(*_DOC_KEYS) >= settings.min_documents
    )
    line_spans = stage(
        _merge_spans(
            _find_duplicate_occurrences(
                lines, struct(*_DOC_KEYS, "start"), meets_threshold
            )
        )
    )
    runs = stage(
        _extract_candidate_runs(
            lookup_join_texts(
                texts,
                _find_candidate_docs(doc_features, line_spans),
                _DOC_KEYS,
                "inner",
            ),
            settings,
        )
    ).rows
    return _merge_spans(
        _find_duplicate_occurrences(runs, col("rank")).union(
            line_spans.rows.select(*_DOC_KEYS, inline("cuts"))
        )
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, order_by: Column, having: Column | bool = True
) -> DataFrame:
    """Return all but the earliest occurrence of each digest that satisfies the aggregate condition ``having``."""
    is_removable = (F.min(order_by) != F.max(order_by)) & having
    digest_stats = occurrences.groupBy("digest").agg(
        F.min(order_by).alias("earliest"), is_removable.alias("removable")
    )
    duplicate_digests = stage(digest_stats.filter("removable").drop("removable"))
    return (
        lookup_join(occurrences, duplicate_digests, ["digest"], "inner")
        .filter(order_by > col("earliest"))
        .select(*_DOC_KEYS, "start", "end")
    )


def _find_candidate_docs(doc_features: DataFrame, line_spans: Staged) -> Staged:
    """Return documents that share anchors with another, with those anchors and the line spans marked for removal."""
    anchors = doc_features.select(*_DOC_KEYS, explode("anchors").alias("anchor"))
    shared_anchors = stage(
        anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    anchors_per_doc = (
        lookup_join(anchors, shared_anchors, ["anchor"], "semi")
        .groupBy(*_DOC_KEYS)
        .agg(collect_set("anchor").alias("anchors"))
    )
    return stage(anchors_per_doc.join(line_spans.rows, _DOC_KEYS, "left"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's spans into a sorted ``cuts`` array, merging those at most a line break apart."""

    def merge_intervals(bounds: Column) -> Column:
        merged_starts = F.filter(
            bounds.starts,
            lambda start, i: (i == 0) | (start > get(bounds.ends, i - 1) + 1),
        )
        merged_ends = F.filter(
            bounds.ends,
            lambda end, i: coalesce(get(bounds.starts, i + 1) > end + 1, lit(True)),
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    spans_per_doc = spans.groupBy(*_DOC_KEYS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    bounds = struct(
        sort_array("spans.start").alias("starts"), sort_array("spans.end").alias("ends")
    )
    return spans_per_doc.select(*_DOC_KEYS, let(bounds, merge_intervals).alias("cuts"))


def _extend_spans_over_empty_lines(data: Column) -> Column:
    """Extend each span in ``cuts`` over its trailing line break if removing it would leave an empty line."""

    def extend_span(span: Column) -> Column:
        newline_before, newline_after = (
            substring(data, pos, 1) == lit(b"\n") for pos in (span.start, span.end + 1)
        )
        return span.withField(
            "end",
            span.end
            + ((newline_before | (span.start == 0)) & newline_after).cast("int"),
        )

    return transform("cuts", extend_span)


def _strip_removed_spans(data: Column) -> Column:
    starts = array_prepend("removed.end", 0)
    ends = array_append("removed.start", length(data))
    retained_segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return concat_ws("", retained_segments)


def _normalise(word: bytes) -> bytes:
    if word.isascii():
        return word.lower()
    return (
        unicodedata.normalize("NFKC", word.decode(errors="replace")).casefold().encode()
    )


class _LineLayout(WordBatch):
    """A word batch that also tracks line breaks and the line index of each word."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts, _normalise)
        self._breaks = np.concatenate(
            [[-1], np.flatnonzero(self.data == ord("\n")), [len(self.data)]]
        )
        words_per_line = np.diff(np.searchsorted(self.starts, self._breaks))
        self._line = np.repeat(np.arange(len(words_per_line)), words_per_line)

    def unit_offsets(self, kind: str) -> np.ndarray:
        """Return the index of the first word of each line or paragraph, followed by the total word count."""
        return np.union1d(
            np.flatnonzero(np.diff(self._line) >= _BREAKS_BEFORE_UNIT[kind]) + 1,
            self.offsets,
        )

    def anchors(self, run_length: int) -> np.ndarray:
        """Return the anchor of the run starting at each word."""
        covered_words = (run_length + 1) // 2
        min_digests = self.run_digests(covered_words)
        window_size = 1
        while step := min(window_size, run_length - covered_words):
            min_digests = np.minimum(min_digests, np.roll(min_digests, -step))
            covered_words = covered_words + step
            window_size = window_size + step
        return min_digests.view(np.int64)

    def units(
        self, digests: np.ndarray, first_words: np.ndarray, last_words: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the digest and byte span of each word range, including indentation and trailing whitespace."""
        text_start, text_end = (
            self.byte_offsets[self.owner[first_words] + shift] for shift in (0, 1)
        )
        line_start = np.maximum(self._breaks[self._line[first_words]] + 1, text_start)
        start = np.where(
            (first_words == 0) | (self.starts[first_words - 1] < line_start),
            line_start,
            self.starts[first_words],
        )
        line_end = np.minimum(self._breaks[self._line[last_words] + 1], text_end)
        end = np.minimum(
            np.append(self.starts, len(self.data))[last_words + 1], line_end
        )
        relative_spans = {
            "start": (start - text_start).astype(np.int32),
            "end": (end - text_start).astype(np.int32),
        }
        return {"digest": digests.view(np.int64)} | relative_spans

    def outside(self, spans: pa.ListArray) -> np.ndarray:
        """Return a boolean mask of the words that lie outside their text's ``spans``."""
        text_starts = np.repeat(
            self.byte_offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        n_started, n_ended = (
            np.searchsorted(text_starts + bounds.to_numpy(), self.starts, side="right")
            for bounds in spans.flatten().flatten()
        )
        return n_started == n_ended


def _extract_units_and_anchors(texts: DataFrame, settings: DedupSettings) -> DataFrame:
    """Extract each document's lines or paragraphs and its distinct anchors."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            layout = _LineLayout(chunk["text"])
            boundaries = layout.unit_offsets(settings.kind)
            lines = layout.units(
                layout.span_digests(boundaries), boundaries[:-1], boundaries[1:] - 1
            )
            lines["n_words"] = np.diff(boundaries).astype(np.int32)
            line_offsets = np.searchsorted(boundaries, layout.offsets)
            run_starts = np.flatnonzero(layout.begins_run(settings.passage_words))
            anchors = sort_and_deduplicate_segments(
                layout.anchors(settings.passage_words)[run_starts],
                np.searchsorted(run_starts, layout.offsets),
            )
            lines_per_doc = to_list_array(
                pa.record_batch(lines).to_struct_array(), line_offsets
            )
            yield chunk.select(_DOC_KEYS).append_column(
                "lines", lines_per_doc
            ).append_column("anchors", to_list_array(*anchors))

    schema = f"rank bigint, version int, lines array<struct<{_UNIT_SCHEMA}, n_words int>>, anchors array<bigint>"
    return texts.mapInArrow(extract_features, schema)


def _extract_candidate_runs(
    candidate_docs: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Extract the runs that have a shared anchor and at least one word outside the removed lines."""
    run_length = settings.passage_words

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            layout = _LineLayout(chunk["text"])
            has_shared_anchor = pc.is_in(
                layout.anchors(run_length), chunk["anchors"].flatten()
            ).to_numpy(zero_copy_only=False)
            run_starts = np.flatnonzero(
                has_shared_anchor & layout.begins_run(run_length)
            )
            retained_cumsum = np.concatenate(
                [[0], np.cumsum(layout.outside(chunk["cuts"]))]
            )
            run_starts = run_starts[
                retained_cumsum[run_starts + run_length] > retained_cumsum[run_starts]
            ]
            keys = {
                name: chunk[name].take(layout.owner[run_starts]) for name in _DOC_KEYS
            }
            yield pa.record_batch(
                keys
                | layout.units(
                    layout.run_digests(run_length)[run_starts],
                    run_starts,
                    run_starts + run_length - 1,
                )
            )

    return candidate_docs.mapInArrow(
        extract_runs, f"rank bigint, version int, {_UNIT_SCHEMA}"
    )
