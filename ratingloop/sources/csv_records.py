"""Splittable reader for multiline CSV files, whose quoted fields contain line breaks.

Spark's built-in reader assigns such a file to a single task, because a task that starts mid-file cannot know
whether it is inside quotes. This reader makes two passes. The first scans each split under both assumptions and
summarizes its ending quote state and the number of records that start in it. Chaining these summaries resolves
each split's actual start state, and the second pass extracts the records. Only records that cross a split or
Arrow batch boundary are shuffled.

A quote opens a quoted field only at the start of the field, so a stray quote corrupts only its own record.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    collect_list,
    concat,
    expr,
    get,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from ratingloop.errors import JobError
from ratingloop.execution import materialize, create_scratch_path, clone_session
from ratingloop.functions.columns import evaluate_once
from ratingloop.sources.parquet import write_parquet
from ratingloop.tables import STRING

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Without a limit, an unclosed quote would turn the rest of the file into a single record.
MAX_RECORD_BYTES = 64 << 20

# Patterns for RFC 4180 fields and for a line that ends inside a quoted field. The latter tolerates stray quotes.
_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_NEXT_FIELD = rf'\G({_OPEN_QUOTED_FIELD}"|[^",\r\n]*+),'
_ENDS_INSIDE_QUOTES = (
    rf'\A(?:(?:{_OPEN_QUOTED_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD}\z'
)

_SPLIT_SUMMARY_SCHEMA = "file string, start bigint, n_lines bigint, n_records array<bigint>, ends_inside array<boolean>"
_FRAGMENT_SCHEMA = (
    "file string, record_no bigint, first_line bigint, text string, whole boolean"
)
_POSITION_COLUMNS = ["file", "record_no", "first_line"]


@dataclass(frozen=True)
class CsvRecords:
    """The typed ``records``, and the ``malformed`` records with their raw ``text`` and a ``reason``.

    Both include ``file``, ``record_no`` (1-based within the file) and ``first_line`` (the header is line 1).
    """

    records: DataFrame
    malformed: DataFrame


class _ParserState(NamedTuple):
    """Parser state at the start of a line: the preceding line and record counts, and the quote state."""

    n_lines: int = 0
    n_records: int = 0
    inside_quotes: bool = False


def read_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    split_bytes: int | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> CsvRecords:
    """Read a UTF-8 CSV file or a directory of them. Each header must match the column names of ``schema``.

    Only LF terminates a line; a CR before the LF that ends a record is dropped. An empty field is null, unless
    it is a quoted string. A malformed record has the reason ``syntax``, ``field_count``, ``type`` or ``too_long``.
    Records that are too long are returned as fragments, so that no text is lost.
    ``split_bytes`` limits how much each task reads and does not affect the result.
    """
    # Spark would size the splits by the executors available at each scan, but both passes need identical splits.
    split_conf = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism
    }
    if split_bytes:
        split_conf["spark.sql.files.maxPartitionBytes"] = split_bytes
    session = clone_session(spark, split_conf)
    lines = session.read.text(str(path), lineSep="\n").select(
        col("_metadata.file_path").alias("file", metadata={}),
        col("_metadata.file_block_start").alias("start", metadata={}),
        col("value").rlike(_ENDS_INSIDE_QUOTES).alias("if_outside"),
        concat(lit('"'), "value").rlike(_ENDS_INSIDE_QUOTES).alias("if_inside"),
        "value",
    )
    start_states = spark.sparkContext.broadcast(
        _chain(lines.drop("value").mapInArrow(_summarize_splits, _SPLIT_SUMMARY_SCHEMA))
    )
    raw_fragments = lines.mapInArrow(
        lambda batches: _extract_record_fragments(batches, start_states.value),
        _FRAGMENT_SCHEMA,
    )
    write_result = write_parquet(
        _parse_records(raw_fragments, schema, max_record_bytes),
        create_scratch_path(spark, "records"),
    )
    fragments = spark.read.schema(write_result.rows.schema).parquet(write_result.path)
    merged = _parse_records(
        _merge_fragments(fragments.filter("NOT whole"), max_record_bytes),
        schema,
        max_record_bytes,
    )
    parsed = fragments.filter("whole").union(materialize(merged))

    if invalid_header := parsed.filter(
        (col("record_no") == 0) & ~_matches_header(schema)
    ).first():
        raise JobError(
            f"the header of {invalid_header.file} does not name the columns {', '.join(schema.names)}"
        )
    data_rows = parsed.filter("record_no > 0")
    return CsvRecords(
        data_rows.filter("reason IS NULL").select(*_POSITION_COLUMNS, "values.*"),
        data_rows.filter("reason IS NOT NULL").select(
            *_POSITION_COLUMNS, "text", "reason"
        ),
    )


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one summary per split, covering both possible start states: outside and inside quotes."""
    for (file, start), chunks in _group_by_split(batches):
        states = [_ParserState(inside_quotes=False), _ParserState(inside_quotes=True)]
        for lines in chunks:
            states = [_advance_state(state, lines)[0] for state in states]
        n_lines, n_records, ends_inside = zip(*states)
        summary = {
            "file": file,
            "start": start,
            "n_lines": n_lines[0],
            "n_records": n_records,
            "ends_inside": ends_inside,
        }
        yield pa.RecordBatch.from_pylist([summary])


def _chain(notes: DataFrame) -> dict[tuple[str, int], _ParserState]:
    """Resolve each split's start state from the split summaries in ``notes``.

    Collecting is safe: one summary per split is less than the driver already holds to schedule the scan.
    """
    start_states, state_by_file = {}, {}
    for summary in sorted(notes.collect()):
        n_lines, n_records, in_quotes = start_states[summary.file, summary.start] = (
            state_by_file.get(summary.file, tuple(_ParserState()))
        )
        state_by_file[summary.file] = (
            n_lines + summary.n_lines,
            n_records + summary.n_records[in_quotes],
            summary.ends_inside[in_quotes],
        )
    return start_states


def _extract_record_fragments(
    batches: Iterator[pa.RecordBatch], start_states: dict
) -> Iterator[pa.RecordBatch]:
    """Group each chunk of lines into records. The first and last may be partial, with ``whole`` set to false."""
    for split, chunks in _group_by_split(batches):
        state = _ParserState(*start_states[split])
        for lines in chunks:
            next_state, in_quotes = _advance_state(state, lines)
            boundaries = np.union1d(np.flatnonzero(~in_quotes), [0, len(lines)])
            starts, ends = boundaries[:-1], boundaries[1:]
            fragments = {
                "file": lines["file"].take(starts),
                "record_no": state.n_records
                - state.inside_quotes
                + np.arange(len(starts)),
                "first_line": state.n_lines + starts + 1,
                "text": pc.binary_join(
                    pa.ListArray.from_arrays(
                        boundaries, lines["value"].cast(pa.string())
                    ),
                    "\n",
                ),
                "whole": ~in_quotes[starts] & ~in_quotes[ends],
            }
            yield pa.record_batch(fragments)
            state = next_state


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[pa.RecordBatch]]]:
    """Group lines by file split. A task reads its splits sequentially, and one batch may span several."""

    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            split_changed = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in ("file", "start")
                )
            )
            for start, end in pairwise(
                [
                    0,
                    *(pc.indices_nonzero(split_changed).to_numpy() + 1).tolist(),
                    len(batch),
                ]
            ):
                yield batch[start:end]

    return groupby(
        iter_chunks(),
        lambda lines: (lines["file"][0].as_py(), lines["start"][0].as_py()),
    )


def _advance_state(
    position: _ParserState, lines: pa.RecordBatch
) -> tuple[_ParserState, np.ndarray]:
    """Return the state after ``lines``, and whether each line, plus the next one, starts inside quotes.

    A line preserves the quote state, toggles it, or resets it to a fixed value. The state at any line is
    therefore the value of the last reset, inverted once for each toggle since.
    """
    if_outside, if_inside = (
        np.concatenate(
            [[position.inside_quotes], lines[name].to_numpy(zero_copy_only=False)]
        )
        for name in ("if_outside", "if_inside")
    )
    toggle_counts = np.cumsum(if_outside & ~if_inside)
    last_reset = np.maximum.accumulate(
        np.where(if_outside == if_inside, np.arange(len(toggle_counts)), 0)
    )
    in_quotes = (
        if_outside[last_reset] + toggle_counts - toggle_counts[last_reset]
    ) % 2 == 1
    n_new_records = int((~in_quotes[:-1]).sum())
    return (
        _ParserState(
            position.n_lines + len(lines),
            position.n_records + n_new_records,
            bool(in_quotes[-1]),
        ),
        in_quotes,
    )


def _merge_fragments(pieces: DataFrame, max_record_bytes: int) -> DataFrame:
    """Reassemble records from their fragments. Sizes are computed first, so oversized records are never merged."""
    record_key = ["file", "record_no"]
    sizes = pieces.groupBy(*record_key).agg(
        (F.sum(octet_length("text") + 1) - 1).alias("size")
    )
    with_size = pieces.select(*_POSITION_COLUMNS, "text").join(
        materialize(sizes), record_key
    )
    sorted_texts = sort_array(collect_list(struct("first_line", "text")))["text"]
    grouped = with_size.filter(col("size") <= max_record_bytes).groupBy(*record_key)
    merged = grouped.agg(
        F.min("first_line").alias("first_line"),
        array_join(sorted_texts, "\n").alias("text"),
    )
    oversized = with_size.filter(col("size") > max_record_bytes).selectExpr(
        *_POSITION_COLUMNS, "text", "false AS whole"
    )
    return merged.withColumn("whole", lit(True)).union(oversized)


def _parse_records(
    pieces: DataFrame, schema: StructType, max_record_bytes: int
) -> DataFrame:
    """Add the typed ``values`` and any failure ``reason``. Raw text is kept only for headers and failed rows."""
    tokenized = pieces.withColumn("fields", evaluate_once(_fields(col("text"))))
    raw_values = [_unquote_field(get("fields", index)) for index in range(len(schema))]
    values = struct(
        *[
            text.try_cast(column.dataType).alias(column.name)
            for text, column in zip(raw_values, schema)
        ]
    )
    cast_failures = [
        (text != "") & col("values")[column.name].isNull()
        for text, column in zip(raw_values, schema)
        if column.dataType != STRING
    ]
    reason = (
        when(~col("whole") | (octet_length("text") > max_record_bytes), "too_long")
        .when(array_join("fields", ",") != _strip_trailing_cr(col("text")), "syntax")
        .when(size("fields") != len(schema), "field_count")
        .when(array_contains(array(lit(False), *cast_failures), True), "type")
    )
    validated = tokenized.withColumn("values", evaluate_once(values)).withColumn(
        "reason", reason
    )
    text = expr("if(reason IS NOT NULL OR record_no = 0, text, NULL) AS text")
    return validated.select(*_POSITION_COLUMNS, text, "whole", "values", "reason")


def _matches_header(schema: StructType) -> Column:
    return transform(_fields(col("text")), _unquote_field).eqNullSafe(lit(schema.names))


def _fields(text: Column) -> Column:
    """Split a record into raw fields, keeping their quotes and stopping at the first malformed field."""
    return regexp_extract_all(
        concat(_strip_trailing_cr(text), lit(",")), lit(_NEXT_FIELD), 1
    )


def _strip_trailing_cr(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _unquote_field(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)
