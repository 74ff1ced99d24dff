"""Staging of intermediate tables in shared storage, and joins that choose a strategy from their measured size."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, coalesce, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from ratingloop.execution import create_scratch_path
from ratingloop.operators.joins import split_by_bloom_filter
from ratingloop.sources.parquet import write_parquet

# Tables up to this measured size are broadcast to avoid shuffling the corpus.
# The threshold affects only the join plan, never the result.
BROADCAST_BYTES = 64 << 20

# Up to this size, a single task and file are faster than one per shuffle partition.
ONE_TASK_BYTES = 32 << 20

_ROW_OVERHEAD_BYTES = 48


@dataclass(frozen=True)
class Staged:
    """A materialised table with its row count and estimated in-memory size in bytes."""

    rows: DataFrame
    count: int
    size: int

    @property
    def is_small(self) -> bool:
        return self.size <= ONE_TASK_BYTES

    def renamed(self, **column_mapping: str) -> "Staged":
        return replace(self, rows=self.rows.withColumnsRenamed(column_mapping))


def stage(rows: DataFrame, like: Staged | None = None) -> Staged:
    """Materialise ``rows`` in shared storage, so they are computed once and survive executor loss.

    ``like`` is a size hint: a table roughly as large as ``rows`` or larger. If it is small, a single file is written.
    """
    if like and like.is_small:
        rows = rows.repartition(1)
    row_bytes = sum(
        map(_field_bytes, rows.schema), lit(_ROW_OVERHEAD_BYTES).cast("long")
    )
    write_result = write_parquet(
        rows, create_scratch_path(rows.sparkSession, "rows"), size=F.sum(row_bytes)
    )
    return Staged(
        write_result.rows, write_result.count, write_result.measures["size"] or 0
    )


def lookup_join(
    facts: DataFrame, table: Staged, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a lookup table with about one row per key: ``left``, ``inner``, ``semi`` or ``anti``.

    The table's non-key columns are appended, replacing columns with the same name. Because the table is
    materialised, Spark knows its size and broadcasts it only if it is within the session's threshold. Otherwise
    each side gets its own shuffle, which lets AQE's skew join optimisation split a hot key across many tasks.
    AQE cannot do this when joining directly to an aggregate.
    """
    lookup_columns = (
        []
        if how in ("semi", "anti")
        else [name for name in table.rows.columns if name not in keys]
    )
    left_df = facts.drop(*lookup_columns)
    quoted_columns = [f"`{name.replace('`', '``')}`" for name in left_df.columns]
    return left_df.join(table.rows, list(keys), how).select(
        *quoted_columns, *lookup_columns
    )


def lookup_join_texts(
    docs: DataFrame, table: Staged, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Apply ``lookup_join`` to rows containing full texts, broadcasting a small table to avoid shuffling them.

    For a larger table, only a Bloom filter is broadcast, and only the texts that pass it are shuffled.
    """
    if table.size <= BROADCAST_BYTES:
        return lookup_join(docs, replace(table, rows=broadcast(table.rows)), keys, how)
    candidate_docs, unmatched_docs = split_by_bloom_filter(
        docs, table.rows, table.count, keys
    )
    empty_table = Staged(table.rows.limit(0), 0, 0)
    return lookup_join(candidate_docs, table, keys, how).union(
        lookup_join(unmatched_docs, empty_table, keys, how)
    )


def _field_bytes(field: StructField) -> Column:
    """Estimate the size in bytes of a number, a string, or an array of numbers or numeric structs."""
    if isinstance(field.dataType, ArrayType):
        element_type = field.dataType.elementType
        element_bytes = (
            16 + 8 * len(element_type) if isinstance(element_type, StructType) else 8
        )
        return 16 + element_bytes * coalesce(array_size(field.name), lit(0)).cast(
            "long"
        )
    if isinstance(field.dataType, (StringType, BinaryType)):
        return 8 + coalesce(octet_length(field.name), lit(0))
    return lit(8)
