"""Scalable row numbering and running aggregates.

A window function processes a whole group in a single task. These operators range-partition the data
instead, process the partitions in parallel and combine their partial aggregates.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    greatest,
    isnotnull,
    last,
    least,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from ratingloop.execution import checkpoint, checkpoint_aggregate

SortOrder = Sequence[Column | str]

# Maps each kind to its aggregate function and a function that merges two consecutive partial results.
_AGGREGATE_FUNCTIONS = {
    "sum": (F.sum, lambda earlier, later: coalesce(earlier + later, earlier, later)),
    "min": (F.min, least),
    "max": (F.max, greatest),
    "last": (
        lambda value: last(value, ignorenulls=True),
        lambda earlier, later: coalesce(later, earlier),
    ),
}
_FRAME_ENDS = {
    "before": -1,
    "through": Window.currentRow,
    "all": Window.unboundedFollowing,
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the rows ``before`` the current row, ``through`` it, or over ``all`` rows.

    Nulls are ignored, and an empty window frame yields null.
    """

    kind: Literal["sum", "min", "max", "last"]
    value: Column | str
    span: Literal["before", "through", "all"] = "through"

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, _FRAME_ENDS[self.span])
        return _AGGREGATE_FUNCTIONS[self.kind][0](self.value).over(frame)

    def of_block(self) -> Column:
        """Return the partial aggregate for a whole block, independent of row processing order."""
        if self.kind == "last":
            return max_by(self.value, when(isnotnull(self.value), col("_serial")))
        return _AGGREGATE_FUNCTIONS[self.kind][0](self.value)

    def merge(self, earlier: Column, later: Column) -> Column:
        return _AGGREGATE_FUNCTIONS[self.kind][1](earlier, later)


def sort_balanced(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort globally, like ``orderBy``, but allow a skewed sort key to span multiple partitions."""
    sort_keys = [*order, "_origin"]
    salted_df = rows.withColumn("_origin", spark_partition_id())
    return (
        salted_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("_origin")
    )


def with_row_number(
    rows: DataFrame, order: SortOrder, by: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group. Tied rows get consecutive numbers."""
    partitioned_df = _range_partition_into_blocks(rows, order, by)
    if not by and partitioned_df.rdd.getNumPartitions() == 1:
        return partitioned_df.select(*rows.columns, expr("_serial + 1").alias(name))
    block_stats_df = partitioned_df.groupBy("_block").agg(
        count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    last_row_number = RunningAggregate("sum", "size").over(_cross_block_window(by))
    offsets_df = block_stats_df.select(
        "_block", (last_row_number - col("last_serial")).alias("_shift")
    )
    return _join_blocks(partitioned_df, offsets_df, by).select(
        *rows.columns, expr("_serial + _shift").alias(name)
    )


def with_running_aggregates(
    rows: DataFrame,
    order: SortOrder,
    by: Sequence[str] = (),
    *,
    few_rows: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates sorted by ``order``, which must be unique within each ``by`` group.

    Set ``few_rows`` to skip the checkpoint and row count when the input is known to be small.
    """
    input_df, is_small = (rows, True) if few_rows else checkpoint_aggregate(rows)
    if is_small:
        window = Window.partitionBy(*by).orderBy(*order)
        return input_df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    partitioned_df = _range_partition_into_blocks(input_df, order, by)
    block_window = Window.partitionBy("_block").orderBy(*order)
    partial_aggs, carry_cols, result_cols = [], [], []
    for name, aggregate in aggregates.items():
        spans_group = aggregate.span == "all"
        cross_block_agg = RunningAggregate(
            aggregate.kind, name, "all" if spans_group else "before"
        )
        carry = col(f"_carry_{name}")
        partial_aggs.append(aggregate.of_block().alias(name))
        carry_cols.append(
            cross_block_agg.over(_cross_block_window(by)).alias(f"_carry_{name}")
        )
        result = (
            carry
            if spans_group
            else aggregate.merge(carry, aggregate.over(block_window))
        )
        result_cols.append(result.alias(name))
    carry_df = (
        partitioned_df.groupBy("_block")
        .agg(*partial_aggs)
        .select("_block", *carry_cols)
    )
    return _join_blocks(partitioned_df, carry_df, by).select(
        *rows.columns, *result_cols
    )


def top_k(
    rows: DataFrame, order: SortOrder, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of each ``by`` group with a 1-based ``rank``.

    Spark keeps only ``k`` rows per group in each task before the shuffle, so large groups are safe.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    if not by:
        return rows.orderBy(*order).limit(k).withColumn("rank", rank)
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def newest_first(date_col: str) -> list[Column]:
    """Return the sort order for log tables: date descending with nulls last, then id descending."""
    return [desc_nulls_last(date_col), desc("id")]


def _range_partition_into_blocks(
    rows: DataFrame, order: SortOrder, by: Sequence[str]
) -> DataFrame:
    """Sort the rows and tag each with its block: the rows of one group within one range partition.

    Range boundaries are sampled, so the result is checkpointed to give all consumers the same boundaries.
    """
    block_key = struct(spark_partition_id().alias("_range"), *by)
    sorted_df = sort_balanced(rows, [*by, *order])
    return checkpoint(
        sorted_df.withColumns(
            {"_block": block_key, "_serial": monotonically_increasing_id()}
        )
    )


def _cross_block_window(by: Sequence[str]) -> WindowSpec:
    """Return a window over a group's blocks. A group has at most one block per shuffle partition."""
    return Window.partitionBy(*[f"_block.{name}" for name in by]).orderBy(
        "_block._range"
    )


def _join_blocks(
    partitioned_df: DataFrame, blocks_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join per-block values to the rows.

    Without grouping keys there is one block per shuffle partition, so the blocks are small enough to broadcast.
    """
    return partitioned_df.join(blocks_df if by else broadcast(blocks_df), "_block")
