"""Mix sources to target weights, where a document may belong to several sources.

Documents with the same set of sources form a pool. A min-cost flow over the pool sizes decides how many
tokens each pool allocates to each source. Each pool's documents are then ordered by a seeded hash (``draw``),
and its sources take consecutive ranges of that order, wrapping around when the pool is exhausted. The plan
stores only the range boundaries, so applying it requires no shuffle.
"""

import json
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ratingloop.errors import JobError
from ratingloop.execution import collect_at_most, create_local_df
from ratingloop.llm.expressions import unpack
from ratingloop.llm.flow import (
    Pattern,
    Source,
    allocate_capped_shares,
    solve_min_cost_flow,
)
from ratingloop.llm.staging import Staged, lookup_join, lookup_join_texts, stage
from ratingloop.operators.ordering import RunningAggregate, with_running_aggregates

# The flow network is solved on the driver. Fail above this limit rather than run out of memory.
MAX_POOLS = 1_000_000

_TOKEN_RANGES_SCHEMA = "pool string, stretches array<struct<source: int, epoch: int, first: bigint, end: bigint>>"


@dataclass(frozen=True)
class MixPlan:
    """Per-source sizes and targets in tokens, pool-to-source allocations, and the document ranges to sample."""

    sizes: dict[Source, int]
    targets: dict[Source, float]
    flows: dict[Pattern, dict[Source, int]]
    _sources: Column
    _draw: Column
    _has_size: Column
    _stretches: Staged

    def with_draws(self, docs: DataFrame) -> DataFrame:
        """Add a ``draws`` column with one (source, epoch) entry for each time the document is sampled."""
        draw = when(self._has_size, self._draw).alias("draw")
        keyed = docs.select(
            struct("*").alias("doc"), self._sources.alias("sources"), draw
        )
        joined = lookup_join_texts(
            keyed.withColumn("pool", to_json("sources")), self._stretches, ["pool"]
        )
        matching_ranges = F.filter(
            "stretches",
            lambda bounds: col("draw").between(bounds.lowest, bounds.highest),
        )
        draws = transform(
            matching_ranges,
            lambda x: struct(
                col("sources")[x.source].alias("source"), x.epoch.alias("epoch")
            ),
        )
        return unpack(joined, "doc", draws=coalesce(draws, array()))

    def apply(self, docs: DataFrame, has_size: Column | None = None) -> DataFrame:
        """Return each row of ``docs``, unchanged, once for each time it is sampled.

        Pass ``has_size`` to avoid recomputing row sizes when there is a cheaper check that a size is above 0.
        """
        draw = when(self._has_size if has_size is None else has_size, self._draw).alias(
            "draw"
        )
        keyed = docs.select(
            struct("*").alias("doc"), to_json(self._sources).alias("pool"), draw
        )
        joined = lookup_join_texts(keyed, self._stretches, ["pool"], "inner").select(
            "doc", "draw", inline("stretches")
        )
        return joined.filter("draw between lowest and highest").select("doc.*")


def plan_mix(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Mapping[Source, float],
    *,
    volume: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the total ``size``, split by ``weights`` across the ``sources`` array column.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed to the other
    sources. No document is sampled more than ``max_epochs`` times across all its sources. Documents are never
    split, so each range deviates from its planned length by less than one document.

    Null is treated as a regular source. A source without a weight gets no tokens. Documents with no sources, or
    with a null or zero size, are never sampled. Rows with the same ``doc_id`` and sources are sampled
    together. An empty table yields targets of 0.
    """
    if volume < 0 or max_epochs < 1 or any(weight < 0 for weight in weights.values()):
        raise JobError(
            "volume and weights must not be negative, and max_epochs must be at least 1"
        )
    sources = array_sort(
        array_distinct(coalesce(sources.cast("array<string>"), array()))
    )
    draw = xxhash64(lit(seed), "doc_id")
    grouped = docs.groupBy(to_json(sources).alias("pool"), draw.alias("draw"))
    doc_sizes = stage(grouped.agg(F.sum(size).cast("long").alias("size"))).rows.filter(
        "size > 0"
    )

    totals = collect_at_most(
        doc_sizes.groupBy("pool").agg(F.sum("size")),
        MAX_POOLS,
        "combinations of sources",
    )
    pool_keys = {tuple(json.loads(key)): key for key, _ in totals}
    pools = {tuple(json.loads(key)): total for key, total in sorted(totals)}
    sizes = Counter(dict.fromkeys(weights, 0))
    for pool, total in pools.items():
        sizes.update(dict.fromkeys(pool, total))
    caps = {source: max_epochs * total for source, total in sizes.items()}
    targets = allocate_capped_shares(
        volume * sum(pools.values()),
        {source: weights.get(source, 0) for source in sizes},
        caps,
    )
    flows = solve_min_cost_flow(
        pools, {source: round(target) for source, target in targets.items()}, max_epochs
    )

    records = [
        {
            "pool": pool_keys[pool],
            "stretches": list(_assign_token_ranges(pool, pools[pool], flows[pool])),
        }
        for pool in pools
    ]
    token_ranges = stage(
        create_local_df(
            docs.sparkSession, records, StructType.fromDDL(_TOKEN_RANGES_SCHEMA)
        )
    )
    return MixPlan(
        dict(sizes),
        targets,
        flows,
        sources,
        draw,
        size > 0,
        _to_draw_ranges(doc_sizes, token_ranges),
    )


def _assign_token_ranges(
    pool: Pattern, pool_size: int, flow: Mapping[Source, int]
) -> Iterator[dict]:
    """Yield consecutive ranges of a pool's tokens for its sources, split at epoch boundaries."""
    offset = 0
    for source_index, source in enumerate(pool):
        end_offset = offset + flow.get(source, 0)
        while offset < end_offset:
            epoch, start = divmod(offset, pool_size)
            length = min(end_offset - offset, pool_size - start)
            yield {
                "source": source_index,
                "epoch": epoch,
                "first": start,
                "end": start + length,
            }
            offset += length


def _to_draw_ranges(doc_sizes: DataFrame, token_ranges: Staged) -> Staged:
    """Convert each token range to the min and max ``draw`` of the documents whose midpoint falls within it."""
    cumulative = with_running_aggregates(
        doc_sizes, ["draw"], ["pool"], through=RunningAggregate("sum", "size")
    )
    midpoints = cumulative.select(
        "pool", "draw", expr("through - size + size div 2").alias("middle")
    )
    joined = lookup_join(midpoints, token_ranges, ["pool"], "inner").select(
        "pool", "draw", "middle", inline("stretches")
    )
    by_range = joined.filter("middle >= first and middle < end").groupBy(
        "pool", "source", "epoch"
    )
    bounds = by_range.agg(F.min("draw").alias("lowest"), F.max("draw").alias("highest"))
    draw_range = struct("epoch", "source", "lowest", "highest")
    return stage(
        bounds.groupBy("pool").agg(
            sort_array(collect_list(draw_range)).alias("stretches")
        )
    )
