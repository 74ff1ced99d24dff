"""Distributed connected components, computed without collecting edges to the driver."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from ratingloop.llm.staging import Staged, lookup_join, stage

# Each task flushes its union-find structure at this many nodes; later iterations merge the partial components.
_MAX_UNION_FIND_NODES = 1_000_000


def connected_components(
    links: DataFrame,
    contract_edges: Callable[[DataFrame], DataFrame] = DataFrame.distinct,
    like: Staged | None = None,
) -> Staged:
    """Label each ``id`` in the (``left``, ``right``) edge list with the minimum id of its ``component``.

    The minimum ids themselves are omitted from the result.

    Every edge points from an id to a smaller parent. Each iteration repoints an id to its minimum parent's parent
    (pointer jumping) and hooks its other parents to that minimum parent, so the edge count never grows and path
    lengths halve.

    ``contract_edges`` may replace an iteration's edges with any others that preserve connectivity. Its input is
    partitioned by parent, although Spark may split skewed partitions. See ``stage`` for ``like``.
    """
    non_self_links = links.filter("left != right")
    edges = non_self_links.select(
        greatest("left", "right").alias("id"), least("left", "right").alias("parent")
    )
    while True:
        contracted = stage(
            contract_edges(
                edges.repartition(1)
                if like and like.is_small
                else edges.hint("rebalance", "parent")
            )
        )
        min_parents = stage(
            contracted.rows.groupBy("id").agg(F.min("parent").alias("component")),
            contracted,
        )
        grandparents = min_parents.renamed(id="parent", component="above")
        joined = lookup_join(
            lookup_join(contracted.rows, min_parents, ["id"]), grandparents, ["parent"]
        )
        if joined.filter("parent != component or above is not null").isEmpty():
            return min_parents
        edges = joined.selectExpr(
            "if(parent = component, id, parent) as id",
            "if(parent = component, coalesce(above, parent), component) as parent",
        )


def components_to_links(components: Staged) -> DataFrame:
    return components.rows.selectExpr("id as left", "component as right")


def with_component(rows: DataFrame, components: Staged) -> DataFrame:
    """Add a ``component`` column by joining on ``id``, defaulting to the id itself when there is no match."""
    return lookup_join(rows, components, ["id"]).withColumn(
        "component", coalesce("component", "id")
    )


def union_find(edges: DataFrame) -> DataFrame:
    """Contract edges with a per-partition union-find, pointing each id at the minimum id of its local component."""
    return edges.mapInArrow(_find_local_roots, "id bigint, parent bigint")


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        root = node
        while root in parents:
            root = parents[root]
        while node != root:
            parents[node], node = root, parents[node]
        return root

    def flush() -> pa.RecordBatch:
        roots = {
            "id": np.fromiter(parents, np.int64),
            "parent": np.fromiter(map(find, parents), np.int64),
        }
        parents.clear()
        return pa.record_batch(roots)

    for batch in batches:
        for edge in zip(
            batch["id"].to_numpy().tolist(), batch["parent"].to_numpy().tolist()
        ):
            min_root, max_root = sorted(map(find, edge))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= _MAX_UNION_FIND_NODES:
            yield flush()
    yield flush()
