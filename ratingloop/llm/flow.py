"""Allocate per-source quotas and fill them at minimum cost from document pools shared between sources."""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# Number of times a pool's marginal token cost increases per epoch.
_COST_STEPS_PER_EPOCH = 16


def allocate_capped_shares(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess until no source exceeds its cap."""
    shares = dict.fromkeys(weights, 0.0)
    positive_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights,
        key=lambda source: Fraction(caps[source]) / positive_weights[source],
    ):
        share = min(
            Fraction(caps[source]),
            remaining * positive_weights[source] / remaining_weight,
        )
        shares[source] = float(share)
        remaining = remaining - share
        remaining_weight = remaining_weight - positive_weights[source]
    return shares


def solve_min_cost_flow(
    pools: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the number of tokens each pool supplies to each of its sources, solved as a min-cost max-flow problem.

    Tokens enter a pool through parallel arcs of increasing cost, which makes the cost of repetition convex, and
    reach the pool's sources through zero-cost arcs. Only the first arc of a path has a cost, so processing arcs
    in cost order is equivalent to the successive shortest path algorithm. A quota remains unmet only if no
    routing could fill it.
    """
    unmet_quotas = dict(quotas)
    flows: dict[Source, dict[Pattern, int]] = {
        source: defaultdict(int) for source in quotas
    }
    outflow = dict.fromkeys(pools, 0)
    blocked_sources: set[Source] = set()
    for step in range(1, max_epochs * _COST_STEPS_PER_EPOCH + 1):
        for pool, size in pools.items():
            capacity = size * step // _COST_STEPS_PER_EPOCH
            while outflow[pool] < capacity and (
                path := _find_augmenting_path(
                    pool, unmet_quotas, flows, blocked_sources
                )
            ):
                reverse_arcs = [
                    (source, next_pool)
                    for (_, source), (next_pool, _) in zip(path, path[1:])
                ]
                target = path[-1][1]
                bottleneck = min(
                    capacity - outflow[pool],
                    unmet_quotas[target],
                    *(flows[source][next_pool] for source, next_pool in reverse_arcs),
                )
                for path_pool, source in path:
                    flows[source][path_pool] += bottleneck
                for source, next_pool in reverse_arcs:
                    flows[source][next_pool] -= bottleneck
                outflow[pool] += bottleneck
                unmet_quotas[target] -= bottleneck
    return {
        pool: {source: flows[source][pool] for source in pool if flows[source][pool]}
        for pool in pools
    }


def _find_augmenting_path(
    start_pool: Pattern,
    unmet_quotas: Mapping[Source, int],
    flows: Mapping[Source, Mapping[Pattern, int]],
    blocked_sources: set[Source],
) -> list[tuple[Pattern, Source]]:
    """Find a path of (pool, source) arcs to an unmet quota by breadth-first search of the residual graph.

    Each pool after the first is reached by a reverse arc from the preceding source. If there is no path, return
    an empty list and add the visited sources to ``blocked_sources``, since no later augmentation can create one.
    """
    visited: set[Source] = set()
    queue = deque([(start_pool, [])])
    while queue:
        pool, path = queue.popleft()
        for source in sorted(pool, key=unmet_quotas.get, reverse=True):
            if source in visited or source in blocked_sources:
                continue
            visited.add(source)
            extended_path = [*path, (pool, source)]
            if unmet_quotas[source]:
                return extended_path
            queue.extend(
                (next_pool, extended_path)
                for next_pool, flow in flows[source].items()
                if flow
            )
    blocked_sources |= visited
    return []
