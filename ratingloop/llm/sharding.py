"""Hash-based sharding with a fixed number of virtual slots.

Records are hashed into thousands of slots, and a small versioned map assigns each slot to a shard. Rebalancing
or changing the shard count updates the map, so only the records in reassigned slots move.

Records in the same group share a slot. When large groups cause skew, the map *spreads* them across all slots by
hashing on the record key instead. Groups are spread largest first, and only as many as needed.
"""

import heapq
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, struct, xxhash64

from ratingloop.errors import JobError
from ratingloop.llm.expressions import long_array_literal
from ratingloop.sources import files

# Maximum size difference between the largest and smallest shard, as a fraction of the mean shard size.
TOLERANCE = 0.02

# Factor by which the number of spread groups grows with each rebalancing attempt.
_GROWTH_PER_ATTEMPT = 1.3

_VERSION_FILE_PATTERN = re.compile(r"v\d{6}\.json")


@dataclass(frozen=True)
class Records:
    """Sharding columns for a table: records with the same ``group`` are co-located, and ``key`` identifies a record.

    Null is a valid key or group, and a null ``size`` counts as 0. Duplicate rows share a slot. Records are never
    split, so if one exceeds the target shard size, the shards are balanced on a best-effort basis.
    """

    key: Column
    group: Column
    size: Column

    @property
    def hashes(self) -> Column:
        return struct(
            xxhash64(self.group).alias("group"), xxhash64(self.key).alias("key")
        )


@dataclass(frozen=True)
class SlotMap:
    """Versioned slot-to-shard mapping (``shards[slot]``). Groups whose hash is in ``spread`` are hashed by key instead."""

    version: int
    n_shards: int
    shards: list[int]
    spread: list[int]

    def assign(self, rows: DataFrame, records: Records) -> DataFrame:
        """Add ``virtual_slot`` and ``shard`` columns to ``rows``, replacing existing columns with those names."""
        hash_expr = f"if({_build_in_predicate('virtual_slot.group', self.spread)}, virtual_slot.key, virtual_slot.group)"
        return (
            rows.withColumn("virtual_slot", records.hashes)
            .withColumn(
                "virtual_slot", expr(f"int(pmod({hash_expr}, {len(self.shards)}))")
            )
            .withColumn(
                "shard",
                long_array_literal(self.shards)[col("virtual_slot")].cast("int"),
            )
        )

    def rebalance(
        self,
        rows: DataFrame,
        records: Records,
        n_shards: int | None = None,
        tolerance: float = TOLERANCE,
    ) -> "SlotMap":
        """Return the next map version, balanced for the current ``rows`` and optionally a new shard count.

        Slots of removed shards are reassigned first. Slots then move from the largest to the smallest shard until
        the two differ by at most ``tolerance`` times the mean. If moving slots is not enough, more groups are
        spread. If the target is unreachable, just enough are spread to come within tolerance of the best attempt.
        A group stays spread as long as it remains large.
        """
        n_shards = self.n_shards if n_shards is None else n_shards
        if not 1 <= n_shards <= len(self.shards) or tolerance <= 0:
            raise JobError(
                "there must be at least one shard, no more shards than slots, and some tolerance"
            )
        size_stats = _SlotSizeStats(
            rows, records, len(self.shards), math.ceil(2 * n_shards / tolerance)
        )
        allowed_gap = tolerance * size_stats.total / n_shards
        attempts = []
        for spread_groups, slot_sizes in size_stats.ever_more_spread(self.spread):
            shards = _rebalance_shards(
                _assign_orphaned_slots(self.shards, slot_sizes, n_shards),
                slot_sizes,
                n_shards,
                allowed_gap,
            )
            loads = [
                sum(slot_sizes[slot] for slot in slots)
                for slots in _members(shards, n_shards)
            ]
            gap, slot_map = max(loads) - min(loads), SlotMap(
                self.version + 1, n_shards, shards, sorted(spread_groups)
            )
            if gap <= allowed_gap:
                return slot_map
            attempts.append((gap, slot_map))
        smallest_gap = min(gap for gap, _ in attempts)
        return next(
            slot_map for gap, slot_map in attempts if gap <= smallest_gap + allowed_gap
        )

    def moves_since(self, previous: "SlotMap") -> dict[int, tuple[int, int]]:
        """Return the (old, new) shard of each reassigned slot. Groups entering or leaving ``spread`` also move."""
        return {
            slot: (old, new)
            for slot, (old, new) in enumerate(zip(previous.shards, self.shards))
            if old != new
        }

    def save(self, spark: SparkSession, directory: str) -> None:
        """Publish this version. Raises ``FileExistsError`` if another job has published it first."""
        files.publish_json(
            spark, files.join(directory, f"v{self.version:06d}.json"), asdict(self)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap":
        """Load the given version, or the latest if none is specified."""
        names = [
            name
            for name in files.list_names(spark, folder)
            if _VERSION_FILE_PATTERN.fullmatch(name)
        ]
        names = [name for name in names if version in (None, int(name[1:7]))]
        if not names:
            raise JobError(f"no such slot map in {folder}")
        return cls(**files.read_json(spark, files.join(folder, names[-1])))


def plan_shards(
    rows: DataFrame,
    records: Records,
    n_shards: int,
    n_slots: int = 8192,
    tolerance: float = TOLERANCE,
) -> SlotMap:
    """Build the initial slot map by greedily assigning slots, largest first, to the shard with the fewest bytes.

    Ties are broken by slot count and then by shard index, so an empty table's slots are assigned round-robin.
    See ``SlotMap.rebalance`` for the remaining behaviour.
    """
    return SlotMap(0, n_shards, [n_shards] * n_slots, []).rebalance(
        rows, records, tolerance=tolerance
    )


def write_shards(
    rows: DataFrame, records: Records, slot_map: SlotMap, path: str
) -> None:
    """Write Parquet to a new directory, partitioned by shard. Large shards are split across multiple tasks."""
    slot_map.assign(rows, records).hint("rebalance", "shard").write.parquet(
        path, partitionBy="shard"
    )


class _SlotSizeStats:
    """Byte sizes of each slot, and of each multi-key group that exceeds ``1 / max_large_groups`` of the total.

    Smaller groups cannot cause significant skew. There are fewer than ``max_large_groups`` large groups, which
    bounds both the data collected to the driver and the length of ``SlotMap.spread``.
    """

    def __init__(
        self, rows: DataFrame, records: Records, n_slots: int, max_large_groups: int
    ):
        size = coalesce(records.size.cast("long"), lit(0)).alias("size")
        self._rows = rows.select(records.hashes.alias("hashes"), size).select(
            "hashes.*", "size"
        )
        size_by_slot = dict(
            self._rows.groupBy(pmod("group", n_slots)).sum("size").collect()
        )
        self._with_whole_groups = [size_by_slot.get(slot, 0) for slot in range(n_slots)]
        self.total = sum(size_by_slot.values())
        group_sizes = self._rows.groupBy("group").agg(
            expr("if(min(key) != max(key), sum(size), 0) AS size")
        )
        self._large = dict(
            group_sizes.filter(col("size") > self.total / max_large_groups).collect()
        )

    def ever_more_spread(
        self, already_spread: Iterable[int]
    ) -> Iterator[tuple[list[int], list[int]]]:
        """Yield (groups to spread, slot sizes), growing from the large groups ``already_spread`` to all large groups."""
        retained_groups, slot_sizes = self._large.keys() & already_spread, list(
            self._with_whole_groups
        )
        sorted_groups = sorted(
            self._large,
            key=lambda group: (
                group not in retained_groups,
                -self._large[group],
                group,
            ),
        )
        cutoffs = [len(retained_groups)]
        while cutoffs[-1] < len(sorted_groups):
            cutoffs.append(
                min(
                    math.floor(cutoffs[-1] * _GROWTH_PER_ATTEMPT) + 1,
                    len(sorted_groups),
                )
            )
        groups_per_attempt, added_sizes = [
            sorted_groups[start:end] for start, end in pairwise([0, *cutoffs])
        ], {}
        for attempt, (added_groups, end) in enumerate(zip(groups_per_attempt, cutoffs)):
            if added_groups and not added_sizes:
                added_sizes = self._sizes_by_key(groups_per_attempt)
            for group in added_groups:
                slot_sizes[group % len(slot_sizes)] -= self._large[group]
            slot_sizes = [
                size + added_sizes.get((attempt, slot), 0)
                for slot, size in enumerate(slot_sizes)
            ]
            yield sorted_groups[:end], list(slot_sizes)

    def _sizes_by_key(
        self, groups_per_attempt: Sequence[Sequence[int]]
    ) -> dict[tuple[int, int], int]:
        """Return the bytes that newly spread groups add per (attempt, slot), using one scan for all attempts."""
        when_clauses = " ".join(
            f"WHEN {_build_in_predicate('group', groups)} THEN {attempt}"
            for attempt, groups in enumerate(groups_per_attempt)
        )
        slot_expr = f"pmod(key, {len(self._with_whole_groups)}) AS slot"
        assigned = self._rows.selectExpr(
            f"CASE {when_clauses} END AS attempt", slot_expr, "size"
        ).dropna()
        return {
            (row.attempt, row.slot): row[-1]
            for row in assigned.groupBy("attempt", "slot").sum("size").collect()
        }


def _build_in_predicate(column: str, hashes: Sequence[int]) -> str:
    return (
        f"{column} IN ({', '.join(f'{value:d}L' for value in hashes)})"
        if hashes
        else "false"
    )


def _members(shards: Sequence[int], n_shards: int) -> list[list[int]]:
    slots_by_shard = [[] for _ in range(n_shards)]
    for slot, shard in enumerate(shards):
        if shard < n_shards:
            slots_by_shard[shard].append(slot)
    return slots_by_shard


def _assign_orphaned_slots(
    shards: Sequence[int], slot_sizes: Sequence[int], n_shards: int
) -> list[int]:
    """Reassign each slot whose shard index is ``n_shards`` or higher to the least loaded shard."""
    shards = list(shards)
    slots_by_shard = _members(shards, n_shards)
    load_heap = sorted(
        (sum(slot_sizes[slot] for slot in slots), len(slots), shard)
        for shard, slots in enumerate(slots_by_shard)
    )
    for slot in sorted(
        (slot for slot, shard in enumerate(shards) if shard >= n_shards),
        key=lambda slot: -slot_sizes[slot],
    ):
        load, n_slots, shards[slot] = load_heap[0]
        heapq.heapreplace(
            load_heap, (load + slot_sizes[slot], n_slots + 1, shards[slot])
        )
    return shards


def _rebalance_shards(
    shards: list[int], slot_sizes: Sequence[int], n_shards: int, allowed_gap: float
) -> list[int]:
    slots_by_shard = _members(shards, n_shards)
    loads = {
        shard: sum(slot_sizes[slot] for slot in slots)
        for shard, slots in enumerate(slots_by_shard)
    }
    while True:
        largest_shard, smallest_shard = max(loads, key=loads.get), min(
            loads, key=loads.get
        )
        gap = loads[largest_shard] - loads[smallest_shard]
        if gap <= allowed_gap:
            return shards
        movable_slots = [
            slot for slot in slots_by_shard[largest_shard] if 0 < slot_sizes[slot] < gap
        ]
        if not movable_slots:
            del loads[largest_shard]
            continue
        slot = min(movable_slots, key=lambda slot: abs(gap - 2 * slot_sizes[slot]))
        slots_by_shard[largest_shard].remove(slot)
        slots_by_shard[smallest_shard].append(slot)
        shards[slot] = smallest_shard
        loads[largest_shard] -= slot_sizes[slot]
        loads[smallest_shard] += slot_sizes[slot]
