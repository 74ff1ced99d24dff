"""Link sets by Jaccard similarity without generating all pairs within a group.

A set is a row with an ``id`` and ``members``, an array of distinct digests. Three steps keep large groups of
duplicates cheap: identical sets are deduplicated, each bucket member is compared only with the bucket's leader,
and an exact similarity join then looks for links between the components found so far, never within one. Each
step takes ``like``, a table of similar size to its input, as a size hint.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    posexplode,
    sequence,
    struct,
    try_divide,
)

from ratingloop.errors import JobError
from ratingloop.execution import get_shuffle_partitions
from ratingloop.llm.components import connected_components, with_component
from ratingloop.llm.staging import Staged, lookup_join, stage

# Maximum size ratio between the largest and smallest set in a length partition.
_PARTITION_RATIO = 1.06

# Bitmap size in 64-bit words. Each shared member of a set flips one bit.
_BITMAP_WORDS = 8

# Columns used to prefilter pairs of sets. They are top-level because a join reads those far faster than struct fields.
_SET_SUMMARY_COLUMNS = [
    "id",
    "size",
    "rest",
    "n_shared",
    *(f"bits{n}" for n in range(_BITMAP_WORDS)),
]

# A set's prefix covers as many members as a match could be missing, plus one per this many members of the set.
_PREFIX_STEP = 10

# A posting list has one cell per component for a member and length partition. Longer lists than this are split across tasks.
_CELLS_PER_TILE = 1_000
_POSTING_LIST_KEYS = ["member", "partition"]
_TILE_KEYS = [*_POSTING_LIST_KEYS, "row", "column"]

# A posting list with more sets than this gets a hub. Probing sets are compared with the hub before each other.
_MAX_SETS_WITHOUT_HUB = 32


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two sets, from 0 to 1. Two empty sets have similarity 1."""
    overlap = F.size(array_intersect(left, right))
    return coalesce(
        try_divide(overlap, F.size(left) + F.size(right) - overlap), lit(1.0)
    )


def deduplicate_by_digest(sets: DataFrame, like: Staged) -> tuple[DataFrame, DataFrame]:
    """Return the row with the smallest ``id`` for each ``digest``, and links from its duplicates to that row."""
    id_ranges = sets.groupBy("digest").agg(
        F.min("id").alias("original"), F.max("id").alias("latest")
    )
    joined = lookup_join(
        sets,
        stage(id_ranges.filter("original != latest").drop("latest"), like),
        ["digest"],
    )
    originals = joined.filter("original is null or original = id").drop("original")
    return originals, joined.filter("original != id").selectExpr(
        "id as left", "original as right"
    )


def set_prefix(threshold: float) -> Column:
    """Return the prefix of a set's sorted ``members`` used for prefix filtering, based on its ``size``."""
    length = (
        col("size")
        - _min_overlap(_to_fraction(threshold))
        + ceil(col("size") / _PREFIX_STEP)
    )
    return F.slice("members", 1, length.cast("int"))


def find_candidate_ids(prefixes: DataFrame, threshold: float, like: Staged) -> Staged:
    """Return the ids of sets that may reach ``threshold`` with another, given ``id``, ``size`` and ``head`` (the prefix).

    The smallest members that two similar sets share appear in both prefixes. A set with too few prefix members
    that occur in any other prefix is pruned, without storing or shuffling the rest of its members.
    """
    entries = prefixes.select("id", "size", explode("head").alias("member"))
    shared = stage(
        entries.groupBy("member").count().filter("count > 1").select("member"), like
    )
    shared_counts = (
        lookup_join(entries, shared, ["member"], "semi").groupBy("id", "size").count()
    )
    has_min_overlap = col("count") * _PREFIX_STEP >= _min_overlap(
        _to_fraction(threshold)
    )
    return stage(shared_counts.filter(has_min_overlap).select("id"), like)


class Buckets:
    """The (``id``, ``bucket``) rows of buckets with more than one member; ``ids`` holds their distinct ids."""

    def __init__(self, memberships: DataFrame, like: Staged):
        bucket_sizes = stage(
            memberships.groupBy("bucket")
            .agg(count("*").alias("crowd"))
            .filter("crowd > 1"),
            like,
        )
        self._members = stage(
            lookup_join(memberships, bucket_sizes, ["bucket"], "inner"), like
        )
        self.ids = self._stage(
            self._members.rows.groupBy("id").agg(F.sum("crowd").alias("company"))
        )

    def leader_pairs(self) -> DataFrame:
        """Pair each member with its bucket's leader: the member whose buckets have the largest total size.
        In a group of edited copies, this is the original text."""
        by_bucket = lookup_join(self._members.rows, self.ids, ["id"]).groupBy("bucket")
        leaders = self._stage(
            by_bucket.agg(F.max(struct("company", "id"))["id"].alias("right"))
        )
        pairs = lookup_join(self._members.rows, leaders, ["bucket"]).selectExpr(
            "id as left", "right"
        )
        return self._stage(pairs.filter("left != right").distinct()).rows

    def unsettled(self, components: Staged) -> Staged:
        """Return ``id`` and ``component`` for buckets whose members were not all compared or connected."""
        labelled = with_component(self._members.rows.filter("crowd > 2"), components)
        mixed = (
            labelled.groupBy("bucket")
            .agg((F.min("component") != F.max("component")).alias("mixed"))
            .filter("mixed")
        )
        unresolved = lookup_join(labelled, self._stage(mixed), ["bucket"], "semi")
        return self._stage(unresolved.select("id", "component").distinct())

    def _stage(self, rows: DataFrame) -> Staged:
        return stage(rows, self._members)


def verify_pairs(pairs: DataFrame, sets: Staged, threshold: float) -> DataFrame:
    """Keep the (``left``, ``right``) pairs whose full sets have a Jaccard similarity of at least ``threshold``."""
    min_jaccard = _to_fraction(threshold)
    joined = pairs
    for side in ("left", "right"):
        joined = lookup_join(
            joined, sets.renamed(id=side, members=f"{side}_set"), [side], "inner"
        )
    overlap = F.size(array_intersect("left_set", "right_set"))
    return joined.filter(
        _meets_threshold(overlap, F.size("left_set"), F.size("right_set"), min_jaccard)
    ).select("left", "right")


def find_cross_component_links(
    sets: DataFrame, threshold: float, like: Staged
) -> DataFrame:
    """Return enough links to connect every two ``component``s of ``sets`` that contain a similar pair.

    With members ordered rarest first, the first member that two similar sets share must be followed by enough
    members in both. So only each set's prefix is indexed, by member and length partition, and a set probes
    only the partitions it can still match (Xiao et al., 2008). Shared boilerplate is frequent, so it sorts
    last and generates no pairs. Candidates whose bitmaps differ in too many bits are also pruned, since each
    differing bit implies a member that only one of the sets has.

    Probes are first joined to cells (posting list entries grouped by component), so a large component is never
    self-joined. Single-set cells are filtered at that stage, which avoids a pair explosion among many unlinked
    sets. Components are merged around hubs beforehand, which avoids the same among many linked sets.
    """
    min_jaccard = _to_fraction(threshold)
    hub_links, prefixes = _merge_around_hubs(
        sets, _build_prefixes(sets, min_jaccard, like), threshold, like
    )
    index = _build_prefix_index(prefixes, min_jaccard)
    probes = _build_probes(prefixes, min_jaccard)

    cell_keys = [*_POSTING_LIST_KEYS, "their_component"]
    singleton_cols = [
        expr(f"if(count(*) = 1, min(their_{name}), null) as lone_{name}")
        for name in _SET_SUMMARY_COLUMNS
    ]
    cells = stage(
        index.groupBy(*cell_keys).agg(
            F.min("their_size").alias("smallest"), *singleton_cols
        ),
        like,
    )
    probed_cells = _with_cells(probes, cells).filter(
        "component != their_component and smallest <= longest"
    )
    candidates = probed_cells.filter(
        isnull("lone_id") | _is_candidate_pair("lone", min_jaccard)
    ).join(index, cell_keys)
    pairs = stage(
        candidates.filter(_is_candidate_pair("their", min_jaccard))
        .selectExpr("id as left", "their_id as right")
        .distinct()
    )
    return _verify_candidates(pairs, sets, threshold, like).union(hub_links)


def _merge_around_hubs(
    sets: DataFrame, prefixes: DataFrame, threshold: float, like: Staged
) -> tuple[DataFrame, DataFrame]:
    """Link sets to the hubs of the long posting lists they probe; return the links and relabelled ``prefixes``.

    A list's hub is the set with the largest fraction of its members remaining, which makes it the easiest to match.
    """
    min_jaccard = _to_fraction(threshold)
    summary_cols = [f"their_{name}" for name in (*_SET_SUMMARY_COLUMNS, "component")]
    hub = F.max(struct(expr("their_rest / their_size as share"), *summary_cols)).alias(
        "hub"
    )
    index = _build_prefix_index(prefixes, min_jaccard)
    long_lists = stage(
        index.groupBy(*_POSTING_LIST_KEYS)
        .count()
        .filter(col("count") > _MAX_SETS_WITHOUT_HUB),
        like,
    )
    no_links = prefixes.selectExpr("id as left", "id as right").limit(0)
    if not long_lists.count:
        return no_links, prefixes
    hubs = stage(
        lookup_join(index, long_lists, _POSTING_LIST_KEYS, "semi")
        .groupBy(*_POSTING_LIST_KEYS)
        .agg(hub)
        .select(*_POSTING_LIST_KEYS, "hub.*"),
        long_lists,
    )
    candidates = lookup_join(
        _build_probes(prefixes, min_jaccard), hubs, _POSTING_LIST_KEYS, "inner"
    ).filter("component != their_component")
    pair_cols = ["id as left", "their_id as right", "component", "their_component"]
    pairs = stage(
        candidates.filter(_passes_overlap_filters("their", min_jaccard))
        .selectExpr(*pair_cols)
        .distinct(),
        like,
    )
    if not pairs.count:
        return no_links, prefixes
    links = stage(_verify_candidates(pairs, sets, threshold, like), pairs)
    verified_pairs = lookup_join(pairs.rows, links, ["left", "right"], "semi")
    merged = connected_components(
        verified_pairs.selectExpr("component as left", "their_component as right"),
        like=pairs,
    )
    joined = lookup_join(
        prefixes,
        merged.renamed(component="merged").renamed(id="component"),
        ["component"],
    )
    relabelled = joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )
    return links.rows, stage(relabelled, like).rows


def _build_prefix_index(prefixes: DataFrame, min_jaccard: Fraction) -> DataFrame:
    size = col("size")
    return prefixes.filter(
        _meets_threshold(col("rest"), size, size, min_jaccard)
    ).select(
        "member",
        _length_partition(size).alias("partition"),
        *(
            col(name).alias(f"their_{name}")
            for name in ("component", *_SET_SUMMARY_COLUMNS)
        ),
    )


def _build_probes(prefixes: DataFrame, min_jaccard: Fraction) -> DataFrame:
    min_size = _min_overlap(min_jaccard)
    max_size = least(
        "size",
        expr(
            f"rest * {min_jaccard.numerator + min_jaccard.denominator} div {min_jaccard.numerator} - size"
        ),
    )
    partitions = explode(
        sequence(_length_partition(min_size), _length_partition(max_size))
    ).alias("partition")
    return prefixes.filter(min_size <= max_size).select(
        "*", partitions, max_size.alias("longest")
    )


def _verify_candidates(
    pairs: Staged, sets: DataFrame, threshold: float, like: Staged
) -> DataFrame:
    candidate_ids = stage(
        pairs.rows.select(explode(array("left", "right")).alias("id")).distinct(), pairs
    )
    candidate_sets = stage(
        lookup_join(sets.select("id", "members"), candidate_ids, ["id"], "semi"), like
    )
    return verify_pairs(pairs.rows, candidate_sets, threshold)


def _with_cells(probes: DataFrame, cells: Staged) -> DataFrame:
    """Join each probe to every cell of its posting list.

    In a large group of sets that all fall just below the threshold, every probe joins to a cell of every other
    set. Spark underestimates that work from the input size, so skewed lists are salted into a square grid of tiles.
    """
    n_tasks = get_shuffle_partitions(probes.sparkSession)
    grid_size = least(
        ceil(count("*") / _CELLS_PER_TILE), lit(math.isqrt(n_tasks) + 1)
    ).alias("side")
    skewed_lists = stage(
        cells.rows.groupBy(*_POSTING_LIST_KEYS).agg(grid_size).filter("side > 1"), cells
    )
    if not skewed_lists.count:
        return lookup_join(probes, cells, _POSTING_LIST_KEYS, "inner")

    def assign_tiles(
        rows: DataFrame, key: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        tile_cols = [
            f"pmod(hash({key}), side) as {hashed_axis}",
            f"explode(sequence(0, side - 1)) as {replicated_axis}",
        ]
        salted = lookup_join(
            rows, skewed_lists, _POSTING_LIST_KEYS, "inner"
        ).selectExpr(*rows.columns, *tile_cols)
        return salted.repartition(n_tasks, *_TILE_KEYS)

    tiled_cells = assign_tiles(cells.rows, "their_component", "column", "row").hint(
        "merge"
    )
    tiled = (
        assign_tiles(probes, "id", "row", "column")
        .join(tiled_cells, _TILE_KEYS)
        .drop("row", "column")
    )
    return lookup_join(
        probes,
        stage(lookup_join(cells.rows, skewed_lists, _POSTING_LIST_KEYS, "anti"), cells),
        _POSTING_LIST_KEYS,
        "inner",
    ).unionByName(tiled)


def _is_candidate_pair(other: str, min_jaccard: Fraction) -> Column:
    """Check that the indexed set (column prefix ``other``) is the smaller one and passes ``_passes_overlap_filters``."""
    return expr(
        f"{other}_size < size or {other}_size = size and {other}_id < id"
    ) & _passes_overlap_filters(other, min_jaccard)


def _passes_overlap_filters(other: str, min_jaccard: Fraction) -> Column:
    """Check that the positional and bitmap filters allow a match with the indexed set (column prefix ``other``)."""
    hamming_distance = " + ".join(
        f"bit_count(bits{n} ^ {other}_bits{n})" for n in range(_BITMAP_WORDS)
    )
    bitmap_bound = f"(n_shared + {other}_n_shared - ({hamming_distance})) div 2"
    max_overlap = expr(f"least(rest, {other}_rest, {bitmap_bound})")
    return _meets_threshold(max_overlap, col("size"), col(f"{other}_size"), min_jaccard)


def _build_prefixes(sets: DataFrame, min_jaccard: Fraction, like: Staged) -> DataFrame:
    """Return one row per shared member in each set's rarest-first prefix. ``rest`` counts the members from that
    position on, ``n_shared`` counts all the set's shared members, and the ``bits`` columns hold their bitmap.
    """
    versioned = sets.withColumn("version", F.hash("members"))
    set_keys = ["id", "version"]
    entries = versioned.select(*set_keys, explode("members").alias("member"))
    shared = stage(
        entries.groupBy("member")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1"),
        like,
    )
    word_index = f"pmod(shiftright(member, 6), {_BITMAP_WORDS})"
    bit_mask = "shiftleft(1L, int(member & 63))"
    bitmap = [
        expr(f"bit_xor(if({word_index} = {n}, {bit_mask}, 0L)) as bits{n}")
        for n in range(_BITMAP_WORDS)
    ]
    by_set = lookup_join(entries, shared, ["member"], "inner").groupBy(set_keys)
    summaries = by_set.agg(
        expr(
            "sort_array(collect_list(struct(frequency, member))).member as rarest_first"
        ),
        count("*").alias("n_shared"),
        *bitmap,
    )
    with_size = summaries.join(
        versioned.selectExpr(*set_keys, "component", "bigint(size(members)) as size"),
        set_keys,
    )
    prefix_length = greatest(
        col("n_shared") - _min_overlap(min_jaccard) + 1, lit(0)
    ).cast("int")
    prefixes = with_size.select(
        "*",
        posexplode(F.slice("rarest_first", 1, prefix_length)).alias("place", "member"),
    )
    with_remaining = prefixes.withColumn("rest", expr("n_shared - place"))
    return stage(
        with_remaining.select("member", "component", *_SET_SUMMARY_COLUMNS), like
    ).rows


def _min_overlap(min_jaccard: Fraction) -> Column:
    """Return the minimum overlap that a set of this ``size`` needs with another to reach the threshold."""
    return expr(
        f"(size * {min_jaccard.numerator} + {min_jaccard.denominator - 1}) div {min_jaccard.denominator}"
    )


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, min_jaccard: Fraction
) -> Column:
    """Check, in integer arithmetic, whether sets of these sizes reach the threshold with the given ``overlap``."""
    union_size = size.cast("long") + other_size - overlap
    return (
        overlap.cast("long") * min_jaccard.denominator
        >= union_size * min_jaccard.numerator
    )


def _length_partition(size: Column) -> Column:
    return floor(log(size) / math.log(_PARTITION_RATIO))


def _to_fraction(threshold: float) -> Fraction:
    if not 0.001 <= threshold <= 1:
        raise JobError("the similarity threshold must be from 0.001 to 1")
    return Fraction(threshold).limit_denominator(10_000)
