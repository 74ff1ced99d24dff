"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, 2008).

Stop words are frequent in prose but rare in menus and tables. A signature is a stop word plus the chain of
content words after it, so a text's signature set represents its prose. Everything here is implemented with
built-in DataFrame functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    element_at,
    explode,
    get,
    lit,
    lower,
    md5,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from ratingloop.execution import run_with_scratch_cleanup
from ratingloop.llm.components import (
    components_to_links,
    connected_components,
    with_component,
)
from ratingloop.llm.expressions import (
    STOP_WORDS,
    let,
    null_to_empty,
    unpack,
    extract_words,
)
from ratingloop.llm.overlap import (
    Buckets,
    deduplicate_by_digest,
    verify_pairs,
    set_prefix,
    jaccard,
    find_cross_component_links,
    find_candidate_ids,
)
from ratingloop.llm.staging import lookup_join, lookup_join_texts, stage

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Number of each set's lowest signatures used as bucket keys in the first comparison pass. Affects performance only.
_BUCKETS_PER_SET = 4


@dataclass(frozen=True)
class SpotSigSettings:
    """Signature settings: after a word in ``anchors``, take every ``distance``-th non-anchor word, up to ``chain`` words."""

    anchors: Sequence[str] = tuple(STOP_WORDS)
    chain: int = 2
    distance: int = 1


def spot_signatures(
    text: Column | str, spots: SpotSigSettings = SpotSigSettings()
) -> Column:
    """Return the sorted, distinct 64-bit signatures of the full text, ignoring case and punctuation.

    Only the last of consecutive anchors is used, and a chain may be truncated at the end of the text. The result
    is never empty: if no anchor precedes a content word, every content word starts a chain, and a text without
    content words has its own hash as its only signature. Null text is treated as empty.
    """
    text = null_to_empty(text)

    def signatures_from_words(words: Column) -> Column:
        def signatures_from_positions(positions: Column) -> Column:
            def get_chain(index: Column) -> list[Column]:
                chain_positions = [
                    get(positions, index + step * spots.distance - 1)
                    for step in range(1, spots.chain + 1)
                ]
                return [get(words, pos) for pos in chain_positions]

            def build_signature(pos: Column, index: Column) -> Column:
                follows_anchor = pos - coalesce(get(positions, index - 1), lit(-1)) > 1
                return when(
                    follows_anchor, xxhash64(get(words, pos - 1), *get_chain(index))
                )

            return (
                when(size(positions) == 0, array(xxhash64(text)))
                .when(
                    element_at(positions, -1) < size(positions),
                    transform(positions, lambda pos: xxhash64(*get_chain(pos))),
                )
                .otherwise(array_compact(transform(positions, build_signature)))
            )

        content_positions = transform(
            words, lambda word, pos: when(~word.isin(list(spots.anchors)), pos)
        )
        return let(array_compact(content_positions), signatures_from_positions)

    return sort_array(
        array_distinct(
            let(extract_words(lower(text), _WORD_PATTERN), signatures_from_words)
        )
    )


def fingerprint(signatures: Column | str) -> Column:
    """Serialise a signature set as a space-separated hexadecimal string for storage and comparison."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two stored fingerprints, from 0 to 1."""
    return jaccard(split(left, " "), split(right, " "))


def compare_texts(
    rows: DataFrame,
    other_texts: Mapping[str, Column | str],
    spots: SpotSigSettings = SpotSigSettings(),
) -> DataFrame:
    """Add the ``fingerprint`` and ``n_signatures`` of ``text`` to ``rows``. For each entry in ``other_texts``, also
    add its ``<name>_fingerprint`` and ``near_<name>``, its Jaccard similarity to ``text`` from 0 to 1.

    Null texts are treated as empty, and identical texts have similarity 1. Other columns are preserved unless they
    share an output column's name. Each row, including duplicates, is processed independently, and texts of any
    length are compared in full. Empty input gives empty output.
    """
    with_signatures = rows.select(
        struct("*").alias("row"),
        spot_signatures("text", spots).alias("own"),
        *(
            spot_signatures(text, spots).alias(f"of_{name}")
            for name, text in other_texts.items()
        ),
    )
    new_columns = {"fingerprint": fingerprint("own"), "n_signatures": size("own")}
    for name in other_texts:
        new_columns |= {
            f"{name}_fingerprint": fingerprint(f"of_{name}"),
            f"near_{name}": jaccard("own", f"of_{name}"),
        }
    return unpack(with_signatures, "row", **new_columns)


def cluster_by_signatures(
    docs: DataFrame, threshold: float = 0.8, spots: SpotSigSettings = SpotSigSettings()
) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose signatures have a Jaccard similarity of at least ``threshold``.

    For each row, returns a short ``digest`` of its signatures, ``n_signatures`` and ``class_id``, the smallest
    ``doc_id`` in its connected component.

    Sets are partitioned by length and pruned by their rarest signatures, with no false negatives. Null and empty
    texts match each other. Rows with the same ``doc_id`` are one document, and rows with a null ``doc_id`` have no
    cluster. Other columns are ignored, texts of any length are processed in full, and empty input gives no rows.
    """
    texts = docs.select(col("doc_id").alias("id"), "text")
    return run_with_scratch_cleanup(
        docs.sparkSession, lambda: _compute_clusters(texts, threshold, spots)
    )


def fingerprint_documents(
    docs: DataFrame,
    other_texts: Mapping[str, Column | str],
    clusters: DataFrame | None = None,
    spots: SpotSigSettings = SpotSigSettings(),
) -> DataFrame:
    """Apply ``compare_texts`` and add ``class_id`` from ``clusters``, computed with ``cluster_by_signatures`` if omitted."""
    clusters = (
        cluster_by_signatures(docs, spots=spots) if clusters is None else clusters
    )
    duplicates = stage(
        clusters.filter("class_id != doc_id").select("doc_id", "class_id").distinct()
    )
    clustered_docs = lookup_join_texts(docs, duplicates, ["doc_id"]).withColumn(
        "class_id", coalesce("class_id", "doc_id")
    )
    return compare_texts(clustered_docs, other_texts, spots)


def _compute_clusters(
    texts: DataFrame, threshold: float, spots: SpotSigSettings
) -> DataFrame:
    """Cluster texts by signature set. Only prefixes are staged for all documents; full sets are recomputed for candidates."""
    signatures = spot_signatures("text", spots).alias("members")
    sets_with_size = texts.select("id", signatures).withColumn(
        "size", size("members").cast("long")
    )
    digest = md5(to_json("members")).alias("digest")
    prefixes = stage(
        sets_with_size.select("id", "size", digest, set_prefix(threshold).alias("head"))
    )
    unique_docs, duplicate_links = deduplicate_by_digest(
        prefixes.rows.filter("id is not null"), prefixes
    )
    candidate_ids = stage(
        lookup_join(
            unique_docs.select("id"),
            find_candidate_ids(prefixes.rows, threshold, prefixes),
            ["id"],
            "semi",
        )
    )
    candidate_sets = stage(
        lookup_join_texts(texts, candidate_ids, ["id"], "semi")
        .select("id", signatures)
        .distinct()
    )

    buckets = Buckets(
        candidate_sets.rows.select(
            "id", explode(F.slice("members", 1, _BUCKETS_PER_SET)).alias("bucket")
        ),
        candidate_sets,
    )
    initial_components = connected_components(
        verify_pairs(buckets.leader_pairs(), candidate_sets, threshold),
        like=candidate_sets,
    )
    cross_component_links = find_cross_component_links(
        stage(
            with_component(candidate_sets.rows, initial_components), candidate_sets
        ).rows,
        threshold,
        candidate_sets,
    )
    clusters = connected_components(
        cross_component_links.union(components_to_links(initial_components)).union(
            duplicate_links
        ),
        like=prefixes,
    )
    clustered_docs = with_component(prefixes.rows.drop("head"), clusters)
    return clustered_docs.selectExpr(
        "id as doc_id", "digest", "size as n_signatures", "component as class_id"
    )
