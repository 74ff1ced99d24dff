import re

import pytest
import regex
from pyspark.sql.functions import lit

from ratingloop.llm import overlap, queries
from ratingloop.llm.expressions import STOP_WORDS
from ratingloop.llm.overlap import set_prefix, jaccard, find_candidate_ids
from ratingloop.llm.spotsigs import (
    SpotSigSettings,
    fingerprint_documents,
    fingerprint_similarity,
    cluster_by_signatures,
    spot_signatures,
)
from ratingloop.llm.staging import stage
from tests.building import count_rows, get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    make_near_duplicates,
    make_prose,
    table,
)


def spots_by_brute_force(text: str | None) -> set:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    stop_words = set(STOP_WORDS)
    positions = [pos for pos, word in enumerate(words) if word not in stop_words]
    chains = {
        pos: tuple(words[j] for j in positions[i : i + 2])
        for i, pos in enumerate(positions)
    }
    signatures = {
        (words[pos - 1], chain)
        for pos, chain in chains.items()
        if pos and words[pos - 1] in stop_words
    }
    return signatures or set(chains.values()) or {text or ""}


def test_clusters_match_brute_force(spark, corpus, never_broadcast):
    texts = [
        *EDGE_CASE_TEXTS,
        "the of",
        "one the",
        *make_near_duplicates(make_prose(90, 1).split(), 60, 9),
        make_prose(200_000, 2),
    ]
    texts += [doc["text"] for doc in corpus[:300]]
    sets = {doc_id: spots_by_brute_force(text) for doc_id, text in enumerate(texts)}
    clusters = cluster_by_signatures(
        documents(spark, [*enumerate(texts), (3, texts[3]), (None, "no id")]), 0.7
    )
    expected = {
        (n, len(sets[n]), label): 1 + (n == 3)
        for n, label in reference_components(sets, 70).items()
    }
    assert count_rows(clusters, "doc_id", "n_signatures", "class_id") == expected | {
        (None, 1, None): 1
    }
    assert len(count_rows(clusters.filter("doc_id IS NOT NULL"), "digest")) == len(
        set(map(frozenset, sets.values()))
    )


def test_corpus_clusters_match_brute_force(spark, corpus_dir, corpus):
    expected = reference_components(
        {doc["doc_id"]: spots_by_brute_force(doc["text"]) for doc in corpus}, 80
    )
    assert {
        row.doc_id: row.class_id
        for row in queries.fingerprint_classes(spark, corpus_dir).collect()
    } == expected


def test_similarity_matches_brute_force_and_can_be_recomputed_from_fingerprints(
    spark, corpus
):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_near_duplicates(make_prose(90, 1).split(), 20, 9),
        make_prose(50_000, 2),
        make_prose(40_000, 2),
    ]
    texts += [doc["text"] for doc in corpus[:100]]
    other_texts = [
        text and text[: len(text) // 2] + (previous or "")
        for text, previous in zip(texts, [None, *texts])
    ]
    rows = [
        (doc_id, text, other)
        for doc_id, (text, other) in enumerate(zip(texts, other_texts))
    ]
    docs = documents(spark, [*rows, rows[3], (None, "no id", "no id")])
    docs = docs.withColumns(
        {
            name: lit("extra")
            for name in ("row", "own", "of_other", "class_id", "fingerprint")
        }
    )
    fingerprints_df = fingerprint_documents(docs, {"other": "lang"})
    assert fingerprints_df.columns[: len(docs.columns) - 2] == docs.columns[:-2]
    assert not re.search("Python|Arrow", get_physical_plan(fingerprints_df))

    clusters = reference_components(
        dict(enumerate(map(spots_by_brute_force, texts))), 80
    )
    actual = fingerprints_df.withColumn(
        "recomputed", fingerprint_similarity("fingerprint", "other_fingerprint")
    ).collect()
    assert len(actual) == len(rows) + 2
    for row in actual:
        sigs = spots_by_brute_force(row.text)
        other_sigs = spots_by_brute_force(row.lang)
        assert (
            row.near_other
            == row.recomputed
            == len(sigs & other_sigs) / len(sigs | other_sigs)
        )
        assert (row.fingerprint == row.other_fingerprint) == (sigs == other_sigs)
        assert (row.n_signatures, row.class_id, row.own) == (
            len(sigs),
            clusters.get(row.doc_id),
            "extra",
        )


def test_prefix_filter_prunes_dissimilar_sets_but_keeps_pairs_differing_in_lowest_members(
    spark,
):
    supersets = {size: [*range(1_000 * size, 1_001 * size)] for size in range(1, 120)}
    subsets = {-size: members[size // 5 :] for size, members in supersets.items()}
    dissimilar = {500: [*range(100)], 501: [0, 1, *range(200, 298)]}
    rows = [
        (set_id, len(members), members)
        for set_id, members in (supersets | subsets | dissimilar).items()
    ]
    prefixes = stage(
        table(spark, "id bigint, size bigint, members array<bigint>", rows).withColumn(
            "head", set_prefix(0.8)
        )
    )
    assert {
        row.id
        for row in find_candidate_ids(prefixes.rows, 0.8, prefixes).rows.collect()
    } == {*supersets, *subsets}


@pytest.mark.parametrize(
    "spots, other, expected",
    [
        (
            SpotSigSettings(),
            "Home | News | THE quick, brown fox - and the lazy dog barks! Login",
            1.0,
        ),
        (SpotSigSettings(), "the quick brown fox and the lazy cat barks", 1 / 3),
        (
            SpotSigSettings(chain=1, distance=2),
            "the slow brown cow and the tired dog",
            1.0,
        ),
        (SpotSigSettings(), None, 0.0),
    ],
)
def test_similarity_uses_word_chains_after_stop_words(spark, spots, other, expected):
    pair_df = table(
        spark,
        "a string, b string",
        [("the quick brown fox and the lazy dog barks", other)],
    ).repartition(1)
    similarity_df = pair_df.select(
        jaccard(spot_signatures("a", spots), spot_signatures("b", spots))
    )
    assert not re.search("Python|Arrow", get_physical_plan(similarity_df))
    assert similarity_df.first()[0] == pytest.approx(expected)


def test_connects_dense_cluster_without_enumerating_all_pairs(spark, never_broadcast):
    rows = [(n, [*range(30), 1_000 + n], n) for n in range(200)] + [
        (200, [*range(20), *range(50, 60)], 200)
    ]
    sets = stage(
        table(spark, "id bigint, members array<bigint>, component bigint", rows)
    )
    edges = overlap.find_cross_component_links(sets.rows, 0.8, sets).collect()
    reachable = {0}
    for edge in edges * 3:
        reachable |= set(edge) if reachable & set(edge) else set()
    assert reachable == set(range(200))
    assert len(edges) < 2 * len(rows)


def test_empty_input_returns_no_clusters(spark):
    clusters = cluster_by_signatures(documents(spark, []))
    assert (
        clusters.isEmpty()
        and fingerprint_documents(documents(spark, []), {}, clusters).isEmpty()
    )
