"""Spelling neighbours, preferred forms and roots match a brute-force pairwise reference. All words are synthetic."""

import random
import re
from collections import Counter

import pytest

from ratingloop.errors import JobError
from ratingloop.llm import spellings
from ratingloop.llm.spellings import (
    SpellingRules,
    group_spellings,
    extract_word_occurrences,
)
from tests.building import count_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, table, with_conflicting_columns


def one_edit_apart(left: str, right: str) -> bool:
    short, long = sorted((left, right), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long)) == 1
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1 :] == short for i in range(len(long))
    )


def reference_spellings(
    counts: Counter, rules: SpellingRules = SpellingRules()
) -> Counter:
    vocab = {
        word: n
        for word, n in counts.items()
        if word and len(word) >= rules.min_length and n >= rules.min_count
    }
    neighbours = {
        word: [other for other in vocab if one_edit_apart(word, other)]
        for word in vocab
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-vocab[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: other
        for word, other in top_neighbour.items()
        if vocab[other] >= rules.min_ratio * vocab[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return Counter(
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            vocab.get(forms.get(word)),
        )
        for word, n in vocab.items()
    )


def make_occurrences(spark, counts: Counter):
    return with_conflicting_columns(
        table(
            spark,
            "word string, n int, start int",
            [(word,) for word in counts.elements()],
        )
    )


def test_groups_spellings_with_default_rules(spark):
    counts = Counter(
        colour=12,
        color=6,
        colur=3,
        dolor=6,
        colours=7,
        rare=50,
        other=3,
        colr=9,
        colors=2,
    )
    assert sorted(group_spellings(make_occurrences(spark, counts)).collect()) == [
        ("color", "colour", "colour", 6, 3, 12),
        ("colour", None, "colour", 12, 3, None),
        ("colours", None, "colours", 7, 1, None),
        ("colur", "colour", "colour", 3, 2, 12),
        ("dolor", None, "dolor", 6, 1, None),
        ("other", None, "other", 3, 0, None),
    ]


@pytest.mark.parametrize(
    "words_per_block, cells", [(1_024, 1 << 22), (1_024, 200), (3, 1 << 22)]
)
def test_dense_neighbourhoods_match_reference_across_block_and_tile_sizes(
    spark, never_broadcast, monkeypatch, words_per_block, cells
):
    monkeypatch.setattr(spellings, "_CELLS_AT_ONCE", cells)
    rng = random.Random(1)
    rules = SpellingRules(min_length=1, min_count=1)
    stems = [
        "".join(rng.choices("abÿ😀", [5, 4, 1, 1], k=rng.randint(1, 7)))
        for _ in range(500)
    ]
    words = [*stems, *(f"longsharedbeginning{stem}" for stem in stems[:150])]
    counts = Counter(
        {word: rng.choice([1, 1, 2, 2, 4, 9]) for word in words} | {None: 5, "": 5}
    )
    assert count_rows(
        group_spellings(make_occurrences(spark, counts), rules, words_per_block)
    ) == reference_spellings(counts, rules)


def test_long_chain_of_forms_resolves_to_single_root(spark):
    counts = Counter({"a" * (5 + step): 3 << step for step in range(10)})
    rows = count_rows(group_spellings(make_occurrences(spark, counts)))
    assert rows == reference_spellings(counts)
    assert {row[2] for row in rows} == {"a" * 14}


def test_handles_edge_case_texts_and_very_long_words(spark):
    long_word = "ab" * 20_000
    texts = [
        *EDGE_CASE_TEXTS,
        "École ÉCOLE école E×ole x-ÉcoleS9",
        long_word,
        long_word[1:],
        long_word[:777] + "x" + long_word[778:],
    ] * 3
    words = [word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    counts = Counter(
        re.sub("[A-Z]", lambda match: match[0].lower(), word) for word in words
    )
    occurrences = extract_word_occurrences(
        documents(spark, [(None, text) for text in texts]).selectExpr("*", "0 AS word")
    )
    assert count_rows(occurrences, "word") == Counter(
        {(word,): n for word, n in counts.items()}
    )
    assert count_rows(group_spellings(occurrences)) == reference_spellings(counts)


def test_empty_input_returns_no_words(spark):
    assert group_spellings(extract_word_occurrences(documents(spark, []))).isEmpty()


def test_rejects_min_ratio_that_allows_cycles():
    with pytest.raises(JobError, match="min_ratio"):
        SpellingRules(min_ratio=1)
