"""Phrase search and nearest-neighbour results match a brute-force reference. All titles are synthetic."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from ratingloop.execution import create_local_df
from ratingloop.models import neighbours
from ratingloop.models.neighbours import nearest_movies
from ratingloop.plans.catalogue import build_search_index, search_phrases
from ratingloop.tables import MOVIES, RAW_RATINGS, STRING, schema_of
from tests.building import (
    ACTION,
    LARGE_DATA_CONF,
    NAN,
    count_rows,
    frame,
    get_physical_plan,
    rows_moved,
    session_settings,
)


def make_phrases_df(spark, phrases: list[str | None]):
    return create_local_df(
        spark, [{"phrase": phrase} for phrase in phrases], schema_of(phrase=STRING)
    )


def test_phrase_search_matches_substring_search_for_any_length(
    spark, tmp_path, as_if_huge
):
    rng = random.Random(6)

    def make_text(max_length: int) -> str:
        return "".join(
            rng.choices("aAb É😀%", [6, 3, 6, 3, 1, 1, 1], k=rng.randint(1, max_length))
        )

    movies = [
        (n, make_text(25), rng.choice([None, "", "|", "Ab|ab||Folk Tale", " ab|b"]))
        for n in range(300)
    ]
    movies += [(300, "", "a"), (301, "ab " * 2_000 + "end", None)]
    phrases = [make_text(7) for _ in range(400)]
    phrases += [
        None,
        "",
        "folk tale",
        "folk",
        "aaaa",
        "zzzz",
        "abzab",
        "ab " * 50 + "end",
    ]
    expected = Counter()
    for phrase in filter(None, set(phrases)):
        for item_id, title, genres in movies:
            match_flags = (
                phrase.lower() in title.lower(),
                phrase.lower() in (genres or "").lower().split("|"),
            )
            expected[(phrase, item_id, *match_flags)] += any(match_flags)

    build_search_index(
        frame(spark, MOVIES, [(-1, "an earlier catalogue", "ab")]), tmp_path
    )
    index = build_search_index(
        frame(spark, MOVIES, movies), tmp_path, movies_per_piece=40
    ).folder
    hits = search_phrases(index, make_phrases_df(spark, phrases))
    assert count_rows(hits) == +expected
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Arrow", get_physical_plan(hits)
    )


def test_search_cost_is_bounded_by_rarest_trigram(spark, tmp_path):
    titles = [f"the return of the {i:04x}" for i in range(2_000)]
    index = build_search_index(frame(spark, MOVIES, enumerate(titles)), tmp_path).folder
    with rows_moved(
        spark, tmp_path / "log", per=ACTION
    ) as row_counts, session_settings(spark, LARGE_DATA_CONF):
        assert search_phrases(index, make_phrases_df(spark, titles)).count() == len(
            titles
        )
    assert row_counts.total() < 100 * len(titles)
    with rows_moved(
        spark, tmp_path / "second_log", per=ACTION
    ) as row_counts, session_settings(spark, LARGE_DATA_CONF):
        assert search_phrases(index, make_phrases_df(spark, titles[-1:])).count() == 1
    assert row_counts.total() < len(titles) / 10, "the index itself stays where it is"


def test_shared_trigrams_do_not_cause_join_explosion(spark, tmp_path):
    titles = [f"0001011100{i:09b}" for i in range(512)]
    index = build_search_index(frame(spark, MOVIES, enumerate(titles)), tmp_path).folder
    with rows_moved(
        spark, tmp_path / "log", per=ACTION
    ) as row_counts, session_settings(spark, LARGE_DATA_CONF):
        hits = count_rows(
            search_phrases(index, make_phrases_df(spark, titles)), "item_id", "phrase"
        )
    assert hits == Counter(enumerate(titles))
    assert row_counts.total() < 100 * len(titles)


@pytest.mark.parametrize(
    "k, min_shared_fans, pairs_per_tile", [(3, 2, 10), (50, 1, 10**6), (5, 3, 10)]
)
def test_neighbours_match_brute_force_with_ties_and_skewed_keys(
    spark, monkeypatch, as_if_huge, k, min_shared_fans, pairs_per_tile
):
    monkeypatch.setattr(neighbours, "_PAIRS_AT_ONCE", 10)
    rng = random.Random(7)
    movies = [-5, 2**62, *range(25)]
    rows = [
        (rng.randrange(40), rng.choice(movies), rng.choice([3.5, 4.0, 5.0, 5.5, NAN]))
        for _ in range(400)
    ]
    rows += [(99, movie, 4.5) for movie in movies * 2] + [
        (user, 7, 4.0) for user in range(60)
    ]
    rows += [
        (None, 1, 5.0),
        (None, 2, 5.0),
        (1, None, 5.0),
        (100, 77, 5.0),
        (101, 77, 5.0),
    ]
    fans = {
        movie: {row[0] for row in rows if row[1] == movie and 4 <= row[2] <= 5} - {None}
        for movie in movies
    }
    expected = []
    for movie in sorted(movies):
        shared_fans = {
            other: len(fans[movie] & fans[other]) for other in movies if other != movie
        }
        candidates = [
            other for other in shared_fans if shared_fans[other] >= min_shared_fans
        ]
        ranked = sorted(
            (-Fraction(shared_fans[other] ** 2, len(fans[other])), other)
            for other in candidates
        )
        for rank, (_, other) in enumerate(ranked[:k], 1):
            similarity = shared_fans[other] / math.sqrt(
                len(fans[movie]) * len(fans[other])
            )
            expected.append((movie, rank, other, shared_fans[other], similarity))
    actual_df = nearest_movies(
        frame(spark, RAW_RATINGS, rows), k, min_shared_fans, pairs_per_tile
    )
    assert sorted(actual_df.collect()) == expected


def test_counts_user_who_likes_every_movie_without_generating_all_pairs(spark):
    """Generating all movie pairs for user -1, who likes every movie, would take ten billion steps."""
    movies = spark.range(100_000).selectExpr("id AS item_id", "5D AS rating")
    ratings = movies.selectExpr("*", "explode(array(-1, item_id DIV 2)) AS user_id")
    actual_df = nearest_movies(ratings).selectExpr(
        "item_id ^ similar_item_id", "rank", "shared_fans", "similarity"
    )
    assert count_rows(actual_df) == {(1, 1, 2, 1.0): 100_000}
