"""Exact KS p-values match exhaustive enumeration, integer lattice path counts and a closed-form solution."""

import math
import random
from fractions import Fraction
from itertools import combinations

import pytest

from ratingloop.execution import create_local_df
from ratingloop.operators import exact_ks
from ratingloop.operators.exact_ks import exact_ks_test
from ratingloop.tables import BOOLEAN, DOUBLE, LONG, schema_of
from tests.building import INF, NAN


def run_ks_tests(spark, samples: list[tuple]) -> dict[int, tuple]:
    records = [
        {"sample": sample_id, "is_new": is_new, "x": value}
        for sample_id, sample_pair in enumerate(samples)
        for is_new, values in zip((False, True), sample_pair)
        for value in values
    ]
    df = create_local_df(
        spark, records, schema_of(sample=LONG, is_new=BOOLEAN, x=DOUBLE)
    )
    return {row.sample: row[1:] for row in exact_ks_test(df, "x", ["sample"]).collect()}


def scaled_ks_statistic(base, new) -> int:
    return max(
        abs(sum(b <= x for b in base) * len(new) - sum(n <= x for n in new) * len(base))
        for x in {*base, *new}
    )


def by_enumeration(base, new) -> float:
    ranks = range(len(base) + len(new))
    observed = scaled_ks_statistic(base, new)
    statistics = [
        scaled_ks_statistic(subset, set(ranks) - set(subset))
        for subset in combinations(ranks, len(base))
    ]
    return sum(statistic >= observed for statistic in statistics) / len(statistics)


def by_counting_paths(base, new) -> float:
    n = len(base)
    m = len(new)
    observed = scaled_ks_statistic(base, new)
    path_counts = [1] + [0] * m
    for i in range(n + 1):
        for j in range(m + 1):
            path_counts[j] = (
                path_counts[j] + (j and path_counts[j - 1])
                if abs(i * m - j * n) < observed
                else 0
            )
    pvalue = 1 - Fraction(path_counts[m], math.comb(n + m, n))
    return float(pvalue) if pvalue >= Fraction(1, 10**9) else 0.0


def assert_matches_reference(
    pvalue_fn, actual: dict[int, tuple], samples: list[tuple]
) -> None:
    for sample_id, (base, new) in enumerate(samples):
        expected = (
            len(base),
            len(new),
            scaled_ks_statistic(base, new) / (len(base) * len(new)),
            pvalue_fn(base, new),
        )
        assert actual[sample_id] == pytest.approx(expected, rel=1e-11, abs=0)


@pytest.mark.parametrize("points_per_expression", [0, 10**9])
def test_both_lattice_traversals_match_enumeration_and_path_counts(
    spark, monkeypatch, points_per_expression
):
    monkeypatch.setattr(exact_ks, "POINTS_PER_EXPRESSION", points_per_expression)
    rng = random.Random(4)

    def draw_sample(n: int, shift: int = 0) -> list[int]:
        return [rng.randrange(10) + shift for _ in range(n)]

    small = [
        (draw_sample(n), draw_sample(m, rng.choice([0, 3])))
        for n in range(1, 7)
        for m in range(1, 7)
    ]
    small += [([1, 2, 2, 3], [2, 3, 3, 4]), ([1, 2], [1, 1, 2, 2])]
    larger = [
        (draw_sample(n), draw_sample(m, shift))
        for n, m in ((300, 211), (7, 900), (40, 40))
        for shift in (0, 1, 2, 5)
    ]
    disjoint = [([0] * n, [1] * n) for n in (16, 17, 60)]
    samples = [*small, *larger, *disjoint, *[(new, base) for base, new in larger]]
    actual = run_ks_tests(spark, samples)
    assert_matches_reference(by_enumeration, actual, small)
    assert_matches_reference(by_counting_paths, actual, samples)
    assert [actual[len(small) - offset][3] for offset in (2, 1)] == [
        pytest.approx(54 / 70),
        1.0,
    ]


def test_large_group_matches_closed_form_and_groups_missing_a_sample_are_excluded(
    spark, as_if_huge
):
    """For equal sample sizes, the reflection principle gives the path count (Gnedenko and Korolyuk, 1951)."""
    n, max_gap = 10_000, 250
    reflected_paths = sum(
        (-1) ** (k + 1) * math.comb(2 * n, n - k * max_gap)
        for k in range(1, n // max_gap + 1)
    )
    samples = [
        ([0] * max_gap + [1] * (n - max_gap) + [NAN, None], [1] * n + [INF]),
        ([1], []),
        ([NAN], [1]),
    ]
    assert run_ks_tests(spark, samples) == {
        0: pytest.approx(
            (n, n, max_gap / n, 2 * reflected_paths / math.comb(2 * n, n)), 1e-10
        )
    }
