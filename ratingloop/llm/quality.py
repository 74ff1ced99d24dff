"""Judging documents by statistics of their text: two fixed rules, then a learned decision list.

Statistics and verdicts are plain column expressions, so judging a corpus is one scan without a shuffle.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ratingloop.llm.decision_list import Rule, first_matching_rule, learn_rules
from ratingloop.llm.expressions import (
    STOP_WORDS,
    WORD_PATTERN,
    let,
    null_to_empty,
    extract_words,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# The ratios that rules may test, as numerator and denominator.
_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "common_word_share": ("n_common_words", "n_words"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
}


def text_statistics(text: Column | str) -> Column:
    """A struct of counts over the whole text; all are 0 for a null or empty one.

    Words are the runs between ASCII white space, and lines count if they hold one. ``n_dup_lines`` equal an
    earlier line. ``n_repeat_words`` lie in a window of eight words that occurs more than once.
    """
    text = null_to_empty(text)
    parts = struct(
        extract_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("marks"),
    )

    def count(parts: Column) -> Column:
        words = parts.words
        lines = parts.lines
        marks = parts.marks
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": length(regexp_replace(marks, r"[^#*$%&|<>]+", "")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_common_words": size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
            "n_non_letters": length(regexp_replace(marks, r"[\p{L}\p{M}]+", "")),
            "n_capitals": length(regexp_replace(marks, r"\P{Lu}+", "")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(parts, count)


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 10_000, seed: int = 0
) -> list[Rule]:
    """Learn rules that reject documents like those whose ``quality`` label is 0.

    They are fitted on a seeded sample of at most ``max_examples`` labelled documents. Null labels are
    ignored, and of several labels for a document the highest counts. Without examples there are no rules.
    """
    order = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    known = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("quality") == 0).alias("bad"))
    )
    chosen = docs.select("doc_id", "text").join(
        broadcast(known.orderBy(*order).limit(max_examples)), "doc_id"
    )
    measured = chosen.select("doc_id", "bad", _compute_statistics_once("statistics"))
    long_enough = measured.filter(col("statistics.n_words") >= MIN_WORDS)
    examples = long_enough.select(
        "doc_id", "bad", _build_features(col("statistics")).alias("features")
    ).distinct()
    rows = examples.orderBy(*order, "features").limit(max_examples).collect()
    features = {
        name: np.array([row.features[name] for row in rows]) for name in _FEATURES
    }
    return learn_rules(features, np.array([row.bad for row in rows], bool), seed=seed)


def evaluate_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """For each row: ``doc_id``, its statistics, ``base_failed``, ``kept`` and the first ``rule`` that rejects it.

    ``base_failed`` marks texts of fewer than 20 words, null and empty ones among them, and texts with over
    30% of their words in repeated windows. Rows are judged one by one, repeated ones alike, and other columns are
    ignored. Texts of any length are measured whole, and an empty table gives no rows.
    """
    measured = docs.select("doc_id", _compute_statistics_once("statistics"))
    verdict = _build_verdict_columns(col("statistics"), rules)
    return measured.select(
        "doc_id",
        "statistics.*",
        *(value.alias(name) for name, value in verdict.items()),
    )


def drop_low_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows that ``judge_quality`` keeps, unchanged."""
    measured = docs.select(
        struct("*").alias("doc"), _compute_statistics_once("statistics")
    )
    return measured.filter(
        _build_verdict_columns(col("statistics"), rules)["kept"]
    ).select("doc.*")


def _compute_statistics_once(name: str) -> Column:
    """A generator, unlike a projection, is not copied into each filter that uses its result."""
    return explode(array(text_statistics("text"))).alias(name)


def _build_verdict_columns(statistics: Column, rules: list[Rule]) -> dict[str, Column]:
    repetitive = (
        100 * statistics.n_repeat_words > MAX_REPEAT_PERCENT * statistics.n_words
    )
    base_failed = (statistics.n_words < MIN_WORDS) | repetitive
    rule = first_matching_rule(rules, _build_features(statistics))
    return {
        "base_failed": base_failed,
        "kept": ~base_failed & rule.isNull(),
        "rule": rule,
    }


def _build_features(statistics: Column) -> Column:
    shares = {
        name: statistics[part] / greatest(statistics[whole], lit(1))
        for name, (part, whole) in _FEATURES.items()
    }
    return struct(*(share.alias(name) for name, share in shares.items()))


def _count_repeated_words(words: Column) -> Column:
    """Digests rule out most texts; only those that may have a repeat sort their windows word for word."""
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))

    def window(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            return (entry.words == get(ordered, place - 1).words) | (
                entry.words == get(ordered, place + 1).words
            )

        return sort_array(F.filter(ordered, has_twin).start)

    def covered(found: Column) -> Column:
        steps = transform(
            found,
            lambda start, place: least(
                get(found, place + 1) - start, lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(steps, lit(0), lambda total, step: total + step)

    n_digests = size(
        array_distinct(transform(starts, lambda start: xxhash64(window(start))))
    )
    entries = transform(
        starts,
        lambda at: struct(concat_ws(" ", window(at)).alias("words"), at.alias("start")),
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(n_digests == size(words) - (REPEAT_WINDOW - 1), 0)
        .otherwise(let(let(sort_array(entries), repeated_starts), covered))
    )
