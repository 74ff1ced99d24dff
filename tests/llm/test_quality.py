import re
from collections import Counter

import numpy as np

from ratingloop.llm import queries
from ratingloop.llm.decision_list import Condition, Rule, learn_rules
from ratingloop.llm.quality import fit_quality_rules, evaluate_quality, drop_low_quality
from tests.building import count_rows, get_physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_prose, split_words, table

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(doc_id: int, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_corpus_statistics_match_reference(spark, corpus_dir, corpus):
    quality_df = queries.quality_verdicts(spark, corpus_dir)
    assert count_rows(quality_df, *COUNT_COLUMNS) == Counter(
        reference_counts(doc["doc_id"], doc["text"]) for doc in corpus
    )
    assert quality_df.filter("kept != (NOT base_failed AND rule IS NULL)").isEmpty()
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(quality_df))


def test_edge_case_statistics_match_reference(spark):
    repeated_phrase = make_prose(9, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("x " * n for n in (7, 8, 9)),
        "a\n \n \na\na\r\na\n\n",
        f"{repeated_phrase} x {make_prose(40, 2)} y {repeated_phrase}",
        f"{repeated_phrase} x {make_prose(39, 2)} y {repeated_phrase}",
        f"{make_prose(100_000, 3)}\n{make_prose(50_000, 3)}",
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    quality_df = evaluate_quality(documents(spark, rows), [])
    assert count_rows(quality_df, *COUNT_COLUMNS) == Counter(
        reference_counts(*row) for row in rows
    )


def test_learned_rules_generalize_to_held_out_labels(spark, data_root):
    docs, labels = (
        queries.read_corpus(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    rules = fit_quality_rules(docs, labels.filter("doc_id < 5000"), max_examples=1_500)
    held_out_df = evaluate_quality(
        docs.join(labels.filter("doc_id >= 5000"), "doc_id"), rules
    ).join(labels, "doc_id")
    confusion_matrix = count_rows(
        held_out_df.filter("n_words >= 20"), "quality", "kept"
    )
    assert confusion_matrix[1, False] < 0.003 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 4_000))))
    labels = (
        (features["a"] > 0.7) & (features["b"] <= 0.5) | (features["c"] > 0.9)
    ) ^ (rng.random(4_000) < 0.02)
    rules = learn_rules(features, labels)
    actual = {
        frozenset((c.feature, c.above, round(c.threshold, 1)) for c in rule.conditions)
        for rule in rules
    }
    assert actual == {
        frozenset({("a", True, 0.7), ("b", False, 0.5)}),
        frozenset({("c", True, 0.9)}),
    }


def test_reports_first_matching_rule_and_preserves_passing_rows(spark):
    rules = [
        Rule((Condition(name, True, 0.5),), 1, 1)
        for name in ("capital_share", "symbols_per_word")
    ]
    rows = [
        (1, make_prose(30, 1)),
        (1, make_prose(30, 1)),
        (2, make_prose(30, 1).upper().replace(" ", "# ")),
        (3, None),
    ]
    docs = documents(spark, rows)
    actual = count_rows(evaluate_quality(docs, rules), "doc_id", "rule")
    assert actual == {(1, None): 2, (2, "capital_share > 0.5"): 1, (3, None): 1}
    assert drop_low_quality(docs, rules).columns == docs.columns
    assert count_rows(drop_low_quality(docs, rules)) == count_rows(
        documents(spark, rows[:2])
    )


def test_learns_no_rules_without_examples_of_both_classes(spark):
    docs = documents(
        spark, [(doc_id, make_prose(30 + doc_id, doc_id)) for doc_id in range(6)]
    )
    for labels in (
        [],
        [(0, None), (None, 0), (1, 1), (1, 0)],
        [(doc_id, 0) for doc_id in range(6)],
    ):
        assert (
            fit_quality_rules(docs, table(spark, "doc_id bigint, quality int", labels))
            == []
        )
    assert drop_low_quality(documents(spark, []), []).isEmpty()
