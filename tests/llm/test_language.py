"""Tests for language identification. The pages, URLs and hosts here are synthetic."""

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from ratingloop.llm import queries
from ratingloop.llm.language import (
    TextModel,
    fit_text_model,
    identify_languages,
    extract_page_evidence,
)
from tests.building import count_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, table, with_conflicting_columns

EVIDENCE_SCHEMA = "name string, text string, declared string, host string"


@pytest.fixture(scope="module")
def model(spark, corpus_dir) -> TextModel:
    return fit_text_model(
        queries.read_corpus(spark, corpus_dir).filter("doc_id < 500"), max_examples=40
    )


def test_identifies_held_out_documents_from_text_alone(spark, corpus_dir, model):
    held_out_df = queries.read_corpus(spark, corpus_dir).filter("doc_id >= 500")
    evidence_df = held_out_df.selectExpr(
        "lang", "text", "string(NULL) AS declared", "string(NULL) AS host"
    )
    match_counts = count_rows(
        identify_languages(evidence_df, model, ["lang"]).selectExpr("lang = language")
    )
    assert match_counts[(True,)] >= 0.98 * 500


def test_identifies_languages_of_corpus_pages_and_documents(spark, corpus_dir, corpus):
    pages = pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    expected = {(None, page["page_id"]): page["url"].split("/")[3] for page in pages}
    expected |= {(doc["doc_id"], None): doc["lang"] for doc in corpus}
    rows = queries.corpus_languages(spark, corpus_dir).collect()
    assert len(rows) == len(expected)
    assert sum(
        expected[row.doc_id, row.page_id] == row.language for row in rows
    ) >= 0.98 * len(rows)


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(
    spark, corpus, model, never_broadcast
):
    french, spanish = (
        max((doc["text"] for doc in corpus if doc["lang"] == lang), key=len)
        for lang in ("fr", "es")
    )
    host_prior_rows = [
        ("fr", french, "fr", "a.site.example"),
        ("es", spanish, "es", "other.test"),
    ] * 10
    cases = [
        ("fr", "de la", None, "a.site.example"),
        ("es", "de la", None, "other.test"),
        ("fr", None, None, "new.site.example"),
        ("es", "123", None, "unrelated.test"),
        ("de", "", None, "made-up.at"),
        ("fr", "de la", "fr", None),
        ("es", "de la", "es", None),
        ("es", spanish * 100, "fr", "a.site.example"),
        ("und", None, "xx", "alone.invalid"),
        ("und", " 42! ", None, None),
    ]
    actual = identify_languages(
        with_conflicting_columns(
            table(spark, EVIDENCE_SCHEMA, host_prior_rows + cases)
        ),
        model,
        ["name"],
    ).collect()
    assert len(actual) == len(host_prior_rows + cases)
    assert [
        row
        for row in actual
        if row.name != row.language or (row.confidence is None) != (row.name == "und")
    ] == []


def normalize_weights(weights: list[float] | np.ndarray) -> np.ndarray:
    return np.array(weights) / sum(weights)


def reference_text_probabilities(
    text: str | None, model: TextModel
) -> np.ndarray | None:
    normalized = [
        byte if byte > 127 else chr(byte).isalpha() * ord(chr(byte).lower())
        for byte in (text or "").encode()
    ]
    trigrams = [
        a << 16 | b << 8 | c
        for a, b, c in zip([0, *normalized], normalized, [*normalized[1:], 0])
        if b
    ]
    features = [trigram * 2_654_435_761 % 2**32 >> 16 for trigram in trigrams]
    scores = [math.fsum(weights[features]) for weights in model.weights]
    return (
        normalize_weights([math.exp((score - max(scores)) / 3) for score in scores])
        if any(scores)
        else None
    )


def reference_posteriors(pages: list[tuple], model: TextModel) -> list[np.ndarray]:
    """Compute language posteriors for (text, declared, host) tuples by comparing every pair of pages."""
    n = len(model.languages)
    text_probs = [reference_text_probabilities(text, model) for text, _, _ in pages]
    host_labels = [(host or "").split(".")[::-1] for _, _, host in pages]

    def sum_probs(predicate) -> np.ndarray:
        return sum(
            (
                text_probs[i]
                for i in range(len(pages))
                if text_probs[i] is not None and predicate(i)
            ),
            np.zeros(n),
        )

    def get_host_match_level(left: int, right: int) -> str | None:
        levels = {"host": None, "domain": 2, "suffix": 1}
        return next(
            (
                name
                for name, end in levels.items()
                if host_labels[left][:end] == host_labels[right][:end]
            ),
            None,
        )

    declared_counts = (
        np.array([sum_probs(lambda i: pages[i][1] == name) for name in model.languages])
        + 9 * np.eye(n)
        + 1 / n
    )
    posteriors = []
    for page_index, (_, declared, host) in enumerate(pages):
        prior = normalize_weights(1 + sum_probs(lambda i: True))
        if host:
            prior = normalize_weights(
                4 * prior
                + [
                    4 * (language == host_labels[page_index][0])
                    for language in model.languages
                ]
            )
            for level in ("suffix", "domain", "host"):
                prior = normalize_weights(
                    4 * prior
                    + sum_probs(
                        lambda i: i != page_index
                        and get_host_match_level(i, page_index) == level
                    )
                )
        declared_likelihood = dict(
            zip(model.languages, declared_counts / declared_counts.sum(axis=0))
        ).get(declared, 1)
        posteriors.append(
            normalize_weights(
                (prior + 0.02 / n)
                * declared_likelihood
                * (1 if text_probs[page_index] is None else text_probs[page_index])
            )
        )
    return posteriors


def test_posteriors_match_reference(spark, corpus, model):
    rng = random.Random(2)
    hosts = ["a.one.de", "b.one.de", "one.de", "two.de", "one.fr", "x.y.example", None]
    texts = [None, "42", *(doc["text"][: rng.randint(1, 9)] for doc in corpus[:40])]
    pages = [
        (rng.choice(texts), rng.choice([*model.languages, "xx"]), rng.choice(hosts))
        for _ in range(120)
    ]
    pages = [page for page in pages if page[2] or page[1] != "xx"]
    evidence_df = table(
        spark, EVIDENCE_SCHEMA, [(f"{i:03}", *page) for i, page in enumerate(pages)]
    )
    actual = sorted(identify_languages(evidence_df, model, ["name"]).collect())
    expected = reference_posteriors(pages, model)
    assert [row.language for row in actual] == [
        model.languages[posterior.argmax()] for posterior in expected
    ]
    assert [row.confidence for row in actual] == pytest.approx(
        [posterior.max() for posterior in expected], rel=1e-9
    )
    assert sum(row.text_language not in (row.language, "und") for row in actual) > 3


def test_ties_break_alphabetically_and_plan_stays_small_with_many_languages(spark):
    uniform_model = TextModel(
        [f"l{i:03}" for i in range(176)], np.full((176, 2**16), -1, np.float32)
    )
    rows = [
        ("tie", "word", None, "one.example"),
        ("tie", "word", None, "one.example"),
        ("told", None, "l170", None),
    ]
    result_df = identify_languages(
        table(spark, EVIDENCE_SCHEMA, rows), uniform_model, ["name"]
    )
    assert count_rows(result_df, "name", "language", "text_language") == {
        ("tie", "l000", "l000"): 2,
        ("told", "l170", "und"): 1,
    }
    assert len(result_df._jdf.queryExecution().analyzed().toString()) < 176**2


@pytest.mark.parametrize(
    "html, url, expected",
    [
        (
            "<HTML xml:lang='pt-BR'><nav>x</nav>a&nbsp;<b>b",
            "HTTP://me@WWW.Example.org.:80/p",
            (["a", "b"], "pt", "www.example.org"),
        ),
        (
            '<meta content="DE" http-equiv="Content-Language"><!-- x -->a<script>"</p>"',
            "example.org?x",
            (["a"], "de", "example.org"),
        ),
        ('<html data-lang="fr">1 < 2', "", (["1", "<", "2"], None, None)),
        (None, None, ([], None, None)),
    ],
)
def test_extracts_page_text_declared_language_and_host(spark, html, url, expected):
    text, *metadata = (
        table(spark, "html string, url string", [(html, url)])
        .select(*extract_page_evidence())
        .first()
    )
    assert ((text or "").split(), *metadata) == expected


def test_language_is_undetermined_without_training_examples(spark, model):
    empty_model = fit_text_model(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    evidence_df = table(
        spark,
        EVIDENCE_SCHEMA,
        [(None, text, "en", "example.org") for text in EDGE_CASE_TEXTS],
    )
    assert count_rows(
        identify_languages(evidence_df, empty_model, ["name"]), "language"
    ) == {("und",): len(EDGE_CASE_TEXTS)}
    assert identify_languages(
        table(spark, EVIDENCE_SCHEMA, []), model, ["name"]
    ).isEmpty()
