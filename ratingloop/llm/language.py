"""Language identification that combines a page's text with its markup, URL and related pages.

The posterior of a language is proportional to the product of

* the likelihood of the text under a naive Bayes model of byte trigrams,
* the likelihood of the declared language, estimated from how often declarations agree with the text, and
* a prior from the host's other pages, smoothed towards the domain, top-level domain (TLD) and corpus distributions.

The text likelihood dominates for long texts, while the other signals disambiguate short or empty ones.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    from_json,
    get,
    greatest,
    isnotnull,
    lit,
    lower,
    nullif,
    nvl,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from ratingloop.execution import collect_at_most, create_local_df
from ratingloop.llm.arrays import (
    iter_chunks,
    flatten_bytes,
    to_list_array,
    offsets_to_segment_ids,
    small_batches,
)
from ratingloop.llm.expressions import let
from ratingloop.llm.staging import Staged, lookup_join, lookup_join_texts, stage
from ratingloop.operators.ordering import top_k

UNDETERMINED = "und"

# A model stores 2^16 weights per language, so this limit keeps it small enough to broadcast.
MAX_LANGUAGES = 512
_FEATURE_BITS = 16
_TRIGRAM_SMOOTHING = 0.1
_TRIGRAMS_PER_BYTE = 3
_HASH_MULTIPLIER = np.uint32(2_654_435_761)

# The parent level's pseudo-count in pages, and the probability that a page's language differs from all related pages.
_PRIOR_WEIGHT = 4.0
_OUTLIER_SHARE = 0.02

# Prior pseudo-count of correct language declarations per incorrect one.
_CORRECT_DECLARATION_PRIOR = 9.0

# The primary language of selected country-code TLDs. Any further signal from a TLD is learned from its pages.
_TLDS_BY_LANGUAGE = {
    "de": ["at", "de"],
    "en": ["au", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "es", "mx", "pe"],
    "fr": ["fr"],
    "it": ["it"],
    "ja": ["jp"],
    "nl": ["nl"],
    "pl": ["pl"],
    "pt": ["br", "pt"],
    "ru": ["ru"],
    "zh": ["cn", "tw"],
}

_BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w+;"
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_META_LANG_PATTERN = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model in which ``weights[language, feature]`` is the log-likelihood of a hashed byte trigram."""

    languages: list[str]
    weights: np.ndarray


def fit_text_model(
    docs: DataFrame, *, max_examples: int = 1_000, seed: int = 0
) -> TextModel:
    """Fit a trigram model on a seeded sample of at most ``max_examples`` untruncated texts per ``lang`` value.

    Rows with a null ``lang`` are ignored. If there are no labelled rows, the model contains only ``und``.
    """
    labelled_df = docs.filter("lang is not null").select(
        xxhash64(lit(seed), "doc_id").alias("draw"), "lang", "text"
    )
    sample_keys_df = labelled_df.select("draw", "lang").distinct()
    language_counts = stage(sample_keys_df.groupBy("lang").count())
    languages = sorted(
        row.lang
        for row in collect_at_most(language_counts.rows, MAX_LANGUAGES, "languages")
    )
    if not languages:
        return TextModel([UNDETERMINED], np.zeros((1, 1 << _FEATURE_BITS), np.float32))

    # Downsample first so that the top-k input stays small regardless of how many documents a language has.
    downsampled_df = lookup_join(sample_keys_df, language_counts, ["lang"]).filter(
        pmod("draw", "count") < max_examples * 5 // 4 + 10
    )
    sampled_keys = stage(top_k(downsampled_df, ["draw"], max_examples, ["lang"]))

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            features, offsets = _hash_trigrams(chunk["text"])
            flat_indices = (
                chunk["number"].to_numpy()[offsets_to_segment_ids(offsets)]
                << _FEATURE_BITS
                | features
            )
            yield pa.record_batch(
                list(np.unique(flat_indices, return_counts=True)), ["cell", "n"]
            )

    examples_df = lookup_join_texts(
        labelled_df, sampled_keys, ["draw", "lang"], "semi"
    ).select(_language_index(languages, "lang"), "text")
    with small_batches(docs.sparkSession):
        partial_counts_df = examples_df.mapInArrow(
            count_trigrams, "cell bigint, n bigint"
        )
        totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), 1 << _FEATURE_BITS), _TRIGRAM_SMOOTHING)
    counts.ravel()[totals["cell"].to_numpy()] += totals["n"].to_numpy()
    counts[:, 0] = _TRIGRAM_SMOOTHING
    # Give unseen trigrams zero weight; otherwise they would favour the language with the least training text.
    is_seen = (counts > _TRIGRAM_SMOOTHING).any(axis=0)
    return TextModel(
        languages,
        (is_seen * np.log(counts / counts.sum(axis=1, keepdims=True))).astype(
            np.float32
        ),
    )


def extract_page_evidence(
    html: Column | str = "html", url: Column | str = "url"
) -> list[Column]:
    """Return columns for a web page's ``text`` (without scripts or navigation), ``declared`` language and ``host``."""
    declared_languages = [
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in (_HTML_LANG_PATTERN, _META_LANG_PATTERN)
    ]
    return [
        regexp_replace(html, _BOILERPLATE_PATTERN, " ").alias("text"),
        lower(coalesce(*declared_languages)).alias("declared"),
        nullif(regexp_extract(lower(url), _HOST_PATTERN, 1), lit("")).alias("host"),
    ]


def identify_languages(
    evidence_df: DataFrame, model: TextModel, keys: Sequence[str]
) -> DataFrame:
    """Predict each row's ``language`` and ``confidence`` from its ``text``, ``declared`` and ``host`` columns.
    The result also includes the ``keys`` columns and ``text_language``, the prediction from the text alone.

    Values that are null, empty or unknown to the model provide no evidence, and a row with no evidence gets ``und``
    with a null confidence. Ties are broken alphabetically. Duplicate rows are counted separately, and other columns
    are ignored. Texts are never truncated, and empty input returns no rows.
    """
    languages = model.languages
    with small_batches(evidence_df.sparkSession):
        input_df = evidence_df.select(
            struct(*keys).alias("key"), "declared", "host", "text"
        )
        scored_df = stage(_score_texts(input_df, model)).rows
    votes_df = scored_df.withColumn(
        "own",
        _normalise_weights(
            transform("fit", lambda log_likelihood: exp(log_likelihood))
        ),
    )
    votes_by_declared = dict(
        votes_df.groupBy(_language_index(languages, "declared"))
        .agg(_sum_votes("own", languages))
        .collect()
    )
    confusion_matrix = np.array(
        [
            votes_by_declared.get(index, np.zeros(len(languages)))
            for index in range(len(languages))
        ]
    )
    corpus_votes = sum(
        map(np.array, votes_by_declared.values()), np.ones(len(languages))
    )

    joined_df = lookup_join(
        votes_df, _aggregate_host_votes(votes_df, languages), ["host"]
    )
    # Safe to broadcast: the table has at most ``MAX_LANGUAGES`` x ``MAX_LANGUAGES`` values (2 MB).
    joined_df = joined_df.join(
        broadcast(
            _declaration_likelihoods(votes_df.sparkSession, languages, confusion_matrix)
        ),
        "declared",
        "left",
    )
    host_votes = transform(
        "host_votes", lambda total, index: total - coalesce(get("own", index), lit(0))
    )
    votes_by_level = [
        _country_prior_votes(languages),
        col("suffix_votes"),
        col("domain_votes"),
        host_votes,
    ]
    prior = _typed_literal(
        (corpus_votes / corpus_votes.sum()).tolist(), "array<double>"
    )
    for level_votes in votes_by_level:
        prior = _smooth_votes(level_votes, prior)

    def apply_likelihoods(prior_prob: Column, index: Column) -> Column:
        text_likelihood = exp(get("fit", index))
        markup_likelihood = get("of_markup", index)
        return (
            (prior_prob + _OUTLIER_SHARE / len(languages))
            * nvl(text_likelihood, lit(1))
            * nvl(markup_likelihood, lit(1))
        )

    has_evidence = (
        isnotnull("fit")
        | isnotnull("of_markup")
        | (greatest(*map(array_max, votes_by_level)) > 0)
    )
    posterior_df = joined_df.withColumn(
        "posterior",
        when(has_evidence, _normalise_weights(transform(prior, apply_likelihoods))),
    )
    return posterior_df.select(
        "key.*",
        _most_likely_language("posterior", languages).alias("language"),
        array_max("posterior").alias("confidence"),
        _most_likely_language("fit", languages).alias("text_language"),
        "declared",
        "host",
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centred on each byte (0 for non-word bytes) and the text offsets."""
    data, offsets = flatten_bytes(texts)
    case_fold_table = np.array(
        [
            byte if byte > 0x7F else (byte | 0x20) * chr(byte).isalpha()
            for byte in range(256)
        ],
        np.uint32,
    )
    letters = case_fold_table.take(data)
    prev_letters = np.append(np.uint32(0), letters)
    next_letters = np.append(letters, np.uint32(0))
    prev_letters[offsets] = next_letters[offsets] = 0
    trigrams = (prev_letters[:-1] << 16 | letters << 8 | next_letters[1:]) * (
        letters != 0
    )
    return (trigrams * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS).astype(np.int64), offsets


def _score_texts(rows: DataFrame, model: TextModel) -> DataFrame:
    """Replace ``text`` with ``fit``: each language's log-likelihood minus the maximum, or null if no trigram is known."""
    broadcast_weights = rows.sparkSession.sparkContext.broadcast(model.weights)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            features, offsets = _hash_trigrams(chunk["text"])
            is_non_empty = np.diff(offsets) > 0
            log_likelihoods = np.zeros((len(chunk), len(broadcast_weights.value)))
            for index, weights in enumerate(broadcast_weights.value):
                log_likelihoods[is_non_empty, index] = np.add.reduceat(
                    weights.take(features), offsets[:-1][is_non_empty], dtype=float
                )
            relative_scores = (
                log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
            ) / _TRIGRAMS_PER_BYTE
            score_lists = to_list_array(
                relative_scores.ravel(),
                np.arange(len(chunk) + 1) * len(broadcast_weights.value),
            )
            masked_indices = pa.array(
                np.arange(len(chunk)), mask=~log_likelihoods.any(axis=1)
            )
            yield chunk.drop_columns(["text"]).append_column(
                "fit", score_lists.take(masked_indices)
            )

    return rows.mapInArrow(
        score_batches, rows.drop("text").schema.add("fit", ArrayType(DoubleType()))
    )


def _aggregate_host_votes(votes_df: DataFrame, languages: list[str]) -> Staged:
    """Sum the language votes for each host, its domain (excluding the host) and its TLD (excluding the domain)."""
    host_votes_df = (
        votes_df.filter("host is not null")
        .groupBy("host")
        .agg(_sum_votes("own", languages).alias("host_votes"))
    )
    domain = coalesce(
        nullif(regexp_extract("host", _DOMAIN_PATTERN, 1), lit("")), "host"
    )
    hosts_df = stage(
        host_votes_df.withColumns(
            {"domain": domain, "suffix": substring_index("host", ".", -1)}
        )
    ).rows
    joined_df = hosts_df
    for level in ("domain", "suffix"):
        totals = stage(
            hosts_df.groupBy(level).agg(
                _sum_votes("host_votes", languages).alias(f"{level}_total")
            )
        )
        joined_df = lookup_join(joined_df, totals, [level])
    operands_by_column = {
        "domain_votes": ("domain_total", "host_votes"),
        "suffix_votes": ("suffix_total", "domain_total"),
    }
    remaining_votes = [
        zip_with(*operands, lambda total, subtotal: total - subtotal).alias(name)
        for name, operands in operands_by_column.items()
    ]
    return stage(joined_df.select("host", "suffix", "host_votes", *remaining_votes))


def _declaration_likelihoods(
    spark: SparkSession, languages: list[str], confusion_matrix: np.ndarray
) -> DataFrame:
    """Return one row per ``declared`` language, where ``of_markup`` holds P(declared | true language) for each language."""
    counts = (
        confusion_matrix
        + _CORRECT_DECLARATION_PRIOR * np.eye(len(confusion_matrix))
        + 1 / len(confusion_matrix)
    )
    records = [
        {"declared": language, "of_markup": row}
        for language, row in zip(languages, counts / counts.sum(axis=0))
    ]
    return create_local_df(
        spark, records, StructType.fromDDL("declared string, of_markup array<double>")
    )


def _country_prior_votes(languages: list[str]) -> Column:
    language_by_tld = {
        tld: language for language, tlds in _TLDS_BY_LANGUAGE.items() for tld in tlds
    }
    tld_language = try_element_at(
        _typed_literal(language_by_tld, "map<string, string>"), "suffix"
    )
    return transform(
        _languages_literal(languages),
        lambda language: when(language == tld_language, _PRIOR_WEIGHT).otherwise(0.0),
    )


def _smooth_votes(votes: Column, prior: Column) -> Column:
    """Return the Dirichlet posterior mean, which equals ``prior`` if ``votes`` is null."""
    smoothed_counts = zip_with(
        prior,
        coalesce(votes, array()),
        lambda prior_prob, count: _PRIOR_WEIGHT * prior_prob + greatest(count, lit(0)),
    )
    return _normalise_weights(smoothed_counts)


def _normalise_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: transform(values, lambda value: value / denominator),
        )

    return let(weights, divide_by_sum)


def _sum_votes(votes_col: str, languages: list[str]) -> Column:
    return expr(
        f"array({', '.join(f'nvl(sum(get({votes_col}, {index})), 0D)' for index in range(len(languages)))})"
    )


def _language_index(languages: list[str], language_col: str) -> Column:
    return (array_position(_languages_literal(languages), col(language_col)) - 1).alias(
        "number"
    )


def _most_likely_language(scores_col: str, languages: list[str]) -> Column:
    best_position = array_position(scores_col, array_max(scores_col)).cast("int")
    return coalesce(
        get(_languages_literal(languages), best_position - 1), lit(UNDETERMINED)
    )


def _languages_literal(languages: list[str]) -> Column:
    return _typed_literal(languages, "array<string>")


def _typed_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal as a single query plan node, regardless of its number of elements."""
    return from_json(lit(json.dumps(value)), data_type)
