"""Detect each file's licence from its text, falling back to the nearest licence file in or above its directory.

Passages are scored against templates by the cosine similarity of sparse TF-IDF vectors, computed with a join on terms.
A term's weight is the square root of its count multiplied by its inverse document frequency (IDF) across licences.

Licences that differ by one word or digit have high cosine similarity but can grant very different rights. A match is
therefore accepted only if its section's *markers* agree with the template's: versions, the SPDX tag, and distinguishing
phrases such as "NonCommercial". The implementation uses only built-in DataFrame functions.
"""

import json
import math
from collections import Counter
from collections.abc import Mapping, Sequence

import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    from_json,
    greatest,
    inline,
    isnotnull,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from ratingloop.execution import materialize
from ratingloop.functions.columns import evaluate_once
from ratingloop.llm.expressions import extract_words
from ratingloop.llm.license_templates import (
    VERSION_PREFIX_PATTERN,
    MARKER_PATTERNS,
    RESTRICTION_PATTERNS,
    RIGHTS_RESERVED,
    TEMPLATES,
)
from ratingloop.llm.staging import Staged, lookup_join, stage

# Reported for a declaration or licence file that matches no template.
UNRECOGNISED = "NOASSERTION"

Templates = Mapping[str, Sequence[str]]

_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^./]*(\.\d+)?|\.lesser)?(\.(txt|md|rst))?$"
_LICENSE_KEYWORDS = [
    *"licens licenc copyright rights permission redistribut warrant advertising commercial gpl eupl cc0 cc-by".split(),
    *(
        "cc by",
        "creative commons",
        "public domain",
        "released under",
        "use only",
        "purposes only",
    ),
]
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_END_PATTERN = r"\.(?<!\bv\.)\s"

# Also split before "licensed under", since the preceding words name the work rather than its licence.
_PASSAGE_BREAK_PATTERN = (
    rf"\n|{_SENTENCE_END_PATTERN}| (?=(?:licen[cs]ed|released) under )"
)

# Matches words and numbers, dropping a trailing ".0". A name is split from an attached version, as in "GPLv2".
_TERM_PATTERN = r"[al]?gpl(?=v[0-9])|\p{L}+|(?<![0-9]\.)[0-9]+(?:\.[1-9][0-9]*)?"
_STOP_WORDS = ["a", "and", "by", "in", "is", "of", "or", "the", "this", "to"]

_VERSION_PATTERN = (
    rf"(?: (?:{VERSION_PREFIX_PATTERN}) | (?=\d clause ))(\d\d?(?:\.\d+)?)(?= )"
)
_SPDX_TAG_PATTERN = r"spdx-license-identifier:[ \t(]*([\w.+() -]*\w)"
_SPDX_MODIFIER_PATTERN = r"-only|-or-later|\+| with [\w.-]+"
_DECLARATION_PATTERNS = [
    r"spdx license identifier|licen[cs]ed under|licen[cs]e (version|v|v \.) [\d.]+",
    r"(available|distributed|provided|published|released) under( [^ ]+){0,10} licen[cs]e",
    *RESTRICTION_PATTERNS.values(),
]

_NO_MATCH_SQL = (
    f"struct(double(null) as score, 0L as n_terms, '{UNRECOGNISED}' as license)"
)


def scan_licenses(
    files_df: DataFrame,
    keys: Sequence[str] = (),
    templates: Templates = TEMPLATES,
    threshold: float = 0.7,
) -> DataFrame:
    """Detect each file's licence from its ``path`` and ``text``. Return the ``keys`` columns, ``path``, ``license``,
    the cosine similarity ``score``, the ``license_path`` it was found in, and whether it is ``inherited``.

    Paragraphs with licence keywords are matched together first, then individually and sentence by sentence, so a
    header is found at any position in a text of any length. The first section that declares a licence is used, since
    later ones may only mention other licences. The result is its highest-scoring match that reaches ``threshold`` and
    has compatible markers, or ``NOASSERTION`` if there is none. Ties go to the match with more shared terms, then to
    the last licence by name. "All rights reserved" applies only if nothing else is declared.

    A file with no declaration inherits from the nearest directory with a licence file, or gets nulls if there is none.
    If that directory has several, an unrecognised one takes precedence, then the best match, then the last path.

    Null or empty text has no declaration, and a null path belongs to no directory. Duplicate rows are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    sections = _extract_license_sections(col("text")).alias("sections")
    file_id = monotonically_increasing_id().alias("file")
    lowercased_df = files_df.select(
        struct(*keys, "path").alias("key"),
        "path",
        evaluate_once(lower("text")).alias("text"),
    )
    file_sections_df = materialize(
        lowercased_df.select("key", "path", file_id, sections)
    )
    matched_df = lookup_join(
        file_sections_df.drop("sections"),
        _find_declared_licenses(file_sections_df, templates, threshold),
        ["file"],
    )
    with_directory_df = matched_df.withColumn("directory", _parent_directory("path"))
    with_inherited_df = lookup_join(
        with_directory_df, _resolve_inherited_licenses(with_directory_df), ["directory"]
    )
    declared_license = when(
        isnotnull("match"), struct("match", col("path").alias("license_path"))
    )
    resolved_license = coalesce(declared_license, "nearest")
    return with_inherited_df.select(
        "key.*",
        resolved_license["match"]["license"].alias("license"),
        resolved_license["match"]["score"].alias("score"),
        resolved_license["license_path"].alias("license_path"),
        coalesce(resolved_license["license_path"] != col("path"), lit(False)).alias(
            "inherited"
        ),
    )


def score_templates(
    passages_df: DataFrame, templates: Templates = TEMPLATES, threshold: float = 0.0
) -> DataFrame:
    """Score each distinct ``passage`` (with lower-case ``text``) against every ``template`` it shares terms with.
    Return the pairs whose ``score`` reaches ``threshold``, with the shared term count ``n_terms``. Template IDs start at 0.

    Out-of-vocabulary terms are only counted, since they affect just the vector norm. A passage is pruned before
    scoring if those terms alone keep it below the threshold.
    """
    index = _TemplateIndex(templates)
    terms = F.filter(
        extract_words("text", _TERM_PATTERN), lambda term: ~term.isin(_STOP_WORDS)
    )
    terms_df = passages_df.select("passage", explode(terms).alias("term"))
    known_term = when(col("term").isin(list(index.entries)), col("term"))
    term_counts_df = terms_df.groupBy("passage", known_term.alias("term")).count()
    # Safe to broadcast: the index is about the size of the templates, which already fit in driver memory.
    weighted_df = term_counts_df.join(
        broadcast(index.frame(passages_df.sparkSession)), "term", "left"
    )
    weighted_df = weighted_df.withColumn(
        "value", sqrt("count") * coalesce("rarity", lit(index.unknown_rarity))
    )
    norm, known_norm = (
        sqrt(F.sum(value * value).over(Window.partitionBy("passage")))
        for value in (col("value"), when(isnotnull("term"), col("value")))
    )
    normalised_df = weighted_df.withColumns(
        {"value": col("value") / norm, "most": F.round(known_norm / norm, 9)}
    )
    postings_df = normalised_df.filter(col("most") >= threshold).select(
        "passage", "value", inline("postings")
    )
    score = expr("round(sum(value * weight), 9) as score")
    scores_df = postings_df.groupBy("passage", "template").agg(
        score, F.count("*").alias("n_terms")
    )
    return scores_df.filter(col("score") >= threshold)


class _TemplateIndex:
    """Inverted index of the templates' L2-normalised TF-IDF vectors."""

    def __init__(self, templates: Templates):
        term_counts = [
            (name, Counter(self._terms(text)))
            for name, texts in templates.items()
            for text in texts
        ]
        doc_frequency = Counter(
            term
            for _, term in {
                (name, term) for name, counts in term_counts for term in counts
            }
        )
        idf = {
            term: math.log(1 + len(templates) / n_licenses)
            for term, n_licenses in doc_frequency.items()
        }
        self.unknown_rarity = math.log(1 + len(templates))
        self.entries = {
            term: {"term": term, "rarity": idf[term], "postings": []}
            for term in sorted(idf)
        }
        for template_id, (_, counts) in enumerate(term_counts):
            weights = {
                term: math.sqrt(count) * idf[term] for term, count in counts.items()
            }
            norm = math.hypot(*weights.values())
            for term, weight in weights.items():
                self.entries[term]["postings"].append(
                    {"template": template_id, "weight": weight / norm}
                )

    def frame(self, spark: SparkSession) -> DataFrame:
        postings_type = "array<struct<template: int, weight: double>>"
        return _create_literal_df(
            spark,
            list(self.entries.values()),
            f"term: string, rarity: double, postings: {postings_type}",
        )

    @staticmethod
    def _terms(text: str) -> list[str]:
        return [
            term
            for term in regex.findall(_TERM_PATTERN, text.lower())
            if term not in _STOP_WORDS
        ]


def _create_literal_df(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    records_array = from_json(lit(json.dumps(records)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(records_array))


def _has_license_keyword(text: Column) -> Column:
    return greatest(*map(text.contains, _LICENSE_KEYWORDS))


def _extract_license_sections(text: Column) -> Column:
    """Return the paragraphs with licence keywords, first concatenated into one section and then individually."""
    paragraphs = array_distinct(
        F.filter(split(text, _PARAGRAPH_BREAK_PATTERN), _has_license_keyword)
    )
    sections = array_distinct(array_prepend(paragraphs, array_join(paragraphs, "\n\n")))
    return when(_has_license_keyword(text), sections)


def _with_markers(rows: DataFrame) -> DataFrame:
    """Add the markers (``marks``) of each lower-case ``text`` and whether it explicitly ``declares`` a licence or restriction.

    Only sentences with licence keywords are considered, but each is used in full even if it spans multiple lines.
    """
    license_text = array_join(
        F.filter(split("text", _SENTENCE_END_PATTERN), _has_license_keyword), ". "
    )
    normalised_text = concat(
        lit(" "),
        array_join(extract_words(license_text, rf"{_TERM_PATTERN}|\.(?!\S)"), " "),
        lit(" "),
    )
    phrases = [
        when(col("plain").rlike(f" (?:{pattern}) "), name)
        for name, pattern in MARKER_PATTERNS.items()
    ]
    versions = regexp_extract_all("plain", lit(_VERSION_PATTERN))
    spdx_tags = transform(
        regexp_extract_all("text", lit(_SPDX_TAG_PATTERN)),
        lambda tag: regexp_replace(tag, _SPDX_MODIFIER_PATTERN, ""),
    )
    markers = array_distinct(
        concat(array_compact(array(*phrases)), versions, spdx_tags)
    )
    has_declaration = col("plain").rlike(f" (?:{'|'.join(_DECLARATION_PATTERNS)}) ")
    return rows.withColumn("plain", evaluate_once(normalised_text)).withColumns(
        {"marks": markers, "declares": has_declaration}
    )


def _build_template_markers(spark: SparkSession, templates: Templates) -> DataFrame:
    """Return each ``template`` with its ``license``, required markers (``needed``) and all that licence's markers (``allowed``)."""
    records = [
        {"license": name, "text": text.lower()}
        for name, texts in templates.items()
        for text in texts
    ]
    indexed_records = [
        record | {"template": template_id} for template_id, record in enumerate(records)
    ]
    markers_df = _with_markers(
        _create_literal_df(
            spark, indexed_records, "template: int, license: string, text: string"
        )
    )
    allowed_markers = array_distinct(
        flatten(collect_list("marks").over(Window.partitionBy("license")))
    )
    return markers_df.select(
        "template",
        "license",
        col("marks").alias("needed"),
        allowed_markers.alias("allowed"),
    )


def _find_declared_licenses(
    file_sections_df: DataFrame, templates: Templates, threshold: float
) -> Staged:
    """Return the ``match`` for each ``file`` with a declaration. Sections are deduplicated so each is classified once."""
    occurrences_df = file_sections_df.select(
        "file", posexplode("sections").alias("place", "text")
    )
    occurrences_df = occurrences_df.withColumn("section", xxhash64("text"))
    section_matches_df = _classify_sections(
        occurrences_df.select("section", "text").distinct(), templates, threshold
    )
    sort_key = struct(col("match.license") == RIGHTS_RESERVED, "place")
    classified_df = lookup_join(
        occurrences_df.drop("text"), stage(section_matches_df), ["section"], "inner"
    )
    return stage(
        classified_df.groupBy("file").agg(min_by("match", sort_key).alias("match"))
    )


def _classify_sections(
    sections_df: DataFrame, templates: Templates, threshold: float
) -> DataFrame:
    """Return the ``match`` for each ``section`` with a declaration.

    Multi-paragraph sections are only matched as a whole. Sentence matching and explicit declarations apply per paragraph.
    """
    is_paragraph = ~col("text").contains("\n\n")
    sentences = when(
        is_paragraph,
        F.filter(split("text", _PASSAGE_BREAK_PATTERN), _has_license_keyword),
    )
    passages = array_distinct(
        array_append(coalesce(sentences, array()), col("text"))
    ).alias("passages")
    has_declaration = (is_paragraph & col("declares")).alias("declares")
    markers_df = materialize(
        _with_markers(sections_df).select("section", "marks", has_declaration, passages)
    )
    passages_df = markers_df.select(
        "section", "marks", explode("passages").alias("text")
    )
    passages_df = passages_df.withColumn("passage", xxhash64("text"))

    scores = stage(
        score_templates(
            passages_df.select("passage", "text").distinct(), templates, threshold
        )
    )
    candidates_df = lookup_join(passages_df.drop("text"), scores, ["passage"], "inner")
    candidates_df = candidates_df.join(
        broadcast(_build_template_markers(sections_df.sparkSession, templates)),
        "template",
    )
    has_compatible_markers = expr(
        "size(array_except(needed, marks)) + size(array_except(marks, allowed)) = 0"
    )
    grants_rights = col("license") != RIGHTS_RESERVED
    match = struct("score", "n_terms", "license")
    best_match = coalesce(
        F.max(when(grants_rights & has_compatible_markers, match)),
        when(bool_or(grants_rights | col("declares")), expr(_NO_MATCH_SQL)),
        F.max(match),
    )
    evidence_df = candidates_df.unionByName(
        markers_df.filter("declares").select("section", "declares"),
        allowMissingColumns=True,
    )
    return evidence_df.groupBy("section").agg(best_match.alias("match"))


def _parent_directory(path: str) -> Column:
    """Return the path's parent directory with leading and trailing slashes, such as ``/a/b/``."""
    return regexp_extract(
        regexp_replace(concat(lit("/"), path), r"/(\.?/)+", "/"), r"(?s)^.*/", 0
    )


def _resolve_inherited_licenses(files_df: DataFrame) -> Staged:
    """Return each ``directory`` with the match and path of the ``nearest`` licence file in it or an ancestor."""
    match = coalesce("match", expr(_NO_MATCH_SQL))
    declaration = struct(match.alias("match"), col("path").alias("license_path"))
    sort_key = struct(
        match["license"] == UNRECOGNISED,
        match["license"] != RIGHTS_RESERVED,
        declaration,
    )
    grouped_license_files = files_df.filter(
        col("path").rlike(_LICENSE_FILE_PATTERN)
    ).groupBy(col("directory").alias("ancestor"))
    directory_licenses = stage(
        grouped_license_files.agg(max_by(declaration, sort_key).alias("declaration"))
    )
    depths = explode(sequence(lit(1), regexp_count("directory", lit("/")))).alias(
        "depth"
    )
    depths_df = files_df.select("directory").distinct().select("directory", depths)
    ancestors_df = depths_df.withColumn(
        "ancestor", expr("concat(substring_index(directory, '/', depth), '/')")
    )
    grouped_ancestor_licenses = lookup_join(
        ancestors_df, directory_licenses, ["ancestor"], "inner"
    ).groupBy("directory")
    return stage(
        grouped_ancestor_licenses.agg(max_by("declaration", "depth").alias("nearest"))
    )
