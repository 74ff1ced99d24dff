"""Tests for license detection. The files, projects and copyright holders here are synthetic."""

import math
import re
from collections import Counter
from pathlib import Path

import pytest

from ratingloop.llm import queries
from ratingloop.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from ratingloop.llm.licenses import UNRECOGNISED, scan_licenses, score_templates
from tests.building import count_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose, table, with_conflicting_columns

FILES_SCHEMA = "path string, text string"
NOTICES = {
    "CC BY-NC": "CC-BY-NC-4.0",
    "General Public License, version 3": "GPL-3.0",
    "Apache License": "Apache-2.0",
    "MIT License": "MIT",
    "All rights reserved": RIGHTS_RESERVED,
}

# Notices that are not in the templates, mapped to the expected license.
NOTICE_VARIANTS = {
    "These photos are licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
    "License: cc-by-sa 3.0": "CC-BY-SA-3.0",
    "Creative Commons Attribution 4.0 International License, for non-commercial use": UNRECOGNISED,
    "Licensed under a Creative Commons Attribution-\n * NonCommercial 4.0 International License": "CC-BY-NC-4.0",
    "This work is licensed under CC BY-NC 1.0.": UNRECOGNISED,
    "CC BY-NC": UNRECOGNISED,
    "Version 2 runs on BSD and needs no derivatives.\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "The 4-clause BSD license": "BSD-4-Clause",
    "BSD 1-Clause License": UNRECOGNISED,
    "/* SPDX-License-Identifier: EPL-2.0 */": "EPL-2.0",
    "<!-- SPDX-License-Identifier: LGPL-2.1+ -->": "LGPL-2.1",
    "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
    "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
    "SPDX-License-Identifier: BSD-3-Clause-Clear": UNRECOGNISED,
    "SPDX-License-Identifier: MIT AND LicenseRef-Ours": UNRECOGNISED,
    "SPDX-License-Identifier: PolyForm-Strict-1.0.0": UNRECOGNISED,
    "Released under the GPLv2.": "GPL-2.0",
    "Released under the terms of the GNU Lesser\nGeneral Public License, version 3": "LGPL-3.0",
    "GNU General Public License, version 4": UNRECOGNISED,
    "Mozilla Public License Version 1.0": UNRECOGNISED,
    "This file is not licensed under the MIT License.": UNRECOGNISED,
    "MIT License\nFor research purposes only.": UNRECOGNISED,
    "All rights reserved.\n\nLicensed under the terms that we agreed on.": UNRECOGNISED,
    f"Our Own Licence, version 7\n\nThis licence {make_prose(60, 1)}\n\nGNU General Public License, version 2": UNRECOGNISED,
}

# Debian-based distributions ship the full texts of these licenses.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
FULL_TEXTS = {
    name: name
    for name in "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
}
FULL_TEXTS |= {name: f"{name}.0" for name in "GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-3".split()}
FULL_TEXTS |= {"BSD": "BSD-3-Clause", "Artistic": UNRECOGNISED}


def test_declared_license_overrides_directory_license_even_if_unrecognised(spark):
    rows = [
        ("p/LICENSE", "ISC License"),
        *((f"p/{i}", text) for i, text in enumerate(NOTICE_VARIANTS)),
    ]
    result_df = scan_licenses(table(spark, FILES_SCHEMA, rows), ["text"]).filter(
        "path != 'p/LICENSE' AND NOT inherited"
    )
    assert {row.text: row.license for row in result_df.collect()} == NOTICE_VARIANTS


@pytest.mark.skipif(
    not all((SYSTEM_LICENSES_DIR / name).exists() for name in FULL_TEXTS),
    reason="needs the licence texts",
)
@pytest.mark.parametrize(
    "unknown",
    [[], ["GPL-1.0", "LGPL-2.0", "LGPL-3.0", "MPL-1.1", "BSD-3-Clause", "GFDL-1.3"]],
)
def test_full_text_does_not_match_similar_licenses_even_without_its_template(
    spark, unknown
):
    files_df = table(
        spark,
        FILES_SCHEMA,
        [
            (f"{name}/COPYING", (SYSTEM_LICENSES_DIR / name).read_text())
            for name in FULL_TEXTS
        ],
    )
    result_df = scan_licenses(
        files_df,
        templates={
            name: texts for name, texts in TEMPLATES.items() if name not in unknown
        },
    )
    expected = {
        f"{file}/COPYING": UNRECOGNISED if name in unknown else name
        for file, name in FULL_TEXTS.items()
    }
    assert {row.path: row.license for row in result_df.collect()} == expected


def test_template_scores_match_brute_force(spark):
    def count_terms(text: str) -> Counter:
        normalized = re.sub(r"(?<=\d)(\.0)+", "", text.lower().replace("gplv", "gpl v"))
        stop_words = "a and by in is of or the this to".split()
        return Counter(
            term
            for term in re.findall(r"[a-z]+|\d+(?:\.\d+)?", normalized)
            if term not in stop_words
        )

    n_licenses = Counter(
        term for texts in TEMPLATES.values() for term in count_terms(" ".join(texts))
    )

    def compute_tfidf(text: str) -> dict[str, float]:
        weights = {
            t: n**0.5 * math.log(1 + len(TEMPLATES) / n_licenses.get(t, 1))
            for t, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    template_vectors = [
        compute_tfidf(text) for texts in TEMPLATES.values() for text in texts
    ]
    similarities = {
        (passage_id, template_id): sum(
            passage_vector[term] * template_vector[term]
            for term in passage_vector.keys() & template_vector
        )
        for passage_id, passage_vector in enumerate(map(compute_tfidf, NOTICE_VARIANTS))
        for template_id, template_vector in enumerate(template_vectors)
    }
    passages_df = table(
        spark, "passage int, text string", enumerate(map(str.lower, NOTICE_VARIANTS))
    )
    for threshold in (1e-6, 0.7):
        actual = {
            row[:2]: row.score
            for row in score_templates(passages_df, threshold=threshold).collect()
        }
        assert actual == pytest.approx(
            {pair: score for pair, score in similarities.items() if score >= threshold},
            abs=1e-8,
        )


def test_ties_break_by_most_terms_then_descending_name_and_path(spark):
    templates = {
        "A": ["alpha license"],
        "B": ["alpha license"],
        "Long": ["beta gamma license"],
        "Z": ["delta license"],
    }
    cases = [
        ("names", "Alpha license", "B", "names"),
        ("terms", "Delta license\nBeta gamma license", "Long", "terms"),
        (
            "paragraphs",
            f"Delta license\n{make_prose(30, 1)}\n\nBeta gamma license",
            "Z",
            "paragraphs",
        ),
        ("p/LICENSE-1", "Delta license", "Z", "p/LICENSE-1"),
        ("p/LICENSE-2", "Delta license", "Z", "p/LICENSE-2"),
        ("p/file", None, "Z", "p/LICENSE-2"),
    ]
    result_df = scan_licenses(table(spark, FILES_SCHEMA, cases), ["text"], templates)
    assert count_rows(result_df, "path", "text", "license", "license_path") == Counter(
        cases
    )


def test_detects_licenses_only_in_documents_with_notices(spark, corpus_dir, corpus):
    files_df = queries.read_corpus(spark, corpus_dir).selectExpr(
        "doc_id", "text", "string(doc_id) AS path"
    )
    expected = [
        next((name for notice, name in NOTICES.items() if notice in doc["text"]), None)
        for doc in corpus
    ]
    assert [
        row.license for row in sorted(scan_licenses(files_df, ["doc_id"]).collect())
    ] == expected


def test_identifies_every_template_in_comment_header(spark):
    def make_source_file(template: str) -> str:
        lines = [
            " ".join(template.split()[start : start + 14])
            for start in range(0, len(template.split()), 14)
        ]
        return (
            "# Copyright 2020 Nobody. All rights reserved.\n#\n# "
            + "\n# ".join(lines)
            + f"\n\n{make_prose(200, 1)}"
        )

    rows = [
        (name, make_source_file(template))
        for name, templates in TEMPLATES.items()
        for template in templates
    ]
    assert count_rows(
        scan_licenses(table(spark, FILES_SCHEMA, rows)), "path", "license"
    ) == Counter((name, name) for name, _ in rows)


def test_score_is_tfidf_cosine_similarity(spark):
    templates = {"A": ["alpha alpha license"], "B": ["beta license"]}
    actual = scan_licenses(
        table(spark, FILES_SCHEMA, [("x", "The Alpha license, unheard of")]),
        (),
        templates,
        0.5,
    ).first()
    rare_idf, shared_idf = math.log(3), math.log(2)
    cosine = (math.sqrt(2) * rare_idf**2 + shared_idf**2) / (
        2 * rare_idf**2 + shared_idf**2
    )
    assert (actual.license, actual.score) == ("A", pytest.approx(cosine))


def test_files_inherit_from_nearest_license_file(spark, never_broadcast):
    cases = [
        ("p/LICENSE", "MIT License", "MIT", "p/LICENSE"),
        ("p/a/b/c.py", make_prose(100_000, 1), "MIT", "p/LICENSE"),
        ("./p//a/license.py", "def check(license): pass", "MIT", "p/LICENSE"),
        (
            "p/own.c",
            f"{make_prose(100_000, 1)}\n// SPDX-License-Identifier: MPL-2.0",
            "MPL-2.0",
            "p/own.c",
        ),
        (
            "p/lib/COPYING.txt",
            "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991",
            "GPL-2.0",
            "p/lib/COPYING.txt",
        ),
        ("p/lib/x/y.c", None, "GPL-2.0", "p/lib/COPYING.txt"),
        ("p/lib/x/y.c", None, "GPL-2.0", "p/lib/COPYING.txt"),
        ("p/library/z.c", "Mit der Zeit.", "MIT", "p/LICENSE"),
        ("p/odd/LICENCE.md", "Ask us first.", UNRECOGNISED, "p/odd/LICENCE.md"),
        ("p/odd/w.c", "", UNRECOGNISED, "p/odd/LICENCE.md"),
        (None, "ISC License", "ISC", None),
        (None, None, None, None),
        *((f"pq/{i}", text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(table(spark, FILES_SCHEMA, cases))
    )
    expected = Counter(
        (path, name, license_path, license_path not in (None, path))
        for path, _, name, license_path in cases
    )
    assert (
        count_rows(result_df, "path", "license", "license_path", "inherited")
        == expected
    )


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(table(spark, FILES_SCHEMA, [])).isEmpty()
