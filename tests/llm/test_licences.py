"""Tests for licence matching against a reference cosine similarity, and for inheritance in a synthetic source tree."""

from __future__ import annotations

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from skyledger.llm.licence_templates import TEMPLATES, load_full_texts
from skyledger.llm.licences import match_templates, scan_licences
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import documents, generate_text


def make_licence_header(licence: str, comment_prefix: str = "") -> str:
    text = " ".join(next(text for name, text in TEMPLATES if name == licence).split())
    lines = [
        "Copyright 2020 Some Body.",
        "All rights reserved.",
        "",
        *textwrap.wrap(text, 70),
    ]
    return "".join(f"{comment_prefix}{line}\n" for line in lines)


SOURCE_TREE_CASES = [
    ("a/LICENSE", make_licence_header("MIT"), "MIT", None),
    ("a/main.py", "print(1)", "MIT", "a/LICENSE"),
    ("a/main.py", "print(1)", "MIT", "a/LICENSE"),
    ("/a//deep/./er/null.py", None, "MIT", "a/LICENSE"),
    (
        "a/own.c",
        make_licence_header("GPL-2.0", " * ") + "int main() {}",
        "GPL-2.0",
        None,
    ),
    ("a/later.c", make_licence_header("GPL-3.0", "// "), "GPL-3.0", None),
    (
        "a/tagged.rs",
        "// SPDX-License-Identifier: MPL-2.0\nfn main() {}",
        "MPL-2.0",
        None,
    ),
    ("a/vendor/COPYING.txt", make_licence_header("BSD-3-Clause"), "BSD-3-Clause", None),
    ("a/vendor/lib/empty.js", "", "BSD-3-Clause", "a/vendor/COPYING.txt"),
    (
        "a/vendored/x.js",
        "He lost his driving license in the warranty office.",
        "MIT",
        "a/LICENSE",
    ),
    ("a/unclear/LICENSE", "Ask us for a licence before you fly.", "MIT", "a/LICENSE"),
    ("b/license.py", make_licence_header("Apache-2.0", "# "), "Apache-2.0", None),
    ("b/other.py", "pass", None, None),
    (
        "b/long.txt",
        f"{generate_text(0, 200_000)}. Licensed under CC BY-NC 4.0. {generate_text(1, 50)}",
        "CC-BY-NC-4.0",
        None,
    ),
    ("b/closed.txt", "Words.\nAll rights reserved.", "LicenseRef-Proprietary", None),
    ("c/LICENSE-MIT", "Released under the MIT License.", "MIT", None),
    ("c/LICENSE-ISC", "Released under the ISC License.", "ISC", None),
    ("c/tie.py", "pass", "ISC", "c/LICENSE-ISC"),
    (None, make_licence_header("BSD-2-Clause"), "BSD-2-Clause", None),
    (None, None, None, None),
    ("", "", None, None),
]


def test_files_use_own_licence_or_inherit_from_nearest_licence_file(spark):
    paths, texts, *_ = zip(*SOURCE_TREE_CASES)
    scanned_df = scan_licences(
        documents(spark, texts, path=paths, doc_id=[None] * len(SOURCE_TREE_CASES))
    )
    expected = [
        (path, licence, source, licence and ("inherited" if source else "own"))
        for path, _, licence, source in SOURCE_TREE_CASES
    ]
    assert Counter(
        collect_sorted_tuples(scanned_df, "path", "licence", "inherited_from", "origin")
    ) == Counter(expected)


def test_complete_licence_files_are_matched_on_full_text(spark):
    full_texts, cases = load_full_texts(), []
    assert {"GPL-3.0", "LGPL-2.1", "CC0-1.0", "AGPL-3.0"} <= full_texts.keys()
    for licence, text in full_texts.items():
        terms = textwrap.fill(
            " ".join(text.split("END OF TERMS AND CONDITIONS")[0].split()), 60
        )
        for variant, body in {
            "plain": text,
            "adapted": f"Copyright Some Body.\nAll rights reserved.\n{terms}",
        }.items():
            path = f"{licence}/{variant}/COPYING"
            cases += [
                (path, body, licence, None),
                (f"{licence}/{variant}/src/main.c", "int main() {}", licence, path),
            ]
    paths, texts, *_ = zip(*cases)
    actual = collect_sorted_tuples(
        scan_licences(documents(spark, texts, path=paths)),
        "path",
        "licence",
        "inherited_from",
    )
    assert Counter(actual) == Counter(
        (path, licence, source) for path, _, licence, source in cases
    )


def test_scores_match_reference_tfidf_cosine_similarity(spark):
    def count_terms(text):
        words = re.findall(r"[^\W_]+(?:\.\d+)?", text.lower())
        return Counter([*words, *pairwise(words)])

    doc_freq = Counter(
        term
        for _, term in {
            (licence, term) for licence, text in TEMPLATES for term in count_terms(text)
        }
    )
    num_licences = len(dict(TEMPLATES))

    def compute_tfidf(text):
        counts = count_terms(text).items()
        weights = {
            term: (1 + math.log(n))
            * (1 + math.log(num_licences / doc_freq.get(term, num_licences)))
            for term, n in counts
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    notices = [
        make_licence_header("ISC"),
        "free under the gnu public license 3",
        "mit license, mit license",
        "licensed",
    ]
    matches_df = match_templates(
        spark.createDataFrame(zip(notices), "notice string"),
        spark.createDataFrame(TEMPLATES, "licence string, text string"),
    )
    assert len(rows := collect_sorted_tuples(matches_df)) == len(notices)
    for notice, _, score in rows:
        notice_vector = compute_tfidf(notice)
        best_score = max(
            sum(
                weight * notice_vector.get(term, 0)
                for term, weight in compute_tfidf(text).items()
            )
            for _, text in TEMPLATES
        )
        assert score == pytest.approx(best_score, abs=1e-6)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(scan_licences(documents(spark, [], path=[]))) == []
