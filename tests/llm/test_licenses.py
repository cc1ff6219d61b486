"""Tests for license detection. All license statements are synthetic."""

import re

import pytest
from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from starlens.llm.expected import BASE_LICENSE_PHRASES_SQL
from starlens.llm.license_rules import RULES, parse_rules
from starlens.llm.licenses import scan_licenses
from starlens.llm.queries import document_licenses
from tests.llm.support import (
    DOCS,
    assert_matches_sql,
    assert_no_python_workers,
    make_edge_case_documents,
)
from tests.support import rows

STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Photo CC BY, text CC-BY-SA 3.0": ["cc-by", "cc-by-sa"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation, either version 3": [
        "gpl-3.0"
    ],
    "SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "This is not licensed under the MIT License.": [],
    "Copyright (c) 2031 Nobody. Alle Rechte vorbehalten.": ["copyright", "reserved"],
    "Er kommt mit dem Zug; a cc byline; all rights reservedly": [],
}


def detections(frame, text, rule_table):
    scanned = scan_licenses(
        frame(DOCS, [(1, text)]), parse_rules(rule_table, 1.0)
    ).first()
    return [(d.label, d.first_word, d.last_word) for d in scanned.licenses.detections]


def test_assigns_most_specific_labels(frame):
    scanned = scan_licenses(frame("text string", list(STATEMENTS))).collect()
    assert {row.text: row.licenses.labels for row in scanned} == STATEMENTS
    assert all(
        (0 < row.licenses.score <= 1) == bool(row.licenses.labels) for row in scanned
    )


def test_every_rule_passes_its_keyword_prefilter(frame):
    alphabet = "abcdefghijklmnopqrstuvwxyz0123456789 " + "".join(
        {
            character
            for rule in RULES
            for character in rule.pattern
            if not character.isascii()
        }
    )
    generate_only = settings(database=None, phases=[Phase.generate])

    def find_example(pattern: str) -> str:
        texts = st.from_regex(pattern, fullmatch=True, alphabet=alphabet)
        return find(
            texts, lambda text: text == " ".join(text.split()), settings=generate_only
        )

    examples = frame(
        DOCS, [(i, find_example(rule.pattern)) for i, rule in enumerate(RULES)]
    )
    unmatched = scan_licenses(examples).filter(
        "NOT array_contains(licenses.matches.rule, doc_id)"
    )
    assert len(RULES) >= 250 and rows(unmatched.select("text")) == []
    assert not any(re.search("[A-Z]", rule.pattern) for rule in RULES)


@pytest.mark.parametrize(
    ("table", "wanted"),
    [
        ("inner <b> c\nouter <a> b c d", [("outer", 0, 3)]),
        ("first <b> c\nsecond b <c>", [("first", 1, 2)]),
        ("late <c> d e\nearly <a> b c", [("late", 2, 4)]),
        ("left <a> b\nright <c> d", [("left", 0, 1), ("right", 2, 3)]),
        ("b <b>\nc <c>\nd <d>\ne <e>\nall <a> b c d e", [("all", 0, 4)]),
    ],
)
def test_resolves_overlaps_by_containment_then_priority(frame, table, wanted):
    assert detections(frame, "A, b-c (d) e!", table) == wanted


def test_base_phrases_match_reference_sql(spark, sample_data):
    result = document_licenses(spark, sample_data)
    assert_no_python_workers(result)
    assert_matches_sql(result, BASE_LICENSE_PHRASES_SQL, sample_data, "documents")


def test_counts_base_phrases_even_when_suppressed(spark, frame, data_folder):
    texts = [
        "cc cc BY_cc\nby-nc",
        "Lesser General Public License… all rights\x00reserved",
        "çcc by ALL RİGHTS RESERVED general public license",
        "cc by " * 20_000,
    ]
    data_dir = data_folder(
        documents=frame(DOCS, make_edge_case_documents() + list(enumerate(texts, 20)))
    )
    result = document_licenses(spark, data_dir)
    assert rows(
        result.filter("doc_id BETWEEN 20 AND 30").drop("score", "detections")
    ) == [
        (20, 6, 2, 1, 3, "cc-by", "cc-by,cc-by-nc"),
        (21, 7, 1, 4, 4, "reserved", "reserved"),
        (22, 8, 1, 5, 5, "gpl", "gpl"),
        (23, 40_000, 20_000, 0, 39_998, "cc-by", "cc-by"),
    ]
    assert rows(result.filter("doc_id = 1")) == [(1, 0, 0, None, None, "", "", 0.0, [])]


def test_preserves_edge_case_rows_and_columns(odd_docs, no_docs):
    assert rows(scan_licenses(odd_docs).drop("licenses")) == rows(odd_docs)
    assert rows(scan_licenses(no_docs)) == []
