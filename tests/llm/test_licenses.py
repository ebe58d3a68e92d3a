"""Tests for the license scan against brute-force rule matching and pairwise overlap resolution."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentscope.llm.license_rules import RULES, LicenseRule
from rentscope.llm.licenses import scan_licenses
from rentscope.llm.queries import license_scan
from tests.llm.corpus import (
    BLANK_TEXTS,
    TextGenerator,
    write_corpus_tables,
    tokenize_words,
    table,
)
from tests.support import assert_rows, get_physical_plan

# Synthetic license notices and near misses, mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "GPLv2 or later": ["gpl-2.0-or-later"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Tous droits réservés. MIT\n\tLICENSE": ["all-rights-reserved", "mit"],
    "This is not licensed under the MIT license.": [],
    "The poet took artistic license.": [],
    "Submit licenses, permit license, mit licenseé, mit der Bahn": [],
}
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


@pytest.fixture(scope="module")
def documents():
    generator = TextGenerator(1)
    texts = [
        *BLANK_TEXTS,
        *NOTICES,
        "mit_license " * 3000,
        f"{generator.prose(50_000)} MIT license",
    ]
    words = tokenize_words(" ".join(NOTICES))
    for _ in range(40):
        starts = (generator.randrange(len(words)) for _ in range(12))
        texts.append(
            " ".join(
                " ".join(words[start : start + generator.randint(1, 9)])
                for start in starts
            )
        )
    return [*enumerate(texts), (4, texts[4]), (None, texts[5])]


def reference_detect(text):
    normalized = " ".join(tokenize_words(text))
    detections = []
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized):
            start = normalized.count(" ", 0, match.start())
            detections.append(
                (start, start + match[0].count(" ") + 1, rule_index, rule.priority)
            )

    def suppresses(other, target):
        overlaps = other[0] < target[1] and target[0] < other[1]
        contains = other[0] <= target[0] and target[1] <= other[1]
        wins_tie = contains and (other[:2] != target[:2] or other[2] < target[2])
        return overlaps and (
            other[3] > target[3] or (other[3] == target[3] and wins_tie)
        )

    return sorted(
        (*target[:3], any(suppresses(other, target) for other in detections))
        for target in detections
    )


def test_detections_match_brute_force_and_expected_labels(spark, documents):
    df = table(spark, "documents", documents).withColumn("license", F.lit("replaced"))
    scanned = scan_licenses(df)
    assert scanned.columns == df.columns
    result = scanned.collect()
    assert len(result) == len(documents)
    for row in result:
        actual = [
            (*detection[:3], detection.suppressed)
            for detection in row.license.detections
        ]
        assert actual == reference_detect(row.text)
        assert row.license.labels == NOTICES.get(row.text, row.license.labels)
        assert bool(row.license.labels) == (0 < row.license.score <= 1)


def test_reports_base_phrases_even_when_suppressed(spark, documents, tmp_path):
    expected = []
    for doc_id, text in documents:
        words = tokenize_words(text)
        labels_by_position = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_position),
                *bounds,
                ",".join(sorted({*labels_by_position.values()})),
            )
        )
    report = license_scan(spark, write_corpus_tables(tmp_path, documents=documents))
    assert_rows(report.select(report.columns[:6]), expected)
    lgpl_labels = report.filter("doc_id = 6").select(
        "base_labels", "labels", "resolved_labels"
    )
    assert_rows(lgpl_labels, [("gpl", "gpl,lgpl", "lgpl")])
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(report))


def test_rules_require_keyword_and_ties_break_by_rule_order(spark):
    rules = [
        LicenseRule(label, (keyword,), "x y", 1, 0.5)
        for label, keyword in ("az", "bx", "cy")
    ]
    (row,) = scan_licenses(table(spark, "documents", [(1, "x y")]), rules).collect()
    actual = [
        (detection.label, detection.suppressed) for detection in row.license.detections
    ]
    assert actual == [("b", False), ("c", True)]


def test_empty_input_returns_no_rows(spark):
    assert_rows(scan_licenses(table(spark, "documents", [])), [])


@pytest.mark.parametrize("first", range(0, len(RULES), 40))
@settings(max_examples=12, deadline=None, derandomize=True)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(first, data):
    for rule in RULES[first : first + 40]:
        match = data.draw(
            st.from_regex(rule.pattern.replace("\\S+", "x"), fullmatch=True)
        )
        assert set(rule.keywords) & set(match.split()), rule
        assert " ".join(tokenize_words(match)) == match, rule
