"""License detection with prioritized rules, using only native Spark expressions and no shuffle.

A single pass over each document's words finds rule keywords, and only rules with a matching keyword
are evaluated. The rules are embedded as a literal, so the query plan does not grow with their number.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.columns import let, text_of
from rentscope.llm.license_rules import RULES, LicenseRule

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULE_TABLE_SCHEMA = """array<struct<rule: int, label: string, keywords: array<string>, pattern: string,
    priority: int, confidence: double>>"""


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from JSON, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _rule_table(rules: Sequence[LicenseRule]) -> Column:
    rows = [
        {
            **rule._asdict(),
            "rule": index,
            "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])",
        }
        for index, rule in enumerate(rules)
    ]
    return _nested_literal(rows, _RULE_TABLE_SCHEMA)


def _match_rule(text: Column, rule: Column) -> Column:
    """Return the detections of one rule in a string of space-separated words.

    Words contain no ASCII punctuation, so angle brackets can safely mark the match boundaries.
    """

    def extract_detections(marked_words: Column) -> Column:
        starts = F.transform(
            marked_words, lambda word, index: F.when(word.startswith("<"), index)
        )
        ends = F.transform(
            marked_words, lambda word, index: F.when(word.endswith(">"), index + 1)
        )
        return F.zip_with(
            F.array_compact(starts),
            F.array_compact(ends),
            lambda start, end: F.struct(
                start.cast("long").alias("first_word"),
                end.cast("long").alias("end_word"),
                *(
                    rule[name].alias(name)
                    for name in ("rule", "label", "priority", "confidence")
                ),
            ),
        )

    marked_words = F.split(F.regexp_replace(text, rule.pattern, F.lit("<$0>")), " ")
    return F.when(
        F.regexp_like(text, rule.pattern), let(marked_words, extract_detections)
    ).otherwise(F.array())


def _suppresses(other: Column, detection: Column) -> Column:
    overlaps = (other.first_word < detection.end_word) & (
        detection.first_word < other.end_word
    )
    contains = (other.first_word <= detection.first_word) & (
        detection.end_word <= other.end_word
    )
    same_span = (other.first_word == detection.first_word) & (
        detection.end_word == other.end_word
    )
    wins_tie = contains & (~same_span | (other.rule < detection.rule))
    has_precedence = (other.priority > detection.priority) | (
        (other.priority == detection.priority) & wins_tie
    )
    return overlaps & has_precedence


def _resolve_overlaps(found: Column) -> Column:
    """Add a ``suppressed`` flag to detections, which must be sorted by ``first_word``.

    A rule starts at most one detection per word, so the array distance between overlapping
    detections is at most the longest span times the number of matched rules. Only detections
    within that radius are compared.
    """
    max_span = F.array_max(
        F.transform(found, lambda detection: detection.end_word - detection.first_word)
    )
    radius = F.least(
        max_span * F.size(F.array_distinct(found.rule)), F.size(found)
    ).cast("int")

    def flag_suppressed(detection: Column, index: Column, radius: Column) -> Column:
        neighbors = F.slice(
            found, F.greatest(index + 1 - radius, F.lit(1)), 2 * radius + 1
        )
        return detection.withField(
            "suppressed",
            F.exists(neighbors, lambda other: _suppresses(other, detection)),
        )

    return let(
        radius,
        lambda radius: F.transform(
            found, lambda detection, index: flag_suppressed(detection, index, radius)
        ),
    )


def _detect_licenses(words: Column, rules: Sequence[LicenseRule]) -> Column:
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})

    def apply_rules(matched_keywords: Column) -> Column:
        candidate_rules = F.filter(
            _rule_table(rules),
            lambda rule: F.arrays_overlap(rule.keywords, matched_keywords),
        )
        found = let(
            F.array_join(words, " "),
            lambda text: F.flatten(
                F.transform(candidate_rules, lambda rule: _match_rule(text, rule))
            ),
        )
        return F.when(
            F.size(matched_keywords) > 0, let(F.sort_array(found), _resolve_overlaps)
        ).otherwise(F.array())

    return let(
        F.array_intersect(words, _nested_literal(keywords, "array<string>")),
        apply_rules,
    )


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct, non-null labels of the detections."""
    return F.array_sort(F.array_distinct(F.array_compact(detections.label)))


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Scan column ``text`` and add ``license: struct<n_words, detections, labels, score>``.

    Words are runs of ASCII letters, digits and non-ASCII characters; case and separators are
    ignored. Each detection holds its span ``[first_word, end_word)``, the index of its ``rule``,
    that rule's label, priority and confidence, and a ``suppressed`` flag. A detection is suppressed
    if one of higher priority overlaps it or one of equal priority contains it. Ties on span and
    priority go to the earlier rule. ``labels`` lists the labels of the unsuppressed detections,
    and ``score`` is their maximum confidence.

    A null text or a text without words has no detections and a score of 0. Texts are never
    truncated. Rows are processed independently, so duplicates are kept and empty input produces
    empty output. All columns are preserved, except that an existing ``license`` is overwritten.
    """

    def build_summary(words: Column, detections: Column) -> Column:
        unsuppressed = F.filter(detections, lambda detection: ~detection.suppressed)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            detections.alias("detections"),
            distinct_labels(unsuppressed).alias("labels"),
            F.coalesce(F.array_max(unsuppressed.confidence), F.lit(0.0)).alias("score"),
        )

    def scan_words(words: Column) -> Column:
        return let(
            _detect_licenses(words, rules),
            lambda detections: build_summary(words, detections),
        )

    words = F.regexp_extract_all(F.lower(text_of("text")), F.lit(WORD_PATTERN), 0)
    return documents.withColumn("license", let(words, scan_words))
