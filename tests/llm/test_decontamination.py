"""Tests for benchmark decontamination against a brute-force n-gram lookup."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentscope.llm.decontamination import drop_contaminated, find_contamination
from rentscope.llm.queries import benchmark_contamination
from rentscope.llm.words import LETTER_OR_DIGIT, Words, byte_classes, iter_text_blocks
from rentscope.llm.wu_manber import build_pattern_tables
from tests.llm.corpus import (
    BLANK_TEXTS,
    TextGenerator,
    write_corpus_tables,
    tokenize_words,
    distinct_ngrams,
    table,
)
from tests.support import assert_rows, get_physical_plan

TEXT_GENERATOR = TextGenerator(1)
QUESTIONS = [TEXT_GENERATOR.prose(length) for length in (40, 25, 10, 11, 30)]
ITEMS = [
    *enumerate(QUESTIONS, 8),
    (100, QUESTIONS[0]),
    (9, "A second text of item nine"),
    (2, "Zebra"),
    (3, "two Wörds"),
    (3, "two Wörds"),
    (None, "nameless item"),
    *enumerate([*BLANK_TEXTS, "?!"], 20),
]
TEXTS = [
    *BLANK_TEXTS,
    *(
        f"{TEXT_GENERATOR.prose(70)} {question}{TEXT_GENERATOR.choice(['', ' end'])}"
        for question in QUESTIONS
    ),
    " ".join(QUESTIONS[0].split()[5:14]),
    " ".join(QUESTIONS[0].split()[14:20]),
    "--\n".join(QUESTIONS[0].split()[5:15]),
    "zebra",
    "ZEBRA, zebra zebras two wörds TWO WÖRDS",
    "a second text of item nine: nameless item",
    f"{TEXT_GENERATOR.prose(200_000)} {QUESTIONS[1]} {QUESTIONS[2]}",
    *(TEXT_GENERATOR.prose(100) for _ in range(30)),
]
DOCUMENTS = [*enumerate(TEXTS), *enumerate(TEXTS[:6]), (None, QUESTIONS[3])]


def reference_search(text):
    """Return the words of ``text``, the matched word positions and the matched item IDs."""
    words = tokenize_words(text)
    positions = set()
    matched_ids = set()
    ids_by_ngram = {}
    for item_id, item_text in ITEMS:
        for ngram in distinct_ngrams(tokenize_words(item_text), 10):
            ids_by_ngram.setdefault(ngram, set()).add(item_id)
    for length in set(map(len, ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if item_ids := ids_by_ngram.get(tuple(words[start : start + length])):
                positions.update(range(start, start + length))
                matched_ids |= item_ids - {None}
    return words, positions, matched_ids


@pytest.fixture(scope="module")
def expected():
    return {text: reference_search(text) for _, text in DOCUMENTS}


def test_report_matches_brute_force(spark, tmp_path, expected):
    expected_rows = []
    for doc_id, text in DOCUMENTS:
        words, positions, matched_ids = expected[text]
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected_rows.append(
            (
                doc_id,
                len(words),
                len(positions),
                len(matched_ids),
                digest,
                bool(positions),
            )
        )
    data_dir = write_corpus_tables(tmp_path, documents=DOCUMENTS, benchmark=ITEMS)
    report = benchmark_contamination(spark, data_dir)
    assert_rows(report, expected_rows)
    assert "Exchange" not in get_physical_plan(report)


@pytest.mark.parametrize(
    "shard_bytes", [10**6, 450], ids=["one shard", "several shards"]
)
def test_spans_are_maximal_runs_of_matched_words(spark, expected, shard_bytes):
    documents = table(spark, "documents", DOCUMENTS)
    items = table(spark, "benchmark", ITEMS)
    result = find_contamination(documents, items, shard_bytes=shard_bytes).collect()
    assert len(result) == len(DOCUMENTS)
    for row in result:
        words, positions, matched_ids = expected[row.text]
        starts = sorted(pos for pos in positions if pos - 1 not in positions)
        ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
        assert row.contamination == (
            len(words),
            len(positions),
            list(zip(starts, ends)),
            sorted(matched_ids),
        )


def test_preserves_clean_rows_and_searches_once(spark, expected):
    conflicting_cols = dict.fromkeys(
        ["contamination", "found", "row", "original"], F.lit("kept")
    )
    documents = table(spark, "documents", DOCUMENTS).withColumns(conflicting_cols)
    result = drop_contaminated(documents, table(spark, "benchmark", ITEMS))
    assert result.columns == documents.columns
    clean_rows = [
        (doc_id, "kept") for doc_id, text in DOCUMENTS if not expected[text][1]
    ]
    assert_rows(result.select("doc_id", "contamination"), clean_rows)
    assert get_physical_plan(result).count("ArrowEvalPython") == 1


def test_empty_tables(spark):
    documents = table(spark, "documents", DOCUMENTS[:6])
    items = table(spark, "benchmark", ITEMS)
    assert (
        len(drop_contaminated(documents, table(spark, "benchmark", [])).collect()) == 6
    )
    assert_rows(find_contamination(table(spark, "documents", []), items), [])


def split_words(texts):
    (block,) = iter_text_blocks(pa.array(texts, pa.string()))
    return Words.split(*block, byte_classes(LETTER_OR_DIGIT))


def sentence_strategy(max_words):
    return st.lists(
        st.lists(st.sampled_from("abc"), max_size=max_words), min_size=1, max_size=4
    )


@settings(deadline=None)
@given(
    items=sentence_strategy(7), texts=sentence_strategy(150), window=st.integers(1, 6)
)
def test_wu_manber_finds_all_occurrences(items, texts, window):
    patterns = {ngram for item in items for ngram in distinct_ngrams(item, window)}
    words = split_words([" ".join(text) for text in texts])
    occurrences = [
        (start + offset, len(pattern))
        for start, text in zip(words.bounds, texts)
        for offset in range(len(text))
        for pattern in patterns
        if tuple(text[offset : offset + len(pattern)]) == pattern
    ]
    pattern_tables = build_pattern_tables(
        split_words([" ".join(item) for item in items]), window
    )
    matches = [
        (start, tbl.length) for tbl in pattern_tables for start in tbl.search(words)[0]
    ]
    assert sorted(matches) == sorted(occurrences)


def test_wu_manber_skips_most_positions_in_clean_text():
    (pattern_table,), words = build_pattern_tables(
        split_words(QUESTIONS), 10
    ), split_words([TextGenerator(2).prose(50_000)])
    assert len(pattern_table.stops(words)) < len(words) / 100
