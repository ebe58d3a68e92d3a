"""Tests for sequence packing: token ID round trips and placement against a brute-force search."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentscope.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    fill_windows,
    pack_documents,
)
from rentscope.llm.queries import sequence_packing
from rentscope.llm.tokenization import TokenizerFile
from tests.llm.corpus import BLANK_TEXTS, TextGenerator, write_corpus_tables, table
from tests.support import assert_rows, get_physical_plan

TEXT_GENERATOR = TextGenerator(1)
TEXTS = [*BLANK_TEXTS, "a " * 2047, "a " * 2048, TEXT_GENERATOR.prose(30_000)]
TEXTS += [TEXT_GENERATOR.prose(TEXT_GENERATOR.randint(1, 900)) for _ in range(150)]
DOCUMENTS = [*enumerate(TEXTS), (None, "no id")]


def token_ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def make_document(doc_id, length):
    return Piece(doc_id, length, 0, token_ids_to_bytes(range(length)))


def test_packs_every_token_exactly_once_without_gaps(spark, tmp_path):
    tokenizer = Tokenizer.from_str(TokenizerFile.load().definition)
    result = sequence_packing(spark, write_corpus_tables(tmp_path, documents=DOCUMENTS))
    pieces = result.collect()
    assert "Exchange" not in get_physical_plan(result)

    tokens_by_doc = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in DOCUMENTS
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_to_bytes(tokens[piece.start :][: piece.length])
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 2048
    assert sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = DOCUMENTS[6:60] * 2
    conflicting_cols = dict.fromkeys(["ids", "start", "sequence_id"], F.lit("ignored"))
    dfs = (
        table(spark, "documents", ordering).coalesce(1)
        for ordering in (rows, rows[::-1])
    )
    forward_df, reversed_df = (
        pack_documents(df.withColumns(conflicting_cols), TokenizerFile.load())
        for df in dfs
    )
    assert_rows(reversed_df, forward_df.collect())
    assert forward_df.filter("start = 0").count() == len(rows)


@pytest.mark.parametrize(
    ("text", "expected"), [("a a a", [320] * 3 + [1]), ("a a", [320, 320, 1, *[7] * 5])]
)
def test_pads_sequence_unless_length_is_power_of_two(spark, text, expected):
    pieces_df = pack_documents(
        table(spark, "documents", [(5, text)]), TokenizerFile.load(), capacity=8
    )
    (sequence,) = assemble_sequences(pieces_df, capacity=8, pad_id=7).collect()
    assert sequence.ids == token_ids_to_bytes(expected)
    assert sequence.pieces == [(0, 5, 0, sequence.n_tokens)]


def test_empty_input_returns_no_pieces(spark):
    assert_rows(pack_documents(table(spark, "documents", []), TokenizerFile.load()), [])


@given(st.lists(st.integers(1, 12), max_size=60))
def test_placement_minimizes_sum_of_squares(lengths):
    packer, level_counts = SumOfSquaresPacker(12), Counter()

    def simulate_placement(level, length):
        updated_counts = level_counts + Counter([level + length]) - Counter([level])
        return Counter(
            {height: count for height, count in updated_counts.items() if height < 12}
        )

    for length in lengths:
        candidates = [level for level in (0, *level_counts) if level + length <= 12]
        best_level = min(
            candidates,
            key=lambda h: (
                sum(n * n for n in simulate_placement(h, length).values()),
                -h,
            ),
        )
        assert packer.best_level(length) == best_level
        list(packer.place(make_document(0, length)))
        level_counts = simulate_placement(best_level, length)


@given(
    st.lists(st.integers(1, 40), max_size=60),
    st.sampled_from([None, 1, 4]),
    st.integers(1, 9),
)
def test_closing_windows_never_drops_or_duplicates_tokens(
    lengths, min_fill, max_open_windows
):
    documents = [make_document(*id_and_length) for id_and_length in enumerate(lengths)]
    pieces_by_doc = defaultdict(list)
    for window in fill_windows(documents, 16, min_fill, max_open_windows):
        assert 0 < sum(piece.length for piece in window) <= 16
        for piece in window:
            pieces_by_doc[piece.doc_id].append(piece)
    for doc in documents:
        assert (
            b"".join(piece.ids for piece in sorted(pieces_by_doc[doc.doc_id]))
            == doc.ids
        )
        assert min_fill or len(pieces_by_doc[doc.doc_id]) == -(-doc.length // 16)


def test_padding_ratio_without_gap_filling_decreases_with_stream_length():
    rng = random.Random(1)
    documents = [make_document(doc_id, rng.randint(1, 200)) for doc_id in range(50_000)]

    def padding_ratio(count):
        windows = list(fill_windows(documents[:count], 256, None, 10**6))
        return 1 - sum(doc.length for doc in documents[:count]) / (256 * len(windows))

    assert padding_ratio(500) > padding_ratio(5000) > padding_ratio(50_000)
    assert padding_ratio(50_000) < 0.01
