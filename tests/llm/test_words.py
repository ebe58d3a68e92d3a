"""Tests for NumPy-based word splitting and hashing."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from rentscope.llm.words import LETTER_OR_DIGIT, Words, byte_classes, iter_text_blocks
from tests.llm.corpus import tokenize_words

CLASSES = byte_classes(LETTER_OR_DIGIT)

texts_strategy = st.lists(st.none() | st.text("abZ9é𝄞 _\n\0", max_size=40), max_size=8)


@given(texts_strategy, st.integers(1, 60))
def test_split_matches_regex_tokenizer_at_any_block_size(texts, block_bytes):
    actual = []
    for data, offsets in iter_text_blocks(
        pa.array(["skipped", *texts])[1:], block_bytes
    ):
        words = Words.split(data.lower(), offsets, CLASSES)
        decoded = [word.decode() for word in words.spelled()]
        actual += [
            decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ]
    assert actual == list(map(tokenize_words, texts))


def test_word_hash_uses_every_byte_and_ignores_context():
    words = ["a" * length for length in range(1, 40)]
    words += ["a" * position + "b" + "a" * (38 - position) for position in range(39)]
    words += ["x" * 8 + first * 8 + second * 8 for first, second in ("yz", "zy")]
    (block,) = iter_text_blocks(pa.array([" ".join(words), "!".join(words)]))
    first_hashes, second_hashes = (
        Words.split(*block, CLASSES).hashes().reshape(2, -1).tolist()
    )
    assert first_hashes == second_hashes
    assert len(set(first_hashes)) == len(words)
