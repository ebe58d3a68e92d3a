"""Tests that the encoder matches the reference tokenizer, with or without its word cache."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rentscope.llm.tokenization import Encoder, TokenizerFile
from tests.llm.corpus import TextGenerator

EDGE_CASE_FRAGMENTS = [
    *"aAJzZ.,' \n\t\x1c\x85\xa0!9éÉΣİ\u030c\u0301𝄞\0",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]

texts_strategy = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
    max_size=5,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_file = TokenizerFile.load(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    encoder = Encoder(tokenizer_file.definition, cache_bytes=2000)
    assert encoder.by_word == tokenizer_file.name.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_file.definition)


def assert_same_ids(encoders, texts):
    encoder, tokenizer = encoders
    blocks = encoder.encode(pa.array(texts, pa.string()))
    actual = [
        ids[start:end].tolist()
        for ids, offsets in blocks
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(texts=texts_strategy)
def test_encodes_edge_case_texts(encoders, texts):
    assert_same_ids(encoders, texts)


def test_encodes_long_texts_and_long_words(encoders):
    assert_same_ids(
        encoders, [TextGenerator(1).prose(30_000).title(), "ab" * 10_000, "end."]
    )
