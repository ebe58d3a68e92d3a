"""Tests that incremental token totals match a full recount after any sequence of batches."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentscope.llm.token_counts import (
    TokenTotalsStore,
    deltas_for_deletes,
    deltas_for_inserts,
    deltas_for_updates,
)
from rentscope.llm.tokenization import TokenizerFile
from rentscope.sources.manifest import Manifest
from tests.llm.corpus import BLANK_TEXTS, TextGenerator, table
from tests.support import assert_rows, make_df

DELTAS_SCHEMA = "source string, lang string, tokenizer_version string, n_documents int, n_tokens int"


def reference_token_counts(rows, tokenizer_file):
    tokenizer = Tokenizer.from_str(tokenizer_file.definition)
    n_documents = Counter()
    n_tokens = Counter()
    for _, text, lang, source in rows:
        n_documents[source, lang] += 1
        n_tokens[source, lang] += len(
            tokenizer.encode(text or "", add_special_tokens=False)
        )
    return [
        (*key, tokenizer_file.version, n_documents[key], n_tokens[key])
        for key in n_documents
    ]


def test_totals_match_recount_after_inserts_deletes_and_updates(spark, tmp_path):
    generator = TextGenerator(1)
    word_bpe = TokenizerFile.load()
    byte_bpe = TokenizerFile.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    texts = [
        *BLANK_TEXTS,
        generator.prose(30_000),
        *(generator.prose(50) for _ in range(60)),
    ]
    unchanged = [
        (0, text, generator.choice(["en", None]), generator.choice(["a", "", None]))
        for text in texts
    ]
    unchanged += unchanged[4:9]
    deleted = [(1, "all of its group", "fr", "a"), unchanged[5]]
    before = [(2, "short", "en", "a")]
    after = [(2, "longer, and now German", "de", "a")]

    def make_documents(rows):
        return table(spark, "documents", rows).withColumn("n_tokens", F.lit("ignored"))

    store = TokenTotalsStore(spark, str(tmp_path))
    store.commit(
        deltas_for_deletes(make_documents(deleted), word_bpe), "overtakes its insert"
    )
    store.commit(
        deltas_for_inserts(make_documents(unchanged + deleted + before), word_bpe),
        "load",
    )
    store.commit(
        deltas_for_updates(make_documents(before), make_documents(after), word_bpe),
        "revision",
    )
    store.commit(deltas_for_inserts(make_documents([]), word_bpe), "empty")
    store.commit(deltas_for_inserts(make_documents(after), byte_bpe), "other tokenizer")
    assert_rows(
        store.read(),
        reference_token_counts(unchanged + after, word_bpe)
        + reference_token_counts(after, byte_bpe),
    )


def test_commit_is_idempotent_for_immediate_and_late_replays(spark, tmp_path):
    deltas_df = make_df(
        spark, [("a", "en", "v1", 1, 10), ("a", "en", "v1", None, None)], DELTAS_SCHEMA
    )
    assert_rows(TokenTotalsStore(spark, str(tmp_path)).read(), [])
    applied = [
        TokenTotalsStore(spark, str(tmp_path)).commit(deltas_df, batch_id)
        for batch_id in (0, 0, 1, 0)
    ]
    assert applied == [True, False, True, False]
    assert_rows(
        TokenTotalsStore(spark, str(tmp_path)).read(), [("a", "en", "v1", 2, 20)]
    )


def test_interrupted_commit_can_be_retried(spark, tmp_path, monkeypatch):
    def fail_publish(*_):
        raise OSError("stopped on purpose")

    store = TokenTotalsStore(spark, str(tmp_path))
    deltas_df = make_df(spark, [("a", "en", None, 1, 7)], DELTAS_SCHEMA)
    store.commit(deltas_df, "first")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(Manifest, "publish", fail_publish)
        store.commit(deltas_df, "second")
    assert_rows(store.read(), [("a", "en", None, 1, 7)])
    assert store.commit(deltas_df, "second")
    assert_rows(store.read(), [("a", "en", None, 2, 14)])
