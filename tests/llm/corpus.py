"""Helpers for small synthetic test corpora, and reference implementations of the operators."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

BLANK_TEXTS = [None, "", " \t\r\n\x0b\x0c"]

_SYLLABLES = "ba ce di fo gu ha jé ki lo mü na pe ri so tu".split()
_FUNCTION_WORDS = "the of and to in a is that".split()


def table(spark, name, rows):
    return make_df(spark, rows, SCHEMAS[name])


def write_corpus_tables(data_dir, **tables):
    """Write corpus tables as Parquet files and return their directory."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), Path(data_dir) / f"{name}.parquet"
        )
    return str(data_dir)


class TextGenerator(random.Random):
    """Generates random text from synthetic words."""

    def word(self):
        if self.random() < 0.35:
            return self.choice(_FUNCTION_WORDS)
        return "".join(self.choices(_SYLLABLES, k=self.randint(1, 4)))

    def prose(self, n_words):
        return " ".join(
            self.word() + self.choice(["", "", "", "", "", ",", "."])
            for _ in range(n_words)
        )

    def edited(self, text, n_edits):
        words = text.split(" ")
        for position in self.sample(range(len(words)), n_edits):
            words[position] = f"edit{self.randrange(10**9)}"
        return " ".join(words)


def _ascii_lower(text):
    return (text or "").encode().lower().decode()


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text))


def distinct_ngrams(words, n):
    """Return the distinct word n-grams. Input shorter than ``n`` yields one, or none if empty."""
    ngram_count = max(len(words) - n + 1, bool(words))
    return {tuple(words[start : start + n]) for start in range(ngram_count)}


def shingles(text, width=5):
    return distinct_ngrams(re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text)), width)
