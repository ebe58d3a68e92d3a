"""Batch text tokenization using a tokenizer file from the ``tokenizers`` library."""

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rentscope.llm.words import (
    NOT_SPACE,
    Words,
    byte_classes,
    counts_to_offsets,
    iter_text_blocks,
)
from rentscope.llm.workers import cache_per_worker, use_small_batches

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Maximum size of each worker's token cache, counting both the words and their token IDs.
CACHE_BYTES = 32 << 20

_BLOCK_BYTES = 4 << 20
_CALL_BYTES = 128 << 10
_WORD_BYTES = byte_classes(NOT_SPACE)
_WHITESPACE_BYTES = bytes(value for value in range(256) if not _WORD_BYTES[value])

# Detects tokenizers that are sensitive to whitespace or case, or merge punctuation with words.
_PROBE_TEXT = " The cat's  Hat,\tit is.\n\nA dog (e.g., U.S.) ran... 12,5 km. Ça, Où. x.y,z <b>, \r\n"


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition. It is broadcast, so executors need no local copy of the file."""

    name: str
    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> "TokenizerFile":
        """Load a local file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(file.stem, file.read_text("utf-8"))

    @property
    def version(self) -> str:
        """The name plus a content hash, which changes whenever token counts could change."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )

    def on_workers(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Return a function that tasks call to get their worker's cached encoder."""
        use_small_batches(spark)
        return cache_per_worker(spark, Encoder, self.definition)


def _binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _cache_keys(data: bytes, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the normalized words and the word offsets of each text.

    So that "Cat," and "cat" share a cache entry, a period or comma after an ASCII letter starts a
    new word, and a leading capital is lowercased if an ASCII letter follows it.
    """
    codes = np.frombuffer(data + b" ", np.uint8).copy()

    def is_letter(positions: np.ndarray) -> np.ndarray:
        return (codes[positions] | 0x20) - ord("a") < 26

    punctuation = np.flatnonzero((codes == ord(".")) | (codes == ord(",")))
    words = Words.split(
        data, offsets, _WORD_BYTES, punctuation[is_letter(punctuation - 1)]
    )
    capitals = words.starts[codes[words.starts] - ord("A") < 26]
    codes[capitals[is_letter(capitals + 1)]] |= 0x20
    word_data = codes.tobytes().translate(None, _WHITESPACE_BYTES)
    return (
        _binary_array(word_data, counts_to_offsets(words.ends - words.starts)),
        words.bounds,
    )


class Encoder:
    """Encodes texts without special tokens, padding or truncation.

    If the tokenizer lowercases and encodes each word independently, it is called only on cache
    misses, which gives the same IDs many times faster. Otherwise it receives the full texts.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        (probe,) = iter_text_blocks(pa.array([_PROBE_TEXT]))
        self.by_word = np.array_equal(self._by_word(*probe)[0], self._whole(*probe)[0])

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield flattened token IDs and per-text offsets for each block of texts.

        Nulls are treated as empty strings, and invalid UTF-8 is decoded as U+FFFD.
        """
        for block in iter_text_blocks(texts, _BLOCK_BYTES):
            yield self._by_word(*block) if self.by_word else self._whole(*block)
            pa.default_memory_pool().release_unused()

    def _ask(self, texts: pa.Array) -> pa.Array:
        id_batches = []
        for data, offsets in iter_text_blocks(texts, _CALL_BYTES):
            bounds = offsets.tolist()
            strings = [
                data[a:b].decode(errors="replace") for a, b in zip(bounds, bounds[1:])
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(id_batches)

    def _whole(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids = self._ask(_binary_array(data, offsets))
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _by_word(
        self, data: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        words, bounds = _cache_keys(data, offsets)
        dict_array = pc.dictionary_encode(words)
        # The hash table is built on the block's words, which are far fewer than the cached ones.
        block_indices = (
            pc.index_in(self._words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1, np.int32)
        cache_indices[block_indices[block_indices >= 0]] = np.flatnonzero(
            block_indices >= 0
        )
        cache_misses = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._ask(cache_misses)])
        ids = self._ids.take(cache_indices[dict_array.indices.to_numpy()])
        # Frequent words tend to be cached first, so evict the newer half.
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes > self._cache_bytes
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids.values.to_numpy(), ids.offsets.to_numpy()[bounds]
