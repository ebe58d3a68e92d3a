"""Word shingle sets, with each shingle represented by its 64-bit hash."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rentscope.llm.words import (
    NOT_SPACE,
    Words,
    byte_classes,
    combine_hashes,
    list_array,
    counts_to_offsets,
    iter_text_blocks,
    expand_runs,
)

_WORD_BYTES = byte_classes(NOT_SPACE)


def _distinct_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct shingle hashes and their document indices, in document order."""
    n_words, hashes = words.counts(), words.hashes()
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    ngram_hashes = combine_hashes(
        padded[shift : shift + len(words)] for shift in range(width)
    )
    for length in np.unique(n_words[(n_words > 0) & (n_words < width)]):
        starts = words.bounds[:-1][n_words == length]
        ngram_hashes[starts] = combine_hashes(
            hashes[starts + shift] for shift in range(length)
        )

    counts = np.maximum(n_words - width + 1, n_words > 0)
    doc_idx, position = expand_runs(counts)
    shingles = ngram_hashes[words.bounds[doc_idx] + position].view(np.int64)
    offsets = counts_to_offsets(counts).tolist()
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    return shingles[is_first], doc_idx[is_first]


def shingle_set(text: Column, width: int, sample_modulus: int = 1) -> Column:
    """Return the distinct ``width``-word shingles of the full text as ``struct<size, shingles>``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text shorter than ``width``
    words produces one shingle, and text with no words produces none. ``shingles`` contains only the
    hashes divisible by ``sample_modulus``, so sampling is consistent across documents. ``size`` is
    always the count before sampling.
    """

    @F.arrow_udf("size bigint, shingles array<bigint>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        blocks = []
        for data, offsets in iter_text_blocks(texts):
            words = Words.split(data.lower(), offsets, _WORD_BYTES)
            n_docs = len(offsets) - 1
            shingles, doc_idx = _distinct_shingles(words, width)
            sampled = shingles % sample_modulus == 0
            sizes = pa.array(np.bincount(doc_idx, minlength=n_docs))
            lists = list_array(
                np.bincount(doc_idx[sampled], minlength=n_docs), shingles[sampled]
            )
            blocks.append(
                pa.StructArray.from_arrays([sizes, lists], ["size", "shingles"])
            )
        return pa.concat_arrays(blocks)

    return compute_shingles(text)
