"""Detect benchmark passages in documents using Wu-Manber multi-pattern search.

The benchmark is broadcast in size-bounded shards and the documents are scanned in place. A single
shard needs one scan and no shuffle. Each additional shard needs another scan, whose few hits are
joined back to the documents.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.columns import text_digest, text_of
from rentscope.llm.words import (
    LETTER_OR_DIGIT,
    Words,
    byte_classes,
    list_array,
    iter_text_blocks,
)
from rentscope.llm.workers import cache_per_worker, use_small_batches
from rentscope.llm.wu_manber import build_pattern_tables
from rentscope.operators.joins import lookup_join
from rentscope.runtime import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 8 << 20

_WORD_BYTES = byte_classes(LETTER_OR_DIGIT)
_SPANS_SCHEMA = "array<struct<first_word: bigint, end_word: bigint>>"


class _ShardMatcher:
    """Matches texts against the pattern tables of one benchmark shard."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self._item_ids, texts = (column.combine_chunks() for column in items.columns)
        ((data, offsets),) = iter_text_blocks(texts, texts.nbytes + 1)
        self._tables = build_pattern_tables(
            Words.split(data.lower(), offsets, _WORD_BYTES), window
        )

    def search(self, words: Words) -> pa.StructArray:
        """Return the word count, matched spans and matched item ids for each text."""
        n_texts = len(words.bounds) - 1
        n_items = len(self._item_ids) + 1
        is_hit = np.zeros(len(words), bool)
        match_keys = [np.zeros(0, np.int64)]
        for table in self._tables:
            starts, pattern_idx = table.search(words)
            is_hit[starts[:, None] + np.arange(table.length)] = True
            text_idx, pattern_idx = np.unique(
                np.stack([words.text_of(starts), pattern_idx]), axis=1
            )
            match_idx, item_idx = table.owners(pattern_idx)
            match_keys.append(text_idx[match_idx] * n_items + item_idx)
        text_idx, item_idx = np.divmod(np.unique(np.concatenate(match_keys)), n_items)
        item_ids = list_array(
            np.bincount(text_idx, minlength=n_texts), self._item_ids.take(item_idx)
        )
        columns = [
            pa.array(words.counts()),
            _find_hit_spans(words, np.flatnonzero(is_hit)),
            item_ids,
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])


def _find_hit_spans(words: Words, hit_positions: np.ndarray) -> pa.ListArray:
    """Return the spans of consecutive matched words in each text."""
    text_idx = words.text_of(hit_positions)
    run_starts = np.flatnonzero(np.diff(hit_positions + text_idx, prepend=-2) != 1)
    first_word = hit_positions[run_starts] - words.bounds[text_idx[run_starts]]
    end_word = first_word + np.diff(run_starts, append=len(hit_positions))
    spans = pa.StructArray.from_arrays(
        [first_word, end_word], ["first_word", "end_word"]
    )
    return list_array(
        np.bincount(text_idx[run_starts], minlength=len(words.bounds) - 1), spans
    )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into shards verified to be at most ``shard_bytes`` plus one item."""
    items = benchmark.select("item_id", text_of("text").alias("text")).distinct()
    item_bytes, n_shards = F.octet_length("text") + 16, 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        shard_sizes = items.groupBy(shard_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        max_size = shard_sizes.agg(F.max("load")).first()[0] or 0
        if max_size <= shard_bytes:
            return [items.filter(shard_id == i) for i in range(n_shards)]
        n_shards = math.ceil(n_shards * max_size / shard_bytes)


def _search_shard(shard: DataFrame, window: int) -> Column:
    """Match the ``text`` column against one shard, returning ``struct<n_words, spans, item_ids>``."""
    get_matcher = cache_per_worker(
        shard.sparkSession, _ShardMatcher, shard.toArrow(), window
    )
    id_type = shard.schema["item_id"].dataType.simpleString()

    @F.arrow_udf(f"n_words bigint, spans {_SPANS_SCHEMA}, item_ids array<{id_type}>")
    def wu_manber_search(texts: pa.Array) -> pa.Array:
        blocks = (
            Words.split(data.lower(), offsets, _WORD_BYTES)
            for data, offsets in iter_text_blocks(texts)
        )
        return pa.concat_arrays([get_matcher().search(words) for words in blocks])

    # Mark the UDF nondeterministic so a filter on its result does not make Spark evaluate it twice.
    return wu_manber_search.asNondeterministic()(text_of("text"))


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge any that are adjacent or overlapping."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged_span = last.withField(
            "end_word", F.greatest(last.end_word, span.end_word)
        )
        merged_acc = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged_span)
        can_merge = span.first_word <= last.end_word
        return F.when(can_merge, merged_acc).otherwise(F.array_append(acc, span))

    return F.aggregate(F.array_sort(spans), F.array().cast(_SPANS_SCHEMA), merge_span)


def _search_remaining_shards(
    results: DataFrame, shards: list[DataFrame], window: int
) -> DataFrame:
    """Merge hits from the remaining shards into ``found``, with one shard in memory at a time."""
    texts, hits = results.select("row.text"), None
    for shard in shards:
        digest = text_digest(text_of("text")).alias("digest")
        matches = texts.select(digest, _search_shard(shard, window).alias("found"))
        matches = materialize(
            matches.filter("size(found.spans) > 0").dropDuplicates(["digest"])
        )
        hits = matches if hits is None else hits.union(matches)
    hits_by_digest = hits.groupBy("digest").agg(F.collect_list("found").alias("more"))
    keyed = results.withColumn("digest", text_digest(text_of("row.text")))
    all_matches = F.array_append(F.coalesce("more", F.array()), F.col("found"))
    matches = F.struct(
        "found.n_words",
        _merge_spans(F.flatten(all_matches.spans)).alias("spans"),
        F.flatten(all_matches.item_ids).alias("item_ids"),
    )
    return lookup_join(keyed, hits_by_digest, ["digest"], "left").select(
        "row", matches.alias("found")
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``contamination: struct<n_words, n_hit, spans, item_ids>`` to every row of ``documents``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is ``window`` consecutive words of a benchmark item, or all words of a shorter item.
    ``spans`` holds the ranges ``[first_word, end_word)`` of document words covered by any matching
    window, ``n_hit`` counts those words, and ``item_ids`` lists the matched items in sorted order.

    Null texts and texts with no words yield no windows. Items with a null id still match but are
    omitted from ``item_ids``, and rows sharing an ``item_id`` count as one item. Texts are never
    truncated. Duplicate documents each get a result, and an empty benchmark matches nothing. All
    input columns are preserved, except that an existing ``contamination`` column is replaced.
    """
    if window < 1 or shard_bytes < 1:
        raise ValueError("window and shard_bytes must be at least 1")
    use_small_batches(documents.sparkSession)
    first_shard, *remaining_shards = _shard_benchmark(benchmark, shard_bytes)
    results = documents.select(
        F.struct("*").alias("row"), _search_shard(first_shard, window).alias("found")
    )
    if remaining_shards:
        results = _search_remaining_shards(results, remaining_shards, window)
    contamination = F.struct(
        "found.n_words",
        F.expr(
            "aggregate(found.spans, 0L, (n, s) -> n + s.end_word - s.first_word) AS n_hit"
        ),
        "found.spans",
        F.array_sort(F.array_distinct(F.array_compact("found.item_ids"))).alias(
            "item_ids"
        ),
    )
    annotated_row = F.col("row").withField("contamination", contamination)
    return results.select(annotated_row.alias("row")).select("row.*")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, leaving the rest unchanged."""
    wrapped = documents.select("text", F.struct("*").alias("original"))
    annotated = find_contamination(wrapped, benchmark, window)
    return annotated.filter("size(contamination.spans) = 0").select("original.*")
