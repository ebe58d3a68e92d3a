"""Multi-pattern substring matching with equi-joins."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.runtime import run_concurrently, create_literal_df

# Bloom filter bits per needle (search term), capped at 16 MB in total. A more saturated filter
# passes more false positives to the join but does not change the result.
BLOOM_BITS_PER_NEEDLE = 256
MAX_SIEVE_BITS = 1 << 27

# A needle's anchor is its longest prefix whose byte length is a power of two.
_ANCHOR_WIDTH = "least(shiftleft(1, length(bin(size)) - 1), size)"
_SIZE_CLASSES = "array<struct<width: int, sizes: array<int>>>"


def _build_bloom_filter(needles: DataFrame, n_bits: int) -> Column:
    """Build an array of 64-bit words with one bit set per needle hash and per anchor hash."""
    hashes = F.array(
        F.xxhash64("needle"), F.expr("xxhash64(substring(needle, 1, width))")
    )
    words = (
        needles.select(F.explode(hashes).alias("hash"))
        .groupBy(F.expr(f"pmod(hash, {n_bits}) div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(hash & 63)))"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[words.column(0).to_numpy()] = words.column(1).to_numpy()
    return create_literal_df(
        needles.sparkSession, [(bitset,)], "sieve array<bigint>"
    ).scalar()


def _find_candidate_matches(texts: DataFrame, needles: DataFrame) -> DataFrame:
    """Return ``_text_hash, _needle_hash`` for every substring match, plus a few false positives."""
    # Safe to collect: needles of n distinct lengths take at least n * n / 2 bytes, so n is small.
    sizes_by_width, n_needles = run_concurrently(
        texts.sparkSession,
        needles.groupBy("width").agg(F.collect_set("size")).collect,
        needles.count,
    )
    n_bits = min(BLOOM_BITS_PER_NEEDLE * (n_needles + 1), MAX_SIEVE_BITS)
    bloom_filter = _build_bloom_filter(needles, n_bits)

    def hash_substring(length_col: str) -> Column:
        return F.expr(f"xxhash64(substring(text, start, {length_col}))")

    def might_contain(hash_col: Column) -> Column:
        word = F.get(
            bloom_filter, F.shiftright(F.pmod(hash_col, F.lit(n_bits)), 6).cast("int")
        )
        return F.getbit(word, hash_col.bitwiseAND(63).cast("int")) == 1

    size_class_exprs = (
        f"({width}, array({', '.join(map(str, sizes))}))"
        for width, sizes in sizes_by_width
    )
    size_classes = F.expr(f"array({', '.join(size_class_exprs)})").cast(_SIZE_CLASSES)
    return (
        texts.select("*", F.inline(size_classes))
        .filter("width <= length(text)")
        .withColumn("start", F.expr("explode(sequence(1, length(text) - width + 1))"))
        .filter(might_contain(hash_substring("width")))
        .withColumn("size", F.explode("sizes"))
        .select("_text_hash", hash_substring("size").alias("_needle_hash"))
        .filter(might_contain(F.col("_needle_hash")))
        .distinct()
    )


def substring_join(
    rows: DataFrame, text: Column, terms_df: DataFrame, needle: Column
) -> DataFrame:
    """Join ``rows`` to ``terms_df`` where ``needle`` is a substring of ``text``.

    Neither side has to fit in memory, and no cross join is needed. Each task scans its distinct
    texts with a bounded-size Bloom filter. At each position where an anchor may start, it checks
    the substrings for every needle length with that anchor width. Only substrings that pass both
    checks are shuffled, each as two hashes, and a final ``contains`` filter removes false
    positives.
    """
    rows = rows.withColumn("_text_hash", F.xxhash64(text))
    terms_df = terms_df.withColumn("_needle_hash", F.xxhash64(needle))
    texts = (
        rows.select("_text_hash", text.cast("binary").alias("text")).dropna().distinct()
    )
    needles = (
        terms_df.select(needle.cast("binary").alias("needle"))
        .dropna()
        .withColumn("size", F.length("needle"))
        .withColumn("width", F.expr(_ANCHOR_WIDTH))
    )
    # Spark's size estimates ignore rows added by explode, so it would broadcast join sides that
    # grow with the input. A sort-merge join can spill, and its skewed keys can be split.
    candidates_df = _find_candidate_matches(texts, needles).join(
        terms_df.hint("merge"), "_needle_hash"
    )
    matches_df = rows.join(candidates_df.hint("merge"), "_text_hash").filter(
        F.contains(text, needle)
    )
    return matches_df.drop("_text_hash", "_needle_hash")
