"""Quality selection by importance resampling (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023).

Two bag-of-n-grams models are fitted over hashed unigrams and bigrams: one on the target text and
one on the full raw corpus. Their likelihood ratio is a document's importance weight. Adding Gumbel
noise to the log weights and taking the top k samples k documents without replacement, in proportion
to those weights. No text is shuffled: each task emits only per-bucket counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.columns import text_of
from rentscope.llm.sampling import bounded_sample
from rentscope.llm.words import (
    LETTER_OR_DIGIT,
    NOT_SPACE,
    Words,
    byte_classes,
    combine_hashes,
    iter_text_blocks,
)
from rentscope.llm.workers import use_small_batches
from rentscope.operators.joins import lookup_join
from rentscope.runtime import materialize

MAX_TARGET_DOCUMENTS = 100_000

_TOKEN_BYTES = byte_classes(LETTER_OR_DIGIT, NOT_SPACE)
_START, _DITTO = np.uint64(1), np.uint64(2)
_HISTOGRAM_BINS = 4096

# The target model overestimates the weights of its own training documents. Hold out one in this
# many positive examples to estimate the weights of clean, unlabelled documents.
_HOLDOUT_MODULUS = 3


@dataclass(frozen=True)
class ResamplingParams:
    """Parameters for importance resampling.

    ``smoothing`` is the pseudo-count added to each of the ``2 ** bucket_bits`` buckets, with counts
    scaled to the size of the target. Log weights are normalized to a length of ``passage_tokens``
    tokens to avoid document length bias.
    """

    bucket_bits: int = 16
    smoothing: float = 10.0
    passage_tokens: int = 128
    seed: int = 0


def _ngram_buckets(tokens: Words, bucket_bits: int) -> np.ndarray:
    """Return two rows of hash buckets: one for each token, and one for the bigram ending at it.

    A token that repeats the previous one is replaced with the ``_DITTO`` sentinel, so keyword
    stuffing maps to the same buckets regardless of which word is repeated.
    """
    unigrams = tokens.hashes()
    doc_starts = tokens.bounds[:-1][tokens.counts() > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[doc_starts] = _START
        return shifted

    unigrams[unigrams == lag(unigrams)] = _DITTO
    ngrams = np.stack([unigrams, combine_hashes([lag(unigrams), unigrams])])
    return (ngrams & np.uint64((1 << bucket_bits) - 1)).view(np.int64)


def fit_log_ratios(
    documents: DataFrame,
    is_target: Column,
    params: ResamplingParams = ResamplingParams(),
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in the target rows to that in all rows.

    Both models are smoothed towards the uniform distribution with the same weight, so sparse
    buckets have a ratio near 1. If there is no target text, every ratio is 1.
    """
    bits = params.bucket_bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << bits, np.int64)
        for batch in batches:
            remaining_flags = (
                batch["is_target"].to_numpy(zero_copy_only=False).astype(np.int64)
            )
            for data, offsets in iter_text_blocks(batch["text"]):
                tokens = Words.split(data, offsets, _TOKEN_BYTES)
                flags, remaining_flags = np.split(remaining_flags, [len(offsets) - 1])
                indices = _ngram_buckets(tokens, bits) + np.repeat(
                    flags << bits, tokens.counts()
                )
                counts += np.bincount(indices.ravel(), minlength=len(counts))
        other, target = counts.reshape(2, -1)
        seen = np.flatnonzero(other + target)
        yield pa.record_batch(
            [seen, target[seen], other[seen]], ["bucket", "target", "other"]
        )

    target_flag = is_target.eqNullSafe(True).alias("is_target")
    totals = (
        documents.select(text_of("text").alias("text"), target_flag)
        .mapInArrow(count_ngrams, "bucket bigint, target bigint, other bigint")
        .groupBy("bucket")
        .agg(F.sum("target"), F.sum(F.col("target") + F.col("other")))
        .toArrow()
    )
    buckets, *sums = (column.to_numpy() for column in totals.columns)
    target_counts, raw_counts = (
        np.bincount(buckets, counts, 1 << bits) for counts in sums
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log(
        (target_counts + params.smoothing) / (expected_counts + params.smoothing)
    )


def with_sampling_key(
    documents: DataFrame,
    log_ratios: np.ndarray,
    params: ResamplingParams = ResamplingParams(),
) -> DataFrame:
    """Add or replace ``log_weight`` and ``sampling_key`` (the log weight plus Gumbel noise).

    The noise is derived from the seed, id and text, so task retries are deterministic. Both
    columns are null for text with no tokens.
    """
    bits = params.bucket_bits
    passage_tokens = params.passage_tokens

    @F.arrow_udf("double")
    def compute_log_weight(texts: pa.Array) -> pa.Array:
        blocks = []
        for data, offsets in iter_text_blocks(texts):
            tokens = Words.split(data, offsets, _TOKEN_BYTES)
            n_tokens = tokens.counts()
            token_scores = log_ratios[_ngram_buckets(tokens, bits)].sum(axis=0)
            doc_idx = np.repeat(np.arange(len(n_tokens)), n_tokens)
            doc_scores = np.bincount(doc_idx, token_scores, len(n_tokens))
            log_weights = doc_scores * passage_tokens / np.maximum(n_tokens, 1)
            blocks.append(pa.array(log_weights, mask=n_tokens == 0))
        return pa.concat_arrays(blocks)

    row_hash = F.xxhash64(F.lit(params.seed), "doc_id", text_of("text"))
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / float(1 << 52)
    scored = documents.withColumn("log_weight", compute_log_weight(text_of("text")))
    return scored.withColumn(
        "sampling_key", F.col("log_weight") - F.log(-F.log(uniform))
    )


def kth_largest(df: DataFrame, k: int) -> float:
    """Return the exact k-th largest value in a single column of finite doubles.

    Uses iterative histogram refinement and ignores nulls. Returns ``inf`` if ``k <= 0``, and
    ``-inf`` if there are fewer than ``k`` values.
    """
    df, value = df.toDF("value"), F.col("value")
    agg_exprs = F.count(value), F.min(value), F.max(value)
    count, low, high = df.agg(*agg_exprs).first()
    if not 0 < k <= count:
        return float("inf" if k <= 0 else "-inf")
    while low < high:
        bin_idx = F.floor((value - low) / (high - low) * _HISTOGRAM_BINS)
        bins = (
            df.filter(value.between(low, high))
            .groupBy(bin_idx)
            .agg(*agg_exprs)
            .collect()
        )
        for _, count, low, high in sorted(bins, reverse=True):
            if k <= count:
                break
            k -= count
    return low


def _is_held_out() -> Column:
    return F.pmod(F.hash("doc_id"), F.lit(_HOLDOUT_MODULUS)) == 0


def _estimate_high_quality_count(weights: DataFrame, labels: DataFrame) -> int:
    """Count the documents above the log weight threshold that best separates the labels."""
    positive = (F.col("quality") == 1) & _is_held_out()
    negative = F.col("quality") == 0
    vote = F.when(positive, _HOLDOUT_MODULUS).when(negative, -1)
    votes = labels.groupBy("doc_id").agg(F.max(vote).alias("vote"))
    # A log weight is at most ``passage_tokens`` times two log ratios, which bounds the bin count.
    bins = (
        lookup_join(weights.filter("log_weight IS NOT NULL"), votes, ["doc_id"], "left")
        .groupBy(F.floor("log_weight"))
        .agg(F.count("*"), F.sum(F.zeroifnull("vote")))
        .collect()
    )
    edges, counts, net_votes = np.array(sorted(bins), float).reshape(-1, 3).T
    voted_bins = np.flatnonzero(net_votes)
    # The cost of rejecting the lowest bins is the positives lost minus the negatives removed.
    n_rejected = np.concatenate([[0], np.cumsum(net_votes[voted_bins])]).argmin()
    if n_rejected in (0, len(voted_bins)):
        return int(counts.sum())
    return int(
        counts[edges > edges[voted_bins[n_rejected - 1 : n_rejected + 1]].mean()].sum()
    )


@dataclass(frozen=True)
class QualitySample:
    """A resampling result that selects documents whose sampling key is at least ``lowest_key``."""

    log_ratios: np.ndarray
    settings: ResamplingParams
    keys: DataFrame
    lowest_key: float

    def _selected(self) -> Column:
        return (F.col("sampling_key") >= self.lowest_key).eqNullSafe(True)

    def decisions(self) -> DataFrame:
        """Return one row per document: ``doc_id, log_weight, sampling_key, selected``."""
        return self.keys.withColumn("selected", self._selected())

    def keep(self, documents: DataFrame) -> DataFrame:
        """Return the selected rows unchanged. Weights are recomputed to avoid shuffling text."""
        wrapped = documents.select("doc_id", "text", F.struct("*").alias("original"))
        scored = with_sampling_key(wrapped, self.log_ratios, self.settings)
        return scored.filter(self._selected()).select("original.*")


def resample_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    params: ResamplingParams = ResamplingParams(),
    max_target_documents: int = MAX_TARGET_DOCUMENTS,
) -> QualitySample:
    """Sample ``k`` documents that resemble those labelled ``quality = 1``.

    The target model is fitted on at most ``max_target_documents`` such ids, selected by hash, and
    the raw model on all documents. By default, ``k`` is the number of documents above the weight
    threshold that best separates labels 1 and 0, which filters out low-quality text and retains
    clean text. If the labels support no such threshold, ``k`` covers every document.

    Null or blank text is never sampled, and text is never truncated. Rows with the same id and text
    tie and are selected together, even if the sample then exceeds ``k``. Labels with a null id or
    value are ignored, and documents with a null id are treated as unlabelled. Other columns are
    ignored, and empty input produces an empty sample.
    """
    use_small_batches(documents.sparkSession)
    positive_ids = labels.filter((F.col("quality") == 1) & ~_is_held_out()).selectExpr(
        "doc_id AS target_id"
    )
    target_ids = bounded_sample(positive_ids, "target_id", max_target_documents)
    texts = documents.select("doc_id", "text")
    joined = texts.join(
        F.broadcast(target_ids), F.col("doc_id") == F.col("target_id"), "left"
    )
    log_ratios = fit_log_ratios(joined, F.isnotnull("target_id"), params)
    keys = materialize(with_sampling_key(texts, log_ratios, params).drop("text"))
    size = _estimate_high_quality_count(keys, labels) if k is None else k
    return QualitySample(
        log_ratios, params, keys, kth_largest(keys.select("sampling_key"), size)
    )
