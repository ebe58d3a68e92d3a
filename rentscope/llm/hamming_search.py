"""Exact nearest neighbour search over 64-bit codes by multi-index hashing (Norouzi et al., 2014).

Each code is split into ``m`` segments, with one hash table per segment. A code within distance
``m * (r + 1) - 1`` of a query is within ``r`` of it in at least one segment. The search probes
segment values at increasing radii, and a query is complete once its k-th verified distance is
within the distance covered by the current radius.

The hash tables are partitioned into buckets by segment prefix (the leading bits). At each radius, a
query is shuffled only to buckets whose prefix is within that radius of its own. The remaining bit
flips are enumerated locally in each bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.tables import checkpoint_workspace
from rentscope.llm.words import expand_runs
from rentscope.operators.joins import lookup_join
from rentscope.operators.versions import top_per_key
from rentscope.runtime import materialize

CODE_BITS = 64
BLOCK_ROWS = 1 << 16

_CANDIDATE_BATCH_SIZE = 1 << 21
_BUCKET_KEYS = ["segment", "lead"]
_NEAREST_SCHEMA = "array<struct<distance: int, id: bigint>>"


def sign_code(vector: Column) -> Column:
    """Encode a vector in 64 bits, setting bit ``j`` if coordinates ``j, j + 64, ...`` sum above 0.

    Null and NaN coordinates count as 0. Returns null for a null or empty vector.
    """

    def with_bit(code: Column, bit: Column) -> Column:
        total = F.aggregate(
            F.sequence(bit, F.size(vector) - 1, F.lit(CODE_BITS)),
            F.lit(0.0),
            lambda acc, i: acc + F.zeroifnull(F.nanvl(F.get(vector, i), F.lit(0.0))),
        )
        return code.bitwiseOR(
            F.call_function("shiftleft", (total > 0).cast("long"), bit)
        )

    bits = F.sequence(F.lit(0), F.least(F.size(vector), F.lit(CODE_BITS)) - 1)
    return F.when(
        F.size(vector) > 0, F.aggregate(bits, F.lit(0).cast("long"), with_bit)
    )


def _bit_flip_masks(width: int, n_flips: int) -> np.ndarray:
    """Return all ``width``-bit masks with exactly ``n_flips`` bits set."""
    bit_combinations = combinations([1 << bit for bit in range(width)], n_flips)
    return np.fromiter(map(sum, bit_combinations), np.int64)


@dataclass(frozen=True)
class _Layout:
    """The number of segments per code, and the number of leading bits used to bucket a segment."""

    segments: int
    lead_bits: int

    @classmethod
    def for_size(cls, n_codes: int, block_rows: int) -> "_Layout":
        """Choose a layout with about one code per segment value and one block per bucket."""
        segments = min(max(round(CODE_BITS / math.log2(n_codes + 2)), 2), 16)
        lead_bits = (max(n_codes - 1, 0) // block_rows).bit_length()
        return cls(segments, min(lead_bits, CODE_BITS // segments))

    def span(self, segment: int) -> tuple[int, int]:
        """Return a segment's bit offset and width."""
        low, high = (
            CODE_BITS * boundary // self.segments for boundary in (segment, segment + 1)
        )
        return low, high - low

    def values(self, codes: np.ndarray, segment: int) -> np.ndarray:
        low, width = self.span(segment)
        return (codes >> low) & ((1 << width) - 1)

    def cells(self, code_col: str) -> Column:
        """Explode a code into one ``segment, lead`` bucket key per segment."""
        shifts = (
            sum(self.span(segment)) - self.lead_bits for segment in range(self.segments)
        )
        mask = (1 << self.lead_bits) - 1
        prefixes = [
            F.shiftrightunsigned(code_col, shift).bitwiseAND(mask) for shift in shifts
        ]
        return F.posexplode(F.array(*prefixes)).alias(*_BUCKET_KEYS)

    def covered(self, radius: int) -> int:
        """Return the largest Hamming distance fully covered after searching up to ``radius``."""
        return self.segments * (radius + 1) - 1


def _pack_blocks(df: DataFrame, block_rows: int, output_col: str) -> DataFrame:
    """Pack each bucket's rows into arrays of about ``block_rows``, splitting oversized buckets."""
    value_cols = [column for column in df.columns if column not in _BUCKET_KEYS]
    block_counts = df.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / block_rows).alias("n_blocks")
    )
    return (
        lookup_join(df, block_counts, _BUCKET_KEYS)
        .groupBy(*_BUCKET_KEYS, F.pmod(F.xxhash64(*value_cols), "n_blocks"))
        .agg(F.collect_list(F.struct(*value_cols)).alias(output_col))
        .select(*_BUCKET_KEYS, output_col)
    )


class _HashTableBlock:
    """An in-memory hash table over one block of a segment's bucket."""

    def __init__(self, layout: _Layout, segment: int, entries: pa.StructArray) -> None:
        codes, ids = (entries.field(name).to_numpy() for name in ("code", "id"))
        order = np.argsort(layout.values(codes, segment))
        self._layout, self._segment = layout, segment
        self._codes, self._ids = codes[order], ids[order]
        self._tail_bits = layout.span(segment)[1] - layout.lead_bits
        prefixes, suffixes = np.divmod(
            layout.values(self._codes, segment), 1 << self._tail_bits
        )
        self._lead, self._sizes = prefixes[0], np.bincount(
            suffixes, minlength=1 << self._tail_bits
        )
        self._firsts = np.cumsum(self._sizes) - self._sizes

    def _candidates(self, queries: np.ndarray, radius: int) -> Iterator[tuple]:
        """Yield indices of query-code pairs that differ by exactly ``radius`` bits in this segment."""
        prefixes, suffixes = np.divmod(
            self._layout.values(queries, self._segment), 1 << self._tail_bits
        )
        remaining = radius - np.bitwise_count(prefixes ^ self._lead).astype(int)
        for n_flips in np.unique(remaining[remaining <= self._tail_bits]):
            masks = _bit_flip_masks(self._tail_bits, n_flips)
            query_idx = np.flatnonzero(remaining == n_flips)
            max_per_query = len(masks) + min(
                len(self._codes), len(masks) * self._sizes.max()
            )
            batch_size = max(_CANDIDATE_BATCH_SIZE // max_per_query, 1)
            for batch in np.split(
                query_idx, range(batch_size, len(query_idx), batch_size)
            ):
                slots = (suffixes[batch, None] ^ masks).ravel()
                probe_idx, offsets = expand_runs(self._sizes[slots])
                yield batch[probe_idx // len(masks)], self._firsts[
                    slots[probe_idx]
                ] + offsets

    def search(
        self, probes: pa.StructArray, radius: int, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` matches within its bound, excluding those of earlier probes."""
        queries, bounds = (probes.field(name).to_numpy() for name in ("query", "bound"))
        for query_idx, entry_idx in self._candidates(queries, radius):
            diff_bits = queries[query_idx] ^ self._codes[entry_idx]
            distance = np.bitwise_count(diff_bits.view(np.uint64)).astype(np.int32)
            in_range = np.flatnonzero(distance <= bounds[query_idx])
            segment_diffs = [
                self._layout.values(diff_bits[in_range], s)
                for s in range(self._layout.segments)
            ]
            hits = in_range[
                np.bitwise_count(segment_diffs).argmin(axis=0) == self._segment
            ]
            hits = hits[
                np.lexsort(
                    (self._ids[entry_idx[hits]], distance[hits], query_idx[hits])
                )
            ]
            top_k = hits[
                np.arange(len(hits)) - np.searchsorted(query_idx[hits], query_idx[hits])
                < k
            ]
            columns = [
                queries[query_idx[top_k]],
                distance[top_k],
                self._ids[entry_idx[top_k]],
            ]
            yield pa.record_batch(columns, ["query", "distance", "id"])


def _probe_index(
    index: DataFrame,
    pending: DataFrame,
    layout: _Layout,
    radius: int,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Return ``query, distance, id`` for the candidates first found at this radius."""
    prefix_masks = np.concatenate(
        [_bit_flip_masks(layout.lead_bits, n_flips) for n_flips in range(radius + 1)]
    )
    bound = F.coalesce(F.get("nearest", k - 1).distance, F.lit(CODE_BITS)).alias(
        "bound"
    )
    probes = (
        pending.select("query", bound, layout.cells("query"))
        .withColumn("flip", F.explode(F.lit(prefix_masks)))
        .select("query", "bound", "segment", F.expr("lead ^ flip").alias("lead"))
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, entries, probe_block in zip(
                batch["segment"], batch["entries"], batch["probes"]
            ):
                table = _HashTableBlock(layout, segment.as_py(), entries.values)
                yield from table.search(probe_block.values, radius, k)

    block_pairs = index.join(_pack_blocks(probes, block_rows, "probes"), _BUCKET_KEYS)
    return block_pairs.mapInArrow(
        search_batches, "query bigint, distance int, id bigint"
    )


def _merge_top_k(pending: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Merge new candidates into each pending query's neighbours and keep the ``k`` nearest."""
    top_k = top_per_key(candidates, ["query"], ["distance", "id"], k, "rank")
    updates = top_k.select(
        "query", F.array(F.struct("distance", "id")).alias("nearest")
    )
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("nearest"))), 1, k)
    return pending.union(updates).groupBy("query").agg(merged.alias("nearest"))


def find_nearest_codes(
    corpus: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find the ``k`` nearest corpus rows to each query by Hamming distance.

    Both inputs need integer ``id`` and ``code`` columns. The output columns are
    ``query_id, rank, neighbour_id, distance``. Results are exact, with ties broken by the smaller
    id; a query that is in the corpus also matches itself. ``block_rows`` is the number of codes or
    queries a task processes at a time and does not affect the result.

    Rows with a null id or code are dropped. Inputs are deduplicated on ``id, code``, so an id with
    two codes counts as two rows. If the corpus has fewer than ``k`` rows, all are returned. If
    either input is empty, so is the result. Other columns are ignored.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be at least 1")
    corpus, queries = (
        df.select(F.col("id").cast("long"), F.col("code").cast("long"))
        .dropna()
        .distinct()
        for df in (corpus, queries)
    )
    with checkpoint_workspace(corpus.sparkSession) as checkpoint:
        # Among rows with the same code, only the k smallest ids can appear in the top k.
        entries = checkpoint(
            top_per_key(corpus, ["code"], ["id"], k, "rank").drop("rank")
        )
        n_entries = entries.count()
        layout = _Layout.for_size(n_entries, block_rows)
        index = checkpoint(
            _pack_blocks(
                entries.select("*", layout.cells("code")), block_rows, "entries"
            )
        )

        query_codes = queries.toDF("query_id", "query")
        pending = checkpoint(
            query_codes.select(
                "query", F.array().cast(_NEAREST_SCHEMA).alias("nearest")
            ).distinct()
        )
        completed = []
        for radius in range(CODE_BITS // layout.segments + 1):
            candidates = _probe_index(index, pending, layout, radius, k, block_rows)
            state = checkpoint(_merge_top_k(pending, candidates, k))
            is_exact = F.get("nearest", k - 1).distance <= layout.covered(radius)
            is_complete = (is_exact | (F.size("nearest") == n_entries)).eqNullSafe(True)
            completed.append(state.filter(is_complete))
            pending = state.filter(~is_complete)
            if pending.isEmpty():
                break

        ranked = lookup_join(
            query_codes, reduce(DataFrame.union, completed), ["query"]
        ).select("query_id", F.posexplode("nearest"))
        columns = (
            "query_id",
            "pos + 1 AS rank",
            "col.id AS neighbour_id",
            "col.distance",
        )
        return materialize(ranked.selectExpr(*columns))
