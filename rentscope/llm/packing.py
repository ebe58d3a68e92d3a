"""Pack documents into fixed-length sequences with Sum-of-Squares bin packing (Csirik et al., 2006).

The algorithm is online, so each task packs its partition while tokenizing and no tokens are
shuffled. A task buffers only its partially filled windows (bins), and the algorithm keeps their
number small.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentscope.llm.columns import text_of
from rentscope.llm.tokenization import Encoder, TokenizerFile

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
MIN_FILL_LENGTH = 16
MAX_OPEN_WINDOWS = 8192

_ID_BYTES = 4
_WINDOWS_PER_BATCH = 512
_PIECE_SCHEMA = """start bigint, length bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, ids binary"""


class Piece(NamedTuple):
    """A contiguous span of one document's token ids, encoded as little-endian uint32."""

    doc_id: Any
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        """Return the token slice ``[start, end)``, relative to this piece."""
        ids = self.ids[start * _ID_BYTES : end * _ID_BYTES]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


class SumOfSquaresPacker:
    """Track open windows by fill level. ``counts[h]`` is the number holding ``h`` tokens."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.n_open = capacity, 0
        self.counts = np.zeros(capacity + 1, np.int64)
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level where adding ``length`` tokens minimizes the sum of squared counts.

        Level 0 opens a new window. Empty and full windows are not counted. Ties go to the highest
        fill level.
        """
        src_counts = self.counts[: self.capacity - length + 1]
        dst_counts = self.counts[length:]
        cost_delta = 2 * (dst_counts - src_counts) + 2
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][src_counts[1:] == 0] = np.iinfo(np.int64).max
        return self.capacity - length - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a piece to a window at the best fill level, and yield the window if it is full."""
        level = self.best_level(piece.length)
        window = self._take(level) if level else []
        window.append(piece)
        yield from self._put(level + piece.length, window)

    def drain(self, min_fill_length: int | None) -> Iterator[list[Piece]]:
        """Flush all open windows, splitting the least full ones to fill gaps in the others.

        Gaps under ``min_fill_length`` tokens are left for padding. If it is None, no gap is filled.
        """
        levels = np.repeat(np.arange(self.capacity + 1), self.counts).tolist()
        windows = [self._take(level) for level in levels]
        donor = []
        donor_idx = 0
        while donor_idx < len(windows):
            window = windows.pop()
            gap = self.capacity - levels.pop()
            while (
                min_fill_length
                and gap >= min_fill_length
                and (donor or donor_idx < len(windows))
            ):
                if not donor:
                    donor = windows[donor_idx]
                    donor_idx = donor_idx + 1
                piece = donor.pop()
                if piece.length > gap:
                    donor.append(piece.part(gap, piece.length))
                window.append(piece.part(0, gap))
                gap -= window[-1].length
            yield window
        if donor:
            yield donor

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self.n_open -= 1
        return self._windows[level].pop()

    def _put(self, level: int, window: list[Piece]) -> Iterator[list[Piece]]:
        if level == self.capacity:
            yield window
        else:
            self.counts[level] += 1
            self.n_open += 1
            self._windows[level].append(window)


def fill_windows(
    documents: Iterable[Piece],
    capacity: int,
    min_fill_length: int | None,
    max_open_windows: int,
) -> Iterator[list[Piece]]:
    """Pack a stream of tokenized documents into windows of at most ``capacity`` tokens."""
    packer = SumOfSquaresPacker(capacity)
    for document in documents:
        for start in range(0, document.length, capacity):
            yield from packer.place(document.part(start, start + capacity))
        if packer.n_open >= max_open_windows:
            yield from packer.drain(min_fill_length)
    yield from packer.drain(min_fill_length)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eod_id: int
) -> Iterator[Piece]:
    eod_bytes = eod_id.to_bytes(_ID_BYTES, "little")
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for ids, offsets in encoder.encode(batch["text"]):
            ids = ids.astype("<u4", copy=False)
            bounds = offsets.tolist()
            for start, end in zip(bounds, bounds[1:]):
                yield Piece(
                    next(doc_ids),
                    end - start + 1,
                    0,
                    ids[start:end].tobytes() + eod_bytes,
                )


def _piece_rows(seq_id: int, window: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in window:
        yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, seq_id, offset, piece.ids
        offset += piece.length


def pack_documents(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int = SEQUENCE_LENGTH,
    eod_id: int = END_OF_DOCUMENT,
    min_fill_length: int | None = MIN_FILL_LENGTH,
    max_open_windows: int = MAX_OPEN_WINDOWS,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    Each document is encoded as its token ids followed by the end-of-document token ``eod_id``, and
    every token belongs to exactly one piece. ``ids`` stores them as little-endian uint32. The
    pieces of a sequence are contiguous from offset 0. Sequence ids are unique but not consecutive.

    A document longer than ``capacity`` is split into full sequences and a remainder. Otherwise,
    documents are split only when a task flushes its open windows: at the end of the partition, or
    on reaching ``max_open_windows``. Set ``min_fill_length`` to None to pad those windows instead.

    Null or blank text is encoded as just ``eod_id``. Every row is packed, including duplicates and
    rows with a null id. Rows are sorted within each partition first, so task retries are
    deterministic. Other columns are ignored, and empty input produces no pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    id_type = documents.select("doc_id").schema[0].dataType.simpleString()
    schema = StructType.fromDDL(f"doc_id {id_type}, {_PIECE_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)
    get_encoder = tokenizer.on_workers(documents.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = _tokenize_batches(batches, get_encoder(), eod_id)
        windows = enumerate(
            fill_windows(tokenized, capacity, min_fill_length, max_open_windows)
        )
        while window_batch := list(islice(windows, _WINDOWS_PER_BATCH)):
            rows = [
                row
                for seq_id, window in window_batch
                for row in _piece_rows(seq_id, window)
            ]
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    partition_prefix = F.shiftleft(F.spark_partition_id().cast("long"), 32)
    return (
        documents.select("doc_id", text_of("text").alias("text"))
        .sortWithinPartitions(F.xxhash64("doc_id", "text"), "doc_id")
        .mapInArrow(pack_partition, schema)
        .withColumn("sequence_id", partition_prefix + F.col("sequence_id"))
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id, n_tokens, ids`` and ``pieces`` sorted by offset.

    ``ids`` is padded to ``capacity`` with ``pad_id``, unless ``n_tokens`` is a power of two.
    """
    ordered = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), ordered.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(token_ids, (padded_length * _ID_BYTES).cast("int"), padding).alias(
            "ids"
        ),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
