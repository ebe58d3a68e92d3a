"""Word splitting and hashing of Arrow text columns in NumPy, without a Python object per word."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are processed in blocks of about this size so the arrays fit in the CPU cache.
BLOCK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_classes(*patterns: bytes) -> bytes:
    """Map each byte value to the 1-based index of its first matching pattern, or 0 if none."""

    def classify_byte(value: int) -> int:
        matching = (
            n
            for n, pattern in enumerate(patterns, 1)
            if re.match(pattern, bytes([value]))
        )
        return next(matching, 0)

    return bytes(map(classify_byte, range(256)))


# All bytes of a non-ASCII character are above 0x7F, so these patterns never split a character.
NOT_SPACE = rb"[^\x20\x09-\x0D]"
LETTER_OR_DIGIT = rb"[0-9A-Za-z\x80-\xFF]"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(hashes: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash arrays, one per sequence position, into a single hash per sequence."""
    acc, *rest = hashes
    for next_hashes in rest:
        acc = (acc ^ (acc >> 29)) * np.uint64(0x9E3779B97F4A7C15) + next_hashes
    return mix64(acc)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


def list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield blocks of complete texts as UTF-8 bytes and per-text offsets.

    Nulls are treated as empty strings. An empty column yields one empty block.
    """
    column = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        yield b"", np.zeros(1, np.int64)
        return
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    start = 0
    while start < len(column):
        end = min(
            int(np.searchsorted(offsets, offsets[start] + block_bytes)), len(column)
        )
        block = data[offsets[start] : offsets[end]].to_pybytes()
        yield block, offsets[start : end + 1] - offsets[start]
        start = end


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has words ``bounds[t]:bounds[t+1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls,
        data: bytes,
        offsets: np.ndarray,
        classes: bytes,
        split_at: np.ndarray | None = None,
    ) -> "Words":
        """Split texts into runs of the same nonzero byte class, also breaking at ``split_at``."""
        class_ids = np.frombuffer(data.translate(classes), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[offsets] = True
        if split_at is not None:
            is_boundary[split_at] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = np.flatnonzero(class_ids[boundaries[:-1]])
        starts = boundaries[runs]
        # The padding lets ``hashes`` read eight bytes from any position.
        return cls(
            data + bytes(8),
            starts,
            boundaries[runs + 1],
            np.searchsorted(starts, offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each selected word."""
        return np.searchsorted(self.bounds, indices, side="right") - 1

    def spelled(self, indices: np.ndarray | slice = slice(None)) -> list[bytes]:
        """Return the selected words as byte strings."""
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.data[start:end] for start, end in spans]

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each selected word."""
        starts = self.starts[indices]
        lengths = self.ends[indices] - starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_extra_chunks = (lengths[long_words] - 1) // 8
            run_idx, position = expand_runs(n_extra_chunks)
            word_idx = long_words[run_idx]
            offsets = 8 * (position + 1)
            chunk_sizes = np.minimum(lengths[word_idx] - offsets, 8)
            chunks = mix64(
                uint64_view[starts[word_idx] + offsets] & _LOW_BYTE_MASKS[chunk_sizes]
            )
            salted = mix64(chunks + offsets.view(np.uint64))
            hashes[long_words] += np.add.reduceat(
                salted, counts_to_offsets(n_extra_chunks)[:-1]
            )
        return hashes
