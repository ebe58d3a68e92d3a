"""Wu-Manber multi-pattern search (Wu and Manber, 1994), with words as the alphabet."""

import numpy as np

from rentscope.llm.words import Words, combine_hashes, counts_to_offsets, expand_runs

# Number of words each cursor scans. All cursors advance together in one vectorized step.
_LANE_WORDS = 64


def _ngram_hashes(words: Words, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words at each start index."""
    return combine_hashes(words.hashes(starts + offset) for offset in range(length))


class PatternTable:
    """An index of equal-length patterns: the ``length``-word n-grams of ``source`` at ``starts``.

    ``word_ids`` holds the ``vocabulary`` ID of each word in ``source``. Patterns are deduplicated,
    so one that occurs in several source texts is stored and searched once.
    """

    def __init__(
        self,
        source: Words,
        starts: np.ndarray,
        length: int,
        vocabulary: dict[bytes, int],
        word_ids: np.ndarray,
    ) -> None:
        self.length, self._vocabulary = length, vocabulary
        self._block = min(3, (length + 1) // 2)
        self._slot_bits = min(24, (32 * len(starts) + 1024).bit_length())

        ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
        ngram_bytes = ngrams.view(f"V{ngrams.itemsize * length}").ravel()
        _, unique_idx, pattern_ids = np.unique(
            ngram_bytes, return_index=True, return_inverse=True
        )
        self._patterns = ngrams[unique_idx]
        n_texts = len(source.bounds)
        pattern_text_pairs = np.unique(pattern_ids * n_texts + source.text_of(starts))
        self._owners = pattern_text_pairs % n_texts
        self._owner_bounds = counts_to_offsets(
            np.bincount(pattern_text_pairs // n_texts)
        )

        # A block ending ``shift`` words before the end of a pattern caps its shift at that value.
        starts = starts[unique_idx]
        max_shift = min(length - self._block + 1, 255)
        self._shifts = np.full(1 << self._slot_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(source, starts + length - shift)] = shift

        keys = self._keys(source, starts)
        self._by_key = np.argsort(keys)
        self._sorted_keys = keys[self._by_key]

    def _slots(self, words: Words, ends: np.ndarray) -> np.ndarray:
        """Return the shift table slot of the block ending at each exclusive end index."""
        return _ngram_hashes(words, ends - self._block, self._block) >> (
            64 - self._slot_bits
        )

    def _keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Pack each n-gram's suffix bucket (high bits) and prefix hash (low bits) into a key."""
        prefix = _ngram_hashes(words, starts, max(self.length - self._block, 1))
        bucket = self._slots(words, starts + self.length)
        return (bucket << (64 - self._slot_bits)) | (prefix >> self._slot_bits)

    def stops(self, words: Words) -> np.ndarray:
        """Return the start indices of candidate matches: zero-shift n-grams within one text."""
        ends = np.arange(self.length, len(words) + 1, _LANE_WORDS)
        limits = np.minimum(ends + _LANE_WORDS, len(words) + 1)
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self._shifts[self._slots(words, ends)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            ends, limits = ends[ends < limits], limits[ends < limits]
        last_idx = np.concatenate(candidate_ends) - 1
        first_idx = last_idx - self.length + 1
        return first_idx[words.text_of(first_idx) == words.text_of(last_idx)]

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern ID of every match."""
        candidates = self.stops(words)
        keys = self._keys(words, candidates)
        low = np.searchsorted(self._sorted_keys, keys)
        key_idx, rank = expand_runs(
            np.searchsorted(self._sorted_keys, keys, side="right") - low
        )
        starts = candidates[key_idx]
        pattern_ids = self._by_key[low[key_idx] + rank]

        word_idx, inverse = np.unique(
            starts[:, None] + np.arange(self.length), return_inverse=True
        )
        ids = np.array(
            [self._vocabulary.get(word, -1) for word in words.spelled(word_idx)]
        )
        is_match = (
            ids[inverse.reshape(-1, self.length)] == self._patterns[pattern_ids]
        ).all(axis=1)
        return starts[is_match], pattern_ids[is_match]

    def owners(self, pattern_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each index in ``pattern_ids`` with every source text that contains the pattern."""
        idx, rank = expand_runs(
            self._owner_bounds[pattern_ids + 1] - self._owner_bounds[pattern_ids]
        )
        return idx, self._owners[self._owner_bounds[pattern_ids[idx]] + rank]


def build_pattern_tables(items: Words, window: int) -> list[PatternTable]:
    """Build tables for all ``window``-word n-grams of the items. A shorter item is one pattern.

    A table's shortest pattern limits its shifts, so each pattern length gets a separate table.
    """
    vocabulary: dict[bytes, int] = {}
    ids = [vocabulary.setdefault(word, len(vocabulary)) for word in items.spelled()]
    word_ids = np.array(ids, np.int32)
    n_words = items.counts()
    item_idx, position = expand_runs(np.maximum(n_words - window + 1, n_words > 0))
    starts = items.bounds[item_idx] + position
    lengths = np.minimum(n_words, window)[item_idx]
    return [
        PatternTable(items, starts[lengths == length], length, vocabulary, word_ids)
        for length in np.unique(lengths).tolist()
    ]
