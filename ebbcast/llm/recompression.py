"""Recompression of word sequences, so that identical passages share their interior symbols.

Each round first replaces every run of a repeated symbol with a new symbol, then does the same for
every pair of a "left" and a "right" symbol (Jeż, "Recompression", 2016). A new symbol's id is a
hash of the symbols it replaces, and its side is derived from that id. All tasks therefore assign
the same ids without a shared dictionary.

Every symbol also tracks its context: the range of words that determines whether it is formed. If
the context lies inside a window, the symbol appears at the same offset in every occurrence of that
window, regardless of the surrounding words. Texts can therefore be concatenated or split into
overlapping chunks before recompression.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from ebbcast.llm.batches import find_run_starts, mix64

# Number of adjacent symbols hashed into one anchor, to make false matches rare.
_ANCHOR_SYMBOLS = 4
_PIECE_WINDOWS = 1 << 18
_NO_POSITION = np.int32(1 << 30)


class Level(NamedTuple):
    """A sequence of symbols. Symbol i depends on the words from ``first[i]`` to ``last[i]``."""

    names: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def of_words(cls, word_hashes: np.ndarray) -> Level:
        """Build the base level, where each word is a symbol that depends only on itself."""
        positions = np.arange(len(word_hashes), dtype=np.int32)
        return cls(word_hashes, positions, positions)

    def _next(
        self, symbols: np.ndarray, leftmost: np.ndarray, rightmost: np.ndarray
    ) -> Level:
        """Build the next level from ranges of current symbols, which may extend past either end."""
        first = np.append(-_NO_POSITION, self.first)
        last = np.append(self.last, _NO_POSITION)
        return Level(symbols, first[leftmost + 1], last[rightmost])

    def with_runs_named(self) -> Level:
        """Collapse each run of equal symbols. A run's length depends on both of its neighbours."""
        starts = find_run_starts(self.names)
        ends = np.append(starts[1:], len(self.names))
        symbols = self.names[starts]
        lengths = (ends - starts).astype(np.uint64)
        runs = np.flatnonzero(lengths > 1)
        symbols[runs] = _hash_pair(symbols[runs], lengths[runs])
        return self._next(symbols, starts - 1, ends)

    def with_pairs_named(self, round_no: int) -> Level:
        """Merge each adjacent (left, right) pair into one symbol.

        An unpaired left symbol depends on its successor, and a right one on its predecessor.
        """
        is_right = (self.names >> round_no) & 1 == 1
        is_pair_start = np.append(~is_right[:-1] & is_right[1:], False)
        starts = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
        symbols = self.names.copy()
        pairs = np.flatnonzero(is_pair_start)
        symbols[pairs] = _hash_pair(symbols[pairs], symbols[pairs + 1])
        leftmost = starts - is_right[starts]
        return self._next(symbols[starts], leftmost, leftmost + 1)

    def in_groups(self, size: int) -> Level:
        """Hash each overlapping n-gram of ``size`` symbols into one symbol."""
        count = max(len(self.names) - size + 1, 0)
        symbols = self.names[:count]
        for shift in range(1, size):
            symbols = _hash_pair(symbols, self.names[shift : shift + count])
        return Level(symbols, self.first[:count], self.last[size - 1 :])


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _compute_n_rounds(window: int) -> int:
    """Return the number of rounds after which an anchor's context spans about half a window.

    Each round makes symbols a third longer and widens the context by three symbols.
    """
    return max(0, math.floor(math.log((window / 2 + 9) / (_ANCHOR_SYMBOLS + 9), 4 / 3)))


def _compute_chunk_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    levels = [Level.of_words(word_hashes)]
    for round_no in range(_compute_n_rounds(window)):
        levels.append(levels[-1].with_runs_named().with_pairs_named(round_no))
    anchors = np.empty(len(word_hashes) - window + 1, np.uint64)
    starts = np.arange(len(anchors), dtype=np.int32)
    while len(starts):
        symbols, first, last = levels.pop().in_groups(min(_ANCHOR_SYMBOLS, window))
        begin = np.searchsorted(first, starts)
        end = np.searchsorted(last, starts + window)
        found = begin < end
        ranges = np.column_stack([begin[found], end[found]]).ravel()
        anchors[starts[found]] = np.minimum.reduceat(
            np.append(symbols, np.uint64(0)), ranges
        )[::2]
        starts = starts[~found]
    return anchors


def compute_window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return one anchor symbol per sliding window, determined only by the words in that window.

    The anchor is the minimum symbol id whose context fits inside the window, taken from the highest
    level that has one. Identical windows always share an anchor, and adjacent windows usually do.
    """
    chunks = [
        _compute_chunk_anchors(
            word_hashes[start : start + _PIECE_WINDOWS + window - 1], window
        )
        for start in range(0, len(word_hashes) - window + 1, _PIECE_WINDOWS)
    ]
    return np.concatenate(chunks) if chunks else np.empty(0, np.uint64)
