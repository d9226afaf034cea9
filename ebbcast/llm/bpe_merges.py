"""Apply BPE merges to independent token sequences, lowest rank first and leftmost on ties."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np

# Tombstone for the right token of a merged pair. The merge result overwrites the left token.
REMOVED_TOKEN = -1

# Sequences up to this length use the vectorised merge, which needs up to one pass per token.
_SHORT_SEQUENCE_LENGTH = 40


class MergeRules:
    """BPE merge rules, given as (left id, right id, merged id) tuples in rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]) -> None:
        self._results = np.array([result for _, _, result in rules], np.int64)
        self._rank = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        self._no_rank = len(rules)
        sorted_pairs = [
            *sorted(self._rank.items()),
            (np.iinfo(np.int64).max, self._no_rank),
        ]
        self._pairs, self._pair_ranks = map(np.array, zip(*sorted_pairs))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], self._no_rank
        )

    def _merge_short(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge all short sequences in place, applying one merge per sequence in each pass."""
        positions = np.arange(len(tokens))
        prev_pos, next_pos = positions - 1, positions + 1
        # A priority packs the pair's rank in the high bits and its position in the low bits for ties.
        priorities = self._ranks(tokens, np.roll(tokens, -1)) << 32 | positions
        no_merge = self._no_rank << 32
        priorities[np.repeat(lengths > _SHORT_SEQUENCE_LENGTH, lengths + 1)] = no_merge
        while len(starts):
            best = np.minimum.reduceat(priorities, starts)
            starts = starts[best < no_merge]
            best = best[best < no_merge]
            pos = best & 0xFFFFFFFF
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = self._results[best >> 32], REMOVED_TOKEN
            next_pos[pos], priorities[right_pos] = next_pos[right_pos], no_merge
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                priorities[left] = (
                    self._ranks(tokens[left], tokens[right]) << 32 | positions[left]
                )

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Merge a single sequence of n tokens in O(n log n) time using a min-heap."""
        get_rank = self._rank.get
        ranks = (get_rank(left << 32 | right) for left, right in pairwise(tokens))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens)))
        while heap:
            rank, pos = heappop(heap)
            right_pos = next_pos[pos]
            if get_rank(tokens[pos] << 32 | tokens[right_pos]) != rank:
                continue
            tokens[pos], tokens[right_pos] = int(self._results[rank]), REMOVED_TOKEN
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := get_rank(tokens[left] << 32 | tokens[right])) is not None:
                    heappush(heap, (rank, left))
        return tokens

    def apply(self, tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Merge within each sequence delimited by ``ends``, marking freed slots as REMOVED_TOKEN."""
        # Append a sentinel to each sequence. The last one also bounds the first sequence, at index -1.
        padded = np.insert(tokens.astype(np.int64), ends, REMOVED_TOKEN)
        sentinels = ends + np.arange(len(ends))
        lengths = np.diff(ends, prepend=0)
        self._merge_short(padded, sentinels - lengths, lengths)
        for end, length in zip(
            sentinels[lengths > _SHORT_SEQUENCE_LENGTH],
            lengths[lengths > _SHORT_SEQUENCE_LENGTH],
        ):
            sequence = padded[end - length : end + 1]
            sequence[:] = self._merge_long(sequence.tolist())
        return np.delete(padded, sentinels)
