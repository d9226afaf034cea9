"""Restore words obfuscated with leetspeak, spacing or repeated letters.

The input is modelled as the output of a noisy channel. Each character can decode to itself, a
lookalike letter, a word boundary or the empty symbol, and each candidate has a cost. Viterbi
decoding finds the path through this lattice that minimises the sum of channel and character model
costs. Decoding is vectorised across the lattices of many words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import compress, count, pairwise

import numpy as np

from ebbcast.llm.batches import find_run_starts
from ebbcast.llm.character_model import (
    BOUNDARY,
    WORD_START,
    CharacterModel,
    advance_contexts,
    to_code_points,
    normalise_text,
)

# Leetspeak digits and symbols, mapped to the letters they can replace.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Cyrillic and Greek letters, mapped to the Latin letters they resemble in lower or upper case.
HOMOGLYPHS = dict(zip("авекмнорстухѕіј", "abekmhopctyxsij")) | dict(
    zip("αεικορτυ", "aeikoptu")
)

# An asterisk can mask any vowel.
_MASK_CHAR = "*"
_MASKABLE_LETTERS = "aeiou"

# Separator for spans that share a lattice: a no-break space, which never occurs in normalised text.
_GAP = "\xa0"

# Channel costs, as negative log-probabilities.
_LOOKALIKE_COST = 2.0
_MASKED_COST = 3.0
_BOUNDARY_COST = 4.0
_FILLER_COST = 5.0
_SPACER_COST = 0.2
_REAL_SPACE_COST = 1.7
_SPLIT_COST = 6.0
_DOUBLED_CHAR_COST = 7.0
_ELONGATION_COST = 1.5
# Within a word, a digit is much less likely than punctuation to be a boundary or filler.
_DIGIT_PENALTY = 4.0

# Prune paths whose cost exceeds that of their span's best path by more than this.
BEAM_THRESHOLD = 14.0

_EMPTY_SYMBOL = 0
_CACHE_SIZE = 300_000
_LATTICE_BATCH_SIZE = 4096
_LATTICE_LENGTH = 64

# A span is either three or more space-separated characters, or one word without its surrounding
# punctuation. Anything beyond 64 characters (32 if space-separated) continues in the next lattice.
_DECODABLE_CHAR = rf"[\w{re.escape(''.join(LOOKALIKES))}]"
_SPAN = re.compile(
    rf"{_DECODABLE_CHAR}(?:(?:\s{{1,3}}{_DECODABLE_CHAR}){{2,31}}(?!\w)|\S{{0,62}}{_DECODABLE_CHAR})?"
)
_REPEAT = re.compile(r"(.)\1")
_MIXED_SCRIPTS = re.compile("[a-z][{0}]|[{0}][a-z]".format("".join(HOMOGLYPHS)))


def get_candidate_symbols(
    character: str, is_repeat: bool, is_in_long_run: bool, is_alternating: bool
) -> list[tuple[int, float]]:
    """Return a character's candidate decodings as (code point, cost) pairs, with 0 for deletion.

    ``is_alternating`` means it also occurs two positions before or after, like the dots in "w.o.r.d".
    """
    if character.isalpha():
        candidates = [(ord(character), 0.0)]
        if character in HOMOGLYPHS:
            candidates.append((ord(HOMOGLYPHS[character]), _LOOKALIKE_COST))
        if is_repeat:
            candidates.append(
                (
                    _EMPTY_SYMBOL,
                    _ELONGATION_COST if is_in_long_run else _DOUBLED_CHAR_COST,
                )
            )
        return candidates
    if character == _GAP:
        return [(BOUNDARY, 0.0), (_EMPTY_SYMBOL, _SPLIT_COST)]
    if character.isspace():
        return [(BOUNDARY, _REAL_SPACE_COST), (_EMPTY_SYMBOL, _SPACER_COST)]
    letters = [
        (ord(letter), _LOOKALIKE_COST) for letter in LOOKALIKES.get(character, "")
    ]
    penalty = _DIGIT_PENALTY * character.isdigit()
    if is_alternating and not letters:
        deletion_cost = _SPACER_COST
    else:
        deletion_cost = _ELONGATION_COST if is_repeat else _FILLER_COST + penalty
    if character == _MASK_CHAR and not is_in_long_run:
        letters = [(ord(letter), _MASKED_COST) for letter in _MASKABLE_LETTERS]
    return [
        *letters,
        (BOUNDARY, _BOUNDARY_COST + penalty),
        (_EMPTY_SYMBOL, deletion_cost),
    ]


class _Lattices:
    """Candidate decodings for every character in a batch of spans, stored in flat arrays."""

    def __init__(self, spans: Sequence[str]) -> None:
        self.lengths = np.array([len(span) for span in spans])
        self._starts = np.cumsum(self.lengths) - self.lengths
        codes = to_code_points("".join(spans)).astype(np.int64)
        # Include the span index in the key so that characters never match across spans.
        char_keys = np.repeat(np.arange(len(spans)), self.lengths) << 32 | codes
        run_lengths = np.diff(find_run_starts(char_keys), append=len(codes))
        padded = np.pad(char_keys, 2, constant_values=-1)
        is_repeat = char_keys == padded[1:-3]
        is_in_long_run = np.repeat(run_lengths > 2, run_lengths)
        is_alternating = (char_keys == padded[:-4]) | (char_keys == padded[4:])
        kinds = 8 * codes + 4 * is_repeat + 2 * is_in_long_run + is_alternating
        unique_kinds, self._kind = np.unique(kinds, return_inverse=True)
        arcs = [
            get_candidate_symbols(
                chr(kind // 8), kind & 4 > 0, kind & 2 > 0, kind & 1 > 0
            )
            for kind in unique_kinds.tolist()
        ]
        self._n_arcs = np.array([len(candidates) for candidates in arcs])
        self._first_arc = np.cumsum(self._n_arcs) - self._n_arcs
        self._symbols = np.array(
            [symbol for candidates in arcs for symbol, _ in candidates], np.uint64
        )
        self._costs = np.array([cost for candidates in arcs for _, cost in candidates])

    def arcs(
        self, span: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the path index, symbol and cost of every outgoing arc, given each path's span."""
        kind = self._kind[self._starts[span] + step]
        n_arcs = self._n_arcs[kind]
        path = np.repeat(np.arange(len(span)), n_arcs)
        arc = (
            np.arange(len(path))
            + (self._first_arc[kind] - (np.cumsum(n_arcs) - n_arcs))[path]
        )
        return path, self._symbols[arc], self._costs[arc]


def _emit(
    model: CharacterModel, context: np.ndarray, symbol: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next contexts and model costs. Empty symbols and repeated boundaries cost 0."""
    emitted = np.flatnonzero(
        (symbol != _EMPTY_SYMBOL) & ((symbol != BOUNDARY) | (context != WORD_START))
    )
    next_context = context.copy()
    costs = np.zeros(len(symbol))
    next_context[emitted] = advance_contexts(context[emitted], symbol[emitted])
    costs[emitted] = model.costs(context[emitted], symbol[emitted])
    return next_context, costs


def _prune_paths(
    span: np.ndarray, context: np.ndarray, cost: np.ndarray, beam: float
) -> np.ndarray:
    """Return the index of the best in-beam path per (span, context). Paths must be sorted by span."""
    span_starts = find_run_starts(span)
    best_cost = np.repeat(
        np.minimum.reduceat(cost, span_starts), np.diff(span_starts, append=len(span))
    )
    in_beam = np.flatnonzero(cost <= best_cost + beam)
    ranked = in_beam[np.lexsort((cost[in_beam], context[in_beam], span[in_beam]))]
    return ranked[find_run_starts(span[ranked], context[ranked])]


def viterbi_decode(
    model: CharacterModel, spans: Sequence[str], beam: float = BEAM_THRESHOLD
) -> list[str]:
    """Return the most likely decoding of each non-empty span, as words joined by single spaces."""
    lattices = _Lattices(spans)
    span = np.arange(len(spans))
    cost = np.zeros(len(spans))
    context = np.full(len(spans), WORD_START, np.uint64)
    active = span
    backpointers = []
    best_state = np.zeros(len(spans), np.int64)
    for step in range(lattices.lengths.max()):
        path, symbol, channel_cost = lattices.arcs(span, step)
        context, model_cost = _emit(model, context[path], symbol)
        span = span[path]
        cost = cost[path] + channel_cost + model_cost
        # The final boundary moves all of a span's paths to one context, so pruning keeps only the best.
        end_symbol = np.where(
            lattices.lengths[span] == step + 1, BOUNDARY, _EMPTY_SYMBOL
        ).astype(np.uint64)
        context, model_cost = _emit(model, context, end_symbol)
        cost += model_cost

        survivors = _prune_paths(span, context, cost, beam)
        backpointers.append((active[path[survivors]], symbol[survivors]))
        is_done = end_symbol[survivors] != _EMPTY_SYMBOL
        best_state[span[survivors[is_done]]] = np.flatnonzero(is_done)
        active = np.flatnonzero(~is_done)
        span = span[survivors[active]]
        context = context[survivors[active]]
        cost = cost[survivors[active]]

    decoded = np.zeros((len(spans), len(backpointers)), np.uint32)
    for step, (prev_state, symbol) in reversed(list(enumerate(backpointers))):
        active_spans = np.flatnonzero(lattices.lengths > step)
        decoded[active_spans, step] = symbol[best_state[active_spans]]
        best_state[active_spans] = prev_state[best_state[active_spans]]
    text = decoded[decoded != _EMPTY_SYMBOL].tobytes().decode("utf-32-le")
    ends = np.cumsum(np.count_nonzero(decoded, axis=1)).tolist()
    return [" ".join(text[start:end].split()) for start, end in pairwise([0, *ends])]


class Deobfuscator:
    """Deobfuscates whole texts, using a bounded cache to avoid decoding the same span repeatedly."""

    def __init__(self, model: CharacterModel) -> None:
        self._model = model
        self._known: dict[str, str] = {}
        self._unfinished: set[str] = set()

    def _learn(self, spans: Iterable[str]) -> None:
        ambiguous_spans = []
        for span in spans:
            is_plain = span.isalpha() and not _REPEAT.search(span)
            if is_plain and (span.isascii() or not _MIXED_SCRIPTS.search(span)):
                self._known[span] = span
            else:
                ambiguous_spans.append(span)
        ambiguous_spans.sort(key=len)
        for start in range(0, len(ambiguous_spans), _LATTICE_BATCH_SIZE):
            batch = ambiguous_spans[start : start + _LATTICE_BATCH_SIZE]
            self._known.update(zip(batch, viterbi_decode(self._model, batch)))

    def _note_unfinished(self, spans: Sequence[str]) -> None:
        """Record the spans that are more likely to end mid-word than at a word boundary."""
        last_words = [self._known[span].rpartition(" ")[2] for span in spans]
        for i in np.flatnonzero(
            self._model.ending_costs(last_words) > _SPLIT_COST
        ).tolist():
            if last_words[i]:
                self._unfinished.add(spans[i])

    def _bridge(self, spans: list[str]) -> list[str]:
        """Merge each unfinished span into the next one in place, and return the merged spans."""
        merged_indices = []
        for i in list(
            compress(count(), map(self._unfinished.__contains__, spans[:-1]))
        ):
            if len(spans[i]) < _LATTICE_LENGTH:
                spans[i : i + 2] = "", spans[i] + _GAP + spans[i + 1]
                merged_indices.append(i + 1)
        return [spans[i] for i in merged_indices if spans[i]]

    def restore(self, texts: Sequence[str | None]) -> list[str]:
        """Deobfuscate each text into lowercase alphabetic words joined by single spaces."""
        if len(self._known) > _CACHE_SIZE:
            self._known.clear()
            self._unfinished.clear()
        spans_by_text = [_SPAN.findall(normalise_text(text)) for text in texts]
        uncached_spans = list(set().union(*spans_by_text).difference(self._known))
        self._learn(uncached_spans)
        self._note_unfinished(uncached_spans)
        self._learn(
            set().union(*map(self._bridge, spans_by_text)).difference(self._known)
        )
        return [
            " ".join(filter(None, map(self._known.get, spans)))
            for spans in spans_by_text
        ]
