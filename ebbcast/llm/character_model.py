"""A character-level 6-gram language model, fitted on exact counts over the words of the corpus."""

from __future__ import annotations

import string
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbcast.llm.batches import Columns, map_batches, mix64, slice_batches

# A context packs the last five characters into one integer, most recent in the lowest bits. Latin
# characters keep their code point, and other scripts map to the upper half of the code range.
_CONTEXT_LENGTH = 5
_CODE_BITS = 10
_HALF_CODE_RANGE = 1 << _CODE_BITS - 1
BOUNDARY = ord(" ")
WORD_START = sum(BOUNDARY << (_CODE_BITS * pos) for pos in range(_CONTEXT_LENGTH))

# An n-gram is a context followed by a symbol. For each context length from zero to the maximum, two
# masks extract the context key and the context-plus-symbol key. No code is 0, so keys never collide.
_MASKS = [
    (1 << _CODE_BITS * (length + 1)) - lowest_bit
    for length in range(_CONTEXT_LENGTH + 1)
    for lowest_bit in (1 << _CODE_BITS, 1)
]

# Interpolation weight of a context against shorter ones, and the probability of an unseen character.
_CONTEXT_WEIGHT = 0.85
_UNSEEN_PROBABILITY = 1e-4
# Number of distinct words a task buffers before flushing their n-gram counts.
_MAX_BUFFERED_WORDS = 200_000


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text`` as a uint64 array."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def normalise_text(text: str | None) -> str:
    """Apply NFKC to normalise styled and full-width letters, then lowercase. Treat null as empty."""
    return unicodedata.normalize("NFKC", text or "").lower()


def _append_symbols(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return contexts << _CODE_BITS | np.minimum(
        symbols, symbols & (_HALF_CODE_RANGE - 1) | _HALF_CODE_RANGE
    )


def advance_contexts(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Advance each context by one symbol, resetting it to WORD_START at a word boundary."""
    next_contexts = _append_symbols(contexts, symbols) & (
        (1 << _CODE_BITS * _CONTEXT_LENGTH) - 1
    )
    return np.where(symbols == BOUNDARY, np.uint64(WORD_START), next_contexts)


def _count_ngrams(word_counts: Counter) -> Columns:
    """Count the n-grams of words that are alphabetic after trimming surrounding punctuation."""
    words = pc.utf8_trim(
        pa.array(list(word_counts), pa.large_string()), string.punctuation
    )
    word_table = pa.table(
        {"word": words, "count": np.fromiter(word_counts.values(), np.int64)}
    )
    alphabetic = word_table.filter(pc.utf8_is_alpha(words))
    padding = " " * (_CONTEXT_LENGTH + 1)
    codes = to_code_points(padding.join(["", *alphabetic["word"].to_pylist(), ""]))
    weights = np.repeat(
        alphabetic["count"],
        pc.utf8_length(alphabetic["word"]).to_numpy() + len(padding),
    )
    offsets = np.flatnonzero(
        (codes[_CONTEXT_LENGTH:-1] != BOUNDARY) | (codes[len(padding) :] != BOUNDARY)
    )
    ngrams = reduce(
        _append_symbols,
        (codes[offsets + shift + 1] for shift in range(len(padding))),
        0,
    )
    ngram_ids, unique_ngrams = pd.factorize(ngrams)
    counts = np.bincount(ngram_ids, weights[offsets]).astype(np.int64)
    return {"gram": unique_ngrams.view(np.int64), "count": counts}


def _count_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    word_counts = Counter()
    for batch in slice_batches(batches, "text"):
        for text in batch["text"].to_pylist():
            word_counts.update(normalise_text(text).split())
        if len(word_counts) >= _MAX_BUFFERED_WORDS:
            yield _count_ngrams(word_counts)
            word_counts.clear()
    yield _count_ngrams(word_counts)


@dataclass(frozen=True)
class CharacterModel:
    """Counts of every context of up to five characters, and of each character that follows it.

    ``keys`` are hashed for faster lookups. ``counts`` has an extra trailing 0, which serves as the
    count of any unseen key.
    """

    keys: pd.Index
    counts: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> CharacterModel:
        """Fit the model on all alphabetic words in the ``text`` column."""
        total_count = F.sum("count").alias("count")
        ngram_keys = F.array(*(F.col("gram").bitwiseAND(mask) for mask in _MASKS))
        key_counts = (
            map_batches(
                docs.select("text"), _count_characters, "gram bigint, count bigint"
            )
            .groupBy("gram")
            .agg(total_count)
            .select(F.explode(ngram_keys).alias("key"), "count")
            .groupBy("key")
            .agg(total_count)
            .toArrow()
        )
        keys = mix64(key_counts["key"].to_numpy().view(np.uint64))
        return cls(pd.Index(keys), np.append(key_counts["count"].to_numpy(), 0))

    def costs(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's negative log-probability, interpolated across context lengths."""
        ngram_ids, ngrams = pd.factorize(_append_symbols(contexts, symbols))
        keys = mix64(np.array(_MASKS, np.uint64).reshape(-1, 2, 1) & ngrams)
        probs = np.full(len(ngrams), _UNSEEN_PROBABILITY)
        for context_counts, ngram_counts in self.counts[
            self.keys.get_indexer(keys.ravel())
        ].reshape(keys.shape):
            probs += (
                (context_counts > 0)
                * _CONTEXT_WEIGHT
                * (ngram_counts / np.maximum(context_counts, 1) - probs)
            )
        return -np.log(probs)[ngram_ids]

    def ending_costs(self, words: Sequence[str]) -> np.ndarray:
        """Return the cost of a word boundary after each word."""
        suffixes = pc.utf8_slice_codeunits(
            pa.array(words, pa.string()), -_CONTEXT_LENGTH
        )
        codes = to_code_points(
            "".join(
                pc.utf8_lpad(suffixes, _CONTEXT_LENGTH).to_numpy(zero_copy_only=False)
            )
        )
        contexts = reduce(_append_symbols, codes.reshape(-1, _CONTEXT_LENGTH).T, 0)
        return self.costs(contexts, np.full(len(words), BOUNDARY, np.uint64))
