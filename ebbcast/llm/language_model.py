"""Naive Bayes model over hashed byte trigrams for computing per-language text likelihoods."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbcast.llm.batches import Columns, map_batches, slice_batches, utf8_values
from ebbcast.sources.workspace import materialise

# The model is shipped to every task; together these limits cap its size at 64 MB.
MAX_LANGUAGES = 256
_SLOT_BITS = 16
_SLOTS = 1 << _SLOT_BITS

# Fraction of a text that may come from any language, such as names and quotations.
_FOREIGN_SHARE = 0.05

_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def _trigram_slots(text: bytes) -> np.ndarray:
    letters = b" ".join([b"", *text.translate(_LETTERS_ONLY).split(), b""])
    codes = np.frombuffer(letters, np.uint8).astype(np.uint32)
    trigrams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    return trigrams * np.uint32(0x9E3779B1) >> (32 - _SLOT_BITS)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_SLOTS, np.int64))
    for batch in slice_batches(batches, "text"):
        for lang in batch["lang"].unique().to_pylist():
            texts = pc.utf8_lower(batch["text"].filter(pc.equal(batch["lang"], lang)))
            slots = _trigram_slots(b" ".join(utf8_values(texts)))
            counts[lang] += np.bincount(slots, minlength=_SLOTS)
            _check_language_count(len(counts))
    for lang, slot_counts in counts.items():
        slots = np.flatnonzero(slot_counts)
        yield {"lang": [lang] * len(slots), "slot": slots, "count": slot_counts[slots]}


def _check_language_count(n_languages: int) -> None:
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"The labels name over {MAX_LANGUAGES} languages.")


@dataclass(frozen=True)
class LanguageModel:
    """A sorted tuple of languages and a (trigram slot, language) matrix of log-probabilities."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageModel:
        """Fit on all (text, lang) rows, untruncated. Rows lacking a lang or letters are ignored."""
        lang = F.lower(F.trim("lang"))
        labelled_docs = docs.filter(lang != "").select("text", lang.alias("lang"))
        partial_counts = map_batches(
            labelled_docs, _count_trigrams, "lang string, slot int, count bigint"
        )
        totals = materialise(
            partial_counts.groupBy("lang", "slot").agg(F.sum("count").alias("count"))
        )
        languages = sorted(
            row.lang for row in totals.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        _check_language_count(len(languages))

        arrow_totals = totals.toArrow()
        lang_idx = pc.index_in(
            arrow_totals["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts = np.zeros((_SLOTS, len(languages)))
        counts[arrow_totals["slot"].to_numpy(), lang_idx] = arrow_totals[
            "count"
        ].to_numpy()
        lang_probs = counts / counts.sum(axis=0)
        background = (lang_probs.sum(axis=1, keepdims=True) + 1 / _SLOTS) / (
            len(languages) + 1
        )
        smoothed_probs = (1 - _FOREIGN_SHARE) * lang_probs + _FOREIGN_SHARE * background
        return cls(tuple(languages), np.log(smoothed_probs).astype(np.float32))

    def log_likelihoods(self, texts: pa.Array) -> list[np.ndarray]:
        """Return a log-likelihood per text and language, or 0 for a text without letters.

        Values are relative to a uniform trigram distribution, so a text in an unknown language
        scores negative for every language. Each byte appears in three trigrams, so the sum is
        divided by three.
        """
        scores = []
        for text in utf8_values(pc.utf8_lower(texts)):
            slots, counts = np.unique(_trigram_slots(text), return_counts=True)
            scores.append(counts @ (self.log_probabilities[slots] + np.log(_SLOTS)) / 3)
        return scores
