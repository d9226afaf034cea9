"""Substring deduplication: remove long passages that already appear in an earlier document.

Recompression assigns each window of words a high-level symbol as its anchor. Consecutive windows
with the same anchor form a span, and only spans are shuffled, about one per fifteen words.

1. Spans whose anchor occurs in multiple documents are duplicate candidates.
2. A span that appears verbatim in an earlier document is marked as a duplicate in full.
3. Where different spans still share an anchor, such as at the ends of a copied passage, their
   windows are compared individually.

Anchors only generate candidates. Every duplicate is verified by a SHA-256 digest of its words. All
comparisons are group-by minimums, so even a passage in a third of the documents needs no pairwise
comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbcast.llm.batches import Columns, map_slices, find_run_starts, utf8_values
from ebbcast.llm.recompression import compute_window_anchors
from ebbcast.llm.skew import SaltedGroups
from ebbcast.sources.workspace import materialise

WINDOW_WORDS = 50

# With 96-bit digests, the collision probability across 1e12 passages is below 1e-5.
_DIGEST_BYTES = 12

# Word offsets are 0-based and ``end`` is exclusive. ``variant`` distinguishes texts sharing an id.
_PASSAGE_SCHEMA = "doc_id bigint, variant int, start int, end int, digest binary"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed array<struct<start int, end int>>, text string"
)


class _WordBatch:
    """A batch of texts flattened into one word list, with per-text offsets."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self._keys = batch["key"]
        self.words: list[bytes] = []
        offsets = [0]
        for text in utf8_values(batch["text"]):
            self.words += text.split()
            offsets.append(len(self.words))
        self.text_starts = np.array(offsets[:-1])
        self.text_ends = np.array(offsets[1:])

    def passages(
        self, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Columns:
        """Build passage rows from batch-level word ranges, each within its corresponding text."""
        joined = b" ".join([b"", *self.words, b""])
        space_offsets = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
        ranges = zip(space_offsets[starts].tolist(), space_offsets[ends].tolist())
        keys = self._keys.take(text_indices)
        return {
            "doc_id": keys.field("doc_id"),
            "variant": keys.field("variant"),
            "start": starts - self.text_starts[text_indices],
            "end": ends - self.text_starts[text_indices],
            "digest": [
                hashlib.sha256(joined[a:b]).digest()[:_DIGEST_BYTES] for a, b in ranges
            ],
        }


def _extract_anchor_spans(batch: pa.RecordBatch, window: int) -> Columns:
    """Recompress the texts and group consecutive windows with the same anchor into spans."""
    corpus = _WordBatch(batch)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, corpus.words), np.uint64, len(corpus.words)
    )
    anchors = compute_window_anchors(hashes, window)
    text_indices = np.repeat(
        np.arange(len(batch)), corpus.text_ends - corpus.text_starts
    )
    valid_starts = np.flatnonzero(
        text_indices[: len(anchors)] == text_indices[window - 1 :]
    )
    run_starts = find_run_starts(anchors[valid_starts], text_indices[valid_starts])
    starts = valid_starts[run_starts]
    n_windows = np.diff(run_starts, append=len(valid_starts))
    passages = corpus.passages(
        text_indices[starts], starts, starts + n_windows + window - 1
    )
    return {**passages, "anchor": anchors[starts].view(np.int64)}


def _extract_windows(batch: pa.RecordBatch, window: int) -> Columns:
    """Expand each text's ``spans`` into one passage row per window."""
    corpus = _WordBatch(batch)
    spans = batch["spans"].flatten()
    begin = spans.field("start").to_numpy()
    end = spans.field("end").to_numpy()
    counts = end - begin - window + 1
    span_text_indices = np.repeat(
        np.arange(len(batch)), batch["spans"].value_lengths().to_numpy()
    )
    text_indices = np.repeat(span_text_indices, counts)
    offsets = np.arange(len(text_indices)) + np.repeat(
        begin - (np.cumsum(counts) - counts), counts
    )
    starts = corpus.text_starts[text_indices] + offsets
    return corpus.passages(text_indices, starts, starts + window)


def _merge_spans(spans: list[dict[str, int]]) -> Iterator[tuple[int, int]]:
    """Merge overlapping or adjacent spans into disjoint ranges. The input must be sorted."""
    start, end = spans[0]["start"], spans[0]["end"]
    for span in spans:
        if span["start"] > end:
            yield start, end
            start = span["start"]
        end = max(end, span["end"])
    yield start, end


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    rows = []
    for text, spans in zip(utf8_values(batch["text"]), batch["spans"].to_pylist()):
        words = text.split()
        removed = list(_merge_spans(spans)) if spans else []
        n_words = len(words)
        for start, end in reversed(removed):
            del words[start:end]
        rows.append((n_words, n_words - len(words), removed, b" ".join(words)))
    columns = dict(zip(("n_words", "n_removed", "removed", "text"), zip(*rows)))
    return {"doc_id": batch["key"].field("doc_id"), **columns}


def _filter_shared_anchors(anchor_spans: DataFrame) -> DataFrame:
    """Keep the spans whose anchor occurs in more than one document."""
    by_anchor = SaltedGroups(anchor_spans, "anchor", spread_by="doc_id")
    anchors = by_anchor.agg((F.min("doc_id") < F.max("doc_id")).alias("is_shared"))
    return by_anchor.join(anchors.filter("is_shared"), "left_semi")


def _mark_repeats(passages: DataFrame) -> DataFrame:
    """Add ``is_repeat``: whether the same passage occurs in a document with a smaller id."""
    by_digest = SaltedGroups(passages, "digest", spread_by="doc_id")
    id_ranges = by_digest.agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    return (
        by_digest.join(id_ranges.filter("first_id < last_id"), "left")
        .withColumn("is_repeat", F.col("doc_id") > F.coalesce("first_id", "doc_id"))
        .drop("digest", "first_id", "last_id")
    )


def _collect_spans_by_text(passages: DataFrame) -> DataFrame:
    """Collect each text's distinct spans into a sorted array, bounded in size by the text length."""
    spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    return passages.groupBy(F.struct("doc_id", "variant").alias("key")).agg(spans)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from each (doc_id, text) row every word window that occurs under a smaller doc_id.

    Windows are matched against the original input, before any removal. Returns doc_id, n_words,
    n_removed, the ``removed`` word ranges, and the remaining words joined by single spaces as
    ``text``.

    Texts are not truncated. A null or empty text has no words. Rows sharing an id, including exact
    duplicates, are not deduplicated against each other, and each produces its own output row. Rows
    with a null id are excluded from matching and keep all their words. Empty input returns an empty
    result.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}.")
    key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.hash("text").alias("variant")
    )
    texts = docs.select(key.alias("key"), "text")

    anchor_spans = map_slices(
        texts.filter(F.isnotnull("key.doc_id")),
        partial(_extract_anchor_spans, window=window),
        f"{_PASSAGE_SCHEMA}, anchor bigint",
    )
    candidate_spans = materialise(_filter_shared_anchors(materialise(anchor_spans)))
    marked_spans = materialise(_mark_repeats(candidate_spans))

    unresolved_spans = _filter_shared_anchors(marked_spans.filter(~F.col("is_repeat")))
    windows = map_slices(
        texts.join(materialise(_collect_spans_by_text(unresolved_spans)), "key"),
        partial(_extract_windows, window=window),
        _PASSAGE_SCHEMA,
    )
    # Keep both joins with ``texts`` in one query plan so that they reuse its shuffle exchange.
    marked_passages = marked_spans.drop("anchor").unionByName(_mark_repeats(windows))
    repeats = _collect_spans_by_text(marked_passages.filter("is_repeat"))
    return map_slices(texts.join(repeats, "key", "left"), _remove_spans, _RESULT_SCHEMA)
