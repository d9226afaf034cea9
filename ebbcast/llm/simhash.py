"""Near-duplicate detection that clusters SimHash fingerprints by Hamming distance.

Fingerprints are deduplicated first, so a text with millions of copies is searched only once.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbcast.llm.batches import Columns, map_slices, utf8_values
from ebbcast.llm.components import connected_components
from ebbcast.llm.hamming_trie import find_hamming_links
from ebbcast.llm.rows import KEY_TYPE, first_per_key, packed, row_key
from ebbcast.llm.skew import SaltedGroups
from ebbcast.sources.workspace import materialise

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_HASH_SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash by strict bitwise majority of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a single shingle,
    and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = [
        xxhash.xxh64_digest(shingle, _HASH_SEED) for shingle in map(b" ".join, shingles)
    ]
    bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.int32) > len(hashes) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def _fingerprint_batch(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    return {
        "fingerprint": [
            simhash(text, shingle_words) for text in utf8_values(batch["text"])
        ]
    }


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's key, fingerprint and ``root``, its group's representative fingerprint."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, got {shingle_words}.")
    fingerprints = map_slices(
        docs.select(row_key().alias("key"), "text"),
        partial(_fingerprint_batch, shingle_words=shingle_words),
        f"key {KEY_TYPE}, fingerprint bigint",
    )
    by_fingerprint = SaltedGroups(
        materialise(fingerprints), "fingerprint", spread_by="key"
    )
    distinct = materialise(by_fingerprint.agg())
    roots = connected_components(find_hamming_links(distinct, max_distance))
    linked = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    return by_fingerprint.join(linked, "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the hex fingerprint and component_id for each (doc_id, text) row.

    component_id is the smallest doc_id in the connected component, where edges link fingerprints
    within Hamming distance ``max_distance``. Texts are not truncated. Null and empty texts have
    fingerprint zero and are linked normally. Rows with null or duplicate ids are grouped by their
    own text; a group with only null ids has a null component_id. Empty input returns an empty
    result.
    """
    groups = SaltedGroups(
        _assign_groups(docs, shingle_words, max_distance), "root", spread_by="key"
    )
    return groups.with_totals(F.min("key.doc_id").alias("component_id")).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group in ``near_duplicate_groups``, preserving all input columns.

    The row with the smallest doc_id is kept, with nulls ordered last.
    """
    first_key = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key")).alias("key")
    keys_to_keep = (
        _assign_groups(docs, shingle_words, max_distance).groupBy("root").agg(first_key)
    )
    # Match the join key types exactly so that first_per_key can reuse the join's partitioning.
    rows = packed(docs, key=row_key().cast(KEY_TYPE)).join(
        keys_to_keep, "key", "left_semi"
    )
    return first_per_key(rows, "key").select("row.*")
