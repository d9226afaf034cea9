"""Exact deduplication that avoids shuffling the most frequently duplicated texts.

A Misra-Gries summary finds candidate heavy hitters among the digests. Their exact counts and the
ids to keep are then computed and broadcast, so their rows are resolved map-side. Only the remaining
digests, none of which is a hot key, are shuffled. No Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbcast.llm.columns import coalesce_empty
from ebbcast.llm.rows import first_per_key, packed
from ebbcast.llm.skew import SaltedGroups
from ebbcast.sources.workspace import materialise

# Size of the Misra-Gries summary, which also caps the number of broadcast rows.
DEFAULT_COUNTERS = 1024
_BLOCK_ROWS = 65_536


def _text_digest() -> Column:
    return F.unhex(F.sha2(coalesce_empty("text"), 256))


def _keep_id_and_size_aggs() -> list[Column]:
    return [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")]


def misra_gries(
    df: DataFrame, item_col: str, counters: int, block_rows: int = _BLOCK_ROWS
) -> DataFrame:
    """Return up to ``counters`` values of ``item_col`` as candidate heavy hitters.

    The result includes every value that occurs in more than 1/(counters + 1) of the rows.

    This is the mergeable form of the summary (Agarwal et al., "Mergeable Summaries", 2012). In each
    block of consecutive rows, all counts are decremented until at most ``counters`` remain positive.
    The counters are then summed across blocks. ``at_least`` is a lower bound on the true count.
    """
    block_id = F.floor(F.monotonically_increasing_id() / block_rows)
    blocks = df.select(item_col, block_id.alias("block")).repartition("block")
    block_window = (
        Window.partitionBy("block")
        .orderBy(F.desc("count"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = F.coalesce(
        F.nth_value("count", counters + 1).over(block_window), F.lit(0)
    )
    return (
        blocks.groupBy("block", item_col)
        .count()
        .select(item_col, (F.col("count") - decrement).alias("counter"))
        .filter("counter > 0")
        .groupBy(item_col)
        .agg(F.sum("counter").alias("at_least"))
        .orderBy(F.desc("at_least"), item_col)
        .limit(counters)
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialise(docs.select("doc_id", _text_digest().alias("digest")))


def _find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return keep_id and the exact group_size of each digest in over 1/(counters + 1) of the rows.

    The summary counts 64-bit hashes of the digests, since a collision can only add false positives.
    """
    hashed = digests.withColumn("tag", F.xxhash64("digest"))
    candidates = F.broadcast(misra_gries(hashed, "tag", counters))
    groups = hashed.join(candidates, "tag", "left_semi").groupBy("digest")
    is_heavy_hitter = F.col("group_size") > digests.count() / (counters + 1)
    return F.broadcast(
        materialise(groups.agg(*_keep_id_and_size_aggs()).filter(is_heavy_hitter))
    )


def mark_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Label each (doc_id, text) row with the id to keep among the rows with identical text.

    Returns doc_id, keep_id, group_size, kept and text_sha256. The largest doc_id is kept, and null
    ids rank last. Texts of any length are compared in full without normalisation, and null text is
    treated as empty. Rows with the same id and text all count towards group_size and get the same
    ``kept`` flag. Empty input produces an empty result.
    """
    digests = _compute_digests(docs)
    heavy_hitters = _find_heavy_hitters(digests, counters)
    heavy_rows = digests.join(heavy_hitters, "digest")
    remaining_rows = digests.join(heavy_hitters, "digest", "left_anti")
    by_digest = SaltedGroups(remaining_rows, "digest", spread_by="doc_id")
    duplicate_groups = by_digest.agg(*_keep_id_and_size_aggs()).filter("group_size > 1")
    keep_id = F.coalesce("keep_id", "doc_id")
    return heavy_rows.unionByName(by_digest.join(duplicate_groups, "left")).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Keep exactly one row per text, chosen as in ``mark_exact_duplicates``, with all its columns."""
    rows = packed(docs, doc_id=F.col("doc_id"), digest=_text_digest())
    candidates = rows.join(
        _find_heavy_hitters(_compute_digests(docs), counters), "digest", "left"
    ).filter(F.isnull("group_size") | F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return first_per_key(candidates, "digest", F.desc_nulls_last("doc_id")).select(
        "row.*"
    )
