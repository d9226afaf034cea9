"""Mix sources to target weights in fixed-length blocks of words.

Each source's documents are concatenated in a seeded order and split into blocks. A schedule assigns
a block to each slot of each output shard, and blocks are joined to it on their index. Planning uses
only word counts; text is shuffled only for the outputs that include it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbcast.llm.columns import SPACE, WORD, let, coalesce_empty, split_words
from ebbcast.llm.mix_schedule import build_schedule
from ebbcast.llm.rows import first_per_key, packed, row_key
from ebbcast.sources.tables import create_local_dataframe
from ebbcast.sources.workspace import materialise

# The source list is collected to the driver for weighting and then broadcast.
MAX_SOURCES = 100_000

_SOURCE_SCHEMA = "source_no int, name string, source_size bigint, target double"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping by source, where unlisted sources get zero weight, or a sequence
    cycled over the sources in code point order, null last. The mix contains ``volume`` times the
    corpus word count, but no word is sampled more than ``max_epochs`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 128
    shard_blocks: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.seed) < 0:
            raise ValueError(
                "Give at least one weight, and no negative weight, volume or seed."
            )
        if min(self.max_epochs, self.block_words, self.shard_blocks) < 1:
            raise ValueError(
                "max_epochs, block_words and shard_blocks must be at least 1."
            )

    def weights_of(self, names: Sequence[str | None]) -> list[float]:
        """Return the weight of each source, given the source names in sorted order."""
        if isinstance(self.weights, Mapping):
            return [self.weights.get(name, 0) for name in names]
        return list(islice(cycle(self.weights), len(names)))


def allocate_by_weight(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess to entries still below their caps."""
    shares = [0.0] * len(weights)
    active = {i for i, weight in enumerate(weights) if weight > 0}
    while active:
        per_weight = total / math.fsum(weights[i] for i in active)
        for i in active:
            shares[i] = min(per_weight * weights[i], float(caps[i]))
        capped = {i for i in active if shares[i] == caps[i]}
        if not capped:
            break
        total -= math.fsum(caps[i] for i in capped)
        active -= capped
    return shares


def _with_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``, the number of words before each document in its source's seeded order.

    The cumulative sum is computed within range buckets and then across them, so no single task
    processes a whole source. The number of buckets does not affect the result.
    """
    n_partitions = int(doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_key = F.xxhash64(F.lit(seed), "key")
    bucketed = doc_sizes.withColumn(
        "range", F.shiftright(sort_key, 62 - n_partitions.bit_length())
    )

    def sum_preceding_words(window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("size").over(running_window) - F.col("size")

    range_sizes = bucketed.groupBy("source_no", "range").agg(
        F.sum("size").alias("size")
    )
    range_start = sum_preceding_words(Window.partitionBy("source_no").orderBy("range"))
    offset_in_range = sum_preceding_words(
        Window.partitionBy("source_no", "range").orderBy(sort_key, "key")
    )
    return (
        bucketed.join(
            range_sizes.withColumn("offset", range_start).drop("size"),
            ["source_no", "range"],
        )
        .withColumn("offset", F.col("offset") + offset_in_range)
        .drop("range")
    )


class Mixture:
    """A weighted mix of (doc_id, text, source) rows, deterministic across runs and partitionings.

    Each source meets its target to within two blocks. A null source is treated as a separate
    source. Null or empty texts have no words and are never sampled; long texts span multiple
    blocks. Rows with null or duplicate IDs, and duplicate rows, each count as a separate document.
    Empty input yields empty outputs.
    """

    def __init__(self, docs: DataFrame, config: MixConfig) -> None:
        self._docs = docs
        self._block_words = config.block_words
        spark = docs.sparkSession
        word_count = F.regexp_count(coalesce_empty("text"), F.lit(WORD)).cast("bigint")
        doc_sizes = materialise(
            docs.select(
                row_key("source").alias("key"), "source", word_count.alias("size")
            )
        )
        totals = dict(
            doc_sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
        )
        if len(totals) > MAX_SOURCES:
            raise ValueError(
                f"A mix takes at most {MAX_SOURCES} sources. Group them first."
            )

        names = sorted(totals, key=lambda name: (name is None, name))
        sizes = [totals[name] for name in names]
        caps = [config.max_epochs * size for size in sizes]
        targets = allocate_by_weight(
            config.volume * sum(sizes), config.weights_of(names), caps
        )
        n_blocks = [math.ceil(size / config.block_words) for size in sizes]
        quotas = [
            round(n * target / max(size, 1))
            for n, target, size in zip(n_blocks, targets, sizes)
        ]
        self.slots = build_schedule(
            spark, quotas, n_blocks, config.shard_blocks, config.seed
        )

        rows = (
            {
                "source_no": source_no,
                "name": name,
                "source_size": size,
                "target": target,
            }
            for source_no, (name, size, target) in enumerate(zip(names, sizes, targets))
        )
        sources = F.broadcast(create_local_dataframe(spark, rows, _SOURCE_SCHEMA))
        with_source = doc_sizes.join(
            sources, F.col("source").eqNullSafe(F.col("name"))
        ).drop("name")
        doc_offsets = _with_offsets(with_source, config.seed)
        self._placed = materialise(
            doc_offsets.withColumn("row_no", F.monotonically_increasing_id())
        )

    def _spans(self) -> DataFrame:
        """Return one row per (slot, document) span: ``n_words`` from ``first_word`` (1-based)."""
        block_size = self._block_words
        offset = F.col("offset")
        blocks = F.expr(
            f"sequence(offset div {block_size}, (offset + size - 1) div {block_size})"
        )
        start = F.greatest(F.col("block") * block_size, offset)
        end = F.least((F.col("block") + 1) * block_size, offset + F.col("size"))
        return (
            self._placed.filter("size > 0")
            .withColumn("block", F.explode(blocks))
            .withColumn("first_word", (start - offset + 1).cast("int"))
            .withColumn("n_words", (end - start).cast("int"))
            .join(self.slots, ["source_no", "block"])
        )

    def _with_rows(self, doc_spans: DataFrame) -> DataFrame:
        deduplicated_rows = first_per_key(
            packed(self._docs, key=row_key("source")), "key"
        )
        return deduplicated_rows.join(doc_spans, "key")

    def usage(self) -> DataFrame:
        """Return per-document usage: doc_id, size, source_size, source's target, taken, source."""
        sampled_counts = (
            self._spans().groupBy("row_no").agg(F.sum("n_words").alias("taken"))
        )
        return (
            self._placed.join(sampled_counts, "row_no", "left")
            .fillna(0, "taken")
            .select("key.doc_id", "size", "source_size", "target", "taken", "source")
        )

    def blocks(self) -> DataFrame:
        """Return the mix with one row per slot: shard, position, source, doc_ids and text.

        Words are joined with a single space. Only a source's last block can be partial.
        """
        span = F.struct("shard", "position", "first_word", "n_words")
        spans_by_doc = self._spans().groupBy("key", "source", "offset")

        def add_span_words(words: Column) -> Column:
            return F.transform(
                "spans",
                lambda span: span.withField(
                    "words", F.slice(words, span.first_word, span.n_words)
                ),
            )

        pieces = self._with_rows(
            spans_by_doc.agg(F.collect_list(span).alias("spans"))
        ).select(
            "key.doc_id",
            "source",
            "offset",
            F.inline(let(split_words(F.col("row.text")), add_span_words)),
        )
        piece = F.struct("offset", "doc_id", F.concat_ws(" ", "words").alias("text"))
        return (
            pieces.groupBy("shard", "position", "source")
            .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
            .withColumns(
                {
                    "doc_ids": F.col("pieces.doc_id"),
                    "text": F.concat_ws(" ", "pieces.text"),
                }
            )
            .drop("pieces")
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per sampled document and epoch.

        Fully sampled documents are unchanged. Otherwise the text contains only the sampled words.
        """
        doc_spans = (
            self._spans()
            .groupBy("key", "row_no", "epoch")
            .agg(
                (F.sum("n_words") == F.max("size")).alias("is_whole"),
                F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
                    "spans"
                ),
            )
        )

        def concat_spans(words: Column) -> Column:
            parts = F.transform(
                "spans", lambda span: F.slice(words, span.first_word, span.n_words)
            )
            return F.concat_ws("", F.flatten(parts))

        spaced_words = F.regexp_extract_all("row.text", F.lit(f"{WORD}[{SPACE}]*"), 0)
        text = F.when(F.col("is_whole"), F.col("row.text")).otherwise(
            let(spaced_words, concat_spans)
        )
        return self._with_rows(doc_spans).select(
            F.inline(F.array(F.col("row").withField("text", text)))
        )
