"""Sampling schedule that assigns a source block to each slot of each output shard."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ebbcast.llm.batches import Columns, map_batches, mix64

_SLOT_SCHEMA = "shard bigint, position int, source_no int, epoch int, block bigint"

# Each run of this many shards is sampled independently and gets its exact share of every source.
_SHARDS_PER_RUN = 8
_FEISTEL_ROUNDS = 6


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index to its position in a keyed pseudorandom permutation of ``range(size)``.

    Uses cycle walking: a Feistel network over a slightly larger domain is reapplied until the
    result is in range (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). No lookup
    table is needed.
    """
    positions = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = positions[pending] >> bits
        right = positions[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(right ^ mix64(keys[pending] + round_idx)) & mask
            )
        positions[pending] = (left << bits) | right
        pending = pending[positions[pending] >= sizes[pending]]
    return positions.astype(np.int64)


def sample_slot_counts(
    rng: np.random.Generator, n_slots: int, remaining: np.ndarray
) -> np.ndarray:
    """Sample a shard's slot counts per source from a multinomial weighted by remaining quota.

    Slots that exceed a source's quota are resampled among the other sources.
    """
    counts = np.zeros_like(remaining)
    while n_unfilled := n_slots - counts.sum():
        capacity = remaining - counts
        counts += np.minimum(
            rng.multinomial(n_unfilled, capacity / capacity.sum()), capacity
        )
    return counts


def _sample_run(
    run: int, n_runs: int, quotas: Sequence[int], n_blocks: np.ndarray, seed: int
) -> Iterator[Columns]:
    rng = np.random.default_rng([seed, run])
    used, end = (
        np.array([quota * i // n_runs for quota in quotas]) for i in (run, run + 1)
    )
    for shard_idx in range(_SHARDS_PER_RUN):
        remaining = end - used
        n_slots = math.ceil(remaining.sum() / (_SHARDS_PER_RUN - shard_idx))
        counts = sample_slot_counts(rng, n_slots, remaining)
        source = np.repeat(np.arange(len(quotas)), counts)
        sample_idx = np.arange(n_slots) + (used - (np.cumsum(counts) - counts))[source]
        epoch, idx_in_epoch = np.divmod(sample_idx, n_blocks[source])
        keys = mix64(mix64((source << 32 | epoch).astype(np.uint64)) + np.uint64(seed))
        used = used + counts
        yield {
            "shard": np.full(n_slots, run * _SHARDS_PER_RUN + shard_idx),
            "position": rng.permutation(n_slots),
            "source_no": source,
            "epoch": epoch,
            "block": permute(idx_in_epoch, n_blocks[source], keys),
        }


def build_schedule(
    spark: SparkSession,
    quotas: Sequence[int],
    n_blocks: Sequence[int],
    blocks_per_shard: int,
    seed: int,
) -> DataFrame:
    """Return one row per slot, in shards of up to roughly ``blocks_per_shard`` slots.

    Source i fills exactly ``quotas[i]`` slots. Its ``n_blocks[i]`` blocks are sampled without
    replacement, in a new pseudorandom order each epoch. The output depends only on the arguments,
    so task retries produce the same rows.
    """
    n_runs = math.ceil(sum(quotas) / (blocks_per_shard * _SHARDS_PER_RUN))
    sample_run = partial(
        _sample_run,
        n_runs=n_runs,
        quotas=quotas,
        n_blocks=np.array(n_blocks),
        seed=seed,
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for run in batch["id"].to_pylist():
                yield from sample_run(run)

    n_partitions = max(
        1, min(n_runs, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    slots = map_batches(
        spark.range(n_runs, numPartitions=n_partitions), sample_partition, _SLOT_SCHEMA
    )
    # Hint a sort-merge join: Spark estimates the size from the few input rows (one per run) and
    # would otherwise broadcast the slots in every join.
    return slots.hint("merge")
