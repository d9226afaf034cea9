"""Link 64-bit fingerprints within a small Hamming distance using a binary trie self-join.

Nodes of equal depth are traversed in pairs. Each step that takes different branches adds one
mismatch, and a pair is pruned, along with its subtrees, once it exceeds the distance budget.

Allowing the full budget at the root would prune almost nothing in the first levels. However, if the
bits are split into k + 1 blocks and at most k bits differ, the cycle lemma guarantees a rotation of
the blocks with no mismatch in the first block, at most one in the first two, and so on. Each
rotation therefore gets its own trie, and the budget starts at zero and grows by one per block.

Spark expands the top levels of the tries until every node pair has few enough leaves for one task.
Tasks finish the traversal and return only a spanning forest of the matches, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbcast.llm.batches import Columns, map_batches, find_run_starts
from ebbcast.llm.skew import SaltedGroups
from ebbcast.sources.workspace import materialise

# Per-task limits: the number of leaves under one node pair, and of pairs expanded in one step.
MAX_LEAVES_PER_TASK = 100_000
_PAIRS_PER_STEP = 50_000

# A node pair is keyed by the smaller of its two paths and by their XOR.
_PAIR_KEY_COLUMNS = ("trie", "depth", "path", "difference")


@dataclass(frozen=True)
class _DistanceBudget:
    max_distance: int

    @property
    def block_bits(self) -> int:
        return 64 // (self.max_distance + 1)

    @property
    def rotations(self) -> list[int]:
        return [
            64 * block // (self.max_distance + 1)
            for block in range(self.max_distance + 1)
        ]

    def below(self, depth: int) -> int:
        """Return the number of mismatches allowed for the children of a node pair at ``depth``."""
        return min(depth // self.block_bits, self.max_distance)


class _UnionFind:
    """Disjoint sets of leaves with full path compression, so each leaf points directly to its root."""

    def __init__(self, n_leaves: int) -> None:
        self.root = np.arange(n_leaves)
        # Run id, shared by consecutive leaves with the same root.
        self._stretch = np.arange(n_leaves)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        root = self.root
        while (is_disjoint := root[left] != root[right]).any():
            left = root[left[is_disjoint]]
            right = root[right[is_disjoint]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := root[root], root):
                root[:] = grandparent
            self._stretch[1:] = np.cumsum(root[1:] != root[:-1])

    def are_one_set(self, pairs: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that can be skipped because all their leaves share a set."""
        a_start, a_end, b_start, b_end, _ = pairs
        a_is_connected = self._stretch[a_start] == self._stretch[a_end - 1]
        b_is_connected = self._stretch[b_start] == self._stretch[b_end - 1]
        return (
            a_is_connected & b_is_connected & (self.root[a_start] == self.root[b_start])
        )


def _expand_child_pairs(
    pairs: np.ndarray, zero_counts: np.ndarray, max_mismatches: int
) -> np.ndarray:
    """Return the non-empty child pairs within the budget. Each node is a range of sorted leaves."""
    a_start, a_end, b_start, b_end, mismatches = pairs
    a_split = a_start + zero_counts[a_end] - zero_counts[a_start]
    b_split = b_start + zero_counts[b_end] - zero_counts[b_start]
    children = np.hstack(
        [
            np.stack([a_start, a_split, b_start, b_split, mismatches]),
            np.stack([a_split, a_end, b_split, b_end, mismatches]),
            np.stack([a_start, a_split, b_split, b_end, mismatches + 1]),
            np.stack([a_split, a_end, b_start, b_split, mismatches + 1])[
                :, a_start != b_start
            ],
        ]
    )
    a_start, a_end, b_start, b_end, mismatches = children
    return children[
        :, (a_start < a_end) & (b_start < b_end) & (mismatches <= max_mismatches)
    ]


def _traverse_trie(
    bits: np.ndarray, stack: list[tuple[int, np.ndarray]], budget: _DistanceBudget
) -> np.ndarray:
    """Traverse the node pairs on ``stack`` depth-first and return each leaf's union-find root."""

    @cache
    def get_cumulative_zeros(depth: int) -> np.ndarray:
        return np.append(0, np.cumsum((bits >> (63 - depth)) & 1 == 0)).astype(np.int32)

    forest = _UnionFind(len(bits))
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_STEP:
            stack += [
                (depth, pairs[:, _PAIRS_PER_STEP:]),
                (depth, pairs[:, :_PAIRS_PER_STEP]),
            ]
            continue
        a_start, a_end, b_start, b_end, _ = pairs
        # Comparing the first leaves resolves single-leaf pairs and merges dense clusters early.
        is_match = (
            np.bitwise_count(bits[a_start] ^ bits[b_start]) <= budget.max_distance
        )
        forest.link(a_start[is_match], b_start[is_match])
        is_expandable = (a_end - a_start > 1) | (b_end - b_start > 1)
        pairs = pairs[:, is_expandable & ~forest.are_one_set(pairs)]
        if pairs.size:
            stack.append(
                (
                    depth + 1,
                    _expand_child_pairs(
                        pairs, get_cumulative_zeros(depth), budget.below(depth)
                    ),
                )
            )
    return forest.root


def _link_leaves(leaves: dict[str, np.ndarray], budget: _DistanceBudget) -> Columns:
    """Return a spanning forest of the matches among the sorted leaves of complete node pairs."""
    bits = leaves["bits"].view(np.uint64)
    depths = leaves["depth"]
    starts = find_run_starts(*(leaves[name] for name in _PAIR_KEY_COLUMNS))
    ends = np.append(starts[1:], len(bits))
    on_smaller_path = bits >> (64 - depths).astype(np.uint64) == leaves["path"].view(
        np.uint64
    )
    a_ends = starts + np.add.reduceat(on_smaller_path.astype(np.int64), starts)
    mismatches = np.bitwise_count(leaves["difference"][starts])
    b_starts = np.where(mismatches == 0, starts, a_ends)
    pairs = np.stack([starts, a_ends, b_starts, ends, mismatches]).astype(np.int32)
    has_both_nodes = (starts < a_ends) & (b_starts < ends)
    stack = [
        (int(depth), pairs[:, has_both_nodes & (depths[starts] == depth)])
        for depth in np.unique(depths)
    ]
    fingerprints = leaves["fingerprint"]
    roots = fingerprints[_traverse_trie(bits, stack, budget)]
    is_non_root = roots != fingerprints
    return {"fingerprint": fingerprints[is_non_root], "linked": roots[is_non_root]}


def _link_partition(
    batches: Iterator[pa.RecordBatch], budget: _DistanceBudget
) -> Iterator[Columns]:
    """Link leaves batch by batch, buffering the last node pair as it may span a batch boundary."""
    buffered: dict[str, np.ndarray] = {}
    for batch in batches:
        leaves = {name: batch[name].to_numpy() for name in batch.column_names}
        if buffered:
            leaves = {name: np.append(buffered[name], leaves[name]) for name in leaves}
        last_start = find_run_starts(*(leaves[name] for name in _PAIR_KEY_COLUMNS))[-1]
        buffered = {name: values[last_start:] for name, values in leaves.items()}
        if last_start:
            yield _link_leaves(
                {name: values[:last_start] for name, values in leaves.items()}, budget
            )
    if buffered:
        yield _link_leaves(buffered, budget)


def _split_oversized_pairs(
    leaves: DataFrame, budget: _DistanceBudget, task_leaves: int
) -> Iterator[DataFrame]:
    """Split oversized node pairs into child pairs, yielding the leaves of pairs that fit in a task.

    A leaf has one row for each pair that its node belongs to.
    """
    leaves = leaves.withColumn("difference", F.lit(0).cast("bigint"))
    difference = F.col("difference")
    depth = budget.block_bits
    while True:
        prefix = F.shiftrightunsigned("bits", 64 - depth)
        path = F.least(prefix, prefix.bitwiseXOR(difference))
        leaves = leaves.withColumns({"depth": F.lit(depth), "path": path})
        pairs = SaltedGroups(leaves, *_PAIR_KEY_COLUMNS, spread_by="bits")
        has_both_nodes = ((difference == 0) | (F.min(prefix) != F.max(prefix))).alias(
            "goes_on"
        )
        pair_sizes = pairs.agg(F.count("*").alias("n_leaves"), has_both_nodes)
        oversized = materialise(pair_sizes.filter(F.col("n_leaves") > task_leaves))
        min_leaves = oversized.agg(F.min("n_leaves")).first()[0]
        if min_leaves is None:
            yield leaves
            return
        flagged_leaves = materialise(pairs.join(oversized.drop("n_leaves"), "left"))
        yield flagged_leaves.filter(F.isnull("goes_on")).drop("goes_on")
        leaves = flagged_leaves.filter("goes_on").drop("goes_on")
        # Each level at best halves a pair's size, so descend this many levels before recounting.
        for _ in range(math.ceil(math.log2(min_leaves / task_leaves))):
            may_differ = (F.bit_count(difference) < budget.below(depth)).cast("bigint")
            child_differences = F.sequence(2 * difference, 2 * difference + may_differ)
            leaves = leaves.withColumn("difference", F.explode(child_differences))
            depth = depth + 1


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, task_leaves: int = MAX_LEAVES_PER_TASK
) -> DataFrame:
    """Return (fingerprint, linked) edges for a DataFrame of distinct bigint ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` bits would.
    ``task_leaves`` bounds memory use per task and does not affect the components.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(f"max_distance must lie between 0 and 31, got {max_distance}.")
    budget = _DistanceBudget(max_distance)
    rotated = (
        F.shiftleft("fingerprint", shift).bitwiseOR(
            F.shiftrightunsigned("fingerprint", -shift % 64)
        )
        for shift in budget.rotations
    )
    leaves = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*rotated)).alias("trie", "bits")
    )
    split_leaves = reduce(
        DataFrame.unionByName,
        _split_oversized_pairs(leaves, budget, max(task_leaves, 2)),
    )
    return map_batches(
        split_leaves.repartition(*_PAIR_KEY_COLUMNS).sortWithinPartitions(
            *_PAIR_KEY_COLUMNS, "bits"
        ),
        partial(_link_partition, budget=budget),
        "fingerprint bigint, linked bigint",
    )
