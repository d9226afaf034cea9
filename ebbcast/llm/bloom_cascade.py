"""Exact set membership as a column expression, using a cascade of Bloom filters.

The first filter holds the member keys. The second holds the first's false positives within a known
universe, the third holds the members that are false positives of the second, and so on until a
filter has no false positives (Larisch et al., "CRLite", 2017). The result is exact for every key in
that universe. The cascade grows with the member count, and only logarithmically with the universe.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbcast.llm.columns import let
from ebbcast.sources.workspace import materialise

# The filters are embedded in the query plan. This limit allows about five million keys.
MAX_LEVEL_BYTES = 16 << 20

# A false positive rate of 1/2 would use the fewest bits, but every level costs Spark jobs to build.
_LATER_LEVEL_FPP = 1 / 32


class PlanTooLargeError(ValueError):
    """Raised when a list is too large to embed in a query plan."""


def _hash_indices(n_hashes: int) -> Column:
    return F.sequence(F.lit(1), F.lit(n_hashes))


def _bit_index(key: Column, level: int, probe: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level), probe, key), F.lit(64 * n_words))


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter, with its bits packed into signed 64-bit words."""

    number: int
    n_hashes: int
    words: tuple[int, ...]

    @classmethod
    def build(cls, keys: DataFrame, n_keys: int, level: int, fpp: float) -> BloomLevel:
        """Build a filter over ``keys.key``, setting its bits with a grouped aggregation."""
        n_hashes = max(1, round(-math.log2(fpp)))
        n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
        if 8 * n_words > MAX_LEVEL_BYTES:
            raise PlanTooLargeError(
                f"A filter of {n_keys} keys needs {8 * n_words} bytes, and at most "
                f"{MAX_LEVEL_BYTES} fit a query plan."
            )
        bit_indices = F.transform(
            _hash_indices(n_hashes),
            lambda probe: _bit_index(F.col("key"), level, probe, n_words),
        )
        words_by_index = dict(
            keys.select(F.explode(bit_indices).alias("bit"))
            .groupBy(F.shiftright("bit", 6))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")))
            .collect()
        )
        return cls(
            level, n_hashes, tuple(words_by_index.get(i, 0) for i in range(n_words))
        )

    def accepts(self, key: Column) -> Column:
        """Check whether all of the key's bits are set, short-circuiting on the first unset bit."""
        # Send the words to the JVM as a single string, which constant folding turns into an array.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )

        def is_set(bit: Column) -> Column:
            return (
                F.getbit(
                    words[F.shiftright(bit, 6).cast("int")], (bit % 64).cast("int")
                )
                == 1
            )

        return F.forall(
            _hash_indices(self.n_hashes),
            lambda probe: let(
                _bit_index(key, self.number, probe, len(self.words)), is_set
            ),
        )


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels that alternate between member and non-member keys."""

    levels: tuple[BloomLevel, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, universe_size: int
    ) -> BloomCascade:
        """Build a cascade separating the ``key`` values in ``members`` from the rest of ``universe``.

        Both may contain duplicates. ``universe_size`` can be an estimate, as it only sizes the first
        level to produce about as many false positives as members. The universe is scanned once.
        """
        keys = materialise(members.select("key").distinct())
        n_keys = keys.count()
        if not n_keys:
            return cls(())
        levels = [
            BloomLevel.build(keys, n_keys, 0, n_keys / max(universe_size, 2 * n_keys))
        ]
        candidates = (
            universe.select("key").filter(levels[0].accepts(F.col("key"))).distinct()
        )
        false_positives = materialise(candidates.join(keys, "key", "left_anti"))
        while n_false_positives := false_positives.count():
            level = BloomLevel.build(
                false_positives, n_false_positives, len(levels), _LATER_LEVEL_FPP
            )
            levels.append(level)
            keys, false_positives = false_positives, materialise(
                keys.filter(level.accepts(F.col("key")))
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Check membership of a key from the universe. Each level overrides the previous one."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.accepts(key) & ~is_member
        return is_member
