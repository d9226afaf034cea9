"""Salted joins for attaching group aggregates to rows when the grouping keys are skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One salt per bit of a bigint, so that a single bitmask records which salts a group uses.
_N_SALTS = 64


class SaltedGroups:
    """Rows grouped by non-null keys and salted with a hash of ``spread_by``.

    Aggregates are combined map-side, then replicated once per salt the group uses and joined back.
    Small groups therefore add no overhead, while hot keys are spread over many tasks. Both sides of
    the join are reshuffled, which also lets AQE split any remaining skewed partitions.
    """

    def __init__(self, df: DataFrame, *keys: str, spread_by: str) -> None:
        self._keys = keys
        self._rows = df.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(_N_SALTS)))

    def agg(self, *agg_exprs: Column) -> DataFrame:
        """Aggregate to one row per group. The result may be filtered or extended before ``join``."""
        salt_mask = F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")
        return self._rows.groupBy(*self._keys).agg(salt_mask, *agg_exprs)

    def join(self, groups: DataFrame, how: str = "inner") -> DataFrame:
        """Join the per-group columns back to the rows on the salted key."""
        all_salts = F.sequence(F.lit(0), F.lit(_N_SALTS - 1))
        used_salts = F.filter(all_salts, lambda salt: F.getbit("salts", salt) == 1)
        replicated = groups.withColumn("salt", F.explode(used_salts)).drop("salts")
        return self._rows.join(replicated, [*self._keys, "salt"], how).drop("salt")

    def with_totals(self, *agg_exprs: Column) -> DataFrame:
        """Add the given group aggregates to each row."""
        return self.join(self.agg(*agg_exprs))
