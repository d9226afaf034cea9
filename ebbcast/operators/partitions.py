"""Shuffle partition sizing for high-cardinality aggregations.

These aggregations output nearly as many rows as they read, so each task holds its whole partition
in memory. The partition count therefore scales with the ledger to keep partition size bounded.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK_CONF_KEY = "spark.ebbcast.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 700_000

QUARTER = "_quarter"
_SKEW_SALT = "_busy_day"

# A top-k sketch of this size captures every account with more than 0.05% of the rows.
_SKETCHED_ACCOUNTS = 10_000


class Workload(NamedTuple):
    """Partition count for a shuffle by account, and the skewed accounts too large for one task."""

    n_tasks: int
    busy_ids: list[int]

    @property
    def is_busy(self) -> Column:
        """Whether a row belongs to a skewed account."""
        return F.col("account_id").isin(self.busy_ids)

    @property
    def keys(self) -> list[str]:
        """The partition keys used by ``spread``. Grouping by them needs no further shuffle."""
        return ["account_id", _SKEW_SALT] if self.busy_ids else ["account_id"]

    def spread(self, df: DataFrame, date_col: str) -> DataFrame:
        """Repartition by account, salting only the skewed accounts with ``date_col``."""
        salted = df.withColumn(_SKEW_SALT, F.when(self.is_busy, F.col(date_col)))
        return salted.repartition(self.n_tasks, *self.keys)


def get_num_partitions(df: DataFrame, n_rows: int | None = None) -> int:
    """Return the target partition count for ``df``, with at least one partition per core.

    Triggers a count unless ``n_rows`` is given.
    """
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_CONF_KEY, str(DEFAULT_ROWS_PER_TASK))
    )
    n_rows = df.count() if n_rows is None else n_rows
    return max(math.ceil(n_rows / rows_per_task), spark.sparkContext.defaultParallelism)


def estimate_workload(transactions: DataFrame) -> Workload:
    """Size the shuffle and detect skewed accounts (over 10% of a partition) in a single pass.

    Per-account counts are approximate, so ``is_busy`` may select a row's execution path but must
    never affect results.
    """
    txns_with_account = transactions.filter(F.isnotnull("account_id"))
    sketch = F.expr(
        f"approx_top_k(account_id, {_SKETCHED_ACCOUNTS}, {_SKETCHED_ACCOUNTS})"
    )
    n_rows, approx_counts = txns_with_account.agg(F.count("*"), sketch).first()
    n_partitions = get_num_partitions(txns_with_account, n_rows)
    skew_threshold = n_rows / n_partitions / 10
    return Workload(
        n_partitions,
        [account_id for account_id, count in approx_counts if count > skew_threshold],
    )


def repartition_by_account_quarter(transactions: DataFrame) -> DataFrame:
    """Add the ``QUARTER`` column and repartition transactions by account and quarter.

    A groupBy that includes both keys needs no further shuffle. Skewed accounts are still split
    across partitions, while most of a bucket's rows stay co-located for partial aggregation.
    """
    with_quarter = transactions.withColumn(QUARTER, F.trunc("txn_date", "quarter"))
    return with_quarter.repartition(
        get_num_partitions(transactions), "account_id", QUARTER
    )
