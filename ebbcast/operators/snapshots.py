"""Deduplication of account snapshots.

The latest ``update_date`` takes precedence. Ties prefer a refresh over the original row, then the
latest ``received_at``, then the highest ``refresh_id``. This is a total order, so the result is
unaffected by out-of-order or duplicate delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbcast.operators.history import rename_account_key

# Compared in this order. Nulls sort lowest, and the last two columns are null in original rows.
PRECEDENCE_COLUMNS = ("update_date", "received_at", "refresh_id")


def is_complete() -> Column:
    """Check that a snapshot's account ID, balance and update date are non-null."""
    return (
        F.isnotnull("account_id") & F.isnotnull("balance") & F.isnotnull("update_date")
    )


def get_latest_snapshots(snapshots: DataFrame, *keys: str) -> DataFrame:
    """Return the latest snapshot per key, using partial aggregation to reduce the shuffle."""
    order_cols = [name for name in (*PRECEDENCE_COLUMNS, "balance") if name not in keys]
    latest = snapshots.groupBy(*keys).agg(F.max(F.struct(*order_cols)).alias("best"))
    return latest.select(*keys, "best.*")


def snapshot_series(accounts: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Union accounts and refreshes, keeping one complete snapshot per account and update date."""
    snapshots = rename_account_key(accounts).unionByName(
        refreshes, allowMissingColumns=True
    )
    return get_latest_snapshots(
        snapshots.filter(is_complete()), "account_id", "update_date"
    )


def deduplicate_accounts(exported_accounts: DataFrame) -> DataFrame:
    """Return the latest exported row per non-null account ID, breaking ties by highest balance."""
    return (
        exported_accounts.filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(F.max(F.struct("update_date", "balance")).alias("best"))
        .select("id", "best.balance", "best.update_date")
    )
