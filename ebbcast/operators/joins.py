"""Skew-aware joins between raw transactions and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbcast.sources.workspace import materialise

# Maximum number of per-account rows to broadcast. Each holds an id and at most a few fixed-width
# values, so the default stays well under 100 MB.
BROADCAST_ROWS_CONF_KEY = "spark.ebbcast.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the broadcast row limit configured for the DataFrame's session."""
    return int(
        df.sparkSession.conf.get(BROADCAST_ROWS_CONF_KEY, str(DEFAULT_BROADCAST_ROWS))
    )


def can_broadcast(df: DataFrame) -> bool:
    """Check whether the DataFrame is within the broadcast row limit. Triggers a count."""
    return df.count() <= get_broadcast_limit(df)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``n_rows`` is within the session's limit."""
    return F.broadcast(df) if n_rows <= get_broadcast_limit(df) else df


def _find_skewed_accounts(row_counts: DataFrame) -> DataFrame:
    """Return accounts with over 1/k of all rows. There are fewer than k, the broadcast limit."""
    total_rows = row_counts.agg(F.sum("n_rows")).first()[0] or 0
    return row_counts.filter(
        F.col("n_rows") > total_rows / max(get_broadcast_limit(row_counts), 1)
    )


def join_accounts(df: DataFrame, account_lookup: DataFrame) -> DataFrame:
    """Inner-join ``df`` to a narrow lookup table with one row per ``account_id``.

    If the lookup is too large to broadcast, skewed accounts are found by scanning only the ids.
    Their rows use a broadcast join, and the evenly distributed remainder is shuffled once.
    """
    if can_broadcast(account_lookup):
        return df.join(F.broadcast(account_lookup), "account_id")
    row_counts = materialise(df.groupBy("account_id").agg(F.count("*").alias("n_rows")))
    skewed_ids = F.broadcast(_find_skewed_accounts(row_counts).select("account_id"))
    skewed_lookup = F.broadcast(
        account_lookup.join(skewed_ids, "account_id", "left_semi")
    )
    non_skewed_joined = df.join(skewed_ids, "account_id", "left_anti").join(
        account_lookup, "account_id"
    )
    return df.join(skewed_lookup, "account_id").unionByName(non_skewed_joined)


def filter_by_account_flag(df: DataFrame, account_flags: DataFrame) -> DataFrame:
    """Filter ``df`` to the accounts flagged ``keep``, leaving their rows unchanged.

    ``account_flags`` has one row per ``account_id`` in ``df``, with ``keep`` and ``n_rows``. If
    there are too many retained ids to broadcast, only the skewed ones are broadcast. Their rows are
    filtered without a shuffle, and the evenly distributed remainder uses a shuffle join.
    """
    retained_ids = account_flags.filter("keep").select("account_id")
    if can_broadcast(retained_ids):
        return df.join(F.broadcast(retained_ids), "account_id", "left_semi")

    skewed = _find_skewed_accounts(account_flags)
    skewed_ids = skewed.select("account_id")
    retained_skewed_ids = skewed.filter("keep").select("account_id")
    skewed_rows = df.join(F.broadcast(retained_skewed_ids), "account_id", "left_semi")
    non_skewed_rows = df.join(F.broadcast(skewed_ids), "account_id", "left_anti")
    return skewed_rows.unionByName(
        non_skewed_rows.join(retained_ids, "account_id", "left_semi")
    )
