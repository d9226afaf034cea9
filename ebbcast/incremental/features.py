"""The persisted feature table used as input for forecasting."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbcast.functions.money import TOTAL_TYPE
from ebbcast.incremental.accounts import AccountStore
from ebbcast.incremental.totals import DailyHistory
from ebbcast.models.concurrency import run_concurrently
from ebbcast.operators.features import features_at_snapshot
from ebbcast.rules import FEATURES
from ebbcast.sources.stored import KeyedTable
from ebbcast.sources.tables import Ledger
from ebbcast.sources.workspace import materialise

_STORE_SCHEMA = ", ".join(
    ["account_id bigint", "update_date date", "window_end date"]
    + [f"{name} {TOTAL_TYPE}" for name in FEATURES]
)


class FeatureStore:
    """Each account's features as of its latest snapshot, initialised from the given ledger.

    The ledger is aggregated by account and day when the store is created, and never read again.
    Transactions dated after the snapshot are not in its balance. They stay in the daily aggregates
    and are excluded from the features until a later snapshot covers them.
    """

    def __init__(self, spark: SparkSession, root: str, ledger: Ledger) -> None:
        self._accounts = AccountStore(spark, root, ledger.accounts)
        self._days = DailyHistory(spark, f"{root}/days", ledger.transactions)
        self._table = KeyedTable(
            spark, f"{root}/features", _STORE_SCHEMA, ["account_id"]
        )
        if not self._table.version():
            self._table.replace(
                features_at_snapshot(ledger.accounts, self._days.read())
            )

    def update(self, refreshes: DataFrame, feed: DataFrame) -> DataFrame:
        """Merge new snapshots and entries, then rebuild and return the affected accounts' features.

        A new update date shifts every bucket boundary, so a row can't be patched. Accounts are
        rebuilt even for redelivered messages, which lets a retry complete an interrupted update.
        """
        incoming_ids = refreshes.select("account_id").union(feed.select("account_id"))

        def merge_accounts() -> tuple[DataFrame, DataFrame]:
            self._accounts.merge(refreshes)
            ids = materialise(incoming_ids.filter(F.isnotnull("account_id")).distinct())
            return ids, materialise(self._accounts.lookup(ids.toDF("id")))

        # Run the merges concurrently: they share no table, and their short jobs underuse a cluster.
        merges = [merge_accounts, partial(self._days.merge, feed)]
        (affected_ids, accounts), _ = run_concurrently(feed.sparkSession, merges)
        features = materialise(
            features_at_snapshot(accounts, self._days.lookup(affected_ids))
        )
        self._table.upsert(features)
        return features

    def read(self) -> DataFrame:
        """Return all stored features."""
        return self._table.read()
