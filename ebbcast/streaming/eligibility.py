"""The table of accounts with enough history, updated from the refresh and transaction feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbcast.operators.history import (
    rename_account_key,
    filter_valid_transactions,
    has_min_history,
    history_days,
)
from ebbcast.operators.snapshots import is_complete
from ebbcast.sources.stored import KeyedTable
from ebbcast.sources.tables import Ledger
from ebbcast.sources.workspace import materialise
from ebbcast.streaming.runner import start_foreach_batch

_DATES_SCHEMA = "account_id bigint, first_date date, update_date date"
_ELIGIBLE_SCHEMA = f"{_DATES_SCHEMA}, history_days int, newly_eligible boolean"


def _aggregate_date_bounds(snapshots: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each account's earliest transaction date and latest snapshot date.

    Input order and duplicates do not affect the result.
    """
    txn_dates = filter_valid_transactions(transactions).select("account_id", "txn_date")
    return (
        txn_dates.unionByName(
            snapshots.select("account_id", "update_date"), allowMissingColumns=True
        )
        .groupBy("account_id")
        .agg(
            F.min("txn_date").alias("first_date"),
            F.max("update_date").alias("update_date"),
        )
    )


def _filter_eligible(date_bounds: DataFrame) -> DataFrame:
    return date_bounds.filter(has_min_history()).withColumn(
        "history_days", history_days()
    )


class EligibleAccounts:
    """Eligible accounts, seeded from a ledger. History only grows, so none is ever removed."""

    def __init__(self, spark: SparkSession, root: str, ledger: Ledger) -> None:
        self._root = root
        self._ledger_dates = KeyedTable(
            spark, f"{root}/ledger_dates", _DATES_SCHEMA, ["account_id"]
        )
        self._table = KeyedTable(
            spark, f"{root}/eligible", _ELIGIBLE_SCHEMA, ["account_id"]
        )
        if not self._table.version():
            snapshots = rename_account_key(ledger.accounts)
            self._ledger_dates.replace(
                _aggregate_date_bounds(snapshots, ledger.transactions)
            )
            initially_eligible = _filter_eligible(self._ledger_dates.read())
            self._table.replace(
                initially_eligible.withColumn("newly_eligible", F.lit(False))
            )

    def start(
        self, refreshes: DataFrame, feed: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming both streams. The state holds two dates for each account seen."""
        changes = _aggregate_date_bounds(refreshes.filter(is_complete()), feed)
        return start_foreach_batch(changes, self._merge, self._root, interval)

    def _merge(self, changes: DataFrame) -> None:
        changes = materialise(changes)
        ledger_dates = self._ledger_dates.lookup(changes).select(
            "account_id",
            F.col("first_date").alias("ledger_first"),
            F.col("update_date").alias("ledger_update"),
            has_min_history().alias("was_eligible"),
        )
        combined = changes.join(ledger_dates, "account_id", "left").select(
            "account_id",
            F.least("first_date", "ledger_first").alias("first_date"),
            F.greatest("update_date", "ledger_update").alias("update_date"),
            (~F.col("was_eligible").eqNullSafe(True)).alias("newly_eligible"),
        )
        self._table.upsert(_filter_eligible(combined))

    def read(self) -> DataFrame:
        """Read the stored eligible accounts."""
        return self._table.read()
