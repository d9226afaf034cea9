"""The persisted accounts table, holding the latest snapshot of each account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbcast.operators.snapshots import (
    PRECEDENCE_COLUMNS,
    get_latest_snapshots,
    is_complete,
)
from ebbcast.sources.stored import KeyedTable
from ebbcast.sources.tables import ACCOUNTS_SCHEMA, REFRESHES_SCHEMA
from ebbcast.sources.workspace import materialise

_STORE_SCHEMA = (
    f"{ACCOUNTS_SCHEMA}, refresh_id bigint, outcome string, received_at timestamp"
)


class AccountStore:
    """Accounts and the refresh that last changed each, initialised from the given accounts table.

    ``outcome`` is a row's status relative to the initial load: ``kept``, ``updated`` or ``inserted``.
    """

    def __init__(self, spark: SparkSession, root: str, accounts: DataFrame) -> None:
        self._table = KeyedTable(spark, f"{root}/accounts", _STORE_SCHEMA, ["id"])
        self._quarantine = KeyedTable(
            spark, f"{root}/quarantine", REFRESHES_SCHEMA, ["refresh_id"]
        )
        if not self._table.version():
            self._table.replace(accounts.withColumn("outcome", F.lit("kept")))

    def merge(self, refreshes: DataFrame) -> None:
        """Upsert refreshes that supersede the stored snapshot, and quarantine incomplete ones."""
        self._quarantine.upsert(refreshes.filter(~is_complete()).distinct())
        latest = get_latest_snapshots(refreshes.filter(is_complete()), "account_id")
        incoming = materialise(latest.withColumnRenamed("account_id", "id"))
        stored_precedence = F.struct(*PRECEDENCE_COLUMNS).alias("held")
        stored = self._table.lookup(incoming).select("id", "outcome", stored_precedence)
        in_initial_load = F.col("outcome").isin("kept", "updated")
        self._table.upsert(
            incoming.join(stored, "id", "left")
            .filter(F.isnull("held") | (F.struct(*PRECEDENCE_COLUMNS) > F.col("held")))
            .withColumn(
                "outcome", F.when(in_initial_load, "updated").otherwise("inserted")
            )
        )

    def lookup(self, ids: DataFrame) -> DataFrame:
        """Return the stored accounts matching the given ``id`` values."""
        return self._table.lookup(ids).drop("received_at")

    def read(self) -> DataFrame:
        """Return all stored accounts."""
        return self._table.read().drop("received_at")

    def quarantine(self) -> DataFrame:
        """Return the rejected refreshes, deduplicated."""
        return self._quarantine.read()
