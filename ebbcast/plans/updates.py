"""Batch jobs that incrementally update stored tables from the feeds.

The first run on an ``output_dir`` initialises the table from the ledger. All runs are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbcast.incremental.accounts import AccountStore
from ebbcast.incremental.features import FeatureStore
from ebbcast.incremental.totals import BucketFlows
from ebbcast.operators.feed import split_into_batches
from ebbcast.sources.tables import read_ledger, read_table
from ebbcast.sources.workspace import resolve_output_dir


def upsert_accounts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest snapshot of each account into the account store."""
    accounts_df = read_table(spark, data_dir, "bank_accounts")
    store = AccountStore(
        spark, resolve_output_dir(spark, output_dir, "account-store"), accounts_df
    )
    store.merge(read_table(spark, data_dir, "account_refreshes"))
    return store.read()


def merge_feed_flows(
    spark: SparkSession,
    data_dir: str,
    *,
    n_batches: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the feed into the stored 30-day flows without re-aggregating the ledger.

    The backlog is split by arrival time into ``n_batches`` batches, so a failure loses only one.
    """
    ledger = read_ledger(spark, data_dir)
    flows = BucketFlows(
        spark, resolve_output_dir(spark, output_dir, "bucket-flows"), ledger
    )
    for batch_df in split_into_batches(
        read_table(spark, data_dir, "transaction_feed"), n_batches
    ):
        flows.merge(batch_df)
    return flows.read()


def refresh_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Recompute the stored features for accounts with a new snapshot or transaction."""
    ledger = read_ledger(spark, data_dir)
    store = FeatureStore(
        spark, resolve_output_dir(spark, output_dir, "feature-store"), ledger
    )
    store.update(
        read_table(spark, data_dir, "account_refreshes"),
        read_table(spark, data_dir, "transaction_feed"),
    )
    return store.read()
