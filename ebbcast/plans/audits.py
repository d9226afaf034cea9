"""Audit and reconciliation jobs for transactions and balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbcast.operators import audit
from ebbcast.operators.feed import deduplicate_entries, union_feed_entries
from ebbcast.operators.samples import build_samples
from ebbcast.operators.timelines import eligible_timelines, fill_buckets
from ebbcast.sources.tables import read_ledger, read_table


def ledger_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise transactions by reason for being excluded from training or kept with a warning."""
    return audit.ledger_exceptions(*read_ledger(spark, data_dir))


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training buckets and samples, and reconcile them against the raw transactions."""
    ledger = read_ledger(spark, data_dir)
    timelines = eligible_timelines(*ledger)
    buckets = fill_buckets(timelines, near_activity=True)
    return audit.reconcile_ledger(*ledger, buckets, build_samples(timelines))


def reconcile_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare snapshot balance changes with booked totals to find missing or duplicate amounts."""
    accounts, transactions = read_ledger(spark, data_dir)
    entries = deduplicate_entries(read_table(spark, data_dir, "transaction_feed"))
    refreshes = read_table(spark, data_dir, "account_refreshes")
    return audit.reconcile_refreshes(
        accounts, refreshes, union_feed_entries(transactions, entries)
    )
