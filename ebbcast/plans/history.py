"""Jobs that measure and filter on account history length. Forecasts need a six-month lookback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbcast.operators import history
from ebbcast.rules import TRAINING_HISTORY_DAYS
from ebbcast.sources.stored import publish, publish_ledger
from ebbcast.sources.tables import read_ledger, read_table
from ebbcast.sources.workspace import resolve_output_dir


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, row count and net amount for each account with transactions."""
    return history.activity_span(read_table(spark, data_dir, "bank_transactions"))


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known account's history and eligibility for profiling, training and serving."""
    return history.account_history(*read_ledger(spark, data_dir))


def long_history_share(
    spark: SparkSession, data_dir: str, *, min_span_days: int = TRAINING_HISTORY_DAYS
) -> DataFrame:
    """Return the count and percentage of accounts whose activity span exceeds ``min_span_days``."""
    transactions = read_table(spark, data_dir, "bank_transactions")
    return history.long_history_share(transactions, min_span_days)


def history_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by activity span, showing how many each threshold would retain."""
    return history.history_distribution(
        read_table(spark, data_dir, "bank_transactions")
    )


def eligible_accounts(
    spark: SparkSession, data_dir: str, *, min_history_days: int = TRAINING_HISTORY_DAYS
) -> DataFrame:
    """List accounts with more than ``min_history_days`` of history as of their update date."""
    return history.eligible_accounts(*read_ledger(spark, data_dir), min_history_days)


def restrict_to_history(
    spark: SparkSession,
    data_dir: str,
    *,
    min_history_days: int = TRAINING_HISTORY_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Filter the ledger to eligible accounts and return their transactions.

    The filtered accounts table is always written. Transactions make up most of the ledger, so they
    are written only if ``output_dir`` is given, which can then be used as a data directory.
    """
    eligible_ledger = history.filter_by_min_history(
        *read_ledger(spark, data_dir), min_history_days
    )
    if output_dir:
        return publish_ledger(eligible_ledger, output_dir).transactions
    publish(
        eligible_ledger.accounts, resolve_output_dir(spark, None, "eligible-accounts")
    )
    return eligible_ledger.transactions
