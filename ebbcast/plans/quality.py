"""Data quality jobs that profile a ledger before downstream processing."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbcast.operators import duplicates, inspection, profile
from ebbcast.rules import SEED
from ebbcast.sources.tables import read_ledger, read_table

PROFILED_TABLES = (
    "bank_accounts",
    "bank_transactions",
    "transaction_feed",
    "account_refreshes",
)


def _union_table_reports(
    spark: SparkSession, data_dir: str, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    reports = (
        report_fn(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in PROFILED_TABLES
    )
    return reduce(DataFrame.unionByName, reports)


def profile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a ledger in one row: size, missing data, duplicates and history coverage."""
    return profile.profile_ledger(*read_ledger(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the ledger and its two feeds."""
    return _union_table_reports(spark, data_dir, profile.null_profile)


def account_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts present in only one of the two ledger tables, which inner joins will drop."""
    return profile.account_coverage(*read_ledger(spark, data_dir))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in the ledger and in each feed."""
    return _union_table_reports(spark, data_dir, duplicates.duplicate_profile)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate transactions for manual review, excluding the first occurrence of each."""
    return duplicates.duplicate_rows(read_table(spark, data_dir, "bank_transactions"))


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amounts that deduplicating transactions would remove from each account."""
    return duplicates.duplicate_impact(read_table(spark, data_dir, "bank_transactions"))


def find_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    account_id: int | None = None,
    txn_date: date | str | None = None,
    amount: Decimal | float | str | None = None,
) -> DataFrame:
    """Return all occurrences of a transaction, defaulting to the most duplicated one."""
    transactions = read_table(spark, data_dir, "bank_transactions")
    lookup_key = (account_id, txn_date, amount)
    if all(value is None for value in lookup_key):
        lookup_key = duplicates.most_repeated(transactions) or lookup_key
    return inspection.find_transactions(transactions, *lookup_key)


def preview_transactions(
    spark: SparkSession, data_dir: str, *, n_rows: int = inspection.PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n_rows`` transactions, ordered by account, date and amount."""
    return inspection.preview(read_table(spark, data_dir, "bank_transactions"), n_rows)


def sample_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    n_accounts: int = inspection.SPOT_CHECK_ACCOUNTS,
    seed: int = SEED,
) -> DataFrame:
    """Return a deterministic sample of eligible accounts, with metrics for manual spot checks."""
    return inspection.sample_accounts(*read_ledger(spark, data_dir), n_accounts, seed)
