"""Transaction history length per account, and eligibility filters based on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbcast.functions.money import fast_total
from ebbcast.functions.statistics import safe_divide, truncated_percent
from ebbcast.operators.joins import filter_by_account_flag
from ebbcast.rules import BUCKET_DAYS, REQUEST_HISTORY_DAYS, TRAINING_HISTORY_DAYS
from ebbcast.sources.tables import Ledger
from ebbcast.sources.workspace import materialise


def filter_valid_transactions(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a non-null ``account_id`` and ``txn_date``."""
    return transactions.filter(F.isnotnull("account_id") & F.isnotnull("txn_date"))


def rename_account_key(accounts: DataFrame) -> DataFrame:
    """Select the snapshot columns, renaming ``id`` to the ``account_id`` join key."""
    return accounts.select(F.col("id").alias("account_id"), "balance", "update_date")


def history_days() -> Column:
    """Count days from ``first_date`` to ``update_date``, including trailing inactive days."""
    return F.datediff("update_date", "first_date")


def has_min_history(min_days: int = TRAINING_HISTORY_DAYS) -> Column:
    """Check whether the history is strictly longer than ``min_days``; false if it is null."""
    return F.coalesce(history_days() > min_days, F.lit(False))


def activity_span(transactions: DataFrame) -> DataFrame:
    """Compute date range, row count and net amount per account, including unknown accounts."""
    return (
        filter_valid_transactions(transactions)
        .groupBy("account_id")
        .agg(
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
            F.datediff(F.max("txn_date"), F.min("txn_date")).alias("span_days"),
            F.count("*").alias("n_transactions"),
            fast_total("amount").alias("net_amount"),
        )
    )


def account_activity(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the activity span of each known account, with its snapshot and ``history_days``."""
    joined = activity_span(transactions).join(
        rename_account_key(accounts), "account_id"
    )
    return joined.withColumn("history_days", history_days())


def account_history(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each account's dates and flags for the three definitions of six months of history."""
    return account_activity(accounts, transactions).select(
        "account_id",
        "first_date",
        "last_date",
        "update_date",
        "span_days",
        "history_days",
        (F.col("span_days") > TRAINING_HISTORY_DAYS).alias("long_span"),
        has_min_history(TRAINING_HISTORY_DAYS).alias("enough_for_training"),
        has_min_history(REQUEST_HISTORY_DAYS).alias("enough_for_request"),
    )


def eligible_accounts(
    accounts: DataFrame,
    transactions: DataFrame,
    min_history_days: int = TRAINING_HISTORY_DAYS,
) -> DataFrame:
    """Return the snapshots of accounts with more than ``min_history_days`` of history."""
    eligible = account_activity(accounts, transactions).filter(
        has_min_history(min_history_days)
    )
    return eligible.select("account_id", "balance", "update_date", "history_days")


def filter_by_min_history(
    accounts: DataFrame,
    transactions: DataFrame,
    min_history_days: int = TRAINING_HISTORY_DAYS,
) -> Ledger:
    """Filter both tables to eligible accounts, keeping all of their rows unchanged."""
    txns_with_account = transactions.filter(F.isnotnull("account_id"))
    account_flags = materialise(
        txns_with_account.groupBy("account_id")
        .agg(F.min("txn_date").alias("first_date"), F.count("*").alias("n_rows"))
        .join(rename_account_key(accounts), "account_id", "left")
        .withColumn("keep", has_min_history(min_history_days))
    )
    eligible = account_flags.filter("keep").select(
        F.col("account_id").alias("id"), "balance", "update_date"
    )
    return Ledger(eligible, filter_by_account_flag(txns_with_account, account_flags))


def long_history_share(
    transactions: DataFrame, min_span_days: int = TRAINING_HISTORY_DAYS
) -> DataFrame:
    """Return the count and percentage of transacting accounts spanning over ``min_span_days``."""
    n_long_span = F.count_if(F.col("span_days") > min_span_days)
    return activity_span(transactions).agg(
        F.count("*").alias("n_transacting"),
        n_long_span.alias("n_long_span"),
        truncated_percent(n_long_span, F.count("*")).alias("long_span_percent"),
    )


def history_distribution(transactions: DataFrame) -> DataFrame:
    """Count the accounts at and above each activity span, rounded up to whole buckets."""
    rounded_span_days = (F.ceil(F.col("span_days") / BUCKET_DAYS) * BUCKET_DAYS).cast(
        "int"
    )
    histogram = (
        activity_span(transactions)
        .groupBy(rounded_span_days.alias("max_span_days"))
        .agg(F.count("*").alias("n_accounts"))
    )
    # An unpartitioned window is safe: there is one row per 30 days, regardless of account count.
    desc_window = Window.orderBy(F.desc("max_span_days"))
    unbounded_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_longer = F.sum("n_accounts").over(desc_window) - F.col("n_accounts")
    share_longer = safe_divide(n_longer, F.sum("n_accounts").over(unbounded_window))
    return histogram.withColumns({"n_longer": n_longer, "share_longer": share_longer})
