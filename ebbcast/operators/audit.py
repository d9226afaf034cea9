"""Reconciliation checks between the raw ledger and the tables derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbcast.functions.money import TOTAL_TYPE, fast_total, net_flow, row_total, total
from ebbcast.functions.periods import compute_date_literal, period_start
from ebbcast.operators.flows import (
    with_flow_columns,
    daily_flows,
    flow_aggregates,
    join_flows_to_accounts,
)
from ebbcast.operators.history import rename_account_key, has_min_history
from ebbcast.operators.joins import get_broadcast_limit
from ebbcast.operators.partitions import Workload, estimate_workload
from ebbcast.operators.snapshots import snapshot_series
from ebbcast.rules import FEATURES, LOOKBACK
from ebbcast.sources.workspace import materialise

# Transactions with these reason codes are kept for training, though the first two are suspect.
RETAINED_REASONS = ("after_update_date", "no_amount", "ok")

# Maximum number of date ranges to broadcast: a few megabytes, regardless of account count.
_MAX_DATE_RANGES = 100_000


def ledger_exceptions(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Summarise transactions, accounts and flows by the first matching data quality reason."""
    # Only dates after the earliest snapshot can be late for an account, so the rest share a group.
    min_update_date = compute_date_literal(accounts, F.min("update_date"))
    late_day = F.when(F.col("txn_date") > min_update_date, F.col("txn_date"))
    grouped_flows = (
        with_flow_columns(transactions)
        .groupBy(
            "account_id",
            late_day.alias("late_day"),
            F.isnull("txn_date").alias("no_date"),
            F.isnull("amount").alias("no_amount"),
        )
        .agg(F.min("txn_date").alias("first_date"), *flow_aggregates())
    )
    reason = (
        F.when(F.isnull("account_id"), "no_account_id")
        .when(F.col("no_date"), "no_date")
        .when(F.isnull("known"), "unknown_account")
        .when(F.isnull("update_date"), "no_update_date")
        .when(~has_min_history(), "short_history")
        .when(F.col("late_day") > F.col("update_date"), "after_update_date")
        .when(F.col("no_amount"), "no_amount")
        .otherwise("ok")
    )
    return (
        grouped_flows.withColumn(
            "first_date", F.min("first_date").over(Window.partitionBy("account_id"))
        )
        .join(
            rename_account_key(accounts).withColumn("known", F.lit(True)),
            "account_id",
            "left",
        )
        .groupBy("account_id", reason.alias("reason"))
        .agg(*flow_aggregates())
        .groupBy("reason")
        .agg(F.count("account_id").alias("n_accounts"), *flow_aggregates())
        .withColumn("kept", F.col("reason").isin(*RETAINED_REASONS))
        .select("reason", "kept", "n_transactions", "n_accounts", "inflow", "outflow")
    )


def reconcile_ledger(
    accounts: DataFrame, transactions: DataFrame, buckets: DataFrame, samples: DataFrame
) -> DataFrame:
    """Reconcile each account's buckets and samples against its raw transactions.

    The bucket total must equal the transaction total. The last sample's balance and flows, plus
    the transactions after its feature window, must equal the closing balance. Eligibility is also
    derived from the raw rows, so an account missing from the buckets is reported as unreconciled.
    """
    bucket_totals = buckets.groupBy("account_id").agg(
        total(net_flow()).alias("bucket_total"),
        F.min(period_start(-F.col("bucket_no") - 1, "bucket_end")).alias("grid_start"),
    )
    last_samples = samples.groupBy("account_id").agg(
        F.count("*").alias("n_samples"),
        F.max("window_start").alias("last_window"),
        F.max_by(row_total(FEATURES), "window_start").alias("balance_at_label"),
    )
    derived_totals = materialise(
        rename_account_key(accounts)
        .join(bucket_totals, "account_id", "left")
        .join(last_samples, "account_id", "left")
        .withColumn(
            "label_start", period_start(F.col("last_window") + LOOKBACK, "grid_start")
        )
    )
    raw_totals = (
        join_flows_to_accounts(
            transactions, derived_totals.select("account_id", "label_start")
        )
        .withColumn("net", F.col("inflow") + F.col("outflow"))
        .withColumn(
            "rest", F.when(F.col("txn_date") >= F.col("label_start"), F.col("net"))
        )
        .groupBy("account_id")
        .agg(
            fast_total("net").alias("transaction_total"),
            fast_total("rest").alias("rest"),
            F.min("txn_date").alias("first_date"),
        )
    )
    balance = F.col("balance")
    rebuilt_balance = row_total(("balance_at_label", "rest"))
    totals_match = F.col("bucket_total").eqNullSafe(F.col("transaction_total"))
    return (
        raw_totals.join(derived_totals, "account_id")
        .filter(has_min_history())
        .select(
            "account_id",
            "balance",
            "transaction_total",
            "bucket_total",
            (balance - F.col("bucket_total")).cast(TOTAL_TYPE).alias("opening_balance"),
            F.coalesce("n_samples", F.lit(0)).alias("n_samples"),
            rebuilt_balance.alias("rebuilt_balance"),
            (
                totals_match
                & (rebuilt_balance.isNull() | rebuilt_balance.eqNullSafe(balance))
            ).alias("reconciled"),
        )
    )


def _filter_to_snapshot_ranges(
    transactions: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Pre-filter transactions to their account's snapshot date range without shuffling them.

    Accounts are hashed into a fixed number of groups, each with one date range covering all its
    members. False positives increase with the account count, but there are no false negatives.
    """
    n_groups = max(min(_MAX_DATE_RANGES, get_broadcast_limit(snapshots)), 1)
    # Cast first: equal ids only hash to the same value if they have the same type.
    hash_group = F.pmod(F.hash(F.col("account_id").try_cast("bigint")), F.lit(n_groups))
    date_ranges = snapshots.groupBy(hash_group.alias("group")).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    in_range = (F.col("txn_date") > F.col("first_day")) & (
        F.col("txn_date") <= F.col("last_day")
    )
    return transactions.join(
        F.broadcast(date_ranges), (hash_group == F.col("group")) & in_range, "left_semi"
    )


def _running_totals(condition: Column, *partition_keys: str) -> dict[str, Column]:
    """Build running totals of ``booked`` and ``n_transactions`` for rows matching ``condition``."""
    # The default range frame covers all rows of the same day, so a snapshot includes its own day.
    cumulative_window = Window.partitionBy(*partition_keys).orderBy("day")
    return {
        name: F.when(condition, F.sum(name).over(cumulative_window)).otherwise(
            F.col(name)
        )
        for name in ("booked", "n_transactions")
    }


def reconcile_refreshes(
    accounts: DataFrame, refreshes: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compare the balance change between consecutive snapshots with the net amount booked.

    Snapshots and daily totals are unioned into one series per account. The amount booked between
    two snapshots is the difference of their running totals, which avoids a range join. Running
    totals reuse the daily aggregation's partitioning; only skewed accounts' days are reshuffled.
    """
    snapshots = snapshot_series(accounts, refreshes).select(
        "account_id",
        F.col("update_date").alias("day"),
        "balance",
        F.lit(0).alias("booked"),
        F.lit(0).alias("n_transactions"),
    )
    # Transactions up to the earliest snapshot fall in no interval, so most of the ledger is pruned.
    update_dates = accounts.select("update_date").union(refreshes.select("update_date"))
    min_update_date = compute_date_literal(update_dates, F.min("update_date"))
    recent_txns = transactions.filter(F.col("txn_date") > min_update_date)
    n_partitions, skewed_ids = estimate_workload(recent_txns)
    # Use smaller partitions: each task sorts its daily totals while still holding aggregation state.
    workload = Workload(3 * n_partitions, skewed_ids)
    daily_totals = daily_flows(
        _filter_to_snapshot_ranges(recent_txns, snapshots), workload
    ).select(
        *workload.keys,
        F.col("txn_date").alias("day"),
        net_flow().alias("booked"),
        "n_transactions",
    )
    account_window = Window.partitionBy("account_id").orderBy("day")

    def diff_from_previous(name: str) -> Column:
        return F.col(name) - F.lag(name).over(account_window)

    return (
        workload.spread(snapshots, "day")
        .unionByName(daily_totals, allowMissingColumns=True)
        .withColumns(_running_totals(~workload.is_busy, *workload.keys))
        .filter(workload.is_busy | F.isnotnull("balance"))
        .withColumns(_running_totals(workload.is_busy, "account_id"))
        .filter(F.isnotnull("balance"))
        .select(
            "account_id",
            F.col("day").alias("update_date"),
            F.lag("day").over(account_window).alias("previous_date"),
            diff_from_previous("balance").cast(TOTAL_TYPE).alias("balance_change"),
            diff_from_previous("booked").cast(TOTAL_TYPE).alias("booked"),
            diff_from_previous("n_transactions").alias("n_transactions"),
        )
        .filter(F.isnotnull("previous_date"))
        .withColumn("gap", (F.col("balance_change") - F.col("booked")).cast(TOTAL_TYPE))
    )
