"""Historical balances, reconstructed backwards from the closing balance (the only one known)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbcast.functions.money import (
    TOTAL_TYPE,
    fast_total,
    net_flow,
    coalesce_zero,
    row_total,
    total,
)
from ebbcast.functions.periods import period_end
from ebbcast.operators.flows import total_flows
from ebbcast.operators.history import rename_account_key, filter_valid_transactions
from ebbcast.operators.partitions import get_num_partitions, estimate_workload
from ebbcast.operators.timelines import (
    BUCKET_COLUMNS,
    DIRECTIONS,
    fill_buckets,
    aggregate_by_grid_period,
)


def _opening_balance(net_amount: Column, time_col: str) -> Column:
    """Subtract the account's net flows in this and all later rows from the closing ``balance``.

    Sorting in descending order gives an expanding window frame, which Spark sums in one pass.
    """
    reverse_cumulative_window = (
        Window.partitionBy("account_id")
        .orderBy(F.desc(time_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (F.col("balance") - F.sum(net_amount).over(reverse_cumulative_window)).cast(
        TOTAL_TYPE
    )


def join_account_balance(flows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inner-join aggregated flows to account snapshots, dropping unmatched accounts."""
    return flows.join(rename_account_key(accounts), "account_id")


def initial_balance(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute each account's total flows and its balance before the first transaction."""
    return join_account_balance(total_flows(transactions), accounts).select(
        "account_id",
        F.col("inflow").alias("total_inflow"),
        F.col("outflow").alias("total_outflow"),
        "balance",
        (F.col("balance") - net_flow()).cast(TOTAL_TYPE).alias("initial_balance"),
    )


def with_opening_balance(buckets: DataFrame) -> DataFrame:
    """Add each bucket's ``opening_balance``. The input must include the closing ``balance``."""
    return buckets.withColumn(
        "opening_balance", _opening_balance(net_flow(), "bucket_no")
    )


def running_balance(timelines: DataFrame) -> DataFrame:
    """Return flows and opening balance for every account and bucket in the grid."""
    return with_opening_balance(fill_buckets(timelines)).select(
        *BUCKET_COLUMNS, "opening_balance"
    )


def _aggregate_daily_net_desc(transactions: DataFrame) -> DataFrame:
    """Compute ``net_amount`` per account and day, in descending date order.

    A window shares its sort with the balance calculation and avoids the hash tables of a groupBy.
    """
    desc_window = Window.partitionBy("account_id").orderBy(F.desc("txn_date"))
    same_day_window = desc_window.rangeBetween(Window.currentRow, Window.currentRow)
    with_daily_net = transactions.select(
        "account_id",
        "txn_date",
        coalesce_zero(F.sum("amount").over(same_day_window)).alias("net_amount"),
        F.lag("txn_date")
        .over(desc_window)
        .eqNullSafe(F.col("txn_date"))
        .alias("day_seen"),
    )
    return with_daily_net.filter(~F.col("day_seen")).drop("day_seen")


def _with_daily_balances(daily_totals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add opening and closing balances. A hash join preserves row order, avoiding another sort."""
    return (
        join_account_balance(daily_totals, accounts.hint("shuffle_hash"))
        .filter(F.isnotnull("balance") & (F.col("txn_date") <= F.col("update_date")))
        .withColumn(
            "opening_balance", _opening_balance(F.col("net_amount"), "txn_date")
        )
        .withColumn("closing_balance", row_total(("opening_balance", "net_amount")))
        .drop("balance", "update_date")
    )


def daily_balances(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute opening and closing balances per transaction date, up to the account's snapshot.

    Transactions are shuffled once, by account. Only skewed accounts are first pre-aggregated by
    day across all partitions.
    """
    workload = estimate_workload(transactions)
    # Each task holds its partition of accounts in memory, so that size must be bounded too.
    n_partitions = max(workload.n_tasks, get_num_partitions(accounts))
    skewed_daily = (
        filter_valid_transactions(transactions)
        .filter(workload.is_busy)
        .repartition(n_partitions, "account_id", "txn_date")
        .groupBy("account_id", "txn_date")
        .agg(fast_total("amount").alias("net_amount"))
        .repartition(n_partitions, "account_id")
    )
    non_skewed_daily = _aggregate_daily_net_desc(
        filter_valid_transactions(transactions)
        .filter(~workload.is_busy)
        .repartition(n_partitions, "account_id")
    )
    return _with_daily_balances(non_skewed_daily, accounts).unionByName(
        _with_daily_balances(skewed_daily, accounts)
    )


def portfolio_flows(timelines: DataFrame) -> DataFrame:
    """Sum flows and balances across accounts per bucket, and count active and overdrawn accounts.

    An account's balance only changes in buckets with flows, so only those deltas are aggregated.
    Earlier totals are then reconstructed by applying the deltas backwards from the closing totals.
    """
    buckets = timelines.select(
        "account_id", "balance", F.explode("flows").alias("period", "flow")
    )
    bucket_balances = buckets.select("*", "flow.*").withColumn(
        "opening", _opening_balance(net_flow(), "period")
    )
    opening = F.col("opening")
    closing = F.col("opening") + net_flow()
    period_deltas = bucket_balances.groupBy("period").agg(
        F.count_if((F.col("inflow") != 0) | (F.col("outflow") != 0)).alias("n_active"),
        *(total(direction).alias(direction) for direction in DIRECTIONS),
        total(opening - closing).alias("balance_step"),
        (F.count_if(opening < 0) - F.count_if(closing < 0)).alias("overdrawn_step"),
    )
    closing_aggs = (
        total("balance").alias("balance"),
        F.count_if(F.col("balance") < 0).alias("overdrawn"),
    )

    def compute_opening_value(name: str) -> Column:
        # An unpartitioned window is safe: there is one row per 30 days, regardless of account count.
        cumulative_delta = F.sum(f"{name}_step").over(Window.orderBy(F.desc("period")))
        return F.col(name) + F.coalesce(cumulative_delta, F.lit(0))

    periods = aggregate_by_grid_period(timelines, *closing_aggs).join(
        period_deltas, "period", "left"
    )
    return periods.select(
        period_end(F.col("period"), "anchor").alias("bucket_end"),
        F.coalesce("n_active", F.lit(0)).alias("n_active"),
        *(coalesce_zero(direction).alias(direction) for direction in DIRECTIONS),
        compute_opening_value("balance").cast(TOTAL_TYPE).alias("opening_balance"),
        compute_opening_value("overdrawn").alias("n_overdrawn"),
    )
