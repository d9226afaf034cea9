"""Deterministic previews, lookups and spot checks for inspecting data."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbcast.functions.money import AMOUNT_TYPE
from ebbcast.operators.history import account_activity, has_min_history
from ebbcast.rules import SEED

PREVIEW_ROWS = 5
SPOT_CHECK_ACCOUNTS = 10


def _top_n_rows(
    df: DataFrame, sort_cols: list[Column], n_rows: int, rank_col: str
) -> DataFrame:
    # Limit first, so each task keeps only its local top N and the window ranks just `n_rows` rows.
    top_rows = df.orderBy(*sort_cols).limit(n_rows)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias(rank_col), "*"
    )


def preview(df: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n_rows`` sorted by all columns, nulls last, with a ``row_no`` column."""
    return _top_n_rows(
        df, [F.asc_nulls_last(name) for name in df.columns], n_rows, "row_no"
    )


def find_transactions(
    transactions: DataFrame,
    account_id: int | None,
    txn_date: date | str | None,
    amount: Decimal | float | str | None,
) -> DataFrame:
    """Return all matching transactions. The predicate is pushed down, and None matches nothing."""
    return transactions.filter(
        (F.col("account_id") == F.lit(account_id))
        & (F.col("txn_date") == F.lit(txn_date and str(txn_date)).cast("date"))
        & (F.col("amount") == F.lit(amount).cast(AMOUNT_TYPE))
    )


def sample_accounts(
    accounts: DataFrame,
    transactions: DataFrame,
    n_accounts: int = SPOT_CHECK_ACCOUNTS,
    seed: int = SEED,
) -> DataFrame:
    """Sample eligible accounts by a seeded hash of their id, independent of row order."""
    eligible = account_activity(accounts, transactions).filter(has_min_history())
    id_hash = F.md5(F.concat(F.lit(str(seed)), F.col("account_id").cast("string")))
    sort_cols = [F.col("lot"), F.col("account_id")]
    return _top_n_rows(
        eligible.withColumn("lot", id_hash), sort_cols, n_accounts, "draw_no"
    ).select(
        "account_id",
        "draw_no",
        "first_date",
        "history_days",
        "n_transactions",
        "net_amount",
    )
