"""Labelled training samples.

Samples come from a seven-bucket sliding window over each account. The first six buckets and the
opening balance are the features, and the seventh bucket's outflow is the label. Samples are split
chronologically by label, never randomly, so a model is always evaluated on a later period than it
was trained on.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbcast.functions.periods import period_start
from ebbcast.functions.statistics import rounded_percent
from ebbcast.operators.balances import with_opening_balance
from ebbcast.operators.timelines import (
    DIRECTIONS,
    eligible_timelines,
    fill_buckets,
    aggregate_by_grid_period,
)
from ebbcast.rules import (
    BUCKET_DAYS,
    FEATURES,
    FLOW_FEATURES,
    INFLOWS,
    LABEL,
    LOOKBACK,
    OUTFLOWS,
    SPLITS,
    TEST_SIZE,
    TRAINING_HISTORY_DAYS,
    WINDOW_BUCKETS,
)

SAMPLE_KEYS = ("account_id", "window_start")
SAMPLE_COLUMNS = (*SAMPLE_KEYS, "split", *FEATURES, LABEL)


def _buckets_after_window() -> Column:
    return F.col("n_buckets") - F.col("window_start") - WINDOW_BUCKETS


def split_by_time(test_size: int = TEST_SIZE) -> Column:
    """Assign the last ``test_size`` windows to test, as many before to val, the rest to train."""
    if test_size < 0:
        raise ValueError(f"test_size must not be negative, got {test_size}.")
    remaining_buckets = _buckets_after_window()
    return (
        F.when(remaining_buckets < test_size, "test")
        .when(remaining_buckets < 2 * test_size, "val")
        .otherwise("train")
    )


def sliding_windows(buckets: DataFrame, test_size: int = TEST_SIZE) -> DataFrame:
    """Build every window that fits the grid, with its ``split``, ``first_day`` and ``active`` flag.

    ``buckets`` must hold consecutive buckets per account, as returned by ``fill_buckets``. Missing
    trailing buckets are treated as empty. A window is active if any of its seven buckets has a
    non-zero flow, even if that is only an inflow in the label bucket.
    """
    desc_window = Window.partitionBy("account_id").orderBy(F.desc("bucket_no"))
    # A struct is copied between rows as raw bytes, whereas a wide decimal is decoded at every step.
    packed_buckets = with_opening_balance(
        buckets.withColumn("flow_0", F.struct(*DIRECTIONS))
    )
    lead_flow_cols = {
        f"flow_{offset}": F.lag("flow_0", offset).over(desc_window)
        for offset in range(1, WINDOW_BUCKETS)
    }

    def get_flow_at(direction: str, offset: int) -> Column:
        flow = F.col(f"flow_{offset}")
        return F.when(flow.isNull(), 0).otherwise(flow[direction])

    windows = packed_buckets.withColumns(lead_flow_cols).select(
        "account_id",
        "n_buckets",
        F.col("bucket_no").alias("window_start"),
        F.date_sub("bucket_end", BUCKET_DAYS).alias("first_day"),
        *(
            get_flow_at("inflow", offset).alias(name)
            for offset, name in enumerate(INFLOWS)
        ),
        *(
            get_flow_at("outflow", offset).alias(name)
            for offset, name in enumerate(OUTFLOWS)
        ),
        F.col("opening_balance").alias("initial_balance"),
        get_flow_at("inflow", LOOKBACK).alias("label_inflow"),
        get_flow_at("outflow", LOOKBACK).alias(LABEL),
    )
    is_active_sql = " OR ".join(
        f"{name} != 0" for name in (*FLOW_FEATURES, "label_inflow", LABEL)
    )
    return (
        windows.filter(_buckets_after_window() >= 0)
        .withColumns(
            {"split": split_by_time(test_size), "active": F.expr(is_active_sql)}
        )
        .select(*SAMPLE_COLUMNS, "first_day", "active")
    )


def build_samples(timelines: DataFrame, test_size: int = TEST_SIZE) -> DataFrame:
    """Build samples from timelines, keeping only the windows in which the account was active."""
    windows = sliding_windows(fill_buckets(timelines, near_activity=True), test_size)
    return windows.filter("active").select(*SAMPLE_COLUMNS)


def training_data(
    accounts: DataFrame,
    transactions: DataFrame,
    test_size: int = TEST_SIZE,
    min_history_days: int = TRAINING_HISTORY_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Build samples from a raw ledger for the accounts with enough history."""
    timelines = eligible_timelines(accounts, transactions, min_history_days, as_of)
    return build_samples(timelines, test_size)


def filter_known_balance(samples: DataFrame) -> DataFrame:
    """Drop samples whose required ``initial_balance`` feature is null (no closing balance)."""
    return samples.filter(F.isnotnull("initial_balance"))


def split_samples(samples: DataFrame) -> dict[str, DataFrame]:
    """Return one DataFrame per split, keyed by split name."""
    return {name: samples.filter(F.col("split") == name) for name in SPLITS}


def features_and_label(samples: DataFrame) -> DataFrame:
    """Convert each sample to an ordered ``features`` array and a ``label`` column."""
    return samples.select(
        *SAMPLE_KEYS,
        "split",
        F.array(*FEATURES).cast("array<double>").alias("features"),
        F.col(LABEL).cast("double").alias("label"),
    )


def training_calendar(timelines: DataFrame, test_size: int = TEST_SIZE) -> DataFrame:
    """Return each window's dates, split, and counts of active and inactive accounts."""
    nonzero_flows = F.map_filter(
        "flows", lambda _, flow: (flow.inflow != 0) | (flow.outflow != 0)
    )
    window_starts = F.transform(
        F.map_keys(nonzero_flows), lambda period: F.sequence(period - LOOKBACK, period)
    )
    active_windows = timelines.select(
        F.explode(F.array_distinct(F.flatten(window_starts))).alias("period")
    )
    period = F.col("period")
    first_period = F.col("grid.first")
    n_active = F.coalesce("count", F.lit(0))
    return (
        aggregate_by_grid_period(timelines, F.count("*").alias("n_accounts"))
        .withColumns(
            {
                "window_start": period - first_period,
                "n_buckets": F.col("grid.last") - first_period + 1,
            }
        )
        .filter(_buckets_after_window() >= 0)
        .join(active_windows.groupBy("period").count(), "period", "left")
        .select(
            "window_start",
            period_start(period, "anchor").alias("first_day"),
            period_start(period + LOOKBACK, "anchor").alias("label_start"),
            period_start(period + WINDOW_BUCKETS, "anchor").alias("label_end"),
            split_by_time(test_size).alias("split"),
            n_active.alias("n_kept"),
            (F.col("n_accounts") - n_active).alias("n_dropped"),
        )
    )


def split_summary(samples: DataFrame) -> DataFrame:
    """Return the sample count, account count and share of each split, including empty splits."""
    # Samples are already partitioned by account, so counting per account first needs no shuffle.
    account_counts = samples.groupBy("account_id").agg(
        F.count("*").alias("all_splits"),
        *(F.count_if(F.col("split") == name).alias(name) for name in SPLITS),
    )
    n_total = F.coalesce(F.sum("all_splits"), F.lit(0))

    def summarise_split(name: str) -> Column:
        n_samples = F.coalesce(F.sum(name), F.lit(0))
        return F.struct(
            F.lit(name).alias("split"),
            n_samples.alias("n_samples"),
            F.count_if(F.col(name) > 0).alias("n_accounts"),
            n_total.alias("n_total"),
            rounded_percent(n_samples, n_total).alias("share_percent"),
        )

    return account_counts.agg(
        F.array(*map(summarise_split, SPLITS)).alias("rows")
    ).select(F.inline("rows"))
