"""Approximate aggregations using mergeable sketches: one scan, and only sketches are shuffled."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbcast.functions.money import AMOUNT_TYPE, from_cents, to_cents
from ebbcast.functions.periods import period_end, period_index
from ebbcast.functions.statistics import safe_divide
from ebbcast.operators.flows import shared_anchor_date
from ebbcast.operators.history import filter_valid_transactions
from ebbcast.rules import FEATURES, LABEL, LOOKBACK

AMOUNT_PERCENTILES = (50, 90, 99)
FEATURE_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# KLL sketch sizes. Rank errors are below 0.14% and 0.06% respectively, with 99% confidence.
_AMOUNT_SKETCH_K = 2048
_FEATURE_SKETCH_K = 5120

# HyperLogLog sizes as powers of two. Their standard errors are 0.6% and 0.3%.
_BUCKET_SKETCH_BITS = 15
_LEDGER_SKETCH_BITS = 17

# Number of salt values used to distribute the first merge of each key's sketches.
_MERGE_GROUPS = 256


class _Sketch(NamedTuple):
    build: Column
    merge: Callable[[str], Column]


def _distinct_sketch(value: Column, bits: int) -> _Sketch:
    return _Sketch(F.hll_sketch_agg(value, bits), F.hll_union_agg)


def _quantile_sketch(amount: Column, k: int) -> _Sketch:
    # Use integer cents so that every estimate is an amount present in the data.
    return _Sketch(
        F.kll_sketch_agg_bigint(to_cents(amount), k),
        lambda name: F.kll_merge_agg_bigint(name, k),
    )


def _percentile(sketch_col: str, percent: int) -> Column:
    return from_cents(
        F.kll_sketch_get_quantile_bigint(sketch_col, F.lit(percent / 100))
    )


def _aggregate_sketches(
    df: DataFrame, keys: Sequence[str], **sketches: _Sketch
) -> DataFrame:
    """Compute the exact row count (``n_rows``) and the named sketches per key.

    Keys have low cardinality and every scan task emits a sketch for each, so the aggregation is
    salted and runs in two stages. Otherwise one task would merge a sketch from every input split.
    """
    salt = (F.spark_partition_id() % _MERGE_GROUPS).alias("lane")
    build_exprs = [sketch.build.alias(name) for name, sketch in sketches.items()]
    merge_exprs = [sketch.merge(name).alias(name) for name, sketch in sketches.items()]
    return (
        df.select("*", salt)
        .groupBy(*keys, "lane")
        .agg(F.count("*").alias("n_rows"), *build_exprs)
        .groupBy(*keys)
        .agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"), *merge_exprs)
    )


def _nonzero_transactions(transactions: DataFrame, anchor: Column) -> DataFrame:
    nonzero = filter_valid_transactions(transactions).filter(
        (F.col("amount") != 0) & anchor.isNotNull()
    )
    return nonzero.withColumn("period", period_index("txn_date", anchor))


def amount_quantiles(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of the absolute non-zero amounts per bucket and direction."""
    anchor = shared_anchor_date(accounts)
    direction = F.when(F.col("amount") > 0, "inflow").otherwise("outflow")
    return _aggregate_sketches(
        _nonzero_transactions(transactions, anchor).withColumn("direction", direction),
        ["period", "direction"],
        sizes=_quantile_sketch(F.abs("amount"), _AMOUNT_SKETCH_K),
    ).select(
        period_end(F.col("period"), anchor).alias("bucket_end"),
        "direction",
        F.col("n_rows").alias("n_transactions"),
        *(
            _percentile("sizes", pct).cast(AMOUNT_TYPE).alias(f"p{pct}")
            for pct in AMOUNT_PERCENTILES
        ),
    )


def feature_quantiles(samples: DataFrame) -> DataFrame:
    """Estimate percentiles of each feature and of the label over the given samples."""
    unpivoted = samples.unpivot([], [*FEATURES, LABEL], "column_name", "value")
    estimates = [
        F.struct(
            F.lit(pct).alias("pct"),
            F.col("n_rows").alias("n_samples"),
            _percentile("spread", pct).alias("estimate"),
        )
        for pct in FEATURE_PERCENTILES
    ]
    return _aggregate_sketches(
        unpivoted,
        ["column_name"],
        spread=_quantile_sketch(F.col("value"), _FEATURE_SKETCH_K),
    ).select("column_name", F.inline(F.array(*estimates)))


def active_accounts(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Estimate distinct active accounts per bucket and per trailing seven-bucket window."""
    anchor = shared_anchor_date(accounts)
    period = F.col("period")
    window_last = F.col("window_last")
    buckets = _aggregate_sketches(
        _nonzero_transactions(transactions, anchor),
        ["period"],
        accounts=_distinct_sketch(F.col("account_id"), _BUCKET_SKETCH_BITS),
    )

    def get_last_bucket_value(value: Column) -> Column:
        return F.max(F.when(period == window_last, value))

    # Explode each bucket's sketch, rather than its transactions, into its seven windows.
    return (
        buckets.withColumn(
            "window_last", F.explode(F.sequence(period, period + LOOKBACK))
        )
        .groupBy(period_end(window_last, anchor).alias("bucket_end"))
        .agg(
            get_last_bucket_value(F.col("n_rows")).alias("n_transactions"),
            get_last_bucket_value(F.hll_sketch_estimate("accounts")).alias(
                "bucket_accounts"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("window_accounts"),
        )
        .filter(F.isnotnull("n_transactions"))
    )


def duplicate_share(transactions: DataFrame) -> DataFrame:
    """Count rows exactly, and estimate distinct rows, distinct accounts and the duplicate rate."""
    # xxhash64 skips nulls, so add null flags to distinguish rows differing only in null position.
    row_hash = F.xxhash64(*transactions.columns, *map(F.isnull, transactions.columns))
    n_rows = F.col("n_rows")
    distinct_rows = F.least(F.hll_sketch_estimate("hashes"), n_rows)
    return _aggregate_sketches(
        transactions,
        [],
        hashes=_distinct_sketch(row_hash, _LEDGER_SKETCH_BITS),
        accounts=_distinct_sketch(F.col("account_id"), _LEDGER_SKETCH_BITS),
    ).select(
        n_rows,
        distinct_rows.alias("distinct_rows"),
        F.hll_sketch_estimate("accounts").alias("distinct_accounts"),
        (1 - safe_divide(distinct_rows, n_rows)).alias("duplicate_share"),
    )
