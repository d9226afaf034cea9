"""Gap-filled time series of buckets for each account.

A *timeline* is one row per account, with a map ``flows`` from period to inflow and outflow. It is
built from bucket totals, so it holds about a dozen entries per year of history regardless of
transaction volume. Gaps are filled after the last shuffle, so empty buckets are never shuffled.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbcast.functions.money import coalesce_zero
from ebbcast.functions.periods import period_end
from ebbcast.operators.flows import shared_anchor_date, split_flows, sum_by_period
from ebbcast.operators.history import has_min_history
from ebbcast.rules import BUCKET_DAYS, LOOKBACK, TRAINING_HISTORY_DAYS

DIRECTIONS = ("inflow", "outflow")
BUCKET_COLUMNS = ("account_id", "bucket_no", "bucket_end", *DIRECTIONS)


def build_timelines(accounts: DataFrame, flows: DataFrame, anchor: Column) -> DataFrame:
    """Aggregate dated flows into timelines, with ``first_date`` and the first and last period.

    Accounts found in ``accounts`` are flagged ``known`` and get a ``balance`` and ``update_date``.
    Snapshots are unioned with the buckets and share their shuffle, which avoids a join. Periods
    are indexed relative to the ``anchor`` date.
    """
    snapshots = accounts.select(
        F.col("id").alias("account_id"),
        F.struct("balance", "update_date").alias("snapshot"),
    )
    map_entry = F.when(F.isnotnull("period"), F.struct("period", F.struct(*DIRECTIONS)))
    periods = F.map_keys("flows")
    # An account's buckets are spread across partitions, so partial aggregation would not help.
    aggregated = (
        sum_by_period(flows, anchor)
        .unionByName(snapshots, allowMissingColumns=True)
        .repartition("account_id")
        .groupBy("account_id")
        .agg(
            F.map_from_entries(F.collect_list(map_entry)).alias("flows"),
            F.min("first_date").alias("first_date"),
            F.max("snapshot").alias("snapshot"),
        )
    )
    timelines = aggregated.filter(F.size("flows") > 0).select(
        "account_id",
        "flows",
        "first_date",
        F.array_min(periods).alias("first_period"),
        F.array_max(periods).alias("last_period"),
        F.isnotnull("snapshot").alias("known"),
        "snapshot.*",
    )
    return timelines.withColumn("anchor", anchor)


def flow_for_period(period: Column, direction: str) -> Column:
    """Return a timeline's inflow or outflow for a period, defaulting to 0."""
    return coalesce_zero(F.try_element_at("flows", period)[direction])


def _shared_timelines(
    accounts: DataFrame, transactions: DataFrame, as_of: date | None
) -> DataFrame:
    anchor = shared_anchor_date(accounts, as_of)
    return build_timelines(accounts, split_flows(transactions), anchor)


def _period_bounds() -> Column:
    return F.struct(
        F.min("first_period").alias("first"), F.max("last_period").alias("last")
    )


def _with_grid(timelines: DataFrame) -> DataFrame:
    """Add ``grid``, the first and last period across all timelines.

    The bounds are derived from the maps, so the subquery and the main query need an identical
    shuffle. Spark reuses that exchange, and the ledger is scanned only once.
    """
    return timelines.withColumn("grid", timelines.agg(_period_bounds()).scalar())


def eligible_timelines(
    accounts: DataFrame,
    transactions: DataFrame,
    min_history_days: int = TRAINING_HISTORY_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Return timelines and balances for accounts with enough history, with their grid bounds."""
    timelines = _shared_timelines(accounts, transactions, as_of)
    return _with_grid(timelines.filter(has_min_history(min_history_days)))


def aggregate_by_grid_period(timelines: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return one row per grid ``period``, each with the given aggregates over all timelines."""
    periods = F.explode(F.sequence("grid.first", "grid.last"))
    totals = timelines.agg(
        F.max("anchor").alias("anchor"), _period_bounds().alias("grid"), *agg_exprs
    )
    return totals.withColumn("period", periods)


def fill_buckets(timelines: DataFrame, *, near_activity: bool = False) -> DataFrame:
    """Explode timelines into one row per account and grid bucket, filling gaps with zeros.

    ``near_activity`` drops leading and trailing buckets that can't start a window containing a
    transaction. This stops a single old outlier date from extending every other account's series.
    """
    grid_first = F.col("grid.first")
    grid_last = F.col("grid.last")
    period = F.col("period")
    first, last = grid_first, grid_last
    if near_activity:
        first = F.greatest(grid_first, F.col("first_period") - LOOKBACK)
        last = F.col("last_period")
    return (
        timelines.withColumn("period", F.explode(F.sequence(first, last)))
        .withColumns(
            {
                "bucket_no": period - grid_first,
                "n_buckets": grid_last - grid_first + 1,
                "bucket_end": period_end(period, "anchor"),
                **{
                    direction: flow_for_period(period, direction)
                    for direction in DIRECTIONS
                },
            }
        )
        .drop("flows", "grid")
    )


def monthly_flows(
    accounts: DataFrame, transactions: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return inflow and outflow per bucket for all transacting accounts, including unknown ones."""
    timelines = _shared_timelines(accounts, transactions, as_of)
    return fill_buckets(_with_grid(timelines)).select(*BUCKET_COLUMNS)


def flow_matrix(timelines: DataFrame) -> DataFrame:
    """Return one row per account and direction, with an ``amounts`` array covering the grid."""
    first = F.col("grid.first")
    last = F.col("grid.last")

    def build_series(direction: str) -> Column:
        amounts = F.transform(
            F.sequence(first, last), lambda period: flow_for_period(period, direction)
        )
        return F.struct(
            F.lit(direction).alias("direction"),
            period_end(first, "anchor").alias("first_bucket_end"),
            period_end(last, "anchor").alias("last_bucket_end"),
            amounts.alias("amounts"),
        )

    return timelines.select(
        "account_id", F.inline(F.array(*map(build_series, DIRECTIONS)))
    )


def pivot_flow_matrix(matrix: DataFrame) -> DataFrame:
    """Pivot a flow matrix to one column per bucket, named by the bucket's end date."""
    grid = matrix.select(
        "first_bucket_end", F.size("amounts").alias("n_buckets")
    ).first()
    bucket_cols = [
        F.col("amounts")[bucket_no].alias(
            (
                grid.first_bucket_end + timedelta(days=bucket_no * BUCKET_DAYS)
            ).isoformat()
        )
        for bucket_no in range(grid.n_buckets if grid else 0)
    ]
    return matrix.select("account_id", "direction", *bucket_cols)
