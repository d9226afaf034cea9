"""Incremental aggregates over the transaction feed, updated without rescanning old transactions."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbcast.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    fast_total,
    is_small_amount,
    sum_small_amounts,
)
from ebbcast.functions.periods import period_end, period_index
from ebbcast.incremental.entries import EntryLog
from ebbcast.operators.flows import (
    flow_aggregates,
    join_flows_to_accounts,
    shared_anchor_date,
    split_flows,
)
from ebbcast.operators.history import rename_account_key
from ebbcast.operators.joins import broadcast_if_small
from ebbcast.operators.partitions import QUARTER, repartition_by_account_quarter
from ebbcast.operators.timelines import DIRECTIONS
from ebbcast.rules import BUCKET_DAYS
from ebbcast.sources.commits import CommitLog
from ebbcast.sources.stored import KeyedTable, publish, read_published
from ebbcast.sources.tables import Ledger
from ebbcast.sources.workspace import materialise

_FLOWS_SCHEMA = f"inflow {TOTAL_TYPE}, outflow {TOTAL_TYPE}, n_transactions bigint"

# Lookups of up to this many accounts push down an IN filter, so the scan can skip Parquet pages.
_MAX_FILTER_IDS = 100


class FeedTotals(ABC):
    """A persisted aggregate table to which each feed entry contributes exactly once.

    A merge first logs the new entries as a numbered batch, and then applies each logged batch to
    the table in one commit. The table version therefore tracks how many batches have been applied,
    and a merge interrupted between the two steps is completed by the next one.
    """

    schema: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]
    # Number of table versions committed before the first batch of entries.
    opening_changes: ClassVar[int] = 0

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._entries = EntryLog(spark, f"{root}/entries")
        self._table = KeyedTable(spark, f"{root}/totals", self.schema, self.keys)

    @abstractmethod
    def _contributions(self, entries: DataFrame) -> DataFrame:
        """Map entries to rows with the grouping keys and the input columns of ``_sums``."""

    @abstractmethod
    def _sums(self) -> list[Column]:
        """Return the aggregates that combine contributions or stored rows into one row per key."""

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*self._sums())

    def merge(self, feed: DataFrame) -> None:
        """Merge a feed batch, reading and writing only the affected partitions."""
        self._catch_up()
        self._entries.record(feed)
        self._catch_up()

    def _catch_up(self) -> None:
        n_applied = self._table.version() - self.opening_changes
        for batch_id in range(n_applied + 1, self._entries.version() + 1):
            deltas = materialise(
                self._summed(self._contributions(self._entries.batch(batch_id)))
            )
            self._table.upsert(
                self._summed(deltas.unionByName(self._table.lookup(deltas)))
            )

    def _rebuild(self) -> None:
        """Recompute the table from all logged entries."""
        self._catch_up()
        self._table.rewrite(self._summed(self._contributions(self._entries.read())))

    def read(self) -> DataFrame:
        """Return all stored aggregates."""
        return self._table.read()


class DailyFlows(FeedTotals):
    """Inflow and outflow of the feed per account and day."""

    schema = f"account_id bigint, txn_date date, {_FLOWS_SCHEMA}"
    keys = ("account_id", "txn_date")

    def _contributions(self, entries: DataFrame) -> DataFrame:
        return split_flows(entries)

    def _sums(self) -> list[Column]:
        return flow_aggregates()


class DailyHistory(DailyFlows):
    """Daily flows from the feed plus a ledger, which is read only when the table is created.

    The ledger's daily rows far outnumber the feed's and are immutable. They are stored separately
    in plain Parquet, which merges skip and lookups read without resolving row versions. Those sums
    use narrow decimals, so amounts of a million or more seed the feed table instead. An account and
    day can therefore have a row in both places, and its total is the sum of the two.
    """

    opening_changes = 1

    def __init__(self, spark: SparkSession, root: str, transactions: DataFrame) -> None:
        super().__init__(spark, root)
        ledger_log = CommitLog(spark, f"{root}/ledger")
        if not self._table.version():
            publish(self._ordinary_days(transactions), ledger_log.root)
            large_transactions = transactions.filter(~is_small_amount("amount"))
            self._table.replace(self._summed(self._contributions(large_transactions)))
        # Legacy stores have no separate ledger files, because their table holds the whole ledger.
        paths = [commit.path for commit in ledger_log.current()]
        self._ledger_days = spark.read.schema(
            self.schema.replace(TOTAL_TYPE, AMOUNT_TYPE)
        ).parquet(*paths)

    def _ordinary_days(self, transactions: DataFrame) -> DataFrame:
        sums = (
            sum_small_amounts(direction).alias(direction) for direction in DIRECTIONS
        )
        return (
            self._contributions(
                repartition_by_account_quarter(transactions).filter(
                    is_small_amount("amount")
                )
            )
            .groupBy(*self.keys, QUARTER)
            .agg(*sums, F.count("*").alias("n_transactions"))
            .drop(QUARTER)
            .sortWithinPartitions("account_id")
        )

    def lookup(self, accounts: DataFrame) -> DataFrame:
        """Return all flow rows matching the given ``account_id`` values."""
        ids = accounts.select("account_id").distinct()
        ledger_days = self._ledger_days
        n_ids = ids.count()
        if n_ids <= _MAX_FILTER_IDS:
            filter_ids = [row.account_id for row in ids.collect()]
            ledger_days = ledger_days.filter(F.col("account_id").isin(filter_ids))
        # Wide decimals are slow to copy, so the ledger's sums are widened only after the join.
        feed_days = self._table.lookup(accounts).withColumn(
            "wide", F.struct(*DIRECTIONS)
        )
        return (
            ledger_days.unionByName(
                feed_days.drop(*DIRECTIONS), allowMissingColumns=True
            )
            .join(broadcast_if_small(ids, n_ids), "account_id")
            .withColumns(
                {name: F.coalesce(f"wide.{name}", name) for name in DIRECTIONS}
            )
            .drop("wide")
        )

    def read(self) -> DataFrame:
        """Return all flow rows from the ledger and the feed."""
        return self._ledger_days.unionByName(self._table.read())


class BucketFlows(FeedTotals):
    """Flows per account and non-empty 30-day bucket, seeded from a ledger and updated by the feed.

    The ledger's transactions are read only when the table is first created.
    """

    schema = f"account_id bigint, bucket_end date, {_FLOWS_SCHEMA}, n_from_feed bigint"
    keys = ("account_id", "bucket_end")
    opening_changes = 1

    def __init__(self, spark: SparkSession, root: str, ledger: Ledger) -> None:
        super().__init__(spark, root)
        self._anchor = shared_anchor_date(ledger.accounts)
        if not self._table.version():
            initial_flows = self._bucketed(ledger.transactions).withColumn(
                "n_from_feed", F.lit(0)
            )
            self._table.replace(self._summed(initial_flows))
        elif not self._is_aligned():
            raise ValueError(
                f"The buckets under {root} are aligned to another update date."
            )

    def _is_aligned(self) -> bool:
        offset = (
            self.read()
            .select(F.datediff("bucket_end", self._anchor) % BUCKET_DAYS)
            .first()
        )
        return offset is None or offset[0] == 0

    def _bucketed(self, transactions: DataFrame) -> DataFrame:
        bucket_end = period_end(period_index("txn_date", self._anchor), self._anchor)
        flows = split_flows(transactions).filter(self._anchor.isNotNull())
        return flows.withColumn("bucket_end", bucket_end)

    def _contributions(self, entries: DataFrame) -> DataFrame:
        return self._bucketed(entries).withColumn(
            "n_from_feed", F.col("n_transactions")
        )

    def _sums(self) -> list[Column]:
        return [*flow_aggregates(), F.sum("n_from_feed").alias("n_from_feed")]


class LiveBalances(FeedTotals):
    """Each account's snapshot balance, rolled forward by the entries dated after the snapshot.

    If the snapshots have changed since the table was last opened, it is rebuilt from the entry log.
    """

    schema = (
        f"account_id bigint, n_transactions bigint, last_date date, inflow {TOTAL_TYPE}, "
        f"outflow {TOTAL_TYPE}, live_balance {TOTAL_TYPE}, balance {AMOUNT_TYPE}"
    )
    keys = ("account_id",)

    def __init__(self, spark: SparkSession, root: str, accounts: DataFrame) -> None:
        super().__init__(spark, root)
        self._snapshots = rename_account_key(accounts)
        digest = self._snapshots.agg(F.bit_xor(F.xxhash64("*")).alias("digest"))
        digest_root = f"{root}/snapshot_digest"
        if (
            self._entries.version()
            and digest.first() != read_published(spark, digest_root).first()
        ):
            self._rebuild()
        publish(digest, digest_root)

    def _contributions(self, entries: DataFrame) -> DataFrame:
        flows = join_flows_to_accounts(entries, self._snapshots)
        since_snapshot = flows.filter(F.col("txn_date") > F.col("update_date"))
        return since_snapshot.withColumnRenamed("txn_date", "last_date")

    def _sums(self) -> list[Column]:
        live_balance = F.max("balance") + fast_total("inflow") + fast_total("outflow")
        return [
            *flow_aggregates(),
            F.max("last_date").alias("last_date"),
            F.max("balance").alias("balance"),
            live_balance.cast(TOTAL_TYPE).alias("live_balance"),
        ]
