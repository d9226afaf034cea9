"""Append-only log of ingested feed entries, used for deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbcast.operators.feed import deduplicate_entries
from ebbcast.sources.stored import AppendTable
from ebbcast.sources.tables import TRANSACTIONS_SCHEMA


class EntryLog(AppendTable):
    """A log that stores each entry once, in the batch that first delivered it.

    Redeliveries can be arbitrarily late, so no watermark could safely evict an id. Storing the ids
    in Parquet instead of streaming state lets them grow without memory pressure on the executors.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, f"entry_id bigint, {TRANSACTIONS_SCHEMA}")

    def record(self, feed: DataFrame) -> None:
        """Append the entries that are not already in the log."""
        new_entries = deduplicate_entries(feed)
        if self.version():
            # Ids are roughly time-ordered, so the scan skips most of the older files.
            new_entries = new_entries.join(self.near(feed), "entry_id", "left_anti")
        self.append(new_entries)
