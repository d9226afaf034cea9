"""The transaction feed: entries delivered after the ledger cutoff, possibly late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbcast.operators.history import filter_valid_transactions


def deduplicate_entries(feed: DataFrame) -> DataFrame:
    """Deduplicate valid entries by ``entry_id``. Redeliveries are identical to the original."""
    return (
        filter_valid_transactions(feed).drop("received_at").dropDuplicates(["entry_id"])
    )


def union_feed_entries(transactions: DataFrame, entries: DataFrame) -> DataFrame:
    """Union the ledger's transactions with already deduplicated feed entries."""
    return transactions.unionByName(entries.select(*transactions.columns))


def split_into_batches(messages: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a backlog into equal ``received_at`` intervals. Every row is in exactly one batch."""
    if n_batches < 1:
        raise ValueError(f"n_batches must be at least 1, got {n_batches}.")
    if n_batches == 1:
        return [messages]
    received_at = F.col("received_at")
    min_micros, max_micros = messages.agg(
        F.unix_micros(F.min(received_at)), F.unix_micros(F.max(received_at))
    ).first()
    if min_micros is None:
        return [messages] * n_batches
    interval_micros = (max_micros - min_micros) // n_batches + 1
    bounds = [
        F.timestamp_micros(F.lit(min_micros + i * interval_micros))
        for i in range(n_batches + 1)
    ]
    return [
        messages.filter((received_at >= start) & (received_at < end))
        for start, end in zip(bounds, bounds[1:])
    ]
