"""Shared helpers for starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, root: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint under ``root``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    changes: DataFrame,
    merge: Callable[[DataFrame], None],
    root: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of new or changed rows to ``merge``.

    After a failure Spark replays the last batch, so ``merge`` must be idempotent.
    """
    writer = changes.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: merge(batch)
    )
    return start(writer, root, interval)
