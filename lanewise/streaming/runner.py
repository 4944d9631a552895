"""Run streaming queries with a ``foreachBatch`` consumer."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lanewise.storage.location import Location


class BatchConsumer(Protocol):
    """Processes micro-batches. After an interruption, Spark replays the last batch with the same label."""

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Process a micro-batch idempotently, skipping writes already committed under ``label``."""


def start(
    stream_df: DataFrame,
    consumer: BatchConsumer,
    workspace: Location,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that processes available data, or runs indefinitely given a trigger interval like ``"5 minutes"``.

    Labels are derived from batch IDs, so the checkpoint is stored in ``workspace`` alongside the consumer's tables.
    The checkpoint and tables must be moved or deleted together.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", (workspace / "progress").path
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: consumer.absorb(batch_df, f"batch-{batch_id}")
    ).start()


def run_available_now(
    stream_df: DataFrame, consumer: BatchConsumer, workspace: Location
) -> None:
    """Process all available data since the last checkpoint, then return."""
    query = start(stream_df, consumer, workspace)
    try:
        query.awaitTermination()
    finally:
        query.stop()
