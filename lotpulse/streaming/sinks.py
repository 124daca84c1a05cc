"""Streaming sinks. Each is checkpointed and safe to restart."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

Trigger = Mapping[str, Any]

# Arguments for `DataStreamWriter.trigger`: process all available data and stop, or keep running.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
PROCESSING_TIME_TRIGGER: Trigger = {"processingTime": "0 seconds"}


def append_sink(
    df: DataFrame,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    format: str = "parquet",
    **options: str,
) -> StreamingQuery:
    """Append rows using a built-in Spark sink.

    A file sink logs its committed batches, so readers see every row exactly once and can read the
    table as a stream.
    """
    return _writer(df, checkpoint, trigger).format(format).options(**options).start()


def micro_batch_sink(
    df: DataFrame,
    write: Callable[[DataFrame], None],
    checkpoint: str,
    trigger: Trigger,
    mode: str = "update",
) -> StreamingQuery:
    """Call `write` on each micro-batch. It must be idempotent, as a restart may replay a batch."""
    return numbered_batch_sink(
        df, lambda batch, _: write(batch), checkpoint, trigger, mode
    )


def numbered_batch_sink(
    df: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Call `write` with each micro-batch and its batch ID, which is stable across replays."""
    return _writer(df, checkpoint, trigger).outputMode(mode).foreachBatch(write).start()


def delivery_sink(
    df: DataFrame,
    write: Callable[[DataFrame, str], None],
    checkpoint: str,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Call `write` with each micro-batch and its `delivery_name`."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write(batch, delivery_name(batch, batch_id))

    return numbered_batch_sink(df, write_batch, checkpoint, trigger, mode)


def delivery_name(batch: DataFrame, batch_id: int) -> str:
    """Return the current batch's idempotency key, stable across replays and unique across jobs."""
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query_id is None:
        raise RuntimeError("No micro-batch is running in this thread")
    return f"{query_id}-{batch_id:010d}"


def _writer(df: DataFrame, checkpoint: str, trigger: Trigger) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
