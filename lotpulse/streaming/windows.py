"""Streaming window aggregations with three strategies for handling late data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotpulse.functions.times import (
    MINUTE,
    format_interval,
    floor_to_period,
    add_duration,
)
from lotpulse.functions.values import is_finite, all_not_null, value_stats
from lotpulse.operators.aggregates import window_stats
from lotpulse.operators.wire import decode_readings, with_received_at
from lotpulse.plans.reuse import cached
from lotpulse.schemas import BASE_PAYLOAD, COUNTED_AGGREGATES
from lotpulse.session import temporary_settings
from lotpulse.sources.stores import UpsertTarget
from lotpulse.streaming.feed import quarantine_table
from lotpulse.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append_sink,
    delivery_sink,
    micro_batch_sink,
)
from lotpulse.streaming.stream_time import NO_DATA_BATCHES_SETTING

CLOSED_WINDOWS_SCHEMA = f"parking_lot string, {COUNTED_AGGREGATES}"

_REJECT_COLUMNS = ("message_id", "received_at", "reason", "payload")

# State retention for rejected messages. Must exceed any backward adjustment of the system clock.
_REJECTS_STAY = 5 * MINUTE


def stream_window_stats(
    messages: DataFrame,
    target: UpsertTarget,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    quarantine: str | None = None,
    duration: timedelta = MINUTE,
) -> StreamingQuery:
    """Upsert window statistics per sensor type into `target`, including every valid message.

    Late messages are never dropped, so window state is never evicted: it grows by one row per
    sensor type and window, regardless of volume. Each batch writes only the windows it updated.

    Invalid messages are excluded and written to the `quarantine` table if one is given. To read
    and decode the topic only once, each goes through the same aggregation as its own group.
    Only those groups carry a batch timestamp, and a watermark on it evicts them from the state.
    """
    target.create()
    decoded_df = decode_readings(with_received_at(messages), BASE_PAYLOAD)
    is_valid = F.col("reason").isNull()
    if quarantine is None:
        decoded_df, quarantine_target = decoded_df.where(is_valid), None
    else:
        quarantine_target = quarantine_table(messages.sparkSession, quarantine)
        quarantine_target.create()
    aggregated_df = (
        decoded_df.select(
            F.when(is_valid, F.col("reading")).alias("reading"),
            F.when(~is_valid, F.struct(*_REJECT_COLUMNS)).alias("reject"),
            F.when(~is_valid, F.current_timestamp()).alias("rejected_at"),
        )
        .withWatermark("rejected_at", format_interval(_REJECTS_STAY))
        .groupBy(
            "reading.sensor_type",
            floor_to_period("reading.event_time", duration).alias("window_start"),
            "reject",
            "rejected_at",
        )
        .agg(*value_stats("reading.value"))
        .withColumn("window_end", add_duration("window_start", duration))
    )

    def write_batch(batch_df: DataFrame, delivery_id: str) -> None:
        if quarantine_target is None:
            target.upsert(batch_df)
            return
        with cached(batch_df):
            quarantine_target.add(
                batch_df.where(all_not_null("reject")).select("reject.*"), delivery_id
            )
            target.upsert(batch_df.where(~all_not_null("reject")))

    with temporary_settings(messages.sparkSession, {NO_DATA_BATCHES_SETTING: "false"}):
        return delivery_sink(
            aggregated_df, write_batch, f"{checkpoint}/windows", trigger, "update"
        )


def stream_watermarked_stats(
    readings: DataFrame,
    target: UpsertTarget,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    delay: timedelta = MINUTE,
    duration: timedelta = MINUTE,
) -> StreamingQuery:
    """Upsert window statistics into `target`, using a watermark to bound the state.

    A window is evicted `delay` after it ends, and readings that arrive for it later are dropped.
    """
    target.create()
    watermarked_df = _drop_future_readings(readings).withWatermark(
        "event_time", format_interval(delay)
    )
    return micro_batch_sink(
        window_stats(watermarked_df, duration), target.upsert, checkpoint, trigger
    )


def stream_closed_windows(
    readings: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    delay: timedelta = MINUTE,
    duration: timedelta = MINUTE,
) -> StreamingQuery:
    """Append finalized window statistics per parking lot and sensor type to `table`.

    Each window is emitted once, `delay` after it ends, and includes the readings received before
    that cutoff. Filtering on `received_at` rather than on the current batch's watermark makes
    the result deterministic.
    """
    closes_at = add_duration(floor_to_period("event_time", duration), duration + delay)
    on_time_df = (
        _drop_future_readings(readings)
        .withColumn("parking_lot", F.col("location.parking_lot"))
        .where(all_not_null("parking_lot") & (F.col("received_at") < closes_at))
        .withWatermark("event_time", format_interval(delay))
    )
    stats_df = window_stats(on_time_df, duration, keys=["parking_lot", "sensor_type"])
    return append_sink(stats_df, checkpoint, trigger, path=table)


def _drop_future_readings(readings: DataFrame) -> DataFrame:
    """Drop readings timestamped after their arrival, or without a sensor type or finite value.

    A single future-dated reading could otherwise advance the watermark far past valid data.
    """
    is_not_future = F.col("event_time") <= F.col("received_at")
    return readings.where(all_not_null("sensor_type") & is_finite() & is_not_future)
