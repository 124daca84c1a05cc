"""The ingestion job, which decodes each topic message once for all downstream consumers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotpulse import schemas
from lotpulse.functions.values import all_not_null
from lotpulse.operators.alarms import build_outbox_entries, proximity_alerts
from lotpulse.operators.wire import (
    decode_readings,
    quarantine_bad_records,
    with_received_at,
)
from lotpulse.plans.reuse import cached
from lotpulse.sources.delivery_log import DeliveryLog
from lotpulse.streaming.running import MAX_RESTARTS, RETRY_DELAY, run_with_restarts
from lotpulse.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger, delivery_sink


def feed_table(spark: SparkSession, path: str) -> DeliveryLog:
    """Open the table of readings decoded from valid messages."""
    return DeliveryLog(spark, path, schemas.READINGS)


def quarantine_table(spark: SparkSession, path: str) -> DeliveryLog:
    """Open the table of invalid messages, with their payloads and rejection reasons."""
    return DeliveryLog(spark, path, schemas.QUARANTINE)


def outbox_table(spark: SparkSession, path: str) -> DeliveryLog:
    """Open the table of proximity notifications, with each reading's sensor type and value."""
    return DeliveryLog(
        spark,
        path,
        f"{schemas.OUTBOX}, received_at timestamp, sensor_type string, value double",
    )


def live_feed(
    messages: DataFrame,
    feed: DeliveryLog,
    quarantine: DeliveryLog,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    outbox: DeliveryLog | None = None,
) -> StreamingQuery:
    """Append valid messages to `feed` as readings, and invalid messages to `quarantine`.

    Proximity alerts are written to `outbox` if provided. All tables share the same source offsets,
    so the topic is read and decoded once. A partially written batch is completed on restart.
    """
    for table in filter(None, [feed, quarantine, outbox]):
        table.create()

    def write_batch(batch: DataFrame, delivery_name: str) -> None:
        with cached(batch):
            readings, bad_records = quarantine_bad_records(batch)
            feed.add(readings, delivery_name)
            quarantine.add(bad_records, delivery_name)
            if outbox is not None:
                extra_cols = "received_at", "sensor_type", "value"
                outbox.add(
                    build_outbox_entries(proximity_alerts(readings), *extra_cols),
                    delivery_name,
                )

    decoded = decode_readings(with_received_at(messages))
    output = decoded.withColumn(
        "payload", F.when(all_not_null("reason"), F.col("payload"))
    )
    return delivery_sink(output, write_batch, checkpoint, trigger)


def consume_with_retries(
    messages: DataFrame,
    feed: DeliveryLog,
    quarantine: DeliveryLog,
    outbox: DeliveryLog,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    pause: timedelta = RETRY_DELAY,
    restarts: int = MAX_RESTARTS,
) -> None:
    """Run `live_feed` with all three tables, logging each failure and restarting after `pause`.

    Retries stop only after `restarts` consecutive attempts fail without completing a batch.
    """

    def start_query() -> StreamingQuery:
        return live_feed(messages, feed, quarantine, checkpoint, trigger, outbox)

    run_with_restarts(start_query, restarts, pause)


def read_feed_stream(spark: SparkSession, feed: str) -> DataFrame:
    """Stream readings from the feed. Each consumer tracks its progress in its own checkpoint."""
    return feed_table(spark, feed).follow()
