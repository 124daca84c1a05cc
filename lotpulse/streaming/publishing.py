"""Streaming producers for the topic, and the end-to-end pipeline from producers to results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotpulse.operators.catalog import (
    convert_overrides_to_readings,
    convert_samples_to_readings,
)
from lotpulse.operators.wire import encode_readings
from lotpulse.sources.stores import UpsertTarget
from lotpulse.sources.topics import Topic
from lotpulse.streaming.alarms import stream_alarms
from lotpulse.streaming.running import await_termination
from lotpulse.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger, delivery_sink
from lotpulse.streaming.windows import stream_window_stats


def publish_overrides(
    overrides: DataFrame,
    catalog: DataFrame,
    destination: Topic,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Publish each valid manual override as a full, unclamped reading.

    Delivery is exactly-once to a directory and at-least-once to Kafka.
    """
    messages = encode_readings(convert_overrides_to_readings(overrides, catalog))
    return delivery_sink(messages, destination.write, checkpoint, trigger)


def publish_sample_stream(
    samples: DataFrame,
    catalog: DataFrame,
    destination: Topic,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Publish each valid device sample as a full reading, clamped to its sensor type's range.

    Delivery is exactly-once to a directory and at-least-once to Kafka.
    """
    messages = encode_readings(convert_samples_to_readings(samples, catalog))
    return delivery_sink(messages, destination.write, checkpoint, trigger)


def run_shared_topic(
    samples: DataFrame,
    overrides: DataFrame,
    catalog: DataFrame,
    rules: DataFrame,
    topic: Topic,
    target: UpsertTarget,
    alarms: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> list[StreamingQuery]:
    """Publish samples and overrides to one topic, and derive per-minute stats and alarms from it.

    The two producers and two consumers are independent queries that share only the topic, and each
    resumes from its own checkpoint. With `AVAILABLE_NOW_TRIGGER`, the producers finish before the
    consumers start.
    """
    producers = [
        publish_sample_stream(
            samples, catalog, topic, f"{checkpoint}/samples", trigger
        ),
        publish_overrides(
            overrides, catalog, topic, f"{checkpoint}/overrides", trigger
        ),
    ]
    if trigger == AVAILABLE_NOW_TRIGGER:
        await_termination(producers)
        producers = []
    spark = samples.sparkSession
    return [
        *producers,
        stream_window_stats(
            topic.follow(spark), target, f"{checkpoint}/aggregates", trigger
        ),
        stream_alarms(
            topic.follow(spark), rules, alarms, f"{checkpoint}/alarms", trigger
        ),
    ]
