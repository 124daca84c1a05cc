"""Jobs that publish stored rows as JSON messages and read those messages back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotpulse.functions.values import is_finite, all_not_null
from lotpulse.operators.catalog import convert_samples_to_readings
from lotpulse.operators.wire import decode_published, encode_readings
from lotpulse.plans.repeats import deduplicate_by_id
from lotpulse.sources.topics import Topic


def publish_readings(readings: DataFrame, destination: Topic) -> None:
    """Write one unkeyed JSON message per row."""
    destination.write(encode_readings(readings))


def publish_samples(samples: DataFrame, catalog: DataFrame, destination: Topic) -> None:
    """Clamp raw device samples to their range, enrich them from the catalog and publish them."""
    publish_readings(convert_samples_to_readings(samples, catalog), destination)


def republish_readings(readings: DataFrame, destination: Topic) -> None:
    """Replay archived readings to a topic, dropping invalid and duplicate rows."""
    valid_readings = readings.where(
        all_not_null("sensor_type", "event_time") & is_finite()
    )
    publish_readings(deduplicate_by_id(valid_readings, "reading_id"), destination)


def load_published(spark: SparkSession, topic: Topic) -> DataFrame:
    """Return the `payload` and decoded fields of every published message."""
    return decode_published(topic.read(spark))
