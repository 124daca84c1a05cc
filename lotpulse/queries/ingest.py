"""Queries that decode, clean, publish and archive readings."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse import schemas
from lotpulse.functions.values import LOCATION_FIELDS
from lotpulse.jobs import publishing, retention
from lotpulse.operators import catalog, feed_health, wire
from lotpulse.session import new_workspace_path
from lotpulse.sources.deliveries import split_into_ordered_batches
from lotpulse.sources.tables import TableReader
from lotpulse.sources.topics import Topic
from lotpulse.streaming import feed, retries
from lotpulse.streaming.publishing import publish_overrides
from lotpulse.streaming.replay import replay
from lotpulse.streaming.running import await_termination

# Default values for the queries' timestamp parameters.
SECOND_DELIVERY_FROM = datetime(2025, 3, 11, 0, 0, tzinfo=timezone.utc)
EXPIRE_BEFORE = datetime(2025, 3, 11, 10, 0, tzinfo=timezone.utc)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode stored messages into typed columns, keeping the parsable fields of malformed ones.

    No message is dropped: one that isn't a JSON object keeps only its id.
    """
    decoded = wire.decode_readings(TableReader(spark, data_dir).messages)
    return wire.flatten_readings(decoded).select(
        "message_id",
        *schemas.SERIES_KEY,
        "value",
        "event_time",
        *LOCATION_FIELDS,
        *_metadata_columns(),
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid messages to a quarantine table and return them with their rejection reasons.

    The table preserves each raw payload so that a faulty producer can be traced.
    """
    quarantine_path = new_workspace_path(spark, "quarantine")
    wire.get_rejected_messages(TableReader(spark, data_dir).messages).write.parquet(
        quarantine_path
    )
    quarantined = spark.read.schema(schemas.QUARANTINE).parquet(quarantine_path)
    return quarantined.select("message_id", "received_at", "reason", _payload_bytes())


def salvage_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings recovered from rejected messages, with flags for the repaired defects."""
    rejected_messages = wire.get_rejected_messages(
        TableReader(spark, data_dir).messages
    )
    return wire.recover_quarantined_readings(rejected_messages).select(
        "reading_id",
        *schemas.SERIES_KEY,
        "value",
        "event_time",
        *LOCATION_FIELDS,
        "was_quoted",
        "was_untimed",
    )


def live_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into a feed table and a quarantine table, and return the feed.

    Any number of downstream jobs can consume the feed independently, without decoding messages.
    """
    workspace = new_workspace_path(spark, "live-feed")
    messages = TableReader(spark, data_dir).stream("sensor_messages")
    feed_table = feed.feed_table(spark, f"{workspace}/feed")
    quarantine_table = feed.quarantine_table(spark, f"{workspace}/quarantine")
    await_termination(
        feed.live_feed(
            messages, feed_table, quarantine_table, f"{workspace}/checkpoint"
        )
    )
    return feed_table.read().select(
        "reading_id",
        *schemas.SERIES_KEY,
        "value",
        "event_time",
        "received_at",
        *LOCATION_FIELDS,
        *_metadata_columns(),
    )


def stream_dedup_messages(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Stream messages in arrival order, deduplicate producer retries and return the result.

    A retry is byte-identical to a message received at most ten minutes earlier.
    """
    workspace = new_workspace_path(spark, "drop-retries")
    deduped_table = retries.kept_messages_table(spark, f"{workspace}/kept")
    replay(
        lambda messages: retries.drop_retries(
            messages, deduped_table, f"{workspace}/checkpoint"
        ),
        f"{workspace}/inbox",
        split_into_ordered_batches(
            TableReader(spark, data_dir).messages,
            ("received_at", "message_id"),
            batches,
        ),
    )
    return deduped_table.read().select("message_id", "received_at", _payload_bytes())


def clamp_to_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's value before and after clamping to its sensor type's range."""
    tables = TableReader(spark, data_dir)
    clamped = catalog.clamp_to_range(tables.readings, tables.catalog)
    return clamped.select(
        "reading_id", "sensor_type", "raw_value", "value", "was_clamped"
    )


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich samples of registered types with catalog metadata and a location, without clamping."""
    tables = TableReader(spark, data_dir)
    return catalog.enrich_readings(tables.samples, tables.catalog).select(
        "reading_id",
        *schemas.SERIES_KEY,
        "value",
        "event_time",
        *LOCATION_FIELDS,
        *_metadata_columns(),
    )


def merge_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with the manual overrides appended as additional readings.

    Overrides don't replace existing readings and aren't clamped, so staff can test any value.
    """
    tables = TableReader(spark, data_dir)
    return catalog.merge_overrides(
        tables.readings, tables.overrides, tables.catalog
    ).select(
        "reading_id",
        *schemas.SERIES_KEY,
        "value",
        "event_time",
        *LOCATION_FIELDS,
        *_metadata_columns(),
        "origin",
    )


def publish_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish device samples to a file-based topic and return the published messages."""
    tables = TableReader(spark, data_dir)
    topic = Topic.folder(new_workspace_path(spark, "published-samples"))
    publishing.publish_samples(tables.samples, tables.catalog, topic)
    return _load_published_messages(spark, topic)


def publish_overrides_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream manual overrides to a file-based topic and return the published messages."""
    tables = TableReader(spark, data_dir)
    workspace = new_workspace_path(spark, "published-overrides")
    topic = Topic.folder(f"{workspace}/topic")
    overrides = tables.stream("manual_overrides")
    await_termination(
        publish_overrides(overrides, tables.catalog, topic, f"{workspace}/checkpoint")
    )
    return _load_published_messages(spark, topic).drop("sensor_id")


def republish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export readings as JSON Lines and return the rows read back from the export.

    The export can be replayed through any job that reads messages, with no loss of precision.
    """
    topic = Topic.folder(new_workspace_path(spark, "republished"))
    publishing.republish_readings(TableReader(spark, data_dir).readings, topic)
    entry_count = F.zeroifnull(F.array_size(F.array_compact(F.map_values("metadata"))))
    unit, _ = _metadata_columns()
    return publishing.load_published(spark, topic).select(
        "reading_id",
        *schemas.SERIES_KEY,
        "value",
        "event_time",
        *LOCATION_FIELDS,
        unit,
        entry_count.alias("metadata_entries"),
        "payload",
    )


def archive_readings_by_date(
    spark: SparkSession,
    data_dir: str,
    second_delivery_from: datetime = SECOND_DELIVERY_FROM,
) -> DataFrame:
    """Archive readings in two batches, redeliver the second, and return the archived row counts.

    Each reading is stored exactly once under its event date, even if it arrives late or is
    delivered more than once.
    """
    readings = TableReader(spark, data_dir).readings
    archive = retention.reading_archive(spark, new_workspace_path(spark, "archive"))
    is_early = F.col("received_at") < F.lit(second_delivery_from)
    for batch_filter in (is_early, ~is_early, ~is_early):
        retention.archive_readings(readings.where(batch_filter), archive)
    return retention.archive_contents(archive)


def expire_raw_readings(
    spark: SparkSession, data_dir: str, cut_off: datetime = EXPIRE_BEFORE
) -> DataFrame:
    """Expire old rows from a copy of the readings and return their hourly rollup.

    Raw rows are expensive to retain, so long-term charts use aggregates per sensor and hour.
    """
    workspace = new_workspace_path(spark, "expiry")
    raw_store = retention.raw_store(spark, f"{workspace}/raw")
    summary_store = retention.summary_store(spark, f"{workspace}/summary")
    raw_store.create(TableReader(spark, data_dir).readings)
    retention.expire_raw_readings(raw_store, summary_store, cut_off)
    return retention.hourly_summary(summary_store)


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields by JSON type, with occurrence counts and first-seen times.

    Decoding ignores unknown fields, so this report is where producer schema drift shows up.
    """
    return feed_health.profile_payload_fields(TableReader(spark, data_dir).messages)


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load and missing offsets for each topic partition."""
    return feed_health.audit_topic_partitions(TableReader(spark, data_dir).messages)


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings with each type of data quality issue, per lot."""
    tables = TableReader(spark, data_dir)
    return feed_health.build_feed_quality_report(tables.readings, tables.catalog)


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the lag from event time to arrival time, per lot and hour.

    Rising lag means that alarms reach staff late. Negative lag means a sensor's clock is ahead.
    """
    return feed_health.ingest_lag(TableReader(spark, data_dir).readings)


def late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much late data each of five watermark delays would drop, per sensor type.

    A longer delay drops fewer readings, but keeps more state and closes windows later.
    """
    return feed_health.late_reading_audit(TableReader(spark, data_dir).readings)


def _metadata_columns() -> list[Column]:
    return [
        F.try_element_at("metadata", F.lit(key)).alias(key)
        for key in ("unit", "description")
    ]


def _payload_bytes() -> Column:
    return F.octet_length("payload").alias("payload_bytes")


def _load_published_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    return publishing.load_published(spark, topic).select(
        "reading_id",
        *schemas.SERIES_KEY,
        "value",
        F.col("timestamp").alias("timestamp_text"),
        *_metadata_columns(),
        *LOCATION_FIELDS,
        "payload",
    )
