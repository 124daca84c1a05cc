"""Retention jobs for raw readings: archive by event date, or retain briefly and then summarise."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse import schemas
from lotpulse.functions.times import HOUR, floor_to_period, utc_date
from lotpulse.functions.values import is_finite, merge_value_stats, value_stats
from lotpulse.operators.readings import deduplicate_readings
from lotpulse.operators.wire import recover_quarantined_readings
from lotpulse.plans.lookups import broadcast_if_small
from lotpulse.plans.reuse import checkpointed
from lotpulse.sources.stores import (
    ArchiveTable,
    ExpiringTable,
    KeyedTable,
    PartitionedTable,
)

_SUMMARY_KEY = [*schemas.SERIES_KEY, "hour_start"]
_SUMMARY_PARTS_SCHEMA = (
    "sensor_id string, sensor_type string, hour_start timestamp, reading_count bigint, "
    "value_count bigint, avg_value double, min_value double, max_value double, part_id bigint"
)


def reading_archive(spark: SparkSession, path: str) -> KeyedTable:
    """Return the archive table, keyed by `reading_id` and partitioned by UTC event date."""
    event_date = utc_date("event_time")
    return ArchiveTable(
        spark, path, schemas.READINGS, ["reading_id"], "event_date", event_date
    )


def archive_readings(readings: DataFrame, archive: KeyedTable) -> None:
    """Insert readings missing from the archive, scanning only matching dates and arrival times."""
    archive.create()
    archive.insert_missing(readings, "received_at")


def salvage_quarantine(quarantine: DataFrame, archive: KeyedTable) -> None:
    """Recover readings from quarantined messages and archive them without duplicates."""
    # Checkpoint because archiving reads its input several times and decoding is expensive.
    archive_readings(checkpointed(recover_quarantined_readings(quarantine)), archive)


def archive_contents(archive: KeyedTable) -> DataFrame:
    """Return the archived reading count and arrival time range per event date and sensor type."""
    return (
        archive.scan()
        .groupBy("event_date", "sensor_type")
        .agg(
            F.count("*").alias("reading_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def raw_store(spark: SparkSession, path: str) -> ExpiringTable:
    """Return the raw readings table, partitioned by arrival date so expiry skips newer dates."""
    return ExpiringTable(
        spark, path, schemas.READINGS, "received_date", utc_date("received_at")
    )


def summary_store(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the hourly summary table, with one partition per expiry run and arrival date."""
    return PartitionedTable(
        spark, path, _SUMMARY_PARTS_SCHEMA, "part_id", F.col("part_id")
    )


def expire_raw_readings(
    raw: ExpiringTable, summary: PartitionedTable, cut_off: datetime
) -> None:
    """Summarise the readings received before `cut_off`, and only then delete them from `raw`.

    Each date's expired readings go to a summary partition keyed by the id of the earliest arrival.
    After an interrupted run, that reading is still the date's earliest, so a retry overwrites the
    partition instead of appending, even with a different cut-off. Once the readings are deleted, a
    later run creates a new partition. No data is lost or double-counted.
    """
    raw.create()
    summary.create()
    is_expired = F.col("received_at") < F.lit(cut_off)
    partition_filter = F.col("received_date") <= utc_date(F.lit(cut_off))
    expired = raw.scan().where(partition_filter & is_expired)
    first_reading_id = F.min_by("reading_id", F.struct(*schemas.ARRIVAL_ORDER))
    part_ids = checkpointed(
        expired.groupBy("received_date").agg(first_reading_id.alias("part_id"))
    )
    hour_start = floor_to_period("event_time", HOUR).alias("hour_start")
    finite_value = F.when(is_finite(), F.col("value")).alias("value")

    summary.rebuild_partitions(
        deduplicate_readings(
            expired, "received_date", *schemas.SERIES_KEY, hour_start, finite_value
        )
        .groupBy("received_date", *_SUMMARY_KEY)
        .agg(*value_stats(), F.count("value").alias("value_count"))
        .join(broadcast_if_small(part_ids), "received_date")
    )
    raw.expire(is_expired, partition_filter)


def hourly_summary(summary: PartitionedTable) -> DataFrame:
    """Return statistics of expired readings per sensor, type and hour, merged across partitions."""
    reading_count, *statistics = merge_value_stats(weight="value_count")
    value_count = F.sum("value_count").alias("value_count")
    return (
        summary.read()
        .groupBy(*_SUMMARY_KEY)
        .agg(reading_count, value_count, *statistics)
    )
