"""Jobs that maintain aggregate tables: upserts, backfills and multi-resolution rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpulse.functions.times import utc_date
from lotpulse.functions.values import is_finite
from lotpulse.operators.aggregates import (
    COARSER_RESOLUTIONS,
    coarser_history,
    minute_history,
    window_stats,
)
from lotpulse.operators.history import (
    WRITE_ORDER,
    get_latest_writes,
    build_backfill_report,
)
from lotpulse.operators.readings import deduplicate_readings
from lotpulse.operators.sketches import build_hourly_sensor_sketches
from lotpulse.plans.reuse import cached, checkpointed
from lotpulse.sources.deliveries import split_into_ordered_batches
from lotpulse.sources.stores import PartitionedTable, UpsertTarget

SENSOR_SKETCHES_SCHEMA = "sensor_type string, hour_start timestamp, sketch binary"


def upsert_aggregates(writes: DataFrame, table: UpsertTarget, batches: int = 1) -> None:
    """Upsert window aggregates in write order, so that the last write wins for each key."""
    table.create()
    for batch in split_into_ordered_batches(writes, WRITE_ORDER, batches):
        table.upsert(get_latest_writes(batch))


def backfill_aggregates(readings: DataFrame, table: UpsertTarget) -> DataFrame:
    """Recompute and upsert the minute aggregates for `readings`, and return a per-window report.

    The report is checkpointed before the table changes, so it stays valid afterwards. The job is
    idempotent, even after an interrupted run.
    """
    table.create()
    valid_readings = deduplicate_readings(
        readings.where(is_finite()), "sensor_type", "event_time", "value"
    )
    report = checkpointed(
        build_backfill_report(table.read(), window_stats(valid_readings))
    )
    table.upsert(report.where(F.col("action") != "kept"))
    return report


def write_zoomable_history(readings: DataFrame, path: str) -> DataFrame:
    """Overwrite a table with minute, hour and day aggregates, partitioned by resolution.

    Only minute aggregates are computed from the readings; the rest roll up from the stored minutes.
    Each run overwrites all three partitions, so it also recovers from an interrupted run.
    """
    minute_stats = minute_history(readings)
    spark = readings.sparkSession
    schema = minute_stats.schema.toDDL()
    table = PartitionedTable(spark, path, schema, "resolution", F.col("resolution"))
    table.create()
    table.rebuild_partitions(minute_stats, ["minute"])
    rollups = coarser_history(table.read_partitions(["minute"]))
    table.rebuild_partitions(rollups, list(COARSER_RESOLUTIONS))
    return table.read()


def store_sensor_sketches(readings: DataFrame, path: str) -> DataFrame:
    """Merge the sensors in `readings` into the stored hourly HLL sketches, and return all sketches.

    Sketch unions are idempotent, so overlapping or repeated loads don't double-count sensors.
    """
    spark = readings.sparkSession
    table = PartitionedTable(
        spark, path, SENSOR_SKETCHES_SCHEMA, "hour_date", utc_date("hour_start")
    )
    table.create()
    with cached(build_hourly_sensor_sketches(readings)) as sketches:
        table.replace_partitions(
            table.read_partitions(table.partitions_of(sketches))
            .unionByName(sketches)
            .groupBy("sensor_type", "hour_start")
            .agg(F.hll_union_agg("sketch").alias("sketch"))
        )
    return table.read()
