"""Queries that compute, store and backfill window aggregates."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.jobs import aggregate_store
from lotpulse.operators import aggregates, history, sketches
from lotpulse.plans.reuse import checkpointed
from lotpulse.schemas import ARRIVAL_ORDER, WINDOW_KEY
from lotpulse.session import new_workspace_path
from lotpulse.sources.deliveries import split_into_ordered_batches
from lotpulse.sources.stores import (
    open_aggregate_table,
    get_or_create_aggregate_table,
    open_external_aggregate_table,
)
from lotpulse.sources.tables import TableReader
from lotpulse.streaming import windows
from lotpulse.streaming.replay import replay
from lotpulse.streaming.running import await_termination

# Defaults for the queries' time parameters. STOP_AT falls in the middle of a window.
STOP_AT = datetime(2025, 3, 12, 0, 0, 30, tzinfo=timezone.utc)
HISTORY_START = datetime(2025, 3, 9, 18, 0, tzinfo=timezone.utc)
HISTORY_END = datetime(2025, 3, 10, 6, 0, tzinfo=timezone.utc)


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum value per sensor type and minute.

    These feed the history charts. Every stored row is included, as in the streaming job, but only
    finite values contribute to the statistics.
    """
    return aggregates.window_stats(TableReader(spark, data_dir).readings).drop(
        "reading_count"
    )


def sliding_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics per sensor type over one-minute windows that slide every 15 seconds.

    Overlapping windows capture short spikes that a tumbling window boundary would split.
    """
    return aggregates.sliding_window_stats(TableReader(spark, data_dir).readings)


def minute_aggregates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into a copy of the minute aggregate table and return the full table.

    Every valid message is included, however late. Computed windows are upserted by sensor type and
    minute; all other stored windows are unchanged.
    """
    tables = TableReader(spark, data_dir)
    work_dir = new_workspace_path(spark, "minute-aggregates")
    target = get_or_create_aggregate_table(
        spark, f"{work_dir}/aggregates", tables.aggregates
    )
    messages = tables.stream("sensor_messages")
    await_termination(
        windows.stream_window_stats(
            messages,
            target,
            f"{work_dir}/checkpoint",
            quarantine=f"{work_dir}/quarantine",
        )
    )
    return target.read()


def resume_after_stop(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Aggregate messages in two runs and return each window with its count at `stop_at`.

    This demonstrates checkpoint recovery after a mid-window stop: the second run reads only new
    messages and produces the same result as an uninterrupted run.
    """
    work_dir = new_workspace_path(spark, "resumed-aggregates")
    target = open_aggregate_table(spark, f"{work_dir}/aggregates", with_counts=True)

    def replay_batch(batch_df: DataFrame) -> None:
        replay(
            lambda stream: windows.stream_window_stats(
                stream, target, f"{work_dir}/checkpoint"
            ),
            f"{work_dir}/inbox",
            [batch_df],
        )

    messages = TableReader(spark, data_dir).messages
    is_before_stop = F.col("received_at") < F.lit(stop_at)
    replay_batch(messages.where(is_before_stop))
    counts_at_stop_df = checkpointed(
        target.read().select(*WINDOW_KEY, F.col("reading_count").alias("count_at_stop"))
    )
    replay_batch(messages.where(~is_before_stop))
    return (
        target.read()
        .join(counts_at_stop_df, list(WINDOW_KEY), "left")
        .fillna({"count_at_stop": 0})
    )


def stream_watermarked_stats(
    spark: SparkSession, data_dir: str, batches: int = 4
) -> DataFrame:
    """Stream readings in arrival order with a one-minute watermark and return per-minute stats.

    The watermark bounds state in a long-running job at the cost of dropping late readings;
    `late_reading_audit` reports how many are dropped.
    """
    work_dir = new_workspace_path(spark, "watermarked-stats")
    target = open_aggregate_table(spark, f"{work_dir}/aggregates", with_counts=True)
    readings = TableReader(spark, data_dir).readings.select(
        *ARRIVAL_ORDER, "sensor_type", "value", "event_time"
    )
    replay(
        lambda stream: windows.stream_watermarked_stats(
            stream, target, f"{work_dir}/checkpoint"
        ),
        f"{work_dir}/inbox",
        split_into_ordered_batches(readings, ARRIVAL_ORDER, batches),
    )
    return target.read()


def stream_closed_windows(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Stream readings in arrival order and return each lot's finalized one-minute windows.

    This suits consumers that can't handle updates. Windows still open at the end are not emitted.
    """
    work_dir = new_workspace_path(spark, "closed-windows")
    readings = TableReader(spark, data_dir).readings.drop(
        "sensor_id", "metadata", "origin"
    )
    replay(
        lambda stream: windows.stream_closed_windows(
            stream, f"{work_dir}/table", f"{work_dir}/checkpoint"
        ),
        f"{work_dir}/inbox",
        split_into_ordered_batches(readings, ARRIVAL_ORDER, batches),
    )
    return spark.read.schema(windows.CLOSED_WINDOWS_SCHEMA).parquet(f"{work_dir}/table")


def upsert_aggregates(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert pending window updates into a copy of the aggregate table and return the full table.

    A streaming job emits a window repeatedly as data arrives, so only the latest write is kept.
    """
    tables = TableReader(spark, data_dir)
    target = get_or_create_aggregate_table(
        spark, new_workspace_path(spark, "upserted"), tables.aggregates
    )
    aggregate_store.upsert_aggregates(tables.aggregate_writes, target, batches)
    return target.read()


def backfill_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the aggregate table from the readings and return each window's outcome.

    An outage leaves windows missing or incomplete. `action` records whether each was `inserted`,
    `replaced` or `kept`.
    """
    tables = TableReader(spark, data_dir)
    target = get_or_create_aggregate_table(
        spark, new_workspace_path(spark, "backfilled"), tables.aggregates
    )
    return aggregate_store.backfill_aggregates(tables.readings, target)


def aggregate_history(
    spark: SparkSession,
    data_dir: str,
    sensor_type: str = "co2_level",
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
) -> DataFrame:
    """Return one sensor type's stored windows in a time range, numbered for charting."""
    return history.aggregate_history(
        TableReader(spark, data_dir).aggregates, sensor_type, start, end
    )


def store_history_job(
    spark: SparkSession,
    data_dir: str,
    store_format: str = "orc",
    sensor_type: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    **store_options: str,
) -> DataFrame:
    """Upsert the aggregates into an external store and return hourly history per sensor type.

    The result is read only from that store, so it remains available after raw readings expire. The
    store is a Spark format plus options; with no options, a new directory stands in for a database.
    """
    options = store_options or {"path": new_workspace_path(spark, "external-history")}
    store = open_external_aggregate_table(spark, store_format, **options)
    store.upsert(TableReader(spark, data_dir).aggregates)
    return history.hourly_history(store.read(), sensor_type, start, end)


def aggregate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each sensor type's stored history and flag those that affect all types.

    A gap in all types means that the job was down and a backfill is needed. A gap in one type means
    that its sensors sent no data.
    """
    return history.find_aggregate_gaps(TableReader(spark, data_dir).aggregates)


def multi_resolution_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return minute, hour and day statistics per lot and sensor type.

    The coarser resolutions let a chart zoom out without reading more rows.
    """
    readings = TableReader(spark, data_dir).readings
    return aggregate_store.write_zoomable_history(
        readings, new_workspace_path(spark, "history")
    )


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each sensor type's statistics to section, floor, lot and fleet level."""
    tables = TableReader(spark, data_dir)
    return aggregates.location_rollup(tables.readings, tables.catalog)


def override_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of manual overrides on per-minute statistics, and the alarms they add.

    Overrides are treated as regular readings, so a few test values can distort a low-volume minute.
    """
    tables = TableReader(spark, data_dir)
    return aggregates.override_impact(
        tables.readings, tables.overrides, tables.catalog, tables.rules
    )


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly sketches and estimate distinct sensors per type by hour, by day and overall.

    Unlike distinct counts, sketches can be merged, and they remain after raw readings expire.
    """
    readings = TableReader(spark, data_dir).readings
    sketches_df = aggregate_store.store_sensor_sketches(
        readings, new_workspace_path(spark, "sketches")
    )
    return sketches.estimate_active_sensors(sketches_df)


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value percentiles per sensor type and lot.

    They show where to set a lot's thresholds so that they are rarely breached.
    """
    tables = TableReader(spark, data_dir)
    return sketches.approx_value_percentiles(tables.readings, tables.catalog)


def approx_chatty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter sensors that produce roughly 1% or more of an hour's rows.

    Such a sensor dominates its type's statistics and creates a hot key.
    """
    return sketches.find_heavy_hitter_sensors(TableReader(spark, data_dir).readings)
