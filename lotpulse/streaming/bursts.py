"""Session-window summaries of alarm bursts per parking lot."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotpulse.functions.thresholds import is_critical
from lotpulse.functions.times import HOUR, MINUTE, SECOND, format_interval
from lotpulse.functions.values import is_within_clock_skew, all_not_null
from lotpulse.operators.alarms import graded_readings
from lotpulse.session import temporary_settings
from lotpulse.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger, append_sink
from lotpulse.streaming.stream_time import (
    deduplicate_after_watermark,
    watermark_then_filter,
)

BURSTS_SCHEMA = (
    "parking_lot string, started_at timestamp, ended_at timestamp, alarm_count bigint, "
    "critical_count bigint, type_count int"
)

_MERGE_SESSIONS_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def stream_alarm_bursts(
    readings: DataFrame,
    rules: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    heartbeats: DataFrame | None = None,
    quiet: timedelta = 10 * MINUTE,
    max_lateness: timedelta = HOUR,
) -> StreamingQuery:
    """Append one summary per alarm burst in each lot. A gap longer than `quiet` ends a burst.

    Alarms up to `max_lateness` late are sessionized by event time and may merge two bursts, so a
    burst is emitted and evicted from state only once no such alarm can still arrive.
    """
    on_time = readings.where(is_within_clock_skew(lead=timedelta(0), lag=max_lateness))
    graded = graded_readings(on_time, rules, "left").select(
        "reading_id", "location.parking_lot", "sensor_type", "severity", "event_time"
    )
    # A row exactly at the watermark counts as late, so add a second to the watermark delay.
    alarms = watermark_then_filter(
        graded,
        "event_time",
        max_lateness + SECOND,
        all_not_null("parking_lot", "severity"),
        heartbeats,
    )
    bursts = (
        deduplicate_after_watermark(alarms)
        .groupBy("parking_lot", F.session_window("event_time", format_interval(quiet)))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("alarm_count"),
            F.count_if(is_critical()).alias("critical_count"),
            F.size(F.collect_set("sensor_type")).alias("type_count"),
        )
        .drop("session_window")
    )
    with temporary_settings(readings.sparkSession, _MERGE_SESSIONS_BEFORE_SHUFFLE):
        return append_sink(bursts, checkpoint, trigger, path=table)
