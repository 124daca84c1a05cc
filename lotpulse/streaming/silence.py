"""Inactivity notices for sensors that have stopped reporting."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotpulse.functions.times import QUARTER_HOUR, add_duration, format_hour_partition
from lotpulse.functions.values import all_not_null
from lotpulse.operators.sensor_faults import compute_activity_spans
from lotpulse.plans.reuse import CacheScope
from lotpulse.schemas import ARRIVAL_ORDER
from lotpulse.sources.stores import KeyedTable, UpsertTarget
from lotpulse.streaming.folding import BatchState, LateRowsTable, stateful_batch_sink
from lotpulse.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger

_NOTICES_SCHEMA = (
    "sensor_id string, last_seen timestamp, silent_at timestamp, resumed_at timestamp"
)
_LAST_SEEN_SCHEMA = "sensor_id string, last_seen timestamp, has_notice boolean"


def silence_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for `stream_silent_sensors`, partitioned by `last_seen` hour."""
    keys = ["sensor_id", "last_seen"]
    return KeyedTable(
        spark,
        path,
        _NOTICES_SCHEMA,
        keys,
        "seen_hour",
        format_hour_partition("last_seen"),
    )


def stream_silent_sensors(
    readings: DataFrame,
    target: UpsertTarget,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    max_silence: timedelta = QUARTER_HOUR,
    late: str | None = None,
) -> StreamingQuery:
    """Open a notice when a sensor is silent for longer than `max_silence`; close it on resumption.

    Time is measured by the latest arrival in the stream, not the wall clock, so catching up after
    downtime raises no false notices. The state holds each sensor's last-seen time. Rows with a null
    sensor ID are tracked under their own key, as they also advance stream time. Each batch
    processes only the sensors it contains and those that have timed out.

    A reading is late if it arrived before one that an earlier batch processed for the same sensor.
    It changes no notice and is written to the `late` table, stored under the checkpoint by default.
    """
    target.create()
    arrivals = readings.select("sensor_id", *ARRIVAL_ORDER)
    late_table = LateRowsTable(arrivals, late, checkpoint)
    sensor_window = Window.partitionBy("sensor_id").orderBy("last_seen", "first_seen")
    silent_at = add_duration("last_seen", max_silence)

    def process_batch(
        batch: DataFrame, state: BatchState, batch_id: int, cache: CacheScope
    ) -> DataFrame:
        batch_sensors = cache(
            batch.groupBy("sensor_id").agg(F.max("received_at").alias("last_seen"))
        )
        seen_times = batch_sensors.select("last_seen").union(
            state.versions.select("last_seen")
        )
        (latest_micros,) = seen_times.agg(F.unix_micros(F.max("last_seen"))).first()
        stream_time = F.timestamp_micros(F.lit(latest_micros).cast("bigint"))
        timed_out = state.versions.where(
            ~F.col("has_notice") & (silent_at < stream_time)
        )
        previous_state = cache(
            state.of(
                batch_sensors.select("sensor_id").union(timed_out.select("sensor_id"))
            )
        )

        high_water_marks = previous_state.select(
            "sensor_id", F.col("last_seen").alias("reached")
        )
        batch = late_table.set_aside(
            batch, F.col("received_at"), high_water_marks, batch_id
        )
        spans = cache(
            compute_activity_spans(batch, "received_at", max_silence)
            .withColumn("has_notice", F.lit(False))
            .unionByName(previous_state.withColumn("first_seen", F.col("last_seen")))
            .withColumn("resumed_at", F.lead("first_seen").over(sensor_window))
            .withColumn("silent_at", silent_at)
        )
        went_silent = F.coalesce("resumed_at", stream_time) > F.col("silent_at")
        needs_upsert = all_not_null("resumed_at") | ~F.col("has_notice")
        target.upsert(
            spans.where(all_not_null("sensor_id") & went_silent & needs_upsert)
        )
        return spans.where(~all_not_null("resumed_at")).withColumn(
            "has_notice", went_silent
        )

    return stateful_batch_sink(
        arrivals, process_batch, _LAST_SEEN_SCHEMA, ["sensor_id"], checkpoint, trigger
    )
