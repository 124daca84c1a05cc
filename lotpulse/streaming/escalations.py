"""Escalation of critical alarms that are not acknowledged by their deadline."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotpulse.functions.thresholds import is_critical
from lotpulse.functions.times import (
    MINUTE,
    QUARTER_HOUR,
    SECOND,
    format_interval,
    add_duration,
)
from lotpulse.functions.values import all_not_null
from lotpulse.operators.alarms import graded_readings
from lotpulse.plans.reuse import cached
from lotpulse.sources.delivery_log import DeliveryLog
from lotpulse.streaming.folding import LateRowsTable
from lotpulse.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    delivery_name,
    numbered_batch_sink,
)
from lotpulse.streaming.stream_time import (
    get_late_event_watermark,
    deduplicate_after_watermark,
    watermark_then_filter,
)

ESCALATIONS_SCHEMA = (
    "alarm_id bigint, parking_lot string, sensor_type string, value double, raised_at timestamp, "
    "deadline timestamp"
)


def open_escalation_table(spark: SparkSession, path: str) -> DeliveryLog:
    """Open the output table of `stream_alarm_escalations`."""
    return DeliveryLog(spark, path, ESCALATIONS_SCHEMA)


def stream_alarm_escalations(
    readings: DataFrame,
    acks: DataFrame,
    rules: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    heartbeats: DataFrame | None = None,
    grace: timedelta = QUARTER_HOUR,
    disorder: timedelta = MINUTE,
    late: str | None = None,
) -> StreamingQuery:
    """Append each critical alarm that isn't acknowledged within `grace` of being received.

    Once both streams pass an alarm's deadline, it is escalated and evicted from state. Any
    acknowledgements too old to match are also evicted. Each stream may be out of order by less than
    `disorder`. Later alarms and acknowledgements can't be evaluated and are written to the `late`
    table, which defaults to a location under the checkpoint.

    After a restart, the watermark advances once each stream has received a new row or a heartbeat.
    """
    graded = graded_readings(readings, rules, "left").select(
        F.col("reading_id").alias("alarm_id"),
        "location.parking_lot",
        "sensor_type",
        "value",
        "severity",
        F.col("received_at").alias("raised_at"),
    )
    alarms = watermark_then_filter(
        graded, "raised_at", disorder, is_critical(), heartbeats
    )
    window_size = min(SECOND, grace)
    ack_spans = _compute_ack_spans(
        watermark_then_filter(acks, "acked_at", disorder, None, heartbeats), window_size
    )

    # Spark derives join state retention from every plain comparison in the join condition. Only
    # `in_range` should affect retention, so `is_on_time` is wrapped to hide its comparisons.
    upper_bound = F.col("raised_at") + F.expr(
        f"INTERVAL {format_interval(grace + window_size)}"
    )
    in_range = F.col("slot_end").between(F.col("raised_at"), upper_bound)
    is_on_time = F.when(
        F.col("last_ack") >= F.col("raised_at"),
        F.col("first_ack") <= add_duration("raised_at", grace),
    ).eqNullSafe(True)
    escalations = (
        deduplicate_after_watermark(alarms)
        .join(
            ack_spans,
            (F.col("acked_id") == F.col("alarm_id")) & in_range & is_on_time,
            "left",
        )
        .where(~all_not_null("acked_id"))
        .select(
            "alarm_id",
            "parking_lot",
            "sensor_type",
            "value",
            "raised_at",
            add_duration("raised_at", grace).alias("deadline"),
        )
    )

    # Spark drops late rows without identifying them, so a copy of each input bypasses the join.
    arrivals = _to_arrival_events(
        graded.where(is_critical()), "alarm", "raised_at"
    ).union(_to_arrival_events(acks, "acknowledgement", "acked_at"))
    target = open_escalation_table(readings.sparkSession, table)
    target.create()
    late_table = LateRowsTable(arrivals, late, checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        is_late = F.col("arrived_at") <= get_late_event_watermark(
            batch.sparkSession, checkpoint, batch_id
        )
        with cached(batch.where(~all_not_null("kind") | is_late)) as results:
            late_table.report(results.where(all_not_null("kind")), batch_id)
            target.add(
                results.where(~all_not_null("kind")), delivery_name(batch, batch_id)
            )

    output = escalations.unionByName(arrivals, allowMissingColumns=True)
    return numbered_batch_sink(output, write_batch, checkpoint, trigger)


def _to_arrival_events(df: DataFrame, kind: str, time_col: str) -> DataFrame:
    return df.select(
        "alarm_id", F.lit(kind).alias("kind"), F.col(time_col).alias("arrived_at")
    )


def _compute_ack_spans(acks: DataFrame, window_size: timedelta) -> DataFrame:
    """Aggregate the first and last acknowledgement time per ID and window to reduce join input.

    An interval of at least `window_size` contains an acknowledgement if and only if it overlaps
    one of these spans.
    """
    return (
        acks.groupBy(
            F.col("alarm_id").alias("acked_id"),
            F.window("acked_at", format_interval(window_size)),
        )
        .agg(F.min("acked_at").alias("first_ack"), F.max("acked_at").alias("last_ack"))
        .select(
            "acked_id",
            "first_ack",
            "last_ack",
            F.window_time("window").alias("slot_end"),
        )
    )
