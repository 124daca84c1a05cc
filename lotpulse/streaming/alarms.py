"""Streaming jobs that raise threshold alarms and proximity alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotpulse.functions.times import utc_date
from lotpulse.operators.alarms import (
    DISTANCE,
    build_alarm_records,
    build_outbox_entries,
    proximity_alerts,
)
from lotpulse.operators.wire import prefilter_messages_by_keyword, parse_valid_readings
from lotpulse.plans.reuse import cached
from lotpulse.schemas import ALARMS, PAYLOAD_WITH_LOCATION
from lotpulse.sources.stores import KeyedTable
from lotpulse.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append_sink,
    micro_batch_sink,
)


def stream_alarms(
    messages: DataFrame,
    rules: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append an unacknowledged alarm to `table` for each valid message that reaches a threshold."""
    alarms = build_alarm_records(
        parse_valid_readings(messages, PAYLOAD_WITH_LOCATION), rules
    )
    return append_sink(alarms, checkpoint, trigger, path=table)


def alarm_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of `stream_reading_alarms`, partitioned by the UTC date raised."""
    return KeyedTable(
        spark, path, ALARMS, ["alarm_id"], "raised_date", utc_date("raised_at")
    )


def stream_reading_alarms(
    readings: DataFrame,
    rules: DataFrame,
    target: KeyedTable,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append one alarm for each reading that reaches a threshold, ignoring duplicates.

    Alarms are deduplicated against `target`, so the query is stateless and order-independent.
    """
    target.create()

    def write_batch(batch: DataFrame) -> None:
        with cached(batch):
            target.insert_missing(batch, "raised_at")

    return micro_batch_sink(
        build_alarm_records(readings, rules), write_batch, checkpoint, trigger
    )


def alert_outbox(
    messages: DataFrame,
    outbox: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append a notification to `outbox` for each proximity alert, without sending it."""
    readings = parse_valid_readings(
        prefilter_messages_by_keyword(messages, DISTANCE), PAYLOAD_WITH_LOCATION
    )
    entries = build_outbox_entries(proximity_alerts(readings))
    return append_sink(entries, checkpoint, trigger, path=outbox)
