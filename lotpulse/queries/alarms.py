"""Queries that raise, track and analyse alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotpulse import schemas
from lotpulse.functions.values import LOCATION_FIELDS
from lotpulse.jobs.alarm_store import write_alarm_log
from lotpulse.operators import (
    alarm_patterns,
    alarm_rules,
    alarm_workload,
    alarms,
    incidents,
)
from lotpulse.session import new_workspace_path
from lotpulse.sources.deliveries import split_into_ordered_batches
from lotpulse.sources.tables import TableReader
from lotpulse.streaming import active_alarms, bursts, escalations, latches, throttling
from lotpulse.streaming import alarms as live
from lotpulse.streaming.replay import replay
from lotpulse.streaming.running import await_termination
from lotpulse.streaming.stream_time import build_end_of_stream_heartbeats

_BREACH_COLUMNS = (
    "reading_id",
    "event_time",
    "sensor_type",
    "value",
    "severity",
    "message",
)


def threshold_alarm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the threshold rules to the message stream, write an alarm table and return it.

    Every message that reaches a threshold raises a separate alarm; there is no debouncing.
    """
    tables = TableReader(spark, data_dir)
    work_dir = new_workspace_path(spark, "alarms")
    messages = tables.stream("sensor_messages")
    await_termination(
        live.stream_alarms(
            messages, tables.rules, f"{work_dir}/alarms", f"{work_dir}/checkpoint"
        )
    )
    return spark.read.schema(schemas.ALARMS).parquet(f"{work_dir}/alarms")


def proximity_outbox_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write proximity alerts from the message stream to an outbox table and return it.

    Each distance below 50 cm produces one text message for a downstream notifier to send.
    """
    work_dir = new_workspace_path(spark, "outbox")
    messages = TableReader(spark, data_dir).stream("sensor_messages")
    await_termination(
        live.alert_outbox(messages, f"{work_dir}/outbox", f"{work_dir}/checkpoint")
    )
    return spark.read.schema(schemas.OUTBOX).parquet(f"{work_dir}/outbox")


def stream_active_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings, overrides and acknowledgements, and return the final alarm counts per lot.

    The streams advance independently, so an acknowledgement applies even if it arrives before its
    alarm.
    """
    tables = TableReader(spark, data_dir)
    work_dir = new_workspace_path(spark, "active-alarms")
    counts_table = active_alarms.lot_counts_table(spark, f"{work_dir}/counts")
    streams = map(tables.stream, ["sensor_readings", "manual_overrides", "alarm_acks"])
    query = active_alarms.stream_active_alarms(
        *streams, tables.rules, counts_table, f"{work_dir}/checkpoint"
    )
    await_termination(query)
    return counts_table.read()


def stream_alarm_escalations(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Stream all readings and acknowledgements, and return the escalated alarms.

    A critical alarm is escalated if it is not acknowledged within 15 minutes of its arrival.
    """
    tables = TableReader(spark, data_dir)
    work_dir = new_workspace_path(spark, "escalations")
    replay(
        lambda readings, acks, heartbeats: escalations.stream_alarm_escalations(
            readings,
            acks,
            tables.rules,
            f"{work_dir}/table",
            f"{work_dir}/checkpoint",
            heartbeats=heartbeats,
        ),
        f"{work_dir}/inbox",
        _split_readings_into_batches(tables, batches, "location"),
        split_into_ordered_batches(tables.acks, ("acked_at", "alarm_id"), batches),
        build_end_of_stream_heartbeats(spark, batches),
    )
    return escalations.open_escalation_table(spark, f"{work_dir}/table").read()


def stream_alarm_bursts(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Stream all readings and return each lot's alarm bursts.

    A burst closes after ten minutes without an alarm. Staff get one digest per burst instead of a
    notification per alarm.
    """
    tables = TableReader(spark, data_dir)
    work_dir = new_workspace_path(spark, "bursts")
    replay(
        lambda readings, heartbeats: bursts.stream_alarm_bursts(
            readings,
            tables.rules,
            f"{work_dir}/table",
            f"{work_dir}/checkpoint",
            heartbeats=heartbeats,
        ),
        f"{work_dir}/inbox",
        _split_readings_into_batches(tables, batches, "location", "event_time"),
        build_end_of_stream_heartbeats(spark, batches),
    )
    return spark.read.schema(bursts.BURSTS_SCHEMA).parquet(f"{work_dir}/table")


def stream_latched_alarms(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Stream readings in arrival order and return the final state of each latched alarm.

    A critical reading sets the latch and a normal one clears it, so a flapping value alarms once.
    """
    tables = TableReader(spark, data_dir)
    work_dir = new_workspace_path(spark, "latches")
    target = latches.latch_table(spark, f"{work_dir}/table")
    replay(
        lambda stream: latches.stream_latched_alarms(
            stream, tables.rules, target, f"{work_dir}/checkpoint"
        ),
        f"{work_dir}/inbox",
        _split_readings_into_batches(tables, batches, "sensor_id"),
    )
    return target.read()


def stream_throttled_alerts(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Stream readings in arrival order and return the proximity alerts sent after throttling.

    Each section sends at most one alert per ten minutes, with a count of those suppressed before it.
    """
    work_dir = new_workspace_path(spark, "throttled-alerts")
    outbox = throttling.sent_alerts_table(spark, f"{work_dir}/outbox")
    replay(
        lambda stream: throttling.stream_throttled_alerts(
            stream, outbox, f"{work_dir}/checkpoint"
        ),
        f"{work_dir}/inbox",
        _split_readings_into_batches(TableReader(spark, data_dir), batches, "location"),
    )
    return outbox.read()


def high_threshold_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored reading that breaches a high threshold, with its severity and message."""
    tables = TableReader(spark, data_dir)
    return alarms.high_threshold_alarms(tables.readings, tables.rules).select(
        *_BREACH_COLUMNS
    )


def low_threshold_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored reading that breaches a low threshold, with its severity and message."""
    tables = TableReader(spark, data_dir)
    return alarms.detect_low_threshold_alarms(tables.readings, tables.rules).select(
        *_BREACH_COLUMNS
    )


def proximity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored distance reading below the proximity threshold, with its location."""
    alerts = alarms.proximity_alerts(TableReader(spark, data_dir).readings)
    return alerts.select("reading_id", "event_time", "value", *LOCATION_FIELDS)


def alarm_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the alarm table from the readings and acknowledgements, and return it."""
    tables = TableReader(spark, data_dir)
    path = new_workspace_path(spark, "alarm-log")
    return write_alarm_log(tables.readings, tables.rules, tables.acks, path)


def filter_alarms(
    spark: SparkSession,
    data_dir: str,
    severity: str = "critical",
    sensor_type: str = "co2_level",
) -> DataFrame:
    """Filter alarms, acknowledged or not, by severity and type. An empty filter matches all."""
    tables = TableReader(spark, data_dir)
    alarm_log_df = alarms.alarm_log(tables.readings, tables.rules, tables.acks)
    return alarms.filter_alarms(alarm_log_df, severity, sensor_type)


def active_alarm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unacknowledged alarms across the fleet by severity."""
    tables = TableReader(spark, data_dir)
    alarms_df = alarms.get_distinct_alarms(
        tables.readings, tables.rules, "severity", "received_at"
    )
    return alarms.count_active_alarms(alarms.acknowledge_alarms(alarms_df, tables.acks))


def recent_alarms(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the latest `limit` alarm cards for each combination of severity and type filters."""
    tables = TableReader(spark, data_dir)
    return alarms.build_alarm_cards(
        tables.readings, tables.rules, tables.acks, tables.catalog, limit
    )


def alarm_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return acknowledgement counts and response times per lot and severity."""
    tables = TableReader(spark, data_dir)
    return alarm_workload.compute_alarm_response_times(
        tables.readings, tables.rules, tables.acks
    )


def alarm_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lot's unacknowledged alarms at 15-minute intervals.

    A count that keeps rising shows that staff are falling behind.
    """
    tables = TableReader(spark, data_dir)
    return alarm_workload.compute_alarm_backlog(
        tables.readings, tables.rules, tables.acks
    )


def alarm_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five sensors by alarm count in each lot.

    A sensor with a large share of its lot's alarms should be inspected first.
    """
    tables = TableReader(spark, data_dir)
    return alarm_workload.find_alarm_hotspots(tables.readings, tables.rules)


def alarms_under_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect alarms using the thresholds in effect for each lot at the time of the reading."""
    tables = TableReader(spark, data_dir)
    return alarm_rules.detect_alarms_with_rule_history(
        tables.readings, tables.rules, tables.rule_changes
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the alarms that each of 41 candidate warning thresholds per type would have raised.

    Candidates span up to 20% of the sensor type's range on either side of the current threshold.
    """
    tables = TableReader(spark, data_dir)
    return alarm_rules.backtest_thresholds(
        tables.readings, tables.rules, tables.catalog
    )


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's consecutive alarms into episodes.

    An episode summarizes its alarms as one event with a start, an end and a worst value.
    """
    tables = TableReader(spark, data_dir)
    return alarm_patterns.alarm_episodes(tables.readings, tables.rules)


def chattering_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a sensor entered the alarm state at least three times."""
    tables = TableReader(spark, data_dir)
    return alarm_patterns.chattering_alarms(tables.readings, tables.rules)


def proximity_speed_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each proximity alert with the latest speed in its section as of the alert.

    The speed distinguishes a near collision from cars that are just parked close together.
    """
    return alarm_patterns.proximity_speed_context(TableReader(spark, data_dir).readings)


def alarm_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often one alarm type follows another in the same section within ten minutes."""
    tables = TableReader(spark, data_dir)
    return alarm_patterns.count_alarm_sequences(tables.readings, tables.rules)


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alarm with the incident it belongs to.

    An incident groups a lot's alarms that are transitively linked by being close in time and
    sharing a type or section.
    """
    tables = TableReader(spark, data_dir)
    return incidents.group_alarms_into_incidents(tables.readings, tables.rules)


def alarm_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most likely root causes of each alarm flood."""
    tables = TableReader(spark, data_dir)
    return incidents.rank_alarm_root_causes(tables.readings, tables.rules)


def _split_readings_into_batches(
    tables: TableReader, batches: int, *columns: str
) -> list[DataFrame]:
    """Split the readings into batches in arrival order, selecting only the required columns."""
    readings = tables.readings.select(
        *schemas.ARRIVAL_ORDER, "sensor_type", "value", *columns
    )
    return split_into_ordered_batches(readings, schemas.ARRIVAL_ORDER, batches)
