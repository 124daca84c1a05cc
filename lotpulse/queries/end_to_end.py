"""End-to-end queries that run multiple jobs together, as in production."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse import schemas
from lotpulse.functions.thresholds import is_critical, is_warning
from lotpulse.functions.times import MINUTE, floor_to_period
from lotpulse.operators.alarms import alarm_page
from lotpulse.plans.reuse import checkpointed
from lotpulse.session import new_workspace_path
from lotpulse.sources.deliveries import split_into_ordered_batches
from lotpulse.sources.delivery_log import DeliveryLog
from lotpulse.sources.stores import open_aggregate_table
from lotpulse.sources.tables import TableReader
from lotpulse.sources.topics import Topic
from lotpulse.streaming import alarms, feed
from lotpulse.streaming.publishing import run_shared_topic
from lotpulse.streaming.replay import stream_in_batches, replay
from lotpulse.streaming.running import await_termination

FIRST_REFRESH_AT = datetime(2025, 3, 11, 12, 0, tzinfo=timezone.utc)

# Fault injection: the batches at which each table's write fails once. The feed is written first.
_FAULT_INJECTION_BATCHES = 6
_INJECTED_FAILURES = {"feed": (0, 3), "quarantine": (1, 4), "outbox": (2,)}


def shared_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish samples and overrides to one topic and return per-minute aggregates and alarm counts.

    Manual overrides go through the same pipeline as measured values and are counted the same way.
    """
    tables = TableReader(spark, data_dir)
    workspace = new_workspace_path(spark, "shared-topic")
    minute_aggregates = open_aggregate_table(
        spark, f"{workspace}/aggregates", with_counts=True
    )
    await_termination(
        run_shared_topic(
            tables.stream("sensor_samples"),
            tables.stream("manual_overrides"),
            tables.catalog,
            tables.rules,
            Topic.folder(f"{workspace}/topic"),
            minute_aggregates,
            f"{workspace}/alarms",
            f"{workspace}/checkpoint",
        )
    )
    count_conditions = {"critical_count": is_critical(), "warning_count": is_warning()}
    alarm_counts = (
        spark.read.schema(schemas.ALARMS)
        .parquet(f"{workspace}/alarms")
        .groupBy(
            "sensor_type", floor_to_period("event_time", MINUTE).alias("window_start")
        )
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    joined = minute_aggregates.read().join(
        alarm_counts, ["sensor_type", "window_start"], "left"
    )
    return joined.fillna(0, list(count_conditions))


def alarm_page_job(
    spark: SparkSession,
    data_dir: str,
    first_refresh_at: datetime = FIRST_REFRESH_AT,
    limit: int = 10,
) -> DataFrame:
    """Stream readings into an alarm table and snapshot the alarm page midway and at the end.

    Each refresh contains the alarm list for every filter and the active alarm counts. It reads only
    the alarm table and the acknowledgements as of that refresh.
    """
    tables = TableReader(spark, data_dir)
    workspace = new_workspace_path(spark, "alarm-page")
    table = alarms.alarm_table(spark, f"{workspace}/alarms")

    def refresh_page(
        refresh_number: int, new_readings: DataFrame, acks: DataFrame
    ) -> DataFrame:
        replay(
            lambda df: alarms.stream_reading_alarms(
                df, tables.rules, table, f"{workspace}/state"
            ),
            f"{workspace}/inbox",
            [new_readings],
        )
        page = alarm_page(table.read(), acks, limit=limit)
        return checkpointed(
            page.select(F.lit(refresh_number).alias("refresh_number"), "*")
        )

    readings = tables.readings.drop("metadata")
    cutoff = F.lit(first_refresh_at)
    is_early = F.col("received_at") < cutoff
    first_page = refresh_page(
        1, readings.where(is_early), tables.acks.where(F.col("acked_at") < cutoff)
    )
    return first_page.union(refresh_page(2, readings.where(~is_early), tables.acks))


def resilient_consumer_job(
    spark: SparkSession, data_dir: str, pause: timedelta = timedelta(0)
) -> DataFrame:
    """Inject five write failures into the consumer and return its feed, quarantine and outbox rows.

    The consumer is started once and recovers automatically, so the final tables match a run without
    failures. Injected faults clear immediately, so no retry delay (`pause`) is needed.
    """
    workspace = new_workspace_path(spark, "consumer-drill")
    tables = {
        "feed": feed.feed_table(spark, f"{workspace}/feed"),
        "quarantine": feed.quarantine_table(spark, f"{workspace}/quarantine"),
        "outbox": feed.outbox_table(spark, f"{workspace}/outbox"),
    }
    messages = TableReader(spark, data_dir).messages
    batches = split_into_ordered_batches(
        messages, ("received_at", "message_id"), _FAULT_INJECTION_BATCHES
    )
    feed.consume_with_retries(
        stream_in_batches(batches, f"{workspace}/inbox"),
        **{
            name: _FaultInjectingTable(table, _INJECTED_FAILURES[name])
            for name, table in tables.items()
        },
        checkpoint=f"{workspace}/checkpoint",
        pause=pause,
    )

    def read_sink(name: str) -> DataFrame:
        df = tables[name].read().withColumnRenamed("reading_id", "message_id")
        return df.withColumn("destination", F.lit(name))

    return (
        read_sink("feed")
        .unionByName(read_sink("outbox"), allowMissingColumns=True)
        .unionByName(read_sink("quarantine"), allowMissingColumns=True)
        .select("destination", "message_id", "received_at", "sensor_type", "value")
    )


class _FaultInjectingTable:
    """A table wrapper that fails the first write attempt for each of the specified batches."""

    def __init__(self, table: DeliveryLog, failing_batches: Iterable[int]) -> None:
        self.create = table.create
        self._table = table
        self._failing = set(failing_batches)
        self._attempted = set()

    def add(self, df: DataFrame, delivery_id: str) -> None:
        is_first_attempt = delivery_id not in self._attempted
        self._attempted.add(delivery_id)
        if is_first_attempt and len(self._attempted) - 1 in self._failing:
            raise OSError(f"Rehearsed failure of {self._table.path}")
        self._table.add(df, delivery_id)
