"""Unacknowledged alarm counts per parking lot, updated incrementally from three streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotpulse.functions.thresholds import is_critical
from lotpulse.functions.values import all_not_null
from lotpulse.operators.alarms import detect_threshold_alarms
from lotpulse.operators.catalog import DEFAULT_LOCATION
from lotpulse.plans.reuse import CacheScope
from lotpulse.sources.stores import SnapshotTable
from lotpulse.streaming.folding import BatchState, stateful_batch_sink
from lotpulse.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger

_LOT_COUNTS_SCHEMA = (
    "parking_lot string, raised_count bigint, critical_count bigint, warning_count bigint, "
    "active_count bigint"
)


def lot_counts_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the output table of `stream_active_alarms`."""
    return SnapshotTable(spark, path, _LOT_COUNTS_SCHEMA)


def stream_active_alarms(
    readings: DataFrame,
    overrides: DataFrame,
    acks: DataFrame,
    rules: DataFrame,
    target: SnapshotTable,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Publish raised and unacknowledged alarm counts per lot, regardless of arrival order.

    State is kept per ID indefinitely, since a duplicate or an acknowledgement can arrive at any
    time, even before its alarm. Each batch emits only the IDs it updated and adds their deltas to
    the per-lot counts, so its cost doesn't grow with the history.
    """
    target.create()

    def update(
        batch: DataFrame, state: BatchState, _: int, cache: CacheScope
    ) -> DataFrame:
        counts = state.all()
        count_cols = [name for name in counts.columns if name != "parking_lot"]
        counts = cache(
            counts.unionByName(_compute_count_deltas(batch))
            .groupBy("parking_lot")
            .agg(*(F.sum(name).alias(name) for name in count_cols))
        )
        target.publish(counts)
        return counts

    status = _build_alarm_status(readings, overrides, acks, rules)
    return stateful_batch_sink(
        status,
        update,
        _LOT_COUNTS_SCHEMA,
        ["parking_lot"],
        checkpoint,
        trigger,
        "update",
    )


def _build_alarm_status(
    readings: DataFrame, overrides: DataFrame, acks: DataFrame, rules: DataFrame
) -> DataFrame:
    """Aggregate each ID's reading alarm, override alarm and acknowledgement, each with two flags:
    whether it has been seen so far (`now`), and whether it was seen before this batch (`before`).

    Rows are tagged with the batch timestamp, which Spark checkpoints and reuses on replay. An event
    was seen before if any of its rows has a different batch timestamp.
    """

    def detect_alarms(df: DataFrame, event_col: str, parking_lot: Column) -> DataFrame:
        return detect_threshold_alarms(df, rules).select(
            F.col("reading_id").alias("alarm_id"),
            F.struct(parking_lot.alias("parking_lot"), "severity").alias(event_col),
        )

    def aggregate_with_flags(event_col: str) -> Column:
        ts = F.when(all_not_null(event_col), F.col("batch_start"))
        is_new = (F.min(ts) == F.current_timestamp()) & (
            F.max(ts) == F.current_timestamp()
        )
        return F.struct(
            F.max(event_col).alias("fact"),
            is_new.isNotNull().cast("int").alias("now"),
            is_new.eqNullSafe(False).cast("int").alias("before"),
        ).alias(event_col)

    reading_alarms = detect_alarms(readings, "measured", F.col("location.parking_lot"))
    override_alarms = detect_alarms(overrides, "manual", F.lit(DEFAULT_LOCATION[0]))
    ack_events = acks.select("alarm_id", F.lit(True).alias("ack"))
    return (
        reading_alarms.unionByName(override_alarms, allowMissingColumns=True)
        .unionByName(ack_events, allowMissingColumns=True)
        .withColumn("batch_start", F.current_timestamp())
        .groupBy("alarm_id")
        .agg(*map(aggregate_with_flags, ["measured", "manual", "ack"]))
    )


def _compute_count_deltas(status: DataFrame) -> DataFrame:
    """Compute each updated alarm's positive or negative delta to its lot's counts."""

    def active_indicator(flag_col: str) -> Column:
        return F.col(flag_col) * (1 - F.col(f"ack.{flag_col}"))

    active_delta = active_indicator("now") - active_indicator("before")
    return (
        status.select("ack", F.inline(F.array("measured", "manual")))
        .where(all_not_null("fact"))
        .select("*", "fact.*")
        .select(
            "parking_lot",
            (F.col("now") - F.col("before")).alias("raised_count"),
            F.when(is_critical(), active_delta).otherwise(0).alias("critical_count"),
            F.when(is_critical(), 0).otherwise(active_delta).alias("warning_count"),
            active_delta.alias("active_count"),
        )
    )
