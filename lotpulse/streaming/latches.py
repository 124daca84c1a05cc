"""Latched alarms: one per sensor from its first critical reading until it returns to normal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotpulse.functions.thresholds import (
    CRITICAL,
    WARNING,
    normalize_direction,
    is_critical,
)
from lotpulse.functions.times import format_hour_partition
from lotpulse.functions.values import is_finite, all_not_null
from lotpulse.operators.alarm_patterns import assign_alarm_run_ids
from lotpulse.operators.alarms import graded_readings
from lotpulse.plans.ordered import build_ordered_groups
from lotpulse.plans.reuse import CacheScope
from lotpulse.schemas import ARRIVAL_ORDER, SERIES_KEY
from lotpulse.sources.stores import KeyedTable, UpsertTarget
from lotpulse.streaming.folding import BatchState, LateRowsTable, stateful_batch_sink
from lotpulse.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger

_LATCHES_SCHEMA = (
    "alarm_id bigint, sensor_id string, sensor_type string, opened_at timestamp, "
    "closed_at timestamp, reading_count bigint, worst_value double"
)
# State per series: the open latch (if any), the rule direction and the latest arrival position.
_SERIES_STATE_SCHEMA = (
    f"{_LATCHES_SCHEMA}, direction string, received_at timestamp, reading_id bigint"
)


def latch_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for `stream_latched_alarms`, partitioned by `opened_at` hour."""
    opened_hour = format_hour_partition("opened_at")
    return KeyedTable(
        spark, path, _LATCHES_SCHEMA, ["alarm_id"], "opened_hour", opened_hour
    )


def stream_latched_alarms(
    readings: DataFrame,
    rules: DataFrame,
    target: UpsertTarget,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    late: str | None = None,
) -> StreamingQuery:
    """Upsert the latched alarms for each series, processing readings in arrival order.

    A critical reading opens a latch and the next normal one closes it. Warnings do neither, so a
    value that fluctuates around the critical threshold raises one alarm instead of many.

    A reading is late if it arrived before one that an earlier batch processed for the same series.
    It is written with its severity to the `late` table, stored under the checkpoint by default.
    """
    target.create()
    graded = graded_readings(
        readings.where(all_not_null("sensor_id") & is_finite()), rules
    )
    graded = graded.select(
        *SERIES_KEY, *ARRIVAL_ORDER, "direction", "severity", "value"
    )
    late_table = LateRowsTable(graded, late, checkpoint)
    arrival = F.struct(*ARRIVAL_ORDER)

    def process_batch(
        batch: DataFrame, state: BatchState, batch_id: int, cache: CacheScope
    ) -> DataFrame:
        latest_arrivals = cache(
            batch.groupBy(*SERIES_KEY).agg(F.max(arrival).alias("reached"))
        )
        previous_state = cache(state.of(latest_arrivals))
        high_water_marks = previous_state.select(*SERIES_KEY, arrival.alias("reached"))
        batch = late_table.set_aside(batch, arrival, high_water_marks, batch_id)
        latches = cache(
            update_latches(batch, previous_state.where(all_not_null("alarm_id")))
        )
        target.upsert(latches.where("has_changed"))
        open_latches = latches.where(~all_not_null("closed_at")).drop(*ARRIVAL_ORDER)
        return (
            latest_arrivals.union(high_water_marks)
            .groupBy(*SERIES_KEY)
            .agg(F.max("reached").alias("reached"))
            .select(*SERIES_KEY, "reached.*")
            .join(open_latches, list(SERIES_KEY), "left")
        )

    return stateful_batch_sink(
        graded, process_batch, _SERIES_STATE_SCHEMA, SERIES_KEY, checkpoint, trigger
    )


def update_latches(graded: DataFrame, open_latches: DataFrame) -> DataFrame:
    """Apply the graded readings and return the previously open latches plus any new ones.

    A latch is the part of an alarm run that starts at its first critical reading. Each open latch
    is added to its series as two synthetic rows. The head row has null arrival columns, so it sorts
    first, and has a weight of `reading_count - 1`. The tail row represents the latch's last
    reading, so that a duplicate of it in this batch is not counted again.
    """
    latch_state = open_latches.withColumn("value", F.col("worst_value"))
    latch = F.struct("opened_at", "alarm_id", "reading_count").alias("latch")
    heads = latch_state.withColumn("severity", F.lit(CRITICAL)).select(
        *graded.columns, latch
    )
    tails = latch_state.withColumn("severity", F.lit(WARNING)).select(*graded.columns)
    combined = graded.union(tails).unionByName(
        heads.drop(*ARRIVAL_ORDER), allowMissingColumns=True
    )
    series = build_ordered_groups(combined, SERIES_KEY, ARRIVAL_ORDER, has_copies=True)

    is_alarm = all_not_null("severity")
    weight = F.coalesce(F.col("latch.reading_count") - 1, F.lit(1))
    opening_candidate = F.struct(
        "counted_before",
        F.coalesce("latch.alarm_id", "reading_id").alias("alarm_id"),
        F.coalesce("latch.opened_at", "received_at").alias("opened_at"),
    )
    first_critical = F.min(F.when(is_critical(), opening_candidate))
    count_at_end = F.max(F.when(is_alarm, F.col("counted_before") + weight))
    return (
        assign_alarm_run_ids(series, counted_before=weight)
        .groupBy(*SERIES_KEY, "direction", "run")
        .agg(
            first_critical["alarm_id"].alias("alarm_id"),
            first_critical["opened_at"].alias("opened_at"),
            F.max(F.when(~is_alarm, F.col("received_at"))).alias("closed_at"),
            (count_at_end - first_critical["counted_before"]).alias("reading_count"),
            normalize_direction(F.max(normalize_direction("value"))).alias(
                "worst_value"
            ),
            *(
                F.max(F.struct(*ARRIVAL_ORDER))[name].alias(name)
                for name in ARRIVAL_ORDER
            ),
            (F.count("*") > 2 * F.count("latch")).alias("has_changed"),
        )
        .where(all_not_null("alarm_id"))
    )
