"""Throttle proximity alerts to one per section per cooldown, counting the suppressed alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotpulse.functions.times import MINUTE, to_micros, micros_between, add_duration
from lotpulse.functions.values import LOCATION_FIELDS, all_not_null
from lotpulse.operators.alarms import proximity_alerts
from lotpulse.plans.chains import traverse_chains
from lotpulse.plans.ordered import build_ordered_groups
from lotpulse.plans.reuse import CacheScope, checkpointed
from lotpulse.schemas import ARRIVAL_ORDER, LOCATION_TYPE
from lotpulse.sources.stores import BatchLog
from lotpulse.streaming.folding import BatchState, LateRowsTable, stateful_batch_sink
from lotpulse.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger

_SENT_ALERTS_SCHEMA = (
    "reading_id bigint, parking_lot string, floor string, section string, value double, "
    "sent_at timestamp, held_back bigint"
)
# State per section: the cooldown end time, the suppressed alert count and the last alert seen.
_PAUSES_SCHEMA = (
    f"place {LOCATION_TYPE}, due_at timestamp, held_back bigint, "
    "reached struct<received_at: timestamp, reading_id: bigint>"
)

# Index of the last alert that a section sent before the current batch.
_PRE_BATCH_INDEX = -1


def sent_alerts_table(spark: SparkSession, path: str) -> BatchLog:
    """Return the outbox table that `stream_throttled_alerts` appends to."""
    return BatchLog(spark, path, _SENT_ALERTS_SCHEMA)


def stream_throttled_alerts(
    readings: DataFrame,
    outbox: BatchLog,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    pause: timedelta = 10 * MINUTE,
    late: str | None = None,
) -> StreamingQuery:
    """Append an alert to the outbox if at least `pause` has elapsed since its section sent one.

    Suppressed alerts don't extend the cooldown. An alert is late if it arrived before one that an
    earlier batch processed for the same section. It is written to the `late` table, stored under
    the checkpoint by default.
    """
    if pause <= timedelta(0):
        raise ValueError("The pause must be positive")
    outbox.create()
    # Use a struct key so that locations with null fields still compare equal.
    location = F.struct(*LOCATION_FIELDS).alias("place")
    arrival = F.struct(*ARRIVAL_ORDER)
    alerts = proximity_alerts(readings).select(location, *ARRIVAL_ORDER, "value")
    late_table = LateRowsTable(alerts, late, checkpoint)

    def process_batch(
        batch: DataFrame, state: BatchState, batch_id: int, cache: CacheScope
    ) -> DataFrame:
        batch = cache(batch.distinct())
        previous_state = cache(state.of(batch))
        batch = late_table.set_aside(
            batch, arrival, previous_state.select("place", "reached"), batch_id
        )
        # Duplicates of a reading may span a batch boundary.
        batch = batch.join(
            previous_state.select("reached.reading_id"), "reading_id", "left_anti"
        )
        high_water_marks = batch.groupBy("place").agg(F.max(arrival).alias("reached"))
        sections = checkpointed(
            high_water_marks.join(previous_state.drop("reached"), "place", "left")
        )
        cooldowns = cache(_compute_pauses(batch, sections, pause))
        sent_alerts = cooldowns.where(all_not_null("reading_id")).select("place.*", "*")
        outbox.append(sent_alerts, batch_id)
        return cooldowns.where(~all_not_null("reading_id"))

    return stateful_batch_sink(
        alerts, process_batch, _PAUSES_SCHEMA, ["place"], checkpoint, trigger
    )


def _compute_pauses(
    alerts: DataFrame, sections: DataFrame, pause: timedelta
) -> DataFrame:
    """Return each cooldown that overlaps the batch, with the alert sent after it, if any.

    A sent alert's successor is the first alert at least `pause` later. The alerts to send therefore
    form a chain starting from the last previously sent alert. Its length is bounded by the number
    of cooldowns that fit in the batch's time range, regardless of the number of alerts.
    """
    timeline = checkpointed(_build_timeline(alerts, sections, pause))
    edges = timeline.where(~F.col("is_alert")).select(
        "place",
        (F.col("ends_before") + _PRE_BATCH_INDEX).alias("node"),
        F.col("alerts_before").alias("successor"),
        F.col("time").alias("due_at"),
    )
    ranked_alerts = timeline.where("is_alert").select(
        "place",
        F.col("alerts_before").alias("successor"),
        "reading_id",
        "value",
        F.col("time").alias("sent_at"),
    )
    (duration,) = ranked_alerts.agg(
        micros_between(F.min("sent_at"), F.max("sent_at"))
    ).first()
    is_pre_batch = F.col("node") == _PRE_BATCH_INDEX
    chain = traverse_chains(
        edges, ["place"], is_pre_batch, (duration or 0) // to_micros(pause) + 1
    )
    previously_suppressed = F.zeroifnull(F.when(is_pre_batch, F.col("held_back")))
    return (
        chain.join(ranked_alerts, ["place", "successor"], "left")
        .join(sections.drop("due_at"), "place")
        .withColumn(
            "held_back", previously_suppressed + F.col("successor") - F.col("node") - 1
        )
    )


def _build_timeline(
    alerts: DataFrame, sections: DataFrame, pause: timedelta
) -> DataFrame:
    """Build each section's timeline of alerts and candidate cooldown ends, with running counts.

    Cooldown ends sort in the same order as their alerts, after the one restored from the state.
    """

    def make_event(event_time: Column, is_alert: bool) -> Column:
        return F.struct(event_time.alias("time"), F.lit(is_alert).alias("is_alert"))

    event_pair = F.array(
        make_event(F.col("received_at"), True),
        make_event(add_duration("received_at", pause), False),
    )
    state_events = sections.select(
        "place", F.inline(F.array(make_event(F.col("due_at"), False)))
    )
    events = alerts.select(
        "place", F.inline(event_pair), "reading_id", "value"
    ).unionByName(state_events, allowMissingColumns=True)
    is_alert = F.col("is_alert").cast("int")
    ordered = build_ordered_groups(
        events, ["place"], ["time", "is_alert", "reading_id"]
    )
    return ordered.preceding(
        sums={"alerts_before": is_alert, "ends_before": 1 - is_alert}
    ).rows
