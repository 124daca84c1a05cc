"""Deduplicate messages resent by producer retries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotpulse import schemas
from lotpulse.functions.times import (
    MINUTE,
    to_micros,
    micros_between,
    floor_to_period,
    add_duration,
)
from lotpulse.functions.values import all_not_null
from lotpulse.plans.reuse import CacheScope
from lotpulse.sources.stores import BatchLog
from lotpulse.streaming.folding import BatchState, stateful_batch_sink
from lotpulse.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger

RETRY_DEDUP_WINDOW = 10 * MINUTE

_RECENT_PAYLOADS_SCHEMA = "digest binary, last_seen timestamp"


def kept_messages_table(spark: SparkSession, path: str) -> BatchLog:
    """Return the table of deduplicated messages that `drop_retries` appends to."""
    return BatchLog(spark, path, schemas.MESSAGES)


def drop_retries(
    messages: DataFrame,
    target: BatchLog,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    memory: timedelta = RETRY_DEDUP_WINDOW,
) -> StreamingQuery:
    """Append each message unless an identical payload arrived in the preceding `memory` window.

    Message IDs must be unique. A dropped duplicate also extends the deduplication window, which
    Spark's `dropDuplicatesWithinWatermark` can't express. The state stores digests rather than
    payloads, and expired digests are evicted periodically. A null payload is never a retry.

    Out-of-order input causes no data loss: a message older than the previous batch is dropped only
    if the duplicate in the state is within `memory` of it. At worst, a retry goes undetected.
    """
    target.create()

    def process_batch(
        batch: DataFrame, state: BatchState, batch_id: int, cache: CacheScope
    ) -> DataFrame:
        slots = cache(_deduplicate_payloads_per_slot(batch, memory))
        occurrences = cache(_with_retry_flag(slots, state.of(slots), memory))
        original_ids = occurrences.where(~F.col("is_retry")).select("message_id")
        deduplicated = batch.join(original_ids, "message_id", "left_semi")
        target.append(
            deduplicated.unionByName(batch.where(~all_not_null("payload"))), batch_id
        )
        last_seen = F.max(F.greatest("last_seen", "remembered"))
        return occurrences.groupBy("digest").agg(last_seen.alias("last_seen"))

    def evict_expired(digests: DataFrame) -> DataFrame:
        return digests.where(
            add_duration("last_seen", memory)
            >= digests.agg(F.max("last_seen")).scalar()
        )

    return stateful_batch_sink(
        messages,
        process_batch,
        _RECENT_PAYLOADS_SCHEMA,
        ["digest"],
        checkpoint,
        trigger,
        still_needed=evict_expired,
    )


def _deduplicate_payloads_per_slot(batch: DataFrame, memory: timedelta) -> DataFrame:
    """Return each payload's first message and last-seen time per time slot of length `memory`.

    Later messages in a slot are always retries, so any number of duplicates reduces to one row.
    """
    first_message = F.min(F.struct("received_at", "message_id"))
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    return (
        batch.where(all_not_null("payload"))
        .groupBy(digest, floor_to_period("received_at", memory).alias("slot"))
        .agg(
            first_message["message_id"].alias("message_id"),
            first_message["received_at"].alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def _with_retry_flag(
    slots: DataFrame, recent_digests: DataFrame, memory: timedelta
) -> DataFrame:
    """Add `is_retry` by checking each slot's first message against the previous slot and state."""
    digest_window = Window.partitionBy("digest").orderBy(
        F.asc_nulls_first("first_seen")
    )
    seen_times = F.lag("last_seen").over(digest_window), F.first("remembered").over(
        digest_window
    )
    min_gap = F.least(
        *(F.abs(micros_between(seen_at, "first_seen")) for seen_at in seen_times)
    )
    previous_state = recent_digests.withColumnRenamed("last_seen", "remembered")
    occurrences = slots.unionByName(previous_state, allowMissingColumns=True)
    return occurrences.withColumn(
        "is_retry", (min_gap <= to_micros(memory)).eqNullSafe(True)
    )
