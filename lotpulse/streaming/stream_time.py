"""Watermark helpers for jobs that filter their input but need every row to advance stream time."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.functions.times import format_interval
from lotpulse.sources.paths import StorePath

END_OF_TIME = datetime(9999, 1, 1, tzinfo=timezone.utc)

# After a batch advances the watermark, Spark runs an empty batch to emit finalized results.
NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"


def watermark_then_filter(
    df: DataFrame,
    time_col: str,
    delay: timedelta,
    condition: Column | None = None,
    heartbeats: DataFrame | None = None,
) -> DataFrame:
    """Apply a watermark that every row and heartbeat advances, then filter by `condition`.

    A heartbeat's `complete_until` signals that no older rows will arrive. Without heartbeats, the
    watermark stalls when the stream is idle.
    """
    payload = F.struct(*(name for name in df.columns if name != time_col))
    packed = df.select(
        time_col,
        (payload if condition is None else F.when(condition, payload)).alias("row"),
    )
    if heartbeats is not None:
        heartbeat_times = heartbeats.select(F.col("complete_until").alias(time_col))
        packed = packed.unionByName(heartbeat_times, allowMissingColumns=True)
    # Make every filter depend on the event-time column so Spark can't push it below the watermark.
    row = F.when(F.col(time_col).isNotNull(), F.col("row"))
    return (
        packed.withWatermark(time_col, format_interval(delay))
        .withColumn("row", row)
        .where(F.col("row").isNotNull())
        .select(time_col, "row.*")
    )


def deduplicate_after_watermark(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a watermarked stream once the watermark has passed it.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle.
    """
    return df.groupBy(*df.columns).count().drop("count")


def get_late_event_watermark(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> Column:
    """Return Spark's cutoff for dropping a batch's late rows: the previous batch's watermark."""
    if batch_id == 0:
        return F.timestamp_millis(F.lit(0))
    _, metadata, *_ = (
        StorePath(spark, f"{checkpoint}/offsets/{batch_id - 1}").text().splitlines()
    )
    return F.timestamp_millis(F.lit(json.loads(metadata)["batchWatermarkMs"]))


def build_end_of_stream_heartbeats(
    spark: SparkSession, num_batches: int
) -> list[DataFrame]:
    """Build heartbeat batches for a replay: all empty but the last, which signals end of stream."""
    end_marker = spark.range(1, numPartitions=1).select(
        F.lit(END_OF_TIME).alias("complete_until")
    )
    return [end_marker.limit(0)] * (num_batches - 1) + [end_marker]
