"""Small tables polled by live dashboards: running metrics, current values and chart buffers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotpulse.functions.times import SECOND, floor_to_period
from lotpulse.operators.catalog import filter_registered_readings
from lotpulse.operators.charts import CHART_POINTS, trailing_points
from lotpulse.operators.wire import parse_valid_readings
from lotpulse.plans.ranks import descending_order, top_n_per_group
from lotpulse.plans.reuse import CacheScope, cached
from lotpulse.schemas import ARRIVAL_ORDER, BASE_PAYLOAD
from lotpulse.sources.stores import (
    KeyedTable,
    SnapshotTable,
    hash_bucket,
    create_empty_dataframe,
)
from lotpulse.streaming.folding import BatchState, stateful_batch_sink
from lotpulse.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger, micro_batch_sink

_METRICS_SCHEMA = "total_events bigint, active_sensors bigint, last_update timestamp, events_per_second double"
_TYPE_COUNTERS_SCHEMA = (
    "sensor_type string, events bigint, last_update timestamp, in_last_second bigint"
)
_LATEST_READINGS_SCHEMA = (
    "sensor_type string, value double, reading_id bigint, updated_at timestamp"
)
_CURRENT_VALUES_SCHEMA = "sensor_type string, value double, unit string, reading_id bigint, updated_at timestamp"
_CHART_BUFFERS_SCHEMA = "sensor_type string, point_number int, reading_id bigint, received_at timestamp, value double"


def monitor_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the single-row target table for `stream_monitor_counters`."""
    return SnapshotTable(spark, path, _METRICS_SCHEMA)


def stream_monitor_counters(
    messages: DataFrame,
    target: SnapshotTable,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Publish the valid message count, sensor type count, latest arrival time and event rate.

    The rate covers the second that contains the latest arrival. The state holds one row of counters
    per sensor type; messages may arrive in any order.
    """
    target.create(
        _compute_metrics(
            create_empty_dataframe(messages.sparkSession, _TYPE_COUNTERS_SCHEMA)
        )
    )

    def process_batch(
        batch: DataFrame, state: BatchState, _: int, cache: CacheScope
    ) -> DataFrame:
        increments = batch.select(
            "sensor_type",
            F.lit(1).alias("events"),
            F.col("received_at").alias("last_update"),
            F.lit(1).alias("in_last_second"),
        )
        counters = cache(
            _merge_counters(state.all().unionByName(increments), "sensor_type")
        )
        target.publish(_compute_metrics(counters))
        return counters

    arrivals = parse_valid_readings(messages, BASE_PAYLOAD).select(
        "sensor_type", "received_at"
    )
    return stateful_batch_sink(
        arrivals,
        process_batch,
        _TYPE_COUNTERS_SCHEMA,
        ["sensor_type"],
        checkpoint,
        trigger,
    )


def current_values_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the target table for `stream_latest_values`."""
    return SnapshotTable(spark, path, _CURRENT_VALUES_SCHEMA)


def stream_latest_values(
    messages: DataFrame,
    catalog: DataFrame,
    target: SnapshotTable,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Publish the latest value received per registered sensor type, or its default if none."""

    def with_defaults(latest: DataFrame) -> DataFrame:
        current = catalog.join(latest, "sensor_type", "left")
        return current.withColumn("value", F.coalesce("value", "default_value"))

    target.create(
        with_defaults(
            create_empty_dataframe(messages.sparkSession, _LATEST_READINGS_SCHEMA)
        )
    )
    arrival = F.struct(F.col("received_at").alias("updated_at"), "reading_id", "value")
    latest = (
        filter_registered_readings(
            parse_valid_readings(messages, BASE_PAYLOAD), catalog
        )
        .groupBy("sensor_type")
        .agg(F.max(arrival).alias("last"))
        .select("sensor_type", "last.*")
    )
    return micro_batch_sink(
        latest,
        lambda batch: target.publish(with_defaults(batch)),
        checkpoint,
        trigger,
        "complete",
    )


def chart_buffers_table(spark: SparkSession, path: str, buckets: int = 1) -> KeyedTable:
    """Return the target table for `stream_trailing_points`."""
    keys = ["sensor_type", "point_number"]
    bucket = hash_bucket("sensor_type", buckets)
    return KeyedTable(spark, path, _CHART_BUFFERS_SCHEMA, keys, "bucket", bucket)


def stream_trailing_points(
    messages: DataFrame,
    catalog: DataFrame,
    target: KeyedTable,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    limit: int = CHART_POINTS,
) -> StreamingQuery:
    """Maintain the latest `limit` points received per registered sensor type, oldest first.

    The published buffers are the only state. Each batch is reduced to its latest points before the
    shuffle, then merged into the buffers for its sensor types. The merge is idempotent.
    """
    target.create()
    columns = ["sensor_type", "reading_id", "received_at", "value"]

    def merge_batch(batch: DataFrame) -> None:
        latest = top_n_per_group(
            batch, ["sensor_type"], descending_order(ARRIVAL_ORDER), limit
        )
        with cached(latest.select(*columns)) as new_points:
            buffered = (
                target.read()
                .join(new_points, "sensor_type", "left_semi")
                .select(*columns)
            )
            points = new_points.unionByName(buffered)
            target.upsert(
                trailing_points(points, limit, ["sensor_type"], ARRIVAL_ORDER)
            )

    points = filter_registered_readings(
        parse_valid_readings(messages, BASE_PAYLOAD), catalog
    ).select(*columns)
    return micro_batch_sink(points, merge_batch, checkpoint, trigger)


def _merge_counters(counters: DataFrame, *keys: str) -> DataFrame:
    """Sum counters by `keys`. Only those updated in the latest second add to `in_last_second`."""
    return (
        counters.groupBy(*keys, floor_to_period("last_update", SECOND))
        .agg(
            F.count("*").alias("merged"),
            F.sum("events").alias("events"),
            F.max("last_update").alias("last_update"),
            F.sum("in_last_second").alias("in_last_second"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("merged").alias("merged"),
            F.sum("events").alias("events"),
            F.max("last_update").alias("last_update"),
            F.max_by("in_last_second", "last_update").alias("in_last_second"),
        )
    )


def _compute_metrics(type_counters: DataFrame) -> DataFrame:
    return _merge_counters(type_counters).select(
        F.zeroifnull("events").alias("total_events"),
        F.zeroifnull("merged").alias("active_sensors"),
        "last_update",
        F.zeroifnull("in_last_second").cast("double").alias("events_per_second"),
    )
