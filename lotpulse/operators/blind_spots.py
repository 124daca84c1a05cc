"""Detect faults that hide or delay alarms without message loss.

Covers clock skew, delivery stalls and unregistered sensor types.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotpulse.functions.thresholds import is_critical
from lotpulse.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_to_period,
    add_duration,
    seconds_between,
)
from lotpulse.functions.values import (
    LOCATION_FIELDS,
    MAX_CLOCK_LAG,
    is_within_clock_skew,
    is_finite,
    all_not_null,
)
from lotpulse.operators.alarms import graded_readings
from lotpulse.operators.readings import deduplicate_readings
from lotpulse.plans.lookups import broadcast_if_small
from lotpulse.schemas import SECTION_KEY


def estimate_clock_offsets(
    readings: DataFrame, tolerance: timedelta = 5 * SECOND
) -> DataFrame:
    """Estimate each sensor's clock offset from the broker in seconds (positive if it is ahead).

    Network latency is never negative, so each hour's lowest-latency reading is the best estimate.
    The median across hours is robust to delivery stalls and outlier timestamps.
    """
    median_offset = F.median("lead")
    return (
        readings.where(all_not_null("sensor_id", "event_time"))
        .groupBy("sensor_id", floor_to_period("received_at", HOUR))
        .agg(F.max(seconds_between("received_at", "event_time")).alias("lead"))
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("hour_count"),
            median_offset.alias("lead_seconds"),
            (F.abs(median_offset) > tolerance.total_seconds()).alias("needs_setting"),
        )
    )


def detect_delivery_stalls(
    readings: DataFrame,
    rules: DataFrame,
    lateness_threshold: timedelta = 5 * MINUTE,
    max_gap: timedelta = MINUTE,
    min_readings: int = 10,
) -> DataFrame:
    """Detect network outages per section and count the alarms they delayed.

    A restored connection delivers its backlog in a burst: at least `min_readings` late readings,
    each received within `max_gap` of the previous one. Isolated late readings are ignored.
    """
    is_late = F.col("received_at") > add_duration("event_time", lateness_threshold)
    late_readings = readings.where(
        all_not_null(*LOCATION_FIELDS)
        & is_late
        & is_within_clock_skew(lag=MAX_CLOCK_LAG)
    )
    graded = graded_readings(late_readings, rules, "left")
    arrival_window = Window.partitionBy(*SECTION_KEY).orderBy("first_received")
    is_burst_start = F.col("first_received") > add_duration(
        F.lag("delivered_at").over(arrival_window), max_gap
    )
    count_columns = ["reading_count", "delayed_alarms", "delayed_critical"]
    return (
        deduplicate_readings(
            graded, *LOCATION_FIELDS, "event_time", "received_at", "severity"
        )
        .groupBy(*SECTION_KEY, floor_to_period("received_at", max_gap))
        .agg(
            F.min("event_time").alias("stalled_at"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("delivered_at"),
            F.count("*").alias("reading_count"),
            F.count("severity").alias("delayed_alarms"),
            F.count_if(is_critical()).alias("delayed_critical"),
        )
        .withColumn("rush", F.count_if(is_burst_start).over(arrival_window))
        .groupBy(*SECTION_KEY, "rush")
        .agg(
            F.min("stalled_at").alias("stalled_at"),
            F.max("delivered_at").alias("delivered_at"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .where(F.col("reading_count") >= min_readings)
        .drop("rush")
    )


def find_unregistered_types(
    readings: DataFrame, catalog: DataFrame, rules: DataFrame
) -> DataFrame:
    """Find reported sensor types that are missing from the catalog and so have no chart or rule.

    If a type matches a registered one when ignoring case and surrounding whitespace, the match is
    its `likely_type`, and `missed_alarms` counts the alarms that type's rule would have raised.
    For other types, the observed value range is a starting point for a new catalog entry.
    """
    normalized_type = F.lower(F.btrim("sensor_type", F.lit(" \t\r\n")))
    registered_types = broadcast_if_small(catalog.select("sensor_type"))
    type_lookup = broadcast_if_small(
        catalog.groupBy(normalized_type.alias("spelling")).agg(
            F.min("sensor_type").alias("sensor_type")
        )
    )
    remapped_readings = (
        readings.where(all_not_null("sensor_type"))
        .join(registered_types, "sensor_type", "left_anti")
        .withColumn("spelling", normalized_type)
        .withColumnRenamed("sensor_type", "sent_type")
        .join(type_lookup, "spelling", "left")
    )
    columns = ["sent_type", "sensor_type", "sensor_id", "value", "severity"]
    finite_value = F.when(is_finite(), F.col("value"))
    return (
        deduplicate_readings(
            graded_readings(remapped_readings, rules, "left"), *columns
        )
        .groupBy("sent_type", F.col("sensor_type").alias("likely_type"))
        .agg(
            F.count("*").alias("reading_count"),
            F.count_distinct("sensor_id").alias("sensor_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.count("severity").alias("missed_alarms"),
        )
    )
