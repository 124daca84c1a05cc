"""Metrics and queries for the monitoring dashboards."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpulse.functions.labels import (
    format_location_label,
    format_time_labels,
    format_value_label,
)
from lotpulse.functions.times import (
    MINUTE,
    SECOND,
    ceil_to_period,
    floor_to_period,
    add_duration,
)
from lotpulse.functions.values import (
    LOCATION_FIELDS,
    is_within_clock_skew,
    is_finite,
    all_not_null,
)
from lotpulse.operators.catalog import join_units
from lotpulse.plans.lookups import broadcast_if_small
from lotpulse.plans.ordered import build_ordered_groups
from lotpulse.plans.ranks import descending_order, top_n_overall
from lotpulse.plans.reuse import checkpointed
from lotpulse.schemas import ARRIVAL_ORDER, EVENT_ORDER, SECTION_KEY

# Sections are cross joined with the catalog, which is split into blocks of about this many types.
_TYPES_PER_BLOCK = 1000


def filter_readings(readings: DataFrame, sensor_type: str | None = None) -> DataFrame:
    """Filter readings by exact `sensor_type`, or return all of them if it is None or empty."""
    return (
        readings.where(F.col("sensor_type") == sensor_type) if sensor_type else readings
    )


def recent_readings(
    readings: DataFrame, limit: int = 50, sensor_type: str | None = None
) -> DataFrame:
    """Filter by sensor type, then return the last `limit` readings to arrive, newest first."""
    filtered = filter_readings(readings, sensor_type).select(
        "reading_id",
        "sensor_id",
        "value",
        "event_time",
        "received_at",
        "location",
        F.try_element_at("metadata", F.lit("unit")).alias("unit"),
    )
    return top_n_overall(filtered, descending_order(ARRIVAL_ORDER), limit).select(
        "position",
        "reading_id",
        "sensor_id",
        "value",
        "event_time",
        "received_at",
        format_value_label(F.col("value"), F.col("unit")).alias("value_label"),
        format_location_label(F.col("location")).alias("location_label"),
    )


def reading_labels(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Format each reading's display labels, using the catalog unit instead of the reported one."""
    return join_units(readings, catalog).select(
        "reading_id",
        "unit",
        format_value_label(F.col("value"), F.col("unit")).alias("value_label"),
        format_location_label(F.col("location")).alias("location_label"),
        *format_time_labels("event_time"),
    )


def count_events(readings: DataFrame) -> DataFrame:
    """Return one row with the total event count, before any display filter."""
    return readings.agg(F.count("*").alias("total_events"))


def active_sensors(readings: DataFrame, key: str = "sensor_type") -> DataFrame:
    """Return one row with the exact distinct count of `key` over all readings."""
    return readings.agg(F.count_distinct(key).alias("active_sensors"))


def get_last_update(df: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Return one row with the latest event or alarm timestamp, or null if there is none."""
    return df.agg(F.max(time_col).alias("last_update"))


def compute_event_rate(readings: DataFrame, period: timedelta = SECOND) -> DataFrame:
    """Compute events per second and cumulative event and distinct type counts per non-empty period.

    A single scan counts events per period and type, which also gives each type's first period.
    """
    is_type_row = F.grouping("sensor_type") == 0
    period_counts = checkpointed(
        readings.groupBy(
            floor_to_period("received_at", period).alias("period"), "sensor_type"
        )
        .agg(F.count("*").alias("events"))
        .withColumn("start", F.col("period"))
        .groupingSets([["period"], ["sensor_type"]], "period", "sensor_type")
        .agg(
            F.min("start").alias("second_start"),
            F.when(~is_type_row, F.sum("events")).alias("events"),
        )
        .groupBy("second_start")
        .agg(F.sum("events").alias("events"), F.count("sensor_type").alias("new_types"))
    )
    return (
        build_ordered_groups(period_counts, [], ["second_start"])
        .preceding(
            sums={"events_before": F.col("events"), "types_before": F.col("new_types")}
        )
        .rows.select(
            "second_start",
            (F.col("events") / period.total_seconds()).alias("events_per_second"),
            (F.col("events_before") + F.col("events")).alias("total_events"),
            (F.col("types_before") + F.col("new_types")).alias("active_sensors"),
        )
    )


def lot_activity(readings: DataFrame) -> DataFrame:
    """Return the event count, distinct type and sensor counts, and last arrival time per lot.

    Rows are pre-aggregated per sensor to reduce the input to the two distinct counts.
    """
    return (
        readings.groupBy("location.parking_lot", "sensor_type", "sensor_id")
        .agg(F.count("*").alias("events"), F.max("received_at").alias("received_at"))
        .groupBy("parking_lot")
        .agg(
            F.sum("events").alias("total_events"),
            F.count_distinct("sensor_type").alias("active_types"),
            F.count_distinct("sensor_id").alias("active_sensors"),
            F.max("received_at").alias("last_update"),
        )
    )


def get_latest_values(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the latest value per section and registered type, falling back to the type's default.

    Readings timestamped far in the future are ignored because they would mask all later ones.
    """
    is_candidate = is_finite() & is_within_clock_skew()
    candidate = F.when(is_candidate, F.struct(*EVENT_ORDER, "value"))
    latest_readings = checkpointed(
        readings.where(all_not_null(*LOCATION_FIELDS))
        .groupBy(*LOCATION_FIELDS, "sensor_type")
        .agg(F.max(candidate).alias("latest"))
    )
    num_blocks = catalog.count() // _TYPES_PER_BLOCK + 1
    blocks = catalog.groupBy(
        F.pmod(F.hash("sensor_type"), F.lit(num_blocks)).alias("block")
    ).agg(F.collect_list(F.struct("sensor_type", "default_value")).alias("defaults"))
    section_defaults = (
        latest_readings.select(*SECTION_KEY)
        .distinct()
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .join(broadcast_if_small(blocks), "block")
        .select(*SECTION_KEY, F.inline("defaults"))
    )
    return section_defaults.join(
        latest_readings, [*SECTION_KEY, "sensor_type"], "left"
    ).select(
        *SECTION_KEY,
        "sensor_type",
        F.coalesce("latest.value", "default_value").alias("value"),
        "latest.event_time",
        "latest.reading_id",
        F.col("latest").isNull().alias("is_default"),
    )


def build_lot_occupancy_timeline(
    readings: DataFrame, step: timedelta = 5 * MINUTE, max_fill_ticks: int = 3
) -> DataFrame:
    """Compute each lot's occupancy at every tick from each occupancy sensor's last known value.

    A value is forward-filled for up to `max_fill_ticks` ticks, or until a newer one replaces it.
    Sensors are weighted equally, regardless of reporting rate.
    """
    sensor_keys = ["parking_lot", "sensor_id"]
    first_tick = ceil_to_period("event_time", step).alias("first_tick")
    ticks = F.array(
        *(add_duration("first_tick", step * i) for i in range(max_fill_ticks))
    )
    return (
        filter_occupancy_readings(readings)
        .where(all_not_null("sensor_id", "location.parking_lot"))
        .groupBy("location.parking_lot", "sensor_id", first_tick)
        .agg(F.max(F.struct(*EVENT_ORDER, "value")).alias("latest"))
        .withColumn("tick_time", F.explode(ticks))
        .groupBy(*sensor_keys, "tick_time")
        .agg(F.max("latest")["value"].alias("value"))
        .groupBy("parking_lot", "tick_time")
        .agg(
            F.count("*").alias("sensor_count"),
            F.avg("value").alias("avg_occupancy"),
            F.max("value").alias("max_occupancy"),
        )
    )


def filter_occupancy_readings(readings: DataFrame) -> DataFrame:
    """Return occupancy readings that have an event time and a value between 0 and 1."""
    is_valid_ratio = F.col("value").between(0.0, 1.0)
    return filter_readings(readings, "occupancy").where(
        all_not_null("event_time") & is_valid_ratio
    )
