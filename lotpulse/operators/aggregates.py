"""Aggregate readings by time window and location."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpulse.functions.thresholds import is_critical, is_warning, classify_severity
from lotpulse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    format_interval,
    to_micros,
    floor_to_period,
)
from lotpulse.functions.values import (
    LOCATION_FIELDS,
    is_finite,
    merge_value_stats,
    all_not_null,
    value_stats,
)
from lotpulse.operators.alarms import join_rules
from lotpulse.operators.catalog import (
    filter_registered_readings,
    filter_readings_in_range,
)
from lotpulse.operators.readings import deduplicate_readings
from lotpulse.schemas import SECTION_KEY

COARSER_RESOLUTIONS = {"hour": HOUR, "day": DAY}

# Location hierarchy levels, indexed by the number of location fields they group by.
LOCATION_LEVELS = ("fleet", "lot", "floor", "section")


def window_stats(
    readings: DataFrame,
    duration: timedelta = MINUTE,
    keys: Sequence[str] = ("sensor_type",),
    slide: timedelta | None = None,
) -> DataFrame:
    """Compute count, mean, min and max per key and event-time window, in batch or streaming.

    Windows are epoch-aligned, end-exclusive, and tumbling unless `slide` is given. Only finite
    values are aggregated; a window without any still produces a row, with null statistics.
    """
    window = F.window(
        "event_time", format_interval(duration), format_interval(slide or duration)
    )
    windowed = (
        readings.where(all_not_null("event_time", *keys))
        .groupBy(*keys, window)
        .agg(*value_stats(F.when(is_finite(), F.col("value"))))
    )
    return flatten_window(windowed)


def sliding_window_stats(
    readings: DataFrame,
    duration: timedelta = MINUTE,
    slide: timedelta = timedelta(seconds=15),
) -> DataFrame:
    """Compute sliding-window statistics of the finite values for each sensor type.

    Readings are pre-aggregated into tumbling panes aligned with the window boundaries, so each
    reading is processed only once.
    """
    pane_duration = timedelta(
        microseconds=math.gcd(to_micros(duration), to_micros(slide))
    )
    window = F.window("window_start", format_interval(duration), format_interval(slide))
    pane_stats = window_stats(readings.where(is_finite()), pane_duration)
    return flatten_window(
        pane_stats.groupBy("sensor_type", window).agg(*merge_value_stats())
    )


def flatten_window(windowed: DataFrame) -> DataFrame:
    """Replace the `window` struct with `window_start` and `window_end` columns."""
    index = windowed.columns.index("window")
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return windowed.select(
        *windowed.columns[:index], *bounds, *windowed.columns[index + 1 :]
    )


def minute_history(readings: DataFrame) -> DataFrame:
    """Aggregate deduplicated readings by lot, type and minute, setting `resolution` to `minute`."""
    valid_readings = readings.where(
        all_not_null("location.parking_lot", "sensor_type", "event_time") & is_finite()
    )
    minute = floor_to_period("event_time", MINUTE).alias("period_start")
    return (
        deduplicate_readings(
            valid_readings, "location.parking_lot", "sensor_type", minute, "value"
        )
        .groupBy("parking_lot", "sensor_type", "period_start")
        .agg(*value_stats())
        .select(F.lit("minute").alias("resolution"), "*")
    )


def coarser_history(minute_stats: DataFrame) -> DataFrame:
    """Roll up `minute_history` output to hours and days, weighting every reading equally."""
    periods = (
        F.struct(
            F.lit(resolution).alias("resolution"),
            floor_to_period("period_start", duration).alias("period_start"),
        )
        for resolution, duration in COARSER_RESOLUTIONS.items()
    )
    return (
        minute_stats.withColumn("period", F.explode(F.array(*periods)))
        .groupBy(
            "period.resolution", "parking_lot", "sensor_type", "period.period_start"
        )
        .agg(*merge_value_stats())
    )


def location_rollup(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate each sensor type's in-range values at section, floor, lot and fleet level.

    Rolled-up and missing location fields are both null; use `level` to distinguish them.
    Readings are pre-aggregated per sensor, so only those rows are expanded for the four levels.
    """
    in_range = filter_readings_in_range(readings, catalog)
    sensor_stats = (
        deduplicate_readings(
            in_range, *LOCATION_FIELDS, "sensor_type", "sensor_id", "value"
        )
        .groupBy(*SECTION_KEY, "sensor_type", "sensor_id")
        .agg(*value_stats())
    )
    grouping_sets = [
        [*SECTION_KEY[:depth], "sensor_type"] for depth in range(len(LOCATION_LEVELS))
    ]
    level_index = len(SECTION_KEY) - sum(F.grouping(field) for field in SECTION_KEY)
    reading_count, *agg_exprs = merge_value_stats()
    rolled_up = sensor_stats.groupingSets(
        grouping_sets, *SECTION_KEY, "sensor_type"
    ).agg(
        reading_count,
        F.count_distinct("sensor_id").alias("sensor_count"),
        *agg_exprs,
        F.get(F.lit(list(LOCATION_LEVELS)), level_index).alias("level"),
    )
    return rolled_up.select("level", *rolled_up.columns[:-1])


def override_impact(
    readings: DataFrame, overrides: DataFrame, catalog: DataFrame, rules: DataFrame
) -> DataFrame:
    """Compare statistics before and after overrides and count the alarms they add, for each
    sensor type and minute that has an override.
    """
    columns = ["sensor_type", "event_time", "value"]
    measured = readings.where(is_finite()).select(
        *columns, F.lit(False).alias("is_override")
    )
    manual = join_rules(
        filter_registered_readings(overrides.where(is_finite()), catalog), rules, "left"
    )
    manual = manual.select(
        *columns,
        F.lit(True).alias("is_override"),
        classify_severity().alias("severity"),
    )
    is_override = F.col("is_override")
    return (
        measured.unionByName(manual, allowMissingColumns=True)
        .groupBy(
            "sensor_type", floor_to_period("event_time", MINUTE).alias("window_start")
        )
        .agg(
            F.count_if(~is_override).alias("reading_count"),
            F.count_if(is_override).alias("override_count"),
            F.avg(F.when(~is_override, F.col("value"))).alias("avg_before"),
            F.avg("value").alias("avg_after"),
            F.min("value").alias("min_after"),
            F.max("value").alias("max_after"),
            F.count_if(is_critical()).alias("added_critical"),
            F.count_if(is_warning()).alias("added_warning"),
        )
        .where(F.col("override_count") > 0)
    )
