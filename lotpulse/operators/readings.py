"""Common selections and aggregations of stored readings, shared across reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.functions.times import QUARTER_HOUR, floor_to_period
from lotpulse.functions.values import LOCATION_FIELDS, is_finite, all_not_null
from lotpulse.operators.catalog import filter_readings_in_range
from lotpulse.plans.ordered import OrderedGroups, build_ordered_groups
from lotpulse.schemas import EVENT_ORDER, SECTION_KEY, SERIES_KEY


def deduplicate_readings(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `reading_id` and the given columns, dropping duplicates caused by redelivery.

    Rows with the same ID are identical, so a distinct over the selected columns is sufficient.
    Partial aggregation collapses any number of duplicates before the shuffle.
    """
    return readings.select("reading_id", *columns).distinct()


def select_series_points(
    readings: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select time series points: rows with a sensor ID, type, event time and finite value."""
    valid_readings = readings.where(
        all_not_null(*SERIES_KEY, "event_time") & is_finite()
    )
    return valid_readings.select(
        "reading_id", *SERIES_KEY, "event_time", "value", *extra_columns
    )


def build_ordered_series(
    readings: DataFrame, *extra_columns: Column | str, reach: int = 1
) -> OrderedGroups:
    """Return each series' deduplicated points in event order, for use with window functions."""
    points = select_series_points(readings, *extra_columns)
    return build_ordered_groups(
        points, SERIES_KEY, EVENT_ORDER, has_copies=True, reach=reach
    )


def aggregate_section_cells(
    readings: DataFrame, catalog: DataFrame, slot_duration: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Compute the `mean` of in-range values per section, `slot_start` and sensor type."""
    return (
        _select_section_values(readings, catalog, slot_duration)
        .groupBy(*SECTION_KEY, "slot_start", "sensor_type")
        .agg(F.avg("value").alias("mean"))
    )


def section_conditions(
    readings: DataFrame,
    catalog: DataFrame,
    sensor_types: Sequence[str],
    slot_duration: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Pivot to one row per section and `slot_start`, with a mean column for each of `sensor_types`.

    `reading_count` counts the group's in-range readings across all registered types.
    """
    mean_columns = (
        F.avg(F.when(F.col("sensor_type") == sensor_type, F.col("value"))).alias(
            sensor_type
        )
        for sensor_type in sensor_types
    )
    return (
        _select_section_values(readings, catalog, slot_duration)
        .groupBy(*SECTION_KEY, "slot_start")
        .agg(*mean_columns, F.count("*").alias("reading_count"))
    )


def pivot_section_means(
    readings: DataFrame, catalog: DataFrame, sensor_types: Sequence[str]
) -> DataFrame:
    """Return only the means from `section_conditions`, filtering out other types first."""
    filtered_readings = readings.where(F.col("sensor_type").isin(list(sensor_types)))
    return section_conditions(filtered_readings, catalog, sensor_types).drop(
        "reading_count"
    )


def _select_section_values(
    readings: DataFrame, catalog: DataFrame, slot_duration: timedelta
) -> DataFrame:
    located_readings = readings.where(all_not_null("event_time", *LOCATION_FIELDS))
    slot_start = floor_to_period("event_time", slot_duration).alias("slot_start")
    return deduplicate_readings(
        filter_readings_in_range(located_readings, catalog),
        *LOCATION_FIELDS,
        slot_start,
        "sensor_type",
        "value",
    )
