"""Queries for the monitoring dashboards and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotpulse.functions.values import LOCATION_FIELDS, is_within_clock_skew
from lotpulse.operators import catalog, charts, monitor, readings
from lotpulse.schemas import SERIES_KEY
from lotpulse.session import new_workspace_path
from lotpulse.sources.defaults import STANDARD_CATALOG
from lotpulse.sources.tables import TableReader
from lotpulse.streaming import monitor as live
from lotpulse.streaming.running import await_termination


def event_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages and return the final monitoring metrics.

    These are the valid message count, distinct type count, last arrival and that second's rate.
    """
    workspace = new_workspace_path(spark, "event-monitor")
    metrics = live.monitor_table(spark, f"{workspace}/figures")
    messages = TableReader(spark, data_dir).stream("sensor_messages")
    await_termination(
        live.stream_monitor_counters(messages, metrics, f"{workspace}/checkpoint")
    )
    return metrics.read()


def current_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages and return the latest value for each registered sensor type.

    The latest value is determined by arrival order, regardless of event time.
    """
    tables = TableReader(spark, data_dir)
    workspace = new_workspace_path(spark, "current-values")
    values = live.current_values_table(spark, f"{workspace}/values")
    messages = tables.stream("sensor_messages")
    await_termination(
        live.stream_latest_values(
            messages, tables.catalog, values, f"{workspace}/checkpoint"
        )
    )
    return values.read()


def live_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages and return the final chart buffer for each registered sensor type."""
    tables = TableReader(spark, data_dir)
    workspace = new_workspace_path(spark, "live-series")
    buffers = live.chart_buffers_table(spark, f"{workspace}/buffers")
    messages = tables.stream("sensor_messages")
    await_termination(
        live.stream_trailing_points(
            messages, tables.catalog, buffers, f"{workspace}/checkpoint"
        )
    )
    return buffers.read()


def filter_readings(
    spark: SparkSession, data_dir: str, sensor_type: str = "distance"
) -> DataFrame:
    """Return the readings of one sensor type, or all readings if `sensor_type` is empty."""
    filtered = monitor.filter_readings(
        TableReader(spark, data_dir).readings, sensor_type
    )
    return filtered.select(
        "reading_id",
        *SERIES_KEY,
        "value",
        "event_time",
        "received_at",
        *LOCATION_FIELDS,
    )


def known_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose sensor type is registered and therefore has a chart."""
    tables = TableReader(spark, data_dir)
    registered = catalog.filter_registered_readings(tables.readings, tables.catalog)
    return registered.select(
        "reading_id", *SERIES_KEY, "value", "event_time", "received_at"
    )


def recent_readings(
    spark: SparkSession, data_dir: str, sensor_type: str = "distance", limit: int = 50
) -> DataFrame:
    """Return the last readings received for `sensor_type` (all if empty), with display labels."""
    return monitor.recent_readings(
        TableReader(spark, data_dir).readings, limit, sensor_type
    )


def reading_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display labels for each reading."""
    tables = TableReader(spark, data_dir)
    return monitor.reading_labels(tables.readings, tables.catalog)


def total_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events."""
    return monitor.count_events(TableReader(spark, data_dir).readings)


def active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct sensor types that have reported."""
    return monitor.active_sensors(TableReader(spark, data_dir).readings)


def last_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival time of the latest stored event."""
    return monitor.get_last_update(TableReader(spark, data_dir).readings)


def event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event rate and running totals for each second with at least one arrival."""
    return monitor.compute_event_rate(TableReader(spark, data_dir).readings)


def lot_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's event count, distinct type and sensor counts, and last arrival time."""
    return monitor.lot_activity(TableReader(spark, data_dir).readings)


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per section and registered type, falling back to the default."""
    tables = TableReader(spark, data_dir)
    return monitor.get_latest_values(tables.readings, tables.catalog)


def section_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the ten standard sensor types into columns, per section and 15-minute slot."""
    tables = TableReader(spark, data_dir)
    sensor_types = [sensor_type for sensor_type, *_ in STANDARD_CATALOG]
    return readings.section_conditions(tables.readings, tables.catalog, sensor_types)


def lot_occupancy_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's occupancy at five-minute intervals.

    Each sensor contributes only its latest value in the past 15 minutes, however often it reports.
    """
    return monitor.build_lot_occupancy_timeline(TableReader(spark, data_dir).readings)


def trailing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 points per sensor of a registered type, excluding far-future events."""
    tables = TableReader(spark, data_dir)
    valid_readings = catalog.filter_registered_readings(
        tables.readings.where(is_within_clock_skew()), tables.catalog
    )
    points = charts.trailing_points(readings.select_series_points(valid_readings))
    return points.select(
        *SERIES_KEY, "point_number", "reading_id", "event_time", "value"
    )


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to at most four points per hour, preserving minima and maxima."""
    return charts.chart_downsample(TableReader(spark, data_dir).readings)


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to five-minute intervals.

    This aligns sensors that report at different times so they can be compared row by row.
    """
    return charts.resample_series(TableReader(spark, data_dir).readings)


def smoothed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series with its exponentially weighted moving average."""
    return charts.smoothed_series(TableReader(spark, data_dir).readings)


def time_weighted_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted mean and time in alarm per series and hour.

    An unweighted mean would be biased towards periods in which a sensor reported more often.
    """
    tables = TableReader(spark, data_dir)
    return charts.time_weighted_stats(tables.readings, tables.rules)
