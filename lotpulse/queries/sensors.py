"""Queries that check the health of individual sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotpulse.operators import baselines, blind_spots, level_shifts, sensor_faults
from lotpulse.schemas import ARRIVAL_ORDER
from lotpulse.session import new_workspace_path
from lotpulse.sources.deliveries import split_into_ordered_batches
from lotpulse.sources.tables import TableReader
from lotpulse.streaming import silence
from lotpulse.streaming.replay import replay


def stream_silent_sensors(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Stream readings in arrival order and return alerts for sensors that stopped reporting.

    An offline sensor raises no alarms. An alert opens after 15 minutes of inactivity and closes
    when the sensor reports again.
    """
    workspace = new_workspace_path(spark, "silent-sensors")
    alert_table = silence.silence_table(spark, f"{workspace}/notices")
    readings = TableReader(spark, data_dir).readings.select(*ARRIVAL_ORDER, "sensor_id")
    replay(
        lambda stream: silence.stream_silent_sensors(
            stream, alert_table, f"{workspace}/checkpoint"
        ),
        f"{workspace}/inbox",
        split_into_ordered_batches(readings, ARRIVAL_ORDER, batches),
    )
    return alert_table.read()


def sensor_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's outages and uptime ratio."""
    return sensor_faults.compute_sensor_uptime(TableReader(spark, data_dir).readings)


def clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's clock offset from the broker and flag clocks that need resyncing."""
    return blind_spots.estimate_clock_offsets(TableReader(spark, data_dir).readings)


def delivery_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each section's network outages and report the alarms they delayed."""
    tables = TableReader(spark, data_dir)
    return blind_spots.detect_delivery_stalls(tables.readings, tables.rules)


def unregistered_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor types missing from the catalog and the alarms missed due to misspellings."""
    tables = TableReader(spark, data_dir)
    return blind_spots.find_unregistered_types(
        tables.readings, tables.catalog, tables.rules
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a sensor repeatedly reported the same value.

    Ten identical readings over at least 30 minutes suggest a stuck device that is still online.
    """
    return sensor_faults.stuck_sensors(TableReader(spark, data_dir).readings)


def value_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that differ from the previous one by more than 10% of their type's range."""
    tables = TableReader(spark, data_dir)
    return sensor_faults.value_jumps(tables.readings, tables.catalog)


def rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings over three standard deviations from the mean of their sensor's previous 20.

    This also covers sensor types that have no alarm rule.
    """
    return sensor_faults.rolling_anomalies(TableReader(spark, data_dir).readings)


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline level and spread, excluding outliers."""
    return baselines.compute_clipped_baselines(TableReader(spark, data_dir).readings)


def calibration_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's calibration offset relative to its peers in the same lot.

    A sensor with a large offset needs calibrating, or it will raise alarms too early or too late.
    """
    tables = TableReader(spark, data_dir)
    return baselines.estimate_calibration_offsets(tables.readings, tables.catalog)


def sensor_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect persistent level shifts in a sensor that its peers don't share."""
    tables = TableReader(spark, data_dir)
    return level_shifts.detect_level_shifts(tables.readings, tables.catalog)
