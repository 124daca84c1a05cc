"""Machine learning queries. Predictions are returned only for times outside the training period."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.functions.times import HOUR, QUARTER_HOUR
from lotpulse.models import (
    alarm_risk,
    anomaly_scores,
    correlations,
    occupancy,
    usage_clusters,
    wait_time,
)
from lotpulse.sources.tables import TableReader

# Default cutoff between the training and prediction periods.
PREDICT_FROM = datetime(2025, 3, 11, 16, 0, tzinfo=timezone.utc)


def occupancy_forecast(
    spark: SparkSession, data_dir: str, predict_from: datetime = PREDICT_FROM
) -> DataFrame:
    """Return each section's one-hour-ahead occupancy forecast alongside the actual value."""
    tables = TableReader(spark, data_dir)
    forecast = occupancy.occupancy_forecast(
        tables.readings, tables.catalog, predict_from - HOUR
    )
    return _filter_slots_from(forecast, predict_from).dropna(subset="actual")


def wait_time_model(
    spark: SparkSession, data_dir: str, predict_from: datetime = PREDICT_FROM
) -> DataFrame:
    """Estimate each section's wait time from its occupancy, density and speed.

    This provides a wait time for sections that have no wait time sensor.
    """
    tables = TableReader(spark, data_dir)
    estimates = wait_time.wait_time_model(tables.readings, tables.catalog, predict_from)
    return _filter_slots_from(estimates, predict_from)


def critical_alarm_risk(
    spark: SparkSession, data_dir: str, predict_from: datetime = PREDICT_FROM
) -> DataFrame:
    """Return each sensor's critical alarm probability for the next 15 minutes, with the outcome."""
    tables = TableReader(spark, data_dir)
    risks = alarm_risk.critical_alarm_risk(
        tables.readings, tables.rules, tables.catalog, predict_from - QUARTER_HOUR
    )
    return _filter_slots_from(risks, predict_from)


def section_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sections into four clusters by their daily occupancy profile."""
    return usage_clusters.section_usage_clusters(TableReader(spark, data_dir).readings)


def section_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score per section and 15-minute slot.

    A long wait in an empty section breaches no individual threshold, but scores high here.
    """
    tables = TableReader(spark, data_dir)
    return anomaly_scores.section_anomaly_scores(tables.readings, tables.catalog)


def type_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-lag and lagged correlations for each pair of sensor types in each lot."""
    tables = TableReader(spark, data_dir)
    return correlations.type_correlations(tables.readings, tables.catalog)


def _filter_slots_from(slots: DataFrame, start: datetime) -> DataFrame:
    return slots.where(F.col("slot_start") >= F.lit(start))
