"""Approximate aggregations using mergeable, bounded-size sketches, where exact ones cost too much.

Each task aggregates its own rows and only the sketches are shuffled, so data skew is not an issue.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpulse.functions.times import DAY, HOUR, floor_to_period
from lotpulse.functions.values import is_finite, all_not_null
from lotpulse.operators.catalog import filter_registered_readings

# HyperLogLog with 2^15 registers: at most 32 kB, and a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15

# Percentile rank error is at most the group's row count divided by this value.
_PERCENTILE_ACCURACY = 2_000

# Counters per hourly top-k sketch; the count error is under 0.1% of the hour's rows.
_MAX_TRACKED_SENSORS = 3_000


def build_hourly_sensor_sketches(readings: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of distinct sensors per sensor type and hour of arrival."""
    # Hash the ID first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("sensor_id"), _HLL_LG_CONFIG_K)
    return (
        readings.where(all_not_null("sensor_id", "sensor_type"))
        .groupBy(
            "sensor_type", floor_to_period("received_at", HOUR).alias("hour_start")
        )
        .agg(sketch.alias("sketch"))
    )


def estimate_active_sensors(sketches: DataFrame) -> DataFrame:
    """Estimate hourly, daily and overall distinct sensors per type by merging hourly sketches."""
    period_starts = {
        "hour": F.col("hour_start"),
        "day": floor_to_period("hour_start", DAY),
        "all": F.lit(None).cast("timestamp"),
    }
    periods = (
        F.struct(F.lit(resolution).alias("resolution"), start.alias("period_start"))
        for resolution, start in period_starts.items()
    )
    return (
        sketches.select("sensor_type", "sketch", F.inline(F.array(*periods)))
        .groupBy("resolution", "sensor_type", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_sensors"))
    )


def approx_value_percentiles(
    readings: DataFrame,
    catalog: DataFrame,
    percentiles: Sequence[int] = (1, 50, 95, 99),
) -> DataFrame:
    """Estimate value percentiles per parking lot and registered type, to help tune thresholds."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("value", quantiles, _PERCENTILE_ACCURACY)
    return (
        filter_registered_readings(readings.where(is_finite()), catalog)
        .groupBy("location.parking_lot", "sensor_type")
        .agg(
            F.count("*").alias("reading_count"),
            *(
                estimates[i].alias(f"p{percentile:02}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitter_sensors(
    readings: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Find sensors whose estimated share of an hour's rows is at least `min_share`.

    The default includes every sensor with at least 1% of the hour's rows and none with under 0.5%.
    """
    k = math.ceil(1 / min_share) * 2
    top_sensors = F.call_function(
        "approx_top_k", F.col("sensor_id"), F.lit(k), F.lit(_MAX_TRACKED_SENSORS)
    )
    return (
        readings.where(all_not_null("sensor_id"))
        .groupBy(floor_to_period("received_at", HOUR).alias("hour_start"))
        .agg(top_sensors.alias("frequent"), F.count("*").alias("hour_total"))
        .select(
            "hour_start",
            F.inline("frequent").alias("sensor_id", "estimated_count"),
            "hour_total",
        )
        .where(F.col("estimated_count") >= F.col("hour_total") * min_share)
    )
