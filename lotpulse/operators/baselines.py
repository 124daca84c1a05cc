"""Sensor baselines: mean, standard deviation and calibration offset relative to peer sensors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotpulse.functions.times import HOUR, floor_to_period
from lotpulse.functions.values import is_finite, all_not_null, zero_if_below
from lotpulse.operators.catalog import filter_readings_in_range
from lotpulse.operators.readings import deduplicate_readings
from lotpulse.operators.sensor_faults import OUTLIER_DEVIATIONS
from lotpulse.plans.ordered import (
    deduplicate_salted,
    get_min_slice_rows,
    build_ordered_groups,
)
from lotpulse.plans.ranks import ranked_median
from lotpulse.plans.reuse import cached, checkpointed
from lotpulse.schemas import SERIES_KEY

_PEER_KEYS = ["parking_lot", "sensor_type"]
_PARTITION_KEYS = [*SERIES_KEY, "part"]
_OFFSET_TOLERANCE = 1e-6


def compute_clipped_baselines(
    readings: DataFrame,
    num_stddevs: float = OUTLIER_DEVIATIONS,
    max_iterations: int = 10,
) -> DataFrame:
    """Compute each series' mean and standard deviation using iterative sigma clipping.

    Each iteration permanently excludes values more than `num_stddevs` standard deviations from
    the current mean. The `rounds` column counts the iterations that excluded at least one value.

    Values are shuffled once into cached blocks, with large series split across many. The retained
    values always form the range `least` to `greatest`, so blocks are never rewritten or reshuffled.
    Only the statistics of series that still have outliers are shuffled, however many there are.
    """
    agg_exprs = [
        F.count("*").alias("kept_count"),
        F.avg("value").alias("baseline_mean"),
        F.stddev_samp("value").alias("baseline_sd"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    ]
    is_constant = F.col("least") == F.col("greatest")

    def is_outlier(value: str) -> Column:
        abs_deviation = F.abs(F.col(value) - F.col("baseline_mean"))
        return ~is_constant & (abs_deviation > num_stddevs * F.col("baseline_sd"))

    has_outliers = is_outlier("least") | is_outlier("greatest")
    is_inlier = F.col("value").between(F.col("least"), F.col("greatest")) & ~is_outlier(
        "value"
    )
    valid_readings = readings.where(all_not_null(*SERIES_KEY) & is_finite())
    deduplicated = deduplicate_salted(
        valid_readings.select("reading_id", *SERIES_KEY, "value"),
        SERIES_KEY,
        "reading_id",
    )
    with cached(
        deduplicated.groupBy(*_PARTITION_KEYS).agg(
            F.collect_list("value").alias("values")
        )
    ) as blocks:
        summary = checkpointed(
            blocks.withColumn("value", F.explode("values"))
            .groupBy(*SERIES_KEY)
            .agg(
                F.count("*").alias("reading_count"),
                F.lit(0).alias("rounds"),
                *agg_exprs,
            )
        )
        for _ in range(max_iterations):
            unconverged = summary.where(has_outliers)
            if unconverged.isEmpty():
                break
            bounds = blocks.select(*_PARTITION_KEYS).join(unconverged, list(SERIES_KEY))
            clipped = (
                blocks.join(bounds.hint("shuffle_hash"), _PARTITION_KEYS)
                .withColumn("value", F.explode("values"))
                .where(is_inlier)
                .groupBy(*SERIES_KEY, "reading_count")
                .agg((F.max("rounds") + 1).alias("rounds"), *agg_exprs)
            )
            summary = checkpointed(summary.where(~has_outliers).union(clipped))
    stddev = F.when(is_constant & (F.col("kept_count") > 1), 0.0).otherwise(
        F.col("baseline_sd")
    )
    return summary.select(
        *SERIES_KEY,
        "reading_count",
        "kept_count",
        "baseline_mean",
        stddev.alias("baseline_sd"),
        "rounds",
    )


def estimate_calibration_offsets(
    readings: DataFrame, catalog: DataFrame, num_iterations: int = 5, min_peers: int = 3
) -> DataFrame:
    """Estimate each sensor's offset relative to other sensors of the same type and lot.

    Applies Tukey's median polish to the sensors' hourly means. Each iteration computes every
    hour's level as the median across sensors after subtracting their offsets, then every sensor's
    offset as the median across hours after subtracting their levels. An hourly effect shared by
    all sensors therefore does not contribute to the offsets.
    """
    valid_readings = filter_readings_in_range(
        readings.where(all_not_null("sensor_id", "location.parking_lot", "event_time")),
        catalog,
    )
    hour = floor_to_period("event_time", HOUR).alias("hour")
    sensor_keys = [*_PEER_KEYS, "sensor_id"]
    hourly_means = checkpointed(
        deduplicate_readings(
            valid_readings, "location.parking_lot", *SERIES_KEY, hour, "value"
        )
        .groupBy(*sensor_keys, "hour")
        .agg(F.avg("value").alias("cell"))
    )
    peer_counts = hourly_means.groupBy(*_PEER_KEYS).agg(
        F.count_distinct("sensor_id").alias("sensors")
    )
    has_large_group = not peer_counts.where(
        F.col("sensors") > get_min_slice_rows(hourly_means)
    ).isEmpty()
    with_hour_median = (
        _with_distributed_median if has_large_group else _with_window_median
    )

    estimates = hourly_means.join(
        peer_counts.where(F.col("sensors") >= min_peers), _PEER_KEYS, "left_semi"
    )
    estimates = estimates.withColumn("offset", F.lit(0.0))
    for _ in range(num_iterations):
        residual = F.col("cell") - F.col("offset")
        estimates = with_hour_median(
            estimates, [*_PEER_KEYS, "hour"], residual, "level"
        )
        estimates = _with_window_median(
            estimates, sensor_keys, F.col("cell") - F.col("level"), "offset"
        )
    return estimates.groupBy(*sensor_keys).agg(
        F.count("*").alias("hour_count"),
        zero_if_below(F.max("offset"), _OFFSET_TOLERANCE).alias("sensor_offset"),
    )


def _with_window_median(
    cells: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    return cells.withColumn(name, F.median(value).over(Window.partitionBy(*keys)))


def _with_distributed_median(
    cells: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the same median as `_with_window_median`, for groups too large for a single task."""
    cells = checkpointed(cells.withColumn("residual", value).drop(name))
    ranked = build_ordered_groups(cells, keys, ["residual", "sensor_id"]).ranked().rows
    return cells.join(
        ranked.groupBy(*keys).agg(ranked_median("residual").alias(name)), list(keys)
    )
