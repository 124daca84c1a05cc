"""Sensor fault detection: outages, stuck values, jumps and outliers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotpulse.functions.times import (
    MINUTE,
    QUARTER_HOUR,
    SECOND,
    to_micros,
    micros_between,
    floor_to_period,
    seconds_between,
)
from lotpulse.functions.values import MAX_CLOCK_LAG, is_within_clock_skew, all_not_null
from lotpulse.operators.catalog import join_ranges
from lotpulse.operators.readings import build_ordered_series
from lotpulse.schemas import EVENT_ORDER, SERIES_KEY

# Outlier threshold in standard deviations. The epsilon prevents floating-point error from
# flagging a z-score of exactly 3.
OUTLIER_DEVIATIONS = 3.000001


def compute_activity_spans(
    df: DataFrame, time_column: str, max_gap: timedelta
) -> DataFrame:
    """Compute each sensor's `first_seen` and `last_seen` per time slot of length `max_gap`.

    A gap longer than `max_gap` cannot fit inside a slot, so the spans preserve every such gap.
    The number of spans is bounded by the time range, regardless of a sensor's message volume.
    """
    return (
        df.groupBy("sensor_id", floor_to_period(time_column, max_gap))
        .agg(
            F.min(time_column).alias("first_seen"),
            F.max(time_column).alias("last_seen"),
        )
        .select("sensor_id", "first_seen", "last_seen")
    )


def compute_sensor_uptime(
    readings: DataFrame, max_gap: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Compute each sensor's outages and uptime ratio, up to the latest event time of any sensor.

    A gap longer than `max_gap` counts as an outage for its full duration. Readings with excessive
    clock skew are excluded because their event times are not reliable evidence of activity.
    """
    valid_readings = readings.where(
        all_not_null("sensor_id") & is_within_clock_skew(lag=MAX_CLOCK_LAG)
    )
    max_event_time = valid_readings.agg(F.max("event_time")).scalar()
    next_seen = F.lead("first_seen").over(
        Window.partitionBy("sensor_id").orderBy("first_seen")
    )
    outage_micros = F.when(F.col("silence") > to_micros(max_gap), F.col("silence"))
    downtime_micros = F.zeroifnull(F.sum(outage_micros))
    lifetime_micros = micros_between(F.min("first_seen"), F.max("horizon"))
    return (
        compute_activity_spans(valid_readings, "event_time", max_gap)
        .withColumn("horizon", max_event_time)
        .withColumn(
            "silence", micros_between("last_seen", F.coalesce(next_seen, "horizon"))
        )
        .groupBy("sensor_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.count(outage_micros).alias("outage_count"),
            (downtime_micros / to_micros(SECOND)).alias("outage_seconds"),
            (F.zeroifnull(F.max(outage_micros)) / to_micros(SECOND)).alias(
                "longest_outage_seconds"
            ),
            (1 - F.zeroifnull(F.try_divide(downtime_micros, lifetime_micros))).alias(
                "uptime"
            ),
        )
    )


def stuck_sensors(
    readings: DataFrame, min_readings: int = 10, min_duration: timedelta = 30 * MINUTE
) -> DataFrame:
    """Find runs of identical values that span at least `min_readings` and `min_duration`.

    Only readings that repeat the previous value are aggregated, which is usually a small subset.
    The first repeat in each run carries the ID and event time of the run's first reading.
    """
    if min_readings < 2:
        raise ValueError("A run of repeated values has at least two readings")
    series = build_ordered_series(readings, reach=2)
    lag_1, lag_2 = (F.lag("value", offset).over(series.window) for offset in (1, 2))
    previous_reading = F.lag(F.struct(*EVENT_ORDER)).over(series.window)
    return (
        series.look_back(
            is_repeat=F.col("value") == lag_1,
            head=F.when(~lag_1.eqNullSafe(lag_2), previous_reading),
        )
        .where(F.col("is_repeat"))
        .runs(
            all_not_null("head"),
            sums={"repeats": F.lit(1)},
            minima={"head": F.col("head"), "value": F.col("value")},
            maxima={"ended_at": F.col("event_time")},
        )
        .select(
            F.col("head.reading_id").alias("first_reading_id"),
            *SERIES_KEY,
            F.col("head.event_time").alias("started_at"),
            "ended_at",
            (F.col("repeats") + 1).alias("reading_count"),
            "value",
        )
        .where(F.col("reading_count") >= min_readings)
        .where(micros_between("started_at", "ended_at") >= to_micros(min_duration))
    )


def value_jumps(
    readings: DataFrame, catalog: DataFrame, range_fraction: float = 0.1
) -> DataFrame:
    """Find readings that differ from the previous one by over a fraction of their type's range."""
    series = build_ordered_series(readings)
    lagged_readings = series.look_back(
        previous_value=F.lag("value").over(series.window),
        elapsed_seconds=seconds_between(
            F.lag("event_time").over(series.window), "event_time"
        ),
    ).rows
    max_delta = (F.col("range_max") - F.col("range_min")) * range_fraction
    return (
        join_ranges(lagged_readings, catalog)
        .where(F.abs(F.col("value") - F.col("previous_value")) > max_delta)
        .select(*lagged_readings.columns)
    )


def rolling_anomalies(
    readings: DataFrame,
    baseline_size: int = 20,
    z_threshold: float = OUTLIER_DEVIATIONS,
) -> DataFrame:
    """Find outliers by z-score against the previous `baseline_size` readings, without alarm rules.

    A reading is not scored if its baseline window is incomplete or has zero variance.
    """
    series = build_ordered_series(readings, reach=baseline_size)
    baseline_window = series.window.rowsBetween(-baseline_size, -1)
    has_full_baseline = F.lag("value", baseline_size).over(series.window).isNotNull()
    z_score = F.try_divide(F.col("value") - F.col("baseline_mean"), "baseline_sd")
    return (
        series.look_back(
            baseline_mean=F.when(
                has_full_baseline, F.avg("value").over(baseline_window)
            ),
            baseline_sd=F.stddev_samp("value").over(baseline_window),
        )
        .rows.withColumn("z_score", z_score)
        .where(F.abs(F.nanvl("z_score", F.lit(0.0))) > z_threshold)
    )
