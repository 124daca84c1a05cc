"""Time series transforms for charts: limiting, downsampling, resampling, smoothing, time weighting.

A series is the readings of one sensor and type that have an event time and a finite value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotpulse.functions.times import (
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    SECOND,
    to_micros,
    micros_between,
    ceil_to_period,
    floor_to_period,
    add_duration,
)
from lotpulse.functions.values import all_not_null, zero_if_below
from lotpulse.operators.alarms import graded_readings
from lotpulse.operators.readings import build_ordered_series, select_series_points
from lotpulse.plans.ranks import descending_order, top_n_distinct_per_group
from lotpulse.plans.reuse import checkpointed
from lotpulse.schemas import EVENT_ORDER, SERIES_KEY

CHART_POINTS = 20

# Smoothed values within this tolerance of zero are reported as zero.
_EPSILON = 1e-9

# Weight decay over one smoothing block. Its square underflows a double.
_DECAY_PER_BLOCK = 1e-180


def trailing_points(
    points: DataFrame,
    limit: int = CHART_POINTS,
    keys: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Return the latest `limit` distinct points per key, with `point_number` 1 for the oldest."""
    latest = top_n_distinct_per_group(
        points, keys, descending_order(order), limit, row_id=order[-1]
    )
    oldest_first = Window.partitionBy(*keys).orderBy(*order)
    return latest.drop("position").withColumn(
        "point_number", F.row_number().over(oldest_first)
    )


def chart_downsample(readings: DataFrame) -> DataFrame:
    """Downsample each series to its first, last, min and max reading per hour, flagged by role.

    These four points preserve the shape of the chart (M4 aggregation). Ties on value go to the
    earliest reading.
    """
    point = F.struct(*EVENT_ORDER, "value")
    role_aggs = {
        "first": F.min(point),
        "last": F.max(point),
        "min": F.min_by(point, F.struct("value", *EVENT_ORDER)),
        "max": F.min_by(point, F.struct(-F.col("value"), *EVENT_ORDER)),
    }
    return (
        select_series_points(readings)
        .groupBy(*SERIES_KEY, floor_to_period("event_time", HOUR).alias("hour_start"))
        .agg(*(agg_expr.alias(role) for role, agg_expr in role_aggs.items()))
        .withColumn("point", F.explode(F.array_distinct(F.array(*role_aggs))))
        .select(
            "point.reading_id",
            *SERIES_KEY,
            "hour_start",
            "point.event_time",
            "point.value",
            *(
                (F.col("point.reading_id") == F.col(f"{role}.reading_id")).alias(
                    f"is_{role}"
                )
                for role in role_aggs
            ),
        )
    )


def resample_series(
    readings: DataFrame, step: timedelta = 5 * MINUTE, max_gap: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Resample each series at multiples of `step` using linear interpolation.

    Gaps longer than `max_gap` aren't interpolated and nothing is extrapolated. If readings share an
    event time, the last one is used. Only the first and last point between two ticks are needed, so
    shuffle size per series is bounded by the number of ticks, regardless of the reporting rate.
    """
    latest_id_first = F.bitwise_not("reading_id")
    next_point = F.lead("first").over(Window.partitionBy(*SERIES_KEY).orderBy("tick"))
    segments = (
        select_series_points(readings)
        .groupBy(*SERIES_KEY, ceil_to_period("event_time", step).alias("tick"))
        .agg(
            F.min(F.struct("event_time", latest_id_first, "value")).alias("first"),
            F.max(F.struct(*EVENT_ORDER, "value")).alias("last"),
        )
        .select(*SERIES_KEY, "last.*", next_point.alias("following"))
        .withColumn("gap", micros_between("event_time", "following.event_time"))
        .withColumn("rise", F.col("following.value") - F.col("value"))
    )

    first_offset = micros_between("event_time", ceil_to_period("event_time", step))
    max_offset = F.when(F.col("gap") <= to_micros(max_gap), F.col("gap") - 1).otherwise(
        0
    )
    offsets = F.when(
        first_offset <= max_offset,
        F.sequence(first_offset, max_offset, F.lit(to_micros(step))),
    )
    is_interpolated = F.col("offset") > 0
    delta = F.when(
        is_interpolated, F.col("rise") * (F.col("offset") / F.col("gap"))
    ).otherwise(0.0)
    return segments.withColumn("offset", F.explode(offsets)).select(
        *SERIES_KEY,
        F.timestamp_micros(F.unix_micros("event_time") + F.col("offset")).alias(
            "tick_time"
        ),
        (F.col("value") + delta).alias("value"),
        is_interpolated.alias("interpolated"),
    )


def smoothed_series(readings: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Compute each series' exponentially weighted moving average with smoothing factor `alpha`.

    The recurrence unrolls into a weighted running sum. Its weights would overflow on a long
    series, so the series is split into blocks of a few thousand points (the `lap` column), each
    seeded with the totals of the previous two. The weights of older blocks underflow a double.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie strictly between 0 and 1")
    decay = 1 - alpha
    block_size = int(math.log(_DECAY_PER_BLOCK, decay))

    offset = F.col("index") % block_size
    block_end_weight = F.pow(F.lit(decay), block_size - 1 - offset)
    scaled = F.when(F.col("index") == 0, 1.0).otherwise(alpha) * F.col("value")
    indexed = checkpointed(
        build_ordered_series(readings).preceding(sums={"index": F.lit(1)}).rows
    )
    points = indexed.withColumns(
        {"lap": F.col("index") - offset, "term": scaled * block_end_weight}
    )

    carryovers = (
        F.struct(
            (F.col("lap") + block_size * (skipped + 1)).alias("lap"),
            (F.col("total") * decay ** (block_size * skipped)).alias("inherited"),
        )
        for skipped in (0, 1)
    )
    block_seeds = (
        points.groupBy(*SERIES_KEY, "lap")
        .agg(F.sum("term").alias("total"), F.count("*").alias("length"))
        .where(F.col("length") == block_size)
        .select(*SERIES_KEY, F.inline(F.array(*carryovers)))
        .groupBy(*SERIES_KEY, "lap")
        .agg(F.sum("inherited").alias("inherited"))
    )

    block_window = Window.partitionBy(*SERIES_KEY, "lap").orderBy("index")
    local_ewma = (
        F.sum("term").over(block_window.rowsBetween(Window.unboundedPreceding, 0))
        / block_end_weight
    )
    smoothed = F.col("own") + F.zeroifnull("inherited") * F.pow(
        F.lit(decay), offset + 1
    )
    return (
        points.withColumn("own", local_ewma)
        .join(block_seeds, [*SERIES_KEY, "lap"], "left")
        .select(
            "reading_id",
            *SERIES_KEY,
            "event_time",
            "value",
            zero_if_below(smoothed, _EPSILON).alias("smoothed"),
        )
    )


def time_weighted_stats(
    readings: DataFrame, rules: DataFrame, max_hold: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Compute the hourly time-weighted average and time in alarm for each series.

    Each value is carried forward until the next reading, for at most `max_hold`, and its duration
    is split across the hours it overlaps. This avoids bias when a busy sensor reports more often.
    """
    series = build_ordered_series(readings)
    next_time = F.lead("event_time").over(series.window)
    intervals = series.look_ahead(
        until=F.least(next_time, add_duration("event_time", max_hold))
    ).rows
    hours = F.sequence(
        F.unix_micros(floor_to_period("event_time", HOUR)),
        F.unix_micros("until") - 1,
        F.lit(to_micros(HOUR)),
    )
    overlap_micros = F.least(
        F.unix_micros("until"), F.col("hour") + to_micros(HOUR)
    ) - F.greatest(F.unix_micros("event_time"), "hour")
    alarm_micros = F.when(all_not_null("severity"), overlap_micros).otherwise(0)
    return (
        graded_readings(
            intervals.where(F.col("until") > F.col("event_time")), rules, "left"
        )
        .withColumn("hour", F.explode(hours))
        .groupBy(*SERIES_KEY, F.timestamp_micros("hour").alias("hour_start"))
        .agg(
            (F.sum(overlap_micros) / to_micros(SECOND)).alias("covered_seconds"),
            (F.sum(overlap_micros * F.col("value")) / F.sum(overlap_micros)).alias(
                "weighted_avg"
            ),
            (F.sum(alarm_micros) / to_micros(SECOND)).alias("alarm_seconds"),
        )
    )
