"""Predicates and aggregate expressions for sensor reading columns."""

from __future__ import annotations

import math
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotpulse.functions.times import DAY, MINUTE, to_micros, micros_between
from lotpulse.schemas import SECTION_KEY

# Maximum tolerated skew of a device's clock, ahead of or behind the broker's.
MAX_CLOCK_LEAD = MINUTE
MAX_CLOCK_LAG = DAY

LOCATION_FIELDS = tuple(f"location.{field}" for field in SECTION_KEY)


def is_finite(value: Column | str = "value") -> Column:
    """True for a finite number; false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def all_not_null(*columns: str) -> Column:
    """True if none of the columns is null."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def is_within_clock_skew(
    lead: timedelta = MAX_CLOCK_LEAD, lag: timedelta | None = None
) -> Column:
    """True if `event_time` is at most `lead` after, and at most `lag` before, `received_at`."""
    delay = micros_between("event_time", "received_at")
    return (
        delay >= -to_micros(lead)
        if lag is None
        else delay.between(-to_micros(lead), to_micros(lag))
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to the range `[low, high]`.

    Null, NaN and values with null bounds are unchanged. NaN needs its own branch because Spark
    sorts it above every number.
    """
    return (
        F.when(F.isnan(value), value)
        .when(value < low, low)
        .when(value > high, high)
        .otherwise(value)
    )


def zero_if_below(value: Column, tolerance: float) -> Column:
    """Replace values whose magnitude is below `tolerance` with 0 to remove floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def value_stats(value: Column | str = "value") -> list[Column]:
    """Return the `reading_count`, `avg_value`, `min_value` and `max_value` aggregates."""
    return [
        F.count("*").alias("reading_count"),
        F.avg(value).alias("avg_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def merge_value_stats(weight: str = "reading_count") -> list[Column]:
    """Merge partial `value_stats` aggregates, weighting averages so every value counts equally."""
    weighted_total = F.sum(F.col("avg_value") * F.col(weight))
    return [
        F.sum("reading_count").alias("reading_count"),
        F.try_divide(weighted_total, F.sum(weight)).alias("avg_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]
