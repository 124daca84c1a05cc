"""Level shift detection: abrupt, persistent changes in a sensor's level not seen in its peers."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lotpulse.functions.times import DAY, HOUR, MINUTE, to_micros
from lotpulse.functions.values import (
    LOCATION_FIELDS,
    MAX_CLOCK_LAG,
    is_within_clock_skew,
    all_not_null,
)
from lotpulse.operators import steps
from lotpulse.operators.catalog import filter_readings_in_range
from lotpulse.plans.lookups import broadcast_if_small
from lotpulse.plans.ordered import deduplicate_salted
from lotpulse.plans.reuse import checkpointed
from lotpulse.schemas import SECTION_KEY, SERIES_KEY
from lotpulse.session import get_shuffle_partitions

# Pickle the `steps` module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(steps)

_SENSOR_COLUMNS = (*SERIES_KEY, *SECTION_KEY, "range_min", "span")

# A sensor's peers are the other sensors of its type on the floor, in the lot and across the fleet.
_PEER_GROUPS = ("on_floor", "in_lot", "in_fleet")

_SLOT_MINUTES = 10
_MINUTES_PER_DAY = DAY // MINUTE

_SHIFT_METRIC_FIELDS = dict.fromkeys(("level", "size", "strength"), pa.float64())
_SHIFTS_ARROW_TYPE = pa.list_(pa.struct({"minute": pa.int64(), **_SHIFT_METRIC_FIELDS}))


def detect_level_shifts(
    readings: DataFrame,
    catalog: DataFrame,
    min_range_fraction: float = 0.09,
    min_strength: float = 5.0,
    hold: timedelta = 2 * HOUR,
) -> DataFrame:
    """Return one row per level shift: sensor, `shifted_at` minute, before/after levels and `shift`.

    The hours around each jump in a sensor's level are fitted as a smooth curve, plus a linear
    combination of its peers' levels, plus one step. The curve models daily seasonality, and the
    peers model shared surges. `shift` is the step size, and `strength` is that size in standard
    errors. A step is reported as a shift if it is

    * significant: at least `min_range_fraction` of the sensor's range, and at least `min_strength`;
    * abrupt: much of it occurs between consecutive readings, and the residuals are only noise;
    * sensor-specific: its peers don't show the same jump;
    * persistent: the sensor reports before and after, and no step within `hold` reverts half of it.

    Readings are first aggregated to one level per minute, and each group holds one sensor-day plus
    the adjacent hours, so group size is bounded regardless of reporting rate or history length.
    """
    hold_minutes = hold // MINUTE

    def is_persistent(
        step: steps.LevelShift, others: list[steps.LevelShift], minutes: np.ndarray
    ) -> bool:
        nearby = (
            other for other in others if abs(other.minute - step.minute) <= hold_minutes
        )
        observed_minutes = min(step.minute - minutes[0], minutes[-1] - step.minute)
        return observed_minutes >= hold_minutes / 3 and all(
            x.size / step.size > -0.5 for x in nearby
        )

    def detect_day_shifts(day: pa.StructArray) -> list[dict]:
        slots = day.take(np.argsort(day.field("slot").to_numpy()))
        starts = slots.field("slot").to_numpy() * _SLOT_MINUTES
        levels = slots.field("levels").flatten().to_numpy(zero_copy_only=False)
        minutes = np.add.outer(starts, np.arange(_SLOT_MINUTES)).ravel()
        minutes, levels = minutes[~np.isnan(levels)], levels[~np.isnan(levels)]
        midpoints = starts + (_SLOT_MINUTES - 1) / 2
        peer_trends = (
            np.cumsum(slots.field(group).to_numpy()) for group in _PEER_GROUPS
        )
        peers = np.column_stack(
            [np.interp(minutes, midpoints, trend) for trend in peer_trends]
        )
        candidates = steps.LevelSeries(minutes, levels, peers).steps(
            min_range_fraction, min_strength
        )
        return [
            vars(step)
            for step in candidates
            if is_persistent(step, candidates, minutes)
        ]

    @F.arrow_udf(from_arrow_type(_SHIFTS_ARROW_TYPE))
    def detect_shifts_udf(days: pa.Array) -> pa.Array:
        return pa.array(
            [detect_day_shifts(day.values) for day in days], _SHIFTS_ARROW_TYPE
        )

    margin = max(steps.FITS) + hold_minutes + _SLOT_MINUTES
    start = F.col("slot") * _SLOT_MINUTES
    days = F.sequence(
        *(F.floor((start + offset) / _MINUTES_PER_DAY) for offset in (-margin, margin))
    )
    slots = F.collect_list(F.struct("slot", "levels", *_PEER_GROUPS))
    num_partitions = get_shuffle_partitions(readings.sparkSession)
    level_before = F.col("range_min") + F.col("level") * F.col("span")
    shift = F.col("size") * F.col("span")
    return (
        _with_peer_changes(checkpointed(_aggregate_levels_by_slot(readings, catalog)))
        .withColumn("day", F.explode(days))
        .repartition(num_partitions, *_SENSOR_COLUMNS, "day")
        .groupBy(*_SENSOR_COLUMNS, "day")
        .agg(slots.alias("slots"))
        .select(*_SENSOR_COLUMNS, "day", F.inline(detect_shifts_udf("slots")))
        .where(F.floor(F.col("minute") / _MINUTES_PER_DAY) == F.col("day"))
        .select(
            *SERIES_KEY,
            *SECTION_KEY,
            F.timestamp_micros(F.col("minute") * to_micros(MINUTE)).alias("shifted_at"),
            level_before.alias("level_before"),
            (level_before + shift).alias("level_after"),
            shift.alias("shift"),
            "strength",
        )
    )


def _aggregate_levels_by_slot(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate readings into normalized per-minute levels for each sensor and slot.

    Minutes without readings are null. `change` is the change in median from the previous slot.
    """
    valid_readings = readings.where(
        all_not_null("sensor_id", *LOCATION_FIELDS)
        & is_within_clock_skew(lag=MAX_CLOCK_LAG)
    )
    span = (F.col("range_max") - F.col("range_min")).alias("span")
    minute = F.floor(F.unix_seconds("event_time") / MINUTE.total_seconds()).alias(
        "minute"
    )
    points = filter_readings_in_range(valid_readings, catalog).select(
        "reading_id", *SERIES_KEY, *LOCATION_FIELDS, "range_min", span, minute, "value"
    )
    level = (F.col("value") - F.col("range_min")) / F.col("span")
    minute_in_slot = F.pmod("minute", F.lit(_SLOT_MINUTES))
    means = [F.avg(F.when(minute_in_slot == i, level)) for i in range(_SLOT_MINUTES)]
    non_null_count = sum(mean.isNotNull().cast("int") for mean in means)
    lower, upper = (
        F.get("falling", F.shiftright(F.col("known") - offset, 1)) for offset in (0, 1)
    )
    slot_window = Window.partitionBy(*_SENSOR_COLUMNS).orderBy("slot")
    is_consecutive = F.lag("slot").over(slot_window) == F.col("slot") - 1
    return (
        deduplicate_salted(points, SERIES_KEY, "reading_id")
        .groupBy(
            *_SENSOR_COLUMNS, F.floor(F.col("minute") / _SLOT_MINUTES).alias("slot")
        )
        .agg(F.array(*means).alias("levels"), non_null_count.alias("known"))
        .withColumn("falling", F.sort_array("levels", asc=False))
        .select(
            *_SENSOR_COLUMNS, "slot", "levels", ((lower + upper) / 2).alias("middle")
        )
        .withColumn(
            "change",
            F.when(is_consecutive, F.col("middle") - F.lag("middle").over(slot_window)),
        )
        .drop("middle")
    )


def _with_peer_changes(slots: DataFrame) -> DataFrame:
    """Add each peer group's leave-one-out mean `change` per slot, or 0 if no peer has one."""

    def leave_one_out_mean(total: Column, count: Column) -> Column:
        peer_count = count - all_not_null("change").cast("int")
        return F.zeroifnull(F.try_divide(total - F.zeroifnull("change"), peer_count))

    def compute_peer_mean(*location_cols: str) -> Column:
        window = Window.partitionBy(*keys, *location_cols)
        return leave_one_out_mean(
            F.sum("change").over(window), F.count("change").over(window)
        )

    keys = ["slot", "sensor_type"]
    fleet_totals = slots.groupBy(*keys).agg(
        F.sum("change").alias("sum"), F.count("change").alias("n")
    )
    # Floors are nested within lots, so both windows share the shuffle by lot.
    return (
        slots.withColumn("in_lot", compute_peer_mean(*SECTION_KEY[:1]))
        .withColumn("on_floor", compute_peer_mean(*SECTION_KEY[:2]))
        .join(broadcast_if_small(checkpointed(fleet_totals)), keys)
        .withColumn("in_fleet", leave_one_out_mean(F.col("sum"), F.col("n")))
        .drop("sum", "n")
    )
