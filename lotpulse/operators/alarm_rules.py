"""Evaluate alarms with non-default thresholds: per-lot rule changes and historical backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotpulse.functions.thresholds import (
    normalize_direction,
    is_critical,
    classify_severity,
)
from lotpulse.functions.values import is_finite, all_not_null
from lotpulse.operators.alarms import join_rules
from lotpulse.operators.readings import deduplicate_readings
from lotpulse.plans.as_of import as_of_join
from lotpulse.plans.lookups import broadcast_if_small
from lotpulse.plans.reuse import checkpointed
from lotpulse.schemas import EVENT_ORDER


def detect_alarms_with_rule_history(
    readings: DataFrame, rules: DataFrame, changes: DataFrame
) -> DataFrame:
    """Detect alarms using the thresholds in effect for each reading's lot at its event time.

    A null threshold in the effective change falls back to the default rule, never to an earlier
    change. Only readings that breach the loosest threshold ever set for their type can be alarms,
    so the rest are filtered out before the shuffle for the as-of join.
    """
    rules = rules.select("sensor_type", "direction", "warning", "critical")
    changes_with_direction = join_rules(
        changes, rules.select("sensor_type", "direction")
    )
    loosest_thresholds = checkpointed(
        rules.unionByName(changes_with_direction.select(*rules.columns))
        .groupBy("sensor_type", "direction")
        .agg(
            F.min(
                F.least(normalize_direction("warning"), normalize_direction("critical"))
            ).alias("least_badness")
        )
    )
    candidates = (
        join_rules(
            readings.where(all_not_null("event_time") & is_finite()), loosest_thresholds
        )
        .where(normalize_direction("value") >= F.col("least_badness"))
        .select(
            "reading_id", "location.parking_lot", "sensor_type", "event_time", "value"
        )
    )
    with_change = as_of_join(
        candidates,
        changes,
        ["parking_lot", "sensor_type"],
        row_order=EVENT_ORDER,
        history_order=("changed_at", "change_id"),
        into="change",
    )
    warning, critical = (
        F.coalesce(f"change.{level}", level) for level in ("warning", "critical")
    )
    return (
        join_rules(with_change, rules)
        .withColumn("severity", classify_severity(warning, critical))
        .where(all_not_null("severity"))
        .select(
            F.col("reading_id").alias("alarm_id"),
            "parking_lot",
            "sensor_type",
            "event_time",
            "value",
            "severity",
            F.when(is_critical(), critical).otherwise(warning).alias("threshold"),
            "change.change_id",
        )
    )


def backtest_thresholds(
    readings: DataFrame,
    rules: DataFrame,
    catalog: DataFrame,
    max_shift_percent: int = 20,
) -> DataFrame:
    """Count alarms and affected sensors per warning threshold shift, in percent of the range.

    A value that breaches one threshold also breaches all looser ones. Each reading is therefore
    reduced to the strictest threshold it breaches, and all shifts are evaluated from those counts.
    """
    shifts = F.sequence(F.lit(-max_shift_percent), F.lit(max_shift_percent))
    range_width = F.col("range_max") - F.col("range_min")
    threshold_grid = rules.join(catalog, "sensor_type").select(
        "sensor_type",
        "direction",
        shifts.alias("shift_percent"),
        F.transform(
            shifts,
            lambda shift: F.round(F.col("warning") + range_width * shift / 100, 6),
        ).alias("threshold"),
    )
    sorted_thresholds = F.sort_array(
        F.transform("threshold", lambda x: normalize_direction(x))
    ).alias("rungs")
    with_thresholds = readings.where(is_finite()).join(
        broadcast_if_small(
            threshold_grid.select("sensor_type", "direction", sorted_thresholds)
        ),
        "sensor_type",
    )
    with_thresholds = _with_breached_threshold_count(
        with_thresholds, 2 * max_shift_percent + 1
    )
    strictest_breached = F.get("rungs", F.col("climbed") - 1)
    sensor_counts = (
        deduplicate_readings(
            with_thresholds,
            "sensor_type",
            "sensor_id",
            strictest_breached.alias("reached"),
        )
        .groupBy("sensor_type", "sensor_id", "reached")
        .agg(F.count("*").alias("readings"))
        .withColumn(
            "peak",
            F.max("reached").over(Window.partitionBy("sensor_type", "sensor_id")),
        )
    )
    threshold_counts = sensor_counts.groupBy("sensor_type", "reached").agg(
        F.sum("readings").alias("readings"),
        F.count_if(
            all_not_null("sensor_id") & (F.col("reached") == F.col("peak"))
        ).alias("sensors"),
    )
    is_breached = F.col("reached") >= normalize_direction("threshold")
    alarm_count = F.sum(F.when(is_breached, F.col("readings")).otherwise(0))
    exploded_thresholds = F.inline(F.arrays_zip("shift_percent", "threshold"))
    return (
        threshold_grid.select("sensor_type", "direction", exploded_thresholds)
        .join(threshold_counts, "sensor_type", "left")
        .groupBy("sensor_type", "shift_percent", "threshold")
        .agg(
            alarm_count.alias("alarm_count"),
            F.sum(F.when(is_breached, F.col("sensors")).otherwise(0)).alias(
                "sensor_count"
            ),
            (alarm_count / F.sum("readings")).alias("alarm_rate"),
        )
    )


def _with_breached_threshold_count(
    readings: DataFrame, num_thresholds: int
) -> DataFrame:
    """Binary search the sorted thresholds in `rungs` and add the number breached as `climbed`."""
    readings = readings.withColumn("climbed", F.lit(0))
    for bit in reversed(range(num_thresholds.bit_length())):
        candidate_count = F.col("climbed") + 2**bit
        is_breached = normalize_direction("value") >= F.get(
            "rungs", candidate_count - 1
        )
        breached_count = F.when(is_breached, candidate_count).otherwise(
            F.col("climbed")
        )
        readings = readings.withColumn("climbed", breached_count)
    return readings
