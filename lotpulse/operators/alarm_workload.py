"""Staff workload metrics: alarm response times, backlog and hotspots."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotpulse.functions.thresholds import is_critical, is_warning
from lotpulse.functions.times import QUARTER_HOUR, floor_to_period, seconds_between
from lotpulse.functions.values import is_finite, all_not_null
from lotpulse.operators.alarms import (
    acknowledge_alarms,
    get_distinct_alarms,
    graded_readings,
)
from lotpulse.operators.readings import deduplicate_readings
from lotpulse.plans.ordered import build_ordered_groups
from lotpulse.plans.ranks import ranked_median, top_n_per_group
from lotpulse.plans.reuse import checkpointed


def compute_alarm_response_times(
    readings: DataFrame, rules: DataFrame, acks: DataFrame
) -> DataFrame:
    """Compute alarm counts and mean, exact median and max response time per lot and severity."""
    keys = ["parking_lot", "severity"]
    response_time = seconds_between("opened_at", "closed_at").alias("wait")
    response_times = checkpointed(
        _get_alarm_intervals(readings, rules, acks).select(
            *keys, "alarm_id", "acknowledged", response_time
        )
    )
    return (
        build_ordered_groups(
            response_times, [*keys, "acknowledged"], ["wait", "alarm_id"]
        )
        .ranked()
        .rows.groupBy(*keys)
        .agg(
            F.count("*").alias("alarm_count"),
            F.count("wait").alias("acked_count"),
            F.avg("wait").alias("mean_seconds"),
            ranked_median("wait").alias("median_seconds"),
            F.max("wait").alias("max_seconds"),
        )
    )


def compute_alarm_backlog(
    readings: DataFrame,
    rules: DataFrame,
    acks: DataFrame,
    bucket_size: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Count each lot's alarms opened, closed and still open at the end of each time bucket.

    Buckets without activity are omitted. Running totals use one row per lot and bucket, so the
    size of each window partition is bounded by the time range.
    """

    def build_event(time_col: str, delta: int) -> Column:
        return F.struct(
            floor_to_period(time_col, bucket_size).alias("slot_start"),
            F.lit(delta).alias("change"),
        )

    def count_open_alarms(severity_condition: Column) -> Column:
        net_change = F.sum(F.when(severity_condition, F.col("change")).otherwise(0))
        return F.sum(net_change).over(
            Window.partitionBy("parking_lot").orderBy("slot_start")
        )

    return (
        _get_alarm_intervals(readings, rules, acks)
        .select(
            "*",
            F.inline(
                F.array(build_event("opened_at", 1), build_event("closed_at", -1))
            ),
        )
        .where(all_not_null("slot_start"))
        .groupBy("parking_lot", "slot_start")
        .agg(
            F.count_if(F.col("change") > 0).alias("opened"),
            F.count_if(F.col("change") < 0).alias("closed"),
            count_open_alarms(is_critical()).alias("active_critical"),
            count_open_alarms(is_warning()).alias("active_warning"),
        )
    )


def find_alarm_hotspots(
    readings: DataFrame, rules: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each lot's top sensors by alarm count, with alarm rate and share of the lot total."""
    valid_readings = readings.where(
        all_not_null("location.parking_lot", "sensor_id") & is_finite()
    )
    graded = graded_readings(valid_readings, rules, "left")
    sensor_counts = checkpointed(
        deduplicate_readings(graded, "location.parking_lot", "sensor_id", "severity")
        .groupBy("parking_lot", "sensor_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.count("severity").alias("alarm_count"),
            F.count_if(is_critical()).alias("critical_count"),
        )
        .where(F.col("alarm_count") > 0)
    )
    lot_totals = sensor_counts.groupBy("parking_lot").agg(
        F.sum("alarm_count").alias("lot_alarms")
    )
    sort_order = [F.desc("alarm_count"), F.desc("critical_count"), F.asc("sensor_id")]
    return (
        top_n_per_group(sensor_counts, ["parking_lot"], sort_order, limit)
        .join(lot_totals, "parking_lot")
        .select(
            "parking_lot",
            "position",
            "sensor_id",
            "alarm_count",
            "critical_count",
            (F.col("alarm_count") / F.col("reading_count")).alias("alarm_rate"),
            (F.col("alarm_count") / F.col("lot_alarms")).alias("lot_share"),
        )
    )


def _get_alarm_intervals(
    readings: DataFrame, rules: DataFrame, acks: DataFrame
) -> DataFrame:
    """Return alarm intervals, clamping `closed_at` to `opened_at` if a browser clock is behind."""
    opened_at = F.col("received_at").alias("opened_at")
    alarms = get_distinct_alarms(
        readings, rules, "location.parking_lot", "severity", opened_at
    )
    closed_at = F.when(F.col("acknowledged"), F.greatest("opened_at", "acked_at"))
    return acknowledge_alarms(alarms, acks).withColumn("closed_at", closed_at)
