"""Temporal alarm patterns: consecutive alarms per sensor, and events before and after alarms."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.functions.thresholds import normalize_direction, is_critical
from lotpulse.functions.times import (
    HOUR,
    MINUTE,
    floor_to_period,
    add_duration,
    seconds_between,
)
from lotpulse.functions.values import LOCATION_FIELDS, is_finite, all_not_null
from lotpulse.operators.alarms import (
    get_distinct_alarms,
    graded_readings,
    proximity_alerts,
)
from lotpulse.operators.monitor import filter_readings
from lotpulse.operators.readings import build_ordered_series
from lotpulse.plans.as_of import as_of_join
from lotpulse.plans.lookups import join_lookup
from lotpulse.plans.ordered import OrderedGroups
from lotpulse.plans.reuse import checkpointed
from lotpulse.schemas import EVENT_ORDER, SECTION_KEY, SERIES_KEY


def assign_alarm_run_ids(series: OrderedGroups, **sums: Column) -> DataFrame:
    """Assign a `run` id to each sequence of consecutive rows with a non-null `severity`.

    The normal reading that ends a run shares its id. All other normal readings are dropped.
    Additional `sums` are computed in the same pass, over the preceding retained rows.
    """
    is_run_end = F.isnull("severity")
    return (
        _get_alarms_and_recoveries(series)
        .preceding(sums={"run": is_run_end.cast("int"), **sums})
        .rows
    )


def alarm_episodes(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Group each sensor's alarms into episodes, ended by a normal reading but not by a data gap."""
    is_alarm = all_not_null("severity")
    series = build_ordered_series(
        graded_readings(readings, rules), "direction", "severity"
    )
    episodes = _get_alarms_and_recoveries(series).runs(
        ~F.col("follows_alarm"),
        sums={
            "alarm_count": is_alarm.cast("int"),
            "critical_count": is_critical().cast("int"),
        },
        minima={"first": F.struct(*EVENT_ORDER), "direction": F.col("direction")},
        maxima={
            "last_alarm_at": F.when(is_alarm, F.col("event_time")),
            "cleared_at": F.when(~is_alarm, F.col("event_time")),
            "badness": normalize_direction("value"),
        },
    )
    return episodes.select(
        F.col("first.reading_id").alias("episode_id"),
        *SERIES_KEY,
        F.col("first.event_time").alias("started_at"),
        "last_alarm_at",
        "cleared_at",
        "alarm_count",
        "critical_count",
        normalize_direction("badness").alias("worst_value"),
    )


def chattering_alarms(
    readings: DataFrame, rules: DataFrame, min_episodes: int = 3
) -> DataFrame:
    """Find hours in which a sensor repeatedly re-entered alarm, suggesting it needs latching."""
    is_alarm = all_not_null("severity")
    series = build_ordered_series(graded_readings(readings, rules), "severity")
    return (
        series.look_back(
            follows_alarm=F.lag(is_alarm, default=False).over(series.window)
        )
        .rows.where(is_alarm & ~F.col("follows_alarm"))
        .groupBy(*SERIES_KEY, floor_to_period("event_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("episode_count"),
            F.min("event_time").alias("first_started_at"),
            F.max("event_time").alias("last_started_at"),
        )
        .where(F.col("episode_count") >= min_episodes)
    )


def proximity_speed_context(
    readings: DataFrame, max_age: timedelta = 10 * MINUTE
) -> DataFrame:
    """As-of join proximity alerts to their section's latest speed, null if older than `max_age`."""
    valid_readings = readings.where(all_not_null("event_time") & is_finite())
    columns = ["reading_id", "event_time", *LOCATION_FIELDS, "value"]
    alerts = as_of_join(
        proximity_alerts(valid_readings).select(*columns),
        filter_readings(valid_readings, "avg_speed").select(*columns),
        SECTION_KEY,
        row_order=EVENT_ORDER,
        history_order=EVENT_ORDER,
        into="speed",
    )
    speed = F.when(
        F.col("event_time") <= add_duration("speed.event_time", max_age), F.col("speed")
    )
    return alerts.select(
        "reading_id",
        "event_time",
        *SECTION_KEY,
        F.col("value").alias("distance"),
        speed["reading_id"].alias("speed_reading_id"),
        speed["value"].alias("speed"),
        seconds_between(speed["event_time"], "event_time").alias("speed_age_seconds"),
    )


def bucket_alarms_by_time(
    readings: DataFrame, rules: DataFrame, bucket_size: timedelta
) -> DataFrame:
    """Return alarms that have a section and an event time, with their time bucket in `slot`."""
    valid_readings = readings.where(all_not_null("event_time", *LOCATION_FIELDS))
    columns = [*LOCATION_FIELDS, "sensor_type", "event_time", "severity"]
    alarms = get_distinct_alarms(valid_readings, rules, *columns)
    return alarms.withColumn("slot", floor_to_period("event_time", bucket_size))


def count_alarm_sequences(
    readings: DataFrame, rules: DataFrame, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Count how often an alarm of one type is followed by another type in the same section.

    Alarms are grouped into time buckets of length `max_gap`. An alarm is followed by a type if
    that type's last alarm in the same bucket is later, or its first in the next bucket is within
    `max_gap`. Each alarm is compared with one summary row per type, avoiding a pairwise self-join.
    """
    alarms = checkpointed(bucket_alarms_by_time(readings, rules, max_gap))
    in_next_bucket = F.col("event_time") >= add_duration("slot", max_gap)
    bucket_summaries = checkpointed(
        alarms.withColumn(
            "slot", F.explode(F.array("slot", add_duration("slot", -max_gap)))
        )
        .groupBy(*SECTION_KEY, "slot", F.col("sensor_type").alias("next_type"))
        .agg(
            F.max(F.when(~in_next_bucket, F.col("event_time"))).alias("last_in_slot"),
            F.min(F.when(in_next_bucket, F.col("event_time"))).alias("first_in_next"),
        )
        .groupBy(*SECTION_KEY, "slot")
        .agg(
            F.collect_list(
                F.struct("next_type", "last_in_slot", "first_in_next")
            ).alias("types")
        )
    )
    is_followed = (F.col("last_in_slot") > F.col("event_time")) | (
        F.col("first_in_next") <= add_duration("event_time", max_gap)
    )
    leading_alarms = alarms.withColumnRenamed("sensor_type", "first_type")
    return (
        join_lookup(
            leading_alarms, bucket_summaries, [*SECTION_KEY, "slot"], "alarm_id"
        )
        .select("first_type", "event_time", F.inline("types"))
        .where(is_followed & (F.col("first_type") != F.col("next_type")))
        .groupBy("first_type", "next_type")
        .agg(F.count("*").alias("followed_count"))
        .join(
            leading_alarms.groupBy("first_type").agg(F.count("*").alias("first_count")),
            "first_type",
        )
        .select(
            "first_type",
            "next_type",
            "first_count",
            "followed_count",
            (F.col("followed_count") / F.col("first_count")).alias("follow_rate"),
        )
    )


def _get_alarms_and_recoveries(series: OrderedGroups) -> OrderedGroups:
    """Keep alarms and the normal readings directly after one, adding a `follows_alarm` flag."""
    is_alarm = all_not_null("severity")
    flagged = series.look_back(
        follows_alarm=F.lag(is_alarm, default=False).over(series.window)
    )
    return flagged.where(is_alarm | F.col("follows_alarm"))
