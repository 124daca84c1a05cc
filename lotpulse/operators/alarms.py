"""Detect, acknowledge, count and list alarms.

Each reading that breaches a threshold of its type's rule raises one alarm, keyed by the reading
id. Thresholds are inclusive, critical takes precedence over warning, and nothing is debounced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.functions.labels import (
    format_alarm_title,
    format_location_label,
    format_proximity_message,
    format_value_label,
)
from lotpulse.functions.thresholds import is_critical, is_warning, classify_severity
from lotpulse.functions.values import LOCATION_FIELDS, is_finite, all_not_null
from lotpulse.operators.catalog import join_units
from lotpulse.operators.readings import deduplicate_readings
from lotpulse.plans.lookups import broadcast_if_small, join_with_pruning
from lotpulse.plans.ranks import (
    descending_order,
    top_n_distinct_per_group,
    top_n_overall,
    top_n_per_group,
)
from lotpulse.plans.reuse import checkpointed
from lotpulse.schemas import SECTION_KEY

DISTANCE = "distance"

# Distance in centimetres below which staff are notified, regardless of the alarm rules.
PROXIMITY_LIMIT = 50.0

MATCH_ALL = ""

_FILTER_COLUMNS = ("severity_filter", "type_filter")


def join_rules(readings: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Join readings to their rule. Types without a rule are dropped unless `how` is `left`."""
    if how == "inner":
        return join_with_pruning(readings, rules, "sensor_type")
    return readings.join(broadcast_if_small(rules), "sensor_type", how)


def graded_readings(
    readings: DataFrame, rules: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join readings to their rule and add `severity`, which is null for normal readings."""
    return join_rules(readings, rules, how).withColumn("severity", classify_severity())


def detect_threshold_alarms(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the batch or streaming rows that raise an alarm, with `severity` and `message`."""
    message = F.when(is_critical(), F.col("critical_message")).otherwise(
        F.col("warning_message")
    )
    return (
        graded_readings(readings, rules)
        .where(all_not_null("severity"))
        .select(*readings.columns, "severity", message.alias("message"))
    )


def high_threshold_alarms(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Detect alarms for values that are too high, such as temperature or noise."""
    return detect_threshold_alarms(readings, rules.where(F.col("direction") == "high"))


def detect_low_threshold_alarms(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Detect alarms for values that are too low, such as the distance between vehicles."""
    return detect_threshold_alarms(readings, rules.where(F.col("direction") == "low"))


def build_alarm_records(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Build an unacknowledged alarm table record for each row that raises an alarm."""
    return detect_threshold_alarms(readings, rules).select(
        F.col("reading_id").alias("alarm_id"),
        "event_time",
        F.col("received_at").alias("raised_at"),
        "sensor_type",
        "value",
        "severity",
        "message",
        *LOCATION_FIELDS,
        F.lit(False).alias("acknowledged"),
    )


def get_distinct_alarms(
    readings: DataFrame, rules: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return `alarm_id` and the given columns for each alarm, deduplicated by reading."""
    alarms = deduplicate_readings(detect_threshold_alarms(readings, rules), *columns)
    return alarms.withColumnRenamed("reading_id", "alarm_id")


def acknowledge_alarms(alarms: DataFrame, acks: DataFrame) -> DataFrame:
    """Add the `acknowledged` flag and the earliest acknowledgement time as `acked_at`.

    Duplicate acknowledgements and those for unknown ids are ignored. The acknowledgement table
    grows with the alarm table, so no broadcast hint is used.
    """
    first_acks = acks.groupBy("alarm_id").agg(F.min("acked_at").alias("acked_at"))
    with_acks = alarms.join(first_acks, "alarm_id", "left")
    return with_acks.withColumn("acknowledged", all_not_null("acked_at"))


def alarm_log(readings: DataFrame, rules: DataFrame, acks: DataFrame) -> DataFrame:
    """Return one record per alarm in the stored readings, with its acknowledgement status."""
    columns = [
        "event_time",
        "sensor_type",
        "value",
        "severity",
        "message",
        *LOCATION_FIELDS,
    ]
    return acknowledge_alarms(
        get_distinct_alarms(readings, rules, *columns), acks
    ).drop("acked_at")


def filter_alarms(
    alarms: DataFrame, severity: str | None = None, sensor_type: str | None = None
) -> DataFrame:
    """Return alarms matching both filters, acknowledged or not. An empty filter matches all."""
    for column, filter_value in {
        "severity": severity,
        "sensor_type": sensor_type,
    }.items():
        if filter_value:
            alarms = alarms.where(F.col(column) == filter_value)
    return alarms


def count_active_alarms(alarms: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Return one row with unacknowledged counts by severity and the max `time_col` of any alarm."""
    is_active = ~F.col("acknowledged")
    return alarms.agg(
        F.count_if(is_active & is_critical()).alias("critical_count"),
        F.count_if(is_active & is_warning()).alias("warning_count"),
        F.count_if(is_active).alias("active_count"),
        F.max(time_col).alias("last_update"),
    )


def recent_alarms(
    alarms: DataFrame,
    limit: int = 10,
    severity: str | None = None,
    sensor_type: str | None = None,
    time_col: str = "raised_at",
) -> DataFrame:
    """Return the latest alarms that match the filters, with their rank in `position`."""
    filtered = filter_alarms(alarms, severity, sensor_type)
    return top_n_overall(filtered, descending_order([time_col, "alarm_id"]), limit)


def build_alarm_cards(
    readings: DataFrame,
    rules: DataFrame,
    acks: DataFrame,
    catalog: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Build the latest alarm cards for each severity and type filter pair, including `MATCH_ALL`."""
    alarms = build_alarm_records(readings, rules).drop("event_time")
    cards = _with_acknowledged_flag(_get_latest_alarms_per_filter(alarms, limit), acks)
    return join_units(cards, catalog).select(
        *_FILTER_COLUMNS,
        "position",
        "alarm_id",
        F.col("raised_at").alias("received_at"),
        format_alarm_title(F.col("severity"), F.col("message")).alias("title"),
        format_value_label(F.col("value"), F.col("unit")).alias("value_label"),
        format_location_label(F.struct(*SECTION_KEY)).alias("location_label"),
        "acknowledged",
    )


def alarm_page(
    alarms: DataFrame,
    acks: DataFrame,
    severity: str | None = None,
    sensor_type: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return the latest alarms that match both filters, along with the active alarm counts.

    Filters match exactly, and an empty filter matches all. If both are None, every filter pair is
    returned. Acknowledged alarms are included and flagged. The counts and `last_update` cover the
    whole alarm table, regardless of the filters. The readings table is not scanned.
    """
    alarms = alarms.drop("acknowledged")
    if severity is None and sensor_type is None:
        latest_alarms = _get_latest_alarms_per_filter(alarms, limit)
    else:
        filter_columns = {
            name: F.lit(value or MATCH_ALL)
            for name, value in zip(_FILTER_COLUMNS, (severity, sensor_type))
        }
        latest_alarms = recent_alarms(alarms, limit, severity, sensor_type).withColumns(
            filter_columns
        )
    counts = count_active_alarms(acknowledge_alarms(alarms, acks), "raised_at")
    summary = counts.select(
        F.struct("critical_count", "warning_count", "last_update")
    ).scalar()
    return (
        _with_acknowledged_flag(latest_alarms, acks)
        .withColumn("figures", summary)
        .select(
            *_FILTER_COLUMNS,
            "position",
            "alarm_id",
            F.col("raised_at").alias("received_at"),
            *(
                "sensor_type",
                "value",
                "severity",
                *SECTION_KEY,
                "acknowledged",
                "figures.*",
            ),
        )
    )


def is_proximity_alert(limit: float = PROXIMITY_LIMIT) -> Column:
    """Return a predicate matching distance readings strictly below `limit` centimetres."""
    return (F.col("sensor_type") == DISTANCE) & is_finite() & (F.col("value") < limit)


def proximity_alerts(readings: DataFrame, limit: float = PROXIMITY_LIMIT) -> DataFrame:
    """Filter batch or streaming readings to vehicle distances below `limit` centimetres."""
    return readings.where(is_proximity_alert(limit))


def build_outbox_entries(alerts: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one notification per proximity alert. `body` is null if the location is unknown."""
    body = format_proximity_message(F.col("value"), F.col("location"))
    return alerts.select("reading_id", "event_time", body.alias("body"), *extra_columns)


def _get_latest_alarms_per_filter(alarms: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` alarms for each severity and type filter pair.

    The top N for a wildcard filter is a subset of the top N rows of the groups it covers, so all
    alarms are ranked once, per severity and type, and only each group's top N is ranked again.
    """
    latest_first = descending_order(["raised_at", "alarm_id"])
    candidates = (
        top_n_distinct_per_group(
            alarms, ["severity", "sensor_type"], latest_first, limit, "alarm_id"
        )
        .withColumn("severity_filter", F.explode(F.array("severity", F.lit(MATCH_ALL))))
        .withColumn(
            "type_filter",
            F.explode(F.array_distinct(F.array("sensor_type", F.lit(MATCH_ALL)))),
        )
    )
    return top_n_per_group(candidates, _FILTER_COLUMNS, latest_first, limit)


def _with_acknowledged_flag(alarms: DataFrame, acks: DataFrame) -> DataFrame:
    """Add `acknowledged` to a small set of alarms without shuffling unrelated acknowledgements."""
    alarms = checkpointed(alarms)
    matching_acks = acks.join(
        broadcast_if_small(alarms.select("alarm_id")), "alarm_id", "left_semi"
    )
    return acknowledge_alarms(alarms, matching_acks)
