"""Feed health reports: payload profiling, offset gaps, data quality and ingestion latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.functions import strict_json
from lotpulse.functions.sharing import bind_once
from lotpulse.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    floor_to_period,
    seconds_between,
)
from lotpulse.functions.values import (
    LOCATION_FIELDS,
    MAX_CLOCK_LAG,
    is_within_clock_skew,
    is_finite,
    all_not_null,
)
from lotpulse.plans.lookups import broadcast_if_small
from lotpulse.plans.ordered import build_ordered_groups
from lotpulse.plans.ranks import ranked_percentile
from lotpulse.plans.reuse import checkpointed
from lotpulse.schemas import ARRIVAL_ORDER

_OFFSETS_PER_WORD = 64


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Count messages by field path and JSON type to reveal schema drift.

    Covers top-level fields and one level of nested objects; arrays aren't traversed. Every payload
    that is a single JSON object is counted, whether or not it is a valid reading. Messages are
    grouped by JSON skeleton first, so only the distinct skeletons are parsed.
    """

    def describe_members(members: Column, prefix: Column) -> Column:
        return F.transform(
            F.map_entries(members),
            lambda member: F.struct(
                F.concat(prefix, strict_json.strip_tag(member["key"])).alias(
                    "field_path"
                ),
                strict_json.get_json_type(member["value"]).alias("json_kind"),
            ),
        )

    def describe_children(parent: Column) -> Column:
        prefix = F.concat(strict_json.strip_tag(parent["key"]), F.lit("."))
        return describe_members(
            strict_json.parse_nested_members(parent["value"]), prefix
        )

    def describe_all(members: Column) -> Column:
        objects = F.map_filter(
            members, lambda _, text: strict_json.get_json_type(text) == "object"
        )
        children = F.flatten(F.transform(F.map_entries(objects), describe_children))
        return F.array_union(describe_members(members, F.lit("")), children)

    skeleton = strict_json.to_json_skeleton(strict_json.decode_utf8(F.col("payload")))
    fields = bind_once(strict_json.parse_members(F.col("outline")), describe_all)
    return (
        messages.groupBy(skeleton.alias("outline"))
        .agg(
            F.count("*").alias("message_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .select("*", F.inline(fields))
        .groupBy("field_path", "json_kind")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def audit_topic_partitions(messages: DataFrame) -> DataFrame:
    """Report message volume and offset gaps for each topic partition.

    Offsets are packed into 64-bit bitmaps before the shuffle, one bit each. A gap is then either a
    run of zeros inside a bitmap or the distance between the offsets of adjacent bitmaps.
    """
    bit_index = F.pmod("topic_offset", F.lit(_OFFSETS_PER_WORD))
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int")
    )
    bitmaps = checkpointed(
        messages.groupBy(
            "topic_partition", (F.col("topic_offset") - bit_index).alias("word")
        ).agg(
            F.count("*").alias("message_count"),
            F.sum(F.zeroifnull(F.octet_length("payload"))).alias("payload_bytes"),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
            F.max("received_at").alias("last_received"),
            F.bit_or(bitmask).alias("seen"),
        )
    )
    partitions = build_ordered_groups(bitmaps, ["topic_partition"], ["word"])
    gap_before = (
        F.col("first_offset") - F.lag("last_offset").over(partitions.window) - 1
    )
    zero_runs = F.regexp_extract_all(F.bin("seen"), F.lit("(0+)1"))
    gaps = F.filter(
        F.array_append(
            F.transform(zero_runs, lambda run: F.length(run)), F.col("gap_before")
        ),
        lambda size: size > 0,
    )
    missing_count = F.aggregate(
        "gaps", F.lit(0).cast("bigint"), lambda acc, size: acc + size
    )
    return (
        partitions.look_back(gap_before=gap_before)
        .rows.withColumn("gaps", gaps)
        .groupBy("topic_partition")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum(F.size("gaps")).alias("gap_count"),
            F.sum(missing_count).alias("missing_offsets"),
            F.zeroifnull(F.max(F.array_max("gaps"))).alias("longest_gap"),
            F.max("last_received").alias("last_received"),
        )
    )


def build_feed_quality_report(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count each data quality defect per lot. Duplicate readings count once per defect.

    Readings are reduced to their defect flags first, so the lot is the only string shuffled.
    """
    is_registered = F.col("unit").isNotNull()
    in_range = F.col("value").between(F.col("range_min"), F.col("range_max"))
    reported_unit = F.try_element_at("metadata", F.lit("unit"))
    defect_flags = {
        "no_sensor_id": F.col("sensor_id").isNull(),
        "unknown_type": ~is_registered,
        "bad_value": F.col("value").isNull() | ~is_finite(),
        "out_of_range": is_finite() & ~in_range,
        "wrong_unit": is_registered & ~reported_unit.eqNullSafe(F.col("unit")),
        "no_event_time": F.col("event_time").isNull(),
        "bad_clock": ~is_within_clock_skew(lag=MAX_CLOCK_LAG),
        "bad_location": ~all_not_null(*LOCATION_FIELDS),
    }
    type_specs = broadcast_if_small(
        catalog.select("sensor_type", "unit", "range_min", "range_max")
    )
    return (
        readings.join(type_specs, "sensor_type", "left")
        .withColumns(defect_flags)
        .groupBy("reading_id", "location.parking_lot", *defect_flags)
        .agg(F.count("*").alias("copies"))
        .groupBy("parking_lot")
        .agg(
            F.count("*").alias("reading_count"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            *(F.count_if(name).alias(name) for name in defect_flags),
        )
    )


def ingest_lag(
    readings: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact percentiles of event-to-arrival lag in seconds, per lot and arrival hour."""
    keys = ["parking_lot", "hour_start"]
    lags = readings.where(all_not_null("event_time")).select(
        "location.parking_lot",
        floor_to_period("received_at", HOUR).alias("hour_start"),
        seconds_between("event_time", "received_at").alias("lag"),
        "reading_id",
    )
    return (
        build_ordered_groups(lags, keys, ["lag", "reading_id"], has_copies=True)
        .ranked()
        .rows.groupBy(*keys)
        .agg(
            F.count("*").alias("reading_count"),
            *(
                ranked_percentile("lag", percent).alias(f"lag_p{percent}")
                for percent in percentiles
            ),
            F.max("lag").alias("lag_max"),
            F.count_if(F.col("lag") > MINUTE.total_seconds()).alias("over_one_minute"),
            F.count_if(F.col("lag") < 0).alias("ahead_count"),
        )
    )


def late_reading_audit(
    readings: DataFrame, delays_in_minutes: Sequence[int] = (0, 1, 5, 15, 60)
) -> DataFrame:
    """Count late readings and affected one-minute windows per sensor type and watermark delay.

    A reading is late if an earlier arrival, of any type, has an event time at least the delay past
    the end of this reading's window. Readings timestamped after their arrival are excluded, as
    they would advance the watermark prematurely.
    """
    arrivals = readings.where(
        all_not_null("sensor_type")
        & is_finite()
        & (F.col("event_time") <= F.col("received_at"))
    ).select(*ARRIVAL_ORDER, "sensor_type", "event_time")
    ordered_arrivals = build_ordered_groups(
        arrivals, [], ARRIVAL_ORDER, has_copies=True
    )
    lateness_micros = micros_between("minute", "newest_before") - to_micros(MINUTE)
    minute_counts = (
        ordered_arrivals.preceding(maxima={"newest_before": F.col("event_time")})
        .rows.withColumn("minute", floor_to_period("event_time", MINUTE))
        .groupBy("sensor_type", "minute")
        .agg(
            F.count("*").alias("reading_count"),
            F.array(
                *(
                    F.count_if(lateness_micros >= to_micros(MINUTE * d))
                    for d in delays_in_minutes
                )
            ).alias("late"),
        )
    )
    delay_stats = (
        F.struct(
            F.lit(delay).alias("delay_minutes"),
            F.sum("reading_count").alias("reading_count"),
            F.sum(F.col("late")[i]).alias("late_count"),
            F.count_if(F.col("late")[i] > 0).alias("affected_windows"),
        )
        for i, delay in enumerate(delays_in_minutes)
    )
    return (
        minute_counts.groupBy("sensor_type")
        .agg(F.array(*delay_stats).alias("outcomes"))
        .select("sensor_type", F.inline("outcomes"))
    )
