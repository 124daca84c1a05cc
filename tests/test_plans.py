"""Tests for the physical plan properties that determine performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from lotpulse.operators import alarms, wire
from lotpulse.plans import lookups
from lotpulse.plans.ranks import top_n_distinct_per_group, top_n_per_group
from lotpulse.queries.registry import get_queries
from lotpulse.session import temporary_settings
from lotpulse.sources.tables import TableReader

QUERIES = get_queries()


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns the physical plan as text, with auto-broadcast disabled."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    full_metadata_conf = {"spark.sql.maxMetadataStringLength": "2000"}
    with temporary_settings(
        spark, full_metadata_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield explain


@pytest.fixture
def query_plan(spark, fleet_dir, plan_of):
    return lambda name: plan_of(QUERIES[name](spark, fleet_dir))


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "clamp_to_range": 0,
        "enrich_readings": 0,
        "merge_overrides": 0,
        "reading_labels": 0,
        "high_threshold_alarms": 0,
        "recent_readings": 0,
        "window_stats": 1,
        "sliding_window_stats": 2,
        "chart_downsample": 1,
        "value_jumps": 1,
        "rolling_anomalies": 1,
        "stuck_sensors": 1,
        "alarm_episodes": 1,
        "time_weighted_stats": 1,
        "ingest_lag": 1,
        "proximity_speed_context": 1,
        "approx_value_percentiles": 1,
        "trailing_points": 1,
    }.items(),
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    query_plan, name, expected
):
    plan = query_plan(name)
    assert count_shuffles(plan) == expected
    assert not re.search("Python|Pandas|NestedLoop|Cartesian", plan)


def test_window_stats_prunes_columns_and_uses_partial_aggregation(query_plan):
    plan = query_plan("window_stats")
    assert (
        "ReadSchema: struct<sensor_type:string,value:double,event_time:timestamp>"
        in plan
    )
    assert "partial_avg" in plan


def test_sliding_windows_expand_panes_instead_of_readings(query_plan):
    panes_plan, readings_plan = query_plan("sliding_window_stats").rsplit(
        "Exchange ", 1
    )
    assert "Expand" in panes_plan and "Expand" not in readings_plan


def test_scan_prunes_nested_location_fields(query_plan):
    assert "location:struct<parking_lot:string>>" in query_plan("lot_activity")


def test_filters_are_pushed_down_to_scan(query_plan):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", query_plan("aggregate_history")
    )[1]
    assert (
        "EqualTo(sensor_type,co2_level)" in pushed_filters
        and "LessThan(window_start" in pushed_filters
    )
    assert "LessThan(value,50.0)" in query_plan("proximity_alerts")
    assert "In(sensor_type, [avg_speed," in query_plan("high_threshold_alarms")


def test_top_n_limits_are_applied_before_shuffle(query_plan):
    assert "TakeOrderedAndProject" in query_plan("recent_readings")
    _, plan_below_limit = re.split(
        "WindowGroupLimit .* Partial", query_plan("trailing_points")
    )
    assert count_shuffles(plan_below_limit) == 0


def test_recent_alarms_limit_is_applied_before_shuffle(
    spark, fleet_dir, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        alarms, "checkpointed", lambda df: plans.append(plan_of(df)) or df
    )
    QUERIES["recent_alarms"](spark, fleet_dir)
    *_, plan_below_limit = re.split("WindowGroupLimit .* Partial", plans[0])
    assert count_shuffles(plan_below_limit) == 0


def test_large_top_n_is_limited_per_partition_first(spark, plan_of):
    df = spark.range(0, 40_000, 1, 8).withColumn("group", F.lit(1) + F.col("id") % 2)
    top_n_df = top_n_per_group(df, ["group"], [F.desc("id")], 2000)
    assert "_task" in plan_of(top_n_df).rsplit("Exchange ", 1)[1].splitlines()[0]
    assert top_n_df.agg(F.count("*"), F.min("id"), F.max("position")).first() == (
        4000,
        36_000,
        2000,
    )


def test_distinct_top_n_deduplicates_before_limit(spark, plan_of, tiny_slices):
    df = spark.range(5000).select(
        F.least("id", F.lit(9)).alias("id"), F.lit("a").alias("group")
    )
    top_n_df = top_n_distinct_per_group(df, ["group"], [F.desc("id")], 2, "id")
    assert "HashAggregate" in plan_of(top_n_df).rsplit("Exchange ", 1)[1]
    assert sorted(top_n_df.select("position", "id").collect()) == [(1, 9), (2, 8)]


@pytest.mark.parametrize(
    ("name", "scans", "most_shuffles"),
    [
        ("smoothed_series", 0, 5),
        ("value_jumps", 1, 2),
        ("rolling_anomalies", 1, 2),
        ("alarm_episodes", 1, 2),
        ("stuck_sensors", 1, 2),
    ],
)
def test_skewed_series_has_bounded_scans_and_shuffles(
    query_plan, tiny_slices, name, scans, most_shuffles
):
    plan = query_plan(name)
    assert (
        plan.count("sensor_readings.parquet") <= scans
        and count_shuffles(plan) <= most_shuffles
    )


def test_filters_on_decoded_fields_do_not_reparse_json(spark, fleet_dir, plan_of):
    messages_df = TableReader(spark, fleet_dir).messages
    filtered_df = wire.parse_valid_readings(messages_df).where(
        "value > 1 AND sensor_type = 'light'"
    )
    unfiltered_df = wire.decode_readings(messages_df)
    assert plan_of(filtered_df).count("from_json") == plan_of(unfiltered_df).count(
        "from_json"
    )


@pytest.mark.parametrize(
    ("rows", "width", "is_broadcast"),
    [
        (10, 10, True),
        (lookups.MAX_LOOKUP_ROWS + 1, 1, False),
        (2, lookups.MAX_BROADCAST_BYTES, False),
    ],
)
def test_lookup_is_broadcast_only_if_small(spark, plan_of, rows, width, is_broadcast):
    lookup_df = spark.range(rows).withColumn(
        "text", F.repeat(F.col("id").cast("string"), width)
    )
    joined_df = spark.range(5).join(lookups.broadcast_if_small(lookup_df), "id")
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast


def test_hot_key_is_spread_across_partitions_when_lookup_is_too_large_to_broadcast(
    spark,
):
    skewed_df = spark.range(60_000).withColumn("key", F.expr("if(id % 2 = 0, 7, id)"))
    lookup_df = spark.range(40_000).select(
        F.col("id").alias("key"), F.col("id").alias("entry")
    )
    no_broadcast_or_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, no_broadcast_or_aqe_conf):
        joined_df = lookups.join_lookup(skewed_df, lookup_df, ["key"], "id")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 15_000
        assert joined_df.where("entry <=> if(key < 40000, key, NULL)").count() == 60_000
