"""Unit tests for operators, using small inputs with hand-verifiable results."""

from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotpulse import schemas
from lotpulse.functions.labels import format_decimal
from lotpulse.operators import aggregates, alarms, charts, monitor, sensor_faults
from lotpulse.operators.catalog import clamp_to_range, merge_overrides
from lotpulse.operators.incidents import group_alarms_into_incidents
from tests.building import (
    INF,
    NAN,
    TICK,
    time_at,
    place,
    reading,
    readings,
    make_dataframe,
)
from tests.comparing import assert_rows_equal, to_tuples


def test_window_includes_start_and_excludes_end(spark):
    rows = [
        reading(1.0, 0),
        reading(3.0, event_time=time_at(1) - TICK),
        reading(INF),
        reading(NAN, 1),
    ]
    expected = [
        (time_at(0), time_at(1), 3, 2.0, 1.0, 3.0),
        (time_at(1), time_at(2), 1, None, None, None),
    ]
    assert_rows_equal(
        aggregates.window_stats(readings(spark, rows)).drop("sensor_type"), expected
    )


def test_window_stats_accepts_custom_keys_duration_and_slide(spark):
    df = readings(spark, [reading(1.0, 7), reading(2.0, 7, sensor_id=None)])
    one_minute = timedelta(minutes=1)
    result_df = aggregates.window_stats(
        df, 10 * one_minute, ["sensor_id"], slide=5 * one_minute
    )
    assert_rows_equal(
        result_df.select("sensor_id", "window_start"),
        [("s1", time_at(0)), ("s1", time_at(5))],
    )


@pytest.mark.parametrize(
    ("sensor_type", "severities"),
    {
        "temperature": {
            34.99: None,
            35.0: "warning",
            40.0: "critical",
            NAN: None,
            INF: None,
        },
        "distance": {
            20.01: None,
            20.0: "warning",
            0.0: "critical",
            -1.0: "critical",
            -INF: None,
        },
        "Temperature": {99.0: None},
        "humidity": {100.0: None},
    }.items(),
)
def test_thresholds_are_inclusive_and_ignore_non_finite_values(
    spark, rules, sensor_type, severities
):
    df = readings(
        spark, [reading(value, sensor_type=sensor_type) for value in severities]
    )
    alarms_df = alarms.detect_threshold_alarms(df, rules).select("value", "severity")
    assert_rows_equal(alarms_df, [pair for pair in severities.items() if pair[1]])


def test_proximity_alert_threshold_is_exclusive(spark):
    rows = [
        reading(value, sensor_type="distance")
        for value in (49.999, 50.0, -1.0, -INF, None)
    ]
    alerts_df = alarms.proximity_alerts(readings(spark, [*rows, reading(1.0)]))
    assert_rows_equal(alerts_df.select("value"), [(49.999,), (-1.0,)])


def test_duplicate_and_unmatched_acks_do_not_affect_counts(spark, rules):
    df = readings(
        spark, [reading(45.0, 1), reading(45.0, 2), reading(36.0, 3), reading(0.0, 4)]
    )
    acks_df = make_dataframe(
        spark,
        schemas.ACKS,
        [(1, time_at()), (1, time_at(9)), (4, time_at()), (99, time_at())],
    )
    log_df = alarms.alarm_log(df.union(df), rules, acks_df)
    assert_rows_equal(
        alarms.count_active_alarms(log_df, "event_time"), [(1, 1, 2, time_at(3))]
    )
    assert_rows_equal(
        alarms.filter_alarms(log_df, "critical").select("alarm_id"), [(1,), (2,)]
    )
    empty_df = alarms.filter_alarms(log_df, "info")
    assert_rows_equal(
        alarms.count_active_alarms(empty_df, "event_time"), [(0, 0, 0, None)]
    )


def test_format_decimal_rounds_from_decimal_representation(spark):
    expected = {
        2.675: "2.68",
        -1.005: "-1.01",
        -0.001: "0.00",
        1234567.0: "1234567.00",
        1e40: f"{10**40}.00",
        NAN: None,
        None: None,
    }
    df = make_dataframe(spark, "value double", zip(expected))
    assert_rows_equal(
        df.select("value", format_decimal(F.col("value"))), expected.items()
    )


def test_clamping_preserves_null_and_nan_and_is_idempotent(spark, catalog):
    expected = {-INF: -10.0, -10.0: -10.0, 50.1: 50.0, NAN: NAN, None: None}
    clamped_df = clamp_to_range(readings(spark, map(reading, expected)), catalog)
    assert_rows_equal(clamped_df.select("raw_value", "value"), expected.items())
    reclamped_df = clamp_to_range(clamped_df.drop("raw_value", "was_clamped"), catalog)
    assert reclamped_df.where("was_clamped").isEmpty()


def test_overrides_are_appended_without_clamping(spark, catalog):
    override_rows = [
        (1, "temperature", 99.0, time_at()),
        (2, "heat", 1.0, time_at()),
        (3, "light", NAN, time_at()),
    ]
    overrides_df = make_dataframe(spark, schemas.OVERRIDES, override_rows)
    merged_df = merge_overrides(readings(spark, [reading(20.0)]), overrides_df, catalog)
    expected = [(1, 20.0, "sensor"), (1, 99.0, "manual")]
    assert_rows_equal(merged_df.select("reading_id", "value", "origin"), expected)


def test_latest_values_ignore_far_future_event_times(spark, catalog):
    rows = [
        reading(1.0, 5),
        reading(2.0, 5),
        reading(3.0, 4),
        reading(4.0, 0, event_time=time_at(999)),
    ]
    latest_df = monitor.get_latest_values(readings(spark, rows), catalog).select(
        "sensor_type", "value"
    )
    values = dict(to_tuples(latest_df))
    assert (len(values), values["temperature"], values["light"]) == (10, 2.0, 500.0)


def test_event_rate_counts_sensor_types_from_first_arrival(spark):
    arrivals = [(0, None), (0, "a"), (1, "a"), (3, ""), (3, "b"), (3, "a")]
    df = readings(
        spark, [reading(None, minute, sensor_type=name) for minute, name in arrivals]
    )
    expected = [
        (time_at(0), 0.2, 2, 1),
        (time_at(1), 0.1, 3, 1),
        (time_at(3), 0.3, 6, 3),
    ]
    assert_rows_equal(monitor.compute_event_rate(df, timedelta(seconds=10)), expected)


def test_resampling_uses_last_tied_reading_and_skips_outages(spark):
    points = [(9.0, 3), (0.0, 4), (7.0, 14), (10.0, 14), (5.0, 30), (6.0, 31)]
    resampled_df = charts.resample_series(
        readings(spark, [reading(*point) for point in points])
    )
    expected = [
        (time_at(5), 1.0, True),
        (time_at(10), 6.0, True),
        (time_at(30), 5.0, False),
    ]
    assert_rows_equal(resampled_df.drop(*schemas.SERIES_KEY), expected)


def test_smoothing_stays_exact_over_long_series(spark, either_slicing):
    values = np.random.default_rng(1).uniform(1, 100, 12_000).tolist()
    values[3_900] = 1e200
    expected, ewma = [], values[0]
    for reading_id, value in enumerate(values, start=1):
        ewma = 0.1 * value + 0.9 * ewma
        expected.append((reading_id, ewma))
    smoothed_df = charts.smoothed_series(
        readings(spark, map(reading, values)).repartition(4)
    )
    assert_rows_equal(smoothed_df.select("reading_id", "smoothed"), expected)


def test_stuck_sensor_requires_min_reading_count_and_duration(spark):
    runs = {1.0: range(0, 40, 4), 2.0: range(40, 76, 4), 3.0: range(80, 110)}
    rows = [
        reading(value, minute) for value, minutes in runs.items() for minute in minutes
    ]
    stuck_df = sensor_faults.stuck_sensors(readings(spark, [*rows, reading(NAN, 10)]))
    assert_rows_equal(
        stuck_df.drop(*schemas.SERIES_KEY), [(1, time_at(0), time_at(36), 10, 1.0)]
    )


def test_incidents_link_alarms_transitively_by_type_and_location(spark, rules):
    sensor_types = ["temperature", "noise_level", "co2_level"]

    def make_linked_reading(step):
        location = place(section=str((step + 1) // 2))
        return reading(
            5000.0, 5 * step, sensor_type=sensor_types[step // 2 % 3], location=location
        )

    df = readings(
        spark, [*map(make_linked_reading, range(700)), make_linked_reading(702)]
    )
    sizes_df = (
        group_alarms_into_incidents(df, rules)
        .select("incident_id", "incident_size")
        .distinct()
    )
    assert_rows_equal(sizes_df, [(1, 700), (701, 1)])


def test_incident_can_span_multiple_days(spark, rules):
    def make_alarm_readings(sensor_type, section, minutes):
        location = place(section=section)
        return [
            reading(2000.0, m, sensor_type=sensor_type, location=location)
            for m in minutes
        ]

    rows = [
        *make_alarm_readings("temperature", "B", range(1400, 1500, 5)),
        *make_alarm_readings("co2_level", "B", [1500]),
        *make_alarm_readings("co2_level", "C", range(1505, 4400, 5)),
        *make_alarm_readings("noise_level", "D", [1438, 1442]),
    ]
    incidents_df = (
        group_alarms_into_incidents(readings(spark, rows), rules)
        .groupBy("incident_id")
        .count()
    )
    assert_rows_equal(incidents_df, [(1, len(rows) - 2), (len(rows) - 1, 2)])


def test_format_decimal_uses_shortest_repr_for_large_numbers(spark):
    numbers = [
        2e23,
        -2.82879384806159e17,
        1e16,
        9007199254740992.0,
        2.0**70,
        1e23,
        1.797e308,
    ]
    df = make_dataframe(spark, "value double", [(number,) for number in numbers])
    expected = [(f"{Decimal(repr(number)):.2f}",) for number in numbers]
    assert_rows_equal(df.select(format_decimal(F.col("value"))), expected)


def test_latest_values_support_large_catalog(spark):
    catalog_df = spark.range(10_001).selectExpr(
        "string(id) AS sensor_type", "0D AS default_value"
    )
    latest_df = monitor.get_latest_values(
        readings(spark, [reading(5.0, sensor_type="7")]), catalog_df
    )
    counts_df = latest_df.groupBy("value", "is_default").count()
    assert_rows_equal(counts_df, [(5.0, False, 1), (0.0, True, 10_000)])
