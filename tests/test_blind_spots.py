"""Tests for detecting clock offsets, delivery stalls and misspelled types among valid readings."""

from lotpulse.operators.blind_spots import (
    estimate_clock_offsets,
    detect_delivery_stalls,
    find_unregistered_types,
)
from tests.building import NAN, time_at, place, reading, readings
from tests.comparing import assert_rows_equal


def test_clock_offset_is_robust_to_delivery_delays_and_outlier_timestamps(spark):
    rows = [
        reading(
            None,
            minute,
            sensor_id=sensor,
            event_time=time_at(minute, offset - minute % 60 * 10),
        )
        for sensor, offset in {"right": -0.5, "fast": 20, "slow": -40}.items()
        for minute in range(0, 180, 10)
    ]
    invalid_rows = [
        reading(1.0, sensor_id="right", event_time=time)
        for time in (time_at(999_999), None)
    ]
    expected = [
        ("right", 3, -0.5, False),
        ("fast", 3, 20.0, True),
        ("slow", 3, -40.0, True),
    ]
    assert_rows_equal(
        estimate_clock_offsets(readings(spark, [*rows, *invalid_rows])), expected
    )


def test_reports_backlog_as_one_stall_and_ignores_isolated_late_readings(spark, rules):
    backlog = [reading(30.0 + n, n, received_at=time_at(60, 20 * n)) for n in range(12)]
    late_rows = [reading(45.0, n, received_at=time_at(100 + 2 * n)) for n in range(12)]
    null_floor_rows = [{**row, "location": place(floor=None)} for row in backlog]
    df = readings(spark, [*backlog, *late_rows, *null_floor_rows, reading(45.0, 61)])
    expected = [("A", "1", "B", time_at(0), time_at(60, 220), 12, 7, 2)]
    assert_rows_equal(detect_delivery_stalls(df.union(df), rules), expected)


def test_reports_missed_alarms_for_misspelled_sensor_type(spark, catalog, rules):
    samples = [
        (" Distance\n", 5.0),
        (" Distance\n", 90.0),
        ("sump", 3.0),
        ("sump", NAN),
        (None, 1.0),
    ]
    rows = [reading(value, sensor_type=sensor_type) for sensor_type, value in samples]
    expected = [
        (" Distance\n", "distance", 2, 1, 5.0, 90.0, 1),
        ("sump", None, 2, 1, 3.0, 3.0, 0),
    ]
    df = readings(spark, [*rows, reading(45.0)])
    assert_rows_equal(find_unregistered_types(df, catalog, rules), expected)
