"""Check queries that are hard to express in SQL against brute-force Python or error bounds."""

import json
import statistics
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from lotpulse.models.anomaly_scores import ANOMALY_THRESHOLD, MEASUREMENTS
from lotpulse.queries import aggregates, alarms, ingest, learning, monitoring, sensors
from lotpulse.queries.registry import load_sql_statements
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql, to_tuples


def grouped(data_dir, statement, key_length):
    """Run a SQL statement and group its rows by the first `key_length` columns, preserving order."""
    groups = defaultdict(list)
    for row in to_tuples(run_sql(data_dir, statement)):
        groups[row[:key_length]].append(row[key_length:])
    return groups


def test_smoothed_series_matches_ewma_recurrence(spark, data_dir):
    series_sql = """
        SELECT sensor_id, sensor_type, reading_id, event_time, value FROM ${series} ORDER BY n"""
    expected = []
    for key, points in grouped(data_dir, series_sql, 2).items():
        ewma = None
        for reading_id, event_time, value in points:
            ewma = value if ewma is None else 0.1 * value + 0.9 * ewma
            expected.append((reading_id, *key, event_time, value, ewma))
    assert_rows_equal(monitoring.smoothed_series(spark, data_dir), expected)


def test_throttled_alerts_match_sequential_reference(spark, data_dir):
    alerts_sql = """
        SELECT parking_lot, floor, section, reading_id, value, received_at FROM ${readings}
        WHERE sensor_type = 'distance' AND isfinite(value) AND value < 50
        ORDER BY received_at, reading_id"""
    expected = []
    for section, alerts in grouped(data_dir, alerts_sql, 3).items():
        last_sent, suppressed_count = None, 0
        for reading_id, value, received_at in alerts:
            if last_sent is None or received_at - last_sent >= timedelta(minutes=10):
                expected.append(
                    (reading_id, *section, value, received_at, suppressed_count)
                )
                last_sent, suppressed_count = received_at, 0
            else:
                suppressed_count += 1
    assert_rows_equal(alarms.stream_throttled_alerts(spark, data_dir), expected)


def test_incidents_match_connected_components(spark, data_dir):
    alarms_sql = """
        SELECT parking_lot, alarm_id, event_time, sensor_type, floor, section FROM ${alarms}
        WHERE event_time IS NOT NULL AND parking_lot || floor || section IS NOT NULL"""

    def are_linked(left, right):
        within_window = abs(left[1] - right[1]) <= timedelta(minutes=5)
        return within_window and (left[2] == right[2] or left[3:] == right[3:])

    expected = []
    for unvisited in grouped(data_dir, alarms_sql, 1).values():
        while unvisited:
            incident = [unvisited.pop()]
            for member in incident:
                incident += [alarm for alarm in unvisited if are_linked(member, alarm)]
                unvisited = [
                    alarm for alarm in unvisited if not are_linked(member, alarm)
                ]
            ids, times = [alarm[0] for alarm in incident], [
                alarm[1] for alarm in incident
            ]
            expected += [
                (alarm_id, min(ids), len(ids), min(times), max(times))
                for alarm_id in ids
            ]
    assert_rows_equal(alarms.incident_groups(spark, data_dir), expected)


def test_clipped_baselines_match_iterative_sigma_clipping(spark, data_dir):
    values_sql = """
        SELECT sensor_id, sensor_type, value FROM ${readings}
        WHERE sensor_id || sensor_type IS NOT NULL AND isfinite(value)"""
    expected = []
    for key, rows in grouped(data_dir, values_sql, 2).items():
        inliers, passes = np.array(rows).ravel(), 0
        while passes < 10 and np.ptp(inliers) > 0:
            inlier_mask = np.abs(inliers - inliers.mean()) <= 3.000001 * inliers.std(
                ddof=1
            )
            if inlier_mask.all():
                break
            inliers, passes = inliers[inlier_mask], passes + 1
        stddev = inliers.std(ddof=1) if len(inliers) > 1 else None
        expected.append((*key, len(rows), len(inliers), inliers.mean(), stddev, passes))
    assert_rows_equal(sensors.clipped_baselines(spark, data_dir), expected)


def test_calibration_offsets_match_median_polish(spark, data_dir):
    hourly_means_sql = """
        SELECT parking_lot, sensor_type, sensor_id, date_trunc('hour', event_time), avg(value)
        FROM ${in_range}
        WHERE parking_lot || sensor_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""
    expected = []
    for group_key, cells in grouped(data_dir, hourly_means_sql, 2).items():
        offsets = {sensor: 0.0 for sensor, _, _ in cells}
        for _ in range(5):
            levels = {
                hour: statistics.median(
                    mean - offsets[s] for s, h, mean in cells if h == hour
                )
                for _, hour, _ in cells
            }
            offsets = {
                sensor: statistics.median(
                    mean - levels[h] for s, h, mean in cells if s == sensor
                )
                for sensor in offsets
            }
        if len(offsets) >= 3:
            for sensor, offset in offsets.items():
                hour_count = sum(cell[0] == sensor for cell in cells)
                expected.append(
                    (
                        *group_key,
                        sensor,
                        hour_count,
                        offset if abs(offset) >= 1e-6 else 0.0,
                    )
                )
    assert_rows_equal(sensors.calibration_offsets(spark, data_dir), expected)


def test_anomaly_scores_match_squared_mahalanobis_distances(spark, fleet_dir):
    pivot_sql = load_sql_statements()["section_conditions"]
    columns = ", ".join(
        ["parking_lot", "floor", "section", "slot_start", *MEASUREMENTS]
    )
    samples = to_tuples(
        run_sql(fleet_dir, f"SELECT {columns} FROM ({pivot_sql})").drop_null()
    )
    centred = np.array([sample[4:] for sample in samples])
    centred -= centred.mean(axis=0)
    scores = (centred @ np.linalg.inv(np.cov(centred.T)) * centred).sum(axis=1).tolist()
    expected = [
        (*row[:4], score, score > ANOMALY_THRESHOLD)
        for row, score in zip(samples, scores)
    ]
    assert_rows_equal(learning.section_anomaly_scores(spark, fleet_dir), expected)


def test_watermark_drops_only_late_readings(spark, data_dir):
    bounds_sql = """
        SELECT sensor_type, minute, count(*) FILTER (on_time), count(*), avg(value)
        FROM (
            SELECT
                *,
                time_bucket(INTERVAL 1 MINUTE, event_time) AS minute,
                max(event_time) OVER (ORDER BY received_at, reading_id)
                    < minute + INTERVAL 2 MINUTES AS on_time
            FROM sensor_readings
            WHERE sensor_type IS NOT NULL AND isfinite(value) AND event_time <= received_at
        )
        GROUP BY ALL"""
    result = to_tuples(aggregates.stream_watermarked_stats(spark, data_dir))
    stats_by_window = {row[:2]: row[3:5] for row in result}
    assert len(stats_by_window) == len(result)
    dropped_count = 0
    for window, [(on_time_count, total_count, mean)] in grouped(
        data_dir, bounds_sql, 2
    ).items():
        count, stored_mean = stats_by_window.pop(window, (0, None))
        assert on_time_count <= count <= total_count
        assert count < total_count or stored_mean == pytest.approx(mean)
        dropped_count += total_count - count
    assert dropped_count and not stats_by_window


def test_active_sensor_estimates_are_within_three_percent(spark, data_dir):
    counts_sql = """
        SELECT
            resolution, sensor_type, date_trunc(nullif(resolution, 'all'), received_at),
            count(DISTINCT sensor_id)
        FROM (SELECT *, unnest(['hour', 'day', 'all']) AS resolution FROM sensor_readings)
        WHERE sensor_id || sensor_type IS NOT NULL GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in to_tuples(run_sql(data_dir, counts_sql))}
    estimated = to_tuples(aggregates.approx_active_sensors(spark, data_dir))
    assert {row[:3]: row[3] for row in estimated} == pytest.approx(exact, rel=0.03)


def test_percentile_estimates_are_within_rank_error_bound(spark, data_dir):
    values_sql = """
        SELECT parking_lot, sensor_type, value FROM ${rows} JOIN sensor_catalog USING (sensor_type)
        WHERE isfinite(value) ORDER BY value"""
    groups = grouped(data_dir, values_sql, 2)
    result = to_tuples(aggregates.approx_value_percentiles(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == {
        key: len(rows) for key, rows in groups.items()
    }
    for lot, sensor_type, size, *estimates in result:
        for quantile, estimate in zip([0.01, 0.5, 0.95, 0.99], estimates, strict=True):
            ranks = np.flatnonzero(np.ravel(groups[lot, sensor_type]) == estimate) + 1
            assert np.abs(ranks - quantile * size).min() <= 0.002 * size + 1


def test_heavy_hitter_sensors_are_within_error_bounds(spark, data_dir):
    counts_sql = """
        SELECT date_trunc('hour', received_at), sensor_id, count(*) FROM sensor_readings
        WHERE sensor_id IS NOT NULL GROUP BY ALL"""
    heavy_hitters = {
        row[:2]: row[2:]
        for row in to_tuples(aggregates.approx_chatty_sensors(spark, data_dir))
    }
    for (hour,), sensor_counts in grouped(data_dir, counts_sql, 1).items():
        total = sum(count for _, count in sensor_counts)
        for sensor, count in sensor_counts:
            if (hour, sensor) in heavy_hitters:
                estimate, hour_total = heavy_hitters.pop((hour, sensor))
                assert hour_total == total and count >= 0.005 * total
                assert abs(estimate - count) <= 0.0025 * total
            else:
                assert count < 0.01 * total
    assert not heavy_hitters


def assert_payloads_match_columns(df):
    for row in df.toArrow().to_pylist():
        assert "\n" not in row["payload"]
        payload = json.loads(row["payload"])
        fields = {
            **payload,
            **payload.get("location", {}),
            **payload.get("metadata", {}),
        }
        for name in (
            "reading_id",
            "sensor_type",
            "value",
            "parking_lot",
            "floor",
            "unit",
        ):
            assert fields.get(name) == row[name]


def test_published_samples_are_clamped_and_enriched(spark, data_dir):
    result_df = ingest.publish_samples_job(spark, data_dir)
    expected_sql = f"""
        SELECT
            reading_id, sensor_id, sensor_type,
            least(greatest(value, range_min), range_max) AS value,
            strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f') AS timestamp_text,
            unit, description, parking_lot, floor, section
        FROM ({load_sql_statements()["enrich_readings"]})
        JOIN sensor_catalog USING (sensor_type, unit, description)
        WHERE NOT isnan(value)"""
    assert_matches_sql(result_df.drop("payload"), data_dir, expected_sql)
    assert_payloads_match_columns(result_df)


def test_published_overrides_are_not_clamped(spark, data_dir):
    result_df = ingest.publish_overrides_job(spark, data_dir)
    expected_sql = """
        SELECT
            reading_id, sensor_type, value,
            strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f') AS timestamp_text,
            unit, description, 'A' AS parking_lot, '1' AS floor, 'B' AS section
        FROM manual_overrides JOIN sensor_catalog USING (sensor_type)
        WHERE isfinite(value)"""
    assert_matches_sql(result_df.drop("payload"), data_dir, expected_sql)
    assert_payloads_match_columns(result_df)


def test_republished_readings_round_trip_unchanged(spark, data_dir):
    result_df = ingest.republish_readings(spark, data_dir)
    expected_sql = """
        SELECT
            reading_id, sensor_id, sensor_type, value, event_time, parking_lot, floor, section,
            metadata['unit'] AS unit,
            coalesce(list_count(map_values(metadata)), 0)::INT AS metadata_entries
        FROM ${readings}
        WHERE sensor_type IS NOT NULL AND event_time IS NOT NULL AND isfinite(value)"""
    assert_matches_sql(result_df.drop("payload"), data_dir, expected_sql)
    assert_payloads_match_columns(result_df)
