"""Tests for models and detectors: holdout accuracy, data leakage and injected patterns."""

import math
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotpulse.functions.times import seconds_between
from lotpulse.models.alarm_risk import critical_alarm_risk
from lotpulse.models.anomaly_scores import MEASUREMENTS, section_anomaly_scores
from lotpulse.models.occupancy import occupancy_forecast
from lotpulse.models.usage_clusters import section_usage_clusters
from lotpulse.models.wait_time import FEATURE_COLUMNS, wait_time_model
from lotpulse.operators.catalog import join_ranges
from lotpulse.operators.incidents import rank_alarm_root_causes
from lotpulse.operators.level_shifts import detect_level_shifts
from lotpulse.queries import learning
from lotpulse.queries.learning import PREDICT_FROM
from lotpulse.queries.registry import load_sql_statements
from lotpulse.sources.tables import TableReader
from tests.building import NAN, time_at, place, reading, readings
from tests.comparing import assert_rows_equal, run_sql, to_tuples

EDGE_CASE_ROWS = [
    reading(None),
    reading(NAN, sensor_type="occupancy"),
    reading(9999.0, event_time=None),
    reading(0.5, sensor_type="occupancy", location=None, sensor_id=None),
]


def rmse(actual, predicted):
    return np.sqrt(np.mean(np.square(actual - predicted)))


def with_later_values_halved(readings_df, condition):
    should_halve = (F.col("event_time") >= F.lit(PREDICT_FROM)) & condition
    return readings_df.withColumn(
        "value", F.col("value") / F.when(should_halve, 2).otherwise(1)
    )


def test_forecast_beats_persistence_baseline_on_holdout(spark, fleet_dir):
    forecast_df = learning.occupancy_forecast(spark, fleet_dir)
    expected_sql = """
        SELECT parking_lot, floor, section, now.slot_start, known.mean, now.mean
        FROM ${cells} now JOIN ${cells} known USING (parking_lot, floor, section, sensor_type)
        WHERE sensor_type = 'occupancy' AND now.slot_start >= '2025-03-11 16:00:00Z'
            AND now.slot_start = known.slot_start + INTERVAL 1 HOUR"""
    assert_rows_equal(
        forecast_df.drop("predicted"), to_tuples(run_sql(fleet_dir, expected_sql))
    )
    pdf = forecast_df.toArrow().to_pandas()
    assert pdf.predicted.between(0, 1).all()
    assert rmse(pdf.actual, pdf.predicted) < rmse(pdf.actual, pdf.known_value)


def test_forecast_does_not_leak_future_data(spark, fleet_dir, catalog):
    def forecast_first_hour(df):
        forecast_df = occupancy_forecast(df, catalog, PREDICT_FROM)
        return forecast_df.where(F.col("slot_start") < F.lit(time_at(17 * 60))).drop(
            "actual"
        )

    readings_df = TableReader(spark, fleet_dir).readings
    assert_rows_equal(
        forecast_first_hour(with_later_values_halved(readings_df, F.lit(True))),
        to_tuples(forecast_first_hour(readings_df)),
    )


def test_wait_time_model_matches_least_squares_without_target_leakage(
    spark, fleet_dir, catalog
):
    conditions = run_sql(
        fleet_dir, load_sql_statements()["section_conditions"]
    ).to_pandas()
    conditions = conditions.dropna(subset=[*FEATURE_COLUMNS, "wait_time"]).assign(
        constant=1.0
    )
    train = conditions[conditions.slot_start < PREDICT_FROM]
    test = conditions[conditions.slot_start >= PREDICT_FROM]
    columns = [*FEATURE_COLUMNS, "constant"]
    weights, *_ = np.linalg.lstsq(train[columns], train.wait_time)

    predictions_df = learning.wait_time_model(spark, fleet_dir)
    pdf = predictions_df.toArrow().to_pandas().dropna()
    assert len(pdf) == len(test)
    least_squares_error = rmse(test.wait_time, test[columns] @ weights)
    assert rmse(pdf.actual, pdf.predicted) < 1.01 * least_squares_error

    readings_df = TableReader(spark, fleet_dir).readings
    perturbed_df = with_later_values_halved(
        readings_df, F.col("sensor_type") == "wait_time"
    )
    rerun_df = wait_time_model(perturbed_df, catalog, PREDICT_FROM)
    rerun_df = rerun_df.where(F.col("slot_start") >= F.lit(PREDICT_FROM))
    assert_rows_equal(rerun_df.drop("actual"), to_tuples(predictions_df.drop("actual")))


def test_risk_meets_auc_and_calibration_bounds_on_holdout(spark, fleet_dir):
    risks_df = learning.critical_alarm_risk(spark, fleet_dir)
    expected_sql = """
        WITH slots AS (
            SELECT
                sensor_id, sensor_type, time_bucket(INTERVAL 15 MINUTES, event_time) AS slot,
                count(*) FILTER (severity = 'critical') > 0 AS critical
            FROM ${series} WHERE direction IS NOT NULL GROUP BY ALL
        )
        SELECT sensor_id, sensor_type, slot, coalesce(next.critical, false)
        FROM slots
        LEFT JOIN (SELECT * REPLACE (slot - INTERVAL 15 MINUTES AS slot) FROM slots) next
            USING (sensor_id, sensor_type, slot)
        WHERE NOT slots.critical AND slot >= '2025-03-11 16:00:00Z'"""
    assert_rows_equal(
        risks_df.drop("risk"), to_tuples(run_sql(fleet_dir, expected_sql))
    )
    pdf = risks_df.toArrow().to_pandas()
    positive_scores = pdf.risk[pdf.went_critical]
    negative_scores = pdf.risk[~pdf.went_critical]
    assert (
        np.greater.outer(positive_scores.to_numpy(), negative_scores.to_numpy()).mean()
        >= 0.65
    )
    assert 0.5 <= pdf.risk.mean() / pdf.went_critical.mean() <= 2


def test_risk_does_not_leak_future_data(spark, fleet_dir, rules, catalog):
    def score_slot_before_cutoff(df):
        risks_df = critical_alarm_risk(df, rules, catalog, time_at(15.75 * 60))
        return risks_df.where(F.col("slot_start") == F.lit(time_at(15.75 * 60))).drop(
            "went_critical"
        )

    readings_df = TableReader(spark, fleet_dir).readings
    perturbed_df = with_later_values_halved(readings_df, F.lit(True))
    assert_rows_equal(
        score_slot_before_cutoff(perturbed_df),
        to_tuples(score_slot_before_cutoff(readings_df)),
    )


def test_models_handle_insufficient_training_data(spark, rules, catalog):
    constant_rows = [
        reading(400.0 if name == "co2_level" else 0.1, minute, sensor_type=name)
        for name, minute in product(MEASUREMENTS, range(0, 120, 15))
    ]
    readings_df = readings(spark, [*constant_rows, *EDGE_CASE_ROWS])
    assert_rows_equal(
        occupancy_forecast(readings_df, catalog, time_at())
        .select("predicted")
        .distinct(),
        [(0.1,)],
    )
    assert_rows_equal(
        wait_time_model(readings_df, catalog, time_at()).select("predicted").distinct(),
        [(None,)],
    )
    risks_df = critical_alarm_risk(readings_df, rules, catalog, time_at(60))
    assert_rows_equal(risks_df.select("risk").distinct(), [(0.0,)])
    assert_rows_equal(
        section_anomaly_scores(readings_df, catalog).select("score").distinct(),
        [(None,)],
    )
    assert section_usage_clusters(readings_df).isEmpty()


def test_models_handle_constant_training_data(spark, catalog):
    constant_rows = [
        reading(0.1, minute, sensor_type=name)
        for name, minute in product([*FEATURE_COLUMNS, "wait_time"], range(0, 240, 15))
    ]
    readings_df = readings(spark, constant_rows)
    for model in (occupancy_forecast, wait_time_model):
        assert_rows_equal(
            model(readings_df, catalog, time_at(180)).select("predicted"), [(0.1,)] * 16
        )


def test_forecast_handles_linear_occupancy_trend(spark, catalog):
    ramp = [
        reading(step / 32, 15 * step, sensor_type="occupancy") for step in range(16)
    ]
    forecast_df = occupancy_forecast(readings(spark, ramp), catalog, time_at(180))
    assert_rows_equal(
        forecast_df.select("predicted"), [(step / 32,) for step in range(16)]
    )


def make_occupancy_readings(spark, profiles):
    rows = [
        reading(
            value,
            60 * hour,
            sensor_type="occupancy",
            location=place(section=f"{index:03}"),
        )
        for index, profile in enumerate(profiles)
        for hour, value in enumerate(profile)
    ]
    return readings(spark, [*rows, *EDGE_CASE_ROWS])


def test_clustering_cost_is_near_brute_force_optimum(spark):
    profiles = np.random.default_rng(5).random((8, 24))

    def compute_centroid_distances(labels):
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in labels]
        )
        return np.linalg.norm(profiles - centroids, axis=1)

    clusters_df = section_usage_clusters(
        make_occupancy_readings(spark, profiles.tolist())
    )
    pdf = clusters_df.orderBy("section").toArrow().to_pandas()
    assert set(pdf.cluster) == {0, 1, 2, 3}
    assert pdf.centre_distance.to_numpy() == pytest.approx(
        compute_centroid_distances(pdf.cluster.to_numpy())
    )
    assignments = (np.array([0, *labels]) for labels in product(range(4), repeat=7))
    optimal_cost = min(
        np.square(compute_centroid_distances(labels)).sum() for labels in assignments
    )
    assert np.square(pdf.centre_distance).sum() <= 1.05 * optimal_cost


def test_clustering_isolates_rare_profile_in_imbalanced_data(spark):
    levels = np.repeat([0.1, 0.35, 0.6, 0.9], [200, 100, 50, 1])
    profiles = levels[:, None] + np.random.default_rng(6).uniform(
        -0.02, 0.02, (len(levels), 24)
    )
    clusters_df = section_usage_clusters(
        make_occupancy_readings(spark, profiles.tolist())
    )
    assert_rows_equal(
        clusters_df.groupBy("cluster").count().drop("cluster"),
        [(200,), (100,), (50,), (1,)],
    )


def test_clustering_groups_equal_profiles_and_imputes_missing_hours(spark):
    profiles = [[0.25] * 24, [0.25] * 18, [0.75] * 24, [0.5] * 17]
    rows = (
        section_usage_clusters(make_occupancy_readings(spark, profiles))
        .orderBy("section")
        .collect()
    )
    assert [(row.hour_count, row.centre_distance) for row in rows] == [
        (24, 0),
        (18, 0),
        (24, 0),
    ]
    assert rows[0].cluster == rows[1].cluster != rows[2].cluster


def test_detects_only_persistent_single_sensor_shifts(spark, catalog):
    rng = Random(2)
    shift_intervals = {
        "shifted": (600, math.inf),
        "excursion": (300, 400),
        "fine": (0, 0),
        "also": (0, 0),
    }
    rows = []
    for (sensor, (start, end)), minute in product(
        shift_intervals.items(), range(0, 24 * 60, 3)
    ):
        daily_cycle = 10 * math.sin(minute / 1440 * 2 * math.pi)
        shared_step = 8 * (minute >= 1000)
        value = (
            15
            + daily_cycle
            + shared_step
            + 9 * (start <= minute < end)
            + rng.gauss(0, 0.4)
        )
        rows.append(
            reading(value, minute, sensor_id=sensor, location=place(section=sensor))
        )
    rows.append(reading(9999.0, 800, sensor_id="fine", location=place(section="fine")))

    shifts_df = detect_level_shifts(readings(spark, [*rows, *EDGE_CASE_ROWS]), catalog)
    [(sensor, shifted_at, shift)] = to_tuples(
        shifts_df.select("sensor_id", "shifted_at", "shift")
    )
    assert sensor == "shifted" and time_at(585) <= shifted_at <= time_at(600)
    assert shift == pytest.approx(9, abs=1)


def test_shift_detection_ignores_surges_spikes_and_stuck_sensor_recovery(
    spark, catalog
):
    rng = Random(4)

    def sample_baseline(minute):
        return 15 + 10 * math.sin(minute / 1440 * 2 * math.pi) + rng.gauss(0, 0.4)

    def compute_surge(minute, duration):
        return 20 * math.sin(math.pi * min(max((minute - 600) / duration, 0), 1))

    signals = {
        "short surge": lambda minute: sample_baseline(minute)
        + compute_surge(minute, 40),
        "long surge": lambda minute: sample_baseline(minute)
        + compute_surge(minute, 100),
        "spike": lambda minute: sample_baseline(minute) + 20 * (minute == 600),
        "thawing": lambda minute: (
            25.0 if 360 <= minute < 900 else sample_baseline(minute)
        ),
    }
    rows = [
        reading(
            signal(minute), minute + 1440 * day, sensor_id=name, location=place(name)
        )
        for day, (name, signal) in enumerate(signals.items())
        for minute in range(0, 24 * 60, 2)
    ]
    assert_rows_equal(detect_level_shifts(readings(spark, rows), catalog), [])


@pytest.mark.parametrize("share", [0.15, 0.25])
def test_detects_injected_shifts_with_high_recall_and_precision(
    spark, fleet_dir, catalog, share
):
    readings_df = join_ranges(TableReader(spark, fleet_dir).readings, catalog)
    injected_at = F.timestamp_seconds(
        time_at(120).timestamp() + F.crc32("sensor_id") % (16 * 3600)
    )
    span = F.col("range_max") - F.col("range_min")
    step = F.when(F.col("event_time") >= injected_at, span * share).otherwise(0)
    rescaled_value = F.col("range_min") + (F.col("value") - F.col("range_min")) * (
        1 - share
    )

    shifts_df = detect_level_shifts(
        readings_df.withColumn("value", rescaled_value + step).drop(
            "range_min", "range_max"
        ),
        catalog,
    )
    is_true_positive = F.abs(seconds_between("shifted_at", injected_at)) <= 20 * 60
    true_positives, detected_count = shifts_df.agg(
        F.count_if(is_true_positive), F.count("*")
    ).first()
    sensor_count = (
        readings_df.groupBy("sensor_id").count().where("count > 100").dropna().count()
    )
    assert (
        true_positives >= 0.8 * sensor_count and true_positives >= 0.9 * detected_count
    )


def test_earliest_new_sustained_alarm_ranks_as_top_root_cause(spark, rules):
    def make_alarm_readings(section, minutes):
        return [
            reading(45.0, minute, location=place(section=section)) for minute in minutes
        ]

    rows = [
        *make_alarm_readings("chronic", range(0, 200, 5)),
        *make_alarm_readings("origin", range(117, 140)),
        *make_alarm_readings("neighbour", range(124, 140)),
        *make_alarm_readings("chatty", np.arange(130, 140, 0.05).tolist()),
        *EDGE_CASE_ROWS,
    ]
    causes_df = rank_alarm_root_causes(readings(spark, rows), rules).orderBy("position")
    assert_rows_equal(
        causes_df.select("flood_start", "flood_end").distinct(),
        [(time_at(110), time_at(140))],
    )
    sections, scores = zip(*to_tuples(causes_df.select("section", "score")))
    assert sections == ("origin", "neighbour", "chatty", "chronic")
    assert sum(scores) == pytest.approx(1)
