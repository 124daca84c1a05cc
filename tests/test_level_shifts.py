"""Performance tests for level shift detection. All readings are synthetic."""

from unittest.mock import patch

import numpy as np
import pytest

from lotpulse.operators import level_shifts
from lotpulse.operators.steps import FITS, LevelSeries
from lotpulse.plans.reuse import checkpointed
from lotpulse.session import temporary_settings
from tests.building import reading, readings
from tests.comparing import to_tuples


@pytest.fixture
def noisy_course():
    """Return a one-day series with hundreds of random jumps, irregular gaps and one true step at minute 700."""
    rng = np.random.default_rng(1)
    minutes = np.union1d(rng.choice(1440, 1100, replace=False), [700])
    levels = 0.2 + 0.5 * (minutes >= 700) + rng.normal(0, 0.06, len(minutes))
    return LevelSeries(
        minutes, levels, rng.normal(0, 0.001, (len(minutes), 3)).cumsum(axis=0)
    )


def test_candidate_step_fits_are_vectorized(noisy_course):
    with (
        patch.object(np.linalg, "inv", wraps=np.linalg.inv) as inv_spy,
        patch.object(np.linalg, "solve", wraps=np.linalg.solve) as solve_spy,
    ):
        [step] = noisy_course.steps(0.09, 5.0)
    assert step.minute == 700 and step.size == pytest.approx(0.5, abs=0.05)
    assert inv_spy.call_count + solve_spy.call_count <= 6 * len(FITS)


@pytest.mark.parametrize("reach", FITS)
def test_batched_fits_match_individual_fits(noisy_course, reach):
    indices = np.array(
        [1, 4, 17, 500, len(noisy_course.minutes) - 4, len(noisy_course.minutes) - 1]
    )
    batched_fits, _ = noisy_course._fit(indices, reach, 0.06)
    individual_fits = np.hstack(
        [noisy_course._fit(index, reach, 0.06)[0] for index in indices[:, None]]
    )
    assert np.isnan(batched_fits[0]).tolist() == [
        True,
        False,
        False,
        False,
        False,
        True,
    ]
    assert batched_fits == pytest.approx(individual_fits, nan_ok=True)


def test_slot_change_uses_median_of_minute_levels(spark, catalog):
    low, high = (
        catalog.where("sensor_type = 'light'").select("range_min", "range_max").first()
    )
    normalized_points = [
        (0, 0.1),
        (10, 0.9),
        (13, 0.2),
        (19, 0.3),
        (20, 0.5),
        (20.5, 0.7),
        (29, 0.8),
        (40, 0),
    ]
    rows = [
        reading(low + x * (high - low), minute, sensor_type="light")
        for minute, x in normalized_points
    ]
    slots_df = level_shifts._aggregate_levels_by_slot(
        readings(spark, rows), catalog
    ).orderBy("slot")
    changes = [change for (change,) in to_tuples(slots_df.select("change"))]
    assert changes == pytest.approx([None, 0.2, 0.4, None])


def test_level_shift_detection_uses_at_most_six_shuffles(
    spark, catalog, monkeypatch, capsys
):
    def explain_and_checkpoint(df):
        df.explain()
        return checkpointed(df)

    monkeypatch.setattr(level_shifts, "checkpointed", explain_and_checkpoint)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        level_shifts.detect_level_shifts(
            readings(spark, [reading(20.0)]), catalog
        ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") <= 6
