"""Predict the probability that a sensor goes critical in the next quarter hour."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.functions.thresholds import normalize_direction, is_critical
from lotpulse.functions.times import (
    HOUR,
    QUARTER_HOUR,
    floor_to_period,
    time_range_window,
)
from lotpulse.functions.values import clamp
from lotpulse.models.fitting import fit_to_convergence
from lotpulse.operators.alarms import graded_readings
from lotpulse.operators.catalog import join_ranges
from lotpulse.operators.readings import select_series_points
from lotpulse.plans.reuse import checkpointed
from lotpulse.schemas import EVENT_ORDER, SERIES_KEY

# With so few features, iteratively reweighted least squares needs far fewer passes than a
# gradient-based solver.
_SOLVER_PARAMS = {"family": "binomial", "regParam": 1e-3, "tol": 1e-6}

# Exponential decay scale for proximity to the critical threshold, as a fraction of the type's range.
_THRESHOLD_PROXIMITY_SCALE = 0.1


def critical_alarm_risk(
    readings: DataFrame, rules: DataFrame, catalog: DataFrame, train_until: datetime
) -> DataFrame:
    """For each of a sensor's non-critical quarter hours, predict the `risk` that the next is critical.

    `went_critical` is the observed outcome. The model is a logistic regression trained on slots that
    start before `train_until`. Values are normalized by each sensor type's range, so one model
    serves all types.
    """
    examples = checkpointed(_build_examples(readings, rules, catalog))
    training = examples.where(F.col("slot_start") < F.lit(train_until))
    training = training.withColumn("label", F.col("went_critical").cast("double"))
    (base_rate,) = training.agg(F.zeroifnull(F.avg("label"))).first()
    if 0 < base_rate < 1:
        regression = GeneralizedLinearRegression(predictionCol="risk", **_SOLVER_PARAMS)
        model = fit_to_convergence(
            regression, training, lambda summary: summary.numIterations
        )
        scored = model.transform(examples)
    else:
        scored = examples.withColumn("risk", F.lit(base_rate))
    return scored.select(*SERIES_KEY, "slot_start", "went_critical", "risk")


def _build_examples(
    readings: DataFrame, rules: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build features from each slot and the preceding hour. Only the label uses future data."""
    fallback_span = F.greatest(F.abs("critical"), F.abs("warning"), F.lit(1.0))
    span = F.coalesce(F.col("range_max") - F.col("range_min"), fallback_span)
    headroom = clamp(
        (normalize_direction("critical") - normalize_direction("value")) / span,
        0.0,
        1.0,
    ).alias("headroom")
    graded = join_ranges(graded_readings(readings, rules), catalog, "left")
    slots = (
        select_series_points(graded, "severity", headroom)
        .distinct()
        .groupBy(
            *SERIES_KEY, floor_to_period("event_time", QUARTER_HOUR).alias("slot_start")
        )
        .agg(
            (F.count_if(is_critical()) > 0).alias("was_critical"),
            F.count("*").alias("readings"),
            F.count("severity").alias("warnings"),
            F.min("headroom").alias("least"),
            F.max("headroom").alias("most"),
            F.min_by("headroom", F.struct(*EVENT_ORDER)).alias("first"),
            F.max_by("headroom", F.struct(*EVENT_ORDER)).alias("last"),
        )
    )

    def any_critical_between(start: timedelta, end: timedelta) -> Column:
        window = time_range_window(SERIES_KEY, "slot_start", start, end)
        return F.bool_or("was_critical").over(window).eqNullSafe(True)

    features = F.array(
        "least",
        "last",
        F.exp(-F.col("last") / _THRESHOLD_PROXIMITY_SCALE),
        F.col("last") - F.col("first"),
        F.col("most") - F.col("least"),
        F.col("warnings") / F.col("readings"),
        F.ln("readings"),
        any_critical_between(-HOUR, -QUARTER_HOUR).cast("double"),
    )
    return (
        slots.withColumn("features", array_to_vector(features))
        .withColumn("went_critical", any_critical_between(QUARTER_HOUR, QUARTER_HOUR))
        .where(~F.col("was_critical"))
        .select(*SERIES_KEY, "slot_start", "went_critical", "features")
    )
