"""Estimate a section's wait time from its other sensor measurements."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpulse.functions.values import clamp, all_not_null
from lotpulse.operators.readings import pivot_section_means
from lotpulse.plans.reuse import checkpointed
from lotpulse.schemas import SECTION_KEY

FEATURE_COLUMNS = ("occupancy", "cars_per_sqm", "avg_speed")
MAX_WAIT_MINUTES = 30.0

# Just enough regularization to keep the fit solvable when features are collinear.
_RIDGE_PENALTY = 1e-6


def wait_time_model(
    readings: DataFrame, catalog: DataFrame, train_until: datetime
) -> DataFrame:
    """Return `actual` and `predicted` wait times for each section and quarter hour with all features.

    The model is a linear regression trained on slots that start before `train_until` and have a
    measured wait time. If there are no such slots, `predicted` is null.
    """
    examples = checkpointed(
        pivot_section_means(readings, catalog, [*FEATURE_COLUMNS, "wait_time"])
        .where(all_not_null(*FEATURE_COLUMNS))
        .select(
            *SECTION_KEY,
            "slot_start",
            F.col("wait_time").alias("actual"),
            array_to_vector(F.array(*FEATURE_COLUMNS)).alias("features"),
        )
    )
    training = examples.where(
        all_not_null("actual") & (F.col("slot_start") < F.lit(train_until))
    )
    if training.isEmpty():
        scored = examples.withColumn("prediction", F.lit(None).cast("double"))
    else:
        regression = LinearRegression(
            labelCol="actual", regParam=_RIDGE_PENALTY, solver="normal"
        )
        scored = regression.fit(training).transform(examples)
    predicted = clamp(F.col("prediction"), 0.0, MAX_WAIT_MINUTES)
    return scored.withColumn("predicted", predicted).drop("features", "prediction")
