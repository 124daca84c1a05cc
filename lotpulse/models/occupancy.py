"""Forecast each section's occupancy."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.functions.times import HOUR, QUARTER_HOUR, add_duration, time_range_window
from lotpulse.functions.values import clamp
from lotpulse.operators.monitor import filter_readings
from lotpulse.operators.readings import aggregate_section_cells
from lotpulse.plans.reuse import checkpointed
from lotpulse.schemas import SECTION_KEY

# Windows whose means are compared with the current value, as (oldest, newest) quarter hours ago.
_LOOKBACK_WINDOWS = ((1, 1), (3, 2), (7, 4), (15, 8), (27, 16), (96, 0))
_RIDGE_PENALTY = 0.005

# Labels with a standard deviation below this are effectively constant, which the solver rejects.
_MIN_SPREAD = 1e-6

# Predictions are shrunk toward "no change". With this many examples, the two are weighted equally.
_SHRINKAGE_PRIOR_COUNT = 400


def occupancy_forecast(
    readings: DataFrame,
    catalog: DataFrame,
    train_until: datetime,
    horizon: timedelta = HOUR,
) -> DataFrame:
    """Forecast each section's quarter-hourly occupancy from the data available `horizon` earlier.

    A ridge regression predicts the change in occupancy from the differences between the current
    value and the section's rolling means, capturing both momentum and mean reversion. It uses no
    time-of-day features, so it generalizes to unseen hours. It is trained only on target slots that
    start before `train_until`.

    Each observed slot yields a row for the slot `horizon` later, with a null `actual` if that slot
    has no data.
    """

    def mean_between(start: timedelta, end: timedelta) -> Column:
        return F.avg("mean").over(
            time_range_window(SECTION_KEY, "slot_start", start, end)
        )

    deltas = (
        F.zeroifnull(
            F.col("mean") - mean_between(-oldest * QUARTER_HOUR, -newest * QUARTER_HOUR)
        )
        for oldest, newest in _LOOKBACK_WINDOWS
    )
    examples = checkpointed(
        aggregate_section_cells(filter_readings(readings, "occupancy"), catalog).select(
            *SECTION_KEY,
            add_duration("slot_start", horizon).alias("slot_start"),
            F.col("mean").alias("known_value"),
            mean_between(horizon, horizon).alias("actual"),
            array_to_vector(F.array(*deltas)).alias("features"),
        )
    )
    training = (
        examples.where(F.col("slot_start") < F.lit(train_until))
        .dropna(subset="actual")
        .withColumn("label", F.col("actual") - F.col("known_value"))
    )
    n_train, label_stddev = training.agg(
        F.count("*"), F.zeroifnull(F.stddev_pop("label"))
    ).first()
    if label_stddev > _MIN_SPREAD:
        regression = LinearRegression(
            fitIntercept=False, regParam=_RIDGE_PENALTY, solver="normal"
        )
        scored = regression.fit(training).transform(examples)
    else:
        scored = examples.withColumn("prediction", F.lit(0.0))
    change = F.col("prediction") * n_train / (n_train + _SHRINKAGE_PRIOR_COUNT)
    predicted = clamp(F.col("known_value") + change, 0.0, 1.0)
    return scored.withColumn("predicted", predicted).drop("features", "prediction")
