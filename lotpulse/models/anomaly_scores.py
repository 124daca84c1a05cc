"""Detect multivariate anomalies that thresholds on individual measurements miss."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.functions.values import all_not_null
from lotpulse.operators.readings import pivot_section_means
from lotpulse.plans.reuse import checkpointed
from lotpulse.schemas import SECTION_KEY

MEASUREMENTS = ("occupancy", "cars_per_sqm", "avg_speed", "co2_level", "wait_time")

# Chi-squared critical value at p = 0.001 with five degrees of freedom, one per measurement.
ANOMALY_THRESHOLD = 20.515

# A relative spread below this is floating-point noise, so the covariance is treated as singular.
_SINGULARITY_TOLERANCE = 1e-12


def section_anomaly_scores(
    readings: DataFrame,
    catalog: DataFrame,
    measurements: Sequence[str] = MEASUREMENTS,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Score each section's quarter hours by squared Mahalanobis distance from the fleet's mean.

    Slots missing any of the `measurements` are dropped. Scores are null if the covariance matrix is
    singular.
    """
    examples = checkpointed(
        pivot_section_means(readings, catalog, measurements).where(
            all_not_null(*measurements)
        )
    )
    score = _fit_mahalanobis_score(examples, measurements)
    scored = examples.select(*SECTION_KEY, "slot_start", score.alias("score"))
    return scored.withColumn("is_anomaly", F.col("score") > threshold)


def _fit_mahalanobis_score(examples: DataFrame, columns: Sequence[str]) -> Column:
    """Estimate mean and covariance in one aggregation, and return the score as a sum of squares.

    The correlation matrix is inverted instead of the covariance, so units don't affect precision.
    """
    null_score = F.lit(None).cast("double")
    count, means, covariance = examples.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(
            *(
                F.array(*(F.covar_samp(row, column) for column in columns))
                for row in columns
            )
        ),
    ).first()
    if count <= len(columns):
        return null_score
    stddevs = np.sqrt(np.diag(covariance))
    if (stddevs <= _SINGULARITY_TOLERANCE * np.abs(means)).any():
        return null_score
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() <= _SINGULARITY_TOLERANCE:
        return null_score

    whitening = (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
    centred = [F.col(name) - mean for name, mean in zip(columns, means)]
    return sum(
        sum(weight * column for weight, column in zip(weights, centred)) ** 2
        for weights in whitening.tolist()
    )
