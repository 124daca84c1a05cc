"""Run Spark's iterative solvers to convergence."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

# Spark's solvers require an iteration limit. Reaching this one is treated as a failure to converge.
MAX_ITERATIONS = 10_000


def fit_to_convergence(
    estimator: Estimator, training: DataFrame, get_iterations: Callable[[Any], int]
) -> Model:
    """Fit until the estimator's tolerance is met, or raise `ArithmeticError` if it doesn't converge.

    `get_iterations` extracts the iteration count from the model's summary.
    """
    model = estimator.setMaxIter(MAX_ITERATIONS).fit(training)
    if get_iterations(model.summary) >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"{estimator} did not converge in {MAX_ITERATIONS} iterations"
        )
    return model
