"""Threshold checks for rows that have a `value` and their rule's `direction`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotpulse.functions.values import is_finite

CRITICAL = "critical"
WARNING = "warning"


def normalize_direction(value: Column | str) -> Column:
    """Negate a value or threshold when direction is `low`, so that greater is always more severe.

    Applying this twice returns the original value.
    """
    return F.when(F.col("direction") == "low", F.negative(value)).otherwise(
        F.positive(value)
    )


def breaches_threshold(threshold: Column | str) -> Column:
    """True if the value is at or beyond the threshold in the rule's direction."""
    return normalize_direction("value") >= normalize_direction(threshold)


def classify_severity(
    warning: Column | str = WARNING, critical: Column | str = CRITICAL
) -> Column:
    """Return `critical`, `warning` or null, checking critical first. Non-finite values get null."""
    severity = F.when(breaches_threshold(critical), CRITICAL).when(
        breaches_threshold(warning), WARNING
    )
    return F.when(is_finite(), severity)


def is_critical() -> Column:
    """True for a row whose `severity` is critical."""
    return F.col("severity") == CRITICAL


def is_warning() -> Column:
    """True for a row whose `severity` is a warning."""
    return F.col("severity") == WARNING
