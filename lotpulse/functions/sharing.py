"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluated_once(rows: DataFrame, *columns: str) -> DataFrame:
    """Add an optimization barrier so that downstream filters don't recompute `columns`.

    Predicate pushdown inlines a regular column's expression into every filter that references it.
    The optimizer can't do that with the output of a generator.
    """
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*other_columns, F.stack(F.lit(1), *columns).alias(*columns))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
