"""Lagged correlations between sensor types within a section."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.functions.times import MINUTE, add_duration
from lotpulse.operators.readings import aggregate_section_cells
from lotpulse.plans.reuse import checkpointed
from lotpulse.schemas import SECTION_KEY

# A series whose range is below this is treated as constant, so its correlation is null.
_MIN_VALUE_RANGE = 1e-9


def type_correlations(
    readings: DataFrame,
    catalog: DataFrame,
    lags_in_minutes: Sequence[int] = (0, 15, 30),
    min_pairs: int = 10,
) -> DataFrame:
    """Compute the Pearson correlation of quarter-hour means per lot, sensor type pair and lag.

    Means are joined on section and slot, with at most one row per registered type for each join key
    and lag. The pairs are partially aggregated before the next shuffle.
    """
    cells = checkpointed(aggregate_section_cells(readings, catalog))
    shifted_slots = (
        F.struct(
            F.lit(lag).alias("lag_minutes"),
            add_duration("slot_start", lag * MINUTE).alias("slot_start"),
        )
        for lag in lags_in_minutes
    )
    leading = cells.select(
        *SECTION_KEY,
        F.col("sensor_type").alias("type_a"),
        F.col("mean").alias("a"),
        F.inline(F.array(*shifted_slots)),
    )
    lagging = cells.withColumnsRenamed({"sensor_type": "type_b", "mean": "b"})

    def has_variation(column: str) -> Column:
        return F.max(column) - F.min(column) >= _MIN_VALUE_RANGE

    # The built-in `corr` fails on a constant column in ANSI mode.
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        leading.join(lagging, [*SECTION_KEY, "slot_start"])
        .where(F.col("type_a") != F.col("type_b"))
        .groupBy("parking_lot", "type_a", "type_b", "lag_minutes")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(has_variation("a") & has_variation("b"), pearson).alias(
                "correlation"
            ),
        )
        .where(F.col("pair_count") >= min_pairs)
    )
