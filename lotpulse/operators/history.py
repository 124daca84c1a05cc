"""Queries over the stored history of window aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from operator import ge, le, lt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpulse.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    floor_to_period,
    utc_date,
)
from lotpulse.functions.values import is_finite
from lotpulse.plans.ordered import build_ordered_groups
from lotpulse.schemas import WINDOW_KEY, WINDOW_VALUE_COLUMNS

WRITE_ORDER = ("written_at", "write_id")


def filter_stored_windows(
    aggregates: DataFrame,
    sensor_type: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Filter to windows of `sensor_type` that start in `[start, end)`. Each filter is optional.

    The predicates are pushed down to the data source. A table partitioned by `window_date` is also
    filtered on that column to enable partition pruning.
    """
    if sensor_type is not None:
        aggregates = aggregates.where(F.col("sensor_type") == sensor_type)
    for bound, time_op, date_op in ((start, ge, ge), (end, lt, le)):
        if bound is None:
            continue
        aggregates = aggregates.where(time_op(F.col("window_start"), F.lit(bound)))
        if "window_date" in aggregates.columns:
            aggregates = aggregates.where(
                date_op(F.col("window_date"), utc_date(F.lit(bound)))
            )
    return aggregates


def hourly_history(
    aggregates: DataFrame,
    sensor_type: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Roll up stored windows into an hourly window count, mean, min and max per sensor type.

    Reading counts aren't stored, so windows are weighted equally. Only finite values are
    aggregated, but every window is counted, so an outage shows up as a lower `window_count`.
    """
    agg_specs = zip(WINDOW_VALUE_COLUMNS, (F.avg, F.min, F.max))
    agg_exprs = (
        func(F.when(is_finite(name), F.col(name))).alias(name)
        for name, func in agg_specs
    )
    return (
        filter_stored_windows(aggregates, sensor_type, start, end)
        .groupBy(
            "sensor_type", floor_to_period("window_start", HOUR).alias("hour_start")
        )
        .agg(F.count("*").alias("window_count"), *agg_exprs)
    )


def aggregate_history(
    aggregates: DataFrame, sensor_type: str, start: datetime, end: datetime
) -> DataFrame:
    """Return one type's windows that start in `[start, end)`, with `point_number` in time order."""
    windows = filter_stored_windows(aggregates, sensor_type, start, end)
    points = (
        build_ordered_groups(windows, ["sensor_type"], ["window_start", "window_end"])
        .ranked()
        .rows
    )
    point_number = F.col("rank").cast("int").alias("point_number")
    return points.select(*WINDOW_KEY, *WINDOW_VALUE_COLUMNS, point_number)


def find_aggregate_gaps(aggregates: DataFrame) -> DataFrame:
    """Find the time gaps between each sensor type's stored windows.

    `all_types_down` distinguishes a job outage from one type not reporting. A type's gap is bounded
    by its own windows, so no window overlaps it if and only if it is also a gap across all types.
    """
    windows = aggregates.where(F.col("window_end") > F.col("window_start"))
    outages = _find_window_gaps(windows, []).withColumn("all_types_down", F.lit(True))
    return (
        _find_window_gaps(windows, ["sensor_type"])
        .join(outages, ["gap_start", "gap_end"], "left")
        .select(
            "sensor_type",
            "gap_start",
            "gap_end",
            (micros_between("gap_start", "gap_end") / to_micros(MINUTE)).alias(
                "gap_minutes"
            ),
            F.col("all_types_down").isNotNull().alias("all_types_down"),
        )
    )


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write per window. All values come from that write, including nulls."""
    latest = F.max_by(F.struct(*WINDOW_VALUE_COLUMNS), F.struct(*WRITE_ORDER))
    return (
        writes.groupBy(*WINDOW_KEY)
        .agg(latest.alias("latest"))
        .select(*WINDOW_KEY, "latest.*")
    )


def build_backfill_report(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Return `stored` with `computed` upserted, plus each window's `action` and `previous_avg`."""
    before = stored.select(*WINDOW_KEY, F.struct(*WINDOW_VALUE_COLUMNS).alias("before"))
    after = computed.select(*WINDOW_KEY, F.struct(*WINDOW_VALUE_COLUMNS).alias("after"))
    action = (
        F.when(F.col("after").isNull(), "kept")
        .when(F.col("before").isNull(), "inserted")
        .otherwise("replaced")
    )
    return before.join(after, list(WINDOW_KEY), "full").select(
        *WINDOW_KEY,
        *(
            F.coalesce("after", "before")[name].alias(name)
            for name in WINDOW_VALUE_COLUMNS
        ),
        action.alias("action"),
        F.col("before.avg_value").alias("previous_avg"),
    )


def _find_window_gaps(windows: DataFrame, keys: Sequence[str]) -> DataFrame:
    order = ["window_start", "window_end"]
    return (
        build_ordered_groups(
            windows.select(*keys, *order), keys, order, has_copies=True
        )
        .preceding(maxima={"gap_start": F.col("window_end")})
        .rows.where(F.col("window_start") > F.col("gap_start"))
        .select(*keys, "gap_start", F.col("window_start").alias("gap_end"))
    )
