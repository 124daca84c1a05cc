"""Row-level column expressions for arrays and strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotpulse.functions.sharing import bind_once


def null_to_empty(text: str | Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def int_range(start: Column, stop: Column) -> Column:
    """Return the integers in `[start, stop)`, or an empty array if `stop <= start`."""
    return F.when(stop > start, F.sequence(start, stop - 1)).otherwise(F.array())


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Doubling the stride on each pass takes O(n log n); appending one total at a time would be O(n^2).
    """

    def add_shifted(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: total + F.coalesce(F.get(totals, i - stride), F.lit(0)),
        )

    def scan(initial: Column) -> Column:
        n_passes = F.ceil(F.log2(F.size(initial) + 1))
        strides = F.transform(
            int_range(F.lit(0), n_passes), lambda i: F.pow(2, i).cast("int")
        )
        return F.aggregate(strides, initial, add_shifted)

    return bind_once(values.cast("array<bigint>"), scan)


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as (`start`, `end`, `value`) structs.

    Offsets are zero-based, in code points, and `end` is exclusive. Matches must not be empty.
    """

    def build_match(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        end_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(values, prefix_sums(end_deltas), build_match)
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval `[start, end)`."""
    return F.struct(start.alias("start"), end.alias("end"))
