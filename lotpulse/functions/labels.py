"""Display labels for values, locations, times and alarms. A label is null if any input is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotpulse.functions.times import format_utc_timestamp
from lotpulse.functions.values import is_finite

# At or above this magnitude, all significant digits of a double are before the decimal point.
_LARGE_NUMBER_THRESHOLD = 1e16


def format_decimal(value: Column, decimals: int = 2) -> Column:
    """Format a finite number with fixed decimals, without thousands separators or negative zero.

    Rounds half away from zero, using the shortest decimal representation rather than the binary
    value, so 2.675 gives `2.68`.
    """
    rounded = value.try_cast(f"decimal(38, {decimals})").cast("string")
    zero_fraction = F.lit("." + "0" * decimals if decimals else "")
    return F.when(F.abs(value) < _LARGE_NUMBER_THRESHOLD, rounded).when(
        is_finite(value), F.concat(_format_large_number(value), zero_fraction)
    )


def format_value_label(value: Column, unit: Column, decimals: int = 2) -> Column:
    """Format a value with its unit, e.g. `12.30 cm`."""
    return F.concat(format_decimal(value, decimals), F.lit(" "), unit)


def format_location_label(location: Column) -> Column:
    """Format a location, e.g. `A, Floor 1, Section B`."""
    return F.concat(
        location["parking_lot"],
        F.lit(", Floor "),
        location["floor"],
        F.lit(", Section "),
        location["section"],
    )


def format_time_labels(time: Column | str) -> list[Column]:
    """Return the `date_time_label` and `time_label` columns, in UTC and 24-hour format."""
    text = format_utc_timestamp(time)
    return [
        text.alias("date_time_label"),
        F.substring_index(text, " ", -1).alias("time_label"),
    ]


def format_alarm_title(severity: Column, message: Column) -> Column:
    """Format an alarm title, e.g. `CRITICAL: Ventilate the deck now`."""
    return F.concat(F.upper(severity), F.lit(": "), message)


def format_proximity_message(value: Column, location: Column) -> Column:
    """Format the message for an outgoing proximity alert."""
    return F.concat(
        F.lit("CRITICAL ALERT: Distance to next car is "),
        format_decimal(value),
        F.lit("cm at "),
        format_location_label(location),
    )


def _format_large_number(value: Column) -> Column:
    """Format with the fewest digits that round-trip, then zero-pad. Java may print extra digits."""
    candidates = [
        F.format_string(f"%.{digits - 1}e", F.abs(value)) for digits in (15, 16, 17)
    ]
    lossless = (
        F.when(candidate.cast("double") == F.abs(value), candidate)
        for candidate in candidates
    )
    parts = F.split(F.coalesce(*lossless, candidates[-1]), "e")
    digits = F.rpad(F.replace(parts[0], F.lit(".")), parts[1].cast("int") + 1, "0")
    return F.concat(F.when(value < 0, "-").otherwise(""), digits)
