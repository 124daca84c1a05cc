"""Time arithmetic in UTC, with microsecond precision and independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Timestamp wire format: date, time of day, optional fractional seconds, optional time zone.
_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def add_duration(time: Column | str, duration: timedelta) -> Column:
    """Add `duration` to a timestamp. Unlike interval addition, this ignores daylight saving."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / to_micros(SECOND)


def floor_to_period(time: Column | str, period: timedelta) -> Column:
    """Round `time` down to the start of its epoch-aligned period."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(period)))
    )


def ceil_to_period(time: Column | str, period: timedelta) -> Column:
    """Round up to the first multiple of `period` at or after `time`."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros + F.pmod(-epoch_micros, F.lit(to_micros(period)))
    )


def time_range_window(
    keys: Sequence[str], time_col: str, start: timedelta, end: timedelta
) -> WindowSpec:
    """Build a per-key range window between offsets `start` and `end`; negative offsets look back.

    Intended for tables with one row per key and period, where the time span bounds the window size.
    """
    window = Window.partitionBy(*keys).orderBy(F.unix_micros(time_col))
    return window.rangeBetween(to_micros(start), to_micros(end))


def utc_date(time: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return _to_utc_timestamp_ntz(time).cast("date")


def utc_hour(time: Column | str) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return F.hour(_to_utc_timestamp_ntz(time))


def format_utc_timestamp(time: Column | str) -> Column:
    """Format as `YYYY-MM-DD HH:MM:SS` in UTC, truncating fractional seconds."""
    return _to_utc_timestamp_ntz(time).cast("string")


def format_hour_partition(time: Column | str) -> Column:
    """Format as `YYYY-MM-DD-HH` in UTC, for use as a partition directory name."""
    return F.replace(
        F.substring_index(format_utc_timestamp(time), ":", 1), F.lit(" "), F.lit("-")
    )


def format_event_time(time: Column | str) -> Column:
    """Format as `YYYY-MM-DDTHH:MM:SS.ffffff` in UTC, the format used in published messages."""
    fraction = F.pmod(F.unix_micros(time), F.lit(to_micros(SECOND))).cast("string")
    whole_seconds = F.replace(format_utc_timestamp(time), F.lit(" "), F.lit("T"))
    return F.concat(whole_seconds, F.lit("."), F.lpad(fraction, 6, "0"))


def parse_event_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no zone; null for invalid input.

    The format is validated first because Spark's cast alone also accepts bare years, padded text
    and other formats that no healthy device sends.
    """
    zoned = F.when(
        text.rlike(_LOCAL_TIME_PATTERN + r"\z"), F.concat(text, F.lit("Z"))
    ).when(text.rlike(_LOCAL_TIME_PATTERN + _ZONE_PATTERN + r"\z"), text)
    return zoned.try_cast("timestamp")


def _to_utc_timestamp_ntz(time: Column | str) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(time), epoch)
