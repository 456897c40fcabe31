"""Helpers for timezone-naive timestamps. None depend on the session time zone."""

from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_sub,
    format_string,
    hour,
    lit,
    regexp_replace,
    timestamp_add,
    weekday,
    when,
)

from sunsieve.functions.numbers import divide_half_up, integer_divide
from sunsieve.functions.text import trim

NO_CADENCE = "N/A"

_YEAR = r"(?<year>(?!0000)\d{4})"
_MONTH = r"(?<month>0?[1-9]|1[0-2])"
_DAY = r"(?<day>\d{1,2})"
_HOUR_MINUTE = r"(?:[01]?\d|2[0-3]):[0-5]\d"
_LOGGER_TIME_PATTERN = rf"(?<clock>{_HOUR_MINUTE}(?::[0-5]\d(?:\.\d{{1,6}})?)?)"
_FORM_FORMAT = rf"{_DAY}/{_MONTH}/{_YEAR} (?<clock>{_HOUR_MINUTE}(?::[0-5]\d)?)"
_ISO_REPLACEMENT = "${year}-${month}-${day} ${clock}"

# Timestamp formats written by data loggers, in tie-breaking order.
LOGGER_FORMATS = {
    "iso": rf"{_YEAR}-\d\d-\d\d[ T]{_LOGGER_TIME_PATTERN}",
    "month_first": f"{_MONTH}/{_DAY}/{_YEAR} {_LOGGER_TIME_PATTERN}",
    "day_first": f"{_DAY}/{_MONTH}/{_YEAR} {_LOGGER_TIME_PATTERN}",
}


def _parse_timestamp(text: Column, pattern: str) -> Column:
    anchored_pattern = rf"^\s*{pattern}\s*\z"
    iso = (
        regexp_replace(text, anchored_pattern, _ISO_REPLACEMENT)
        if "/" in pattern
        else text
    )
    return when(text.rlike(anchored_pattern), iso.try_cast("timestamp_ntz"))


def parse_logger_timestamp(cell: Column, ts_format: str) -> Column:
    """Parse a cell as a timestamp in one of ``LOGGER_FORMATS``, returning null if invalid."""
    return _parse_timestamp(cell, LOGGER_FORMATS[ts_format])


def form_time(day: Column, clock: Column | None = None) -> Column:
    """Parse a day-first timestamp from one or two form fields, returning null if invalid."""
    if clock is None:
        return _parse_timestamp(day, _FORM_FORMAT)
    both_present = (trim(day) != "") & (trim(clock) != "")
    return when(
        both_present,
        _parse_timestamp(concat(trim(day), lit(" "), trim(clock)), _FORM_FORMAT),
    )


def moment(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, discarding any time zone."""
    return lit(value.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def midnight(value: datetime) -> datetime:
    """Return the start of the day containing ``value``."""
    return datetime.combine(value.date(), time.min)


def is_on_day(ts: Column, as_of: datetime) -> Column:
    """Check whether ``ts`` is on the ``as_of`` date, using a range for Parquet filter pushdown."""
    start = midnight(as_of)
    return (ts >= moment(start)) & (ts < moment(start + timedelta(days=1)))


def day_start(ts: Column) -> Column:
    """Truncate ``ts`` to the day."""
    return ts.cast("date").cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """Truncate ``ts`` to the hour."""
    return timestamp_add("HOUR", hour(ts), day_start(ts))


def week_start(ts: Column) -> Column:
    """Return the Monday on or before ``ts``."""
    day = ts.cast("date")
    return date_sub(day, weekday(day))


def time_of_day(ts: Column) -> Column:
    """Return the interval since midnight, which can be compared with a ``timedelta``."""
    return ts - day_start(ts)


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return integer_divide(end - start, lit(timedelta(microseconds=1)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to a later ``end``, rounded half up."""
    return divide_half_up(micros_between(start, end), 1_000_000)


def cadence_label(seconds: Column) -> Column:
    """Format a sampling interval as seconds (``30s``) or, from 60s up, rounded minutes (``2m``)."""
    return (
        when(seconds >= 60, format_string("%dm", divide_half_up(seconds, 60)))
        .when(seconds.isNotNull(), format_string("%ds", seconds))
        .otherwise(NO_CADENCE)
    )
