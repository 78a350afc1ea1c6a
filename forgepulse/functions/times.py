"""UTC date and time arithmetic.

All values are derived from epoch seconds, so results do not depend on the session time zone or
the system locale.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# An ISO-8601 timestamp: date, time with optional seconds and fraction, then `Z` or an offset.
ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def parse_created_at(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, returning null if it is invalid or has no time zone."""
    seconds_pos = len("YYYY-MM-DDThh:mm") + 1
    padded = F.overlay(text, F.lit(":00"), seconds_pos, 0)
    normalized = F.when(text.substr(seconds_pos, 1) == ":", text).otherwise(padded)
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the timestamp's bucket index, for epoch-aligned buckets of length `seconds`."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def hour_of_day(timestamp: Column | str) -> Column:
    return F.pmod(period_number(timestamp, HOUR), F.lit(24)).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(period_number(timestamp, HOUR) * HOUR)


def at_hour(day: Column | str, hour: Column) -> Column:
    """Return the timestamp at the start of the given hour on a UTC date."""
    return F.timestamp_seconds(
        F.unix_date(day).cast("bigint") * DAY + hour.cast("bigint") * HOUR
    )


def weekday_name(day: Column | str) -> Column:
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(day))


def event_day(timestamp: Column | str) -> Column:
    """Return the UTC date as a string, such as `2015-01-02`."""
    return utc_date(timestamp).cast("string")


def event_weekday(timestamp: Column | str) -> Column:
    """Return the full English name of the UTC weekday, such as `Friday`."""
    return weekday_name(utc_date(timestamp))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds. Adding an interval would be affected by DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds elapsed from `start` to `end`."""
    elapsed_micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function("div", elapsed_micros, F.lit(MICROS_PER_SECOND))


def midnight(day: dt.date) -> dt.datetime:
    """Return midnight UTC on the given date, for comparison with timestamp columns."""
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)
