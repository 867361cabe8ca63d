"""ISO 8601 timestamp parsing and bucketing into UTC days, hours and slots (tumbling windows)."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timezone,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    octet_length,
    overlay,
    pmod,
    regexp_extract,
    substring,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
HOURS_PER_WEEK = 168

_LOCAL_TIME = r"(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?|(?=\s*\z))"
_ISO_TIME = rf"^\s*({_LOCAL_TIME})(?:Z|([+-]\d\d(?::?\d\d)?))?\s*\z"


def parse_time(text: Column) -> Column:
    """Parse an ISO date or datetime into a timestamp, or null if invalid. The time zone defaults to UTC.

    A plain cast accepts `2024` and `12:30`, rejects an offset directly after the minutes, and applies the session
    time zone, so the input is normalized to a full timestamp first. Regex matching and time zone parsing cost
    several times as much as the cast, so input in the standard format skips them where possible.
    """
    local_time, offset = (regexp_extract(text, _ISO_TIME, group) for group in (1, 2))
    normalized = concat(
        overlay(lit("0000-00-00T00:00:00"), local_time, 1), lit("UTC"), offset
    )
    utc_text = when(current_timezone().isin("UTC", "Etc/UTC"), text).otherwise(
        concat(text, lit("Z"))
    )
    return (
        when(_has_standard_format(text), utc_text)
        .otherwise(normalized)
        .try_cast("timestamp")
    )


def _has_standard_format(text: Column) -> Column:
    """Of the texts that a cast accepts, only those like `2024-03-07T22:42:00.000` pass."""
    return (
        (octet_length(text) == 23)
        & text.endswith(".000")
        & (text >= "1")
        & (substring(text, 5, 1) == "-")
    )


def as_utc(timestamp: datetime | str) -> datetime:
    """Convert a datetime or ISO string to a UTC datetime, treating naive values as UTC."""
    parsed = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def slot_number(time: Column | str, slot_seconds: int) -> Column:
    """Return the index of the slot containing `time`, counting slots of `slot_seconds` from the Unix epoch."""
    return floor(unix_seconds(time) / slot_seconds)


def slot_start(time: Column | str, slot_seconds: int) -> Column:
    """Truncate `time` to the start of its slot of length `slot_seconds`."""
    return timestamp_seconds(slot_number(time, slot_seconds) * slot_seconds)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(slot_number(time, DAY).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(time), "month")


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(slot_number(time, HOUR), 24).cast("int")


def utc_hour_of_week(time: Column | str) -> Column:
    """Return whole hours since Monday 00:00 UTC (0 to 167), adjusting for the Unix epoch falling on a Thursday."""
    return pmod(slot_number(time, HOUR) + 3 * 24, HOURS_PER_WEEK).cast("int")


def utc_clock(time: Column | str) -> Column:
    """Format the UTC time of day as `HH:mm`."""
    minute = pmod(slot_number(time, MINUTE), 60)
    return concat(
        lpad(utc_hour(time).cast("string"), 2, "0"),
        lit(":"),
        lpad(minute.cast("string"), 2, "0"),
    )
