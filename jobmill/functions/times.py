"""Date and time helpers that use UTC regardless of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    timestamp_micros,
    translate,
    unix_date,
    unix_micros,
    when,
)

from jobmill.functions.text import or_default, anchor_pattern

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Capture groups: date, hours and minutes, seconds, UTC offset.
_ISO_8601 = anchor_pattern(
    r"(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:[.,]\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?"
)


def floor_div(micros: Column, unit: int) -> Column:
    """Perform integer floor division without converting to floating point."""
    return call_function("div", micros - pmod(micros, lit(unit)), lit(unit))


def timestamp_literal(time: datetime) -> Column:
    """Convert a datetime to a timestamp literal, treating naive datetimes as UTC."""
    return lit(time if time.tzinfo else time.replace(tzinfo=UTC))


def utc_day(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_micros(time), MICROS_PER_DAY).cast("int"))


def start_of_day(day: Column) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return timestamp_micros(unix_date(day).cast("bigint") * MICROS_PER_DAY)


def in_date_range(
    time: Column, first_day: date | None, last_day: date | None
) -> Column:
    """Check that a timestamp is in an inclusive UTC date range (``None`` is unbounded). Supports predicate pushdown."""

    def utc_midnight(day: date) -> Column:
        return lit(datetime(day.year, day.month, day.day, tzinfo=UTC))

    start_filter = time >= utc_midnight(first_day) if first_day else lit(True)
    return (
        start_filter & (time < utc_midnight(last_day + timedelta(days=1)))
        if last_day
        else start_filter
    )


def utc_hour(time: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_micros(
        floor_div(unix_micros(time), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def days_between(start: Column, end: Column) -> Column:
    """Return the number of full 24-hour periods from ``start`` to ``end``."""
    return floor_div(unix_micros(end) - unix_micros(start), MICROS_PER_DAY).cast("int")


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset. Return null if invalid."""
    day, hour_minute, seconds, offset = (
        regexp_extract(text, _ISO_8601, group) for group in range(1, 5)
    )
    seconds = or_default(translate(seconds, ",", "."), ":00")
    normalized = concat(
        day,
        lit("T"),
        or_default(hour_minute, "00:00"),
        seconds,
        or_default(offset, "Z"),
    )
    return when(day != "", normalized.try_cast("timestamp"))
