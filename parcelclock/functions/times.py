"""Parsing, offset conversion and durations for wall-clock timestamps (``timestamp_ntz``)."""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, expr, floor, least, lit, pmod, trunc, when

from parcelclock.functions import ColumnOrName, to_column

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# Local business time: a fixed UTC offset (no DST) and the delivery hours.
LOCAL_OFFSET_MINUTES = 330
OPENING_HOUR = 8
CLOSING_HOUR = 22
NIGHT_MINUTES = 600

_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d{1,6})?\z"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits; anything else is null.

    A plain cast is too lenient: it also accepts date-only strings, padding and time zone suffixes.
    """
    text = to_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def to_local(utc: ColumnOrName, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """Convert a UTC timestamp to local business time."""
    return to_column(utc) + expr(f"INTERVAL '{offset_minutes:d}' MINUTE")


def parse_utc_as_local(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp string and convert it to local time; null if unparseable."""
    return to_local(parse_timestamp(text))


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return to_column(timestamp).cast("date")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the week containing a timestamp."""
    return trunc(day_of(timestamp), "week")


def _origin() -> Column:
    """Return a midnight epoch that precedes all data, so truncating an offset from it floors."""
    return expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def to_whole_seconds(timestamp: ColumnOrName) -> Column:
    """Return truncated seconds since ``_origin``. Avoids ``unix_timestamp``, which can round up."""
    return (to_column(timestamp) - _origin()).cast("bigint")


def to_microseconds(timestamp: ColumnOrName) -> Column:
    """Return the exact number of microseconds since ``_origin``."""
    return (exact_seconds_between(_origin(), timestamp) * 10**6).cast("bigint")


def period_number(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length time bucket containing a timestamp."""
    return floor(to_whole_seconds(timestamp) / period_seconds)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate to the hour. Unlike ``date_trunc``, this ignores the session time zone."""
    return _origin() + (to_column(timestamp) - _origin()).cast("interval hour")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference in seconds, after truncating both timestamps to the second."""
    return to_whole_seconds(end) - to_whole_seconds(start)


def exact_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference in seconds as a decimal with microsecond precision."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return signed, unrounded minutes, after truncating both timestamps to the second."""
    return seconds_between(start, end) / 60


def minutes_excluding_one_night(
    start: ColumnOrName, end: ColumnOrName, night_minutes: int = NIGHT_MINUTES
) -> Column:
    """Return the report's working minutes, or null if the duration is not positive.

    If the interval crosses midnight and exceeds ``night_minutes``, one night is subtracted,
    regardless of how many nights it spans.
    """
    elapsed = minutes_between(start, end)
    is_overnight = (day_of(end) > day_of(start)) & (elapsed > night_minutes)
    return when(elapsed > 0, elapsed - when(is_overnight, night_minutes).otherwise(0))


def working_minutes(
    start: ColumnOrName,
    end: ColumnOrName,
    open_hour: int = OPENING_HOUR,
    close_hour: int = CLOSING_HOUR,
) -> Column:
    """Return the minutes of an interval within business hours, across any number of days."""
    open_seconds = (close_hour - open_hour) * HOUR_SECONDS

    def cumulative_working_seconds(timestamp: ColumnOrName) -> Column:
        since_opening = to_whole_seconds(timestamp) - open_hour * HOUR_SECONDS
        full_days = floor(since_opening / DAY_SECONDS)
        partial_day_seconds = least(pmod(since_opening, DAY_SECONDS), lit(open_seconds))
        return full_days * open_seconds + partial_day_seconds

    return (cumulative_working_seconds(end) - cumulative_working_seconds(start)) / 60


def elapsed_minutes_for_work(
    start: ColumnOrName,
    work_minutes: ColumnOrName,
    open_hour: int = OPENING_HOUR,
    close_hour: int = CLOSING_HOUR,
) -> Column:
    """Return the wall-clock minutes from ``start`` needed to complete ``work_minutes`` (> 0)."""
    day_minutes = 24 * 60
    open_minutes = (close_hour - open_hour) * 60
    since_opening = (
        pmod(to_whole_seconds(start) - open_hour * HOUR_SECONDS, DAY_SECONDS) / 60
    )
    end_offset = least(since_opening, lit(open_minutes)) + to_column(work_minutes)
    nights = ceil(end_offset / open_minutes) - 1
    return end_offset + nights * (day_minutes - open_minutes) - since_opening
