"""Parsing, formatting and arithmetic for timestamps without a time zone (``timestamp_ntz``).

``date_format``, ``date_trunc`` and ``timestampdiff`` convert these values through the session time zone and give wrong
results near DST transitions. Casts and plain subtraction do not, so this module uses those instead.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    month,
    octet_length,
    regexp_replace,
    replace,
    substring,
    trim,
    trunc,
    when,
    year,
)

from lanewise.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

# Record timestamp format: 2024-06-30T17:05:00. Period bound format: 30.06.2024 17:05:00 or 30.06.2024 7:05:00.
_EARLIEST_RECORD_TIME = "0001-01-01T00:00:00"
_LOOSE_RECORD_TIME = r"\A(?!0000)\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\dZ?\z"
_PERIOD_BOUND = r"\A(\d\d)\.(\d\d)\.(?!0000)(\d\d\d\d) (\d\d?:\d\d:\d\d)\z"


def time_literal(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal; plain ``F.lit`` would interpret it in the system time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def parse_time(text: ColumnOrName) -> Column:
    """Parse a record timestamp; null unless the text is a valid timestamp in the exact record format.

    The cast validates digits and dates but also accepts short fields, padding, fractional seconds and time zones.
    Checking the length and four bytes rejects those much more cheaply than a regex, and every job runs this check.
    """
    text = as_column(text)
    raw_bytes = text.cast("binary")
    matches_format = (
        (octet_length(text) == len(_EARLIEST_RECORD_TIME))
        & (text >= _EARLIEST_RECORD_TIME)
        & (raw_bytes.substr(5, 1) == b"-")
        & (raw_bytes.substr(11, 1) == b"T")
        & (raw_bytes.substr(17, 1) == b":")
        & raw_bytes.substr(19, 1).between(b"0", b"9")
    )
    return when(matches_format, text.try_cast("timestamp_ntz"))


def format_time(time: ColumnOrName) -> Column:
    """Format a timestamp in the record format; the inverse of :func:`parse_time`."""
    return replace(as_column(time).cast("string"), lit(" "), lit("T"))


def parse_period_bound(text: ColumnOrName) -> Column:
    """Parse a day-first timestamp from a feed request; null unless the text is a valid timestamp in that format."""
    text = as_column(text)
    year_first = regexp_replace(text, _PERIOD_BOUND, "$3-$2-$1 $4")
    return when(text.rlike(_PERIOD_BOUND), year_first.try_cast("timestamp_ntz"))


def parse_time_lenient(text: ColumnOrName) -> Column:
    """Parse like :func:`parse_time`, but allow padding, day-first dates, a space instead of ``T`` or a trailing ``Z``.

    Date-only values return null, since assuming an hour could shift a lead time by a day.
    """
    text = trim(as_column(text))
    return when(
        text.rlike(_LOOSE_RECORD_TIME), text.try_cast("timestamp_ntz")
    ).otherwise(parse_period_bound(text))


def format_period_bound(time: ColumnOrName) -> Column:
    """Format a timestamp in the day-first format used in feed requests."""
    return regexp_replace(
        as_column(time).cast("string"),
        r"\A(\d+)-(\d\d)-(\d\d) ([\d:]{8}).*",
        "$3.$2.$1 $4",
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("long")


def microseconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((as_column(end) - as_column(start)).cast("decimal(19,6)") * 1_000_000).cast(
        "long"
    )


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def seconds_to_whole_days(seconds: ColumnOrName) -> Column:
    """Convert elapsed seconds to days, rounding down: 12 hours spanning midnight is 0 days, and -1 hour is -1."""
    return floor(as_column(seconds) / SECONDS_PER_DAY)


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed days from ``start`` to ``end``, rounded down as in :func:`seconds_to_whole_days`."""
    return seconds_to_whole_days(seconds_between(start, end))


def truncate_to_day(time: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(time).cast("date")


def monday_of(time: ColumnOrName) -> Column:
    """Return the Monday that starts the timestamp's week."""
    return trunc(truncate_to_day(time), "week")


def truncate_to_month(time: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(time), "month")


def month_index(time: ColumnOrName) -> Column:
    """Return a sequential month number (``year * 12 + month``); 0 for a null timestamp."""
    return coalesce(
        year(truncate_to_day(time)) * 12 + month(truncate_to_day(time)), lit(0)
    )


def format_year_month(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``, e.g. ``2024-06``."""
    return substring(truncate_to_day(time).cast("string"), 1, len("yyyy-MM"))
