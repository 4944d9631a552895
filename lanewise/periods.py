"""Receipt time intervals. All timestamps in this package are timezone-naive with second precision."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import col

from lanewise.functions.times import time_literal

SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def today_midnight(timezone: str | None = None) -> datetime:
    """Return the start of today in ``timezone``, defaulting to the system time zone."""
    today = datetime.now(ZoneInfo(timezone)).date() if timezone else date.today()
    return datetime.combine(today, time.min)


def to_epoch_millis(timestamp: datetime, timezone: str) -> int:
    """Convert ``timestamp``, interpreted as local time in ``timezone``, to Unix epoch milliseconds."""
    return int(timestamp.replace(tzinfo=ZoneInfo(timezone)).timestamp()) * 1000


def moved(timestamp: datetime | None, offset: timedelta) -> datetime | None:
    """Add ``offset``, clamping on overflow because source systems use the min and max dates as sentinels."""
    if timestamp is None:
        return None
    try:
        return timestamp + offset
    except OverflowError:
        return datetime.max if offset > timedelta() else datetime.min


def weekly_date_range(start: datetime, end: datetime) -> list[datetime]:
    """Return timestamps at weekly intervals from ``start`` through ``end``."""
    return [start + WEEK * week for week in range((end - start) // WEEK + 1)]


def format_file_timestamp(timestamp: datetime) -> str:
    """Format ``timestamp`` as a filename-safe string that sorts chronologically."""
    return timestamp.isoformat(timespec="seconds").replace("-", "").replace(":", "")


@dataclass(frozen=True)
class Period:
    """An interval from ``start`` to ``end``, inclusive. ``None`` means unbounded; it is empty if ``start > end``."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def before(cls, end: datetime, start: datetime | None = None) -> Period:
        """Create a period from ``start`` (inclusive) to ``end`` (exclusive)."""
        if end == datetime.min:
            return cls(datetime.max, datetime.min)
        return cls(start, end - SECOND)

    def shifted(self, offset: timedelta) -> Period:
        """Return a copy with both bounds shifted by ``offset``."""
        return Period(moved(self.start, offset), moved(self.end, offset))

    def covers(self, start: datetime, end: datetime) -> bool:
        """Return whether this period fully contains the interval ``[start, end]``."""
        return (self.start or datetime.min) <= start and end <= (
            self.end or datetime.max
        )

    def overlaps(self, start: datetime, end: datetime) -> bool:
        """Return whether this period overlaps the interval ``[start, end]``."""
        return max(start, self.start or datetime.min) <= min(
            end, self.end or datetime.max
        )

    def holds(self, column: str) -> Column:
        """Build a predicate that checks whether a timestamp column is within the period. Nulls evaluate to false."""
        return self._between(col(column), time_literal)

    def may_hold_text(self, column: str) -> Column:
        """Build the :meth:`holds` predicate for an unparsed string column, so it can be pushed down to the file scan.

        Valid timestamp strings sort chronologically, so the filter is exact for them. Malformed values may pass.
        """
        return self._between(col(column), datetime.isoformat)

    def _between(self, value: Column, to_literal) -> Column:
        condition = value.isNotNull()
        if self.start:
            condition &= value >= to_literal(self.start)
        if self.end:
            condition &= value <= to_literal(self.end)
        return condition
