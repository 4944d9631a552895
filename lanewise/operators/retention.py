"""Sliding-window retention for the history: the next period to fetch and the rows that expire with each batch."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lanewise.functions.times import truncate_to_month
from lanewise.operators.prepare import parse_times
from lanewise.periods import DAY, Period, moved
from lanewise.rules import SUPPLIER


@dataclass(frozen=True)
class ReceiptStats:
    """Row count and earliest and latest valid receipt timestamps for a set of deliveries.

    ``parts`` holds the component stats. When computed from deliveries, there is one per receipt month, including null.
    """

    rows: int = 0
    first: datetime | None = None
    last: datetime | None = None
    parts: tuple[ReceiptStats, ...] = field(default=(), compare=False, repr=False)

    @staticmethod
    def aggregates() -> list[Column]:
        """Return the aggregate expressions for ``rows``, ``first`` and ``last`` over typed deliveries."""
        return [count("*"), F.min("date_receipt"), F.max("date_receipt")]

    @classmethod
    def of(cls, deliveries: DataFrame) -> ReceiptStats:
        """Compute stats for typed deliveries."""
        return cls.spanning(
            cls(*metrics) for metrics in _collect_monthly_stats(deliveries)
        )

    @classmethod
    def of_text(cls, deliveries: DataFrame) -> ReceiptStats:
        """Compute stats for deliveries with unparsed timestamps, reading only the receipt column."""
        return cls.of(parse_times(deliveries.select("date_receipt")))

    @classmethod
    def spanning(cls, partial_stats: Iterable[ReceiptStats]) -> ReceiptStats:
        """Merge the stats of several sets of deliveries."""
        partial_stats = list(partial_stats)
        return cls(
            sum(stats.rows for stats in partial_stats),
            min((stats.first for stats in partial_stats if stats.first), default=None),
            max((stats.last for stats in partial_stats if stats.last), default=None),
            tuple(partial_stats),
        )

    def to_json(self) -> list:
        """Return the stats as a JSON-serializable list."""
        return [
            self.rows,
            *[
                timestamp and timestamp.isoformat()
                for timestamp in (self.first, self.last)
            ],
        ]

    @classmethod
    def from_json(cls, values: list) -> ReceiptStats:
        """Deserialize the output of :meth:`to_json`."""
        row_count, *timestamps = values
        return cls(
            row_count,
            *[
                iso_string and datetime.fromisoformat(iso_string)
                for iso_string in timestamps
            ],
        )


def get_next_fetch_period(
    last_receipt: datetime | None, report_date: datetime, step: timedelta = DAY
) -> Period:
    """Return the period to fetch from the feed: from one ``step`` after the latest stored receipt to the report date.

    The default one-day step skips any receipts within that day. A one-second step avoids this gap.
    """
    return Period(moved(last_receipt, step), report_date)


@dataclass(frozen=True)
class RetentionShift:
    """The retention window shift for a batch: the start advances by as many whole days as the batch moves the end.

    The shift uses the absolute difference, so a batch that ends before the history does also expires rows,
    unless ``forward_only`` is set.
    """

    history: ReceiptStats
    batch: ReceiptStats
    supplier_rows: int
    forward_only: bool

    @classmethod
    def plan(
        cls, history_stats: ReceiptStats, batch: DataFrame, forward_only: bool = False
    ) -> RetentionShift:
        """Compute the shift for a batch of typed deliveries relative to the history."""
        supplier_count = count_if(col("is_from_supplier") == SUPPLIER)
        monthly_stats = _collect_monthly_stats(batch, supplier_count)
        batch_stats = ReceiptStats.spanning(
            ReceiptStats(*metrics) for *metrics, _ in monthly_stats
        )
        return cls(
            history_stats,
            batch_stats,
            sum(supplier_rows for *_, supplier_rows in monthly_stats),
            forward_only,
        )

    @property
    def is_new_data(self) -> bool:
        """Whether the batch has any rows. If not, the history is unchanged and no report is needed."""
        return self.batch.rows > 0

    @property
    def shift_days(self) -> int | None:
        """Whole days between the latest history and batch receipts, or ``None`` if either is missing."""
        if self.history.last is None or self.batch.last is None:
            return None
        delta = self.batch.last - self.history.last
        return max(delta // DAY, 0) if self.forward_only else abs(delta) // DAY

    @property
    def cutoff(self) -> datetime | None:
        """The retention cutoff. History rows received before it, or with no valid receipt timestamp, are dropped."""
        return (
            None
            if self.shift_days is None
            else moved(self.history.first, DAY * self.shift_days)
        )

    def apply(self, history: DataFrame, batch: DataFrame) -> DataFrame:
        """Apply the cutoff to the typed history and append the whole batch. Duplicates may be valid, so are kept."""
        if not self.is_new_data:
            return history
        return history.filter(
            Period(start=self.cutoff).holds("date_receipt")
        ).unionByName(batch)


def _collect_monthly_stats(
    deliveries: DataFrame, *extra_aggregates: Column
) -> list[list]:
    """Collect the :class:`ReceiptStats` aggregates, followed by ``extra_aggregates``, for each receipt month."""
    monthly_stats = deliveries.groupBy(truncate_to_month("date_receipt")).agg(
        *ReceiptStats.aggregates(), *extra_aggregates
    )
    return [metrics for _, *metrics in monthly_stats.collect()]
