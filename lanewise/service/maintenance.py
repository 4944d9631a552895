"""Operations that update a stored history from the feed.

Each commits a single atomic revision, so any failure, including a failed fetch, leaves the store unchanged.
Each can be retried without duplicating rows.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from lanewise.operators.copies import surplus
from lanewise.operators.prepare import to_raw_deliveries, parse_times
from lanewise.operators.retention import (
    ReceiptStats,
    RetentionShift,
    get_next_fetch_period,
)
from lanewise.periods import (
    DAY,
    SECOND,
    WEEK,
    Period,
    to_epoch_millis,
    format_file_timestamp,
)
from lanewise.sources.database import HistoryDatabase
from lanewise.sources.feed import Feed, fetch_batch
from lanewise.sources.sqlite import SqliteHistory
from lanewise.storage.history import HistoryStore

log = logging.getLogger(__name__)

# ``load_id`` prefixes for rows written by a refresh, a merge of late-arriving rows or a reload.
REFRESH = "refresh"
LATE_ROWS = "late-rows"
RELOAD = "reload"

# Called with the history, the period to be retained and the new batch. Raises to abort the update.
BatchValidator = Callable[[DataFrame, Period, DataFrame], None]


@dataclass(frozen=True)
class RefreshResult:
    """Result of one history refresh. Period bounds are ISO strings, or ``None`` if unbounded."""

    label: str
    period_start: str | None
    period_end: str | None
    supplier_rows: int
    transfer_rows: int
    rows_before: int

    @property
    def added_rows(self) -> int:
        """The number of rows in the batch. Zero means nothing was written."""
        return self.supplier_rows + self.transfer_rows

    @classmethod
    def recorded(cls, store: HistoryStore, label: str) -> RefreshResult | None:
        """Return the result committed under ``label``, if any."""
        outcome = store.outcome(label)
        return cls(**outcome) if outcome else None

    @classmethod
    def latest(cls, store: HistoryStore) -> RefreshResult | None:
        """Return the result of the latest committed report-date refresh, if any."""
        label = store.latest_label(REFRESH)
        return cls.recorded(store, label) if label else None


def slide_history(
    store: HistoryStore,
    batch: DataFrame,
    label: str,
    period: Period = Period(),
    forward_only: bool = False,
    screen: BatchValidator | None = None,
) -> RefreshResult:
    """Append a batch of typed deliveries and advance the retention window to match. Idempotent per ``label``."""
    if existing_result := RefreshResult.recorded(store, label):
        return existing_result
    plan = RetentionShift.plan(store.extent(), batch, forward_only)
    start, end = (bound and bound.isoformat() for bound in (period.start, period.end))
    transfer_rows = plan.batch.rows - plan.supplier_rows
    result = RefreshResult(
        label, start, end, plan.supplier_rows, transfer_rows, plan.history.rows
    )
    if not plan.is_new_data:
        log.info("%s: no new data", label)
        return result
    if screen:
        screen(store.read(), Period(start=plan.cutoff), batch)
    expired_period = plan.cutoff and Period.before(plan.cutoff)
    store.revise(
        label,
        add=batch,
        add_extent=plan.batch,
        drop=expired_period,
        drop_undated=True,
        outcome=asdict(result),
    )
    log.info(
        "%s: added %d rows and dropped those received before %s",
        label,
        result.added_rows,
        plan.cutoff,
    )
    return result


def refresh_history(
    store: HistoryStore,
    feed: Feed,
    report_date: datetime,
    step: timedelta = DAY,
    screen: BatchValidator | None = None,
) -> RefreshResult:
    """Load deliveries received and posted since the latest stored receipt, and advance the retention window.

    Idempotent per report date. A negative ``step`` refetches the end of the history and adds only the missing
    rows, which picks up those posted too late for the previous run.
    """
    label = _refresh_label(report_date)
    if existing_result := RefreshResult.recorded(store, label):
        return existing_result
    period = get_next_fetch_period(store.extent().last, report_date, step)
    batch = fetch_batch(feed, period, posted_by=report_date)
    if has_overlap := step < SECOND:
        batch = surplus(batch, store.read(period))
    return slide_history(
        store, batch, label, period, forward_only=has_overlap, screen=screen
    )


def backfill_history(
    store: HistoryStore,
    feed: Feed,
    report_date: datetime,
    shift: timedelta = WEEK,
    step: timedelta = DAY,
) -> RefreshResult:
    """Refresh the history with both period bounds offset by ``shift`` and no filter on posting time."""
    label = f"backfill-{format_file_timestamp(report_date)}-by-{shift // SECOND}s"
    if existing_result := RefreshResult.recorded(store, label):
        return existing_result
    period = get_next_fetch_period(store.extent().last, report_date, step).shifted(
        shift
    )
    return slide_history(store, fetch_batch(feed, period), label, period)


def bootstrap_history(
    store: HistoryStore,
    feed: Feed,
    start: datetime,
    report_date: datetime,
    screen: BatchValidator | None = None,
) -> None:
    """Run the initial load from the feed. No-op if a complete history already exists.

    The load is recorded as the refresh for ``report_date``, so a service run for that date proceeds to publishing.
    """
    if not store.exists():
        period = Period(start, report_date)
        batch = fetch_batch(feed, period, posted_by=report_date)
        slide_history(store, batch, _refresh_label(report_date), period, screen=screen)


def merge_late_rows(store: HistoryStore, feed: Feed, period: Period) -> int:
    """Append the period's feed rows missing from the history (multiset difference) and return their count."""
    candidates = fetch_batch(feed, period).filter(period.holds("date_receipt"))
    feed_stats = ReceiptStats.of(candidates)
    if not feed_stats.rows:
        return 0
    missing = surplus(candidates, store.read(Period(feed_stats.first, feed_stats.last)))
    missing_count = missing.count()
    if missing_count:
        store.revise(f"{LATE_ROWS}-{uuid.uuid4().hex}", add=missing)
    return missing_count


def reload_period(store: HistoryStore, feed: Feed, period: Period) -> bool:
    """Overwrite a period with the feed's current rows to pick up cancellations and corrections.

    An empty response is more likely a gap in the feed than a period without deliveries, so it is ignored.
    Returns whether the period was overwritten.
    """
    batch = fetch_batch(feed, period).filter(period.holds("date_receipt"))
    if batch.isEmpty():
        return False
    store.revise(f"{RELOAD}-{uuid.uuid4().hex}", add=batch, drop=period)
    return True


def refresh_database(
    database: HistoryDatabase | SqliteHistory, feed: Feed, report_date: datetime
) -> None:
    """Run the equivalent of :func:`refresh_history` on a history stored in a database table."""
    load_number = to_epoch_millis(report_date, "UTC")
    if database.load_number() == load_number:
        return
    history_stats = ReceiptStats.of_text(database.read(["date_receipt"]))
    batch = fetch_batch(
        feed,
        get_next_fetch_period(history_stats.last, report_date),
        posted_by=report_date,
    )
    plan = RetentionShift.plan(history_stats, batch)
    if plan.is_new_data:
        database.replace(
            to_raw_deliveries(plan.apply(parse_times(database.read()), batch)),
            load_number,
        )


def _refresh_label(report_date: datetime) -> str:
    return f"{REFRESH}-{format_file_timestamp(report_date)}"
