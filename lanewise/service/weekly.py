"""Orchestration of single service runs and of catch-up runs tracked in a ledger."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from lanewise.functions.times import format_period_bound
from lanewise.operators.chart import CHART_REPORT_SCHEMA
from lanewise.operators.ranges import (
    RANGE_REPORT_SCHEMA,
    build_range_report,
    get_lookback_period,
)
from lanewise.operators.screening import (
    VALIDATION_ERRORS_SCHEMA,
    summarize_validation_errors,
)
from lanewise.periods import DAY, Period, format_file_timestamp, today_midnight
from lanewise.service.chart_summary import ChartSummary
from lanewise.service.maintenance import (
    RefreshResult,
    bootstrap_history,
    refresh_history,
)
from lanewise.session import create_small_dataframe, run_concurrently
from lanewise.sinks.files import DOCUMENT_SIZE
from lanewise.sinks.publisher import ReleaseStore, Publisher
from lanewise.sinks.quarantine import MalformedInputError
from lanewise.sinks.targets import Target
from lanewise.sources.feed import Feed
from lanewise.storage.history import HistoryStore
from lanewise.storage.location import Location
from lanewise.storage.versioned import VersionedTable

LEDGER_SCHEMA = (
    "report_date date, period_start timestamp_ntz, period_end timestamp_ntz, supplier_rows bigint, "
    "transfer_rows bigint, removed_rows bigint, history_rows bigint, first_receipt timestamp_ntz, "
    "last_receipt timestamp_ntz, range_rows bigint, chart_rows bigint"
)


@dataclass(frozen=True)
class RunResult:
    """Metrics for one run: rows fetched, resulting history statistics and report rows published."""

    report_date: date
    period_start: datetime | None
    period_end: datetime
    supplier_rows: int
    transfer_rows: int
    removed_rows: int
    history_rows: int
    first_receipt: datetime | None
    last_receipt: datetime | None
    range_rows: int
    chart_rows: int


def range_release_name(report_date: datetime) -> str:
    """Return the release name used to store and deliver the range report for a date."""
    return f"ranges-{format_file_timestamp(report_date)}"


def chart_release_name(report_date: datetime) -> str:
    """Return the release name used to store and deliver the chart report for a date."""
    return f"chart-{format_file_timestamp(report_date)}"


class ReportService:
    """Maintains the delivery history and publishes both reports, storing all state under ``location``.

    ``seed`` is the initial history, with string timestamps, used until one is stored. ``zone`` is the time zone
    of report dates. For ``step``, see :func:`~lanewise.service.maintenance.refresh_history`.

    Rows with a malformed timestamp or supplier warehouse code are quarantined. In ``strict`` mode they abort the
    run before anything is committed or published: the service writes the values to the ``faults`` table and raises
    :class:`~lanewise.sinks.quarantine.MalformedInputError`. The run can be retried once the data is fixed.
    """

    def __init__(
        self,
        location: Location,
        *,
        seed: DataFrame | None = None,
        range_targets: Sequence[Target] = (),
        chart_targets: Sequence[Target] = (),
        document_size: int | None = DOCUMENT_SIZE,
        zone: str = "UTC",
        step: timedelta = DAY,
        strict: bool = False,
    ):
        self.location = location
        self.history = HistoryStore(location, seed)
        range_store = ReleaseStore(
            location / "ranges",
            RANGE_REPORT_SCHEMA,
            document_size,
            compressed=bool(range_targets),
        )
        chart_store = ReleaseStore(
            location / "chart",
            CHART_REPORT_SCHEMA,
            document_size,
            compressed=bool(chart_targets),
        )
        self.ranges = Publisher(range_store, range_targets)
        self.chart = Publisher(chart_store, chart_targets)
        self.faults = VersionedTable(location / "faults", VALIDATION_ERRORS_SCHEMA)
        self._chart_summary = ChartSummary(location / "chart_summary")
        self._ledger = VersionedTable(location / "ledger", LEDGER_SCHEMA)
        self._zone = zone
        self._step = step
        self._screen = self._refuse_faults if strict else None

    def bootstrap(self, feed: Feed, start: datetime, report_date: datetime) -> None:
        """Load the initial history unless one exists. A later run for the same date publishes from it."""
        bootstrap_history(self.history, feed, start, report_date, self._screen)

    def run(self, feed: Feed, report_date: datetime | None = None) -> RunResult:
        """Refresh the history and publish both reports. No new reports are created without new data.

        ``report_date`` defaults to midnight today. Every step is recorded under that date, so a rerun resumes an
        interrupted run and skips completed steps. A later run that finds no new data also resumes it, since it
        has no newer reports to publish.
        """
        report_date = report_date or today_midnight(self._zone)
        refresh = refresh_history(
            self.history, feed, report_date, self._step, self._screen
        )
        if refresh.added_rows:
            history_stats = self.history.extent(refresh.label)
            report_counts = self.publish(refresh.label, report_date)
        else:
            history_stats = self.history.extent()
            report_counts = (0, 0)
            if last_refresh := RefreshResult.latest(self.history):
                self.publish(
                    last_refresh.label, datetime.fromisoformat(last_refresh.period_end)
                )
        return RunResult(
            report_date.date(),
            refresh.period_start and datetime.fromisoformat(refresh.period_start),
            report_date,
            refresh.supplier_rows,
            refresh.transfer_rows,
            refresh.rows_before + refresh.added_rows - history_stats.rows,
            history_stats.rows,
            history_stats.first,
            history_stats.last,
            *report_counts,
        )

    def publish(self, revision: str, report_date: datetime) -> list[int]:
        """Publish both reports from a history revision and return their row counts.

        Neither scans the full history: ranges read the lookback window, and the chart is updated incrementally.
        Reports for this date that were built from a different revision are replaced.
        """

        def publish_ranges() -> int:
            recent_df = self.history.read(get_lookback_period(report_date), revision)
            return self.ranges.publish(
                range_release_name(report_date),
                build_range_report(recent_df, report_date),
                revision,
            )

        def publish_chart() -> int:
            self._chart_summary.follow(self.history, revision)
            chart_df = self._chart_summary.report(
                revision, report_date, self._zone
            ).drop("deliveries")
            return self.chart.publish(
                chart_release_name(report_date), chart_df, revision
            )

        return run_concurrently(self.location.spark, publish_ranges, publish_chart)

    def catch_up(self, feed: Feed, report_dates: Sequence[datetime]) -> None:
        """Run the report dates missing from the ledger in chronological order, recording each on completion."""
        for report_date in sorted(report_dates):
            if not self._ledger.has(format_file_timestamp(report_date)):
                entry = asdict(self.run(feed, report_date))
                self._ledger.append(
                    create_small_dataframe(self.location.spark, LEDGER_SCHEMA, [entry]),
                    format_file_timestamp(report_date),
                )

    def ledger(self) -> DataFrame:
        """Return the runs recorded by :meth:`catch_up`, with period bounds formatted as in feed requests."""
        bounds = {
            bound: format_period_bound(bound)
            for bound in ("period_start", "period_end")
        }
        return self._ledger.read().withColumns(bounds)

    def _refuse_faults(
        self, history: DataFrame, retained_period: Period, batch: DataFrame
    ) -> None:
        self.faults.replace(
            summarize_validation_errors(history, retained_period, batch)
        )
        if error_count := self.faults.read().count():
            raise MalformedInputError(
                f"The run was stopped by {error_count} malformed values; see {self.faults.location.path}"
            )
