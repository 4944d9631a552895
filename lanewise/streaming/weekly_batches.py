"""Streaming driver for the report service, as an alternative to polling the feed."""

from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, isnull, lit, when

from lanewise.functions.times import monday_of
from lanewise.operators.prepare import parse_times, with_channel
from lanewise.periods import WEEK, Period
from lanewise.schemas import TYPED_DELIVERY_SCHEMA
from lanewise.service.maintenance import slide_history
from lanewise.service.weekly import ReportService
from lanewise.session import run_concurrently
from lanewise.storage.versioned import Version, VersionedTable

# Partition value for rows with a missing or unparseable receipt time. These rows are moved on to the quarantine.
_UNDATED_PARTITION = "undated"


class WeeklyBatches:
    """Buffers feed rows by posting week and runs the service once per completed week.

    How far the history window slides depends on batch boundaries, so micro-batches must not determine them. Rows
    are buffered in an inbox table until their week is sealed, either by a row from a later week or by
    :meth:`seal_weeks_ended_by`. Late-arriving rows from a sealed week are assigned to the first open week.

    The open week can be processed provisionally. Its rows stay in the inbox, and when more arrive, its history
    update is rolled back and recomputed from all of the week's rows, and its reports are corrected.
    """

    def __init__(self, service: ReportService, posted_from: datetime):
        self.quarantine = VersionedTable(
            service.location / "quarantine",
            f"{TYPED_DELIVERY_SCHEMA}, posted_at timestamp_ntz",
        )
        self._inbox = VersionedTable(service.location / "inbox", TYPED_DELIVERY_SCHEMA)
        self._service = service
        self._posted = Period(start=posted_from)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Ingest a micro-batch into the inbox, quarantine rows with no valid receipt time, and process sealed weeks."""
        parsed_df = parse_times(
            with_channel(batch_df.filter(self._posted.holds("posted_at")))
        )
        if not self._inbox.has(label):
            inbox = self._inbox.version()
            week = greatest(
                monday_of("posted_at"),
                lit(_get_first_open_week(inbox).isoformat()).cast("date"),
            )
            routed_df = parsed_df.withColumn(
                "week",
                when(isnull("date_receipt"), _UNDATED_PARTITION).otherwise(
                    week.cast("string")
                ),
            )
            staged = self._inbox.stage(routed_df, partition_by="week")
            undated = [
                folder for folder in staged if folder.endswith(f"={_UNDATED_PARTITION}")
            ]
            self.quarantine.append(
                VersionedTable(self._inbox.location, self.quarantine.schema).read(
                    undated
                ),
                label,
            )
            pending = _get_inbox_folders(inbox) + [
                folder for folder in staged if folder not in undated
            ]
            self._record(
                inbox, pending, max(map(_week, pending), default=date.min), label
            )
        self._run_sealed_weeks()

    def seal_weeks_ended_by(self, watermark: datetime) -> None:
        """Declare that all rows posted before ``watermark`` have arrived, and process the weeks this completes."""
        inbox = self._inbox.version()
        week_ends = [
            _week(folder) + WEEK
            for folder in _get_inbox_folders(inbox)
            if _week(folder) <= watermark.date() - WEEK
        ]
        if week_ends:
            self._record(inbox, inbox.folders, max(week_ends))
        self._run_sealed_weeks()

    def run_open_week(self) -> None:
        """Update the history and publish provisional reports for the open week, using the rows received so far."""
        inbox = self._inbox.version()
        for week in {_week(folder) for folder in _get_inbox_folders(inbox)}:
            self._service.history.take_in_seed()
            self._publish(week, self._slide(inbox, week))

    def _run_sealed_weeks(self) -> None:
        """Process the sealed weeks in order.

        Each week's reports read their own history revision, so publishing can overlap with the next week's update.
        """
        inbox = self._inbox.version()
        spark = self._service.location.spark
        finish_tasks = []
        for week in sorted(
            {
                _week(folder)
                for folder in _get_inbox_folders(inbox)
                if _week(folder) < _get_first_open_week(inbox)
            }
        ):
            *_, revision = run_concurrently(
                spark, *finish_tasks, partial(self._slide, inbox, week)
            )
            finish_tasks = [partial(self._finish, week, revision)]
        run_concurrently(spark, *finish_tasks)

    def _slide(self, inbox: Version, week: date) -> str:
        """Apply a week's folders to the history and return the revision label, which encodes the folder range added.

        A provisional update is kept if a history repair depends on it; the remaining folders are then applied
        as a separate update.
        """
        history = self._service.history
        prefix = f"week-{week}-"
        folders = [folder for folder in inbox.folders if _week(folder) == week]
        start_index = 0
        if previous_label := history.latest_label(prefix):
            start_index, applied_count = map(
                int, previous_label.removeprefix(prefix).split("-")
            )
            if applied_count == len(folders):
                return previous_label
            if not history.undo(previous_label):
                start_index = applied_count
        return slide_history(
            history,
            self._inbox.read(folders[start_index:]),
            f"{prefix}{start_index}-{len(folders)}",
        ).label

    def _publish(self, week: date, revision: str) -> None:
        self._service.publish(revision, datetime.combine(week + WEEK, time.min))

    def _finish(self, week: date, revision: str) -> None:
        """Publish a sealed week's reports, and remove the week from the inbox only after that succeeds."""
        self._publish(week, revision)
        inbox = self._inbox.version()
        self._record(
            inbox,
            [folder for folder in inbox.folders if _week(folder) != week],
            week + WEEK,
        )

    def _record(
        self,
        inbox: Version | None,
        pending: list[str],
        first_open: date,
        label: str | None = None,
    ) -> Version:
        metadata = {
            "first_open": max(first_open, _get_first_open_week(inbox)).isoformat()
        }
        return self._inbox.commit(inbox, pending, label, metadata)


def _get_inbox_folders(inbox: Version | None) -> list[str]:
    return inbox.folders if inbox else []


def _get_first_open_week(inbox: Version | None) -> date:
    return date.fromisoformat(inbox.notes["first_open"]) if inbox else date.min


def _week(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])
