"""Chart statistics updated incrementally from history changes, avoiding a full rescan."""

from datetime import datetime

from pyspark.sql import DataFrame

from lanewise.operators.chart import (
    CHART_SUMMARY_SCHEMA,
    chart_from_summary,
    chart_summary,
    update_summary,
)
from lanewise.storage.history import HistoryStore
from lanewise.storage.location import Location
from lanewise.storage.versioned import VersionedTable


class ChartSummary:
    """A persisted, exact histogram of supplier lead times whose size scales with lanes rather than deliveries.

    Each update is committed under a label and applied exactly once.
    """

    def __init__(self, location: Location):
        self._table = VersionedTable(location, CHART_SUMMARY_SCHEMA)

    def follow(self, history: HistoryStore, revision: str) -> None:
        """Apply all history changes up to ``revision``. Only the initial build scans the full history."""
        latest_version = self._table.version()
        if latest_version is None:
            self._table.replace(chart_summary(history.read(label=revision)), revision)
        elif not self._table.has(revision):
            added, removed = history.difference(latest_version.label, revision)
            self._table.replace(
                update_summary(self._table.read(), added, removed), revision
            )

    def report(self, label: str, report_date: datetime, zone: str = "UTC") -> DataFrame:
        """Return the chart report as of version ``label``, with a delivery count for each row."""
        return chart_from_summary(
            self._table.read(self._table.version(label).folders), report_date, zone
        )
