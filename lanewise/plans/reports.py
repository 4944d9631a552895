"""Jobs that build, store, update and publish the range and chart reports."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from lanewise.operators import prepare
from lanewise.operators.chart import CHART_REPORT_SCHEMA, chart_report
from lanewise.operators.ranges import (
    RANGE_REPORT_SCHEMA,
    TRACKED_RANGES_SCHEMA,
    build_range_report,
    get_lookback_period,
    compute_recent_ranges,
    upsert_ranges,
)
from lanewise.operators.screening import (
    has_malformed_time,
    find_malformed_supplier_rows,
    find_malformed_times,
)
from lanewise.periods import WEEK, Period, format_file_timestamp
from lanewise.rules import LOOKBACK_DAYS, RANGE_CONSUMERS
from lanewise.service.chart_summary import ChartSummary
from lanewise.service.maintenance import refresh_history
from lanewise.service.weekly import chart_release_name, range_release_name
from lanewise.sinks.files import DOCUMENT_SIZE
from lanewise.sinks.publisher import ReleaseStore, PublicationError, Publisher
from lanewise.sinks.quarantine import quarantining, raise_if_malformed
from lanewise.sinks.targets import (
    OfflineTarget,
    build_folder_targets,
    read_published_records,
)
from lanewise.sources.feed import read_feed
from lanewise.sources.tables import read_history, read_raw_history, read_ranges
from lanewise.storage.history import HistoryStore
from lanewise.storage.scratch import resolve_workspace
from lanewise.storage.versioned import VersionedTable, save_table

log = logging.getLogger(__name__)


def delivery_ranges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    report_date: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    document_size: int | None = DOCUMENT_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Estimate lead-time ranges ("from N to M days") per lane, channel and offer from recent receipts.

    These are the delivery times shown to customers. The report is stored as a table and as JSON documents.
    Rows with malformed timestamps are quarantined or, if ``strict``, fail the job.
    """
    out = resolve_workspace(spark, out_dir)
    release_name = range_release_name(report_date)
    recent_history = read_history(
        spark, data_dir, get_lookback_period(report_date, lookback_days)
    )
    release_store = ReleaseStore(
        out / "delivery_ranges", RANGE_REPORT_SCHEMA, document_size
    )
    with quarantining(find_malformed_times(read_history(spark, data_dir)), out, strict):
        release_store.issue(
            release_name, build_range_report(recent_history, report_date, lookback_days)
        )
    return release_store.read(release_name)


def chart_statistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    report_date: datetime,
    zone: str = "UTC",
    document_size: int | None = DOCUMENT_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Compute three ordered lead-time statistics per lane from the full history, for the supplier charts.

    The report is stored as a table and as JSON documents. Supplier rows with malformed timestamps or warehouse
    codes are quarantined or, if ``strict``, fail the job.
    """
    out = resolve_workspace(spark, out_dir)
    release_name = chart_release_name(report_date)
    history = read_history(spark, data_dir)
    release_store = ReleaseStore(
        out / "chart_statistics", CHART_REPORT_SCHEMA, document_size
    )
    with quarantining(find_malformed_supplier_rows(history), out, strict):
        release_store.issue(release_name, chart_report(history, report_date, zone))
    return release_store.read(release_name)


def lead_time_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write a fact table of deliveries that took at least a day, with parsed timestamps, offer and lead time.

    Rows with malformed timestamps are split out for quarantine in the same pass. If ``strict``, timestamps are
    validated first, and malformed rows fail the job before anything is written.
    """
    out = resolve_workspace(spark, out_dir)
    history = read_history(spark, data_dir)
    if strict:
        raise_if_malformed(find_malformed_times(history))
    table = VersionedTable(out / "lead_time_facts", prepare.LEAD_TIME_FACTS_SCHEMA)
    facts = prepare.lead_time_facts(
        history, when(has_malformed_time(), struct(*history.columns)).alias("fault")
    )
    is_valid = isnull("fault")
    folders, staged_rows = table.stage_where(
        facts.filter((col("delivery") > 0) | ~is_valid), is_valid
    )
    with quarantining(find_malformed_times(staged_rows.select("fault.*")), out):
        return table.read(table.commit(table.version(), folders).folders)


def ranges_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    report_date: datetime,
) -> DataFrame:
    """Upsert this week's ranges into the stored table, so that consumers can load changes incrementally.

    If no ranges are stored yet, the table is initialised from the report as of one week earlier. Inserted and
    updated rows are also written to the ``changes`` table.
    """
    out = resolve_workspace(spark, out_dir)
    table = VersionedTable(out / "ranges", TRACKED_RANGES_SCHEMA)

    def merge_ranges(as_of: datetime, receipt_period: Period) -> None:
        ranges = compute_recent_ranges(
            read_history(spark, data_dir, receipt_period), as_of
        )
        table.replace(
            upsert_ranges(table.read(), ranges, as_of), format_file_timestamp(as_of)
        )

    if table.version() is None:
        last_week = report_date - WEEK
        merge_ranges(
            last_week, Period.before(last_week, get_lookback_period(last_week).start)
        )
    merge_ranges(report_date, get_lookback_period(report_date))
    merged = prepare.with_published_names(table.read())
    save_table(
        merged.filter(col("change").isin("inserted", "updated")), out / "changes"
    )
    return merged


def incremental_chart_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    report_date: datetime,
    feed_url: str | None = None,
) -> DataFrame:
    """Update the chart statistics incrementally, using only the rows added and removed by one history refresh.

    The first run stores the history in ``out_dir`` and aggregates it. Later runs read only the changed folders.
    """
    out = resolve_workspace(spark, out_dir)
    history = HistoryStore(out, read_raw_history(spark, data_dir))
    summary = ChartSummary(out / "chart_summary")
    history.take_in_seed()
    summary.follow(history, history.latest_label())
    refresh = refresh_history(
        history, read_feed(spark, data_dir, feed_url), report_date
    )
    revision = refresh.label if refresh.added_rows else history.latest_label()
    summary.follow(history, revision)
    return summary.report(revision, report_date)


def publish_with_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    report_date: datetime,
    targets: Sequence[str] = RANGE_CONSUMERS,
    offline_at_first: Sequence[str] = RANGE_CONSUMERS[-1:],
    document_size: int | None = DOCUMENT_SIZE,
) -> DataFrame:
    """Publish the range report, resuming after a simulated partial outage, and return every target's records.

    The first attempt writes only to the online targets, then fails. The retry sends the missing documents to the
    remaining targets. A ``document_size`` of ``None`` sends the report as a single document.
    """
    out = resolve_workspace(spark, out_dir)
    release_name = range_release_name(report_date)
    report = prepare.with_published_names(read_ranges(spark, data_dir, report_date))
    folder_targets = build_folder_targets(out, targets)
    targets_during_outage = [
        OfflineTarget(target.name) if target.name in offline_at_first else target
        for target in folder_targets
    ]
    release_store = ReleaseStore(out / "ranges", RANGE_REPORT_SCHEMA, document_size)
    try:
        Publisher(release_store, targets_during_outage).publish(release_name, report)
    except PublicationError as error:
        log.warning("%s. Trying again.", error)
        Publisher(release_store, folder_targets).publish(release_name, report)
    return read_published_records(folder_targets, release_name, RANGE_REPORT_SCHEMA)
