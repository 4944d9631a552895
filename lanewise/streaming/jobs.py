"""Streaming jobs. Each processes all available data from its landing folders in ``data_dir`` and returns its result.

State and checkpoints are stored in ``out_dir``. Rerunning a job with the same ``out_dir`` resumes from its last
checkpoint. ``files_per_batch`` limits the size of each micro-batch.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators.prepare import (
    to_raw_deliveries,
    parse_times,
    with_channel,
    filter_usable_deliveries,
    with_published_names,
)
from lanewise.operators.ranges import PromiseLookup
from lanewise.periods import Period
from lanewise.rules import CHART_CONSUMERS, RANGE_CONSUMERS
from lanewise.schemas import LANE_COLUMNS, LANE_CHANNEL_COLUMNS
from lanewise.service.weekly import ReportService
from lanewise.sinks.targets import build_folder_targets
from lanewise.sources.tables import (
    read_raw_history,
    read_ranges,
    read_table,
    stream_table,
)
from lanewise.storage.scratch import resolve_workspace
from lanewise.streaming.lane_monitors import (
    LaneWindows,
    SmoothedLeadTimes,
    aggregate_weekly_windows,
)
from lanewise.streaming.live_ranges import LateAlerts, LiveRanges
from lanewise.streaming.order_matching import OrderMatching, union_orders_and_receipts
from lanewise.streaming.page_ingest import PageIngest
from lanewise.streaming.receiving_sessions import ReceivingSessions
from lanewise.streaming.runner import run_available_now
from lanewise.streaming.weekly_batches import WeeklyBatches


def stream_history_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    posted_from: datetime,
    landed_until: datetime | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Advance the rolling history and publish both reports for each week of postings, then return the history.

    The last week is processed with the data available and reprocessed if more arrives, which corrects its reports.
    To process only complete weeks and avoid corrections, set ``landed_until`` to the cutoff for complete postings.
    """
    workspace = resolve_workspace(spark, out_dir)
    service = ReportService(
        workspace,
        seed=read_raw_history(spark, data_dir),
        range_targets=build_folder_targets(workspace, RANGE_CONSUMERS),
        chart_targets=build_folder_targets(workspace, CHART_CONSUMERS),
    )
    consumer = WeeklyBatches(service, posted_from)
    run_available_now(
        stream_table(spark, data_dir, "feed_deliveries", files_per_batch),
        consumer,
        workspace,
    )
    if landed_until:
        consumer.seal_weeks_ended_by(landed_until)
    else:
        consumer.run_open_week()
    return to_raw_deliveries(service.history.read())


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each raw feed page's records exactly once, quarantine invalid pages, and return each page's status."""
    workspace = resolve_workspace(spark, out_dir)
    consumer = PageIngest(workspace, read_table(spark, data_dir, "feed_requests"))
    run_available_now(
        stream_table(spark, data_dir, "feed_responses", files_per_batch),
        consumer,
        workspace,
    )
    return consumer.statuses.read()


def stream_delivery_ranges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update delivery ranges between weekly reports as receipts enter and leave the lookback window."""
    workspace = resolve_workspace(spark, out_dir)
    consumer = LiveRanges(workspace)
    run_available_now(
        _read_pruned_feed_stream(spark, data_dir, files_per_batch), consumer, workspace
    )
    return with_published_names(consumer.table.read())


def stream_late_delivery_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    report_date: datetime,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit an alert for each receipt since ``report_date`` that exceeded the lead time promised in that report."""
    workspace = resolve_workspace(spark, out_dir)
    consumer = LateAlerts(
        workspace, PromiseLookup(read_ranges(spark, data_dir, report_date)), report_date
    )
    run_available_now(
        _read_pruned_feed_stream(spark, data_dir, files_per_batch), consumer, workspace
    )
    return consumer.table.read()


def stream_lane_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    weeks: int = 4,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor each lane's volume and lead time over sliding windows of receipt time."""
    workspace = resolve_workspace(spark, out_dir)
    consumer = LaneWindows(workspace)
    run_available_now(
        aggregate_weekly_windows(
            _read_usable_stream(spark, data_dir, files_per_batch), weeks
        ),
        consumer,
        workspace,
    )
    return consumer.table.read()


def stream_smoothed_lead_times(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    half_life_days: float = 14.0,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a mean lead time per lane, using exponential decay instead of a fixed window cutoff."""
    workspace = resolve_workspace(spark, out_dir)
    consumer = SmoothedLeadTimes(workspace, half_life_days)
    run_available_now(
        _read_usable_stream(spark, data_dir, files_per_batch).select(
            *LANE_CHANNEL_COLUMNS, "date_receipt", "lead"
        ),
        consumer,
        workspace,
    )
    return consumer.table.read()


def stream_order_matching(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    received_from: datetime,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match open order lines with incoming receipts, and return each line's receipt status and lead time."""
    workspace = resolve_workspace(spark, out_dir)
    orders_df, feed_df = (
        stream_table(spark, data_dir, name, files_per_batch)
        for name in ("open_orders", "feed_deliveries")
    )
    consumer = OrderMatching(workspace)
    combined_df = union_orders_and_receipts(
        parse_times(orders_df),
        parse_times(with_channel(feed_df)),
        Period(start=received_from),
    )
    run_available_now(combined_df, consumer, workspace)
    return consumer.statuses()


def stream_receiving_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gap: timedelta = timedelta(minutes=30),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each warehouse's receipts to show when and for how long its docks are busy."""
    workspace = resolve_workspace(spark, out_dir)
    consumer = ReceivingSessions(workspace, gap)
    feed_df = stream_table(spark, data_dir, "feed_deliveries", files_per_batch)
    run_available_now(
        parse_times(feed_df.select(*LANE_COLUMNS, "date_receipt")), consumer, workspace
    )
    return consumer.table.read()


def _read_pruned_feed_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the feed without unused columns, since column pruning inside a micro-batch is not pushed to the source."""
    feed_df = stream_table(spark, data_dir, "feed_deliveries", files_per_batch)
    return feed_df.drop("warehouse_id", "fabricator_id", "item_id", "item_charac_id")


def _read_usable_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    feed_df = stream_table(spark, data_dir, "feed_deliveries", files_per_batch)
    return filter_usable_deliveries(parse_times(with_channel(feed_df)))
