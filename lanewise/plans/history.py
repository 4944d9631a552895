"""Jobs that run the report service and maintain the stored history.

State is persisted in ``out_dir``. If no history is stored there yet, ``delivery_history`` is used as the seed.
Every job can be interrupted at any point and rerun with the same ``out_dir``. The feed is read from the web
service at ``feed_url`` if given, otherwise from the ``feed_deliveries`` table.
"""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from lanewise.functions.times import format_period_bound
from lanewise.operators.chart import CHART_REPORT_SCHEMA
from lanewise.operators.prepare import to_raw_deliveries
from lanewise.operators.ranges import RANGE_REPORT_SCHEMA
from lanewise.operators.retention import (
    ReceiptStats,
    RetentionShift,
    get_next_fetch_period,
)
from lanewise.operators.screening import VALIDATION_ERRORS_SCHEMA
from lanewise.periods import DAY, WEEK, Period, today_midnight, weekly_date_range
from lanewise.rules import CHART_CONSUMERS, RANGE_CONSUMERS, SUPPLIER
from lanewise.service import maintenance
from lanewise.service.weekly import (
    ReportService,
    chart_release_name,
    range_release_name,
)
from lanewise.session import create_small_dataframe, run_concurrently
from lanewise.sinks.quarantine import MalformedInputError
from lanewise.sinks.targets import build_folder_targets, read_published_records
from lanewise.sources.feed import fetch_batch, read_feed
from lanewise.sources.tables import open_database, read_raw_history
from lanewise.storage.history import HistoryStore, receipt_month
from lanewise.storage.scratch import resolve_workspace
from lanewise.storage.versioned import load_table

log = logging.getLogger(__name__)

_GATE = (
    "report_date date, first_receipt timestamp_ntz, last_receipt timestamp_ntz, period_start timestamp_ntz, "
    "period_end timestamp_ntz, batch_rows bigint, is_new_data boolean, shift_days bigint, cutoff timestamp_ntz"
)


def weekly_service_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    report_date: datetime | None = None,
    range_targets: Sequence[str] = RANGE_CONSUMERS,
    chart_targets: Sequence[str] = CHART_CONSUMERS,
    strict: bool = False,
    feed_url: str | None = None,
) -> DataFrame:
    """Run the service once with folder targets and return all records published to them.

    ``report_date`` defaults to the start of today. A ``strict`` run fails on malformed timestamps or supplier warehouse
    codes before making any changes. :class:`~lanewise.service.weekly.ReportService` and the ``lanewise service``
    command also accept URLs as targets.
    """
    workspace = resolve_workspace(spark, out_dir)
    report_date = report_date or today_midnight()
    range_sinks = build_folder_targets(workspace, range_targets)
    chart_sinks = build_folder_targets(workspace, chart_targets)
    seed_df = read_raw_history(spark, data_dir)
    service = ReportService(
        workspace,
        seed=seed_df,
        range_targets=range_sinks,
        chart_targets=chart_sinks,
        strict=strict,
    )
    service.run(read_feed(spark, data_dir, feed_url), report_date)
    ranges_df = read_published_records(
        range_sinks, range_release_name(report_date), RANGE_REPORT_SCHEMA
    ).withColumnsRenamed({"PlacementFromId": "origin", "PlacementToId": "destination"})
    chart_df = read_published_records(
        chart_sinks, chart_release_name(report_date), CHART_REPORT_SCHEMA
    ).withColumnsRenamed(
        {"guid_manufactorer": "origin", "warehouseOuterId": "destination"}
    )
    return ranges_df.unionByName(chart_df, allowMissingColumns=True).drop("document_id")


def strict_service_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    report_date: datetime | None = None,
    feed_url: str | None = None,
) -> DataFrame:
    """Run the service in strict mode and return the validation errors, or an empty DataFrame on success."""
    workspace = resolve_workspace(spark, out_dir)
    try:
        weekly_service_run(
            spark,
            data_dir,
            workspace.path,
            report_date=report_date,
            strict=True,
            feed_url=feed_url,
        )
    except MalformedInputError as error:
        log.error("%s", error)
        return load_table(workspace / "faults")
    return create_small_dataframe(spark, VALIDATION_ERRORS_SCHEMA)


def weekly_run_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_run: datetime,
    last_run: datetime,
    step: timedelta = DAY,
    feed_url: str | None = None,
) -> DataFrame:
    """Run the service for each week and return the ledger of what each run fetched, removed and reported."""
    service = ReportService(
        resolve_workspace(spark, out_dir),
        seed=read_raw_history(spark, data_dir),
        step=step,
    )
    service.catch_up(
        read_feed(spark, data_dir, feed_url), weekly_date_range(first_run, last_run)
    )
    return service.ledger()


def new_data_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    report_dates: Sequence[datetime],
    step: timedelta = DAY,
    feed_url: str | None = None,
) -> DataFrame:
    """Dry-run a refresh for each report date and return its fetch period, batch size and retention cutoff."""
    history_stats = ReceiptStats.of_text(read_raw_history(spark, data_dir))
    feed = read_feed(spark, data_dir, feed_url)

    def preview_refresh(report_date: datetime) -> dict:
        period = get_next_fetch_period(history_stats.last, report_date, step)
        retention_shift = RetentionShift.plan(
            history_stats, fetch_batch(feed, period, posted_by=report_date)
        )
        return {
            "report_date": report_date.date(),
            "first_receipt": history_stats.first,
            "last_receipt": history_stats.last,
            "period_start": period.start,
            "period_end": period.end,
            "batch_rows": retention_shift.batch.rows,
            "is_new_data": retention_shift.is_new_data,
            "shift_days": retention_shift.shift_days,
            "cutoff": retention_shift.cutoff,
        }

    previews_df = create_small_dataframe(
        spark,
        _GATE,
        run_concurrently(
            spark, *[partial(preview_refresh, date) for date in report_dates]
        ),
    )
    return previews_df.withColumns(
        {bound: format_period_bound(bound) for bound in ("period_start", "period_end")}
    )


def history_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    report_date: datetime,
    step: timedelta = DAY,
    feed_url: str | None = None,
) -> DataFrame:
    """Append the next feed period to the history and expire as many old days, keeping a fixed retention length."""
    store = _open_seeded_store(spark, data_dir, out_dir)
    maintenance.refresh_history(
        store, read_feed(spark, data_dir, feed_url), report_date, step
    )
    return to_raw_deliveries(store.read())


def overlapping_history_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    report_date: datetime,
    overlap: timedelta = 2 * WEEK,
    feed_url: str | None = None,
) -> DataFrame:
    """Refresh the history, refetching the last ``overlap`` to avoid missed deliveries. ``added`` flags new rows."""
    store = _open_seeded_store(spark, data_dir, out_dir)
    refresh = maintenance.refresh_history(
        store, read_feed(spark, data_dir, feed_url), report_date, step=-overlap
    )
    return to_raw_deliveries(
        store.read(), (col("load_id") == refresh.label).alias("added")
    )


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    report_date: datetime,
    shift: timedelta = WEEK,
    feed_url: str | None = None,
) -> DataFrame:
    """Backfill a missed period by refreshing with both bounds offset by ``shift``. ``added`` flags new rows."""
    store = _open_seeded_store(spark, data_dir, out_dir)
    backfill = maintenance.backfill_history(
        store, read_feed(spark, data_dir, feed_url), report_date, shift
    )
    return to_raw_deliveries(
        store.read(), (col("load_id") == backfill.label).alias("added")
    )


def history_bootstrap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: datetime,
    report_date: datetime,
    feed_url: str | None = None,
) -> DataFrame:
    """Build the first history from the feed alone. Where a history is already stored, nothing changes."""
    store = HistoryStore(resolve_workspace(spark, out_dir))
    maintenance.bootstrap_history(
        store, read_feed(spark, data_dir, feed_url), start, report_date
    )
    return to_raw_deliveries(store.read())


def late_rows_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    received_from: datetime | None = None,
    received_before: datetime,
    feed_url: str | None = None,
) -> DataFrame:
    """Merge late-arriving records that missed their refresh. ``added`` flags all rows merged this way."""
    store = _open_seeded_store(spark, data_dir, out_dir)
    period = Period.before(received_before, received_from)
    maintenance.merge_late_rows(store, read_feed(spark, data_dir, feed_url), period)
    return to_raw_deliveries(
        store.read(), col("load_id").startswith(maintenance.LATE_ROWS).alias("added")
    )


def period_reload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: datetime,
    end: datetime,
    feed_url: str | None = None,
) -> DataFrame:
    """Reload receipts in ``[start, end)`` from the feed to apply cancellations and corrections."""
    store = _open_seeded_store(spark, data_dir, out_dir)
    maintenance.reload_period(
        store, read_feed(spark, data_dir, feed_url), Period.before(end, start)
    )
    return to_raw_deliveries(
        store.read(), col("load_id").startswith(maintenance.RELOAD).alias("reloaded")
    )


def history_monthly_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the history into the typed store, partitioned by receipt month, and return statistics for each month."""
    store = _open_seeded_store(spark, data_dir, out_dir)
    store.revise("snapshot")
    return (
        store.read()
        .groupBy(receipt_month())
        .agg(
            count("*").alias("row_count"),
            count_if(col("is_from_supplier") == SUPPLIER).alias("supplier_rows"),
            count_if(isnull("date_orders")).alias("undated_orders"),
            F.min("date_receipt").alias("first_receipt"),
            F.max("date_receipt").alias("last_receipt"),
        )
    )


def history_database_replace(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    report_date: datetime,
    url: str | None = None,
    table: str = "delivery_history",
    feed_url: str | None = None,
) -> DataFrame:
    """Refresh the history in a database table, seeding it from ``delivery_history`` if the table does not exist.

    ``url`` is a JDBC URL or a SQLite file path. It defaults to a SQLite file in ``out_dir``.
    """
    database = open_database(
        spark, url or (resolve_workspace(spark, out_dir) / "history.db").path, table
    )
    if not database.exists():
        database.replace(read_raw_history(spark, data_dir))
    maintenance.refresh_database(
        database, read_feed(spark, data_dir, feed_url), report_date
    )
    return database.read()


def _open_seeded_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> HistoryStore:
    return HistoryStore(
        resolve_workspace(spark, out_dir), seed=read_raw_history(spark, data_dir)
    )
