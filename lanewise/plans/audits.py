"""Data quality audit jobs for the delivery history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanewise.operators import audits
from lanewise.operators.prepare import to_raw_deliveries, parse_times, with_channel
from lanewise.operators.ranges import get_lookback_period
from lanewise.operators.retention import ReceiptStats
from lanewise.operators.screening import find_malformed_times
from lanewise.periods import DAY, Period, weekly_date_range
from lanewise.rules import DELIVERY_TYPES
from lanewise.sources.feed import fetch_batch, read_feed
from lanewise.sources.tables import (
    read_history,
    read_raw_history,
    read_table,
    read_usable_deliveries,
)


def range_exclusion_funnel(
    spark: SparkSession, data_dir: str, *, report_date: datetime
) -> DataFrame:
    """Count all history rows by outcome: either included in the range report or the rule that excludes them."""
    return audits.exclusion_funnel(
        read_history(spark, data_dir), get_lookback_period(report_date)
    )


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lanes with duplicate rows and show the effect on the median, since the history is never deduplicated."""
    return audits.find_lanes_with_duplicates(read_usable_deliveries(spark, data_dir))


def code_guid_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse, origin and item GUIDs with multiple codes, which split their rows in reports grouped by code."""
    return audits.find_code_conflicts(read_raw_history(spark, data_dir))


def guid_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find GUIDs that differ only in case or surrounding spaces, which split a lane or an offer in the reports."""
    return audits.find_guid_variants(read_raw_history(spark, data_dir))


def malformed_time_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for deliveries with malformed timestamps, to be applied in the source system."""
    return audits.repair_timestamps(find_malformed_times(read_history(spark, data_dir)))


def receipt_shortfalls(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: datetime,
    share: float = 0.25,
    min_usual: int = 10,
) -> DataFrame:
    """Find days with unusually low receipt volume per warehouse, which may indicate missing data to reload."""
    history_df = parse_times(read_raw_history(spark, data_dir).drop("date_orders"))
    return audits.receipt_shortfalls(history_df, report_date, share, min_usual)


def history_feed_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime,
    end: datetime,
    feed_url: str | None = None,
) -> DataFrame:
    """Reconcile the history with the feed by day over ``[start, end)`` to identify days that need a reload."""
    period = Period.before(end, start)
    history_df = read_history(spark, data_dir, period).filter(
        col("is_from_supplier").isin(*DELIVERY_TYPES)
    )
    feed_df = fetch_batch(read_feed(spark, data_dir, feed_url), period).filter(
        period.holds("date_receipt")
    )
    return audits.reconcile(history_df, feed_df)


def skipped_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run: datetime,
    last_run: datetime,
    step: timedelta = DAY,
) -> DataFrame:
    """List the deliveries that weekly runs miss because they fall between fetch periods or are posted late."""
    feed_df = parse_times(with_channel(read_table(spark, data_dir, "feed_deliveries")))
    last_receipt = ReceiptStats.of_text(read_raw_history(spark, data_dir)).last
    return to_raw_deliveries(
        audits.find_unfetched_rows(
            feed_df, last_receipt, weekly_date_range(first_run, last_run), step
        ),
        "reason",
    )


def posting_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the receipt-to-posting delay per warehouse, which determines the lookback that a refresh needs."""
    return audits.posting_delays(
        parse_times(read_table(spark, data_dir, "feed_deliveries").drop("date_orders"))
    )
