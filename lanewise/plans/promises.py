"""Jobs that apply the published ranges to orders, track them over time and backtest them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import backlog, lanes, ranges, timelines
from lanewise.operators.prepare import with_published_names
from lanewise.rules import LOOKBACK_DAYS
from lanewise.sources.tables import (
    read_open_orders,
    read_ranges,
    read_usable_deliveries,
)
from lanewise.storage.scratch import resolve_workspace
from lanewise.storage.versioned import save_table


def open_order_promises(
    spark: SparkSession, data_dir: str, *, report_date: datetime
) -> DataFrame:
    """Compute each open order line's promised range and due date, and flag overdue lines for follow-up."""
    promise_lookup = ranges.PromiseLookup(read_ranges(spark, data_dir, report_date))
    return ranges.compute_order_promises(
        read_open_orders(spark, data_dir), promise_lookup, report_date
    )


def fastest_sources(
    spark: SparkSession, data_dir: str, *, report_date: datetime, top: int = 3
) -> DataFrame:
    """Rank the fastest suppliers and warehouses per offer and destination, for sourcing urgent orders."""
    return with_published_names(
        ranges.fastest_sources(read_ranges(spark, data_dir, report_date), top)
    )


def lapsed_offers(
    spark: SparkSession, data_dir: str, *, report_date: datetime
) -> DataFrame:
    """List offers that are no longer in the range report, and whether a lane-level fallback range exists."""
    lookback_period = ranges.get_lookback_period(report_date)
    return lanes.lapsed_offers(
        read_usable_deliveries(spark, data_dir),
        lookback_period,
        read_usable_deliveries(spark, data_dir, lookback_period),
    )


def slow_offers(
    spark: SparkSession, data_dir: str, *, factor: float = 1.25, min_deliveries: int = 5
) -> DataFrame:
    """Find offers substantially slower than their lane's median, for which the lane-level fallback is misleading."""
    return lanes.slow_offers(
        read_usable_deliveries(spark, data_dir), factor, min_deliveries
    )


def rolling_lane_ranges(
    spark: SparkSession, data_dir: str, *, window_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute each lane's daily range over a rolling window, to show how it varies between weekly reports."""
    return timelines.compute_rolling_ranges(
        read_usable_deliveries(spark, data_dir), window_days
    )


def lane_range_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_monday: datetime,
    last_monday: datetime,
) -> DataFrame:
    """Save each lane's weekly ranges as versions with validity dates (SCD Type 2), for point-in-time lookups."""
    versions = timelines.build_range_versions(
        read_usable_deliveries(spark, data_dir), first_monday.date(), last_monday.date()
    )
    return save_table(
        versions, resolve_workspace(spark, out_dir) / "lane_range_versions"
    )


def promise_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest promises by comparing past deliveries with the lane range in effect at order time."""
    return timelines.backtest_ranges(read_usable_deliveries(spark, data_dir))


def lookback_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    test_start: datetime,
    lookbacks: Sequence[int] = (7, 14, 31, 62, 93),
) -> DataFrame:
    """Compare lookback lengths by delivery coverage, late deliveries and range width."""
    deliveries = read_usable_deliveries(
        spark, data_dir, ranges.get_lookback_period(test_start, max(lookbacks))
    )
    return timelines.compare_lookbacks(deliveries, test_start.date(), lookbacks)


def censored_lane_ranges(
    spark: SparkSession, data_dir: str, *, report_date: datetime
) -> DataFrame:
    """Estimate lane ranges with open orders as right-censored observations, which receipt-only ranges ignore."""
    return backlog.censored_ranges(
        read_usable_deliveries(spark, data_dir),
        read_open_orders(spark, data_dir),
        report_date,
    )


def expected_arrivals(
    spark: SparkSession, data_dir: str, *, report_date: datetime, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily arrivals of open order lines per warehouse, for staff planning."""
    orders = read_open_orders(spark, data_dir)
    return backlog.expected_arrivals(
        read_usable_deliveries(spark, data_dir), orders, report_date, horizon_days
    )
