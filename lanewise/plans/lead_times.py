"""Jobs that compute lead-time statistics by lane, item, supplier and time. All read only usable deliveries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import lanes, rollups, timelines
from lanewise.operators.percentiles import compute_percentile_levels
from lanewise.operators.ranges import get_lookback_period
from lanewise.sources.tables import read_usable_deliveries


def item_percentile_levels(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[str] = ("item_guid", "is_from_supplier"),
    levels: Sequence[float] = (0, 2.5, 25, 50, 75, 97.5, 100),
) -> DataFrame:
    """Compute exact lead-time percentiles at ``levels``, grouped by ``keys`` (item and channel by default)."""
    return compute_percentile_levels(
        read_usable_deliveries(spark, data_dir), keys, levels
    )


def combined_measures(
    spark: SparkSession, data_dir: str, *, report_date: datetime
) -> DataFrame:
    """Compare each lane's long-run median with its recent median and mean, giving best- and worst-case estimates."""
    recent_deliveries = read_usable_deliveries(
        spark, data_dir, get_lookback_period(report_date)
    )
    return lanes.compare_long_run_and_recent(
        read_usable_deliveries(spark, data_dir), recent_deliveries
    )


def lead_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lane's lead-time histogram and cumulative distribution."""
    return lanes.distribution(read_usable_deliveries(spark, data_dir))


def lead_time_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lead times by channel, destination and month with all subtotals, since percentiles are not additive."""
    return rollups.lead_time_cube(read_usable_deliveries(spark, data_dir))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by lead time within each month and report the month-over-month change in their median."""
    return rollups.supplier_scorecard(read_usable_deliveries(spark, data_dir))


def order_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lead times by origin and order weekday, to help choose which days to order on."""
    return lanes.compute_weekday_profile(read_usable_deliveries(spark, data_dir))


def seasonal_delays(
    spark: SparkSession, data_dir: str, *, report_date: datetime
) -> DataFrame:
    """Measure seasonal delays by order week across all lanes, which a one-month lookback cannot predict."""
    return lanes.compute_seasonal_delays(
        read_usable_deliveries(spark, data_dir), report_date
    )


def order_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count split orders per lane and compare the lead times of orders' first and last receipts."""
    return lanes.order_completion(read_usable_deliveries(spark, data_dir))


def daily_outstanding_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the end-of-day count and mean age of outstanding order lines per warehouse."""
    return timelines.count_outstanding_lines(read_usable_deliveries(spark, data_dir))


def lead_time_outliers(
    spark: SparkSession, data_dir: str, *, spreads: float = 3.0
) -> DataFrame:
    """Find lead-time outliers within each lane, which may indicate mistyped dates or misrouted goods."""
    return lanes.find_outliers(read_usable_deliveries(spark, data_dir), spreads)


def lane_drift(
    spark: SparkSession, data_dir: str, *, report_date: datetime
) -> DataFrame:
    """Flag lanes with statistically significant drift between their earlier and recent lead times."""
    return lanes.detect_drift(
        read_usable_deliveries(spark, data_dir), get_lookback_period(report_date)
    )


def lane_trend_fit(
    spark: SparkSession, data_dir: str, *, report_date: datetime
) -> DataFrame:
    """Fit a linear trend to each lane's lead times and extrapolate to the report date, to detect gradual drift."""
    return lanes.fit_trends(read_usable_deliveries(spark, data_dir), report_date)
