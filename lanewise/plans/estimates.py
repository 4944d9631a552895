"""Jobs that compute estimates with known error bounds, where exact results are too expensive or uninformative."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import lanes, sketches
from lanewise.operators.prepare import parse_times
from lanewise.operators.ranges import get_lookback_period
from lanewise.operators.retention import ReceiptStats
from lanewise.periods import Period
from lanewise.schemas import LANE_COLUMNS
from lanewise.sources.tables import read_raw_history, read_usable_deliveries
from lanewise.storage.scratch import resolve_workspace
from lanewise.storage.versioned import VersionedTable


def approx_elapsed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lane ranges in seconds, for fast lanes where day granularity is too coarse."""
    return sketches.estimate_elapsed_ranges(read_usable_deliveries(spark, data_dir))


def merged_monthly_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Persist compact monthly elapsed-time sketches beyond history retention and merge them into quarterly quantiles.

    If the latest receipt time has advanced since the last run, deliveries before the start of the history are
    treated as expired. Any other missing delivery is treated as cancelled and no longer counted.
    """
    table = VersionedTable(
        resolve_workspace(spark, out_dir) / "monthly_sketches",
        sketches.MONTHLY_SKETCHES_SCHEMA,
    )
    monthly_df = sketches.monthly_sketches(read_usable_deliveries(spark, data_dir))
    history_stats = ReceiptStats.of_text(read_raw_history(spark, data_dir))
    if previous_version := table.version():
        previous_stats = ReceiptStats.from_json(previous_version.notes["retained"])
        history_stats = max(
            previous_stats, history_stats, key=lambda stats: stats.last or datetime.min
        )
        monthly_df = sketches.update_sketches(
            table.read(), monthly_df, Period.before(history_stats.first or datetime.min)
        )
    table.replace(monthly_df, notes={"retained": history_stats.to_json()})
    return sketches.estimate_quarterly_quantiles(table.read())


def approx_distinct_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct offers each warehouse receives, per month and over the whole history."""
    return sketches.estimate_distinct_offers(
        parse_times(read_raw_history(spark, data_dir).drop("date_orders"))
    )


def frequent_lane_offers(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find lane-offer pairs with a large share of all deliveries (heavy hitters), whose ranges matter most."""
    history_df = read_raw_history(spark, data_dir)
    heavy_hitters_df = sketches.find_heavy_hitters(
        history_df, [*LANE_COLUMNS, "item_guid", "item_charac_guid"], share
    )
    return heavy_hitters_df.withColumnRenamed("rows", "estimated_rows")


def lane_median_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: datetime,
    confidence: float = 0.9,
) -> DataFrame:
    """Bootstrap a confidence interval for each lane's recent median to identify ranges based on too little data."""
    return lanes.bootstrap_median_intervals(
        read_usable_deliveries(spark, data_dir, get_lookback_period(report_date)),
        confidence,
    )
