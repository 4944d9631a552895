"""Chart statistics: three ordered lead-time values per supplier lane."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from lanewise.functions import with_pushdown_barrier
from lanewise.functions.deliveries import warehouse_number
from lanewise.functions.percentiles import mean, named_percentiles
from lanewise.operators.percentiles import (
    build_lead_histogram,
    roll_up_histogram,
    sum_deliveries,
)
from lanewise.operators.prepare import filter_by_channel, filter_usable_deliveries
from lanewise.periods import to_epoch_millis
from lanewise.rules import SUPPLIER
from lanewise.schemas import LANE_COLUMNS
from lanewise.session import get_shuffle_partitions

CHART_KEYS = [*LANE_COLUMNS, "warehouse_id"]
CHART_SUMMARY_SCHEMA = "fabricator_guid string, warehouse_guid string, warehouse_id bigint, lead bigint, deliveries bigint"

# Column names must match what the downstream charts expect, including the misspelling.
CHART_REPORT_SCHEMA = (
    "guid_manufactorer string, warehouseOuterId string, warehouse_id bigint, "
    "p10Dates double, highDates double, lowDates double, date bigint, isArrivalOnly boolean"
)


def build_chart_histogram(deliveries: DataFrame) -> DataFrame:
    """Build a lead-time histogram by lane and warehouse number, dropping null keys.

    Warehouse codes are parsed after aggregation, so once per distinct code and lead time instead of once per delivery.
    As a result, a key can appear once for each raw form of its code.
    """
    histogram = build_lead_histogram(deliveries, *CHART_KEYS)
    return histogram.withColumn(
        "warehouse_id", with_pushdown_barrier(warehouse_number())
    ).dropna()


def chart_summary(deliveries: DataFrame) -> DataFrame:
    """Aggregate typed deliveries into the summary the chart is built from. Summaries can be added and subtracted."""
    return build_chart_histogram(
        filter_usable_deliveries(filter_by_channel(deliveries, SUPPLIER))
    )


def update_summary(
    summary: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Incrementally update a history's summary with the ``added`` and ``removed`` typed deliveries.

    Counts are partitioned by lane for the merge and keep that layout when written, so a report shuffles one row per
    key instead of one per key and file. Even a high-volume lane has only one count per code and lead time.
    """
    retractions = chart_summary(removed).withColumn("deliveries", -col("deliveries"))
    counts = summary.unionByName(chart_summary(added)).unionByName(retractions)
    by_lane = counts.repartition(
        get_shuffle_partitions(summary.sparkSession), *LANE_COLUMNS
    )
    return roll_up_histogram(by_lane, *CHART_KEYS).filter(col("deliveries") != 0)


def lane_measures(histogram: DataFrame, keys: list[str]) -> DataFrame:
    """Compute ``p50``, ``p90``, ``mean`` and the ``deliveries`` count per key in a single aggregation."""
    return histogram.groupBy(*keys).agg(
        *named_percentiles(p50=50, p90=90), mean().alias("mean"), sum_deliveries()
    )


def chart_from_summary(
    summary: DataFrame, report_date: datetime, time_zone: str = "UTC"
) -> DataFrame:
    """Build the chart report from a summary, with each row's ``deliveries`` count appended.

    The published column names are misleading: ``p10Dates`` is the median. ``lowDates`` is the mean and ``highDates``
    the 90th percentile, each clamped from below so that the three chart lines never cross.
    """
    return lane_measures(summary, CHART_KEYS).select(
        col("fabricator_guid").alias("guid_manufactorer"),
        col("warehouse_guid").alias("warehouseOuterId"),
        "warehouse_id",
        col("p50").alias("p10Dates"),
        greatest("p50", "mean", "p90").alias("highDates"),
        greatest("p50", "mean").alias("lowDates"),
        lit(to_epoch_millis(report_date, time_zone)).cast("long").alias("date"),
        lit(True).alias("isArrivalOnly"),
        "deliveries",
    )


def chart_report(
    deliveries: DataFrame, report_date: datetime, time_zone: str = "UTC"
) -> DataFrame:
    """Build the chart report from typed deliveries of any age. ``report_date`` is a local time in ``time_zone``."""
    return chart_from_summary(chart_summary(deliveries), report_date, time_zone).drop(
        "deliveries"
    )
