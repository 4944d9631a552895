"""Exploratory views of uncleaned deliveries. Zero and negative lead times, self-lanes and placeholders are retained."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit

from lanewise.functions.percentiles import named_percentiles
from lanewise.operators.chart import CHART_KEYS, build_chart_histogram, lane_measures
from lanewise.operators.joins import lookup_join
from lanewise.operators.percentiles import build_lead_histogram, sum_deliveries
from lanewise.operators.prepare import with_lead_time
from lanewise.rules import SUPPLIER
from lanewise.schemas import (
    ENDPOINT_COLUMNS,
    LANE_COLUMNS,
    LANE_CHANNEL_COLUMNS,
    TIME_COLUMNS,
)

DECILES = {f"p{level}": level for level in range(10, 101, 10)}


def filter_by_lanes(deliveries: DataFrame, lanes: DataFrame) -> DataFrame:
    """Return deliveries on any of the given lanes. Duplicates in ``lanes`` have no effect."""
    return lookup_join(
        deliveries, lanes.select(*LANE_COLUMNS), LANE_COLUMNS, "left_semi"
    )


def filter_by_origins(deliveries: DataFrame, origins: DataFrame) -> DataFrame:
    """Return deliveries whose ``fabricator_guid`` is in ``origins``."""
    return lookup_join(
        deliveries, origins.select("fabricator_guid"), ["fabricator_guid"], "left_semi"
    )


def between(
    deliveries: DataFrame, origin: str | None, destinations: Sequence[str] = ()
) -> DataFrame:
    """Return deliveries from ``origin`` to any of the ``destinations``. An unspecified endpoint is not filtered on."""
    filtered = (
        deliveries
        if origin is None
        else deliveries.filter(col("fabricator_guid") == origin)
    )
    return (
        filtered.filter(col("warehouse_guid").isin(*destinations))
        if destinations
        else filtered
    )


def decile_profiles(deliveries: DataFrame) -> DataFrame:
    """Compute the ten lead-time deciles per warehouse code, lane and channel."""
    keys = ["warehouse_id", "warehouse_guid", "fabricator_guid", "is_from_supplier"]
    histogram = build_lead_histogram(with_lead_time(deliveries), *keys).dropna()
    return histogram.groupBy(*keys).agg(*named_percentiles(**DECILES))


def elapsed_times(deliveries: DataFrame) -> DataFrame:
    """Return each delivery with the seconds elapsed from order to receipt, omitting the item columns."""
    return with_lead_time(deliveries).select(
        *TIME_COLUMNS, *ENDPOINT_COLUMNS, "is_from_supplier", "difference_seconds"
    )


def self_lane_ranges(deliveries: DataFrame) -> DataFrame:
    """Compute the median and 90th percentile lead time of deliveries from a warehouse to itself, for every channel."""
    self_lane_deliveries = deliveries.filter(
        col("fabricator_guid") == col("warehouse_guid")
    )
    histogram = build_lead_histogram(
        with_lead_time(self_lane_deliveries), *LANE_CHANNEL_COLUMNS
    ).dropna()
    return histogram.groupBy(*LANE_CHANNEL_COLUMNS).agg(
        sum_deliveries(), *named_percentiles(days_to=90, days_from=50)
    )


def supplier_grid(supplier_deliveries: DataFrame) -> DataFrame:
    """Compute the chart's ``p50``, ``p90`` and ``mean`` per lane and warehouse number, without clamping."""
    return lane_measures(
        build_chart_histogram(with_lead_time(supplier_deliveries)), CHART_KEYS
    ).drop("deliveries")


def destination_summaries(supplier_deliveries: DataFrame) -> DataFrame:
    """Compute the lead-time range and mean per supplier and destination."""
    histogram = build_lead_histogram(
        with_lead_time(supplier_deliveries), *LANE_COLUMNS
    ).dropna()
    return lane_measures(histogram, LANE_COLUMNS).select(
        *LANE_COLUMNS,
        lit(SUPPLIER).alias("is_from_supplier"),
        col("p90").alias("days_to"),
        col("p50").alias("days_from"),
        "mean",
    )


def supplier_dataset(supplier_deliveries: DataFrame, row_id_col: str) -> DataFrame:
    """Return supplier deliveries with offer and lead time, sorted by receipt time with nulls last.

    Using the unique ``row_id_col`` as a secondary sort key lets Spark split rows with the same receipt time across tasks.
    """
    prepared = with_lead_time(supplier_deliveries).select(
        *TIME_COLUMNS,
        "warehouse_id",
        "warehouse_guid",
        "fabricator_guid",
        lit(SUPPLIER).alias("is_from_supplier"),
        col("offer").alias("OFFER_ID"),
        "difference_seconds",
        col("lead").alias("delivery"),
        row_id_col,
    )
    return prepared.orderBy(asc_nulls_last("date_receipt"), row_id_col).drop(row_id_col)
