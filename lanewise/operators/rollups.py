"""Monthly rollups of usable deliveries for management reporting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import add_months, col, count_distinct, lag, when

from lanewise.functions.percentiles import round_bound, mean, named_percentiles
from lanewise.functions.times import truncate_to_month
from lanewise.operators.joins import lookup_join
from lanewise.operators.percentiles import (
    build_lead_histogram,
    running_total,
    sum_deliveries,
)
from lanewise.operators.prepare import filter_by_channel
from lanewise.rules import SUPPLIER
from lanewise.schemas import LANE_COLUMNS
from lanewise.storage.scratch import checkpoint


def lead_time_cube(usable: DataFrame) -> DataFrame:
    """Aggregate lead times by channel, destination and month, with all subtotals. A null key marks a subtotal."""
    keys = ["is_from_supplier", "warehouse_guid", "receipt_month"]
    histogram = build_lead_histogram(
        usable.withColumn("receipt_month", truncate_to_month("date_receipt")), *keys
    )
    return histogram.cube(*keys).agg(
        sum_deliveries(), mean().alias("mean"), *named_percentiles(p50=50, p90=90)
    )


def supplier_scorecard(usable: DataFrame) -> DataFrame:
    """Compute monthly supplier metrics: volume, destinations, lead times, month-over-month p50 change and p90 rank."""
    keys = ["fabricator_guid", "receipt_month"]
    histogram = build_lead_histogram(
        filter_by_channel(usable, SUPPLIER),
        *LANE_COLUMNS,
        truncate_to_month("date_receipt").alias("receipt_month"),
    )
    monthly_stats = histogram.groupBy(*keys).agg(
        sum_deliveries(),
        count_distinct("warehouse_guid").alias("destinations"),
        *named_percentiles(p50=50, p90=90),
    )
    supplier_window = Window.partitionBy("fabricator_guid").orderBy("receipt_month")
    is_consecutive_month = lag("receipt_month").over(supplier_window) == add_months(
        "receipt_month", -1
    )
    p50_change = when(
        is_consecutive_month, col("p50") - lag("p50").over(supplier_window)
    )
    rounded = monthly_stats.withColumns(
        {"p50": round_bound("p50"), "p90": round_bound("p90")}
    )
    scorecards = checkpoint(rounded.withColumn("p50_change", p50_change)).rows

    # Rank the few distinct p90 values rather than the suppliers, to avoid sending a month's suppliers to one task.
    rank_keys = ["receipt_month", "p90"]
    preceding_count = running_total("count", ["receipt_month"], "p90") - col("count")
    ranks = (
        scorecards.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, (preceding_count + 1).cast("int").alias("p90_rank"))
    )
    return lookup_join(scorecards, ranks, rank_keys).select(
        *scorecards.columns, "p90_rank"
    )
