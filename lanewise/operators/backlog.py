"""Lead-time estimates and arrival forecasts that account for open orders as well as receipts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    product,
    struct,
    try_divide,
    when,
)

from lanewise.functions.percentiles import band_levels, select_channel_band
from lanewise.functions.times import time_literal, whole_days_between
from lanewise.operators.copies import count_row_occurrences
from lanewise.operators.percentiles import group_total, running_total
from lanewise.schemas import LANE_CHANNEL_COLUMNS

# Floating-point tolerance: a product of fractions can round to just below a level it should reach exactly.
_EPSILON = 1e-9


def censored_ranges(
    usable_deliveries: DataFrame, open_orders: DataFrame, as_of: datetime
) -> DataFrame:
    """Estimate lane ranges with Kaplan-Meier, treating each open order as right-censored at its current age.

    Receipts alone underestimate lead times, since a lane's slowest orders have not arrived yet. A bound is null
    where too many orders are open for the estimate to reach its percentile level.
    """
    survival_counts = _build_survival_counts(
        usable_deliveries, open_orders, as_of
    ).filter(col("days") > 0)
    hazards = survival_counts.withColumn(
        "hazard",
        col("received") / _reverse_running_total(col("received") + col("outstanding")),
    )
    lane_window = Window.partitionBy(*LANE_CHANNEL_COLUMNS).orderBy("days")
    arrival_cdf = hazards.withColumn(
        "arrived", 1 - product(1 - col("hazard")).over(lane_window)
    )

    def estimate_percentile(level: Column) -> Column:
        return F.min(
            when(
                (col("received") > 0) & (col("arrived") >= level / 100 - _EPSILON),
                col("days"),
            )
        )

    lower_level, upper_level = select_channel_band(lit(band_levels()))
    lanes = arrival_cdf.groupBy(*LANE_CHANNEL_COLUMNS).agg(
        F.sum("received").alias("received"),
        F.sum("outstanding").alias("outstanding"),
        estimate_percentile(lower_level).alias("days_from"),
        estimate_percentile(upper_level).alias("days_to"),
    )
    return lanes.filter(col("received") > 0)


def expected_arrivals(
    usable_deliveries: DataFrame,
    open_orders: DataFrame,
    as_of: datetime,
    horizon_days: int,
) -> DataFrame:
    """Forecast the number of open order lines arriving at each warehouse on each day of the horizon.

    Each open line is distributed evenly over its lane's past deliveries whose lead time is at least the line's age.
    """
    horizon_window = (
        Window.partitionBy(*LANE_CHANNEL_COLUMNS)
        .orderBy("days")
        .rangeBetween(0, horizon_days - 1)
    )
    arrival = struct(col("days").alias("lead"), col("received").alias("deliveries"))
    counts_by_age = (
        _build_survival_counts(usable_deliveries, open_orders, as_of)
        .filter(col("days") >= 0)
        .withColumns(
            {
                "lines_each": try_divide(
                    "outstanding", _reverse_running_total(col("received"))
                ),
                "arrivals": collect_list(when(col("received") > 0, arrival)).over(
                    horizon_window
                ),
            }
        )
    )
    allocations = counts_by_age.filter(col("outstanding") > 0).select(
        "warehouse_guid", "days", "lines_each", inline("arrivals")
    )
    days_ahead = (col("lead") - col("days")).cast("int").alias("days_ahead")
    return allocations.groupBy("warehouse_guid", days_ahead).agg(
        F.sum(col("lines_each") * col("deliveries")).alias("expected_lines")
    )


def _build_survival_counts(
    usable_deliveries: DataFrame, open_orders: DataFrame, as_of: datetime
) -> DataFrame:
    """Count, per lane and ``days``, the lines ``received`` with that lead time and those ``outstanding`` at that age."""
    return count_row_occurrences(
        [*LANE_CHANNEL_COLUMNS, "days"],
        received=usable_deliveries.withColumn("days", col("lead")),
        outstanding=open_orders.withColumn(
            "days", whole_days_between("date_orders", time_literal(as_of))
        ),
    )


def _reverse_running_total(count: Column) -> Column:
    return (
        group_total(count, LANE_CHANNEL_COLUMNS)
        - running_total(count, LANE_CHANNEL_COLUMNS, "days")
        + count
    )
