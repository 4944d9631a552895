"""Lane lead-time ranges and warehouse backlog over time. Every public function takes usable deliveries.

Deliveries are pre-aggregated by lane, day and lead time, so later stages scale with the date range, not row count.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    next_day,
    sequence,
    stack,
    struct,
    try_divide,
    unix_date,
    when,
)

from lanewise.functions.times import truncate_to_day, monday_of
from lanewise.operators.percentiles import (
    bounds,
    build_lead_histogram,
    roll_up_histogram,
    running_total,
    with_rounded_bounds,
)
from lanewise.rules import LOOKBACK_DAYS, SUPPLIER
from lanewise.schemas import LANE_CHANNEL_COLUMNS
from lanewise.session import get_shuffle_partitions
from lanewise.storage.scratch import checkpoint


def compute_rolling_ranges(
    deliveries_df: DataFrame, window_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute each lane's range per receipt day over the trailing ``window_days`` days, including that day."""
    keys = [*LANE_CHANNEL_COLUMNS, "receipt_day"]
    # Repartition by lane once so that both aggregations and the window between them need no further shuffle.
    histogram_df = _build_daily_histogram(deliveries_df).repartition(
        get_shuffle_partitions(deliveries_df.sparkSession), *LANE_CHANNEL_COLUMNS
    )
    daily_df = histogram_df.groupBy(*keys).agg(
        collect_list(struct("lead", "deliveries")).alias("counts")
    )
    trailing_window = (
        Window.partitionBy(*LANE_CHANNEL_COLUMNS)
        .orderBy(unix_date("receipt_day"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_df = daily_df.withColumn(
        "counts", flatten(collect_list("counts").over(trailing_window))
    )
    return bounds(
        roll_up_histogram(rolling_df.select(*keys, inline("counts")), *keys), keys
    )


def build_range_versions(
    deliveries_df: DataFrame, first_monday: date, last_monday: date
) -> DataFrame:
    """Merge each lane's consecutive equal weekly ranges into SCD Type 2 rows. Current rows have a null ``valid_to``."""
    monday = col("monday")
    weekly_df = _compute_weekly_ranges(_build_daily_histogram(deliveries_df)).filter(
        monday.between(first_monday, last_monday)
    )
    keys = [*LANE_CHANNEL_COLUMNS, "days_from", "days_to"]
    lane_window = Window.partitionBy(*LANE_CHANNEL_COLUMNS).orderBy(monday)
    is_same_version = (
        lag(struct(date_add(monday, 7), "days_from", "days_to"))
        .over(lane_window)
        .eqNullSafe(struct(monday, "days_from", "days_to"))
    )
    starts_df = weekly_df.withColumn("start", when(~is_same_version, monday))
    by_version = starts_df.withColumn(
        "valid_from", F.max("start").over(lane_window)
    ).groupBy(*keys, "valid_from")
    valid_to = when(F.max(monday) < last_monday, date_add(F.max(monday), 7))
    return by_version.agg(valid_to.alias("valid_to")).select(
        *LANE_CHANNEL_COLUMNS, "valid_from", "valid_to", "days_from", "days_to"
    )


def backtest_ranges(deliveries_df: DataFrame) -> DataFrame:
    """Evaluate each lane's actual lead times against its range as of the Monday of the order week."""
    histogram_df = checkpoint(
        _build_daily_histogram(deliveries_df, monday_of("date_orders").alias("monday"))
    ).rows
    # Repartition by lane before exploding each count to every Monday whose lookback includes it, so the copies are not
    # shuffled. Scale the partition count by that fan-out to keep tasks at the size the session is configured for.
    num_partitions = get_shuffle_partitions(deliveries_df.sparkSession) * math.ceil(
        LOOKBACK_DAYS / 7
    )
    ranges_df = _compute_weekly_ranges(
        histogram_df.repartition(num_partitions, *LANE_CHANNEL_COLUMNS)
    )
    # A join would reshuffle by Monday. A union and window attach each week's range while staying partitioned by lane.
    combined_df = histogram_df.unionByName(
        ranges_df, allowMissingColumns=True
    ).repartition(num_partitions, *LANE_CHANNEL_COLUMNS)
    week_window = Window.partitionBy(*LANE_CHANNEL_COLUMNS, "monday")
    enriched_df = combined_df.withColumns(
        {bound: F.max(bound).over(week_window) for bound in ("days_from", "days_to")}
    )
    actuals_df = enriched_df.filter(isnotnull("deliveries"))
    lead = col("lead")
    lower = col("days_from")
    upper = col("days_to")
    outcomes_df = actuals_df.groupBy(*LANE_CHANNEL_COLUMNS).agg(
        _sum_deliveries_if(upper.isNull()).alias("unpromised"),
        _sum_deliveries_if(lead < lower).alias("early"),
        _sum_deliveries_if(lead.between(lower, upper)).alias("within"),
        _sum_deliveries_if(lead > upper).alias("late"),
    )
    return outcomes_df.withColumn(
        "late_share", try_divide("late", col("early") + col("within") + col("late"))
    )


def compare_lookbacks(
    deliveries_df: DataFrame, test_start: date, lookbacks: Sequence[int]
) -> DataFrame:
    """Compute lane ranges for each lookback before ``test_start`` and evaluate them on receipts from that date on."""
    # Clamp the age of all test deliveries to 0 to keep their histogram small.
    age = greatest(
        datediff(lit(test_start), truncate_to_day("date_receipt")), lit(0)
    ).alias("age")
    histogram_df = checkpoint(
        build_lead_histogram(deliveries_df, *LANE_CHANNEL_COLUMNS, age).filter(
            col("age") <= max(lookbacks)
        )
    ).rows
    per_lookback_df = histogram_df.withColumn(
        "lookback_days", explode(lit(sorted(set(lookbacks))))
    )
    keys = [*LANE_CHANNEL_COLUMNS, "lookback_days"]
    train_df = per_lookback_df.filter(col("age").between(1, col("lookback_days")))
    ranges_df = with_rounded_bounds(bounds(train_df, keys)).drop("deliveries")
    test_df = per_lookback_df.filter(col("age") == 0).join(ranges_df, keys, "left")
    covered_count = _sum_deliveries_if(isnotnull("days_to"))
    width = col("days_to") - col("days_from")
    return test_df.groupBy("lookback_days", "is_from_supplier").agg(
        F.sum("deliveries").alias("tests"),
        covered_count.alias("covered"),
        _sum_deliveries_if(col("lead") > col("days_to")).alias("late"),
        try_divide(F.sum(width * col("deliveries")), covered_count).alias("mean_width"),
    )


def count_outstanding_lines(deliveries_df: DataFrame) -> DataFrame:
    """Count the lines ordered but not yet received at the end of each day, per warehouse.

    To avoid exploding each line to one row per day, emit +1 on its order day and -1 on its receipt day.
    Running totals of these deltas give the backlog between consecutive changes.
    """
    order_day, receipt_day = (
        unix_date(truncate_to_day(column)) for column in ("date_orders", "date_receipt")
    )
    events_df = deliveries_df.select(
        "*",
        stack(lit(2), order_day, lit(1), receipt_day, lit(-1)).alias("since", "step"),
    )
    delta = col("step")
    deltas_df = events_df.groupBy("warehouse_guid", "since").agg(
        F.sum(delta).alias("outstanding"),
        F.sum(when(col("is_from_supplier") == SUPPLIER, delta).otherwise(0)).alias(
            "from_suppliers"
        ),
        F.sum(delta * order_day).alias("order_days"),
    )
    running_totals = {
        name: running_total(name, ["warehouse_guid"], "since")
        for name in deltas_df.columns[2:]
    }
    interval_end = (
        F.lead("since").over(Window.partitionBy("warehouse_guid").orderBy("since")) - 1
    )
    backlog_df = deltas_df.withColumns(
        {**running_totals, "until": interval_end}
    ).filter(col("outstanding") > 0)
    outstanding = col("outstanding")
    return backlog_df.withColumn("today", explode(sequence("since", "until"))).select(
        "warehouse_guid",
        date_from_unix_date("today").alias("day"),
        "outstanding",
        "from_suppliers",
        ((col("today") * outstanding - col("order_days")) / outstanding).alias(
            "mean_age"
        ),
    )


def _build_daily_histogram(deliveries_df: DataFrame, *extra_keys: Column) -> DataFrame:
    return build_lead_histogram(
        deliveries_df,
        *LANE_CHANNEL_COLUMNS,
        truncate_to_day("date_receipt").alias("receipt_day"),
        *extra_keys
    )


def _compute_weekly_ranges(histogram_df: DataFrame) -> DataFrame:
    """Compute each lane's range as of the start of every Monday with receipts in its lookback window."""
    day = col("receipt_day")
    mondays = sequence(
        unix_date(next_day(day, "Monday")), unix_date(day) + LOOKBACK_DAYS, lit(7)
    )
    exploded_df = histogram_df.withColumn("monday", explode(mondays)).withColumn(
        "monday", date_from_unix_date("monday")
    )
    keys = [*LANE_CHANNEL_COLUMNS, "monday"]
    return with_rounded_bounds(
        bounds(roll_up_histogram(exploded_df, *keys), keys)
    ).drop("deliveries")


def _sum_deliveries_if(condition: Column) -> Column:
    return F.sum(when(condition, col("deliveries")).otherwise(0))
