"""Change point detection for sustained shifts in a lane's lead time."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    exp,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    log,
    percentile,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from lanewise.functions.percentiles import median, percentiles
from lanewise.functions.times import truncate_to_day
from lanewise.operators.percentiles import (
    bounds,
    group_total,
    build_lead_histogram,
    roll_up_histogram,
    running_total,
    sum_deliveries,
)
from lanewise.schemas import LANE_CHANNEL_COLUMNS
from lanewise.storage.scratch import Checkpoint, checkpoint

_SEGMENT_KEYS = [*LANE_CHANNEL_COLUMNS, "since"]

# Minimum number of days with orders on each side of a split.
_MIN_ORDER_DAYS = 8
# A split's gain must exceed this penalty times the noise variance times the log of the number of candidate splits.
_PENALTY = 4.0
# Log-scale variance attributed to rounding to whole days, added even on the most stable lane.
_MIN_NOISE = 1e-3


def order_day_histogram(usable_deliveries: DataFrame) -> Checkpoint:
    """Count usable deliveries per lane, order ``day`` and lead time, and measure the arrival range without outliers."""
    histogram = build_lead_histogram(
        usable_deliveries,
        *LANE_CHANNEL_COLUMNS,
        unix_date(truncate_to_day("date_orders")).alias("day"),
    )
    return checkpoint(
        histogram, arrivals=percentiles([0.1, 99.9], col("day") + col("lead"))
    )


def detect_level_shifts(
    histogram: Checkpoint, min_days: int, min_change: float
) -> DataFrame:
    """Find order dates where a lane's lead time shifted by at least the fraction ``min_change`` for ``min_days`` or more.

    Runs binary segmentation on all lanes at once: each segment is split on the day that best explains its lead
    times, provided the gain is significant, until no segment can be split further. ``days_before`` and
    ``days_after`` are the geometric means of the segments on either side of a ``change_date``.
    """
    pending, finalized = _daily_levels(histogram), []
    while True:
        result = checkpoint(
            _split_segments(pending, min_days, min_change), splits=count_if("was_split")
        )
        finalized.append(result.rows.filter(~col("was_split")))
        pending = result.rows.filter("was_split").drop("was_split")
        if not result.measures["splits"]:
            break

    daily_levels = reduce(DataFrame.unionByName, finalized)
    segments = daily_levels.groupBy(*_SEGMENT_KEYS).agg(
        exp(avg("level")).alias("days_after"), sum_deliveries()
    )
    lane_window = Window.partitionBy(*LANE_CHANNEL_COLUMNS).orderBy("since")
    shifts = segments.select(
        *LANE_CHANNEL_COLUMNS,
        date_from_unix_date("since").alias("change_date"),
        lag("days_after").over(lane_window).alias("days_before"),
        "days_after",
        lag("deliveries").over(lane_window).alias("deliveries_before"),
        col("deliveries").alias("deliveries_after"),
        lead("since").over(lane_window).isNull().alias("is_latest"),
    )
    return shifts.filter(isnotnull("days_before"))


def ranges_since_last_shift(histogram: Checkpoint, shifts: DataFrame) -> DataFrame:
    """Compute each lane's range from deliveries ordered since its latest shift, or from all if it has no shift."""
    latest_shifts = shifts.filter("is_latest").select(
        *LANE_CHANNEL_COLUMNS, col("change_date").alias("ordered_since")
    )
    joined = histogram.rows.join(latest_shifts, LANE_CHANNEL_COLUMNS, "left")
    current = joined.filter(
        isnull("ordered_since") | (col("day") >= unix_date("ordered_since"))
    )
    keys = [*LANE_CHANNEL_COLUMNS, "ordered_since"]
    return bounds(roll_up_histogram(current, *keys), keys)


def _daily_levels(histogram: Checkpoint) -> DataFrame:
    """Aggregate to one value per lane and order day, since lines of the same order are not independent observations.

    The history is truncated by receipt date, so it contains only the slow deliveries among its earliest orders and the
    fast ones among its latest. Days whose orders could plausibly have arrived outside it are dropped to avoid false
    shifts at both ends of every lane. Daily medians are winsorized so that one mistyped year cannot create a level.
    """
    lane_window = Window.partitionBy(*LANE_CHANNEL_COLUMNS)
    medians = histogram.rows.groupBy(*LANE_CHANNEL_COLUMNS, "day").agg(
        median().alias("typical"), sum_deliveries()
    )
    with_limits = medians.withColumn(
        "limits", percentile("typical", [0.05, 0.25, 0.75, 0.95]).over(lane_window)
    )
    p5, p25, p75, p95 = (col("limits")[i] for i in range(4))
    first_arrival, last_arrival = histogram.measures["arrivals"] or (0, 0)
    fully_observed = with_limits.filter(
        (col("day") + p25 >= first_arrival) & (col("day") + p75 <= last_arrival)
    )
    levels = fully_observed.withColumn(
        "level", log(greatest(least("typical", p95), p5))
    )
    # First differences give a noise estimate that is robust to level shifts.
    diffs = levels.withColumn(
        "jump", col("level") - lag("level").over(lane_window.orderBy("day"))
    )
    noise = avg(F.pow("jump", 2) / 2).over(lane_window) + _MIN_NOISE
    segment_start = F.min("day").over(lane_window).alias("since")
    return diffs.select(
        *LANE_CHANNEL_COLUMNS,
        "day",
        "deliveries",
        "level",
        noise.alias("noise"),
        segment_start,
    )


def _split_segments(
    daily_levels: DataFrame, min_days: int, min_change: float
) -> DataFrame:
    """Split each segment at its best valid change point, if any, updating ``since`` from that day onward."""
    segment_window = Window.partitionBy(*_SEGMENT_KEYS)
    day = col("day")
    level = col("level")
    stats = daily_levels.withColumns(
        {
            "count": count("*").over(segment_window),
            "total": group_total(level, _SEGMENT_KEYS),
            "until": F.max(day).over(segment_window),
            "count_before": row_number().over(segment_window.orderBy(day)) - 1,
            "total_before": running_total(level, _SEGMENT_KEYS, day) - level,
        }
    )
    n_before = col("count_before")
    n_after = col("count") - col("count_before")
    change = try_divide(col("total") - col("total_before"), n_after) - try_divide(
        "total_before", n_before
    )
    gain = n_before * n_after / col("count") * change * change
    is_valid_split = (
        (least(n_before, n_after) >= _MIN_ORDER_DAYS)
        & (least(day - col("since"), col("until") - day + 1) >= min_days)
        & (F.abs(change) >= math.log1p(min_change))
        & (gain > _PENALTY * col("noise") * log("count"))
    )
    best_splits = stats.withColumn(
        "best",
        F.max(when(is_valid_split, struct(gain, day))).over(segment_window)["day"],
    )
    updated = best_splits.withColumn(
        "since", when(day >= col("best"), col("best")).otherwise(col("since"))
    )
    return updated.select(*daily_levels.columns, isnotnull("best").alias("was_split"))
