"""Lead time distributions, trends and anomalies per lane. Every function takes usable deliveries.

Window functions run over each lane's histogram rather than its deliveries, so high-volume lanes do not cause skew.
"""

from datetime import datetime
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    date_add,
    datediff,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    regr_slope,
    sqrt,
    try_divide,
    when,
)

from lanewise.functions import first_matching_label
from lanewise.functions.percentiles import (
    round_bound,
    mean,
    median,
    named_percentiles,
    percentiles,
)
from lanewise.functions.times import (
    truncate_to_day,
    days_between,
    monday_of,
    time_literal,
)
from lanewise.operators.joins import combine_measures, lookup_join
from lanewise.operators.percentiles import (
    group_total,
    build_lead_histogram,
    compute_medians,
    running_total,
    sum_deliveries,
)
from lanewise.operators.ranges import (
    ANY_OFFER,
    RANGE_KEYS,
    build_offer_and_lane_histogram,
)
from lanewise.periods import Period
from lanewise.schemas import LANE_CHANNEL_COLUMNS
from lanewise.storage.scratch import checkpoint

# The two-sample Kolmogorov-Smirnov coefficient for a significance level of 5%.
_DRIFT_COEFFICIENT = 1.36


def distribution(usable: DataFrame) -> DataFrame:
    """Return each lane's lead time histogram with the cumulative share of deliveries (empirical CDF)."""
    cumulative_share = running_total("deliveries", LANE_CHANNEL_COLUMNS) / group_total(
        "deliveries", LANE_CHANNEL_COLUMNS
    )
    return build_lead_histogram(usable, *LANE_CHANNEL_COLUMNS).withColumn(
        "share_within", cumulative_share
    )


def compare_long_run_and_recent(usable: DataFrame, recent: DataFrame) -> DataFrame:
    """Return each lane's median over ``usable``, its median and mean over ``recent``, and the min and max median."""
    overall_medians = (
        build_lead_histogram(usable, *LANE_CHANNEL_COLUMNS)
        .groupBy(*LANE_CHANNEL_COLUMNS)
        .agg(median().alias("overall_p50"))
    )
    recent_by_lane = build_lead_histogram(recent, *LANE_CHANNEL_COLUMNS).groupBy(
        *LANE_CHANNEL_COLUMNS
    )
    combined = combine_measures(
        [
            overall_medians,
            recent_by_lane.agg(
                median().alias("recent_p50"), mean().alias("recent_mean")
            ),
        ],
        LANE_CHANNEL_COLUMNS,
    )
    median_columns = ("overall_p50", "recent_p50")
    has_recent = isnotnull("recent_p50")
    return combined.withColumns(
        {
            "lower_p50": when(has_recent, least(*median_columns)),
            "upper_p50": when(has_recent, greatest(*median_columns)),
        }
    )


def find_outliers(usable: DataFrame, iqr_multiplier: float) -> DataFrame:
    """Return deliveries more than ``iqr_multiplier`` IQRs outside their lane's quartiles (minimum IQR: one day)."""
    quartiles = (
        build_lead_histogram(usable, *LANE_CHANNEL_COLUMNS)
        .groupBy(*LANE_CHANNEL_COLUMNS)
        .agg(*named_percentiles(q1=25, q3=75))
    )
    lead = col("lead")
    q1 = col("q1")
    q3 = col("q3")
    margin = iqr_multiplier * greatest(q3 - q1, lit(1.0))
    side = first_matching_label(fast=lead < q1 - margin, slow=lead > q3 + margin).alias(
        "side"
    )
    deliveries = usable.select(
        *LANE_CHANNEL_COLUMNS, "item_guid", "date_orders", "date_receipt", "lead"
    )
    return (
        lookup_join(deliveries, quartiles, LANE_CHANNEL_COLUMNS)
        .select("*", side)
        .filter(isnotnull("side"))
    )


def detect_drift(usable: DataFrame, recent_period: Period) -> DataFrame:
    """Compare each lane's recent and earlier lead times with a two-sample Kolmogorov-Smirnov test."""
    is_recent = recent_period.holds("date_receipt")
    histogram = usable.groupBy(*LANE_CHANNEL_COLUMNS, "lead").agg(
        count_if(is_recent).alias("recent"), count_if(~is_recent).alias("earlier")
    )
    recent_cdf, earlier_cdf = (
        try_divide(
            running_total(sample, LANE_CHANNEL_COLUMNS),
            group_total(sample, LANE_CHANNEL_COLUMNS),
        )
        for sample in ("recent", "earlier")
    )
    cdf_gaps = histogram.withColumn("gap", F.abs(recent_cdf - earlier_cdf)).filter(
        isnotnull("gap")
    )
    n, m = F.sum("recent"), F.sum("earlier")
    return cdf_gaps.groupBy(*LANE_CHANNEL_COLUMNS).agg(
        n.alias("recent_rows"),
        m.alias("earlier_rows"),
        F.max("gap").alias("distance"),
        (
            F.max("gap") > _DRIFT_COEFFICIENT * sqrt((n + m) / (n.cast("double") * m))
        ).alias("drifted"),
        (median(weight="recent") - median(weight="earlier")).alias("median_shift"),
    )


def bootstrap_median_intervals(usable: DataFrame, confidence: float) -> DataFrame:
    """Approximate a bootstrap confidence interval for each lane's median without resampling.

    The number of resampled values below a given value is binomial. The rank of the resampled median is therefore
    approximately normal around the middle rank, with a standard deviation of sqrt(n) / 2.
    """
    count = col("lane_deliveries")
    rank_margin = NormalDist().inv_cdf((1 + confidence) / 2) * sqrt(count) / 2

    def get_lead_at_offset(offset: Column) -> Column:
        rank = least(F.round((count - 1) / 2 + offset), count - 1)
        return F.min(when(col("so_far") > rank, col("lead"))).cast("double")

    cumulative_histogram = build_lead_histogram(
        usable, *LANE_CHANNEL_COLUMNS
    ).withColumns(
        {
            "so_far": running_total("deliveries", LANE_CHANNEL_COLUMNS),
            "lane_deliveries": group_total("deliveries", LANE_CHANNEL_COLUMNS),
        }
    )
    return cumulative_histogram.groupBy(*LANE_CHANNEL_COLUMNS).agg(
        sum_deliveries(),
        median().alias("median"),
        get_lead_at_offset(-rank_margin).alias("low"),
        get_lead_at_offset(rank_margin).alias("high"),
    )


def fit_trends(usable: DataFrame, projection_date: datetime) -> DataFrame:
    """Fit a linear regression of lead time on receipt time for each lane with receipts on at least two days."""
    with_day_offset = usable.withColumn(
        "day", days_between(time_literal(projection_date), "date_receipt")
    )
    slope = when(F.min("lead") == F.max("lead"), 0.0).otherwise(
        regr_slope("lead", "day")
    )
    trends = with_day_offset.groupBy(*LANE_CHANNEL_COLUMNS).agg(
        F.count("*").alias("deliveries"),
        slope.alias("slope"),
        (avg("lead") - slope * avg("day")).alias("projected_days"),
        (
            truncate_to_day(F.min("date_receipt"))
            < truncate_to_day(F.max("date_receipt"))
        ).alias("several_days"),
    )
    return trends.filter("several_days").drop("several_days")


def order_completion(usable: DataFrame) -> DataFrame:
    """Per lane, count orders split across days and compute lead time percentiles for first and last receipts.

    Rows with the same lane, channel and order time are treated as one order.
    """
    orders = usable.groupBy(*LANE_CHANNEL_COLUMNS, "date_orders").agg(
        F.min("lead").alias("first"),
        F.max("lead").alias("last"),
        (
            truncate_to_day(F.min("date_receipt"))
            < truncate_to_day(F.max("date_receipt"))
        ).alias("split"),
    )
    order_histogram = orders.groupBy(*LANE_CHANNEL_COLUMNS, "first", "last").agg(
        F.count("*").alias("orders"), count_if("split").alias("split")
    )
    return order_histogram.groupBy(*LANE_CHANNEL_COLUMNS).agg(
        F.sum("orders").alias("order_count"),
        F.sum("split").alias("split_orders"),
        *named_percentiles("first", "orders", p50_first=50),
        *named_percentiles("last", "orders", p50_last=50, p90_last=90),
    )


def compute_weekday_profile(usable: DataFrame) -> DataFrame:
    """Compute mean lead time and excess over the lane median per origin, channel and order weekday (1 is Monday)."""
    weekday = (F.weekday(truncate_to_day("date_orders")) + 1).alias("weekday")
    excess = col("lead") - median().over(Window.partitionBy(*LANE_CHANNEL_COLUMNS))
    histogram = build_lead_histogram(usable, *LANE_CHANNEL_COLUMNS, weekday).withColumn(
        "excess", excess
    )
    return histogram.groupBy("fabricator_guid", "is_from_supplier", "weekday").agg(
        sum_deliveries(), mean().alias("mean_lead"), mean("excess").alias("mean_excess")
    )


def compute_seasonal_delays(usable: DataFrame, as_of: datetime) -> DataFrame:
    """Compare lead times with their lane's baseline, aggregated by channel and order week.

    ``factor`` is the geometric mean of lead time divided by the lane median; ``slow_share`` is the share above the
    lane's p90. Only fully observed weeks count: those starting on or after the lane's first receipt and ending at
    least p90 days before ``as_of``. Earlier weeks are biased toward slow orders, and later weeks toward fast ones.
    """
    lane_window = Window.partitionBy(*LANE_CHANNEL_COLUMNS)
    histogram = usable.groupBy(
        *LANE_CHANNEL_COLUMNS, monday_of("date_orders").alias("order_week"), "lead"
    ).agg(
        F.count("*").alias("deliveries"), F.min("date_receipt").alias("first_receipt")
    )
    with_baseline = histogram.withColumns(
        {
            "usual": percentiles([50, 90]).over(lane_window),
            "first_receipt": F.min("first_receipt").over(lane_window),
        }
    )
    week = col("order_week")
    lead = col("lead")
    p50 = col("usual")[0]
    p90 = round_bound(col("usual")[1])
    is_fully_observed = (week >= truncate_to_day("first_receipt")) & (
        datediff(lit(as_of.date()), date_add(week, 7)) >= p90
    )
    return (
        with_baseline.filter(is_fully_observed)
        .groupBy("is_from_supplier", "order_week")
        .agg(
            sum_deliveries(),
            exp(mean(log(lead / p50))).alias("factor"),
            mean((lead > p90).cast("int")).alias("slow_share"),
        )
    )


def slow_offers(usable: DataFrame, factor: float, min_deliveries: int) -> DataFrame:
    """Return offers with at least ``min_deliveries`` whose median is at least ``factor`` times the lane median."""
    histogram = build_offer_and_lane_histogram(usable.withColumn("deliveries", lit(1)))
    eligible_medians = checkpoint(
        compute_medians(histogram, RANGE_KEYS, "offer_median").filter(
            col("deliveries") >= min_deliveries
        )
    )
    is_lane_level = col("offer") == ANY_OFFER
    lane_medians = eligible_medians.rows.filter(is_lane_level).select(
        *LANE_CHANNEL_COLUMNS, col("offer_median").alias("lane_median")
    )
    offers = lookup_join(
        eligible_medians.rows.filter(~is_lane_level), lane_medians, LANE_CHANNEL_COLUMNS
    )
    return offers.filter(col("offer_median") >= factor * col("lane_median"))


def lapsed_offers(
    usable: DataFrame, recent_period: Period, lanes_with_ranges: DataFrame
) -> DataFrame:
    """Return offers with no receipt in ``recent_period``, flagging whether their lane is in ``lanes_with_ranges``."""
    by_offer = usable.filter(isnotnull("offer")).groupBy(*RANGE_KEYS)
    offer_stats = by_offer.agg(
        F.count("*").alias("deliveries"), F.max("date_receipt").alias("last_receipt")
    )
    lane_flags = (
        lanes_with_ranges.select(*LANE_CHANNEL_COLUMNS)
        .distinct()
        .withColumn("lane_has_range", lit(True))
    )
    lapsed = lookup_join(
        offer_stats.filter(~recent_period.holds("last_receipt")),
        lane_flags,
        LANE_CHANNEL_COLUMNS,
        "left",
    )
    return lapsed.fillna({"lane_has_range": False})
