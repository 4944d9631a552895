"""Sketch-based statistics for high-cardinality values, using bounded memory per group."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    desc,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    pmod,
    trunc,
    xxhash64,
)

from lanewise.functions.percentiles import band_levels, select_channel_band
from lanewise.functions.times import format_year_month, truncate_to_month
from lanewise.operators.percentiles import sum_deliveries
from lanewise.periods import Period
from lanewise.schemas import LANE_CHANNEL_COLUMNS
from lanewise.storage.scratch import checkpoint

MONTHLY_SKETCHES_SCHEMA = (
    "fabricator_guid string, is_from_supplier int, receipt_month date, "
    "deliveries bigint, first_receipt timestamp_ntz, sketch binary"
)

# Rank error is at most 0.1% of the group size.
_QUANTILE_ACCURACY = 1_000
# Rank error is about 0.35% of the group size, however many sketches are merged. Each sketch stays under 20 kB.
_SKETCH_SIZE = 800
# The relative standard deviation of distinct counts.
_DISTINCT_RELATIVE_ERROR = 0.02
_BUCKETS_PER_HEAVY_HITTER = 64
# Caps the broadcast of frequent buckets at 100,000 entries.
_MIN_SHARE = 1e-5


def estimate_elapsed_ranges(usable: DataFrame) -> DataFrame:
    """Estimate each lane's percentile band in seconds."""
    levels = [level / 100 for level in band_levels()]
    lower, upper = select_channel_band(
        percentile_approx("difference_seconds", levels, _QUANTILE_ACCURACY)
    )
    return usable.groupBy(*LANE_CHANNEL_COLUMNS).agg(
        count("*").alias("deliveries"),
        lower.alias("seconds_from"),
        upper.alias("seconds_to"),
    )


def monthly_sketches(usable: DataFrame) -> DataFrame:
    """Build a KLL sketch of elapsed seconds per origin, channel and receipt month."""
    return usable.groupBy(
        "fabricator_guid",
        "is_from_supplier",
        truncate_to_month("date_receipt").alias("receipt_month"),
    ).agg(
        count("*").alias("deliveries"),
        F.min("date_receipt").alias("first_receipt"),
        kll_sketch_agg_bigint("difference_seconds", _SKETCH_SIZE).alias("sketch"),
    )


def update_sketches(
    stored_sketches: DataFrame, new_sketches: DataFrame, expired_period: Period
) -> DataFrame:
    """Combine new :func:`monthly_sketches` with the stored sketches that cover receipts in ``expired_period``.

    A partially expired month keeps the sketch from when it was complete, unless the new sketch has at least as many
    deliveries. All other months use the new sketch, which reflects cancellations and corrections.
    """
    retained_sketches = stored_sketches.filter(expired_period.holds("first_receipt"))
    candidates = retained_sketches.withColumn("fresh", lit(False)).unionByName(
        new_sketches.withColumn("fresh", lit(True))
    )
    month_window = Window.partitionBy(
        "fabricator_guid", "is_from_supplier", "receipt_month"
    )
    row_number = F.row_number().over(
        month_window.orderBy(desc("deliveries"), desc("fresh"))
    )
    return (
        candidates.withColumn("place", row_number)
        .filter(col("place") == 1)
        .select(*new_sketches.columns)
    )


def estimate_quarterly_quantiles(sketches: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile per quarter by merging :func:`monthly_sketches`."""
    keys = ["fabricator_guid", "is_from_supplier", "receipt_quarter"]
    by_quarter = sketches.withColumn(
        "receipt_quarter", trunc("receipt_month", "quarter")
    ).groupBy(*keys)
    merged = by_quarter.agg(
        sum_deliveries(), kll_merge_agg_bigint("sketch", _SKETCH_SIZE).alias("sketch")
    )
    quantiles = [
        kll_sketch_get_quantile_bigint("sketch", lit(level / 100)).alias(
            f"p{level}_seconds"
        )
        for level in (50, 90)
    ]
    return merged.select(*keys, "deliveries", *quantiles)


def estimate_distinct_offers(deliveries: DataFrame) -> DataFrame:
    """Estimate the number of distinct offers each warehouse received, per month and across ``all`` months."""
    offer_columns = ["item_guid", "item_charac_guid"]
    non_null_rows = deliveries.dropna(
        subset=["date_receipt", "warehouse_guid", *offer_columns]
    )
    keys = ["warehouse_guid", "period"]
    by_period = non_null_rows.withColumn(
        "period", format_year_month("date_receipt")
    ).groupingSets([keys, keys[:1]], *keys)
    offer_counts = by_period.agg(
        count("*").alias("deliveries"),
        approx_count_distinct(xxhash64(*offer_columns), _DISTINCT_RELATIVE_ERROR).alias(
            "offers"
        ),
    )
    return offer_counts.fillna({"period": "all"})


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Return non-null key combinations that make up at least ``min_share`` of the rows, with their count as ``rows``.

    The first pass counts rows per hash bucket. A frequent combination always falls in a frequent bucket, and at most
    ``1 / min_share`` buckets can be frequent. The second pass counts only the combinations in those buckets, which
    include at most 1/64 of the rare ones. The resulting counts are exact.
    """
    if not _MIN_SHARE <= min_share <= 1:
        raise ValueError(
            f"The share must be from {_MIN_SHARE} to 1; count every combination to find rarer ones"
        )
    num_buckets = math.ceil(_BUCKETS_PER_HEAVY_HITTER / min_share)
    hashed = (
        df.select(*keys)
        .dropna()
        .withColumn("_bucket", pmod(xxhash64(*keys), lit(num_buckets)))
    )
    bucket_counts = checkpoint(hashed.groupBy("_bucket").count(), total=F.sum("count"))
    # The tolerance prevents floating-point error from excluding a count that is exactly at the threshold.
    is_frequent = col("count") >= min_share * (bucket_counts.measures["total"] or 0) * (
        1 - 1e-12
    )
    candidates = hashed.join(
        broadcast(bucket_counts.rows.filter(is_frequent)), "_bucket", "left_semi"
    )
    return (
        candidates.groupBy(*keys)
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "rows")
    )
