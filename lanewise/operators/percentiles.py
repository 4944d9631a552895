"""Exact grouped percentiles without shuffling all of a group's rows to one partition.

Lead times are small integers. Counting deliveries per key and lead time, which Spark partially aggregates before
the shuffle, reduces even a billion-row lane to a few hundred rows. All whole-day statistics use this histogram.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    ceil,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    shiftright,
    when,
)

from lanewise.functions import ColumnOrName
from lanewise.functions.percentiles import (
    band_levels,
    round_bound,
    median,
    percentiles,
    select_channel_band,
)
from lanewise.operators.joins import lookup_join
from lanewise.rules import PERCENTILE_BANDS, Bands
from lanewise.storage.scratch import checkpoint

# Number of low-order bits dropped when bucketing in each pass of :func:`compute_high_cardinality_percentiles`.
_REFINEMENT_SHIFTS = (32, 16, 0)


def build_lead_histogram(deliveries: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Count the deliveries per key and lead time."""
    return deliveries.groupBy(*keys, "lead").agg(count("*").alias("deliveries"))


def roll_up_histogram(histogram: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Re-aggregate a histogram by the given keys."""
    return histogram.groupBy(*keys, "lead").agg(sum_deliveries())


def sum_deliveries() -> Column:
    """Return an aggregate expression that sums ``deliveries`` and keeps the column name."""
    return F.sum("deliveries").alias("deliveries")


def running_total(
    value: ColumnOrName, keys: Sequence[str], order_by: ColumnOrName = "lead"
) -> Column:
    """Return the cumulative sum of ``value`` per key, including the current row. Intended for pre-aggregated rows."""
    return F.sum(value).over(
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def group_total(value: ColumnOrName, keys: Sequence[str]) -> Column:
    """Return the sum of ``value`` over a window partitioned by ``keys``. Intended for pre-aggregated rows."""
    return F.sum(value).over(Window.partitionBy(*keys))


def compute_medians(
    histogram: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Compute the ``deliveries`` count and the median lead time, as ``output_column``, per key."""
    return histogram.groupBy(*keys).agg(sum_deliveries(), median().alias(output_column))


def bounds(
    histogram: DataFrame, keys: Sequence[str], bands: Bands = PERCENTILE_BANDS
) -> DataFrame:
    """Compute ``deliveries`` and the channel's band (``days_from``, ``days_to``) per key. The channel must be a key."""
    lower, upper = select_channel_band(percentiles(band_levels(bands)), bands)
    return histogram.groupBy(*keys).agg(
        sum_deliveries(), lower.alias("days_from"), upper.alias("days_to")
    )


def with_rounded_bounds(ranges: DataFrame) -> DataFrame:
    """Round ``days_from`` and ``days_to`` to six decimals for comparison with lead times or each other."""
    return ranges.withColumns(
        {bound: round_bound(bound) for bound in ("days_from", "days_to")}
    )


def compute_percentile_levels(
    deliveries: DataFrame, keys: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Return one row per key and level, with the lead time percentile as ``days``. Null keys are dropped."""
    histogram = build_lead_histogram(deliveries.dropna(subset=[*keys, "lead"]), *keys)
    percentiles_by_key = histogram.groupBy(*keys).agg(
        sum_deliveries(), percentiles(levels).alias("days")
    )
    level_day_pairs = arrays_zip(
        lit([float(level) for level in levels]).alias("level"), "days"
    )
    return percentiles_by_key.select(
        *keys, "deliveries", inline(level_day_pairs)
    ).select(*keys, "level", "deliveries", "days")


def compute_high_cardinality_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, **levels: float
) -> DataFrame:
    """Compute exact percentiles of high-cardinality integers, such as microseconds, with one column per keyword.

    A histogram of such values would be as large as the input, so this uses radix selection: count the rows per
    coarse bucket, keep the buckets that contain the target ranks, and refine only those. ``rows`` is scanned
    three times and never sorted. Keys and values must not be null.
    """
    positions = {
        name: (col("_count") - 1) * (level / 100) for name, level in levels.items()
    }
    target_ranks = array_distinct(
        array(
            *[
                round_fn(position)
                for position in positions.values()
                for round_fn in (floor, ceil)
            ]
        )
    )
    bucket_keys = [*keys, "_range"]

    def count_sub_buckets(candidates: DataFrame, shift: int) -> DataFrame:
        bucket_counts = candidates.groupBy(
            *bucket_keys, shiftright(col(value).cast("long"), shift).alias("_part")
        ).count()
        return bucket_counts.withColumn(
            "_before", running_total("count", bucket_keys, "_part") - col("count")
        )

    def select_target_buckets(bucket_counts: DataFrame) -> DataFrame:
        offset = col("_skip") - col("_before")
        matched = bucket_counts.filter((offset >= 0) & (offset < col("count")))
        return matched.select(
            *keys,
            "_count",
            "_rank",
            col("_part").alias("_range"),
            offset.alias("_skip")
        )

    coarse_buckets = count_sub_buckets(
        rows.withColumn("_range", lit(0)), _REFINEMENT_SHIFTS[0]
    )
    with_ranks = coarse_buckets.withColumn(
        "_count", group_total("count", bucket_keys)
    ).withColumn("_rank", explode(target_ranks))
    target_buckets = select_target_buckets(with_ranks.withColumn("_skip", col("_rank")))
    for previous_shift, shift in zip(_REFINEMENT_SHIFTS, _REFINEMENT_SHIFTS[1:]):
        parent_buckets = checkpoint(target_buckets)
        bucketed_rows = rows.withColumn(
            "_range", shiftright(col(value).cast("long"), previous_shift)
        )
        target_buckets = select_target_buckets(
            count_sub_buckets(
                lookup_join(bucketed_rows, parent_buckets, bucket_keys, "left_semi"),
                shift,
            ).join(parent_buckets.rows, bucket_keys)
        )

    def interpolate(position: Column) -> Column:
        low, high = (
            F.max(when(col("_rank") == round_fn(position), col("_range")))
            for round_fn in (floor, ceil)
        )
        return low + (high - low) * (position - floor(position))

    percentile_columns = [
        interpolate(position).alias(name) for name, position in positions.items()
    ]
    return (
        target_buckets.groupBy(*keys, "_count").agg(*percentile_columns).drop("_count")
    )
