"""Data quality audits of the history and the feed: missing, duplicate, inconsistent and late-arriving rows."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    first,
    inline,
    isnull,
    lead,
    least,
    lit,
    lower,
    percentile,
    sequence,
    struct,
    trim,
    trunc,
    weekday,
    when,
)

from lanewise.functions import first_matching_label
from lanewise.functions.percentiles import median
from lanewise.functions.times import (
    truncate_to_day,
    microseconds_between,
    parse_time_lenient,
    whole_days_between,
)
from lanewise.operators.copies import count_row_occurrences
from lanewise.operators.percentiles import (
    compute_high_cardinality_percentiles,
    group_total,
    sum_deliveries,
)
from lanewise.operators.prepare import to_raw_deliveries, with_lead_time
from lanewise.operators.retention import get_next_fetch_period
from lanewise.periods import DAY, SECOND, Period, moved
from lanewise.rules import DELIVERY_TYPES, PLACEHOLDER_GUID
from lanewise.schemas import (
    DELIVERY_COLUMNS,
    LANE_CHANNEL_COLUMNS,
    TYPED_DELIVERY_COLUMNS,
    UNPARSED_COLUMNS,
)
from lanewise.storage.scratch import checkpoint

_MICROSECONDS_PER_HOUR = 3_600_000_000

# The (GUID column, code column) pair for each entity type.
_IDENTIFIER_COLUMNS = {
    "warehouse": ("warehouse_guid", "warehouse_id"),
    "origin": ("fabricator_guid", "fabricator_id"),
    "item": ("item_guid", "item_id"),
}


def exclusion_funnel(deliveries: DataFrame, recent_period: Period) -> DataFrame:
    """Count typed deliveries per channel by the first rule that excludes them from the range report."""
    origin = col("fabricator_guid")
    destination = col("warehouse_guid")
    outcome = first_matching_label(
        bad_time=isnull("lead"),
        under_one_day=col("lead") <= 0,
        too_old=~recent_period.holds("date_receipt"),
        unknown_channel=~col("is_from_supplier").isin(*DELIVERY_TYPES),
        null_end=origin.isNull() | destination.isNull(),
        placeholder_origin=origin == PLACEHOLDER_GUID,
        self_lane=origin == destination,
        lane_only=isnull("offer"),
        otherwise="used",
    )
    by_outcome = with_lead_time(deliveries).groupBy(
        "is_from_supplier", outcome.alias("outcome")
    )
    counts = by_outcome.agg(count("*").alias("row_count"))
    return counts.withColumn(
        "share", col("row_count") / group_total("row_count", ["is_from_supplier"])
    )


def find_lanes_with_duplicates(usable_deliveries: DataFrame) -> DataFrame:
    """Return lanes that contain duplicate rows, with the median lead time before and after deduplication."""
    row_counts = usable_deliveries.groupBy(*DELIVERY_COLUMNS, "lead").agg(
        count("*").alias("deliveries")
    )
    histogram = row_counts.groupBy(*LANE_CHANNEL_COLUMNS, "lead").agg(
        sum_deliveries(),
        count("*").alias("different"),
        F.max("deliveries").alias("copies"),
    )
    lanes = histogram.groupBy(*LANE_CHANNEL_COLUMNS).agg(
        sum_deliveries(),
        F.sum("different").alias("distinct_rows"),
        F.max("copies").alias("most_copies"),
        median().alias("median_all"),
        median(weight="different").alias("median_distinct"),
    )
    return lanes.filter(col("most_copies") > 1)


def find_code_conflicts(deliveries: DataFrame) -> DataFrame:
    """Return GUIDs that map to more than one code, each with its most frequent code."""
    guid_code_pairs = [
        struct(
            lit(kind).alias("kind"), col(guid).alias("guid"), col(code).alias("code")
        )
        for kind, (guid, code) in _IDENTIFIER_COLUMNS.items()
    ]
    pair_counts = (
        deliveries.select(inline(array(*guid_code_pairs)))
        .dropna()
        .groupBy("kind", "guid", "code")
        .count()
    )
    guid_stats = pair_counts.groupBy("kind", "guid").agg(
        count("*").alias("codes"),
        F.min(struct(-col("count"), "code"))["code"].alias("main_code"),
        F.sum("count").alias("row_count"),
        (F.sum("count") - F.max("count")).alias("other_rows"),
    )
    return guid_stats.filter(col("codes") > 1)


def find_guid_variants(deliveries: DataFrame) -> DataFrame:
    """Map GUID variants that differ only by case or surrounding spaces to their most frequent form."""
    columns = {kind: guid for kind, (guid, _) in _IDENTIFIER_COLUMNS.items()} | {
        "variant": "item_charac_guid"
    }
    guids = [
        struct(lit(kind).alias("kind"), col(guid).alias("guid"))
        for kind, guid in columns.items()
    ]
    guid_counts = (
        deliveries.select(inline(array(*guids)))
        .dropna()
        .groupBy("kind", "guid")
        .count()
    )
    variant_window = Window.partitionBy("kind", lower(trim("guid"))).orderBy(
        desc("count"), "guid"
    )
    return guid_counts.select(
        "kind",
        "guid",
        col("count").alias("row_count"),
        first("guid").over(variant_window).alias("main_guid"),
        first("count").over(variant_window).alias("main_rows"),
    ).filter(col("guid") != col("main_guid"))


def repair_timestamps(malformed_deliveries: DataFrame) -> DataFrame:
    """Return typed deliveries in raw form, with leniently parsed timestamps and the resulting ``lead`` appended."""
    receipt_time, order_time = (
        coalesce(parsed, parse_time_lenient(raw))
        for parsed, raw in UNPARSED_COLUMNS.items()
    )
    repaired = to_raw_deliveries(
        malformed_deliveries,
        receipt_time.alias("meant_receipt"),
        order_time.alias("meant_order"),
    )
    return repaired.withColumn(
        "lead", whole_days_between("meant_order", "meant_receipt")
    )


def receipt_shortfalls(
    deliveries: DataFrame,
    report_date: datetime,
    threshold_ratio: float,
    min_baseline: int,
) -> DataFrame:
    """Return days on which a warehouse's typed delivery count is zero or at most ``threshold_ratio`` of its baseline.

    The baseline (``usual``) is the median for the same weekday over the warehouse's healthy weeks: those whose volume
    exceeds ``threshold_ratio`` of the delivery-weighted median weekly volume. Weeks with data loss have few or no
    deliveries, so they lower neither median, however many there are. Days are checked from the first receipt in a
    healthy week up to the day of ``report_date`` (exclusive), and only where the baseline is at least ``min_baseline``.
    """
    day = col("receipt_day")
    warehouse_window = Window.partitionBy("warehouse_guid")
    end_date = lit(report_date.date().isoformat()).cast("date")
    receipts = deliveries.select(
        "warehouse_guid", truncate_to_day("date_receipt").alias("receipt_day")
    ).dropna()
    active_days = (
        receipts.filter(day < end_date).groupBy("warehouse_guid", "receipt_day").count()
    )
    days_to_next = datediff(
        coalesce(lead(day).over(warehouse_window.orderBy(day)), end_date), day
    )
    date_spine = active_days.withColumn("days", days_to_next).withColumn(
        "later", explode(sequence(lit(1), "days"))
    )
    daily_counts = date_spine.select(
        "warehouse_guid",
        date_add(day, col("later") - 1).alias("receipt_day"),
        when(col("later") == 1, col("count")).otherwise(0).alias("deliveries"),
    )
    weekly_total = F.sum("deliveries").over(
        Window.partitionBy("warehouse_guid", trunc(day, "week"))
    )
    weekly_median = percentile("in_week", 0.5, col("deliveries")).over(warehouse_window)
    flagged_days = daily_counts.withColumn("in_week", weekly_total).withColumn(
        "sound", col("in_week") > threshold_ratio * weekly_median
    )
    eligible_days = flagged_days.withColumn(
        "begun", bool_or("sound").over(warehouse_window.orderBy(day))
    ).filter("begun")
    weekday_window = Window.partitionBy("warehouse_guid", weekday(day))
    baseline = percentile(when(col("sound"), col("deliveries")), 0.5).over(
        weekday_window
    )
    with_baseline = eligible_days.select(*daily_counts.columns, baseline.alias("usual"))
    return with_baseline.filter(
        (col("usual") >= min_baseline)
        & (col("deliveries") <= threshold_ratio * col("usual"))
    )


def reconcile(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Count matched, history-only and feed-only typed deliveries per receipt day and channel."""
    counts = count_row_occurrences(TYPED_DELIVERY_COLUMNS, stored=history, served=feed)
    matched_count = least("stored", "served")
    return counts.groupBy(
        truncate_to_day("date_receipt").alias("receipt_day"), "is_from_supplier"
    ).agg(
        F.sum(matched_count).alias("matched"),
        F.sum(col("stored") - matched_count).alias("only_history"),
        F.sum(col("served") - matched_count).alias("only_feed"),
    )


def find_unfetched_rows(
    feed: DataFrame,
    last_receipt: datetime | None,
    run_times: Sequence[datetime],
    step: timedelta = DAY,
) -> DataFrame:
    """Return the typed feed rows after ``last_receipt`` that no run fetches, with a ``reason`` column.

    The reason is ``late`` if a run requested the row's receipt time before it was posted, and ``gap`` if no run
    requested it. Each fetch period depends on the previous run only through the watermark: the latest receipt visible
    to that run. One pass computes those receipts for all runs, and a second filters the rows.
    """
    if last_receipt is None or not run_times:
        return feed.limit(0).withColumn("reason", lit("gap"))
    run_times = sorted(run_times)
    receipt_col = "date_receipt"
    visible_by_run = [
        Period(end=run_time).holds(receipt_col)
        & Period(end=run_time).holds("posted_at")
        for run_time in run_times
    ]
    latest_receipts = feed.agg(
        *[F.max(when(is_visible, col(receipt_col))) for is_visible in visible_by_run]
    ).first()

    watermark, requested_by_run = last_receipt, []
    for run_time, latest_receipt in zip(run_times, latest_receipts):
        period = get_next_fetch_period(watermark, run_time, step)
        requested_by_run.append(period.holds(receipt_col))
        if latest_receipt and period.covers(latest_receipt, latest_receipt):
            watermark = latest_receipt

    is_fetched = reduce(
        or_,
        [
            is_requested & is_visible
            for is_requested, is_visible in zip(requested_by_run, visible_by_run)
        ],
    )
    is_expected = Period(moved(last_receipt, SECOND), run_times[-1]).holds(receipt_col)
    return feed.filter(is_expected & ~is_fetched).withColumn(
        "reason",
        first_matching_label(late=reduce(or_, requested_by_run), otherwise="gap"),
    )


def posting_delays(feed: DataFrame) -> DataFrame:
    """Summarize the receipt-to-posting delay of typed feed rows per warehouse. Percentiles are exact."""
    keys = ["warehouse_guid"]
    delay = microseconds_between("date_receipt", "posted_at").alias("delay")
    delays = checkpoint(feed.select(*keys, delay).dropna()).rows
    totals = delays.groupBy(*keys).agg(
        count("*").alias("deliveries"),
        count_if(col("delay") > 24 * _MICROSECONDS_PER_HOUR).alias("over_day"),
        count_if(col("delay") > 7 * 24 * _MICROSECONDS_PER_HOUR).alias("over_week"),
        F.max("delay").alias("max"),
    )
    delay_stats = totals.join(
        compute_high_cardinality_percentiles(delays, keys, "delay", p50=50, p99=99),
        keys,
    )
    hour_columns = [
        (col(name) / _MICROSECONDS_PER_HOUR).alias(f"{name}_hours")
        for name in ("p50", "p99", "max")
    ]
    return delay_stats.select(
        *keys, "deliveries", "over_day", "over_week", *hour_columns
    )
