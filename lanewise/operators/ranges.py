"""Compute delivery ranges ("from N to M days") and look them up for orders and receipts."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from lanewise.functions.deliveries import offer_key
from lanewise.functions.times import truncate_to_day
from lanewise.operators.joins import lookup_join_many
from lanewise.operators.percentiles import (
    bounds,
    roll_up_histogram,
    with_rounded_bounds,
)
from lanewise.operators.prepare import filter_usable_deliveries, with_published_names
from lanewise.periods import DAY, Period, moved
from lanewise.rules import PERCENTILE_BANDS, LOOKBACK_DAYS, Bands
from lanewise.schemas import LANE_CHANNEL_COLUMNS, LANE_CHANNEL_FIELDS
from lanewise.storage.scratch import checkpoint

# Sentinel offer key for lane-level rows. It cannot collide with a real offer key, which always contains a '#'.
ANY_OFFER = ""

RANGE_KEYS = [*LANE_CHANNEL_COLUMNS, "offer"]
RANGES_SCHEMA = f"{LANE_CHANNEL_FIELDS}, offer string, days_to double, days_from double"
RANGE_REPORT_SCHEMA = "PlacementFromId string, PlacementToId string, IsFromSupplier int, Offer string, DaysTo double, DaysFrom double"
TRACKED_RANGES_SCHEMA = f"{RANGES_SCHEMA}, report_date date, change string, previous_from double, previous_to double"


def get_lookback_period(
    report_date: datetime, lookback_days: int = LOOKBACK_DAYS
) -> Period:
    """Return the receipt period for a range report. It has no upper bound, so post-dated receipts are included."""
    return Period(start=moved(report_date, -DAY * lookback_days))


def compute_recent_ranges(
    deliveries: DataFrame,
    report_date: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    bands: Bands = PERCENTILE_BANDS,
) -> DataFrame:
    """Compute ranges from typed deliveries received since ``lookback_days`` before ``report_date``."""
    recent = deliveries.filter(
        get_lookback_period(report_date, lookback_days).holds("date_receipt")
    )
    # Most offers have few rows, so pre-aggregating would only add a shuffle. The percentile aggregates map-side.
    return _compute_ranges(
        _explode_to_offer_and_lane_grains(
            filter_usable_deliveries(recent).withColumn("deliveries", lit(1))
        ),
        bands,
    )


def build_offer_and_lane_histogram(histogram: DataFrame) -> DataFrame:
    """Count each delivery under both its offer and ``ANY_OFFER``, or only under ``ANY_OFFER`` if its offer is null."""
    return roll_up_histogram(_explode_to_offer_and_lane_grains(histogram), *RANGE_KEYS)


def compute_offer_and_lane_ranges(
    histogram: DataFrame, bands: Bands = PERCENTILE_BANDS
) -> DataFrame:
    """Compute ranges at the (lane, channel, offer) and (lane, channel) grains, both directly from delivery counts."""
    return _compute_ranges(build_offer_and_lane_histogram(histogram), bands)


def _explode_to_offer_and_lane_grains(histogram: DataFrame) -> DataFrame:
    return histogram.withColumn(
        "offer", explode(array("offer", lit(ANY_OFFER)))
    ).filter(isnotnull("offer"))


def _compute_ranges(histogram: DataFrame, bands: Bands) -> DataFrame:
    return bounds(histogram, RANGE_KEYS, bands).select(
        *RANGE_KEYS, "days_to", "days_from"
    )


def build_range_report(
    deliveries: DataFrame,
    report_date: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    bands: Bands = PERCENTILE_BANDS,
) -> DataFrame:
    """Return the result of :func:`compute_recent_ranges` with the published column names."""
    return with_published_names(
        compute_recent_ranges(deliveries, report_date, lookback_days, bands)
    )


def upsert_ranges(
    stored_ranges: DataFrame, new_ranges: DataFrame, report_date: datetime
) -> DataFrame:
    """Upsert new ranges into the stored ranges and label each key with its change type.

    Keys missing from the new report are retained, because a stale range is more useful to customers than none.
    """
    previous = stored_ranges.select(
        *RANGE_KEYS,
        col("days_from").alias("previous_from"),
        col("days_to").alias("previous_to"),
        col("report_date").alias("previous_date"),
    )
    incoming = with_rounded_bounds(new_ranges).withColumn(
        "report_date", lit(report_date.date())
    )
    is_unchanged = (col("days_from") == col("previous_from")) & (
        col("days_to") == col("previous_to")
    )
    change_type = (
        when(isnull("previous_date"), "inserted")
        .when(isnull("report_date"), "kept")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return incoming.join(previous, RANGE_KEYS, "full").select(
        *RANGE_KEYS,
        coalesce("days_to", "previous_to").alias("days_to"),
        coalesce("days_from", "previous_from").alias("days_from"),
        coalesce("report_date", "previous_date").alias("report_date"),
        change_type.alias("change"),
        "previous_from",
        "previous_to",
    )


class PromiseLookup:
    """Checkpointed ranges for repeated lookups. Uses the offer-level range, falling back to the lane-level range."""

    def __init__(self, ranges: DataFrame):
        self._offers = checkpoint(with_rounded_bounds(ranges))
        lane_ranges = self._offers.rows.filter(col("offer") == ANY_OFFER).drop("offer")
        self._lanes = checkpoint(
            lane_ranges.withColumnsRenamed({"days_from": "_from", "days_to": "_to"})
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``offer``, ``days_from``, ``days_to`` and their ``basis``: ``offer``, ``lane`` or ``none``."""
        lookups = [(self._lanes, LANE_CHANNEL_COLUMNS), (self._offers, RANGE_KEYS)]
        joined = lookup_join_many(df.withColumn("offer", offer_key()), lookups, "left")
        basis = (
            when(isnotnull("days_to"), "offer")
            .when(isnotnull("_to"), "lane")
            .otherwise("none")
        )
        return joined.withColumns(
            {
                "basis": basis,
                "days_from": coalesce("days_from", "_from"),
                "days_to": coalesce("days_to", "_to"),
            }
        ).drop("_from", "_to")


def compute_order_promises(
    orders: DataFrame, promise_lookup: PromiseLookup, report_date: datetime
) -> DataFrame:
    """Compute the range, due date and overdue flag for each typed open order line."""
    due_date = date_add(truncate_to_day("date_orders"), ceil("days_to").cast("int"))
    return promise_lookup.attach(orders).select(
        "order_line_id",
        "basis",
        "days_from",
        "days_to",
        due_date.alias("due_date"),
        (due_date < report_date.date()).alias("overdue"),
    )


def fastest_sources(ranges: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` fastest sources per offer and destination, ranked by upper bound first."""
    offer_window = Window.partitionBy("warehouse_guid", "offer")
    rank_window = offer_window.orderBy(
        "days_to", "days_from", "fabricator_guid", "is_from_supplier"
    )
    offer_ranges = with_rounded_bounds(ranges.filter(col("offer") != ANY_OFFER))
    return offer_ranges.select(
        "warehouse_guid",
        "offer",
        row_number().over(rank_window).alias("source_rank"),
        "fabricator_guid",
        "is_from_supplier",
        "days_from",
        "days_to",
        count("*").over(offer_window).alias("sources"),
    ).filter(col("source_rank") <= top)
