"""Convert between raw string deliveries and typed rows with lead times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from lanewise.functions import with_pushdown_barrier
from lanewise.functions.deliveries import (
    channel_from_delivery_type,
    is_valid_lane,
    offer_key,
)
from lanewise.functions.times import (
    format_time,
    parse_time,
    seconds_between,
    seconds_to_whole_days,
)
from lanewise.rules import DELIVERY_TYPES, PLACEHOLDER_GUID
from lanewise.schemas import DELIVERY_COLUMNS, TIME_COLUMNS, UNPARSED_COLUMNS

# Maps internal column names to the names used by consumers of the range report.
PUBLISHED_COLUMN_NAMES = {
    "fabricator_guid": "PlacementFromId",
    "warehouse_guid": "PlacementToId",
    "is_from_supplier": "IsFromSupplier",
    "offer": "Offer",
    "days_to": "DaysTo",
    "days_from": "DaysFrom",
}

LEAD_TIME_FACTS_SCHEMA = (
    "date_receipt timestamp_ntz, date_orders timestamp_ntz, PlacementFromId string, PlacementToId string, "
    "warehouse_id string, IsFromSupplier int, Offer string, difference_seconds bigint, delivery bigint"
)


def parse_times(df: DataFrame) -> DataFrame:
    """Parse the time columns as timestamps. Malformed values become null and are preserved in separate columns."""
    columns = df.columns
    time_columns = [column for column in TIME_COLUMNS if column in columns]
    parsed = df.select(
        "*",
        *[
            with_pushdown_barrier(parse_time(column)).alias(f"_{column}")
            for column in time_columns
        ],
    )
    return parsed.select(
        *[
            col(f"_{column}").alias(column) if column in time_columns else column
            for column in columns
        ],
        *[
            when(isnull(f"_{column}"), col(column)).alias(UNPARSED_COLUMNS[column])
            for column in time_columns
        ],
    )


def to_raw_deliveries(deliveries: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Restore the eleven delivery columns exactly as they were before :func:`parse_times`, plus ``extra_columns``."""
    return deliveries.select(
        *[
            (
                coalesce(format_time(column), UNPARSED_COLUMNS[column]).alias(column)
                if column in TIME_COLUMNS
                else column
            )
            for column in DELIVERY_COLUMNS
        ],
        *extra_columns,
    )


def with_channel(feed_rows: DataFrame) -> DataFrame:
    """Replace ``delivery_type`` with ``is_from_supplier``, dropping rows whose type does not map to a channel."""
    known_type_rows = feed_rows.filter(
        col("delivery_type").isin(*DELIVERY_TYPES.values())
    )
    return known_type_rows.withColumn(
        "is_from_supplier", channel_from_delivery_type("delivery_type")
    ).drop("delivery_type")


def filter_by_channel(deliveries: DataFrame, channel: int | str) -> DataFrame:
    """Filter deliveries to one channel. Pass ``channel`` as a string if the column is a string, as in CSV exports."""
    return deliveries.filter(col("is_from_supplier") == channel)


def with_lead_time(deliveries: DataFrame) -> DataFrame:
    """Add ``offer``, ``difference_seconds`` and ``lead`` to typed deliveries. Nothing is filtered."""
    with_elapsed = deliveries.withColumn(
        "difference_seconds",
        with_pushdown_barrier(seconds_between("date_orders", "date_receipt")),
    )
    return with_elapsed.withColumns(
        {"offer": offer_key(), "lead": seconds_to_whole_days("difference_seconds")}
    )


def filter_positive_lead_time(deliveries: DataFrame) -> DataFrame:
    """Keep typed deliveries with a lead time of at least one full day; shorter ones are bookkeeping entries."""
    return with_lead_time(deliveries).filter(col("lead") > 0)


def filter_usable_deliveries(
    deliveries: DataFrame, placeholder_guid: str = PLACEHOLDER_GUID
) -> DataFrame:
    """Keep typed deliveries usable for statistics: a known channel, a valid lane and a positive lead time."""
    is_known_channel = col("is_from_supplier").isin(*DELIVERY_TYPES)
    return filter_positive_lead_time(
        deliveries.filter(is_known_channel & is_valid_lane(placeholder_guid))
    )


def with_published_names(df: DataFrame) -> DataFrame:
    """Rename the lane, channel, offer and bound columns to their published names."""
    return df.withColumnsRenamed(PUBLISHED_COLUMN_NAMES)


def lead_time_facts(deliveries: DataFrame, *extra_columns: Column) -> DataFrame:
    """Project typed deliveries to :data:`LEAD_TIME_FACTS_SCHEMA`, plus ``extra_columns``. No rows are filtered out."""
    return with_published_names(
        with_lead_time(deliveries).select(
            *TIME_COLUMNS,
            "fabricator_guid",
            "warehouse_guid",
            "warehouse_id",
            "is_from_supplier",
            "offer",
            "difference_seconds",
            col("lead").alias("delivery"),
            *extra_columns,
        )
    )
