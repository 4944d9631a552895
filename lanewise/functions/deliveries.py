"""Column expressions for delivery keys, codes and predicates."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, when, xxhash64

from lanewise.functions import ColumnOrName, as_column
from lanewise.rules import DELIVERY_TYPES, PLACEHOLDER_GUID


def offer_key() -> Column:
    """Build the composite key ``item#variant``; null if either part is null."""
    return concat("item_guid", lit("#"), "item_charac_guid")


def channel_from_delivery_type(delivery_type: ColumnOrName) -> Column:
    """Map a feed delivery type to its channel; null for unknown types."""
    delivery_type = as_column(delivery_type)
    return coalesce(
        *[
            when(delivery_type == name, channel)
            for channel, name in DELIVERY_TYPES.items()
        ]
    )


def warehouse_number(code: ColumnOrName = "warehouse_id") -> Column:
    """Cast a warehouse code to long so ``002`` equals ``2``; null unless it is 1-18 digits, optionally space-padded."""
    code = as_column(code)
    return when(code.rlike(r"\A *\d{1,18} *\z"), code.try_cast("long"))


def is_valid_lane(placeholder: str = PLACEHOLDER_GUID) -> Column:
    """Check that the origin is neither the placeholder nor the destination; nulls follow SQL three-valued logic."""
    origin = col("fabricator_guid")
    return (origin != placeholder) & (origin != col("warehouse_guid"))


def fingerprint(*columns: str, seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns. Unlike plain ``xxhash64``, it is sensitive to which columns are null."""
    hash_inputs = [expr for column in columns for expr in (col(column), isnull(column))]
    return xxhash64(lit(seed), *hash_inputs)
