"""Match open order lines with receipts, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, lit

from lanewise.functions.times import whole_days_between
from lanewise.operators.joins import lookup_join
from lanewise.periods import Period
from lanewise.schemas import LANE_CHANNEL_COLUMNS, LANE_CHANNEL_FIELDS
from lanewise.session import run_concurrently
from lanewise.storage.location import Location
from lanewise.storage.scratch import checkpoint
from lanewise.storage.versioned import MonthPartitionedTable

# Receipts have no order line ID, so these columns form the join key. All must be non-null to match.
_MATCH_KEYS = [*LANE_CHANNEL_COLUMNS, "item_guid", "item_charac_guid", "date_orders"]
_MATCH_KEY_FIELDS = f"{LANE_CHANNEL_FIELDS}, item_guid string, item_charac_guid string, date_orders timestamp_ntz"
_RECEIPT_TOTAL_FIELDS = "receipts bigint, first_receipt timestamp_ntz"


def union_orders_and_receipts(
    orders_df: DataFrame, deliveries_df: DataFrame, receipt_period: Period
) -> DataFrame:
    """Union the parsed order and receipt streams. Each row has either an ``order_line_id`` or a ``first_receipt``."""
    receipts_df = deliveries_df.select(
        *_MATCH_KEYS, col("date_receipt").alias("first_receipt")
    )
    matchable_df = receipts_df.filter(receipt_period.holds("first_receipt")).dropna(
        subset=_MATCH_KEYS
    )
    return orders_df.select(*_MATCH_KEYS, "order_line_id").unionByName(
        matchable_df, allowMissingColumns=True
    )


class OrderMatching:
    """Tracks the matching receipt count and earliest receipt time for each order line.

    Lines with the same join key match the same receipts, so a direct stream-stream join would be many-to-many.
    Receipts are pre-aggregated by join key instead, and each line joins to a single total.

    The join key includes the order time, so both tables are partitioned by order month. A batch reads only the
    partitions its rows belong to, however late they arrive.
    """

    def __init__(self, location: Location):
        status_schema = f"{_MATCH_KEY_FIELDS}, order_line_id bigint, {_RECEIPT_TOTAL_FIELDS}, lead bigint"
        self._status = MonthPartitionedTable(
            location / "order_status", status_schema, "date_orders"
        )
        self._totals = MonthPartitionedTable(
            location / "receipt_totals",
            f"{_MATCH_KEY_FIELDS}, {_RECEIPT_TOTAL_FIELDS}",
            "date_orders",
        )

    def statuses(self) -> DataFrame:
        """Return the current status of each order line."""
        return self._status.read().drop(*_MATCH_KEYS)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Update receipt totals, then order statuses, from a micro-batch of :func:`union_orders_and_receipts`."""
        if self._status.has(label):
            return
        is_order_line = isnotnull("order_line_id")
        months = collect_set(self._status.month)
        order_lines, receipts = run_concurrently(
            batch_df.sparkSession,
            lambda: checkpoint(
                batch_df.filter(is_order_line).drop("first_receipt"), months=months
            ),
            lambda: checkpoint(
                _aggregate_receipts(
                    batch_df.filter(~is_order_line).withColumn("receipts", lit(1))
                ),
                months=months,
            ),
        )
        self._totals.append(
            receipts.measures["months"],
            receipts.rows,
            label,
            compact=_aggregate_receipts,
        )
        affected_months = {
            *order_lines.measures["months"],
            *receipts.measures["months"],
        }
        all_lines_df = (
            self._status.read(affected_months)
            .select(*order_lines.rows.columns)
            .union(order_lines.rows)
        )
        status_df = lookup_join(
            all_lines_df,
            _aggregate_receipts(self._totals.read(affected_months)),
            _MATCH_KEYS,
            "left",
        ).fillna({"receipts": 0})
        lead_days = whole_days_between("date_orders", "first_receipt")
        self._status.replace(
            affected_months, status_df.withColumn("lead", lead_days), label
        )


def _aggregate_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy(*_MATCH_KEYS).agg(
        F.sum("receipts").alias("receipts"),
        F.min("first_receipt").alias("first_receipt"),
    )
