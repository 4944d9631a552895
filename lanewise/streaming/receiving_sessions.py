"""Incremental sessionization of receipts by warehouse."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    make_dt_interval,
    sequence,
    size,
    struct,
    when,
)

from lanewise.functions.times import month_index, seconds_between
from lanewise.operators.joins import lookup_join
from lanewise.operators.percentiles import sum_deliveries
from lanewise.periods import SECOND
from lanewise.storage.location import Location
from lanewise.storage.scratch import Checkpoint, checkpoint
from lanewise.storage.versioned import MonthPartitionedTable

_WAREHOUSE_KEYS = ["warehouse_guid"]
_MONTH_KEYS = [*_WAREHOUSE_KEYS, "month"]
_SLOT_KEYS = [*_WAREHOUSE_KEYS, "slot"]
_SLOTS_SCHEMA = (
    "warehouse_guid string, slot bigint, fabricator_guid string, "
    "first timestamp_ntz, last timestamp_ntz, deliveries bigint"
)
_SESSIONS_SCHEMA = "warehouse_guid string, session_start timestamp_ntz, session_end timestamp_ntz, deliveries bigint, origins bigint"


class ReceivingSessions:
    """Sessions of consecutive receipts at most ``gap`` apart. A late-arriving receipt can extend or merge sessions.

    Receipts are pre-aggregated into fixed time slots of length ``gap``. Receipts in one slot always share a session,
    so sessionization sorts only a warehouse's slots, regardless of receipt volume. Spark's ``session_window``
    would shuffle all of a warehouse's receipts to one task and drop those older than the watermark.

    Slots and sessions are partitioned by month. A batch reads the partitions around its receipts and those
    spanned by any overlapping sessions.
    """

    def __init__(self, location: Location, gap: timedelta):
        self.table = MonthPartitionedTable(
            location / "sessions", _SESSIONS_SCHEMA, "session_start"
        )
        self._slots = MonthPartitionedTable(location / "slots", _SLOTS_SCHEMA, "first")
        self._gap_seconds = gap // SECOND

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Add a micro-batch of parsed receipts to the slots, and rebuild the affected sessions."""
        if self.table.has(label):
            return
        receipt_time = col("date_receipt")
        gap = make_dt_interval(secs=lit(self._gap_seconds))
        receipts_df = batch_df.dropna(
            subset=["date_receipt", *_WAREHOUSE_KEYS]
        ).withColumns(
            {
                "slot": self._slot_of(receipt_time),
                "first": receipt_time,
                "last": receipt_time,
                "deliveries": lit(1),
            }
        )
        batch_slots = checkpoint(
            _aggregate_by_slot_and_origin(receipts_df),
            months=collect_set(self._slots.month),
        )
        self._slots.append(
            batch_slots.measures["months"],
            batch_slots.rows,
            label,
            compact=_aggregate_by_slot_and_origin,
        )

        monthly_groups = batch_slots.rows.groupBy(*_WAREHOUSE_KEYS, self._slots.month)
        batch_spans_df = monthly_groups.agg(
            _span_struct(F.min("first") - gap, F.max("last") + gap)
        ).select(*_WAREHOUSE_KEYS, "span")
        max_session_months = self.table.notes().get("longest_in_months", 0)
        lookup_spans = _group_spans_by_month(
            batch_spans_df, months_before=max_session_months
        )
        stored_df = _with_overlapping_spans(
            self.table, lookup_spans, "session_start", "session_end"
        )

        overlaps_df = stored_df.select(
            *_WAREHOUSE_KEYS,
            explode("met").alias("span"),
            "session_start",
            "session_end"
        )
        expanded_span = _span_struct(
            F.min(least("span.since", "session_start")),
            F.max(greatest("span.until", "session_end")),
        )
        combined_df = batch_spans_df.unionByName(overlaps_df, allowMissingColumns=True)
        rebuild_spans = _group_spans_by_month(
            combined_df.groupBy(*_WAREHOUSE_KEYS, col("span").alias("reach")).agg(
                expanded_span
            )
        )
        slots_df = _with_overlapping_spans(
            self._slots, rebuild_spans, "first", "last"
        ).filter(size("met") > 0)
        rebuilt_sessions = checkpoint(
            self._sessions(slots_df),
            longest=F.max(month_index("session_end") - self.table.month),
        )

        unchanged_df = stored_df.filter(size("met") == 0).select(
            *rebuilt_sessions.rows.columns
        )
        notes = {
            "longest_in_months": max(
                max_session_months, rebuilt_sessions.measures["longest"] or 0
            )
        }
        self.table.replace(
            lookup_spans.measures["months"],
            unchanged_df.union(rebuilt_sessions.rows),
            label,
            notes,
        )

    def _slot_of(self, timestamp: Column) -> Column:
        return floor(
            seconds_between(lit("1970-01-01").cast("timestamp_ntz"), timestamp)
            / self._gap_seconds
        )

    def _sessions(self, slots: DataFrame) -> DataFrame:
        spans_df = slots.groupBy(*_SLOT_KEYS).agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        warehouse_window = Window.partitionBy(*_WAREHOUSE_KEYS).orderBy("slot")
        within_gap = (
            seconds_between(lag("last").over(warehouse_window), "first")
            <= self._gap_seconds
        )
        boundaries_df = spans_df.withColumn(
            "opens", when(within_gap, None).otherwise(col("first"))
        )
        slot_sessions_df = boundaries_df.select(
            *_SLOT_KEYS, F.max("opens").over(warehouse_window).alias("session_start")
        )
        return (
            lookup_join(slots, slot_sessions_df, _SLOT_KEYS)
            .groupBy(*_WAREHOUSE_KEYS, "session_start")
            .agg(
                F.max("last").alias("session_end"),
                sum_deliveries(),
                count_distinct("fabricator_guid").alias("origins"),
            )
        )


def _aggregate_by_slot_and_origin(slots: DataFrame) -> DataFrame:
    """Aggregate by warehouse, slot and origin, splitting slots that cross a month boundary."""
    slot_groups = slots.groupBy(
        *_SLOT_KEYS, "fabricator_guid", month_index("first").alias("month")
    )
    return slot_groups.agg(
        F.min("first").alias("first"), F.max("last").alias("last"), sum_deliveries()
    ).drop("month")


def _span_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("since"), end.alias("until")).alias("span")


def _group_spans_by_month(spans_df: DataFrame, months_before: int = 0) -> Checkpoint:
    """Collect spans by warehouse and each month they cover. A warehouse has only one input span per batch month."""
    months = sequence(
        month_index("span.since") - months_before, month_index("span.until")
    )
    monthly_spans_df = (
        spans_df.withColumn("month", explode(months))
        .groupBy(*_MONTH_KEYS)
        .agg(collect_list("span").alias("spans"))
    )
    return checkpoint(monthly_spans_df, months=collect_set("month"))


def _with_overlapping_spans(
    table: MonthPartitionedTable, spans: Checkpoint, start_column: str, end_column: str
) -> DataFrame:
    """Read the month partitions in ``spans``, adding a ``met`` array of the same-warehouse spans each row overlaps."""
    joined_df = lookup_join(
        table.read(spans.measures["months"]).withColumn("month", table.month),
        spans,
        _MONTH_KEYS,
        "left",
    )
    overlapping_spans = F.filter(
        "spans",
        lambda span: (span["since"] <= col(end_column))
        & (col(start_column) <= span["until"]),
    )
    return joined_df.withColumn("met", coalesce(overlapping_spans, array())).drop(
        "month", "spans"
    )
