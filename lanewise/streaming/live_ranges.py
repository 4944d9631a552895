"""Streaming delivery range updates and late delivery alerts."""

from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lanewise.functions.times import truncate_to_day
from lanewise.operators.joins import lookup_join
from lanewise.operators.percentiles import build_lead_histogram, roll_up_histogram
from lanewise.operators.prepare import (
    parse_times,
    with_channel,
    filter_usable_deliveries,
    with_lead_time,
)
from lanewise.operators.ranges import (
    RANGE_KEYS,
    RANGES_SCHEMA,
    PromiseLookup,
    compute_offer_and_lane_ranges,
    get_lookback_period,
)
from lanewise.periods import Period
from lanewise.schemas import LANE_CHANNEL_COLUMNS, LANE_CHANNEL_FIELDS
from lanewise.storage.location import Location
from lanewise.storage.scratch import checkpoint
from lanewise.storage.versioned import KeyedTable, VersionedTable

_DAILY_COUNTS_SCHEMA = f"{LANE_CHANNEL_FIELDS}, offer string, receipt_day date, lead bigint, deliveries bigint"
_ALERTS_SCHEMA = (
    f"{LANE_CHANNEL_FIELDS}, offer string, date_orders timestamp_ntz, date_receipt timestamp_ntz, "
    "lead bigint, basis string, days_to double"
)


class LiveRanges:
    """Maintains the range table as of the latest posting date.

    Deliveries are stored as counts per receipt day and lead time. The report date never decreases, so days before
    the lookback window can be evicted. Until the date advances, only the lanes in a batch are recomputed.
    """

    def __init__(self, location: Location):
        self.table = KeyedTable(location / "ranges", RANGES_SCHEMA, RANGE_KEYS)
        self._counts = VersionedTable(location / "daily_counts", _DAILY_COUNTS_SCHEMA)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Update the daily counts and delivery ranges from a micro-batch of feed rows."""
        latest_posting = (
            None
            if self.table.has(label)
            else batch_df.agg(F.max("posted_at")).first()[0]
        )
        if latest_posting is None:
            return
        previous_date = datetime.fromisoformat(
            self.table.notes().get("report_date", datetime.min.isoformat())
        )
        report_date = max(previous_date, datetime.combine(latest_posting, time.min))
        in_lookback = get_lookback_period(report_date).holds("receipt_day")

        usable_df = filter_usable_deliveries(
            parse_times(with_channel(batch_df))
        ).withColumn("receipt_day", truncate_to_day("date_receipt"))
        group_keys = [*RANGE_KEYS, "receipt_day"]
        self._counts.append(
            build_lead_histogram(usable_df.filter(in_lookback), *group_keys),
            label,
            compact=lambda counts_df: roll_up_histogram(
                counts_df.filter(in_lookback), *group_keys
            ),
        )

        counts_df, stored_df = (
            self._counts.read().filter(in_lookback),
            self.table.read(),
        )
        if report_date == previous_date:
            affected_lanes = checkpoint(
                usable_df.select(*LANE_CHANNEL_COLUMNS).distinct()
            )
            counts_df, stored_df = (
                lookup_join(df, affected_lanes, LANE_CHANNEL_COLUMNS, "left_semi")
                for df in (counts_df, stored_df)
            )
        self.table.exchange(
            stored_df,
            compute_offer_and_lane_ranges(counts_df),
            label,
            {"report_date": report_date.isoformat()},
        )


class LateAlerts:
    """Emits an alert for each receipt on or after ``received_from`` whose lead time exceeds its promised upper bound."""

    def __init__(
        self, location: Location, promises: PromiseLookup, received_from: datetime
    ):
        self.table = VersionedTable(location / "alerts", _ALERTS_SCHEMA)
        self._promises = promises
        self._watched = Period(start=received_from)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Append alerts for the late deliveries in a micro-batch of feed rows."""
        receipts_df = with_lead_time(parse_times(with_channel(batch_df))).filter(
            self._watched.holds("date_receipt")
        )
        late_df = self._promises.attach(receipts_df).filter(
            col("lead") > col("days_to")
        )
        self.table.append(
            late_df.select(
                *RANGE_KEYS, "date_orders", "date_receipt", "lead", "basis", "days_to"
            ),
            label,
        )
