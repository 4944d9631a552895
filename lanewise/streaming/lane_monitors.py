"""Running volume and lead time metrics for each lane."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, lit

from lanewise.functions.times import truncate_to_day, days_between
from lanewise.operators.percentiles import sum_deliveries
from lanewise.schemas import LANE_CHANNEL_COLUMNS, LANE_CHANNEL_FIELDS
from lanewise.storage.location import Location
from lanewise.storage.versioned import KeyedTable

_WINDOWS_SCHEMA = f"{LANE_CHANNEL_FIELDS}, window_start date, deliveries bigint, mean_lead double, max_lead bigint"
_SMOOTHED_SCHEMA = f"{LANE_CHANNEL_FIELDS}, deliveries bigint, last_receipt timestamp_ntz, total_weight double, smoothed_lead double"


def aggregate_weekly_windows(usable_df: DataFrame, weeks: int) -> DataFrame:
    """Aggregate usable deliveries (batch or streaming) over sliding windows of ``weeks`` weeks starting each Monday."""
    # Windows align to the Unix epoch, a Thursday, so offset them to start on Monday.
    window = F.window("date_receipt", f"{weeks} weeks", "1 week", startTime="4 days")
    metrics = {
        "deliveries": count("*"),
        "mean_lead": avg("lead"),
        "max_lead": F.max("lead"),
    }
    windows_df = usable_df.groupBy(*LANE_CHANNEL_COLUMNS, window).agg(
        *[column.alias(name) for name, column in metrics.items()]
    )
    return windows_df.select(
        *LANE_CHANNEL_COLUMNS,
        truncate_to_day("window.start").alias("window_start"),
        *metrics,
    )


class LaneWindows:
    """Sink for an :func:`aggregate_weekly_windows` stream. Spark's state store holds the running aggregates."""

    def __init__(self, location: Location):
        self.table = KeyedTable(
            location / "lane_windows",
            _WINDOWS_SCHEMA,
            [*LANE_CHANNEL_COLUMNS, "window_start"],
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Upsert the windows updated by a micro-batch."""
        if self.table.has(label):
            # A replayed batch must still be evaluated to advance the state store, even though its output is discarded.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_df, label)


class SmoothedLeadTimes:
    """Exponentially weighted mean lead time per lane, where a delivery's weight halves every ``half_life_days``.

    A single decay factor rescales weights from one reference time to another, so partial aggregates can be
    merged in any order and the state is just one row per lane.
    """

    def __init__(self, location: Location, half_life_days: float):
        self.table = KeyedTable(
            location / "smoothed_lead_times", _SMOOTHED_SCHEMA, LANE_CHANNEL_COLUMNS
        )
        self._half_life_days = half_life_days

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Merge a micro-batch of usable deliveries into the weighted means."""
        weight = self._fading("date_receipt", "as_of")
        daily_groups = batch_df.withColumn(
            "as_of", truncate_to_day("date_receipt").cast("timestamp_ntz")
        ).groupBy(*LANE_CHANNEL_COLUMNS, "as_of")
        updates_df = daily_groups.agg(
            count("*").alias("deliveries"),
            F.max("date_receipt").alias("last_receipt"),
            F.sum(weight).alias("total_weight"),
            (F.sum(weight * col("lead")) / F.sum(weight)).alias("smoothed_lead"),
            lit(True).alias("fresh"),
        )
        stored_df = self.table.read().withColumns(
            {"as_of": col("last_receipt"), "fresh": lit(False)}
        )
        latest_receipt = F.max("last_receipt").over(
            Window.partitionBy(*LANE_CHANNEL_COLUMNS)
        )
        combined_df = updates_df.unionByName(stored_df).withColumn(
            "now", latest_receipt
        )
        weight = col("total_weight") * self._fading("as_of", "now")
        merged_df = combined_df.groupBy(*LANE_CHANNEL_COLUMNS).agg(
            sum_deliveries(),
            F.max("last_receipt").alias("last_receipt"),
            F.sum(weight).alias("total_weight"),
            (F.sum(weight * col("smoothed_lead")) / F.sum(weight)).alias(
                "smoothed_lead"
            ),
            bool_or("fresh").alias("fresh"),
        )
        self.table.upsert(merged_df.filter("fresh"), label)

    def _fading(self, start_column: str, end_column: str) -> Column:
        return F.pow(0.5, days_between(start_column, end_column) / self._half_life_days)
