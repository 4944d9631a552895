"""Example runs of the jobs that require dates or lanes, configured for a history snapshot from 1 July 2024.

The jobs themselves have no hard-coded dates. These runs match the DuckDB queries that accompany the jobs. Extra
options are forwarded to the underlying job.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanewise.periods import DAY, WEEK
from lanewise.plans import (
    audits,
    estimates,
    history,
    lead_times,
    learning,
    promises,
    reports,
    studies,
)
from lanewise.streaming import jobs as streams

SNAPSHOT_DATE = datetime(2024, 7, 1)

# The weekly runs that follow the snapshot.
FIRST_RUN = SNAPSHOT_DATE + WEEK
LAST_RUN = SNAPSHOT_DATE + 8 * WEEK

# The feed overlaps the last two weeks of the history.
FEED_START = SNAPSHOT_DATE - 2 * WEEK

# The first Monday with a full lookback window, given one year of history.
FIRST_FULL_LOOKBACK = SNAPSHOT_DATE - 47 * WEEK

# Ranges are evaluated on the last month of the history, and models on the last two.
LAST_MONTH = (SNAPSHOT_DATE - DAY).replace(day=1)
TRAINING_END = (LAST_MONTH - DAY).replace(day=1)

# A supplier and two of its destination warehouses.
STUDIED_ORIGIN = "35f59521-a547-41bc-a790-a4163572f398"
STUDIED_DESTINATIONS = (
    "f00c02db-f5b0-46e3-ad23-f1bb6daa99d7",
    "d5597516-073f-4e3a-ad03-fa16aba9bcdc",
)


def delivery_ranges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return reports.delivery_ranges(
        spark, data_dir, out_dir, report_date=SNAPSHOT_DATE, **options
    )


def chart_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return reports.chart_statistics(
        spark, data_dir, out_dir, report_date=SNAPSHOT_DATE, **options
    )


def ranges_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return reports.ranges_upsert(
        spark, data_dir, out_dir, report_date=SNAPSHOT_DATE, **options
    )


def incremental_chart_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return reports.incremental_chart_update(
        spark, data_dir, out_dir, report_date=FIRST_RUN, **options
    )


def publish_with_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return reports.publish_with_resume(
        spark, data_dir, out_dir, report_date=SNAPSHOT_DATE, **options
    )


def weekly_service_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return history.weekly_service_run(
        spark, data_dir, out_dir, report_date=FIRST_RUN, **options
    )


def strict_service_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return history.strict_service_run(
        spark, data_dir, out_dir, report_date=FIRST_RUN, **options
    )


def weekly_run_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return history.weekly_run_ledger(
        spark, data_dir, out_dir, first_run=FIRST_RUN, last_run=LAST_RUN, **options
    )


def new_data_gate(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return history.new_data_gate(
        spark, data_dir, report_dates=(SNAPSHOT_DATE, FIRST_RUN), **options
    )


def history_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return history.history_refresh(
        spark, data_dir, out_dir, report_date=FIRST_RUN, **options
    )


def overlapping_history_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return history.overlapping_history_refresh(
        spark, data_dir, out_dir, report_date=FIRST_RUN, **options
    )


def history_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return history.history_backfill(
        spark, data_dir, out_dir, report_date=FIRST_RUN, **options
    )


def history_bootstrap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return history.history_bootstrap(
        spark, data_dir, out_dir, start=FEED_START, report_date=LAST_RUN, **options
    )


def late_rows_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return history.late_rows_merge(
        spark, data_dir, out_dir, received_before=SNAPSHOT_DATE, **options
    )


def period_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return history.period_reload(
        spark, data_dir, out_dir, start=FEED_START, end=SNAPSHOT_DATE, **options
    )


def history_database_replace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return history.history_database_replace(
        spark, data_dir, out_dir, report_date=FIRST_RUN, **options
    )


def lane_study_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return studies.lane_study_run(
        spark,
        data_dir,
        out_dir,
        origin=STUDIED_ORIGIN,
        destinations=STUDIED_DESTINATIONS,
        **options
    )


def range_exclusion_funnel(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return audits.range_exclusion_funnel(
        spark, data_dir, report_date=SNAPSHOT_DATE, **options
    )


def receipt_shortfalls(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return audits.receipt_shortfalls(
        spark, data_dir, report_date=SNAPSHOT_DATE, **options
    )


def history_feed_reconciliation(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    return audits.history_feed_reconciliation(
        spark, data_dir, start=FEED_START, end=SNAPSHOT_DATE, **options
    )


def skipped_deliveries(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return audits.skipped_deliveries(
        spark, data_dir, first_run=FIRST_RUN, last_run=LAST_RUN, **options
    )


def combined_measures(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return lead_times.combined_measures(
        spark, data_dir, report_date=SNAPSHOT_DATE, **options
    )


def seasonal_delays(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return lead_times.seasonal_delays(
        spark, data_dir, report_date=SNAPSHOT_DATE, **options
    )


def lane_drift(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return lead_times.lane_drift(spark, data_dir, report_date=SNAPSHOT_DATE, **options)


def lane_trend_fit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return lead_times.lane_trend_fit(
        spark, data_dir, report_date=SNAPSHOT_DATE, **options
    )


def open_order_promises(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return promises.open_order_promises(
        spark, data_dir, report_date=SNAPSHOT_DATE, **options
    )


def fastest_sources(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return promises.fastest_sources(
        spark, data_dir, report_date=SNAPSHOT_DATE, **options
    )


def lapsed_offers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return promises.lapsed_offers(spark, data_dir, report_date=SNAPSHOT_DATE, **options)


def lane_range_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return promises.lane_range_versions(
        spark,
        data_dir,
        out_dir,
        first_monday=FIRST_FULL_LOOKBACK,
        last_monday=SNAPSHOT_DATE,
        **options
    )


def lookback_comparison(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return promises.lookback_comparison(
        spark, data_dir, test_start=LAST_MONTH, **options
    )


def censored_lane_ranges(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return promises.censored_lane_ranges(
        spark, data_dir, report_date=SNAPSHOT_DATE, **options
    )


def expected_arrivals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return promises.expected_arrivals(
        spark, data_dir, report_date=SNAPSHOT_DATE, **options
    )


def lane_median_intervals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return estimates.lane_median_intervals(
        spark, data_dir, report_date=SNAPSHOT_DATE, **options
    )


def lead_time_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return learning.lead_time_model(
        spark, data_dir, out_dir, training_end=TRAINING_END, **options
    )


def range_quantile_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return learning.range_quantile_model(
        spark, data_dir, out_dir, training_end=TRAINING_END, **options
    )


def late_delivery_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return learning.late_delivery_classifier(
        spark, data_dir, out_dir, training_end=TRAINING_END, **options
    )


def open_order_risks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return learning.open_order_risks(
        spark, data_dir, out_dir, report_date=SNAPSHOT_DATE, **options
    )


def stream_history_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return streams.stream_history_refresh(
        spark, data_dir, out_dir, posted_from=SNAPSHOT_DATE, **options
    )


def stream_late_delivery_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return streams.stream_late_delivery_alerts(
        spark, data_dir, out_dir, report_date=SNAPSHOT_DATE, **options
    )


def stream_order_matching(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    return streams.stream_order_matching(
        spark, data_dir, out_dir, received_from=SNAPSHOT_DATE, **options
    )
