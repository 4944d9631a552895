"""Tests for the physical plan properties that keep the main jobs efficient at scale."""

import re
from datetime import datetime

import pytest

from lanewise.catalog import EXAMPLES
from lanewise.operators.chart import chart_report
from lanewise.operators.ranges import build_range_report, get_lookback_period
from lanewise.periods import Period
from lanewise.sources.feed import fetch_batch, read_feed
from lanewise.sources.tables import read_history

REPORT_DATE = datetime(2024, 7, 1)


@pytest.fixture
def plan_of(configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_range_report_scans_only_lookback_period_and_parses_timestamps_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        build_range_report(
            read_history(spark, sample_dir, get_lookback_period(REPORT_DATE)),
            REPORT_DATE,
        )
    )
    assert plan.count("FileScan") == 1 and plan.count("as timestamp_ntz") == 2
    assert "GreaterThanOrEqual(date_receipt,2024-05-31T00:00:00)" in plan
    assert "item_id" not in plan and "Join" not in plan


def test_chart_report_aggregates_before_shuffle_and_prunes_item_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(chart_report(read_history(spark, sample_dir), REPORT_DATE))
    assert (
        plan.count("FileScan") == 1
        and "EqualTo(is_from_supplier,1)" in plan
        and "item_" not in plan
    )
    assert "partial_count" in plan.rpartition("Exchange")[2]


def test_fetch_batch_pushes_down_filters(spark, sample_dir, plan_of):
    plan = plan_of(
        fetch_batch(
            read_feed(spark, sample_dir),
            Period(datetime(2024, 6, 1), REPORT_DATE),
            REPORT_DATE,
        )
    )
    for pushed_filter in (
        "EqualTo(delivery_type",
        "LessThanOrEqual(posted_at",
        "GreaterThanOrEqual(date_receipt",
    ):
        assert plan.count(pushed_filter) == 2


@pytest.mark.parametrize(
    "name",
    [
        "distinct_endpoint_counts",
        "code_guid_conflicts",
        "lead_time_cube",
        "lead_time_distribution",
        "lane_drift",
        "order_weekday_profile",
        "rolling_lane_ranges",
        "daily_outstanding_lines",
    ],
)
def test_job_scans_once_and_aggregates_before_any_shuffle(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(EXAMPLES[name](spark, sample_dir))
    assert plan.count("FileScan") == 1 and "partial_" in plan.rpartition("Exchange")[2]
    assert not re.search("Python|Join|Cartesian", plan)


def test_backtest_shuffles_by_lane_before_exploding_counts_by_week(
    spark, sample_dir, plan_of
):
    plan = plan_of(EXAMPLES["promise_backtest"](spark, sample_dir))
    shuffles = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(shuffles) == 2 and not any("monday" in line for line in shuffles)
    assert "Generate" not in plan.rpartition("Exchange")[2] and "Join" not in plan


def test_row_sample_scans_once_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(EXAMPLES["row_sample"](spark, sample_dir))
    assert (
        plan.count("FileScan") == 1
        and "TakeOrderedAndProject" in plan
        and "Exchange" not in plan
    )


def test_lane_samples_scan_full_rows_once_and_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(EXAMPLES["lane_samples"](spark, sample_dir))
    (full_row_scan,) = [
        line for line in plan.splitlines() if "FileScan" in line and "item_id" in line
    ]
    assert (
        "WindowGroupLimit" in plan.partition(full_row_scan)[0].rpartition("Exchange")[2]
    )
