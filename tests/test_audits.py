"""Tests that audits and profiles detect the data quality issues and patterns injected into the test data."""

from datetime import date, datetime, timedelta

import pytest

from lanewise import examples
from lanewise.plans import audits
from tests.building import delivery, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows


def test_guid_variants_map_to_most_frequent_spelling(spark, tmp_path):
    origins = ["ab", "ab", "AB", " ab ", "cd", "CD", "ef", None]
    data_dir = write_tables(
        tmp_path, delivery_history=[delivery(origin=origin) for origin in origins]
    )
    assert_same_rows(
        audits.guid_spelling_variants(spark, data_dir),
        [
            ("origin", "AB", 1, "ab", 2),
            ("origin", " ab ", 1, "ab", 2),
            ("origin", "cd", 1, "CD", 1),
        ],
    )


def test_detects_inconsistent_spelling_of_item_variant_guid(spark, tmp_path):
    rows = [delivery(item_charac_guid=variant) for variant in ("ab", "ab", "AB", "ab ")]
    assert_same_rows(
        audits.guid_spelling_variants(
            spark, write_tables(tmp_path, delivery_history=rows)
        ),
        [("variant", "AB", 1, "ab", 2), ("variant", "ab ", 1, "ab", 2)],
    )


def test_repairs_only_unambiguous_timestamps(spark, tmp_path):
    # These malformed timestamps are synthetic.
    repairable = [
        "2024-06-15 07:00:00",
        "2024-06-15T07:00:00Z",
        " 2024-06-15T07:00:00",
        "15.06.2024 7:00:00",
    ]
    unrepairable = [
        "",
        "2024-06-15",
        "2024-02-30T07:00:00",
        "2024-06-15T25:00:00",
        "2024-06-15T07:00:00+03:00",
    ]
    rows = [
        delivery(date_orders=text)
        for text in [*repairable, *unrepairable, None, "2024-06-15T07:00:00"]
    ]
    repairs_df = audits.malformed_time_repairs(
        spark, write_tables(tmp_path, delivery_history=rows)
    )
    assert_same_rows(
        repairs_df.select("date_orders", "meant_order", "lead"),
        [(text, datetime(2024, 6, 15, 7), 5) for text in repairable]
        + [(text, None, None) for text in unrepairable],
    )


def test_shortfalls_flag_low_volume_days_but_not_regular_sunday_closures(
    spark, tmp_path
):
    days = [datetime(2024, 4, 1, 12) + timedelta(days=offset) for offset in range(91)]
    daily_counts = {day: 0 if day.weekday() == 6 else 12 for day in days} | {
        days[30]: 0,
        days[31]: 3,
        days[32]: 4,
    }
    rows = [
        delivery(day.isoformat())
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    rows += [delivery(day.isoformat(), destination="quiet") for day in days[::3]] + [
        delivery("2019-01-01T00:00:00")
    ]
    data_dir = write_tables(tmp_path, delivery_history=rows)
    shortfalls_df = audits.receipt_shortfalls(
        spark, data_dir, report_date=datetime(2024, 7, 1)
    )
    assert_same_rows(
        shortfalls_df,
        [("W1", date(2024, 5, 1), 0, 12.0), ("W1", date(2024, 5, 2), 3, 12.0)],
    )
    assert_matches_sql(shortfalls_df, "receipt_shortfalls", data_dir)


@pytest.mark.parametrize(
    "lost, left",
    [(range(21, 56), 0), (range(21, 56), 1), (range(77, 91), 0), (range(14, 91), 0)],
    ids=["five weeks", "five thin weeks", "the last two weeks", "nearly everything"],
)
def test_long_data_gaps_do_not_lower_shortfall_baseline(spark, tmp_path, lost, left):
    days = [datetime(2024, 4, 1, 12) + timedelta(days=offset) for offset in range(91)]
    rows = [
        delivery(day.isoformat())
        for offset, day in enumerate(days)
        for _ in range(left if offset in lost else 12)
    ]
    data_dir = write_tables(tmp_path, delivery_history=rows)
    shortfalls_df = audits.receipt_shortfalls(
        spark, data_dir, report_date=datetime(2024, 7, 1)
    )
    assert_same_rows(
        shortfalls_df, [("W1", days[offset].date(), left, 12.0) for offset in lost]
    )
    assert_matches_sql(shortfalls_df, "receipt_shortfalls", data_dir)


def test_detects_delayed_week_regardless_of_lane_mix(spark, tmp_path):
    mondays = [
        datetime(2024, 1, 1, 12) + timedelta(weeks=week_index)
        for week_index in range(26)
    ]
    rows = []
    for week_index, monday in enumerate(mondays):
        for origin, baseline_days, line_count in (
            ("near", 2, 5),
            ("far", 10, 1 + week_index % 4),
        ):
            lead_days = baseline_days * 3 // 2 if week_index == 8 else baseline_days
            rows += [
                delivery((monday + timedelta(lead_days)).isoformat(), lead_days, origin)
            ] * line_count
    weekly_delays_df = examples.seasonal_delays(
        spark, write_tables(tmp_path, delivery_history=rows)
    )
    assert_same_rows(
        weekly_delays_df.select("order_week", "factor", "slow_share"),
        [
            (
                (monday.date(), 1.5, 1.0)
                if monday == mondays[8]
                else (monday.date(), 1.0, 0.0)
            )
            for monday in mondays[1:-1]
        ],
    )
