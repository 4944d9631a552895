"""Job tests with hand-calculated expected results, using synthetic rows at or near each job's boundary conditions.

The report date is Monday, 1 July 2024, so the lookback window starts on 31 May.
"""

from datetime import date, datetime, timedelta

import pytest

from lanewise.catalog import EXAMPLES
from lanewise.rules import PLACEHOLDER_GUID
from tests.building import as_tuples, delivery, posted, write_tables
from tests.comparing import assert_same_rows

SUPPLY = ("S1", "W1", 1)
TRANSFER = ("S1", "W1", 0)
JUST_RECENT = "2024-05-31T00:00:00"
JUST_TOO_OLD = "2024-05-30T23:59:59"


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, history=(), **tables):
        return EXAMPLES[name](
            spark, write_tables(tmp_path, delivery_history=history, **tables)
        )

    return run_job


def make_deliveries_with_leads(*lead_times, **columns):
    return [delivery(lead=lead, **columns) for lead in lead_times]


def ordered(order_time, lead, **columns):
    return delivery(
        (datetime.fromisoformat(order_time) + timedelta(lead)).isoformat(),
        lead,
        **columns,
    )


def make_open_orders(*ages, **columns):
    return [delivery("2024-07-01T00:00:00", age, **columns) for age in ages]


def as_order_lines(rows):
    return [{**row, "order_line_id": line_id} for line_id, row in enumerate(rows)]


def test_censored_ranges_keep_open_orders_at_risk_up_to_their_age(run):
    # The supplier's risk set sizes are 7, 5, 2 and 1, so the CDF is 1/7, 11/35, 23/35 and 1. Transfers only reach 2/3.
    history = (
        make_deliveries_with_leads(2, 4, 6, 8)
        + make_deliveries_with_leads(1, 3, channel=0)
        + make_deliveries_with_leads(5, 7, origin="S2")
    )
    orders = (
        make_open_orders(3, 4, 5, 0.5, -1)
        + make_open_orders(3, channel=0)
        + make_open_orders(9, origin="new")
    )
    assert_same_rows(
        run("censored_lane_ranges", history, open_orders=as_order_lines(orders)),
        [
            (*SUPPLY, 4, 3, 6, 8),
            (*TRANSFER, 2, 1, 1, None),
            ("S2", "W1", 1, 2, 0, 5, 7),
        ],
    )


def test_expected_arrivals_are_distributed_over_remaining_lead_times(run):
    arrivals_df = run(
        "expected_arrivals",
        make_deliveries_with_leads(2, 5, 18, 19),
        open_orders=as_order_lines(make_open_orders(0, 5, 20, -0.5)),
    )
    assert_same_rows(
        arrivals_df,
        [("W1", 2, 1 / 4), ("W1", 5, 1 / 4), ("W1", 0, 1 / 3), ("W1", 13, 1 / 3)],
    )


def test_backtest_uses_range_as_of_monday_of_order_week(run):
    # The range as of Monday, 3 June is 3 to 7 days, based on receipts from 3 May (inclusive) to 3 June (exclusive).
    in_window = make_deliveries_with_leads(
        3, 3, received="2024-05-03T00:00:00"
    ) + make_deliveries_with_leads(8, received="2024-05-04T00:00:00")
    out_of_window = [
        delivery("2024-05-02T23:59:59", 90),
        delivery("2024-06-03T00:00:00", 90),
    ]
    orders = [
        ordered("2024-06-03T00:00:00", 2),
        *[ordered("2024-06-09T23:59:59", lead) for lead in (3, 7, 8)],
    ]
    assert_same_rows(
        run(
            "promise_backtest",
            [*in_window, *out_of_window, *orders, delivery(channel=0)],
        ),
        [(*SUPPLY, 5, 1, 2, 1, 0.25), (*TRANSFER, 1, 0, 0, 0, None)],
    )


def test_backtest_counts_duplicates_and_excludes_invalid_rows(run):
    # The malformed input is synthetic.
    null_rows = [
        delivery(**{column: None})
        for column in ("origin", "destination", "channel", "date_orders")
    ]
    invalid_rows = [
        *null_rows,
        delivery("soon", date_orders=""),
        delivery(lead=0),
        delivery(origin=PLACEHOLDER_GUID),
    ]
    assert (
        run("promise_backtest").isEmpty()
        and run("promise_backtest", invalid_rows).isEmpty()
    )
    duplicates = (
        make_deliveries_with_leads(3, 3, received="2024-06-01T00:00:00")
        + [ordered("2024-06-04T00:00:00", 4, item=None)] * 3
    )
    assert_same_rows(
        run("promise_backtest", duplicates + invalid_rows), [(*SUPPLY, 2, 0, 0, 3, 1.0)]
    )


def test_lookback_window_start_is_inclusive(run):
    train_rows = [
        delivery("2024-05-18T00:00:00", 2),
        delivery("2024-05-17T23:59:59", 12),
    ]
    test_rows = make_deliveries_with_leads(
        2, 11, 12, received="2024-06-01T00:00:00"
    ) + [delivery(origin="new")]
    assert_same_rows(
        run("lookback_comparison", train_rows + test_rows),
        [
            (7, 1, 4, 0, 0, None),
            (14, 1, 4, 3, 2, 0.0),
            *[(days, 1, 4, 3, 1, 4.0) for days in (31, 62, 93)],
        ],
    )


def test_range_versions_close_on_change_or_gap(run):
    history = [
        delivery("2024-01-01T00:00:00", 2),
        delivery("2024-01-12T00:00:00", 12),
        delivery(lead=12),
    ]
    assert_same_rows(
        run("lane_range_versions", history),
        [
            (*SUPPLY, date(2024, 1, 8), date(2024, 1, 15), 2.0, 2.0),
            (*SUPPLY, date(2024, 1, 15), date(2024, 2, 5), 7.0, 11.0),
            (*SUPPLY, date(2024, 2, 5), date(2024, 2, 19), 12.0, 12.0),
            (*SUPPLY, date(2024, 6, 24), None, 12.0, 12.0),
        ],
    )


def test_rolling_window_spans_31_calendar_days(run):
    lead_by_time = {
        "2024-05-01T00:00:00": 10,
        "2024-05-31T23:59:59": 20,
        "2024-06-01T00:00:00": 40,
    }
    assert_same_rows(
        run(
            "rolling_lane_ranges",
            [delivery(time, lead, channel=0) for time, lead in lead_by_time.items()],
        ),
        [
            (*TRANSFER, date(2024, 5, 1), 1, 10.0, 10.0),
            (*TRANSFER, date(2024, 5, 31), 2, 13.0, 17.0),
            (*TRANSFER, date(2024, 6, 1), 2, 26.0, 34.0),
        ],
    )


def test_promises_fall_back_to_lane_range_and_round_up(run):
    orders = (
        make_open_orders(2, 2.5)
        + make_open_orders(4, item="new")
        + [delivery(item=None, date_orders="")]
        + make_open_orders(9, channel=0)
    )
    assert_same_rows(
        run(
            "open_order_promises",
            [delivery(lead=2), delivery(lead=4, item="B")],
            open_orders=as_order_lines(orders),
        ),
        [
            (0, "offer", 2.0, 2.0, date(2024, 7, 1), False),
            (1, "offer", 2.0, 2.0, date(2024, 6, 30), True),
            (2, "lane", 3.0, 3.8, date(2024, 7, 1), False),
            (3, "lane", 3.0, 3.8, None, None),
            (4, "none", None, None, None, None),
        ],
    )


def test_fastest_sources_break_ties_by_lower_bound_origin_and_channel(run):
    history = (
        make_deliveries_with_leads(2, 12, origin="S9")
        + make_deliveries_with_leads(11)
        + make_deliveries_with_leads(11, channel=0)
        + make_deliveries_with_leads(11, origin="S2")
    )
    assert_same_rows(
        run("fastest_sources", [*history, delivery(JUST_TOO_OLD, 1, "S0")]),
        [
            ("W1", "A#x", 1, "S9", 1, 7.0, 11.0, 4),
            ("W1", "A#x", 2, "S1", 0, 11.0, 11.0, 4),
            ("W1", "A#x", 3, "S1", 1, 11.0, 11.0, 4),
        ],
    )


def test_offer_lapses_when_last_receipt_is_one_second_before_lookback(run):
    lapsed = [
        delivery(JUST_TOO_OLD),
        delivery("2024-01-01T00:00:00"),
        delivery(JUST_TOO_OLD, channel=0),
    ]
    active = [delivery(time, origin="S2") for time in (JUST_TOO_OLD, JUST_RECENT)]
    last_receipt = datetime.fromisoformat(JUST_TOO_OLD)
    assert_same_rows(
        run("lapsed_offers", [*lapsed, *active, delivery(JUST_RECENT, item=None)]),
        [
            (*SUPPLY, "A#x", 2, last_receipt, True),
            (*TRANSFER, "A#x", 1, last_receipt, False),
        ],
    )


def test_slow_offer_requires_five_deliveries_and_25_percent_longer_lead_time(run):
    history = (
        make_deliveries_with_leads(8, item=None) * 20
        + make_deliveries_with_leads(10) * 5
        + make_deliveries_with_leads(9, item="B") * 5
    )
    assert_same_rows(
        run("slow_offers", history + make_deliveries_with_leads(50, item="C") * 4),
        [(*SUPPLY, "A#x", 5, 10.0, 8.0)],
    )


def test_drift_requires_sufficient_sample_size(run):
    def make_lane(origin, baseline_leads, recent_leads):
        baseline_rows = make_deliveries_with_leads(
            *baseline_leads, received=JUST_TOO_OLD, origin=origin
        )
        return baseline_rows + make_deliveries_with_leads(
            *recent_leads, received=JUST_RECENT, origin=origin
        )

    history = (
        make_lane("S1", [2] * 4, [5] * 4)
        + make_lane("S2", [2] * 3, [5] * 4)
        + make_lane("S3", [1, 4, 5, 9], [3, 4])
    )
    assert_same_rows(
        run("lane_drift", history + make_lane("S4", [], [1])),
        [
            (*SUPPLY, 4, 4, 1.0, True, 3),
            ("S2", "W1", 1, 4, 3, 1.0, False, 3),
            ("S3", "W1", 1, 2, 4, 0.5, False, -1),
        ],
    )


def test_trend_uses_fractional_days_and_requires_two_distinct_dates(run):
    rising = [delivery("2024-06-20T12:00:00", 3), delivery("2024-06-21T00:00:00", 4)]
    flat = [delivery(time, 6, "S2") for time in (JUST_TOO_OLD, JUST_RECENT)]
    same_day = [
        delivery("2024-06-20T00:00:00", 1, "S3"),
        delivery("2024-06-20T23:59:59", 9, "S3"),
    ]
    assert_same_rows(
        run("lane_trend_fit", rising + flat + same_day),
        [(*SUPPLY, 2, 2, 24), ("S2", "W1", 1, 2, 0, 6)],
    )


def test_outlier_fences_are_exclusive_at_three_iqrs_with_one_day_minimum_iqr(run):
    outliers_df = run(
        "lead_time_outliers", make_deliveries_with_leads(6, 7, *[10] * 10, 13, 14, 14)
    )
    received_at = datetime(2024, 6, 20, 12)
    fast_outlier = (
        *SUPPLY,
        "A",
        datetime(2024, 6, 14, 12),
        received_at,
        6,
        10.0,
        10.0,
        "fast",
    )
    slow_outlier = (
        *SUPPLY,
        "A",
        datetime(2024, 6, 6, 12),
        received_at,
        14,
        10.0,
        10.0,
        "slow",
    )
    assert_same_rows(outliers_df, [fast_outlier, slow_outlier, slow_outlier])


def test_cube_computes_subtotals_from_delivery_rows(run):
    history = make_deliveries_with_leads(
        1, 3, received="2024-05-31T23:59:59"
    ) + make_deliveries_with_leads(11, received="2024-06-01T00:00:00")
    months = [
        (date(2024, 5, 1), 2, 2.0, 2.0, 2.8),
        (date(2024, 6, 1), 1, 11.0, 11.0, 11.0),
        (None, 3, 5.0, 3.0, 9.4),
    ]
    expected = [
        (channel, warehouse, *month)
        for channel in (1, None)
        for warehouse in ("W1", None)
        for month in months
    ]
    assert_same_rows(run("lead_time_cube", history), expected)


def test_distribution_floors_lead_times_and_omits_empty_bins(run):
    distribution_df = run(
        "lead_time_distribution", make_deliveries_with_leads(0.75, 1, 1.75, 4, 9)
    )
    assert_same_rows(
        distribution_df,
        [(*SUPPLY, 1, 2, 0.5), (*SUPPLY, 4, 1, 0.75), (*SUPPLY, 9, 1, 1.0)],
    )


def test_scorecard_ranks_ties_equally_and_compares_with_previous_calendar_month(run):
    earlier = [
        delivery("2024-05-31T23:59:59", 4),
        delivery("2024-04-30T23:59:59", 4, "S2"),
        delivery(channel=0),
    ]
    june = [
        delivery(lead=2),
        delivery(lead=12, destination="W2"),
        delivery(lead=11, origin="S2"),
    ]
    assert_same_rows(
        run("supplier_scorecard", [*earlier, *june, delivery(lead=20, origin="S3")]),
        [
            ("S2", date(2024, 4, 1), 1, 1, 4.0, 4.0, None, 1),
            ("S1", date(2024, 5, 1), 1, 1, 4.0, 4.0, None, 1),
            ("S1", date(2024, 6, 1), 2, 2, 7.0, 11.0, 3.0, 1),
            ("S2", date(2024, 6, 1), 1, 1, 11.0, 11.0, None, 1),
            ("S3", date(2024, 6, 1), 1, 1, 20.0, 20.0, None, 3),
        ],
    )


def test_split_orders_are_detected_by_calendar_day_and_counted_once(run):
    across_midnight = [ordered("2024-06-01T18:00:00", lead) for lead in (2, 2.25)]
    same_day = [ordered("2024-06-02T00:00:00", lead) for lead in (4, 4, 4.75)]
    multi_day = [ordered("2024-06-03T00:00:00", lead) for lead in (3, 14)]
    assert_same_rows(
        run("order_completion", across_midnight + same_day + multi_day),
        [(*SUPPLY, 3, 2, 3.0, 4.0, 12.0)],
    )


def test_weekday_excess_is_relative_to_lane_baseline(run):
    sunday = "2024-06-09T23:59:59"
    monday = "2024-06-10T00:00:00"
    history = [
        ordered(sunday, 5),
        ordered(monday, 2),
        ordered(monday, 20, destination="W2"),
    ]
    assert_same_rows(
        run("order_weekday_profile", history),
        [("S1", 1, 7, 1, 5.0, 1.5), ("S1", 1, 1, 2, 11.0, -0.75)],
    )


def test_outstanding_period_includes_order_date_and_excludes_receipt_date(run):
    history = [
        ordered("2024-06-01T23:00:00", 3),
        ordered("2024-06-02T00:00:00", 1, channel=0),
    ]
    metrics_by_day = {1: (1, 1, 0.0), 2: (2, 1, 0.5), 3: (1, 1, 2.0), 9: (1, 1, 0.0)}
    assert_same_rows(
        run("daily_outstanding_lines", [*history, ordered("2024-06-09T00:00:00", 1.5)]),
        [
            ("W1", date(2024, 6, day), *metrics)
            for day, metrics in metrics_by_day.items()
        ],
    )


def test_exposure_is_weighted_by_share_and_propagates_up_to_ten_hops(run):
    transfer_chain = [
        delivery(origin=f"W{i}", destination=f"W{i + 1}", channel=0)
        for i in range(1, 11)
    ]
    other_rows = [
        delivery(origin="S2"),
        delivery(origin="S1", destination="W2", channel=0),
    ]
    watched_lanes = [
        {"watch_id": i, "fabricator_guid": origin}
        for i, origin in enumerate(["S1", "S1", None])
    ]
    assert_same_rows(
        run(
            "supplier_delay_exposure",
            [delivery(), *other_rows, *transfer_chain],
            watched_lanes=watched_lanes,
        ),
        [("S1", "W1", 0.5), *[("S1", f"W{i}", 0.25) for i in range(2, 11)]],
    )


def test_skipped_deliveries_fall_in_day_after_watermark_or_arrive_late(run):
    watermark_row = delivery("2024-07-01T10:00:00")
    fetched_rows = [delivery("2024-07-02T10:00:00"), delivery("2024-07-08T00:00:00")]
    gap_rows = [
        delivery(time)
        for time in (
            "2024-07-01T10:00:01",
            "2024-07-02T09:59:59",
            "2024-07-08T23:59:59",
        )
    ]
    late_row = delivery("2024-07-05T00:00:00")
    future_row = delivery("2024-08-26T00:00:01")
    feed = [
        *map(posted, [watermark_row, *fetched_rows, *gap_rows, future_row]),
        posted(late_row, "2024-07-08T00:00:01"),
    ]
    assert_same_rows(
        run("skipped_deliveries", [watermark_row], feed_deliveries=feed),
        [(*row, "gap") for row in as_tuples(gap_rows)]
        + [(*row, "late") for row in as_tuples([late_row])],
    )


def test_funnel_labels_each_row_with_first_matching_exclusion_rule(run):
    row_by_outcome = {
        "bad_time": delivery(JUST_TOO_OLD, date_orders=None),
        "under_one_day": delivery(JUST_TOO_OLD, 0.75),
        "too_old": delivery(JUST_TOO_OLD, origin=None),
        "null_end": delivery(origin=PLACEHOLDER_GUID, destination=None),
        "placeholder_origin": delivery(
            origin=PLACEHOLDER_GUID, destination=PLACEHOLDER_GUID
        ),
        "self_lane": delivery(origin="W1", item=None),
        "lane_only": delivery(item_charac_guid=None),
        "used": delivery(JUST_RECENT, 1, destination=PLACEHOLDER_GUID),
    }
    assert_same_rows(
        run(
            "range_exclusion_funnel",
            [*row_by_outcome.values(), delivery(origin=None, channel=2)],
        ),
        [(1, outcome, 1, 0.125) for outcome in row_by_outcome]
        + [(2, "unknown_channel", 1, 1.0)],
    )


def test_one_malformed_page_fails_request_and_replays_are_deduplicated(run):
    pages = [
        (1, 1, "[{}, {}]"),
        (1, 1, "[{}, {}]"),
        (2, 1, "[]"),
        (3, 2, "[]"),
        (4, 3, "[{}]"),
        (5, 3, "[{}, 1]"),
    ]
    pages += [(6, 3, None), (7, 9, "[]")]
    responses = [
        dict(zip(("response_id", "request_id", "body"), page)) for page in pages
    ]
    assert_same_rows(
        run(
            "feed_response_audit",
            feed_requests=[{"request_id": n} for n in range(4)],
            feed_responses=responses,
        ),
        [
            (0, 0, 0, 0, 0, 0, "unanswered"),
            (1, 2, 1, 0, 1, 2, "ok"),
            (2, 1, 0, 0, 1, 0, "no_data"),
            (3, 3, 0, 2, 0, 1, "failed"),
        ],
    )


def test_self_lanes_keep_negative_lead_times(run):
    self_lane_rows = make_deliveries_with_leads(
        -0.25, 0, 10, origin="W1", channel=0
    ) + [delivery(origin="W1", channel=0, date_orders=None)]
    excluded_rows = [
        delivery(),
        delivery(origin=None, destination=None),
        delivery(origin="W1", channel=2),
    ]
    audit_df = run(
        "self_lane_audit", feed_deliveries=map(posted, self_lane_rows + excluded_rows)
    )
    assert_same_rows(audit_df, [("W1", "W1", 0, 3, 8.0, 0.0)])


def test_code_conflicts_use_exact_string_comparison(run):
    history = [delivery(warehouse_id=code) for code in ("1", "1", "01", "01", "", None)]
    conflicts_df = run(
        "code_guid_conflicts",
        [*history, delivery(destination=None, item_id="i", fabricator_id=None)],
    )
    assert_same_rows(
        conflicts_df, [("warehouse", "W1", 3, "01", 5, 3), ("item", "A", 2, "I", 7, 1)]
    )


def test_duplicates_match_on_all_columns_and_shift_median(run):
    history = (
        make_deliveries_with_leads(2, item=None) * 3
        + make_deliveries_with_leads(9)
        + [delivery(channel=0, item_id=code) for code in "IJ"]
    )
    assert_same_rows(
        run("repeated_deliveries", history), [(*SUPPLY, 4, 2, 3, 2.0, 5.5)]
    )


def test_distinct_values_are_case_sensitive_and_include_null(run):
    origin_counts = {"S1": 2, "s1": 1, "": 1, None: 1}
    assert_same_rows(
        run(
            "distinct_values",
            [
                delivery(origin=origin)
                for origin, count in origin_counts.items()
                for _ in range(count)
            ],
        ),
        [("fabricator_guid", origin, count) for origin, count in origin_counts.items()]
        + [("is_from_supplier", "1", 5), ("warehouse_guid", "W1", 5)],
    )


def test_distinct_counts_exclude_pairs_containing_null(run):
    history = [delivery()] * 2 + [
        delivery(origin=None, destination="W2", item=None),
        delivery(origin="", channel=2),
    ]
    assert_same_rows(
        run("distinct_endpoint_counts", history),
        [
            ("all", 4, 2, 2, 2, 1),
            ("supplier", 3, 1, 2, 1, 1),
            ("transfer", 0, 0, 0, 0, 0),
        ],
    )


def test_earliest_receipts_break_ties_with_nulls_first(run):
    earliest_rows = [delivery(JUST_TOO_OLD, item=item) for item in (None, "B", "a")] + [
        delivery(JUST_RECENT)
    ] * 7
    excluded_rows = [
        delivery("2020-01-01T00:00:00", channel=0),
        delivery("2020-01-01", date_orders=None),
        delivery(),
    ]
    expected = [
        (position, *row) for position, row in enumerate(as_tuples(earliest_rows), 1)
    ]
    assert_same_rows(
        run("earliest_receipts", excluded_rows + earliest_rows[::-1]), expected
    )


def test_profile_counts_code_points_and_distinguishes_empty_from_null(run):
    history = [
        delivery(item_id=code, fabricator_id=None, channel=-1)
        for code in ("я😀 ", "", " ", None)
    ]
    assert_same_rows(
        run("table_profile", history).filter("position IN (1, 5, 7, 11)"),
        [
            ("date_receipt", 1, "string", 4, 4, 0, 19),
            ("fabricator_id", 5, "string", 4, 0, 0, None),
            ("item_id", 7, "string", 4, 3, 1, 3),
            ("is_from_supplier", 11, "int", 4, 4, 0, 2),
        ],
    )
