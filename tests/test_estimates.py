"""Tests that estimates match exact, brute-force results within their stated error bounds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from lanewise import examples
from lanewise.operators import lanes, sketches
from lanewise.plans import estimates
from lanewise.plans.shared_sql import HISTORY, LANE_KEYS, USABLE
from lanewise.sources.tables import read_history
from tests.building import delivery, make_usable_deliveries, write_tables
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_sorted_values(data_dir, group_keys, value_col, where="true"):
    query = f"SELECT {group_keys}, list({value_col} ORDER BY {value_col}) FROM {USABLE} WHERE {where} GROUP BY ALL"
    return {
        tuple(key): values
        for *key, values in connect_duckdb(data_dir).sql(query).fetchall()
    }


def is_between_ranks(estimate, values, low_rank, high_rank):
    first, last = (
        min(max(rank, 0), len(values) - 1)
        for rank in (math.floor(low_rank), math.ceil(high_rank))
    )
    return values[first] <= estimate <= values[last]


def assert_quantiles(rows, values_by_key, get_levels, error):
    assert Counter(row[:3] for row in rows) == Counter(values_by_key.keys())
    for *key, count, lower, upper in rows:
        values = values_by_key[tuple(key)]
        assert count == len(values) and lower <= upper
        for estimate, level in zip((lower, upper), get_levels(key)):
            assert is_between_ranks(
                estimate,
                values,
                (level - error) * (count - 1),
                (level + error) * (count - 1),
            )


def test_approx_elapsed_ranges_are_within_rank_error(spark, data_dir):
    rows = collect_rows(estimates.approx_elapsed_ranges(spark, data_dir))
    values_by_key = query_sorted_values(data_dir, LANE_KEYS, "seconds")
    assert_quantiles(
        rows,
        values_by_key,
        lambda key: (0.5, 0.9) if key[2] else (0.3, 0.7),
        error=0.01,
    )


def test_quarterly_quantiles_from_monthly_sketches_are_within_rank_error(
    spark, data_dir
):
    rows = collect_rows(estimates.merged_monthly_quantiles(spark, data_dir))
    group_keys = (
        "fabricator_guid, is_from_supplier, date_trunc('quarter', received)::DATE"
    )
    assert_quantiles(
        rows,
        query_sorted_values(data_dir, group_keys, "seconds"),
        lambda key: (0.5, 0.9),
        error=0.02,
    )


def test_sketches_are_retained_after_months_expire_from_history(spark, tmp_path, out):
    days = ["01-10", "02-10", "02-20", "03-10", "03-20"]
    rows = [delivery(f"2024-{day}T00:00:00", lead) for lead, day in enumerate(days, 1)]
    for name, history in (("earlier", rows[:4]), ("later", rows[2:])):
        data_dir = write_tables(tmp_path / name, delivery_history=history)
        quarterly_df = estimates.merged_monthly_quantiles(spark, data_dir, out.path)
    assert_same_rows(
        quarterly_df.select("deliveries", "p50_seconds", "p90_seconds"),
        [(5, 3 * 86_400, 5 * 86_400)],
    )


@pytest.mark.parametrize("cancelled_day", ["05", "15", "25"])
def test_sketches_are_updated_after_cancellation(spark, tmp_path, out, cancelled_day):
    rows = [delivery("2024-06-10T00:00:00", 2), delivery("2024-06-20T00:00:00", 3)]
    cancelled_rows = [
        delivery(f"2024-06-{cancelled_day}T00:00:00", 300, origin)
        for origin in ("S1", "S2")
    ]
    for name, history in (("earlier", rows + cancelled_rows), ("later", rows)):
        data_dir = write_tables(tmp_path / name, delivery_history=history)
        quarterly_df = estimates.merged_monthly_quantiles(spark, data_dir, out.path)
    assert_same_rows(
        quarterly_df.select("fabricator_guid", "deliveries", "p90_seconds"),
        [("S1", 2, 3 * 86_400)],
    )


def test_sketches_for_high_volume_origin_stay_compact_and_accurate(spark):
    count = 900_000
    deliveries_df = spark.range(count).selectExpr(
        "'S1' AS fabricator_guid",
        "1 AS is_from_supplier",
        f"make_timestamp_ntz(2024, 1 + int(id * 3 / {count}), 1, 0, 0, 0) AS date_receipt",
        "id AS difference_seconds",
    )
    monthly_df = sketches.monthly_sketches(deliveries_df)
    assert monthly_df.agg(F.max(length("sketch"))).first()[0] < 20_000
    (quarter,) = sketches.estimate_quarterly_quantiles(monthly_df).collect()
    assert (quarter.p50_seconds / count, quarter.p90_seconds / count) == pytest.approx(
        (0.5, 0.9), abs=0.02
    )


def test_approx_distinct_offers_are_within_tolerance(spark, data_dir):
    query = f"""
        SELECT warehouse_guid, period, count(*), count(DISTINCT (item_guid, item_charac_guid))
        FROM (SELECT *, unnest(['all', strftime(received, '%Y-%m')]) AS period FROM {HISTORY})
        WHERE received IS NOT NULL AND warehouse_guid IS NOT NULL AND offer IS NOT NULL GROUP BY ALL"""
    exact = {
        tuple(key): count
        for *key, count in connect_duckdb(data_dir).sql(query).fetchall()
    }
    approx = {
        tuple(key): count
        for *key, count in collect_rows(
            estimates.approx_distinct_offers(spark, data_dir)
        )
    }
    assert approx.keys() == exact.keys()
    assert all(
        abs(approx[key] - count) <= max(3, 0.15 * count) for key, count in exact.items()
    )
    assert (
        np.mean(
            [
                abs(approx[key] - count) <= max(2, 0.05 * count)
                for key, count in exact.items()
            ]
        )
        >= 0.95
    )


def test_duplicate_rows_do_not_change_distinct_offer_estimates(spark, sample_dir):
    history_df = read_history(spark, sample_dir)
    expected, actual = (
        sketches.estimate_distinct_offers(df)
        for df in (history_df, history_df.union(history_df).repartition(5))
    )
    assert_same_rows(expected.drop("deliveries"), actual.drop("deliveries"))


def test_frequent_lane_offers_are_exactly_those_meeting_min_support(spark, data_dir):
    query = """
        SELECT fabricator_guid, warehouse_guid, item_guid, item_charac_guid, count(*) FROM delivery_history
        WHERE fabricator_guid || warehouse_guid || item_guid || item_charac_guid IS NOT NULL
        GROUP BY 1, 2, 3, 4 QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()"""
    assert_same_rows(
        estimates.frequent_lane_offers(spark, data_dir),
        connect_duckdb(data_dir).sql(query).fetchall(),
    )


def test_median_interval_bounds_are_near_expected_ranks(spark, data_dir):
    values_by_key = query_sorted_values(
        data_dir, LANE_KEYS, "lead", "received >= TIMESTAMP '2024-05-31'"
    )
    rows = collect_rows(examples.lane_median_intervals(spark, data_dir))
    assert len(rows) == len(values_by_key)
    for *key, count, median, low, high in rows:
        lead_times = values_by_key[tuple(key)]
        assert (
            count == len(lead_times) and low <= median == np.median(lead_times) <= high
        )
        for bound, sign in ((low, -1), (high, 1)):
            expected_rank = (count - 1) / 2 + sign * 0.82 * count**0.5
            tolerance = 0.4 * count**0.5 + 1
            assert is_between_ranks(
                bound, lead_times, expected_rank - tolerance, expected_rank + tolerance
            )


@pytest.mark.parametrize("count", [5, 40, 301])
def test_median_intervals_match_numpy_bootstrap(spark, count):
    lead_times = np.arange(1, count + 1)
    medians = np.median(
        np.random.default_rng(0).choice(lead_times, (20_000, count)), axis=1
    )
    (interval,) = lanes.bootstrap_median_intervals(
        make_usable_deliveries(
            spark, [delivery(lead=int(lead)) for lead in lead_times]
        ),
        0.9,
    ).collect()
    assert (interval.low, interval.high) == pytest.approx(
        np.percentile(medians, [5, 95]), abs=1
    )
