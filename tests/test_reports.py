"""Tests for the two published reports and the decile profile, using hand-computed expected results."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from lanewise import examples
from lanewise.operators.chart import (
    chart_from_summary,
    chart_report,
    chart_summary,
    update_summary,
)
from lanewise.operators.lane_studies import decile_profiles
from lanewise.operators.ranges import build_range_report
from lanewise.plans import reports
from lanewise.rules import PLACEHOLDER_GUID
from lanewise.schemas import LANE_COLUMNS
from lanewise.sinks.quarantine import MalformedInputError
from lanewise.storage.versioned import load_table
from tests.building import delivery, make_typed_deliveries, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

REPORT_DATE = datetime(2021, 2, 1)

MAIN_LANE = [
    delivery("2021-01-11T10:00:00", lead=2),
    delivery("2021-01-12T10:00:00", lead=4),
    delivery("2021-01-20T09:59:59", date_orders="2021-01-09T10:00:00"),
    delivery("2021-01-01T00:00:00", lead=7, item="B"),
    delivery("2020-12-31T23:59:59", lead=30, item="B"),
    delivery("2021-01-15T08:00:00", date_orders="2021-01-14T20:00:00"),
    delivery("2021-01-15T08:00:00", date_orders="2021-01-15T09:00:00"),
]
OTHER_LANES = [
    delivery("2021-01-06T00:00:00", 1, "W2", channel=0),
    delivery("2021-01-08T00:00:00", 3, "W2", channel=0),
    delivery("2021-02-03T00:00:00", 8, "W2", channel=0),
    delivery("2021-01-10T00:00:00", 5, PLACEHOLDER_GUID),
    delivery("2021-01-07T00:00:00", 2, "W1", channel=0),
    delivery("2021-01-08T00:00:00", 3, "S1", PLACEHOLDER_GUID, warehouse_id="0"),
    delivery("2021-01-09T00:00:00", 4, None),
    delivery("2021-01-09T00:00:00", 4, channel=2),
    *[
        delivery("2020-11-11T00:00:00", lead, "S2", "W2", warehouse_id="002")
        for lead in (1, 9)
    ],
    delivery("2020-11-11T00:00:00", 10, "S2", "W2", warehouse_id="2"),
    *[
        delivery("2020-11-09T00:00:00", lead, "S3", "W2", warehouse_id="2")
        for lead in [1] * 10 + [100]
    ],
]


def test_range_report(spark):
    assert_same_rows(
        build_range_report(
            make_typed_deliveries(spark, MAIN_LANE + OTHER_LANES), REPORT_DATE
        ),
        [
            ("S1", "W1", 1, "A#x", 8.8, 4.0),
            ("S1", "W1", 1, "B#x", 7.0, 7.0),
            ("S1", "W1", 1, "", 9.1, 5.5),
            ("S1", PLACEHOLDER_GUID, 1, "A#x", 3.0, 3.0),
            ("S1", PLACEHOLDER_GUID, 1, "", 3.0, 3.0),
            ("W2", "W1", 0, "A#x", 5.0, 2.2),
            ("W2", "W1", 0, "", 5.0, 2.2),
        ],
    )


def test_delivery_without_offer_counts_only_at_lane_level(spark):
    rows = [
        delivery("2021-01-11T10:00:00", 2),
        delivery("2021-01-11T10:00:00", 12, item=None),
    ]
    expected = [("S1", "W1", 1, "A#x", 2.0, 2.0), ("S1", "W1", 1, "", 11.0, 7.0)]
    assert_same_rows(
        build_range_report(make_typed_deliveries(spark, rows), REPORT_DATE), expected
    )


def test_lookback_and_bands_are_configurable(spark):
    report_df = build_range_report(
        make_typed_deliveries(spark, MAIN_LANE),
        REPORT_DATE,
        lookback_days=32,
        bands={1: (0, 100), 0: (0, 100)},
    )
    assert ("S1", "W1", 1, "", 30.0, 2.0) in collect_rows(report_df)


def test_chart_report(spark):
    report_metadata = (1_612_119_600_000, True)
    assert_same_rows(
        chart_report(
            make_typed_deliveries(spark, MAIN_LANE + OTHER_LANES),
            REPORT_DATE,
            "Asia/Yekaterinburg",
        ),
        [
            ("S1", "W1", 1, 7.0, 22.0, 10.6, *report_metadata),
            ("S1", PLACEHOLDER_GUID, 0, 3.0, 3.0, 3.0, *report_metadata),
            ("S2", "W2", 2, 9.0, 9.8, 9.0, *report_metadata),
            ("S3", "W2", 2, 1.0, 10.0, 10.0, *report_metadata),
        ],
    )


def test_deciles_include_zero_and_negative_lead_times(spark):
    deciles = (-0.4, 0.4, 1.6, 2.8, 4.0, 5.8, 7.6, 9.4, 18.0, 30.0)
    assert_same_rows(
        decile_profiles(make_typed_deliveries(spark, MAIN_LANE)),
        [("001", "W1", "S1", 1, *deciles)],
    )


@pytest.fixture
def faulty_dir(spark, tmp_path):
    # The malformed rows are synthetic test data.
    malformed_rows = [
        delivery(date_orders="yesterday"),
        delivery(warehouse_id="12.0"),
        delivery(date_orders="", channel=0),
    ]
    return write_tables(
        tmp_path,
        delivery_history=[delivery(), delivery(date_orders=None), *malformed_rows],
    )


@pytest.mark.parametrize(
    "job, reasons",
    [
        (examples.delivery_ranges, ["malformed_time", "malformed_time"]),
        (reports.lead_time_facts, ["malformed_time", "malformed_time"]),
        (examples.chart_statistics, ["malformed_time", "malformed_warehouse_code"]),
    ],
)
def test_malformed_rows_are_quarantined_or_raise_in_strict_mode(
    spark, faulty_dir, out, job, reasons
):
    with pytest.raises(MalformedInputError):
        job(spark, faulty_dir, out.path, strict=True)
    assert not out.exists()
    job(spark, faulty_dir, out.path)
    quarantined_rows = load_table(out / "quarantine").collect()
    assert sorted(row.reason for row in quarantined_rows) == reasons
    assert "yesterday" in [row.unparsed_orders for row in quarantined_rows]


def test_strict_mode_allows_null_timestamps(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, delivery_history=[delivery(), delivery(date_orders=None)]
    )
    assert examples.delivery_ranges(spark, data_dir, strict=True).count() == 2


@pytest.mark.parametrize("job", [examples.delivery_ranges, examples.chart_statistics])
def test_reports_are_written_as_json_arrays_in_column_order(
    spark, awkward_dir, out, job
):
    report_df = job(spark, awkward_dir, out.path)
    files = Path(out.path).glob("*/documents/*/*.json")
    records = [record for file in files for record in json.loads(file.read_text())]
    assert {tuple(record) for record in records} == {tuple(report_df.columns)}
    assert_same_rows([tuple(record.values()) for record in records], report_df)


def test_upsert_writes_changes_and_is_idempotent(spark, awkward_dir, out):
    examples.ranges_upsert(spark, awkward_dir, out.path)
    merged_df = examples.ranges_upsert(spark, awkward_dir, out.path)
    assert_matches_sql(merged_df, "ranges_upsert", awkward_dir)
    assert_same_rows(
        load_table(out / "changes"),
        merged_df.filter("change in ('inserted', 'updated')"),
    )


def test_chart_update_recovers_from_interruptions(
    spark, awkward_dir, out, despite_stops
):
    chart_df = despite_stops(
        lambda: examples.incremental_chart_update(spark, awkward_dir, out.path)
    )
    assert_matches_sql(chart_df, "incremental_chart_update", awkward_dir)


def test_updated_summary_is_stored_with_each_lane_in_one_file(spark, out, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        delivery(lead=lead, origin=f"S{lane}")
        for lane in range(20)
        for lead in range(1, 11)
    ]
    summary_df = update_summary(
        chart_summary(make_typed_deliveries(spark, rows)),
        make_typed_deliveries(spark, rows[::3]),
        make_typed_deliveries(spark, rows[::7]),
    )
    summary_df.write.parquet(out.path)
    lane_files_df = (
        spark.read.parquet(out.path)
        .select(*LANE_COLUMNS, "_metadata.file_name")
        .distinct()
    )
    assert lane_files_df.count() == 20 and len(lane_files_df.inputFiles()) > 1


def test_incremental_summary_matches_full_recompute_on_edge_cases(spark):
    # The malformed rows are synthetic test data.
    null_rows = [
        delivery(origin=None),
        delivery(destination=None),
        delivery(date_orders=None),
        delivery(channel=None),
    ]
    warehouse_code_rows = [
        delivery(lead=5, warehouse_id=code)
        for code in (None, "", "north", "1", " 01", "2")
    ]
    retained = null_rows + warehouse_code_rows + [delivery()] * 2
    expired = (
        null_rows + warehouse_code_rows + [delivery(), *[delivery(origin="closed")] * 2]
    )
    summary_df = chart_summary(make_typed_deliveries(spark, retained + expired))
    for added, removed, remaining in (
        (retained, expired, retained * 2),
        ([], [], retained + expired),
        ([], retained + expired, []),
    ):
        chart_df = chart_from_summary(
            update_summary(
                summary_df,
                make_typed_deliveries(spark, added),
                make_typed_deliveries(spark, removed),
            ),
            REPORT_DATE,
        )
        assert_same_rows(
            chart_df,
            chart_from_summary(
                chart_summary(make_typed_deliveries(spark, remaining)), REPORT_DATE
            ),
        )
