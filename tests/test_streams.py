"""Tests that final streaming results are independent of arrival order, batch boundaries and restarts."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from lanewise import examples
from lanewise.catalog import EXAMPLES
from lanewise.operators.chart import CHART_REPORT_SCHEMA
from lanewise.operators.prepare import parse_times
from lanewise.operators.ranges import RANGE_REPORT_SCHEMA
from lanewise.service.weekly import ReportService
from lanewise.sinks.targets import build_folder_targets, read_published_records
from lanewise.sources.tables import read_table, stream_table
from lanewise.storage import versioned
from lanewise.storage.history import HistoryStore
from lanewise.streaming import jobs, runner
from lanewise.streaming.page_ingest import PageIngest
from lanewise.streaming.receiving_sessions import ReceivingSessions
from lanewise.streaming.weekly_batches import WeeklyBatches
from tests.building import (
    as_tuples,
    generate_edge_case_tables,
    delivery,
    posted,
    make_typed_deliveries,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

STREAMED_TABLES = ("feed_deliveries", "feed_responses", "open_orders")
ORDER_INDEPENDENT_JOBS = [
    "stream_feed_ingest",
    "stream_delivery_ranges",
    "stream_late_delivery_alerts",
    "stream_lane_windows",
    "stream_smoothed_lead_times",
    "stream_order_matching",
    "stream_receiving_sessions",
]


def land_incrementally(folder, parts, shuffled):
    """Write the static tables, then write the streamed tables in batches, yielding the data directory after each."""
    tables = generate_edge_case_tables()
    write_tables(
        folder,
        **{name: rows for name, rows in tables.items() if name not in STREAMED_TABLES},
    )
    for name in STREAMED_TABLES if shuffled else ():
        random.Random(0).shuffle(tables[name])
    for batch_index in range(parts):
        batch_sizes = {name: len(tables[name]) // parts + 1 for name in STREAMED_TABLES}
        yield write_tables(
            folder,
            **{
                name: tables[name][batch_index * size :][:size]
                for name, size in batch_sizes.items()
            },
        )


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_result_matches_sql_after_each_batch_across_restarts(
    spark, tmp_path, out, despite_stops, monkeypatch, name
):
    monkeypatch.setattr(versioned, "COMPACT_AT", 2)
    monkeypatch.setattr(versioned, "JOIN_EVERY", 2)
    for data_dir in land_incrementally(tmp_path, parts=3, shuffled=True):
        result_df = despite_stops(
            lambda: EXAMPLES[name](spark, str(tmp_path), out.path)
        )
        assert_matches_sql(result_df, name, data_dir)


def test_pages_are_stored_or_quarantined_exactly_once(
    spark, tmp_path, out, despite_stops
):
    *_, data_dir = land_incrementally(tmp_path, parts=3, shuffled=True)
    status_df = despite_stops(
        lambda: jobs.stream_feed_ingest(spark, data_dir, out.path, files_per_batch=1)
    )
    ingest = PageIngest(out, read_table(spark, data_dir, "feed_requests"))
    assert_matches_sql(ingest.records.read(), "feed_json_ingest", data_dir)
    rejected_df = status_df.filter("status in ('malformed', 'unknown_request')")
    assert_same_rows(
        ingest.quarantine.read().select("response_id", "status"),
        rejected_df.select("response_id", "status"),
    )


def test_ranges_expire_when_any_posting_advances_report_date(spark, tmp_path, out):
    def ingest_and_get_origins(*rows):
        data_dir = write_tables(tmp_path, feed_deliveries=rows)
        ranges_df = jobs.stream_delivery_ranges(spark, data_dir, out.path)
        assert_matches_sql(ranges_df, "stream_delivery_ranges", data_dir)
        return {row.PlacementFromId for row in ranges_df.collect()}

    assert ingest_and_get_origins(
        posted(delivery("2024-06-01T00:00:00"), "2024-07-02T08:00:00")
    ) == {"S1"}
    assert ingest_and_get_origins(
        posted(delivery("2024-07-02T23:59:59", origin="S2"))
    ) == {"S1", "S2"}
    assert ingest_and_get_origins(
        posted(delivery("2024-07-03T00:00:00", channel=9))
    ) == {"S2"}


def test_receipts_match_earlier_and_later_order_lines_unless_timestamp_is_malformed(
    spark, tmp_path, out
):
    valid_row = delivery("2024-07-05T00:00:00", 9)
    malformed_row = delivery("2024-07-05T00:00:00", date_orders="26.06.2024")
    batches = [
        ([valid_row, malformed_row], []),
        ([], [valid_row, valid_row, malformed_row]),
        ([valid_row], []),
    ]
    for batch_index, (order_lines, receipts) in enumerate(batches):
        orders = [
            {**line, "order_line_id": 10 * batch_index + line_index}
            for line_index, line in enumerate(order_lines)
        ]
        data_dir = write_tables(
            tmp_path, open_orders=orders, feed_deliveries=map(posted, receipts)
        )
        status_df = examples.stream_order_matching(spark, data_dir, out.path)
    expected_match = (2, datetime(2024, 7, 5), 9)
    assert_same_rows(
        status_df, [(0, *expected_match), (1, 0, None, None), (20, *expected_match)]
    )


def test_late_receipt_merges_two_sessions_in_running_stream(spark, tmp_path, out):
    sessions = ReceivingSessions(out, gap=timedelta(minutes=30))
    data_dir = write_tables(tmp_path, feed_deliveries=[])
    query = runner.start(
        parse_times(stream_table(spark, data_dir, "feed_deliveries")),
        sessions,
        out,
        "0 seconds",
    )

    def ingest_and_get_sessions(*times):
        rows = [
            posted(delivery(f"2024-07-01T{time}", origin=time[:2])) for time in times
        ]
        write_tables(tmp_path, feed_deliveries=rows)
        query.processAllAvailable()
        session_rows = sessions.table.read().collect()
        return sorted(
            (f"{start:%H:%M}", f"{end:%H:%M}", *counts)
            for _, start, end, *counts in session_rows
        )

    try:
        initial_sessions = ingest_and_get_sessions(
            "06:00:00", "08:40:00", "09:00:00", "10:00:00", "10:30:01"
        )
        first_session = ("06:00", "06:00", 1, 1)
        last_session = ("10:30", "10:30", 1, 1)
        assert initial_sessions == [
            first_session,
            ("08:40", "09:00", 2, 2),
            ("10:00", "10:00", 1, 1),
            last_session,
        ]
        assert ingest_and_get_sessions("09:30:00") == [
            first_session,
            ("08:40", "10:00", 4, 3),
            last_session,
        ]
    finally:
        query.stop()


def test_full_weeks_are_applied_regardless_of_batch_boundaries(
    spark, tmp_path, out, despite_stops
):
    for data_dir in land_incrementally(tmp_path, parts=3, shuffled=False):
        despite_stops(
            lambda: examples.stream_history_refresh(
                spark, str(tmp_path), out.path, landed_until=datetime(2024, 7, 1)
            ),
            commits_per_attempt=4,
        )
    assert_matches_sql(
        examples.stream_history_refresh(spark, data_dir, out.path),
        "stream_history_refresh",
        data_dir,
    )
    for target, report in (("site", "ranges"), ("erp", "ranges"), ("charts", "chart")):
        editions = sorted(
            folder.name for folder in Path(out.path, "targets", target).iterdir()
        )
        assert editions == [
            f"{report}-202407{monday}T000000" for monday in ("08", "15", "22", "29")
        ]


def published(output_location):
    """Return the currently published records, keyed by target name and edition."""
    return {
        (target.name, edition): sorted(
            collect_rows(read_published_records([target], edition, schema))
        )
        for target, schema in zip(
            build_folder_targets(output_location, ["site", "charts"]),
            (RANGE_REPORT_SCHEMA, CHART_REPORT_SCHEMA),
        )
        for edition in target.location.names()
    }


def test_week_ingested_incrementally_matches_single_batch(
    spark, tmp_path, out, despite_stops
):
    history_rows = [
        delivery(f"2024-06-{day:02}T00:00:00", lead=day) for day in range(1, 31)
    ]
    # The first posting alone would expire twenty days of history; the full week expires only three.
    week_rows = [
        posted(delivery("2024-06-10T00:00:00", 50), "2024-07-01T09:00:00"),
        posted(delivery("2024-07-03T00:00:00")),
    ]
    data_dir = write_tables(
        tmp_path, delivery_history=history_rows, feed_deliveries=week_rows[:1]
    )
    assert (
        examples.stream_history_refresh(spark, data_dir, (out / "parts").path).count()
        == 11
    )
    write_tables(tmp_path, feed_deliveries=week_rows[1:])
    incremental_df = despite_stops(
        lambda: examples.stream_history_refresh(spark, data_dir, (out / "parts").path)
    )
    assert_same_rows(incremental_df, as_tuples(history_rows[3:] + week_rows))
    assert_same_rows(
        incremental_df,
        examples.stream_history_refresh(spark, data_dir, (out / "whole").path),
    )
    assert (
        published(out / "parts") == published(out / "whole")
        and len(published(out / "whole")) == 2
    )


def test_repair_during_open_week_is_preserved(spark, tmp_path, out):
    existing_row, first_row, repaired_row, second_row, third_row = (
        delivery(f"2024-07-02T{hour}:00:00") for hour in range(10, 15)
    )
    data_dir = write_tables(
        tmp_path, delivery_history=[existing_row], feed_deliveries=[posted(first_row)]
    )
    examples.stream_history_refresh(spark, data_dir, out.path)
    HistoryStore(out).revise("repair", add=make_typed_deliveries(spark, [repaired_row]))
    for row in (second_row, third_row):
        write_tables(tmp_path, feed_deliveries=[posted(row)])
        history_df = examples.stream_history_refresh(spark, data_dir, out.path)
    assert_same_rows(
        history_df,
        as_tuples([existing_row, first_row, repaired_row, second_row, third_row]),
    )


def test_late_row_for_closed_week_is_applied_with_next_week(spark, tmp_path, out):
    existing_row, on_time_row, late_row = (
        delivery(f"2024-07-02T{hour}:00:00") for hour in (10, 11, 12)
    )
    malformed_row = posted(delivery("soon", date_orders=None), "2024-07-02T12:00:00")
    data_dir = write_tables(
        tmp_path,
        delivery_history=[existing_row],
        feed_deliveries=[posted(on_time_row), malformed_row],
    )

    def refresh_history_until(day):
        return examples.stream_history_refresh(
            spark, data_dir, out.path, landed_until=datetime(2024, 7, day)
        )

    refresh_history_until(8)
    write_tables(tmp_path, feed_deliveries=[posted(late_row)])
    assert_same_rows(refresh_history_until(14), as_tuples([existing_row, on_time_row]))
    assert_same_rows(
        refresh_history_until(15), as_tuples([existing_row, on_time_row, late_row])
    )
    quarantine = versioned.VersionedTable(out / "quarantine", "unparsed_receipt string")
    assert_same_rows(quarantine.read(), [("soon",)])


@pytest.mark.parametrize(
    "readable, unreadable", [(20, ["soon", "soon", None]), (20, []), (0, ["soon"])]
)
def test_postings_are_read_once_for_inbox_and_quarantine(
    spark, tmp_path, out, rows_read, readable, unreadable
):
    # The malformed rows are synthetic test data.
    posted_at = "2024-07-02T12:00:00"
    feed_rows = [
        posted(delivery(time, date_orders=None), posted_at)
        for time in [posted_at] * readable + unreadable
    ]
    batch_df = read_table(
        spark, write_tables(tmp_path, feed_deliveries=feed_rows), "feed_deliveries"
    )
    weekly_batches = WeeklyBatches(ReportService(out), datetime(2024, 7, 1))
    assert rows_read(lambda: weekly_batches.absorb(batch_df, "batch-0")) <= len(
        feed_rows
    ) + len(unreadable)
    assert rows_read(lambda: weekly_batches.absorb(batch_df, "batch-0")) == 0
    quarantined_df = weekly_batches.quarantine.read().select(
        "unparsed_receipt", "posted_at"
    )
    assert_same_rows(
        quarantined_df,
        [(time, datetime.fromisoformat(posted_at)) for time in unreadable],
    )
    assert versioned.load_table(out / "inbox").count() == readable


@pytest.mark.parametrize("name", ["stream_order_matching", "stream_receiving_sessions"])
def test_late_row_reads_and_rewrites_only_its_month_partition(
    spark, tmp_path, out, monkeypatch, name
):
    monkeypatch.setattr(versioned, "COMPACT_AT", 1)
    rows = [delivery(f"2024-{month:02}-15T12:00:00") for month in range(7, 13)]
    orders = [{**row, "order_line_id": line_id} for line_id, row in enumerate(rows)]
    data_dir = write_tables(
        tmp_path, open_orders=orders, feed_deliveries=map(posted, rows)
    )
    initial_files = set(EXAMPLES[name](spark, data_dir, out.path).inputFiles())

    recorded_reads = []
    original_read = versioned.VersionedTable.read
    monkeypatch.setattr(
        versioned.VersionedTable,
        "read",
        lambda *args: recorded_reads.append(original_read(*args)) or recorded_reads[-1],
    )
    result_df = EXAMPLES[name](
        spark, write_tables(tmp_path, feed_deliveries=[posted(rows[1])]), out.path
    )
    assert_matches_sql(result_df, name, data_dir)
    batch_input_files = [
        file for state_df in recorded_reads[:-1] for file in state_df.inputFiles()
    ]
    for files in (batch_input_files, initial_files ^ set(result_df.inputFiles())):
        assert {Path(file).parent.name for file in files} == {f"month={2024 * 12 + 8}"}


def test_sessions_span_multiple_months(spark, tmp_path, out):
    def ingest_and_get_sessions(*days):
        data_dir = write_tables(
            tmp_path,
            feed_deliveries=[posted(delivery(f"2024-{day}T00:00:00")) for day in days],
        )
        sessions_df = jobs.stream_receiving_sessions(
            spark, data_dir, out.path, gap=timedelta(days=20)
        )
        return sorted(
            (f"{start:%m-%d}", f"{end:%m-%d}", count)
            for _, start, end, count, _ in sessions_df.collect()
        )

    assert ingest_and_get_sessions(
        "01-25", "02-10", "02-28", "03-15", "04-02", "05-10", "09-01"
    ) == [
        ("01-25", "04-02", 5),
        ("05-10", "05-10", 1),
        ("09-01", "09-01", 1),
    ]
    assert ingest_and_get_sessions("04-22", "09-22") == [
        ("01-25", "05-10", 7),
        ("09-01", "09-01", 1),
        ("09-22", "09-22", 1),
    ]
