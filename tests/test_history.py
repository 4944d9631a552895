"""Tests for history retention, history repair and the report service."""

from datetime import datetime
from pathlib import Path

import pytest

from lanewise import examples
from lanewise.catalog import EXAMPLES
from lanewise.operators.chart import chart_report
from lanewise.operators.prepare import to_raw_deliveries
from lanewise.operators.retention import ReceiptStats
from lanewise.periods import DAY, SECOND, WEEK, Period, today_midnight
from lanewise.plans import history as jobs
from lanewise.plans import reports
from lanewise.rules import DELIVERY_TYPES, TRANSFER
from lanewise.schemas import TABLE_SCHEMAS
from lanewise.service import chart_summary, maintenance
from lanewise.service.weekly import (
    ReportService,
    chart_release_name,
    range_release_name,
)
from lanewise.session import create_small_dataframe
from lanewise.sinks.publisher import PublicationError
from lanewise.sinks.quarantine import MalformedInputError
from lanewise.sinks.targets import FolderTarget, OfflineTarget
from lanewise.sources.feed import FeedError, TableFeed
from lanewise.storage.history import HistoryStore
from lanewise.storage.versioned import VersionedTable
from tests.building import (
    as_tuples,
    delivery,
    posted,
    text,
    make_typed_deliveries,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows

HISTORY = [
    delivery(timestamp)
    for timestamp in (
        "2021-01-01T12:00:00",
        "2021-01-03T11:59:59",
        "2021-01-03T12:00:00",
        "2021-01-10T12:00:00",
    )
]
# Synthetic rows with null or unparseable dates.
UNDATED = [delivery(None, date_orders=None), delivery("10.01.2021", date_orders="soon")]
REPORT_DATE = datetime(2021, 2, 1)


def make_feed(spark, *rows):
    rows = [row if "posted_at" in row else posted(row) for row in rows]
    return TableFeed(
        create_small_dataframe(spark, TABLE_SCHEMAS["feed_deliveries"], rows)
    )


def assert_store_matches(store, expected_rows):
    assert_same_rows(to_raw_deliveries(store.read()), as_tuples(expected_rows))
    assert store.extent() == ReceiptStats.of(store.read())


@pytest.fixture(params=["from a seed", "already stored"])
def store(request, spark, out):
    store = HistoryStore(out, text(spark, HISTORY + UNDATED))
    if request.param == "already stored":
        store.revise("import")
    return store


def test_slide_expires_only_existing_rows_and_does_not_deduplicate(spark, store):
    batch = [
        delivery("2020-12-30T00:00:00"),
        HISTORY[3],
        delivery("2021-01-12T18:00:00", date_orders="bad"),
    ]
    for _ in range(2):
        maintenance.slide_history(store, make_typed_deliveries(spark, batch), "batch")
        assert_store_matches(store, HISTORY[2:] + batch)
    assert_same_rows(
        to_raw_deliveries(store.quarantined()), as_tuples(UNDATED + batch[2:])
    )


def test_stale_batch_also_expires_rows(spark, store):
    batch = [delivery("2021-01-07T00:00:00")]
    maintenance.slide_history(store, make_typed_deliveries(spark, batch), "batch")
    assert_store_matches(store, HISTORY[3:] + batch)


def test_empty_batch_retains_all_rows_including_undated(spark, store):
    assert (
        maintenance.refresh_history(store, make_feed(spark), REPORT_DATE).added_rows
        == 0
    )
    assert_store_matches(store, HISTORY + UNDATED)


def test_batch_replaces_history_without_valid_receipt_dates(spark, out):
    store = HistoryStore(out, text(spark, UNDATED))
    assert (
        maintenance.refresh_history(
            store, make_feed(spark, *HISTORY), REPORT_DATE
        ).period_start
        is None
    )
    assert_store_matches(store, HISTORY)


def test_refresh_handles_min_and_max_sentinel_dates(spark, out):
    sentinel_rows = [
        delivery("0001-01-01T00:00:00", date_orders=None),
        delivery("9999-12-31T23:59:59"),
    ]
    store = HistoryStore(out, text(spark, sentinel_rows))
    store.revise("import")
    assert (
        maintenance.refresh_history(
            store, make_feed(spark, *HISTORY), REPORT_DATE
        ).added_rows
        == 0
    )
    assert_store_matches(store, sentinel_rows)


def test_one_second_step_fetches_rows_skipped_by_default_step(spark, out):
    feed = make_feed(spark, delivery("2021-01-10T12:00:01"))
    store = HistoryStore(out, text(spark, HISTORY))
    assert maintenance.refresh_history(store, feed, REPORT_DATE).added_rows == 0
    assert (
        maintenance.refresh_history(store, feed, REPORT_DATE, step=SECOND).added_rows
        == 1
    )


def test_lookback_adds_late_rows_without_duplicates_or_data_loss(spark, out):
    late_row = delivery("2021-01-05T00:00:00")
    store = HistoryStore(out, text(spark, HISTORY))
    maintenance.refresh_history(
        store, make_feed(spark, *HISTORY, late_row), REPORT_DATE, step=-2 * WEEK
    )
    assert_store_matches(store, [*HISTORY, late_row])


def test_single_channel_failure_leaves_history_unchanged(spark, store):
    class FailingTransferFeed:
        def fetch(self, period, delivery_type, posted_by=None):
            if delivery_type == DELIVERY_TYPES[TRANSFER]:
                raise FeedError("made-up outage")
            return make_feed(spark, delivery("2021-01-20T00:00:00")).fetch(
                period, delivery_type, posted_by
            )

    with pytest.raises(FeedError):
        maintenance.refresh_history(store, FailingTransferFeed(), REPORT_DATE)
    assert_store_matches(store, HISTORY + UNDATED)


def test_late_row_merge_preserves_duplicates_and_is_idempotent(spark, store):
    late_row = delivery("2020-06-01T00:00:00", item=None)
    feed = make_feed(spark, HISTORY[0], HISTORY[0], HISTORY[0], HISTORY[1], late_row)
    assert [
        maintenance.merge_late_rows(store, feed, Period.before(REPORT_DATE))
        for _ in range(2)
    ] == [3, 0]
    assert_store_matches(store, HISTORY + UNDATED + [HISTORY[0], HISTORY[0], late_row])


def test_reload_applies_cancellations_but_ignores_empty_feed(spark, store):
    period = Period.before(datetime(2021, 1, 10, 12), datetime(2021, 1, 3))
    assert not maintenance.reload_period(store, make_feed(spark), period)
    corrected_row = delivery("2021-01-03T12:00:00", item="B")
    for _ in range(2):
        assert maintenance.reload_period(
            store, make_feed(spark, corrected_row, HISTORY[3]), period
        )
        assert_store_matches(store, [HISTORY[0], corrected_row, HISTORY[3], *UNDATED])


def test_slide_rewrites_only_cutoff_month_partition(spark, out):
    history_rows = [
        delivery(f"2020-{month:02}-{day:02}T00:00:00")
        for month in range(1, 13)
        for day in (25, 5)
    ]
    store = HistoryStore(out, text(spark, history_rows))
    store.revise("import")
    files_before = set(store.read().inputFiles())
    maintenance.slide_history(
        store, make_typed_deliveries(spark, [delivery("2021-02-05T00:00:00")]), "batch"
    )
    files_after = set(store.read().inputFiles())

    def get_partition_months(files):
        return {Path(file).parent.name.removeprefix("receipt_month=") for file in files}

    assert get_partition_months(files_before - files_after) == {"2020-01", "2020-02"}
    assert get_partition_months(files_after - files_before) == {"2020-02", "2021-02"}
    assert get_partition_months(
        store.read(Period(datetime(2020, 6, 1), datetime(2020, 6, 30))).inputFiles()
    ) == {"2020-06"}
    assert_same_rows(
        to_raw_deliveries(store.read(label="import")), as_tuples(history_rows)
    )


def test_slide_does_not_rescan_written_rows(spark, store, rows_read):
    cutoff_month_row_count = len(HISTORY) if store.exists() else 0
    batch_df = make_typed_deliveries(
        spark, [delivery("2020-12-30T00:00:00"), delivery("2021-01-12T18:00:00")]
    )
    assert (
        rows_read(lambda: maintenance.slide_history(store, batch_df, "batch"))
        == cutoff_month_row_count
    )


@pytest.mark.parametrize(
    "last", ["2021-01-10T12:00:00", "2021-01-12T18:00:00", "9999-12-31T23:59:59"]
)
def test_slide_records_correct_receipt_stats_per_folder(spark, out, store, last):
    batch = [
        delivery("0001-01-01T00:00:00", date_orders=None),
        HISTORY[0],
        HISTORY[0],
        delivery(last),
        *UNDATED,
    ]
    maintenance.slide_history(store, make_typed_deliveries(spark, batch), "batch")
    table = VersionedTable(out / "history" / "deliveries", "date_receipt timestamp_ntz")
    for folder, stats_json in table.version().notes["extents"].items():
        assert ReceiptStats.from_json(stats_json) == ReceiptStats(
            *table.read([folder]).agg(*ReceiptStats.aggregates()).first()
        )


def test_diff_of_consecutive_revisions_excludes_retained_rows(spark, out):
    store = HistoryStore(out, text(spark, HISTORY + HISTORY + UNDATED))
    store.revise("import")
    batch = [
        HISTORY[0],
        HISTORY[3],
        delivery("2021-01-12T18:00:00", origin=None),
        UNDATED[0],
    ]
    maintenance.slide_history(store, make_typed_deliveries(spark, batch), "batch")
    for diff_df, expected in zip(
        store.difference("import", "batch"), (batch, HISTORY[:2] * 2 + UNDATED)
    ):
        assert_same_rows(to_raw_deliveries(diff_df), as_tuples(expected))

    maintenance.slide_history(
        store, make_typed_deliveries(spark, [delivery("2021-01-15T18:00:00")]), "more"
    )
    store.undo("more")
    for from_label, to_label in (
        ("import", "more"),
        ("more", "undo-more"),
        ("more", "batch"),
    ):
        added_df, removed_df = store.difference(from_label, to_label)
        assert_same_rows(
            store.read(label=from_label).union(added_df),
            store.read(label=to_label).union(removed_df),
        )


def test_stored_files_are_sorted_by_receipt_date(spark, awkward_dir, out):
    jobs.history_monthly_snapshot(spark, awkward_dir, out.path)
    for file in HistoryStore(out).read(Period()).inputFiles():
        receipt_dates = [row.date_receipt for row in spark.read.parquet(file).collect()]
        assert receipt_dates == sorted(receipt_dates)


@pytest.mark.parametrize(
    "name",
    ["delivery_ranges", "chart_statistics", "table_profile", "repeated_deliveries"],
)
def test_job_results_match_for_stored_history_and_source_table(
    spark, awkward_dir, out, name
):
    jobs.history_monthly_snapshot(spark, awkward_dir, out.path)
    assert_matches_sql(EXAMPLES[name](spark, out.path), name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "weekly_service_run",
        "history_refresh",
        "history_backfill",
        "history_bootstrap",
        "history_monthly_snapshot",
    ],
)
def test_job_recovers_from_interruption_at_every_commit(
    spark, awkward_dir, out, despite_stops, name
):
    result = despite_stops(lambda: EXAMPLES[name](spark, awkward_dir, out.path))
    assert_matches_sql(result, name, awkward_dir)


@pytest.mark.parametrize("name", ["late_rows_merge", "period_reload"])
def test_repair_is_resumable_and_idempotent(
    spark, awkward_dir, out, despite_stops, name
):
    job = EXAMPLES[name]
    despite_stops(lambda: job(spark, awkward_dir, out.path), commits_per_attempt=2)
    assert_matches_sql(job(spark, awkward_dir, out.path), name, awkward_dir)


def test_ledger_resumes_from_first_incomplete_run(
    spark, awkward_dir, out, despite_stops
):
    ledger = despite_stops(
        lambda: examples.weekly_run_ledger(spark, awkward_dir, out.path),
        commits_per_attempt=4,
    )
    assert_matches_sql(ledger, "weekly_run_ledger", awkward_dir)


def test_run_without_new_data_writes_nothing(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path,
        delivery_history=[delivery(), *UNDATED],
        feed_deliveries=[posted(delivery())],
    )
    assert examples.weekly_service_run(spark, data_dir, out.path).isEmpty()
    assert not out.exists()


def test_later_run_without_new_data_retries_failed_publication(spark, out):
    feed = make_feed(spark, delivery("2021-01-20T00:00:00"))
    site = FolderTarget("site", out / "site")
    with pytest.raises(PublicationError):
        ReportService(
            out, seed=text(spark, HISTORY), range_targets=[OfflineTarget("site")]
        ).run(feed, REPORT_DATE)
    for days in (1, 2):
        assert (
            ReportService(out, range_targets=[site])
            .run(feed, REPORT_DATE + days * DAY)
            .range_rows
            == 0
        )
    assert site.location.names() == [range_release_name(REPORT_DATE)]
    assert (
        site.holdings(range_release_name(REPORT_DATE))
        .select("document_id")
        .distinct()
        .count()
        == 1
    )


def test_report_date_defaults_to_today(spark, out):
    earliest = today_midnight("UTC")
    assert (
        earliest
        <= ReportService(out).run(make_feed(spark)).period_end
        <= today_midnight("UTC")
    )


def test_chart_reflects_slides_and_repairs_between_runs(spark, out):
    history_rows = [
        delivery(f"2020-{month:02}-15T00:00:00", month, f"S{month % 3}")
        for month in range(1, 13)
    ]
    new_rows = [
        delivery("2021-01-20T00:00:00", 5),
        delivery("2021-02-25T00:00:00", 6, "S9"),
    ]
    corrected_row = delivery("2020-06-15T00:00:00", 40, "S0")
    late_row = delivery("2020-09-01T00:00:00", 50)
    feed = make_feed(spark, *new_rows, corrected_row, late_row)
    service = ReportService(out, seed=text(spark, history_rows))
    service.run(feed, datetime(2021, 2, 1))
    maintenance.reload_period(
        service.history, feed, Period(datetime(2020, 5, 1), datetime(2020, 7, 1))
    )
    maintenance.merge_late_rows(
        service.history, feed, Period.before(datetime(2021, 1, 1))
    )
    second_run_date = datetime(2021, 3, 1)
    service.run(feed, second_run_date)
    assert_same_rows(
        service.chart.editions.read(chart_release_name(second_run_date)),
        chart_report(service.history.read(), second_run_date),
    )


def test_incremental_chart_update_reuses_summary_across_runs(
    spark, tmp_path, out, monkeypatch
):
    history_rows = [
        delivery(f"2020-{month:02}-15T00:00:00", month, f"S{month % 3}")
        for month in range(1, 13)
    ]
    new_rows = [
        delivery(f"2021-{month:02}-20T00:00:00", 20 + month) for month in (1, 2, 3)
    ]
    data_dir = write_tables(
        tmp_path, delivery_history=history_rows, feed_deliveries=map(posted, new_rows)
    )
    summary_calls = []
    original_chart_summary = chart_summary.chart_summary
    monkeypatch.setattr(
        chart_summary,
        "chart_summary",
        lambda df: summary_calls.append(df) or original_chart_summary(df),
    )
    # The window end advances by 36, 31 and 28 days, giving cutoffs of 20 February, 15 April and 13 May.
    for month, expired_count, added_count in (
        (2, 2, 1),
        (3, 3, 2),
        (3, 3, 2),
        (4, 4, 3),
        (5, 4, 3),
    ):
        report_date = datetime(2021, month, 1)
        chart_df = reports.incremental_chart_update(
            spark, data_dir, out.path, report_date=report_date
        )
        expected_df = chart_report(
            make_typed_deliveries(
                spark, history_rows[expired_count:] + new_rows[:added_count]
            ),
            report_date,
        )
        assert_same_rows(chart_df.drop("deliveries"), expected_df)
    assert len(summary_calls) == 1


def test_strict_run_reports_malformed_values_and_succeeds_once_fixed(
    spark, tmp_path, out
):
    # The malformed input is synthetic.
    expiring_row = delivery(
        "2021-01-01T12:00:00", date_orders="overlooked", warehouse_id="overlooked"
    )
    accepted_rows = [
        expiring_row,
        *HISTORY,
        UNDATED[0],
        delivery("2021-01-10T00:00:00", channel=0, warehouse_id="north"),
    ]
    malformed_rows = [
        UNDATED[1],
        *[delivery("2021-01-10T00:00:00", date_orders="", warehouse_id=None)] * 2,
    ]
    new_row = delivery("2021-01-12T12:00:00")
    malformed_feed = map(posted, [new_row, {**new_row, "warehouse_id": "1.0"}])
    malformed_dir = write_tables(
        tmp_path / "damaged",
        delivery_history=accepted_rows + malformed_rows,
        feed_deliveries=malformed_feed,
    )
    assert_same_rows(
        jobs.strict_service_run(
            spark, malformed_dir, out.path, report_date=REPORT_DATE
        ),
        [
            ("history", "date_receipt", "10.01.2021", 1),
            ("history", "date_orders", "", 2),
            ("history", "warehouse_id", None, 2),
            ("batch", "warehouse_id", "1.0", 1),
        ],
    )
    with pytest.raises(MalformedInputError, match="4 malformed values"):
        jobs.weekly_service_run(
            spark, malformed_dir, out.path, report_date=REPORT_DATE, strict=True
        )
    assert out.names() == ["faults"]

    fixed_dir = write_tables(
        tmp_path / "mended",
        delivery_history=accepted_rows,
        feed_deliveries=[posted(new_row)],
    )
    assert jobs.strict_service_run(
        spark, fixed_dir, out.path, report_date=REPORT_DATE
    ).isEmpty()
    published_dirs = {
        str(file.parent.relative_to(out.path))
        for file in Path(out.path).glob("targets/*/*/*.json")
    }
    range_release = range_release_name(REPORT_DATE)
    chart_release = chart_release_name(REPORT_DATE)
    assert published_dirs == {
        f"targets/site/{range_release}",
        f"targets/erp/{range_release}",
        f"targets/charts/{chart_release}",
    }
