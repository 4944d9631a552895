"""Tests for the command-line interface."""

import json
from datetime import timedelta

import pytest

from lanewise.catalog import JOBS
from lanewise.cli import main
from lanewise.periods import today_midnight
from lanewise.schemas import DELIVERY_COLUMNS
from lanewise.sinks.quarantine import MalformedInputError
from tests.building import as_tuples, csv_line, delivery, posted, write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_options_are_parsed_by_type(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "gate")
    main(
        [
            "run",
            "new_data_gate",
            awkward_dir,
            "--report-dates",
            "2024-07-03",
            "--step",
            "1s",
            "--save",
            output_path,
        ]
    )
    (row,) = spark.read.parquet(output_path).collect()
    assert (row.period_start, row.period_end) == (
        "01.07.2024 10:00:01",
        "03.07.2024 00:00:00",
    )


def test_service_bootstraps_from_empty_state_and_publishes_reports(
    spark, tmp_path, capsys
):
    rows = [
        delivery(f"2024-06-{day}T12:00:00", lead)
        for day, lead in ((10, 2), (20, 4), (28, 9))
    ]
    feed_dir = write_tables(tmp_path, feed_deliveries=map(posted, rows))
    target_args = [
        "--ranges-to",
        f"shop={tmp_path}/shop",
        "--chart-to",
        f"wall={tmp_path}/wall",
    ]
    command = [
        "service",
        f"{tmp_path}/state",
        "--feed",
        feed_dir,
        "--start",
        "2024-06-01",
        *target_args,
    ]
    for report_date in ("2024-06-24", "2024-07-01"):
        main([*command, "--report-date", report_date])

    def read_published_values(subdir, key):
        return [
            json.loads(file.read_text())[0][key]
            for file in sorted((tmp_path / subdir).glob("*/*.json"))
        ]

    assert (
        read_published_values("shop", "DaysFrom")
        == read_published_values("wall", "p10Dates")
        == [3.0, 6.5]
    )
    main(["unused", f"{tmp_path}/state/history/deliveries", "--keep", "1"])
    assert capsys.readouterr().out.count("receipt_month=2024-06") == 1


def test_report_date_defaults_to_today_and_other_dates_are_required(
    spark, tmp_path, capsys
):
    rows = [
        delivery(
            (today_midnight() - timedelta(age)).isoformat(), origin=f"{age} days old"
        )
        for age in (5, 40)
    ]
    data_dir = write_tables(tmp_path, delivery_history=rows)
    main(["run", "fastest_sources", data_dir])
    stdout = capsys.readouterr().out
    assert "5 days old" in stdout and "40 days old" not in stdout
    with pytest.raises(SystemExit):
        main(["run", "period_reload", data_dir])
    assert "required: --start, --end" in capsys.readouterr().err


def test_strict_service_fails_on_malformed_initial_load(spark, tmp_path):
    feed_dir = write_tables(
        tmp_path, feed_deliveries=[posted(delivery(warehouse_id="north"))]
    )
    with pytest.raises(MalformedInputError):
        main(
            [
                "service",
                f"{tmp_path}/state",
                "--feed",
                feed_dir,
                "--start",
                "2024-06-01",
                "--strict",
            ]
        )
    assert [subdir.name for subdir in (tmp_path / "state").iterdir()] == ["faults"]


def test_csv_files_can_be_imported_and_queried(spark, tmp_path, capsys):
    (tmp_path / "export.csv").write_text(
        "\n".join(map(csv_line, [DELIVERY_COLUMNS, *as_tuples([delivery(lead=17)])]))
    )
    main(["import-csv", str(tmp_path / "export.csv"), str(tmp_path)])
    main(["run", "raw_supplier_grid", str(tmp_path)])
    assert "17.0" in capsys.readouterr().out


def test_show_prints_quarantined_rows(spark, tmp_path, out, capsys):
    # The malformed input is synthetic.
    data_dir = write_tables(
        tmp_path, delivery_history=[delivery(), delivery(date_orders="yesterday")]
    )
    main(["run", "lead_time_facts", data_dir, "--out-dir", out.path])
    assert "yesterday" not in capsys.readouterr().out
    main(["show", (out / "quarantine").path])
    assert "yesterday" in capsys.readouterr().out
