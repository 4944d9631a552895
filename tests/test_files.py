"""Tests for CSV and JSON file I/O, verified with both this package's readers and standard Python readers."""

import csv
import json
import random
from itertools import groupby
from pathlib import Path

import pandas as pd
import pytest

from lanewise.plans import ingest, studies
from lanewise.schemas import DELIVERY_COLUMNS
from lanewise.session import create_small_dataframe
from lanewise.sinks import files
from lanewise.sources import csv_export
from lanewise.storage.versioned import current_folders, load_table
from tests.building import (
    EDGE_CASE_STRINGS,
    as_tuples,
    csv_line,
    delivery,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


def read_csv_records(directory):
    return [
        record
        for file in sorted(directory.glob("*.csv"))
        for record in csv.DictReader(file.open(newline=""))
    ]


def get_export_path(out, name):
    (export_dir,) = current_folders(out / name)
    return Path(export_dir.path)


def test_arbitrary_strings_round_trip_through_csv(spark, out):
    rng = random.Random(0)
    alphabet = 'a", \\#я\t\r\n\0\ufeff'
    values = [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 5))) for _ in range(500)
    ] + EDGE_CASE_STRINGS[1:]
    records = [
        {"first": value, "second": rng.choice([None, *values])} for value in values
    ]
    df = create_small_dataframe(spark, "first string, second string", records)
    files.write_csv(df, out)
    assert_same_rows(files.read_csv(out, df.schema), df)
    assert_same_rows(
        [
            (record["first"], record["second"] or None)
            for record in read_csv_records(Path(out.path))
        ],
        df,
    )


def test_export_never_overwrites(spark, out):
    files.write_csv(spark.range(1), out)
    with pytest.raises(Exception, match="already exists"):
        files.write_csv(spark.range(2), out)


def test_lane_extract_writes_one_partition_per_lane(spark, awkward_dir, out):
    extract_df = studies.lane_extract(spark, awkward_dir, out.path)
    lane_dirs = list(get_export_path(out, "lane_extract").glob("folder=*"))
    lanes = [
        {
            (record["fabricator_guid"], record["warehouse_guid"])
            for record in read_csv_records(d)
        }
        for d in lane_dirs
    ]
    assert_same_rows(
        [lane for (lane,) in lanes],
        extract_df.select("fabricator_guid", "warehouse_guid").distinct(),
    )
    assert list(read_csv_records(lane_dirs[0])[0]) == extract_df.columns
    assert load_table(out / "quarantine").count() == 5


def test_dataset_files_are_sorted_by_receipt_time_with_nulls_last(
    spark, awkward_dir, out, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    studies.supplier_dataset_export(spark, awkward_dir, out.path)
    export_dir = get_export_path(out, "supplier_dataset")
    receipt_times = [record["date_receipt"] for record in read_csv_records(export_dir)]
    assert len(list(export_dir.glob("*.csv"))) == 8
    assert receipt_times[-1] == "" and receipt_times == sorted(
        receipt_times, key=lambda value: (value == "", value)
    )


def test_split_documents_are_readable_by_pandas(spark, awkward_dir, out):
    summary_df = studies.supplier_drilldown(spark, awkward_dir, out.path)
    pandas_dfs = [
        pd.read_json(file, orient="split", dtype=False)
        for file in get_export_path(out, "suppliers").glob("*.json")
    ]
    assert [pdf.PlacementFromId.nunique() for pdf in pandas_dfs] == [1] * 4
    assert_same_rows(
        [(*row[1:], row[0]) for pdf in pandas_dfs for row in pdf.itertuples()],
        summary_df,
    )


@pytest.mark.parametrize(
    "size, most_documents", [(1, 200), (3, 70), (200, 1), (None, 1)]
)
def test_documents_respect_size_limit_and_are_independent_of_partitioning(
    spark, size, most_documents
):
    report_df = spark.range(200).selectExpr("id", "cast(null as string) AS nothing")
    document_lines = collect_rows(files.pack_documents(report_df, 200, size))
    lines_by_document = groupby(sorted(document_lines), key=lambda row: row[0])
    documents = [
        json.loads("".join(line for _, line in lines)) for _, lines in lines_by_document
    ]
    assert len(documents) <= most_documents and max(map(len, documents)) == (
        size or 200
    )
    assert_same_rows(
        [
            (record["id"], record["nothing"])
            for document in documents
            for record in document
        ],
        report_df,
    )
    assert_same_rows(
        files.pack_documents(report_df.repartition(5), 200, size), document_lines
    )


@pytest.mark.parametrize("left_over", [0, 7])
def test_full_shards_are_not_scanned_for_remainder_rows(
    spark, out, rows_read, left_over
):
    row_count = 300 + left_over
    report_df = spark.range(0, row_count, 1, 1).selectExpr("nullif(id % 100, 0) AS id")
    files.write_shards(report_df, out, 10)
    shards_df = spark.read.parquet(out.path)
    lines = []
    assert (
        rows_read(
            lambda: lines.extend(
                files.pack_documents_from_shards(shards_df, row_count, 10).collect()
            )
        )
        <= 2 * row_count + left_over
    )
    assert_same_rows(
        [(json.loads(line.strip("[],"))["id"],) for _, line in lines], report_df
    )


def test_large_documents_are_written_without_collect_aggregations(
    spark, out, plans_run, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "100k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    report_df = spark.range(50_000).selectExpr("'a \"key\", [odd]' AS key", "id")

    def write_reports():
        files.write_documents(
            files.pack_documents(report_df, 50_000, None), out / "records"
        )
        files.write_split_documents(report_df, out / "split", per="key", order_by="id")

    assert not any("collect_" in plan for plan in plans_run(write_reports))
    (records_file,), (split_file,) = (
        Path(out.path, layout).glob("*.json") for layout in ("records", "split")
    )
    assert_same_rows(
        [tuple(record.values()) for record in json.loads(records_file.read_text())],
        report_df,
    )
    data = list(map(list, collect_rows(report_df)))
    assert json.loads(split_file.read_text()) == {
        "columns": ["key", "id"],
        "index": list(range(50_000)),
        "data": data,
    }
    assert_same_rows(
        files.read_split_documents(out / "split", report_df.schema),
        report_df.select("*", "id"),
    )


@pytest.mark.parametrize(
    "name",
    ["lane_deciles", "lane_extract", "supplier_drilldown", "supplier_dataset_export"],
)
def test_export_can_be_rerun_after_interruption(
    spark, awkward_dir, out, despite_stops, name
):
    job = getattr(studies, name)
    despite_stops(lambda: job(spark, awkward_dir, out.path), commits_per_attempt=2)
    assert_matches_sql(job(spark, awkward_dir, out.path), name, awkward_dir)


@pytest.fixture
def three_lanes(tmp_path):
    """Return a data directory with CSV export lines for three lanes and no watched lanes table."""
    rows = [
        delivery(lead=2),
        delivery(lead=12),
        delivery(lead=5, destination="W2"),
        delivery(origin="S2"),
    ]
    lines = [*map(csv_line, [DELIVERY_COLUMNS, *as_tuples(rows)]), "made-up damage"]
    records = [
        {"line_id": n, "file_name": "a.csv", "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]
    return write_tables(tmp_path, delivery_csv_lines=records)


def test_study_run_exports_requested_lanes(spark, three_lanes, out):
    assert studies.lane_study_run(
        spark, three_lanes, out.path, origin="nobody", destinations=["W1"]
    ).isEmpty()
    metrics_by_destination = {"W1": (7.0, 11.0, 7.0), "W2": (5.0, 5.0, 5.0)}
    assert_same_rows(
        studies.lane_study_run(
            spark, three_lanes, out.path, origin="S1", destinations=["W1", "W1"]
        ),
        [("extract", "W1", "001", "1", "rows", 2.0)]
        + [
            ("deciles", "W1", "001", "1", f"p{decile}0", 2.0 + decile)
            for decile in range(1, 11)
        ]
        + [
            ("drilldown", destination, None, "1", *metric)
            for destination, values in metrics_by_destination.items()
            for metric in zip(("DaysFrom", "DaysTo", "mean"), values)
        ],
    )
    (json_file,) = get_export_path(out, "suppliers").glob("*.json")
    assert list(json.loads(json_file.read_text())) == ["columns", "index", "data"]
    assert load_table(out / "quarantine").count() == 1


def test_individual_studies_accept_lane_arguments(spark, three_lanes):
    assert (
        studies.lane_extract(
            spark, three_lanes, origin="S1", destinations=["W1"]
        ).count()
        == 2
    )
    assert_same_rows(
        studies.lane_deciles(spark, three_lanes, origin="S1").select("p100"),
        [(12.0,), (5.0,)],
    )
    assert_same_rows(
        studies.supplier_drilldown(spark, three_lanes, origin="S2"),
        [("S2", "W1", 1, 3.0, 3.0, 3.0, 0)],
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    expected = []
    for name, count in (("a.csv", 300), ("b.csv", 7), ("c.csv", 5)):
        rows = as_tuples([delivery(item=f"{name} {i}") for i in range(count)])
        lines = [csv_line(values) for values in [DELIVERY_COLUMNS, *rows]] + [
            "",
            "last",
        ]
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
        expected += [(name, line_no, line) for line_no, line in enumerate(lines, 1)]
    lines = csv_export.read_export_files(spark, str(tmp_path))
    assert_same_rows(
        [
            (Path(file).name, line_no, line)
            for _, file, line_no, line in collect_rows(lines)
        ],
        expected,
    )
    assert csv_export.parse_raw_rows(lines).count() == 312


def test_inferred_column_types_fit_all_values(spark):
    records = [
        {"whole": " +1 ", "mixed": "1", "text": "1"},
        {"whole": "-20", "mixed": "2.5", "text": "1e3"},
    ]
    raw_df = create_small_dataframe(
        spark, "whole string, mixed string, text string, blank string", records
    )
    inferred_df = csv_export.with_inferred_types(raw_df)
    assert [data_type for _, data_type in inferred_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert_same_rows(inferred_df, [(1, 1.0, "1", None), (-20, 2.5, "1e3", None)])


def test_rejected_lines_are_quarantined_with_location_text_and_reason(
    spark, awkward_dir, out
):
    status_df = ingest.csv_typed_load(spark, awkward_dir, out.path)
    lines_df = spark.read.parquet(f"{awkward_dir}/delivery_csv_lines.parquet")
    rejected_df = lines_df.join(
        status_df.where("status != 'ok'").select("line_id", "status"), "line_id"
    )
    assert_same_rows(load_table(out / "quarantine"), rejected_df)
    assert rejected_df.select("status").distinct().count() == 4
