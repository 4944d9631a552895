"""Jobs that ingest deliveries from feed requests, raw feed pages and CSV lines, tracking all invalid input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from lanewise.schemas import DELIVERY_COLUMNS
from lanewise.sinks.quarantine import quarantining
from lanewise.sources import csv_export, responses
from lanewise.sources.feed import (
    fetch_requested_deliveries,
    validate_requests,
    read_feed,
)
from lanewise.sources.tables import read_table
from lanewise.storage.scratch import resolve_workspace
from lanewise.storage.versioned import VersionedTable, save_table


def feed_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_url: str | None = None
) -> DataFrame:
    """Fetch the deliveries for each request in ``feed_requests``. Invalid requests are quarantined."""
    requests_df = validate_requests(read_table(spark, data_dir, "feed_requests"))
    with quarantining(
        requests_df.filter(isnotnull("problem")), resolve_workspace(spark, out_dir)
    ):
        return fetch_requested_deliveries(
            read_feed(spark, data_dir, feed_url), requests_df
        )


def feed_json_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw feed pages and store the records with their channel. Malformed pages are quarantined in full."""
    workspace = resolve_workspace(spark, out_dir)
    unique_pages_df = responses.deduplicate_pages(
        read_table(spark, data_dir, "feed_responses")
    )
    parsed_df = responses.parse_pages(
        unique_pages_df, read_table(spark, data_dir, "feed_requests")
    )
    table = VersionedTable(workspace / "records", responses.PAGE_RECORDS_SCHEMA)
    base_version = table.version()
    staged_folders, staged_df = table.stage_where(parsed_df, responses.is_record())
    save_table(responses.get_rejected_pages(staged_df), workspace / "quarantine")
    table.commit(base_version, staged_folders)
    return table.read(staged_folders)


def feed_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each request's status, distinguishing empty results from feed failures, which row counts cannot do."""
    requests_df = read_table(spark, data_dir, "feed_requests")
    return responses.audit_responses(
        requests_df, read_table(spark, data_dir, "feed_responses")
    )


def csv_typed_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the CSV export into a typed table, and return every line's status. Rejected lines are quarantined."""
    workspace = resolve_workspace(spark, out_dir)
    lines_df = csv_export.validate_lines(
        read_table(spark, data_dir, "delivery_csv_lines")
    )
    is_valid = col("status") == "ok"
    table = VersionedTable(
        workspace / "deliveries",
        lines_df.select("line_id", *DELIVERY_COLUMNS).schema.toDDL(),
    )
    base_version = table.version()
    staged_folders, staged_df = table.stage_where(lines_df, is_valid)
    rejected_df = staged_df.filter(~is_valid).select(
        "line_id", "file_name", "line_no", "line", col("status").alias("reason")
    )
    save_table(rejected_df, workspace / "quarantine")
    table.commit(base_version, staged_folders)
    return staged_df.select("line_id", "status", *DELIVERY_COLUMNS)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all its values, and count its non-numeric values."""
    raw_df = csv_export.parse_raw_rows(
        read_table(spark, data_dir, "delivery_csv_lines")
    )
    return csv_export.infer_types(raw_df.select(*DELIVERY_COLUMNS))
