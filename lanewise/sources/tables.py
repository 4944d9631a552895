"""Readers for the Parquet tables in a data directory, using their declared schemas.

If the directory contains a history store, as the service's own directory does, it is used instead of
``delivery_history``. Jobs then read the current history, scan only the months they need and skip timestamp parsing.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators.prepare import (
    to_raw_deliveries,
    parse_times,
    filter_usable_deliveries,
)
from lanewise.operators.ranges import get_lookback_period, compute_recent_ranges
from lanewise.periods import Period
from lanewise.schemas import TABLE_SCHEMAS
from lanewise.sources.database import HistoryDatabase
from lanewise.sources.sqlite import SqliteHistory
from lanewise.storage.history import HistoryStore
from lanewise.storage.location import Location


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, processing each incoming file once."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source treats a plain path as a directory. A single-option glob also matches a file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery history with timestamps as strings."""
    store = HistoryStore(Location(spark, str(data_dir)))
    return (
        to_raw_deliveries(store.read())
        if store.exists()
        else read_table(spark, data_dir, "delivery_history")
    )


def read_history(
    spark: SparkSession, data_dir: str, receipt_period: Period | None = None
) -> DataFrame:
    """Read the history as typed deliveries, pushing the optional ``receipt_period`` filter down to the scan."""
    store = HistoryStore(Location(spark, str(data_dir)))
    if store.exists():
        return store.read(receipt_period).drop("load_id")
    raw_df = read_table(spark, data_dir, "delivery_history")
    if receipt_period is None:
        return parse_times(raw_df)
    return parse_times(
        raw_df.filter(receipt_period.may_hold_text("date_receipt"))
    ).filter(receipt_period.holds("date_receipt"))


def read_usable_deliveries(
    spark: SparkSession, data_dir: str, receipt_period: Period | None = None
) -> DataFrame:
    """Read the history and filter it to usable deliveries."""
    return filter_usable_deliveries(read_history(spark, data_dir, receipt_period))


def read_ranges(spark: SparkSession, data_dir: str, report_date: datetime) -> DataFrame:
    """Compute the ranges for a report date, reading only the history in its lookback period."""
    return compute_recent_ranges(
        read_history(spark, data_dir, get_lookback_period(report_date)), report_date
    )


def read_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``open_orders`` and parse the order timestamp."""
    return parse_times(read_table(spark, data_dir, "open_orders"))


def open_database(
    spark: SparkSession, url: str, table: str
) -> HistoryDatabase | SqliteHistory:
    """Open a history table from a JDBC URL or a SQLite file path."""
    return (
        HistoryDatabase(spark, url, table)
        if url.startswith("jdbc:")
        else SqliteHistory(Location(spark, url), table)
    )
