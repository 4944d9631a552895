"""Tests for the JDBC-backed history table, using an embedded, in-process Derby database."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from lanewise import examples
from lanewise.schemas import DELIVERY_SCHEMA, TABLE_SCHEMAS
from lanewise.service.maintenance import refresh_database
from lanewise.session import create_small_dataframe
from lanewise.sources.database import HistoryDatabase
from lanewise.sources.feed import TableFeed
from tests.building import EDGE_CASE_STRINGS, as_tuples, delivery
from tests.comparing import assert_matches_sql, assert_same_rows

ROWS = [
    delivery(item_id=text) for text in [None, *EDGE_CASE_STRINGS, "😀" * 40_000]
] * 2


@pytest.fixture
def url(spark, tmp_path):
    # Derby would otherwise write its log to the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:{tmp_path / 'database'};create=true"


@pytest.fixture
def database(spark, url):
    database = HistoryDatabase(spark, url, connections=3)
    assert not database.exists()
    database.replace(
        create_small_dataframe(spark, DELIVERY_SCHEMA, ROWS), load_number=1
    )
    return database


def test_values_round_trip_and_reads_are_partitioned(database):
    assert_same_rows(database.read(), as_tuples(ROWS))
    assert database.read().select(spark_partition_id()).distinct().count() == 3


def test_failed_replace_preserves_existing_table(database):
    failing_expr = when(col("item_id") == '"', raise_error("made up")).otherwise(
        col("item_id")
    )
    with pytest.raises(Exception, match="made up"):
        database.replace(database.read().withColumn("item_id", failing_expr))
    assert_same_rows(database.read(), as_tuples(ROWS))


def test_task_retry_does_not_commit_duplicate_rows(database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, table, **options):
        monkeypatch.setattr(DataFrameWriter, "jdbc", original_jdbc)
        for _ in range(2):
            original_jdbc(writer, url, table, mode="append", **options)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database.replace(database.read(), load_number=2)
    assert database.load_number() == 2
    assert_same_rows(database.read(), as_tuples(ROWS))


def test_empty_batch_leaves_table_unchanged(spark, database):
    refresh_database(
        database,
        TableFeed(create_small_dataframe(spark, TABLE_SCHEMAS["feed_deliveries"])),
        datetime(2024, 7, 8),
    )
    assert database.load_number() == 1


def test_reads_externally_created_table(spark, url):
    create_small_dataframe(spark, DELIVERY_SCHEMA, ROWS).write.jdbc(url, "deliveries")
    database = HistoryDatabase(spark, url, "deliveries")
    assert database.load_number() is None
    assert_same_rows(database.read(), as_tuples(ROWS))


def test_rerun_does_not_advance_retention_window(spark, awkward_dir, url):
    examples.history_database_replace(spark, awkward_dir, url=url)
    assert_matches_sql(
        examples.history_database_replace(spark, awkward_dir, url=url),
        "history_refresh",
        awkward_dir,
    )


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError):
        HistoryDatabase(spark, "jdbc:derby:unused", "history; DROP TABLE other")
