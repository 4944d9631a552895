"""Tests for the SQLite-backed delivery history, which multiple Spark tasks read and write concurrently."""

import sqlite3
from contextlib import closing
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from lanewise import examples
from lanewise.cli import main
from lanewise.schemas import DELIVERY_COLUMNS, TABLE_SCHEMAS
from lanewise.service.maintenance import refresh_database
from lanewise.session import create_small_dataframe
from lanewise.sources import sqlite
from lanewise.sources.feed import TableFeed
from lanewise.sources.sqlite import SqliteHistory
from lanewise.sources.tables import read_table
from lanewise.storage.location import Location
from tests.building import (
    EDGE_CASE_STRINGS,
    as_tuples,
    delivery,
    posted,
    text,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows

ROWS = [
    delivery(item_id=code)
    for code in [None, *EDGE_CASE_STRINGS, "😀" * 40_000, "007", "1e3", "a\0b"]
] * 2


@pytest.fixture
def file(tmp_path):
    return str(tmp_path / "odd #1?" / "history.db")


@pytest.fixture
def database(spark, file):
    database = SqliteHistory(Location(spark, file), connections=3)
    assert not database.exists() and database.load_number() is None
    database.replace(text(spark, ROWS), load_number=1)
    return database


def list_tables(file):
    with closing(sqlite3.connect(file)) as connection:
        return sorted(
            name for (name,) in connection.execute("SELECT name FROM sqlite_master")
        )


def test_values_round_trip_through_partitioned_read(database, monkeypatch):
    monkeypatch.setattr(sqlite, "_ROWS_PER_READ", 5)
    assert_same_rows(database.read(), as_tuples(ROWS))
    assert database.read().select(spark_partition_id()).distinct().count() > 1


def test_failed_replace_preserves_existing_table(database, file):
    failing_expr = when(col("item_id") == '"', raise_error("made up")).otherwise(
        col("item_id")
    )
    with pytest.raises(Exception, match="made up"):
        database.replace(
            database.read().withColumn("item_id", failing_expr), load_number=2
        )
    assert_same_rows(database.read(), as_tuples(ROWS))
    assert database.load_number() == 1 and list_tables(file) == [
        "delivery_history",
        "delivery_history_load",
    ]


def test_rows_from_lost_task_attempts_are_discarded(database, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    original_fill = SqliteHistory._fill
    monkeypatch.setattr(
        SqliteHistory,
        "_fill",
        lambda *args: [original_fill(*args) for _ in range(3)][1],
    )
    database.replace(database.read().repartition(3), load_number=2)
    assert database.load_number() == 2
    assert_same_rows(database.read(), as_tuples(ROWS))


def test_stale_read_fails_after_table_is_replaced(spark, database):
    stale_df = database.read()
    database.replace(text(spark, [delivery()]), load_number=1)
    with pytest.raises(Exception, match="was replaced"):
        stale_df.count()


def test_empty_batch_leaves_table_unchanged(spark, database):
    refresh_database(
        database,
        TableFeed(create_small_dataframe(spark, TABLE_SCHEMAS["feed_deliveries"])),
        datetime(2024, 7, 8),
    )
    assert database.load_number() == 1


def test_rerun_does_not_advance_retention_window(spark, awkward_dir, out):
    examples.history_database_replace(spark, awkward_dir, out.path)
    assert_matches_sql(
        examples.history_database_replace(spark, awkward_dir, out.path),
        "history_refresh",
        awkward_dir,
    )


def test_externally_created_table_is_refreshed_in_place_and_imported(spark, tmp_path):
    expired_row, retained_row, new_row = (
        delivery(f"2024-{day}T12:00:00", warehouse_id="7")
        for day in ("06-01", "06-30", "07-05")
    )
    db_path = str(tmp_path / "theirs.db")
    columns = [*DELIVERY_COLUMNS[:-1], "IsFromSupplier"]
    with closing(sqlite3.connect(db_path)) as connection:
        pandas_df = pd.DataFrame(
            as_tuples([expired_row, retained_row]), columns=columns
        ).astype({"warehouse_id": int})
        pandas_df.to_sql("deliveries", connection, index=False)

    data_dir = write_tables(tmp_path, feed_deliveries=[posted(new_row)])
    examples.history_database_replace(spark, data_dir, url=db_path, table="deliveries")
    with closing(sqlite3.connect(db_path)) as connection:
        assert (
            list(pd.read_sql("SELECT * FROM deliveries", connection).columns) == columns
        )

    main(["import-database", db_path, "deliveries", data_dir])
    assert_same_rows(
        read_table(spark, data_dir, "delivery_history"),
        as_tuples([retained_row, new_row]),
    )


@pytest.mark.parametrize("prefix", ["file:", "file://"])
def test_accepts_file_uri(spark, database, file, prefix):
    assert SqliteHistory(Location(spark, prefix + file)).load_number() == 1


def test_rejects_path_outside_mounted_filesystem(spark):
    with pytest.raises(ValueError, match="JDBC URL"):
        SqliteHistory(Location(spark, "hdfs://cluster/shared/history.db"))


def test_rejects_sql_injection_in_table_name(out):
    with pytest.raises(ValueError):
        SqliteHistory(out, "history; DROP TABLE other")
