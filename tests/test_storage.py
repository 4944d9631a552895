"""Tests for atomic table updates and intermediate data in the shared folder."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, raise_error, when

from lanewise.session import create_small_dataframe, run_concurrently
from lanewise.storage import versioned
from lanewise.storage.scratch import checkpoint, get_shared_folder, resolve_workspace
from lanewise.storage.versioned import (
    KeyedTable,
    VersionedTable,
    load_table,
    load_tables,
    save_tables,
    find_unreferenced_folders,
)
from tests.comparing import assert_same_rows


def test_unwritten_table_is_empty(out):
    assert VersionedTable(out, "id bigint").read().dtypes == [("id", "bigint")]
    with pytest.raises(FileNotFoundError):
        load_table(out)


def test_failed_write_preserves_existing_data(spark, out):
    table = VersionedTable(out, "id bigint")
    table.replace(spark.range(2))
    failing_df = spark.range(100).select(
        when(col("id") == 99, raise_error("made up")).otherwise(1).alias("id")
    )
    with pytest.raises(Exception, match="made up"):
        table.replace(failing_df)
    assert_same_rows(table.read(), [(0,), (1,)])


def test_append_and_self_overwrite_are_idempotent_per_label(spark, out):
    table = VersionedTable(out, "id bigint")
    for _ in range(2):
        table.append(spark.range(2), "fill")
        table.replace(table.read().select((col("id") + 10).alias("id")), "raise")
    assert_same_rows(table.read(), [(10,), (11,)])


def test_appends_are_periodically_compacted(spark, out, monkeypatch):
    monkeypatch.setattr(versioned, "JOIN_EVERY", 3)
    table = VersionedTable(out, "id bigint")
    for row_id in range(7):
        table.append(spark.range(row_id, row_id + 1))
    assert_same_rows(table.read(), spark.range(7))
    assert [table.read([folder]).count() for folder in table.version().folders] == [
        3,
        3,
        1,
    ]


@pytest.mark.parametrize("limit", [0, 2, 5])
def test_stage_where_writes_all_rows_but_stages_only_matches(spark, out, limit):
    table = VersionedTable(out, "id bigint")
    df = spark.range(5).selectExpr("id", "-id AS remark")
    staged_folders, written_df = table.stage_where(df, col("id") < limit)
    table.append_staged(staged_folders)
    assert_same_rows(written_df, df)
    assert_same_rows(load_table(out), spark.range(limit))


def test_conflicting_commit_is_rejected(spark, out):
    table = VersionedTable(out, "id bigint")
    base_version = table.version()
    staged_folders = table.stage(spark.range(5))
    table.append(spark.range(1))
    with pytest.raises(RuntimeError, match="Another writer"):
        table.commit(base_version, staged_folders)
    assert [
        folder.name for folder in find_unreferenced_folders(out, keep=1)
    ] == staged_folders


def test_find_unreferenced_folders_requires_committed_version(spark, out):
    VersionedTable(out, "id bigint").stage(spark.range(1))
    with pytest.raises(FileNotFoundError):
        find_unreferenced_folders(out, keep=1)


def test_rejects_path_traversal_in_label(spark, out):
    with pytest.raises(ValueError):
        VersionedTable(out, "id bigint").append(spark.range(1), "../elsewhere")


def test_keyed_table_handles_upserts_deletes_and_compaction(spark, out, monkeypatch):
    monkeypatch.setattr(versioned, "COMPACT_AT", 2)
    schema = "key string, value int"
    table = KeyedTable(out, schema, ["key"])

    def make_df(**values):
        return create_small_dataframe(
            spark,
            schema,
            [{"key": key, "value": value} for key, value in values.items()],
        )

    table.upsert(make_df(a=1, b=1, c=None, d=1))
    table.exchange(table.read().filter("key != 'd'"), make_df(a=None, c=None, e=2))
    assert_same_rows(table.read(), make_df(a=None, c=None, d=1, e=2))
    table.upsert(make_df(d=3))
    table.upsert(make_df(b=4, d=4))
    assert_same_rows(table.read(), make_df(a=None, b=4, c=None, d=4, e=2))
    assert_same_rows(load_table(out), table.read())
    assert len(find_unreferenced_folders(out, keep=1)) == 2


def test_tables_are_saved_together(spark, out):
    save_tables({"old": spark.range(1)}, out)
    save_tables(
        {
            "first": spark.range(2),
            "second": spark.range(1).select(array("id").alias("ids")),
        },
        out,
    )
    assert {name: df.count() for name, df in load_tables(out).items()} == {
        "first": 2,
        "second": 1,
    }
    with pytest.raises(ValueError, match="load_tables"):
        load_table(out)


def test_checkpoint_collects_metrics_and_uses_shared_folder(spark):
    checkpointed = checkpoint(
        spark.range(10).withColumn("text", lit("я" * 500)), top=F.max("id")
    )
    assert (checkpointed.count, checkpointed.measures) == (10, {"top": 9})
    assert checkpointed.size_in_bytes > 10_000
    assert (
        get_shared_folder(spark).path.removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )
    assert resolve_workspace(spark).path.startswith(get_shared_folder(spark).path)


def test_cluster_requires_configured_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


@pytest.mark.parametrize(
    "value, payload",
    [
        ("sequence(1000000000000000L, 1000000000000999L)", 8_000),
        ("array_repeat(repeat('é', 500), 10)", 10_000),
        ("map(1, named_struct('a.b', array(repeat('x', 9000), null)))", 9_000),
        ("cast(null AS array<struct<name: string>>)", 0),
    ],
)
def test_checkpoint_estimates_nested_value_size_from_payload(spark, value, payload):
    checkpointed = checkpoint(spark.range(3).select(expr(value).alias("odd.`name")))
    assert 3 * payload <= checkpointed.size_in_bytes <= 3 * (payload + 200)
