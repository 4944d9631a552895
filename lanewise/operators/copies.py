"""Multiset operations for comparing tables that have no primary key, where duplicate counts matter."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
)

from lanewise.functions.deliveries import fingerprint
from lanewise.operators.joins import lookup_join
from lanewise.storage.scratch import checkpoint

ROWS_PER_TASK = 200_000
_CHUNKS_PER_TASK = 20
_DIGEST_COLUMNS = ["_digest_high", "_digest_low"]


def count_row_occurrences(columns: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count each distinct row in each table, with one count column per keyword argument. Comparison is null-safe.

    Duplicates are partially aggregated before the shuffle, so even a heavily duplicated row is shuffled once per task.
    """
    tagged_dfs = [
        table.select(*columns, lit(side).alias("_side"))
        for side, table in enumerate(tables.values())
    ]
    counts = [
        count_if(col("_side") == side).alias(name) for side, name in enumerate(tables)
    ]
    return reduce(DataFrame.union, tagged_dfs).groupBy(*columns).agg(*counts)


def surplus(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the multiset difference ``df`` minus ``other_df``.

    Rows are compared by 128-bit digests, so only the digests of ``other_df``, which may be the full history, are
    shuffled. Unlike ``exceptAll``, this does not require a single task to generate all duplicates of a row.
    """
    digests = {
        name: fingerprint(*df.columns, seed=seed)
        for seed, name in enumerate(_DIGEST_COLUMNS)
    }
    row_counts = checkpoint(
        df.groupBy(*df.columns).agg(count("*").alias("_own")).withColumns(digests)
    ).rows
    matched = lookup_join(
        other_df.withColumns(digests).select(*_DIGEST_COLUMNS),
        row_counts.select(*_DIGEST_COLUMNS),
        _DIGEST_COLUMNS,
        "left_semi",
    )
    joined_counts = lookup_join(
        row_counts,
        matched.groupBy(*_DIGEST_COLUMNS).agg(count("*").alias("_other")),
        _DIGEST_COLUMNS,
        "left",
    )
    count_diff = col("_own") - coalesce("_other", lit(0))
    return repeat_rows(
        joined_counts.select(*df.columns, count_diff.alias("_times")), "_times"
    )


def repeat_rows(
    df: DataFrame, count_col: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``.

    Large repeat counts are split into chunks, which are repartitioned across as many tasks as the output size requires.
    """
    columns = [column for column in df.columns if column != count_col]
    counts = checkpoint(df.filter(col(count_col) > 0), total=F.sum(count_col))
    chunk_size = lit(max(rows_per_task // _CHUNKS_PER_TASK, 1))
    chunks = counts.rows.withColumn(
        "_start", explode(sequence(lit(0), col(count_col) - 1, chunk_size))
    )
    repartitioned = chunks.repartition(
        (counts.measures["total"] or 0) // rows_per_task + 1, *columns, "_start"
    )
    copy_indices = sequence(lit(1), least(col(count_col) - col("_start"), chunk_size))
    return repartitioned.withColumn("_copy", explode(copy_indices)).select(*columns)
