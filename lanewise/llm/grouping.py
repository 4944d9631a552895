"""Grouping, sampling and connected components for skewed data, where one key or component may dominate."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from lanewise.operators.joins import lookup_join, lookup_join_many
from lanewise.session import get_shuffle_partitions
from lanewise.storage.scratch import checkpoint

# Keys with at most this many rows are too small to need skew handling.
SMALL_GROUP_ROWS = 256

# A small document sample is enough to detect skewed keys. It only affects partitioning, never results.
_SAMPLE_FRACTION = 1 / 32


def find_skewed_keys(
    df: DataFrame, key: str, min_rows: float = SMALL_GROUP_ROWS
) -> list[int]:
    """Return the ``key`` values whose row count exceeds both ``min_rows`` and half an average shuffle partition.

    At most two values per shuffle partition are returned. The ``key`` column must not contain nulls.
    """
    max_keys = 2 * get_shuffle_partitions(df.sparkSession)
    key_counts = dict(df.rollup(key).count().orderBy(desc("count")).take(max_keys + 1))
    threshold = max(key_counts.pop(None, 0) / max_keys, min_rows)
    return [value for value, count in key_counts.items() if count > threshold]


def sample_per_group(
    docs: DataFrame, group_col: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_rows`` rows per ``group_col`` value and add a 1-based ``rank``.

    Rows are sampled by a hash of ``doc_id`` and prefiltered, so only about twice the requested number per group are
    shuffled to a single task. ``docs`` is checkpointed, so its rows should be narrow.
    """
    checkpointed = checkpoint(docs).rows
    uniform_hash = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / float(
        1 << 53
    )
    with_sizes = lookup_join(
        checkpointed,
        checkpointed.groupBy(group_col).agg(F.count("*").alias("group_size")),
        [group_col],
    )
    rank = (
        row_number()
        .over(Window.partitionBy(group_col).orderBy(uniform_hash, "doc_id"))
        .alias("rank")
    )
    return (
        with_sizes.filter(uniform_hash * col("group_size") <= 2 * max_rows + 100)
        .select(*docs.columns, rank)
        .filter(f"rank <= {max_rows}")
    )


def find_shared_postings(
    texts: DataFrame, build_postings: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the postings whose ``key`` has more than one distinct ``member``.

    Adds each key's ``leader`` (minimum member) and ``frequency`` (posting count). Nearly all keys in a corpus are
    unique, so pre-aggregating would save nothing and need a second shuffle to join back. Instead, the postings are
    sorted once with skewed keys salted, and only those keys are re-aggregated.
    """
    skewed_keys = find_skewed_keys(
        build_postings(texts.sample(_SAMPLE_FRACTION, seed=0)),
        "key",
        SMALL_GROUP_ROWS * _SAMPLE_FRACTION,
    )
    is_skewed = col("key").isin(skewed_keys)
    is_shared = col("leader") != col("last")
    salt = when(is_skewed, F.hash("member", spark_partition_id())).otherwise(0)
    agg_exprs = {
        "leader": F.min("member"),
        "last": F.max("member"),
        "frequency": F.count("*"),
    }
    window = Window.partitionBy("key", "salt")
    salted = build_postings(texts).withColumn("salt", salt)
    with_stats = salted.withColumns(
        {name: expr.over(window) for name, expr in agg_exprs.items()}
    )
    postings = checkpoint(
        with_stats.filter(is_skewed | is_shared).drop("salt", "last")
    ).rows
    if not skewed_keys:
        return postings
    skewed_postings = postings.filter(is_skewed).drop(*agg_exprs)
    key_stats = skewed_postings.groupBy("key").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    skewed_with_stats = skewed_postings.join(
        broadcast(key_stats.filter(is_shared).drop("last")), "key"
    )
    return postings.filter(~is_skewed).unionByName(skewed_with_stats)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``member`` and its ``component``, the minimum vertex reachable over (``member``, ``other``) edges.

    Component roots are omitted. In each iteration, every vertex hooks to its minimum neighbour, shortcuts to that
    neighbour's parent, and rewires its other edges to the parents (Liu and Tarjan, 2019). The edge count never grows,
    and even long chains converge in a few iterations. Each iteration is checkpointed to shared storage.
    """
    endpoints = col("member"), col("other")
    canonical_edge = greatest(*endpoints).alias("member"), least(*endpoints).alias(
        "other"
    )
    edges = checkpoint(
        edges_df.filter(endpoints[0] != endpoints[1]).select(*canonical_edge).distinct()
    )
    while edges.count:
        parents = checkpoint(
            edges.rows.groupBy("member").agg(F.min("other").alias("parent"))
        )
        neighbour_parents = parents.narrowed(parents.rows.toDF("other", "far_parent"))
        with_parents = lookup_join_many(
            edges.rows, [(parents, ["member"]), (neighbour_parents, ["other"])], "left"
        )
        is_parent_edge = col("other") == col("parent")
        rewired = with_parents.select(
            when(is_parent_edge, col("member"))
            .otherwise(col("parent"))
            .alias("member"),
            coalesce("far_parent", "other").alias("other"),
            (~is_parent_edge | col("far_parent").isNotNull()).alias("moved"),
        )
        deduped = (
            rewired.filter(endpoints[0] != endpoints[1])
            .groupBy(*canonical_edge)
            .agg(F.max("moved").alias("moved"))
        )
        edges = checkpoint(deduped, moved=count_if("moved"))
        if not edges.measures["moved"]:
            break
    return edges.rows.select("member", col("other").alias("component"))
