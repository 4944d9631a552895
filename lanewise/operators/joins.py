"""Joins that handle key skew with broadcasting and salting."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from lanewise.session import (
    create_small_dataframe,
    get_shuffle_partitions,
    get_conf_bytes,
)
from lanewise.storage.scratch import Checkpoint, checkpoint

# Join keys are hashed into this many buckets, which bounds the cost of skew detection.
KEY_BUCKETS = 1 << 16

# Salted splits are hash-partitioned across tasks, so the load balances only if each is well below the average task size.
_PARTS_PER_TASK = 4

# The bitmap filter uses one 64-bit word per two keys, capped so that it stays small enough to broadcast.
_KEYS_PER_WORD = 2
_MAX_FILTER_WORDS = 1 << 20

Keys = tuple[str, ...]


def lookup_join(
    df: DataFrame,
    table: DataFrame | Checkpoint,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a large ``df`` to a lookup ``table`` that has only a few rows per key.

    The table is materialized first to get its size. Within ``spark.sql.autoBroadcastJoinThreshold`` it is broadcast
    and ``df`` is not shuffled. Otherwise both sides are shuffled and skewed keys are salted. Spark does neither
    automatically when the table is an aggregate: it cannot estimate the size, and it splits skewed partitions
    only if both sides come directly from a shuffle.
    """
    return lookup_join_many(
        df, [(checkpoint(table) if isinstance(table, DataFrame) else table, keys)], how
    )


def lookup_join_many(
    df: DataFrame, tables: Sequence[tuple[Checkpoint, Sequence[str]]], how: str
) -> DataFrame:
    """Join ``df`` to several lookup tables as in :func:`lookup_join`, each on its own join keys.

    A single pass over ``df`` detects skewed keys for all tables, and tables with the same join keys share a shuffle.
    The salt seed is computed before the first join; afterwards, rows shuffled to the same task could not be separated.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join")
    broadcast_threshold = get_broadcast_threshold(df.sparkSession)
    tables_by_keys: dict[Keys, list[Checkpoint]] = {}
    for table, keys in tables:
        tables_by_keys.setdefault(tuple(keys), []).append(table)
    shuffle_keys = [
        keys
        for keys, group in tables_by_keys.items()
        if any(table.size_in_bytes > broadcast_threshold for table in group)
    ]
    skewed_buckets = _find_skewed_buckets(df, shuffle_keys) if shuffle_keys else {}

    joined = df.withColumn("_lot", _lot(df)) if skewed_buckets else df
    for keys, group in tables_by_keys.items():
        if keys in skewed_buckets:
            joined = _add_salt(
                joined, keys, skewed_buckets[keys], pmod("_lot", "_salt_ways")
            )
        for table in group:
            if table.size_in_bytes <= broadcast_threshold:
                joined = joined.join(broadcast(table.rows), list(keys), how)
            elif keys not in skewed_buckets:
                joined = joined.join(table.rows, list(keys), how)
            elif df.select(*keys).dtypes == table.rows.select(*keys).dtypes:
                all_salts = explode(sequence(lit(0), col("_salt_ways") - 1))
                joined = joined.join(
                    _add_salt(table.rows, keys, skewed_buckets[keys], all_salts),
                    [*keys, "_salt"],
                    how,
                )
            else:
                raise TypeError(
                    f"The keys {keys} must have the same types on both sides to fall into the same buckets"
                )
        joined = joined.drop("_salt") if keys in skewed_buckets else joined
    return joined.drop("_lot") if skewed_buckets else joined


def prefilter_by_keys(
    df: DataFrame, table: Checkpoint, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to rows whose keys occur in ``table``, without shuffling ``df``. False positives are possible.

    This reduces the input to a subsequent exact join or aggregation.
    """
    if table.size_in_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(table.rows), list(keys), "left_semi")
    if df.select(*keys).dtypes != table.rows.select(*keys).dtypes:
        return df
    key_hash = xxhash64(*keys)
    num_words = min(table.count // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    word_index = pmod(shiftright(key_hash, 6), lit(num_words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap = table.rows.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def combine_measures(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Left-join measure tables that have one row per key, keeping the keys of the first table."""
    return reduce(
        lambda combined, table: combined.join(table, list(keys), "left"), tables
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if automatic broadcasting is disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def _bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(KEY_BUCKETS)).alias("_salt_bucket")


def _find_skewed_buckets(
    df: DataFrame, key_sets: Sequence[Keys]
) -> dict[Keys, list[dict]]:
    """Return, per key set, the buckets larger than the average shuffle partition (always fewer than the partitions)."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    buckets = df.select(
        posexplode(array(*map(_bucket, key_sets))).alias("key_set", "bucket")
    )
    counts = buckets.groupingSets(
        [["key_set", "bucket"], []], "key_set", "bucket"
    ).count()
    bucket_sizes = {
        row[:2]: row[2]
        for row in counts.orderBy(desc("count")).take(
            num_partitions * len(key_sets) + 1
        )
    }
    rows_per_task = bucket_sizes.pop((None, None), 0) / len(key_sets) / num_partitions
    skewed_buckets: dict[Keys, list[dict]] = {}
    for (key_set_index, bucket), size in bucket_sizes.items():
        if size > rows_per_task:
            num_salts = min(math.ceil(_PARTS_PER_TASK * size / rows_per_task), size)
            skewed_buckets.setdefault(key_sets[key_set_index], []).append(
                {"_salt_bucket": bucket, "_salt_ways": num_salts}
            )
    return skewed_buckets


def _lot(df: DataFrame) -> Column:
    """Return a salt seed that spreads the rows of one key and, unlike a random value, is stable across task retries.

    The input partition ID separates even identical rows, and the value hash separates rows within a partition.
    Strings are skipped when there are timestamps, since hashing a column prevents Spark from pruning it. Floats are
    always skipped, since floating-point sums are nondeterministic.
    """
    hashed_types = {"int", "bigint", "date", "timestamp_ntz"}
    if all(dtype != "timestamp_ntz" for _, dtype in df.dtypes):
        hashed_types.add("string")
    row_hash = F.hash(
        lit(0), *[f"`{column}`" for column, dtype in df.dtypes if dtype in hashed_types]
    )
    return shiftrightunsigned(row_hash, 2) + spark_partition_id()


def _add_salt(
    df: DataFrame, keys: Keys, skewed_buckets: list[dict], salt: Column
) -> DataFrame:
    """Add a ``_salt`` column from ``salt``, which may reference ``_salt_ways``, the salt count for the row's bucket."""
    salt_counts = broadcast(
        create_small_dataframe(
            df.sparkSession, "_salt_bucket bigint, _salt_ways int", skewed_buckets
        )
    )
    with_salt_counts = (
        df.select("*", _bucket(keys))
        .join(salt_counts, "_salt_bucket", "left")
        .fillna({"_salt_ways": 1})
    )
    return with_salt_counts.withColumn("_salt", salt).drop(*salt_counts.columns)
