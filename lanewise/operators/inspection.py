"""Profiling and sampling of uncleaned tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    grouping_id,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lanewise.rules import SUPPLIER, TRANSFER
from lanewise.schemas import LANE_COLUMNS

_DISTINCT_COUNT_KEYS = {
    "origins": ["fabricator_guid"],
    "destinations": ["warehouse_guid"],
    "lanes": LANE_COLUMNS,
    "offers": ["item_guid", "item_charac_guid"],
}


def distinct_counts(deliveries: DataFrame) -> DataFrame:
    """Compute exact distinct counts of origins, destinations, lanes and offers, overall and per channel.

    Twelve ``count_distinct`` calls would shuffle every value once per scope. Grouping sets shuffle each value once,
    with its row count in each scope, and the value is then counted wherever that row count is nonzero.
    """
    channel = col("is_from_supplier")
    scopes = {
        "all": lit(True),
        "supplier": channel == SUPPLIER,
        "transfer": channel == TRANSFER,
    }
    columns = list(
        dict.fromkeys(
            column for keys in _DISTINCT_COUNT_KEYS.values() for column in keys
        )
    )
    value_counts = deliveries.groupingSets(
        [[], *_DISTINCT_COUNT_KEYS.values()], *columns
    ).agg(
        (bit_count(grouping_id()) == len(columns)).alias("is_total"),
        (len(columns) - bit_count(grouping_id())).alias("parts"),
        *[count_if(condition).alias(scope) for scope, condition in scopes.items()],
    )

    def count_distinct_keys(keys: Sequence[str], scope: str) -> Column:
        return count_if(
            (col("parts") == len(keys)) & concat(*keys).isNotNull() & (col(scope) > 0)
        )

    def build_scope_row(scope: str) -> Column:
        return struct(
            lit(scope).alias("scope"),
            coalesce(F.sum(when(col("is_total"), col(scope))), lit(0)).alias(
                "deliveries"
            ),
            *[
                count_distinct_keys(keys, scope).alias(name)
                for name, keys in _DISTINCT_COUNT_KEYS.items()
            ],
        )

    return value_counts.agg(array(*map(build_scope_row, scopes)).alias("rows")).select(
        inline("rows")
    )


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows for each value of the given columns, including null. Values are cast to strings."""
    string_df = df.select(*[col(column).cast("string") for column in columns])
    unpivoted = string_df.unpivot([], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(count("*").alias("row_count"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Report each column's data type, non-null count, empty-string count and maximum length in a single pass."""

    def build_column_profile(position: int, name: str, data_type: str) -> Column:
        string_value = col(name).cast("string")
        return struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(string_value).alias("non_null"),
            count_if(string_value == "").alias("empty"),
            F.max(length(string_value)).alias("max_length"),
        )

    profiles = [
        build_column_profile(position, *column)
        for position, column in enumerate(df.dtypes, 1)
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def first_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted by all columns in order, nulls first, with a 1-based ``position``."""
    top_rows = (
        df.orderBy(*df.columns)
        .limit(limit)
        .agg(sort_array(collect_list(struct("*"))).alias("rows"))
    )
    return top_rows.select(posexplode("rows")).select(
        (col("pos") + 1).alias("position"), "col.*"
    )


def with_sampling_key(df: DataFrame, seed: int) -> DataFrame:
    """Add a pseudorandom sampling key, ``ticket``, to rows read from Parquet by hashing file metadata and row index.

    Duplicate rows are thus sampled independently, and the same files and seed give the same keys under any partitioning.
    """
    metadata_columns = (
        [f"_metadata.{field}" for field in ("file_name", "file_size", "row_index")]
        if df.inputFiles()
        else []
    )
    return df.withColumn(
        "ticket",
        xxhash64(lit(seed), *metadata_columns or [monotonically_increasing_id()]),
    )


def sample_rows(df: DataFrame, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` rows with the lowest ``ticket``. Each task emits at most that many rows."""
    return df.orderBy("ticket").limit(sample_size).drop("ticket")


def sample_groups(df: DataFrame, keys: Sequence[str], sample_size: int) -> DataFrame:
    """Sample each group with non-null keys as in :func:`sample_rows`, appending the group size as ``group_rows``.

    Full rows are scanned once. Group sizes are computed from the key columns only.
    """
    valid_df = df.dropna(subset=list(keys))
    # Spark also applies the row_number limit before the shuffle, so a large group shuffles only a few rows per task.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("ticket"))
    sampled = valid_df.withColumn("_place", row_number).filter(
        col("_place") <= sample_size
    )
    group_sizes = valid_df.groupBy(*keys).agg(count("*").alias("group_rows"))
    return sampled.join(group_sizes, list(keys)).select(
        *df.drop("ticket").columns, "group_rows"
    )
