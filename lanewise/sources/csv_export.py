"""Read CSV exports of the delivery history as numbered lines, so that errors can be traced to their source line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from lanewise.functions import with_pushdown_barrier, first_matching_label
from lanewise.functions.deliveries import warehouse_number
from lanewise.functions.text import csv_fields, is_csv_record
from lanewise.operators.joins import lookup_join
from lanewise.operators.percentiles import running_total
from lanewise.operators.prepare import parse_times
from lanewise.rules import DELIVERY_TYPES
from lanewise.schemas import DELIVERY_COLUMNS, UNPARSED_COLUMNS
from lanewise.storage.scratch import checkpoint

_INTEGER_PATTERN = r"\A *[+-]?\d{1,18} *\z"
_DECIMAL_PATTERN = r"\A *[+-]?\d+\.\d+ *\z"


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files into a DataFrame with the schema of ``delivery_csv_lines``.

    Large files are read in parallel blocks. Line numbers are derived from the line counts of the preceding
    blocks, so no file has to be processed by a single task.
    """
    block_keys = ["file_name", "_block"]
    lines = checkpoint(
        spark.read.text(path).select(
            monotonically_increasing_id().alias("line_id"),
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("_block"),
            col("value").alias("line"),
        )
    ).rows
    block_stats = lines.groupBy(*block_keys).agg(
        count("*").alias("lines"), F.min("line_id").alias("first_id")
    )
    lines_before = running_total("lines", ["file_name"], "_block") - col("lines")
    offsets = block_stats.select(
        *block_keys, (lines_before + 1 - col("first_id")).alias("_offset")
    )
    line_no = (col("line_id") + col("_offset")).cast("int").alias("line_no")
    return lookup_join(lines, offsets, block_keys).select(
        "line_id", "file_name", line_no, "line"
    )


def parse_raw_rows(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into ``line_id`` and the eleven delivery columns as strings. Empty fields become null."""
    return _split_fields(_skip_header(lines).filter(_is_well_formed())).select(
        "line_id", *DELIVERY_COLUMNS
    )


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Apply :func:`parse_raw_rows` and parse both timestamp columns. The channel remains a string."""
    return parse_times(parse_raw_rows(lines))


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the non-header lines that :func:`parse_raw_rows` skips."""
    return (
        _skip_header(lines)
        .filter(~_is_well_formed())
        .withColumn("reason", lit("bad_shape"))
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Assign each non-header line a ``status``: ``ok`` with typed columns, or a rejection reason with the raw line."""
    status = first_matching_label(
        bad_shape=~_is_well_formed(),
        bad_time=coalesce(*UNPARSED_COLUMNS.values()).isNotNull(),
        bad_code=isnotnull("warehouse_id") & warehouse_number().isNull(),
        ok=col("is_from_supplier").isin(*map(str, DELIVERY_TYPES)),
        otherwise="bad_channel",
    )
    is_valid = col("status") == "ok"
    typed_columns = {
        "warehouse_id": warehouse_number(),
        "is_from_supplier": col("is_from_supplier").try_cast("int"),
    }
    validated = parse_times(_split_fields(_skip_header(lines))).withColumn(
        "status", with_pushdown_barrier(status)
    )
    return validated.select(
        "line_id",
        "status",
        *[
            when(is_valid, typed_columns.get(column, col(column))).alias(column)
            for column in DELIVERY_COLUMNS
        ],
        *[
            when(~is_valid, col(column)).alias(column)
            for column in ("file_name", "line_no", "line")
        ],
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Count values by type and infer a common type for each string column, identified by its one-based ``position``."""

    def profile_column(position: int, column: str) -> Column:
        value = col(column)
        integers = count_if(value.rlike(_INTEGER_PATTERN))
        decimals = count_if(value.rlike(_DECIMAL_PATTERN))
        return struct(
            lit(position).alias("position"),
            count_if(value.isNull()).alias("nulls"),
            integers.alias("integers"),
            decimals.alias("decimals"),
            (count(value) - integers - decimals).alias("others"),
        )

    profiles = df.agg(
        array(*[profile_column(*item) for item in enumerate(df.columns, 1)]).alias(
            "tallies"
        )
    )
    inferred_type = first_matching_label(
        string=col("others") > 0,
        double=col("decimals") > 0,
        bigint=col("integers") > 0,
        otherwise="string",
    )
    return profiles.select(inline("tallies")).withColumn("inferred_type", inferred_type)


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the type inferred by :func:`infer_types`."""
    types = dict(infer_types(df).select("position", "inferred_type").collect())
    return df.select(
        *[
            col(column).cast(types[position])
            for position, column in enumerate(df.columns, 1)
        ]
    )


def _skip_header(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_no") > 1)


def _is_well_formed() -> Column:
    return is_csv_record("line", len(DELIVERY_COLUMNS))


def _split_fields(lines: DataFrame) -> DataFrame:
    columns = [
        f"nullif(get(_fields, {position}), '') AS {name}"
        for position, name in enumerate(DELIVERY_COLUMNS)
    ]
    return lines.withColumn(
        "_fields", with_pushdown_barrier(csv_fields("line"))
    ).selectExpr(*lines.columns, *columns)
