"""CSV and JSON (records or split layout) exports. Existing files are never overwritten.

JSON documents are written line by line from a sort that can spill to disk, so their size is not limited by memory.
In a DataFrame, documents are rows of ``document_id`` and ``line``. On disk, each is stored as
``<document_id>.json``, or ``<document_id>.json.gz`` if compressed.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    btrim,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    format_string,
    from_json,
    inline,
    lead,
    left,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lanewise.functions.deliveries import fingerprint
from lanewise.session import create_small_dataframe
from lanewise.storage.location import Location
from lanewise.storage.scratch import checkpoint

DOCUMENT_SIZE = 1_000

_DOCUMENTS_PER_SHARD = 10

# RFC 4180 with a header. Whitespace is preserved, and timestamps use the same format as delivery records.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def write_csv(
    df: DataFrame, location: Location, partition_by: Sequence[str] = ()
) -> None:
    """Write CSV files, optionally partitioned into folders. The partition columns are retained in the files."""
    writer = (
        df.select("*", _folder_name(partition_by)).write.partitionBy("folder")
        if partition_by
        else df.write
    )
    writer.options(**_CSV_OPTIONS).csv(location.path)


def read_csv(location: Location, schema: StructType | str) -> DataFrame:
    """Read the files written by :func:`write_csv`."""
    reader = location.spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        location.path, multiLine=True, recursiveFileLookup=True, mode="FAILFAST"
    )


def pack_documents(
    report: DataFrame, row_count: int, document_size: int | None = DOCUMENT_SIZE
) -> DataFrame:
    """Pack a report into JSON arrays of at most ``document_size`` records, or a single array if it is ``None``.

    Records are hashed into shards of a few documents each and sorted within each shard, so document boundaries
    depend only on the report's content, not on its partitioning or on task retries. Each line holds one record,
    and sorting a document's lines lexicographically restores their order.
    """
    size = max(row_count, 1) if document_size is None else document_size
    if size < 1:
        raise ValueError(f"A document holds at least one record, not {size}")
    num_shards = max(1, math.ceil(row_count / (size * _DOCUMENTS_PER_SHARD)))
    sharded = report.select(_record()).withColumn(
        "shard", pmod(xxhash64("record"), lit(num_shards))
    )
    return _split_into_documents(
        _with_row_position(sharded, "shard", "record"),
        format_string("%05d", "shard"),
        size,
    )


def write_shards(
    report: DataFrame, location: Location, document_size: int | None = DOCUMENT_SIZE
) -> None:
    """Write a report as Parquet files, each holding the sorted records of a few documents."""
    sorted_df = (
        report.select(struct("*").alias("row"), _record())
        .sortWithinPartitions("record")
        .select("row.*")
    )
    sorted_df.write.option("maxRecordsPerFile", _shard_size(document_size)).parquet(
        location.path, compression="zstd"
    )


def pack_documents_from_shards(
    df: DataFrame, row_count: int, document_size: int | None = DOCUMENT_SIZE
) -> DataFrame:
    """Pack a report read directly from :func:`write_shards` output. See :func:`pack_documents`.

    A full file is already a shard and is split into documents without a shuffle. Only the remaining files,
    typically one per write task, are rescanned and shuffled.
    """
    shard_size = _shard_size(document_size)
    if not 0 < shard_size < row_count:
        return pack_documents(df, row_count, document_size)
    file = col("_metadata.file_name").alias("file")
    # A file counts as full only if one task reads all of it.
    blocks = (
        df.select(file, "_metadata.file_block_start")
        .groupBy("file", "file_block_start")
        .count()
    )
    is_full = col("count") == shard_size
    stats = checkpoint(
        blocks,
        shards=count_if(is_full),
        others=collect_set(when(~is_full, col("file"))),
    )
    records = df.select(file, col("_metadata.row_index").alias("place"), _record())
    full_shards = records.join(
        broadcast(stats.rows.filter(is_full)), "file", "left_semi"
    )
    remaining = df.filter(col("_metadata.file_name").isin(*stats.measures["others"]))
    remaining_documents = pack_documents(
        remaining, row_count - stats.measures["shards"] * shard_size, document_size
    )
    return _split_into_documents(full_shards, md5("file"), document_size).unionByName(
        remaining_documents
    )


def write_documents(
    documents: DataFrame,
    location: Location,
    order_by: Sequence[str] = ("line",),
    compressed: bool = False,
) -> None:
    """Add each document to a folder atomically. All lines of a document must be in the same partition."""
    sorted_df = documents.sortWithinPartitions("document_id", *order_by).select(
        "document_id", "line"
    )
    codec, suffix = ("gzip", ".json.gz") if compressed else (None, ".json")
    with location.draft() as staging:
        sorted_df.write.mode("append").partitionBy("document_id").text(
            staging.path, compression=codec
        )
        # Rename the part files, since Spark generates its own file names with a ``.txt`` extension.
        for file in staging.matching("document_id=*/part-*"):
            document_id = file.path.split("/")[-2].removeprefix("document_id=")
            file.move_to(location / f"{document_id}{suffix}")


def read_documents(location: Location) -> DataFrame:
    """Read the documents in a folder, which need not exist. Compressed documents are never split across partitions."""
    return _read_lines(location).select("document_id", "line")


def list_document_ids(location: Location) -> DataFrame:
    """List the document IDs in a folder without reading file contents."""
    return location.spark.read.load(
        location.path, "binaryFile", pathGlobFilter="*.json"
    ).select(_document_id())


def parse_document_records(documents: DataFrame, schema: str) -> DataFrame:
    """Parse JSON array documents into records, with ``document_id`` as the last column."""
    record = from_json(btrim("line", lit("[],")), schema, {"mode": "FAILFAST"})
    return documents.select(inline(array(record)), "document_id")


def write_split_documents(
    report: DataFrame, location: Location, per: str, order_by: str
) -> None:
    """Write one JSON object of ``columns``, ``index`` and ``data`` for each value of the ``per`` column.

    Each row produces one index line and one data line. The first and last lines of each section include the brackets.
    """
    values = to_json(array(*[col(column).cast("variant") for column in report.columns]))
    df = report.select(
        _folder_name([per]).alias("document_id"),
        col(order_by).alias("key"),
        values.alias("values"),
    )

    def build_line(section: int, opening: str, content: Column, closing: str) -> Column:
        prefix = when(col("place") == 0, opening).otherwise("")
        suffix = when(col("is_last"), closing).otherwise(",")
        return struct(
            lit(section).alias("section"), concat(prefix, content, suffix).alias("line")
        )

    index = build_line(
        0,
        f'{{"columns": {json.dumps(report.columns)}, "index": [\n',
        col("place").cast("string"),
        "\n],",
    )
    data = build_line(1, '"data": [\n', col("values"), "\n]}")
    lines = _with_row_position(df, "document_id", "key").select(
        "document_id", "place", inline(array(index, data))
    )
    write_documents(lines, location, order_by=["section", "place"])


def read_split_documents(location: Location, schema: StructType) -> DataFrame:
    """Read the rows written by :func:`write_split_documents`, with ``row_index`` as the last column."""
    df = _with_row_position(
        _read_lines(location).filter(col("line").startswith("[")),
        "document_id",
        "position",
    )
    parsed = df.withColumn(
        "data",
        from_json(btrim("line", lit(",")), "array<string>", {"mode": "FAILFAST"}),
    )
    values = [
        col("data")[index].cast(field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return parsed.select(*values, col("place").alias("row_index"))


def _record() -> Column:
    return to_json(struct("*"), {"ignoreNullFields": "false"}).alias("record")


def _shard_size(document_size: int | None) -> int:
    """Return the number of records in a full shard, or 0 if there is no limit."""
    return (document_size or 0) * _DOCUMENTS_PER_SHARD


def _split_into_documents(
    records: DataFrame, shard_id: Column, document_size: int
) -> DataFrame:
    """Format records as document lines by their ``place`` in the shard. Partial shards need an ``is_last`` column."""
    position = col("place")
    is_last = col("is_last") if "is_last" in records.columns else lit(False)
    opening = when(position % document_size == 0, "[").otherwise("")
    closing = when(
        (position % document_size == document_size - 1) | is_last, "]"
    ).otherwise(",")
    return records.select(
        format_string("%s-%02d", shard_id, floor(position / document_size)).alias(
            "document_id"
        ),
        concat(opening, "record", closing).alias("line"),
    )


def _with_row_position(df: DataFrame, partition_by: str, order_by: str) -> DataFrame:
    """Add ``place``, the zero-based row number within each group, and an ``is_last`` flag."""
    window = Window.partitionBy(partition_by).orderBy(order_by)
    position = count("*").over(window.rowsBetween(Window.unboundedPreceding, 0)) - 1
    return df.withColumns(
        {"place": position, "is_last": lead(partition_by).over(window).isNull()}
    )


def _read_lines(location: Location) -> DataFrame:
    """Read the lines of a folder's documents, with a ``position`` sort key that preserves their order in each file."""
    if not location.exists():
        return create_small_dataframe(
            location.spark, "document_id string, line string, position bigint"
        )
    lines = location.spark.read.text(location.path, pathGlobFilter="*.{json,json.gz}")
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    return lines.select(
        _document_id(), col("value").alias("line"), position.alias("position")
    )


def _document_id() -> Column:
    return substring_index("_metadata.file_name", ".", 1).alias("document_id")


def _folder_name(columns: Sequence[str]) -> Column:
    """Build a readable, filesystem-safe name. The hash suffix prevents collisions between sanitised values."""
    sanitised = [
        left(regexp_replace(column, "[^0-9A-Za-z-]", ""), lit(36)) for column in columns
    ]
    return concat_ws("_", *sanitised, F.hex(fingerprint(*columns))).alias("folder")
