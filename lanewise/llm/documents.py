"""Helpers for deduplicating and filtering documents by id, avoiding text shuffles where possible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
    to_json,
)

from lanewise.operators.joins import get_broadcast_threshold
from lanewise.storage.scratch import checkpoint

# Maximum number of ids to broadcast (32 MB). Broadcasting them is far cheaper than shuffling the texts.
BROADCAST_IDS = 4_000_000


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row with the lexicographically greatest text for each id.

    The ids are checked first, so a table without duplicates is not shuffled.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    num_rows, num_ids = valid_docs.agg(count("*"), count_distinct("doc_id")).first()
    if num_rows == num_ids:
        return valid_docs
    packed = valid_docs.select("doc_id", "text", struct("*").alias("row"))
    sort_key = struct("text", to_json("row"))
    return (
        packed.groupBy("doc_id")
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` per document, dropping null ids and replacing null texts with empty strings."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    )


def semi_join_docs(
    docs: DataFrame, include_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return the rows of ``docs`` whose integer ``key`` is in ``include_df``."""
    return _join_ids(docs, include_df, key, "left_semi")


def anti_join_docs(docs: DataFrame, exclude_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``exclude_df``, deduplicated by id and with all columns."""
    return _join_ids(deduplicate_by_id(docs), exclude_df, "doc_id", "left_anti")


def _join_ids(docs: DataFrame, ids_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join on ``key``, broadcasting the ids if there are at most :data:`BROADCAST_IDS` and broadcasts are enabled."""
    ids = checkpoint(ids_df.select(col(key).alias("listed_id")))
    can_broadcast = (
        ids.count <= BROADCAST_IDS and get_broadcast_threshold(docs.sparkSession) >= 0
    )
    return docs.join(
        broadcast(ids.rows) if can_broadcast else ids.rows,
        docs[key] == ids.rows["listed_id"],
        how,
    )
