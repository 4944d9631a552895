"""Exact deduplication in pure Spark SQL using deterministic block naming (after Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and each distinct block is assigned an integer id (its "name") by sorting.
Adjacent ids are paired and the pairs are assigned ids in the same way, level by level, until each document has a
single id. Hashes are only used for bucketing, so two texts share an identity if and only if they are byte-identical.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    dense_rank,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from lanewise.llm.documents import select_texts, anti_join_docs
from lanewise.llm.grouping import SMALL_GROUP_ROWS, find_skewed_keys
from lanewise.operators.joins import lookup_join
from lanewise.storage.scratch import checkpoint

BLOCK_BYTES = 2048

# Number of hash buckets that values are sorted within. Each holds about 100 MB for a 100 TB corpus.
_BUCKETS = 1 << 20
# Upper bound on the number of pairing levels; no text is long enough to reach it.
_LEVELS = 64


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the largest id with the same text), ``group_size`` and ``kept`` per document.

    Texts are compared without normalisation; null and empty texts form one group. Duplicate rows count once, rows
    with a null id are dropped, and other columns are ignored.
    """
    identities = assign_text_identities(docs, block_bytes)
    groups = identities.groupBy("identity").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    keep_id = coalesce("keep_id", "doc_id")
    return lookup_join(
        identities, groups.filter(col("group_size") > 1), ["identity"], "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that :func:`find_exact_duplicates` marks as ``kept``, preserving all columns."""
    return anti_join_docs(docs, find_exact_duplicates(docs).filter(~col("kept")))


def assign_text_identities(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each ``doc_id`` with an integer ``identity`` that is shared if and only if the texts are equal.

    Identities depend only on the set of texts, not on document ids, row order or partitioning. Texts are shuffled
    once; each later level holds at most two integers per block of the documents not yet reduced to a single id.
    """
    nodes = _split_into_blocks(select_texts(docs), block_bytes)
    check_skew = True
    finished_dfs = []
    is_pending = col("width") > 1
    for level in count():
        pairs = checkpoint(
            _pair_adjacent_ids(_assign_value_ids(nodes, check_skew)),
            open=count_if(is_pending),
        )
        identity = col("value.left") * _LEVELS + level
        finished_dfs.append(
            pairs.rows.filter(~is_pending).select("doc_id", identity.alias("identity"))
        )
        if not pairs.measures["open"]:
            break
        nodes = pairs.rows.filter(is_pending).withColumn(
            "width", shiftright(col("width") + 1, 1)
        )
        check_skew = pairs.measures["open"] > SMALL_GROUP_ROWS
    return reduce(DataFrame.union, finished_dfs)


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into ``width`` rows of block ``position`` and ``value``. Empty text gives one empty block."""
    encoded = texts.select("doc_id", col("text").cast("binary").alias("bytes"))
    num_blocks = greatest(ceil(length("bytes") / block_bytes), lit(1)).cast("int")
    exploded = encoded.withColumn("position", explode(sequence(lit(0), num_blocks - 1)))
    block = substring("bytes", col("position") * block_bytes + 1, lit(block_bytes))
    return exploded.select(
        "doc_id", num_blocks.alias("width"), "position", block.alias("value")
    )


def _assign_value_ids(nodes: DataFrame, check_skew: bool) -> DataFrame:
    """Add an id column, ``name``, derived from each value's hash bucket and its dense rank within the bucket.

    Skewed buckets are deduplicated before the shuffle, and the resulting ids are joined back.
    """
    bucketed = nodes.withColumn("bucket", pmod(xxhash64("value"), lit(_BUCKETS)))
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    value_id = rank.cast("long") * _BUCKETS + col("bucket")
    skewed_buckets = find_skewed_keys(bucketed, "bucket") if check_skew else []
    if not skewed_buckets:
        return bucketed.withColumn("name", value_id)
    is_skewed = col("bucket").isin(skewed_buckets)
    skewed_df = bucketed.filter(is_skewed)
    id_lookup = (
        skewed_df.select("bucket", "value")
        .distinct()
        .select("value", value_id.alias("name"))
    )
    return (
        bucketed.filter(~is_skewed)
        .withColumn("name", value_id)
        .unionByName(lookup_join(skewed_df, id_lookup, ["value"]))
    )


def _pair_adjacent_ids(nodes: DataFrame) -> DataFrame:
    """Combine the ids at positions ``2i`` and ``2i + 1`` into a struct. An unpaired last id gets a null ``right``."""
    left, right = (
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    pair_position = shiftright("position", 1).alias("position")
    pair = struct(left.alias("left"), right.alias("right"))
    return nodes.groupBy("doc_id", "width", pair_position).agg(pair.alias("value"))
