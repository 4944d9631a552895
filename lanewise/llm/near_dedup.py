"""Near-duplicate document detection using an exact Jaccard similarity join on word shingles.

Candidate pairs are verified in the size-banded tiles of :mod:`lanewise.llm.tiles`. Tiling a whole corpus by size
alone would take quadratic time, so a prefix filter first assigns documents to blocking cells. The filter produces
no false negatives.
"""

import hashlib
from collections import ChainMap
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate, batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode_outer,
    floor,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
)

from lanewise.llm.batches import (
    Batches,
    list_column,
    map_batches,
    map_texts,
    slice_text_batches,
)
from lanewise.llm.documents import semi_join_docs, select_texts, anti_join_docs
from lanewise.llm.grouping import find_shared_postings
from lanewise.llm.tiles import CHUNK_WEIGHT, as_fraction, similar_components
from lanewise.llm.words import (
    NON_SPACE,
    counts_to_bounds,
    expand_group_indices,
    shingle_sets,
    split_words,
)
from lanewise.operators.joins import lookup_join
from lanewise.storage.scratch import checkpoint

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# Maximum number of common shingles (8 MB) to broadcast and sort last. The order affects speed, not results.
_COMMON_SHINGLES = 1 << 20
_TIE_CLASSES = 64
# A shingle is common if at least _COMMON_SETS distinct sets contain it within _COMMON_WITHIN slices of a task.
_COMMON_SETS, _COMMON_WITHIN = 3, 12
# Fraction of a set excluded from its prefix, relative to the threshold. Any value below 1 gives exact results.
_SUFFIX = Fraction(8, 9)


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    chunk_weight: int = CHUNK_WEIGHT,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in its connected component).

    Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by its distinct shingles
    as 64-bit hashes; a document shorter than a shingle yields one shingle. Two documents are connected if their
    Jaccard similarity is at least ``threshold``. Null, empty and blank texts have no shingles and match nothing.
    Duplicate rows count once, rows with a null id are dropped, and other columns are ignored.
    """
    ratio = as_fraction(threshold)
    texts = select_texts(docs)
    raw_profiles = map_texts(
        texts,
        partial(_profile_shingle_sets, shingle_words),
        "doc_id long, size long, digest long, rest long",
    )
    profiles = checkpoint(raw_profiles).rows
    set_keys = ["digest", "rest", "size"]
    grouped = profiles.where(col("size") > 0).groupBy(*set_keys)
    distinct_sets = checkpoint(
        grouped.agg(F.min("doc_id").alias("member"), count("*").alias("copies"))
    ).rows

    common = texts.sparkSession.sparkContext.broadcast(
        _find_common_shingles(texts, shingle_words)
    )
    build_postings = partial(_prefix_postings, shingle_words, ratio, common)
    postings = find_shared_postings(
        texts,
        lambda df: map_batches(
            df, build_postings, "key long, member long, position int"
        ),
    )
    cells = checkpoint(_assign_cells(postings, distinct_sets, ratio)).rows
    candidates = semi_join_docs(
        texts, cells.select(col("member").alias("doc_id")).distinct()
    )
    candidate_sets = map_texts(
        candidates,
        partial(_build_shingle_columns, shingle_words),
        "member long, shingles array<long>",
    )
    components = similar_components(cells, candidate_sets, ratio, chunk_weight)

    duplicate_sets = distinct_sets.join(components, "member", "left").where(
        (col("copies") > 1) | col("component").isNotNull()
    )
    component_lookup = duplicate_sets.select(
        *set_keys, coalesce("component", "member").alias("component")
    )
    return lookup_join(profiles, component_lookup, set_keys, "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep the lowest-id document of each component from :func:`find_near_duplicates`, preserving all columns."""
    return anti_join_docs(
        docs,
        find_near_duplicates(docs, threshold).where(
            col("doc_id") != col("component_id")
        ),
    )


def _iter_shingle_sets(
    shingle_words: int, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    words = split_words(batch["text"], NON_SPACE)
    return shingle_sets(
        words.hashes(), words.bounds[:-1], words.bounds[1:], shingle_words
    )


def _digest(shingles: np.ndarray) -> list[int]:
    """Return a set's 128-bit fingerprint as two integers. The first alone is enough for candidate generation."""
    return np.frombuffer(hashlib.sha256(shingles).digest(), "<i8", 2).tolist()


def _profile_shingle_sets(shingle_words: int, batch: pa.RecordBatch) -> tuple:
    profiles = [
        (len(shingles), *_digest(shingles))
        for shingles in _iter_shingle_sets(shingle_words, batch)
    ]
    return batch["doc_id"], *zip(*profiles)


def _build_shingle_columns(shingle_words: int, batch: pa.RecordBatch) -> tuple:
    sets = list(_iter_shingle_sets(shingle_words, batch))
    return batch["doc_id"], list_column(
        np.concatenate(sets), counts_to_bounds([len(shingles) for shingles in sets])
    )


def _distinct_shingle_sets(
    shingle_words: int, batch: pa.RecordBatch
) -> dict[int, np.ndarray]:
    return {
        _digest(shingles)[0]: shingles
        for shingles in _iter_shingle_sets(shingle_words, batch)
    }


def _find_common_shingles(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Return the shingles of boilerplate and heavily duplicated text across the corpus, most frequent last."""

    def count_common(batches: Batches) -> Iterator[tuple]:
        for slices in batched(
            map(
                partial(_distinct_shingle_sets, shingle_words),
                slice_text_batches(batches),
            ),
            _COMMON_WITHIN,
        ):
            shingles = np.concatenate(list(ChainMap(*slices).values()))
            shingles.sort()
            shifted = shingles[_COMMON_SETS - 1 :]
            yield np.unique(
                shifted[shifted == shingles[: len(shifted)]], return_counts=True
            )

    counts = map_batches(
        texts.select("text"), count_common, "shingle long, surplus long"
    )
    # Bucket the counts on a log scale, breaking ties by hash. Bucket sizes determine the cutoff for the broadcast.
    level = floor(4 * log2(F.sum("surplus"))) * _TIE_CLASSES + pmod(
        "shingle", lit(_TIE_CLASSES)
    )
    levels = checkpoint(counts.groupBy("shingle").agg(level.alias("level"))).rows
    bucket_sizes = sorted(levels.groupBy("level").count().collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in bucket_sizes)
    cutoff_level = next(
        (
            row.level
            for row, total in zip(bucket_sizes, cumulative_sizes)
            if total > _COMMON_SHINGLES
        ),
        -1,
    )
    return (
        levels.where(col("level") > cutoff_level)
        .toArrow()
        .sort_by("level")["shingle"]
        .to_numpy()
    )


def _prefix_postings(
    shingle_words: int, threshold: Fraction, common: Broadcast, batches: Batches
) -> Iterator[tuple]:
    """Yield postings for each set's prefix under a global order: uncommon shingles by hash, then common shingles."""
    common_index = pd.Index(common.value)
    suffix_fraction = threshold * _SUFFIX
    for batch in slice_text_batches(batches):
        sets = _distinct_shingle_sets(shingle_words, batch)
        bounds = counts_to_bounds([len(shingles) for shingles in sets.values()])
        ranks_per_set = np.split(
            common_index.get_indexer(np.concatenate(list(sets.values()))), bounds[1:-1]
        )
        prefixes = []
        for shingles, ranks in zip(sets.values(), ranks_per_set):
            prefix_length = (
                len(shingles)
                - len(shingles)
                * suffix_fraction.numerator
                // suffix_fraction.denominator
            )
            prefixes.append(shingles[np.argsort(ranks, kind="stable")[:prefix_length]])
        set_indices, positions = expand_group_indices(
            np.array([len(prefix) for prefix in prefixes])
        )
        yield np.concatenate(prefixes), np.array(list(sets))[set_indices], positions


def _assign_cells(
    postings: DataFrame, distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign ``distinct_sets`` to blocking cells so that every similar pair shares a cell.

    Similar sets overlap in at least ``threshold`` of the larger set, and a suffix excludes at most ``_SUFFIX`` of
    that overlap, so their prefixes share at least ``min_overlap`` shingles. The rarest of these remains after each
    set drops its ``min_overlap - 1`` most frequent ones. Shingles with the same leader are then merged into one
    cell, which avoids comparing two near-duplicates once per shingle.

    The last of a pair's first ``min_overlap`` matches cannot precede a set's ``min_overlap``-th shared shingle. Only
    shingles after that position can add matches, which gives an upper bound on the overlap with any other set.
    """
    posting = struct("frequency", "key", "leader", "position")
    shared_postings = postings.groupBy(col("member").alias("digest")).agg(
        collect_set(posting).alias("shared")
    )
    overlap_fraction = threshold * (1 - _SUFFIX)
    min_overlap = ceil(
        col("size") * overlap_fraction.numerator / overlap_fraction.denominator
    ).cast("int")
    rarest = F.slice(sort_array("shared"), 1, F.size("shared") - min_overlap + 1)
    num_remaining = (
        col("size") - 1 - element_at(sort_array("shared.position"), min_overlap)
    )
    candidates = shared_postings.join(distinct_sets, "digest").where(
        F.size("shared") >= min_overlap
    )
    leaders = array_distinct(rarest["leader"]).alias("leaders")
    assignments = candidates.select(
        "member", (min_overlap + num_remaining).alias("most_shared"), leaders
    )
    return assignments.select(
        explode_outer("leaders").alias("cell"), "member", "most_shared"
    )
