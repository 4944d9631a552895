"""Duplicate passage detection independent of paragraph boundaries, used by :mod:`lanewise.llm.paragraph_dedup`.

A *run* is a fixed number of consecutive words, and a passage is a duplicate if its runs appear in an earlier document.
Joining all runs would shuffle one row per word. Instead, each run gets an *anchor*, the minimum hash of the shorter
n-grams within it (winnowing; Schleimer, Wilkerson and Aiken, 2003), and consecutive runs with the same anchor are
grouped into a *segment*. Identical runs have identical anchors, so three progressively smaller stages find every
duplicate run:

1. Segments whose anchor appears in no other document are unique. This eliminates most of the corpus.
2. Segments that appear in full in an earlier document are duplicates. This covers the interior of duplicate passages.
3. The remaining segments that still share an anchor, at the passage boundaries, are compared run by run.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit

from lanewise.llm.batches import map_texts
from lanewise.llm.documents import semi_join_docs
from lanewise.llm.grouping import find_shared_postings
from lanewise.llm.words import (
    NON_SPACE,
    Words,
    expand_group_indices,
    mix64,
    ngram_hashes,
    split_words,
)
from lanewise.operators.joins import lookup_join
from lanewise.storage.scratch import checkpoint

# N-grams span over half a run, so the first and last together cover it. Shorter n-grams would match by chance.
_WINDOW_FRACTION = 0.6
_SPAN_COLUMNS = ["doc_id", "start", "end"]


def find_duplicate_passages(texts: DataFrame, run_words: int) -> DataFrame:
    """Return overlapping (``doc_id``, ``start``, ``end``) spans covering exactly the runs found in a lower-id document."""
    schema = "key long, content long, member long, start int, end int"
    shared_segments = find_shared_postings(
        texts, lambda df: map_texts(df, partial(_extract_segments, run_words), schema)
    )
    segments = checkpoint(
        _flag_duplicates(
            shared_segments.withColumnRenamed("member", "doc_id").select(
                "key", "content", *_SPAN_COLUMNS
            )
        )
    ).rows

    unmatched = segments.filter(~col("copied"))
    candidates = lookup_join(
        unmatched, _min_doc_id_per_shared_key(unmatched, "key"), ["key"]
    )
    starts_by_doc = checkpoint(
        candidates.groupBy("doc_id").agg(collect_list("start").alias("wanted"))
    )
    candidate_texts = lookup_join(
        semi_join_docs(texts, starts_by_doc.rows), starts_by_doc, ["doc_id"]
    )
    runs = map_texts(
        candidate_texts,
        partial(_extract_runs, run_words),
        "content long, doc_id long, start int, end int",
    )
    return (
        segments.drop("key")
        .unionByName(_flag_duplicates(checkpoint(runs).rows))
        .filter("copied")
        .select(*_SPAN_COLUMNS)
    )


def _min_doc_id_per_shared_key(df: DataFrame, key_column: str) -> DataFrame:
    """Return each value of ``key_column`` that occurs in multiple documents, with its lowest document id."""
    id_ranges = df.groupBy(key_column).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    return id_ranges.filter(col("first_id") < col("last_id")).drop("last_id")


def _flag_duplicates(df: DataFrame) -> DataFrame:
    """Add a ``copied`` column that is true when a lower-id document has the same ``content``."""
    is_duplicate = coalesce(col("first_id") < col("doc_id"), lit(False)).alias("copied")
    return lookup_join(
        df, _min_doc_id_per_shared_key(df, "content"), ["content"], "left"
    ).select(*df.columns, is_duplicate)


def _compute_segments(
    words: Words, run_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the start word index, hash and anchor of each run within a single text, plus segment bounds as run indices."""
    ngram_size = math.ceil(_WINDOW_FRACTION * run_words)
    ngrams = ngram_hashes(words.hashes(), ngram_size)
    doc_indices = words.owners()
    end_doc_indices = doc_indices[run_words - 1 :]
    run_starts = np.flatnonzero(doc_indices[: len(end_doc_indices)] == end_doc_indices)
    hashes = mix64(
        mix64(ngrams[run_starts])
        + ngrams[run_starts + run_words - ngram_size].view(np.uint64)
    ).view(np.int64)
    anchors = _sliding_minimum(ngrams, run_words - ngram_size + 1)[run_starts]
    is_segment_start = np.diff(doc_indices[run_starts], prepend=-1) > 0
    is_segment_start[1:] |= anchors[1:] != anchors[:-1]
    return (
        run_starts,
        hashes,
        anchors,
        np.append(np.flatnonzero(is_segment_start), len(run_starts)),
    )


def _extract_segments(run_words: int, batch: pa.RecordBatch) -> tuple:
    words = split_words(batch["text"], NON_SPACE)
    run_starts, hashes, anchors, bounds = _compute_segments(words, run_words)
    first_runs = bounds[:-1]
    last_runs = bounds[1:] - 1
    doc_indices, starts, ends = words.locate(
        run_starts[first_runs], run_starts[last_runs] + run_words
    )
    return (
        anchors[first_runs],
        np.add.reduceat(hashes, first_runs),
        batch["doc_id"].take(doc_indices),
        starts,
        ends,
    )


def _extract_runs(run_words: int, batch: pa.RecordBatch) -> tuple:
    """Return the individual runs of the segments whose start offsets are listed in their document's ``wanted`` column."""
    words = split_words(batch["text"], NON_SPACE)
    run_starts, hashes, _, bounds = _compute_segments(words, run_words)
    doc_indices, starts, _ = words.locate(
        run_starts[bounds[:-1]], run_starts[bounds[:-1]] + run_words
    )
    candidate_keys = (
        pc.list_parent_indices(batch["wanted"]).to_numpy() << 32
        | batch["wanted"].flatten().to_numpy()
    )
    selected_segments = np.flatnonzero(
        np.isin(doc_indices << 32 | starts, candidate_keys)
    )
    segment_indices, run_offsets = expand_group_indices(
        np.diff(bounds)[selected_segments]
    )
    run_indices = bounds[selected_segments[segment_indices]] + run_offsets
    doc_indices, starts, ends = words.locate(
        run_starts[run_indices], run_starts[run_indices] + run_words
    )
    return hashes[run_indices], batch["doc_id"].take(doc_indices), starts, ends


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values, computed by repeated doubling."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
