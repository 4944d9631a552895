"""Benchmark contamination detection using a prefix-filtered containment join.

Each 13-gram of words in a benchmark item is a *window*; a shorter item is a single window. A window can only match
where all of its shingles match, so with shingles ordered by ascending corpus frequency, the prefix filter only needs
to join on the rarest one. That shingle's offset in the window gives the candidate's start position. Candidates that
cross a document boundary are dropped, and the rest are verified word by word.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from lanewise.llm.batches import (
    Batches,
    list_column,
    map_batches,
    split_by_weight,
    slice_text_batches,
)
from lanewise.llm.documents import select_texts, anti_join_docs
from lanewise.llm.words import (
    ALPHANUMERIC,
    Words,
    counts_to_bounds,
    expand_group_indices,
    mix64,
    ngram_hashes,
    sorted_distinct,
    split_words,
)

WINDOW_WORDS = 13
# A document is contaminated if at least 1 in WORDS_PER_HIT of its words matches the benchmark.
WORDS_PER_HIT = 20
# Approximate text size of each broadcast benchmark block. The index for one block takes about 70 MB.
BLOCK_BYTES = 1 << 22

_SHINGLE_WORDS = 3
_CANDIDATE_BATCH_SIZE = 1 << 17
_SLICE_BYTES = 1 << 21
_MATCH_SCHEMA = "doc_id long, n_words long, hits array<struct<start: int, end: int>>, item_ids array<string>"


class _Windows(NamedTuple):
    """Distinct windows of a benchmark block. Words are 1-based vocabulary ids; short windows are padded with 0."""

    vocabulary: pa.Array
    words: np.ndarray
    item_ids: pa.ListArray


class _PrefixIndex(NamedTuple):
    """Inverted index from prefix shingle ``i`` to ``windows[bounds[i]:bounds[i + 1]]`` and its word offset in each."""

    shingles: np.ndarray
    bounds: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``hits``, ``item_ids`` and ``contaminated`` for each document.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with only A-Z lowercased. A word is a hit
    if it lies inside a matched window; ``hits`` holds the spans of such words, 0-based and end-exclusive.
    ``item_ids`` holds the distinct ids of the matching ``benchmark`` rows, sorted as strings; a null id becomes the
    empty string. Null and empty texts in either input have no words, and an empty benchmark matches nothing.
    Duplicate rows count once, documents with a null id are dropped, and other columns are ignored.

    Texts are never shuffled. They are scanned twice per benchmark block.
    """
    texts = select_texts(docs)
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = benchmark.select(item_id, col("text").cast("string").alias("text")).where(
        col("text").isNotNull()
    )
    total_bytes = (
        items.agg(F.sum(octet_length("text") + octet_length("item_id"))).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    block_matches = [
        _match_block(
            texts, items.where(block_id == i).distinct().toArrow(), window_words
        )
        for i in range(num_blocks)
    ]
    matches = _merge_matches(block_matches) if num_blocks > 1 else block_matches[0]
    n_hit = aggregate(
        "hits", lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return matches.withColumn("n_hit", n_hit).select(
        "doc_id",
        "n_words",
        "n_hit",
        "hits",
        sort_array("item_ids").alias("item_ids"),
        ((col("n_hit") > 0) & (words_per_hit * col("n_hit") >= col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    return anti_join_docs(
        docs, find_contamination(docs, benchmark).where("contaminated")
    )


def _merge_matches(matches: list[DataFrame]) -> DataFrame:
    def merge_span(spans: Column, span: Column) -> Column:
        last = try_element_at(spans, lit(-1))
        merged_span = struct(
            last["start"].alias("start"),
            greatest(last["end"], span["end"]).alias("end"),
        )
        updated_spans = array_append(F.slice(spans, 1, size(spans) - 1), merged_span)
        return when(span["start"] <= last["end"], updated_spans).otherwise(
            array_append(spans, span)
        )

    empty_spans = array().cast(matches[0].schema["hits"].dataType)
    hits = aggregate(
        sort_array(flatten(collect_list("hits"))), empty_spans, merge_span
    ).alias("hits")
    item_ids = array_distinct(flatten(collect_list("item_ids"))).alias("item_ids")
    return (
        reduce(DataFrame.union, matches)
        .groupBy("doc_id", "n_words")
        .agg(hits, item_ids)
    )


def _match_block(texts: DataFrame, items: pa.Table, window_words: int) -> DataFrame:
    broadcast = texts.sparkSession.sparkContext.broadcast
    windows = _build_windows(items, window_words)
    shingles, widths = _window_shingles(windows.words)
    unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)

    count_fn = partial(
        _count_shingles, broadcast((windows.vocabulary, unique_shingles)), widths
    )
    counts = (
        map_batches(texts.select("text"), count_fn, "place long, count long")
        .groupBy("place")
        .sum("count")
        .toArrow()
    )
    frequencies = np.zeros(len(unique_shingles), np.int64)
    frequencies[counts[0].to_numpy()] = counts[1].to_numpy()

    offsets = frequencies[shingle_ids].argmin(axis=1)
    rarest_shingles = shingles[np.arange(len(offsets)), offsets]
    order = np.argsort(rarest_shingles)
    keys, window_counts = np.unique(rarest_shingles, return_counts=True)
    index = broadcast(
        (tuple(windows), (keys, counts_to_bounds(window_counts), order, offsets[order]))
    )
    return map_batches(texts, partial(_match_batches, index, widths), _MATCH_SCHEMA)


def _build_windows(items: pa.Table, window_words: int) -> _Windows:
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    encoded = words.strings().dictionary_encode()
    lengths = np.diff(words.bounds)
    item_idx, starts = expand_group_indices(
        np.maximum(lengths - window_words + 1, np.minimum(lengths, 1))
    )
    offsets = np.arange(window_words)
    windows = (encoded.indices.to_numpy() + 1).take(
        (words.bounds[item_idx] + starts)[:, None] + offsets, mode="clip"
    )
    unique_windows, window_ids = np.unique(
        windows * (offsets < lengths[item_idx, None]), axis=0, return_inverse=True
    )
    item_ids = items["item_id"].combine_chunks().take(item_idx[np.argsort(window_ids)])
    return _Windows(
        encoded.dictionary,
        unique_windows,
        list_column(item_ids, counts_to_bounds(np.bincount(window_ids))),
    )


def _window_shingles(windows: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return each window's shingle hashes by offset, padded with its first hash, and the distinct shingle widths."""
    lengths = np.count_nonzero(windows, axis=1)
    widths = np.minimum(lengths, _SHINGLE_WORDS)
    shingles = np.zeros(windows.shape, np.int64)
    for width in np.unique(widths):
        padded = np.append(windows[widths == width], np.zeros(width - 1, windows.dtype))
        shingles[widths == width] = ngram_hashes(mix64(padded), width).reshape(
            -1, windows.shape[1]
        )
    in_bounds = np.arange(windows.shape[1]) <= (lengths - widths)[:, None]
    return np.where(in_bounds, shingles, shingles[:, :1]), np.unique(widths).tolist()


def _encode_words(
    batch: pa.RecordBatch, vocabulary: pa.Array
) -> tuple[Words, np.ndarray]:
    """Tokenise a batch and return its words and their vocabulary ids, using 0 for out-of-vocabulary words."""
    words = split_words(batch["text"], ALPHANUMERIC)
    return words, pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy() + 1


def _find_shingles(
    word_ids: np.ndarray, widths: list[int], shingles: pd.Index
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each width, yield the start positions of matching shingles and their indices in ``shingles``."""
    hashes = mix64(word_ids)
    for width in widths:
        shingle_ids = shingles.get_indexer(ngram_hashes(hashes, width))
        positions = np.flatnonzero(shingle_ids >= 0)
        yield positions, shingle_ids[positions]


def _count_shingles(
    shared: Broadcast, widths: list[int], batches: Batches
) -> Iterator[tuple]:
    vocabulary, unique_shingles = shared.value
    shingles = pd.Index(unique_shingles)
    counts = np.zeros(len(unique_shingles), np.int64)
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        for _, shingle_ids in _find_shingles(
            _encode_words(batch, vocabulary)[1], widths, shingles
        ):
            np.add.at(counts, shingle_ids, 1)
    yield np.flatnonzero(counts), counts[counts > 0]


def _verify_candidates(
    words: Words,
    word_ids: np.ndarray,
    windows: _Windows,
    prefixes: _PrefixIndex,
    positions: np.ndarray,
    shingle_ids: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Verify the prefix join's candidates and yield the document indices, starts, ends and window ids of matches."""
    window_counts = prefixes.bounds[shingle_ids + 1] - prefixes.bounds[shingle_ids]
    for batch_start, batch_end in split_by_weight(window_counts, _CANDIDATE_BATCH_SIZE):
        match_idx, entry_offsets = expand_group_indices(
            window_counts[batch_start:batch_end]
        )
        entries = prefixes.bounds[shingle_ids[batch_start + match_idx]] + entry_offsets
        shingle_starts = positions[batch_start + match_idx]
        candidates = prefixes.windows[entries]
        starts = shingle_starts - prefixes.offsets[entries]
        doc_idx = np.searchsorted(words.bounds, shingle_starts, side="right") - 1
        expected = windows.words[candidates]
        ends = starts + np.count_nonzero(expected, axis=1)
        in_bounds = np.flatnonzero(
            (starts >= words.bounds[doc_idx]) & (ends <= words.bounds[doc_idx + 1])
        )
        actual = word_ids.take(
            starts[in_bounds, None] + np.arange(expected.shape[1]), mode="clip"
        )
        verified = in_bounds[
            ((actual == expected[in_bounds]) | (expected[in_bounds] == 0)).all(axis=1)
        ]
        yield doc_idx[verified], starts[verified], ends[verified], candidates[verified]


def _match_batches(
    index: Broadcast, widths: list[int], batches: Batches
) -> Iterator[tuple]:
    windows = _Windows(*index.value[0])
    prefixes = _PrefixIndex(*index.value[1])
    shingles = pd.Index(prefixes.shingles)
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        words, word_ids = _encode_words(batch, windows.vocabulary)
        # Add a padding slot after each document so that hit spans cannot merge across documents.
        doc_offsets = words.bounds + np.arange(len(words.bounds))
        coverage_deltas = np.zeros(doc_offsets[-1], np.int32)
        doc_window_pairs = np.zeros(0, np.int64)
        for positions, shingle_ids in _find_shingles(word_ids, widths, shingles):
            for doc_idx, starts, ends, window_ids in _verify_candidates(
                words, word_ids, windows, prefixes, positions, shingle_ids
            ):
                np.add.at(coverage_deltas, starts + doc_idx, 1)
                np.add.at(coverage_deltas, ends + doc_idx, -1)
                doc_window_pairs = sorted_distinct(
                    np.append(doc_window_pairs, doc_idx << 32 | window_ids)
                )
        item_ids = [set() for _ in range(batch.num_rows)]
        for pair in doc_window_pairs.tolist():
            item_ids[pair >> 32].update(windows.item_ids[pair & 0xFFFFFFFF].as_py())
        yield batch["doc_id"], np.diff(words.bounds), _hits_to_spans(
            coverage_deltas.cumsum() > 0, doc_offsets
        ), list(map(list, item_ids))


def _hits_to_spans(hit_mask: np.ndarray, doc_offsets: np.ndarray) -> pa.ListArray:
    boundaries = np.flatnonzero(np.diff(hit_mask, prepend=False))
    word_offsets = (
        boundaries
        - doc_offsets[np.searchsorted(doc_offsets, boundaries, side="right") - 1]
    ).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [word_offsets[0::2], word_offsets[1::2]], ["start", "end"]
    )
    return list_column(spans, np.searchsorted(boundaries[0::2], doc_offsets))
