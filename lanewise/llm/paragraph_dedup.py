"""Paragraph-level deduplication using MinHash locality-sensitive hashing (LSH).

Each line of a text is a paragraph. Paragraphs that collide in a band are compared by the exact Jaccard similarity of
their word shingles. Only the first occurrence in each connected component of similar paragraphs is kept.

A duplicate passage need not align with a paragraph: it may lie inside a longer one or span several short ones, so
that no two paragraphs are similar. :mod:`lanewise.llm.passages` finds these with exact word boundaries.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from lanewise.llm.batches import list_column, map_texts
from lanewise.llm.documents import semi_join_docs, select_texts
from lanewise.llm.grouping import find_shared_postings
from lanewise.llm.passages import find_duplicate_passages
from lanewise.llm.patterns import apply_edits
from lanewise.llm.tiles import as_fraction, similar_components
from lanewise.llm.words import (
    NON_SPACE,
    Words,
    counts_to_bounds,
    mix64,
    ngram_hashes,
    shingle_sets,
    split_words,
)
from lanewise.operators.joins import lookup_join
from lanewise.storage.scratch import checkpoint

SHINGLE_WORDS = 5
THRESHOLD = 0.75
# Collision probability for paragraphs exactly at the threshold. More similar pairs are missed far less often.
RECALL = 0.99
# Shorter lines, such as headings and greetings, recur naturally without being copied.
MIN_PARAGRAPH_WORDS = 20
# Passages of at least this many words are removed, regardless of position, if an earlier document contains them.
PASSAGE_WORDS = 50

_MAX_HASHES = 64
_SPAN_COLUMNS = ["doc_id", "start", "end"]


def tune_bands(
    threshold: float, recall: float, max_hashes: int = _MAX_HASHES
) -> tuple[int, int]:
    """Return the number of LSH bands and rows per band that achieve ``recall`` with the fewest false positives."""
    if not 0 < recall < 1:
        raise ValueError("Banding can promise a recall between 0 and 1 only")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def remove_duplicate_spans(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    min_words: int = MIN_PARAGRAPH_WORDS,
    passage_words: int | None = PASSAGE_WORDS,
) -> DataFrame:
    """Return each document's ``doc_id``, its deduplicated ``text`` and the spans ``removed`` from the original.

    Text is split on ASCII whitespace, A-Z is lowercased, and words are compared by 64-bit hash. The first
    occurrence is the earliest one in the document with the lowest id. Besides paragraphs, every run of
    ``passage_words`` words that also appears in a lower-id document is removed; pass ``None`` to deduplicate
    paragraphs only. Spans are sorted, non-overlapping code point ranges. Null and empty texts are returned as empty
    strings. Duplicate rows count once, rows with a null id are dropped, and other columns are ignored.
    """
    if min_words < SHINGLE_WORDS:
        raise ValueError(
            f"A paragraph needs at least the {SHINGLE_WORDS} words of one shingle"
        )
    texts = select_texts(docs)
    duplicates = _find_duplicate_paragraphs(texts, threshold, recall, min_words)
    if passage_words:
        duplicates = duplicates.union(find_duplicate_passages(texts, passage_words))
    spans = duplicates.groupBy("doc_id").agg(
        sort_array(collect_list(array("start", "end"))).alias("spans")
    )
    schema = "doc_id long, text string, removed array<struct<start: int, end: int>>"
    return map_texts(texts.join(spans, "doc_id", "left"), _remove_spans, schema)


def _find_duplicate_paragraphs(
    texts: DataFrame, threshold: float, recall: float, min_words: int
) -> DataFrame:
    """Return the spans of all but the first paragraph in each component. Identical paragraphs share a ``member`` id."""
    ratio = as_fraction(threshold)
    compute_band_keys = partial(_band_keys, min_words, *tune_bands(threshold, recall))
    raw_occurrences = map_texts(
        texts,
        partial(_extract_paragraph_occurrences, min_words),
        "member long, doc_id long, start int, end int",
    )
    occurrences = checkpoint(raw_occurrences).rows
    span = struct(*_SPAN_COLUMNS)
    distinct_paragraphs = occurrences.groupBy("member").agg(
        F.min(span).alias("first"), count("*").alias("copies")
    )

    collisions = find_shared_postings(
        texts, lambda df: map_texts(df, compute_band_keys, "key long, member long")
    )
    cells = checkpoint(
        collisions.select(col("leader").alias("cell"), "member").distinct()
    ).rows
    flagged = distinct_paragraphs.join(
        cells.select("member", lit(True).alias("collides")).distinct(), "member", "left"
    )
    candidates = checkpoint(flagged.filter(col("collides") | (col("copies") > 1))).rows
    components = similar_components(
        cells, _get_paragraph_shingles(texts, candidates.filter("collides")), ratio
    )

    labelled = candidates.join(components, "member", "left").withColumn(
        "component", coalesce("component", "member")
    )
    members = checkpoint(labelled).rows
    canonical_spans = members.groupBy("component").agg(F.min("first").alias("keeper"))
    canonical_by_member = lookup_join(members, canonical_spans, ["component"]).select(
        "member", "keeper"
    )
    return (
        lookup_join(occurrences, canonical_by_member, ["member"])
        .filter(span != col("keeper"))
        .select(*_SPAN_COLUMNS)
    )


def _get_paragraph_shingles(texts: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """Compute the shingles of each given paragraph from its first occurrence."""
    first_spans = paragraphs.select("member", "first.*")
    spans_by_doc = first_spans.groupBy("doc_id").agg(
        collect_list(struct("member", "start", "end")).alias("wanted")
    )

    def extract_shingles(batch: pa.RecordBatch) -> tuple:
        texts_with_spans = zip(batch["text"].to_pylist(), batch["wanted"].to_pylist())
        lines = {
            span["member"]: text[span["start"] : span["end"]]
            for text, spans in texts_with_spans
            for span in spans
        }
        words = split_words(pa.array(lines.values(), pa.string()), NON_SPACE)
        sets = list(
            shingle_sets(
                words.hashes(), words.bounds[:-1], words.bounds[1:], SHINGLE_WORDS
            )
        )
        return list(lines), list_column(
            np.concatenate(sets), counts_to_bounds([len(shingles) for shingles in sets])
        )

    return map_texts(
        semi_join_docs(texts, spans_by_doc).join(spans_by_doc, "doc_id"),
        extract_shingles,
        "member long, shingles array<long>",
    )


def _find_paragraph_bounds(
    words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word indices of each line with at least ``min_words`` words."""
    bounds = np.append(
        0, np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    )
    has_min_words = np.diff(bounds) >= min_words
    return bounds[:-1][has_min_words], bounds[1:][has_min_words]


def _reduce_per_paragraph(
    reducer: np.ufunc, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Reduce the values of the shingles contained in each ``start:end`` word range."""
    bounds = np.column_stack([starts, ends - SHINGLE_WORDS + 1]).ravel()
    return (
        reducer.reduceat(shingles[: bounds[-1]], bounds[:-1])[::2]
        if len(bounds)
        else shingles[:0]
    )


def _extract_paragraph_occurrences(min_words: int, batch: pa.RecordBatch) -> tuple:
    words = split_words(batch["text"], NON_SPACE)
    paragraph_bounds = _find_paragraph_bounds(words, min_words)
    doc_indices, starts, ends = words.locate(*paragraph_bounds)
    paragraph_hashes = _reduce_per_paragraph(
        np.add, ngram_hashes(words.hashes(), SHINGLE_WORDS), *paragraph_bounds
    )
    return paragraph_hashes, batch["doc_id"].take(doc_indices), starts, ends


def _band_keys(min_words: int, bands: int, rows: int, batch: pa.RecordBatch) -> tuple:
    words = split_words(batch["text"], NON_SPACE)
    paragraph_bounds = _find_paragraph_bounds(words, min_words)
    shingles = ngram_hashes(words.hashes(), SHINGLE_WORDS)
    paragraph_hashes, unique_indices = np.unique(
        _reduce_per_paragraph(np.add, shingles, *paragraph_bounds), return_index=True
    )
    # Shingle hashes are already well mixed, so multiplying by an odd number is a sufficient MinHash permutation.
    multipliers = (
        (mix64(np.arange(1, bands * rows + 1)) | 1)
        .astype(np.uint32)
        .reshape(bands, rows)
    )
    shingles_u32 = shingles.astype(np.uint32)
    keys = []
    for band, band_multipliers in enumerate(multipliers, 1):
        key = mix64(np.full(len(paragraph_hashes), band))
        for multiplier in band_multipliers:
            key = mix64(
                key
                + _reduce_per_paragraph(
                    np.minimum, shingles_u32 * multiplier, *paragraph_bounds
                )[unique_indices]
            )
        keys.append(key.view(np.int64))
    return np.column_stack(keys).ravel(), np.repeat(paragraph_hashes, bands)


def _remove_spans(batch: pa.RecordBatch) -> tuple:
    texts, removed = [], []
    for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
        merged: list[tuple[int, int]] = []
        for start, end in spans or ():
            if merged and not text[merged[-1][1] : start].strip(string.whitespace):
                merged[-1] = merged[-1][0], max(merged[-1][1], end)
            else:
                merged.append((start, end))
        spans_to_remove = [
            (start, end + 1 if _is_whole_lines(text, start, end) else end)
            for start, end in merged
        ]
        texts.append(
            apply_edits(text, [(start, end, "") for start, end in spans_to_remove])
        )
        removed.append(spans_to_remove)
    return batch["doc_id"], texts, removed


def _is_whole_lines(text: str, start: int, end: int) -> bool:
    """Return whether the span covers whole lines and is followed by a newline, which should be removed with it."""
    return (start == 0 or text[start - 1] == "\n") and text[end : end + 1] == "\n"
