"""Redact PII and the correlated terms that could re-identify it (based on Sánchez and Batet, 2016).

Masking an address is not enough if the text still contains a nickname that only ever co-occurs with it. The
disclosure risk of a term ``t`` for a protected entity ``e`` is their pointwise mutual information, normalised by
the entity's information content::

    disclosure(t, e) = log(p(e | t) / p(e)) / -log p(e)

It is 0 for unrelated terms and 1 for a term that never occurs without the entity. Probabilities are fractions of all
documents. A term is an alphanumeric token with ASCII letters lowercased, and is generalised to its *stem*, a short
prefix. Stems are counted and scored like terms. If the stem also exceeds the threshold, the term is removed.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    lit,
    log,
    transform,
    xxhash64,
)

from lanewise.llm.batches import (
    Batches,
    list_column,
    map_batches,
    map_texts,
    slice_text_batches,
)
from lanewise.llm.documents import select_texts
from lanewise.llm.patterns import SPANS_SCHEMA, Pattern, apply_edits
from lanewise.llm.words import (
    ALPHANUMERIC,
    NON_SPACE,
    Words,
    mix64,
    sorted_distinct,
    split_words,
)
from lanewise.operators.joins import lookup_join
from lanewise.storage.scratch import checkpoint

MAX_DISCLOSURE = 0.98
# Minimum documents in which a term and an entity co-occur. Otherwise a one-off term would disclose every entity near it.
MIN_SUPPORT = 3
STEM_CHARACTERS = 3
# Broadcast up to this many revealing terms (32 MB). Larger sets are joined with each document's terms instead.
MAX_BROADCAST_TERMS = 4_000_000

# A task flushes its partial term counts once it has buffered this many rows.
_MAX_BUFFERED_COUNTS = 2_000_000


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Email addresses, IPv4 addresses, payment card numbers and international phone numbers.
PII_PATTERNS = (
    Pattern(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        leading_class="[A-Za-z0-9._%+-]",
    ),
    Pattern(
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        _is_ip_address,
        leading_class="[0-9]",
    ),
    Pattern("card", r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    Pattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
)


def sanitise(
    docs: DataFrame,
    protected: Sequence[Pattern] = PII_PATTERNS,
    max_disclosure: float = MAX_DISCLOSURE,
    min_support: int = MIN_SUPPORT,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Return each document's ``doc_id``, sanitised ``text`` and the redacted ``spans`` of the original text.

    Protected entities become placeholders such as ``[EMAIL]``. Revealing terms are replaced in all documents, even
    those without the entity, by their stem plus ``*`` (kind ``generalised``) or by ``[REMOVED]`` (kind ``removed``).
    Spans are ordered by kind, with these two last, then by start. Null and empty texts yield an empty text and no
    spans. Duplicate rows count once, rows without an id are dropped, and other columns are ignored.
    """
    texts = select_texts(docs)
    revealing_terms = checkpoint(
        _find_revealing_terms(texts, protected, max_disclosure, min_support)
    )
    if revealing_terms.count <= max_broadcast_terms:
        broadcast_terms = texts.sparkSession.sparkContext.broadcast(
            np.sort(revealing_terms.rows.toArrow()["term"].to_numpy())
        )
    else:
        broadcast_terms = None
        postings = map_texts(texts, _build_postings, "doc_id long, term long")
        terms_by_doc = (
            lookup_join(postings, revealing_terms, ["term"])
            .groupBy("doc_id")
            .agg(collect_list("term").alias("revealing"))
        )
        texts = texts.join(terms_by_doc, "doc_id", "left")
    return map_texts(
        texts,
        partial(_sanitise_batch, protected, broadcast_terms),
        f"doc_id long, text string, spans {SPANS_SCHEMA}",
    )


def _find_revealing_terms(
    texts: DataFrame,
    protected: Sequence[Pattern],
    max_disclosure: float,
    min_support: int,
) -> DataFrame:
    """Return the hashes of terms and stems whose disclosure risk exceeds ``max_disclosure`` for any entity."""
    num_docs = texts.count()

    def exceeds_max_disclosure(
        cooccurrence_count: Column, entity_count: Column
    ) -> Column:
        return -log(cooccurrence_count / col("term_count")) < (
            1 - max_disclosure
        ) * log(num_docs / entity_count)

    extracted = map_texts(
        texts,
        partial(_extract_sensitive_docs, protected),
        "doc_id long, entities array<string>, terms array<long>",
    )
    # Hash the entities before checkpointing so that raw PII is never written to shared storage.
    sensitive_docs = checkpoint(
        extracted.withColumn(
            "entities", transform("entities", lambda entity: xxhash64(entity))
        )
    ).rows
    mentions = checkpoint(_get_entity_mentions(sensitive_docs, min_support)).rows
    context_terms = sensitive_docs.join(mentions, "doc_id", "left_semi").select(
        "doc_id", explode("terms").alias("term")
    )

    # Prune common words before the term-entity join using an upper bound on disclosure: every entity is in at least
    # ``min_support`` documents, and no term co-occurs with one entity more often than with all entities combined.
    context_counts = (
        context_terms.groupBy("term")
        .agg(count("*").alias("beside_any"))
        .filter(col("beside_any") >= min_support)
    )
    partial_counts = map_batches(
        texts.select("text"), _count_terms, "term long, documents long"
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("documents").alias("term_count")
    )
    candidates = context_counts.join(term_counts, "term").filter(
        exceeds_max_disclosure(col("beside_any"), lit(min_support))
    )

    pairs = lookup_join(context_terms, candidates.drop("beside_any"), ["term"]).join(
        mentions, "doc_id"
    )
    cooccurrences = (
        pairs.groupBy("term", "term_count", "entity", "entity_count")
        .count()
        .filter(col("count") >= min_support)
    )
    return (
        cooccurrences.filter(exceeds_max_disclosure(col("count"), col("entity_count")))
        .select("term")
        .distinct()
    )


def _get_entity_mentions(sensitive_docs: DataFrame, min_support: int) -> DataFrame:
    """Return the entity-document pairs for entities that occur in at least ``min_support`` documents.

    Entities with identical document sets, as in a copied address list, have the same risk, so only one is kept.
    """
    mentions = sensitive_docs.select("doc_id", explode("entities").alias("entity"))
    aggregates = count("*").alias("entity_count"), bit_xor(xxhash64("doc_id")).alias(
        "documents"
    )
    frequent_entities = (
        mentions.groupBy("entity")
        .agg(*aggregates)
        .filter(col("entity_count") >= min_support)
    )
    representatives = frequent_entities.groupBy("entity_count", "documents").agg(
        F.min("entity").alias("entity")
    )
    return lookup_join(mentions, representatives.drop("documents"), ["entity"])


def _build_vocabulary(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of a slice's distinct terms and stems, and each word's term and stem index into them."""
    terms = words.strings().dictionary_encode()
    stems = pc.utf8_slice_codeunits(
        terms.dictionary, 0, STEM_CHARACTERS
    ).dictionary_encode()
    term_hashes, stem_hashes = (
        split_words(encoded.dictionary, NON_SPACE).hashes()
        for encoded in (terms, stems)
    )
    term_indices = terms.indices.to_numpy()
    hashes = np.append(term_hashes, mix64(stem_hashes)).view(np.int64)
    return (
        hashes,
        term_indices,
        len(term_hashes) + stems.indices.to_numpy()[term_indices],
    )


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the slice's vocabulary, and the row and vocabulary indices of each text's distinct terms and stems."""
    words = split_words(texts, ALPHANUMERIC)
    hashes, term_indices, stem_indices = _build_vocabulary(words)
    row_bits = words.owners() << 32
    packed_pairs = sorted_distinct(
        np.append(row_bits | term_indices, row_bits | stem_indices)
    )
    return hashes, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _build_postings(batch: pa.RecordBatch) -> tuple:
    hashes, row_indices, vocab_indices = _distinct_terms(batch["text"])
    return batch["doc_id"].take(row_indices), hashes[vocab_indices]


def _count_terms(batches: Batches) -> Iterator[tuple]:
    def merge_counts(tables: list[pa.Table]) -> tuple:
        sums = (
            pa.concat_tables(tables)
            .group_by("term", use_threads=False)
            .aggregate([("documents", "sum")])
        )
        return sums["term"].to_numpy(), sums["documents_sum"].to_numpy()

    buffer = []
    for batch in slice_text_batches(batches):
        hashes, _, vocab_indices = _distinct_terms(batch["text"])
        buffer.append(
            pa.table({"term": hashes, "documents": np.bincount(vocab_indices)})
        )
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def _extract_sensitive_docs(
    protected: Sequence[Pattern], batch: pa.RecordBatch
) -> tuple:
    entities_by_row: dict[int, set[str]] = {}
    for pattern in protected:
        for row, match in pattern.find(batch["text"]):
            entities_by_row.setdefault(row, set()).add(
                re.sub(r"[ ()-]", "", match[0].lower())
            )
    sensitive_docs = batch.take(pa.array(list(entities_by_row), pa.int64()))
    hashes, row_indices, vocab_indices = _distinct_terms(sensitive_docs["text"])
    terms = list_column(
        hashes[vocab_indices],
        np.searchsorted(row_indices, np.arange(sensitive_docs.num_rows + 1)),
    )
    return (
        sensitive_docs["doc_id"],
        [sorted(entities) for entities in entities_by_row.values()],
        terms,
    )


def _sanitise_batch(
    protected: Sequence[Pattern], shared: Broadcast | None, batch: pa.RecordBatch
) -> tuple:
    edits = [[] for _ in range(batch.num_rows)]
    for pattern in protected:
        for row, match in pattern.find(batch["text"]):
            edits[row].append(
                (pattern.kind, *match.span(), f"[{pattern.kind.upper()}]")
            )
    texts = batch["text"].to_pylist()
    revealing_hashes = (
        shared.value if shared else np.sort(batch["revealing"].flatten().to_numpy())
    )
    for row, word_spans in _find_revealing_words(
        batch["text"], revealing_hashes
    ).items():
        masked = np.zeros(len(texts[row]), bool)
        for _, start, end, _ in edits[row]:
            masked[start:end] = True
        for should_remove, start, end in sorted(word_spans):
            if not masked[start:end].any():
                replacement = (
                    "[REMOVED]"
                    if should_remove
                    else texts[row][start : start + STEM_CHARACTERS] + "*"
                )
                edits[row].append(
                    (
                        "removed" if should_remove else "generalised",
                        start,
                        end,
                        replacement,
                    )
                )
    sanitised = [
        apply_edits(text, [edit[1:] for edit in row_edits]) if row_edits else text
        for text, row_edits in zip(texts, edits)
    ]
    return (
        batch["doc_id"],
        sanitised,
        [[edit[:3] for edit in row_edits] for row_edits in edits],
    )


def _find_revealing_words(
    texts: pa.Array, revealing_hashes: np.ndarray
) -> dict[int, list[tuple[bool, int, int]]]:
    """Return ``(should_remove, start, end)`` per revealing word, by row. Words with no safe stem must be removed."""
    if not len(revealing_hashes):
        return {}
    words = split_words(texts, ALPHANUMERIC)
    hashes, term_indices, stem_indices = _build_vocabulary(words)
    is_revealing = (
        revealing_hashes.take(revealing_hashes.searchsorted(hashes), mode="clip")
        == hashes
    )
    word_indices = np.flatnonzero(is_revealing[term_indices])
    rows, starts, ends = words.locate(word_indices, word_indices + 1)
    should_remove = is_revealing[stem_indices[word_indices]] | (
        ends - starts <= STEM_CHARACTERS
    )
    spans_by_row: dict[int, list] = {}
    for row, *span in zip(
        rows.tolist(), should_remove.tolist(), starts.tolist(), ends.tolist()
    ):
        spans_by_row.setdefault(row, []).append(tuple(span))
    return spans_by_row
