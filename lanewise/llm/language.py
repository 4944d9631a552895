"""Language identification using averaged hashed-subword embeddings and a linear softmax (after Joulin et al., 2017).

The model is trained with stochastic gradient descent on a bounded sample, and its probabilities are calibrated on
held-out documents. A text is rejected when its top language probability is below the confidence threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from lanewise.llm.batches import map_texts, split_by_weight
from lanewise.llm.documents import deduplicate_by_id, select_texts, anti_join_docs
from lanewise.llm.grouping import sample_per_group
from lanewise.llm.words import (
    ALPHABETIC,
    expand_group_indices,
    mix64,
    sorted_distinct,
    split_words,
)

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.7
# Limits on the labelled sample. Each sampled document yields one excerpt of each length, at most 4 kB in total.
MAX_EXAMPLES = 20_000
MAX_EXAMPLES_PER_LANGUAGE = 1_000
EXCERPT_CHARACTERS = (10, 40, 160, 640)

_SUBWORD_BYTES = (2, 3, 4, 5)
_BUCKET_BITS = 17
_DIMENSIONS = 16
_EPOCHS, _LEAST_STEPS = 2, 5_000
_LEARNING_RATE = 0.8
_CALIBRATE_EVERY = 5
_EXCERPT_BATCH_SIZE = 256
# Batch size in bytes for subword lookups, which bounds memory use on very long texts.
_LOOKUP_BYTES = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Subword bucket embeddings, per-language softmax weights and logit calibration parameters.

    For a text with ``n`` subwords, logits are scaled by ``sharpness * n / (n + doubt)``. ``sharpness`` is an inverse
    temperature, and ``doubt`` shrinks the logits of short texts, whose mean embeddings are less reliable.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    doubt: float = 0.0


def fit_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_per_language: int = MAX_EXAMPLES_PER_LANGUAGE,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    Samples at most ``max_per_language`` documents per language and ``max_examples`` in total, taking excerpts at
    pseudorandom offsets. Rows with a null language or no letters are skipped; if none remain, the model has no
    languages. Training is deterministic for the same documents and seed.
    """
    sample = _sample_excerpts(docs, max_examples, max_per_language, seed)
    languages, targets = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    excerpts = sample["excerpt"].combine_chunks()
    is_held_out = sample["rank"].to_numpy() % _CALIBRATE_EVERY == 0
    model = LanguageModel(
        tuple(languages),
        *_train_sgd(
            excerpts.filter(~is_held_out), targets[~is_held_out], len(languages), seed
        ),
    )
    return (
        _calibrate(model, excerpts.filter(is_held_out), targets[is_held_out])
        if is_held_out.any()
        else model
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (the calibrated probability) and ``rejected`` for each document.

    Texts scoring below ``min_confidence`` are rejected but still report their most likely language; ties go to the
    first language by name. Null texts and texts with no letters are labelled ``und``, scored 0 and rejected. A model
    with no languages labels every text ``und`` but only rejects those with no letters. Duplicate rows count once,
    rows with a null id are dropped, and other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return map_texts(
        select_texts(docs),
        partial(_predict_batch, broadcast_model, min_confidence),
        schema,
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Drop the documents rejected by :func:`identify_languages`, preserving all columns."""
    return anti_join_docs(
        docs, identify_languages(docs, model, min_confidence).filter("rejected")
    )


def _sample_excerpts(
    docs: DataFrame, max_examples: int, max_per_language: int, seed: int
) -> pa.Table:
    deduped = deduplicate_by_id(
        docs.select("doc_id", col("text").cast("string"), col("lang").cast("string"))
    )
    labelled = deduped.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    ranked = sample_per_group(
        labelled.select("doc_id", "lang"), "lang", max_per_language, seed
    )
    sampled = deduped.drop("lang").join(
        broadcast(ranked.orderBy("rank", "lang").limit(max_examples)), "doc_id"
    )
    size = col("size")
    start = pmod(
        xxhash64("rank", size), greatest(length("text") - size + 1, lit(1))
    ).cast("int")
    exploded = sampled.withColumn("size", explode(lit(list(EXCERPT_CHARACTERS))))
    excerpts = exploded.select(
        "rank", "lang", "size", substring("text", start + 1, size).alias("excerpt")
    )
    return excerpts.toArrow().sort_by(
        [(column, "ascending") for column in ("rank", "lang", "size")]
    )


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, plus the word ids and text indices of all distinct (text, word) pairs in text order.

    Each word counts once per text so that a heavily repeated word cannot dominate the prediction.
    """
    words = split_words(pc.utf8_lower(texts), ALPHABETIC, lower=False)
    encoded = words.strings().dictionary_encode()
    pairs = sorted_distinct(words.owners() << 32 | encoded.indices.to_numpy())
    return encoded.dictionary, pairs & 0xFFFFFFFF, pairs >> 32


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and word index of each subword, in word order. Spaces mark word boundaries."""
    delimited = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    lengths = pc.binary_length(delimited).to_numpy()
    word_idx, offsets = expand_group_indices(lengths)
    padded = np.append(
        np.frombuffer(delimited.buffers()[2] or b"", np.uint8, len(word_idx)),
        np.zeros(8, np.uint8),
    )
    byte_windows = np.ndarray(len(word_idx), "<u8", padded, strides=(1,))
    in_bounds = (lengths[word_idx] - offsets)[:, None] >= _SUBWORD_BYTES
    subwords = (
        byte_windows[:, None]
        & np.array([(1 << 8 * size) - 1 for size in _SUBWORD_BYTES], np.uint64)
    )[in_bounds]
    return (mix64(subwords) >> np.uint64(64 - _BUCKET_BITS)).astype(
        np.int32
    ), np.repeat(word_idx, in_bounds.sum(axis=1))


def _sum_by_group(
    matrix: np.ndarray, row_idx: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum ``matrix[row_idx]`` into ``num_groups`` groups. ``group_ids`` must be sorted in ascending order."""
    group_starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    sums = np.zeros((num_groups, matrix.shape[1]), np.float32, order="F")
    for column, values in enumerate(matrix.T):
        sums[group_ids[group_starts], column] = np.add.reduceat(
            values.take(row_idx), group_starts
        )
    return sums


def _mean_embeddings(
    texts: pa.Array, embeddings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean subword embedding and subword count. Each distinct word is looked up once."""
    vocabulary, word_ids, text_idx = _distinct_words(texts)
    word_sums = np.zeros(
        (len(vocabulary), embeddings.shape[1] + 1), np.float32, order="F"
    )
    for start, end in split_by_weight(
        pc.binary_length(vocabulary).to_numpy(), _LOOKUP_BYTES
    ):
        buckets, word_idx = _hash_subwords(vocabulary[start:end])
        word_sums[start:end] = np.column_stack(
            [
                _sum_by_group(embeddings, buckets, word_idx, end - start),
                np.bincount(word_idx),
            ]
        )
    text_sums = _sum_by_group(word_sums, word_ids, text_idx, len(texts)).astype(float)
    return text_sums[:, :-1] / np.maximum(text_sums[:, -1:], 1), text_sums[:, -1]


def _train_sgd(
    excerpts: pa.Array, targets: np.ndarray, num_classes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with SGD, one excerpt per step, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    # Initialise embeddings to zero so that subwords unseen in training do not favour any language.
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(size=(_DIMENSIONS, num_classes)).astype(np.float32)
    num_steps = max(_EPOCHS * len(excerpts), _LEAST_STEPS) if len(excerpts) else 0
    order = np.resize(rng.permutation(len(excerpts)), num_steps)
    for step, (target, subwords) in enumerate(
        zip(targets[order], _iter_subword_buckets(excerpts, order))
    ):
        buckets, counts = np.unique(subwords, return_counts=True)
        frequencies = counts.astype(np.float32) / len(subwords)
        mean_embedding = frequencies @ embeddings[buckets]
        error = _softmax(mean_embedding @ weights)
        error[target] -= 1
        error *= _LEARNING_RATE * (1 - step / num_steps)
        embeddings[buckets] -= np.outer(frequencies, weights @ error)
        weights -= np.outer(mean_embedding, error)
    # Use column-major order because inference reads one dimension at a time.
    return np.asfortranarray(embeddings), weights


def _iter_subword_buckets(texts: pa.Array, order: np.ndarray) -> Iterator[np.ndarray]:
    for batch_indices in batched(order.tolist(), _EXCERPT_BATCH_SIZE):
        vocabulary, word_ids, text_idx = _distinct_words(
            texts.take(list(batch_indices))
        )
        buckets, word_idx = _hash_subwords(vocabulary.take(word_ids))
        bounds = np.searchsorted(text_idx[word_idx], np.arange(len(batch_indices) + 1))
        yield from (buckets[start:end] for start, end in pairwise(bounds))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _calibrated_softmax(
    logits: np.ndarray, counts: np.ndarray, scale: float, shrinkage: float
) -> np.ndarray:
    return _softmax(
        logits * (scale * counts / np.maximum(counts + shrinkage, 1))[:, None]
    )


def _calibrate(
    model: LanguageModel, excerpts: pa.Array, targets: np.ndarray
) -> LanguageModel:
    """Return the model with ``sharpness`` and ``doubt`` grid-searched to minimise cross-entropy on held-out excerpts.

    Targets are smoothed following Platt (1999) to avoid overconfidence when a small sample has no errors.
    """
    mean_embeddings, counts = _mean_embeddings(excerpts, model.embeddings)
    logits = mean_embeddings @ model.weights
    num_classes = len(model.languages)
    smoothed_targets = (np.eye(num_classes)[targets] * len(targets) + 1) / (
        len(targets) + num_classes
    )

    def loss(params: tuple[float, float]) -> float:
        return -np.sum(
            smoothed_targets
            * np.log(_calibrated_softmax(logits, counts, *params) + 1e-300)
        )

    scale, shrinkage = min(
        product(np.geomspace(0.125, 16, 29), [0, *np.geomspace(4, 4096, 11)]), key=loss
    )
    return replace(model, sharpness=float(scale), doubt=float(shrinkage))


def _predict_batch(
    shared: Broadcast, min_confidence: float, batch: pa.RecordBatch
) -> tuple:
    model = LanguageModel(**shared.value)
    has_letter = np.asarray(pc.match_substring_regex(batch["text"], r"\p{L}"))
    if not model.languages:
        return (
            batch["doc_id"],
            [UNDETERMINED] * batch.num_rows,
            np.zeros(batch.num_rows),
            ~has_letter,
        )
    mean_embeddings, counts = _mean_embeddings(batch["text"], model.embeddings)
    probabilities = _calibrated_softmax(
        mean_embeddings @ model.weights, counts, model.sharpness, model.doubt
    )
    predictions = np.where(
        has_letter,
        np.array(model.languages)[probabilities.argmax(axis=1)],
        UNDETERMINED,
    )
    scores = np.where(has_letter, probabilities.max(axis=1), 0.0)
    return (
        batch["doc_id"],
        predictions.tolist(),
        scores,
        ~has_letter | (scores < min_confidence),
    )
