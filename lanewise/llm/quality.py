"""Score document quality by a k-nearest-neighbour vote of labelled documents in a latent semantic space.

Each text is a bag of hashed words and word shapes. Latent semantic analysis (LSA) of the whole corpus (Deerwester
et al., 1990) reduces these features to a low-dimensional embedding. The labelled vectors are broadcast, and every
document is compared with all of them, block by block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit

from lanewise.llm.batches import Batches, list_column, map_batches, slice_text_batches
from lanewise.llm.documents import select_texts
from lanewise.llm.grouping import sample_per_group
from lanewise.llm.words import NON_SPACE, split_words

# Maximum number of labelled examples. At 64 dimensions, their vectors take 5 MB.
MAX_EXAMPLES = 20_000
DIMENSIONS = 64
NEIGHBOURS = 25

_WORD_FEATURES = 640
# A word's shape combines the classes of its first and last bytes, its length in four bins, and whether it repeats
# one of the immediately preceding words.
_BYTE_CLASSES = (
    b"0123456789",
    bytes(range(65, 91)),
    bytes([*range(97, 123), *range(128, 256)]),
    b".,;:",
    b"!?",
)
_BYTE_TO_CLASS = np.array(
    [
        next((n for n, members in enumerate(_BYTE_CLASSES, 1) if byte in members), 0)
        for byte in range(256)
    ]
)
_LENGTH_BIN_EDGES = (2, 5, 20)
_SHAPE_FEATURE_DIMS = (
    len(_BYTE_CLASSES) + 1,
    len(_BYTE_CLASSES) + 1,
    len(_LENGTH_BIN_EDGES) + 1,
    2,
)
_RECENT_WORDS = 3
_NUM_FEATURES = _WORD_FEATURES + int(np.prod(_SHAPE_FEATURE_DIMS))

# Documents per block. A block's similarity matrix against all examples takes 20 MB.
_BLOCK_ROWS = 256
# Smaller similarities may be rounding errors and are excluded from the vote.
_MIN_COSINE = 1e-3
_MATRIX_ROW_SCHEMA = "row int, values array<double>"


@dataclass(frozen=True)
class QualityModel:
    """The LSA projection matrix, with the unit vectors and labels of the training examples."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit the LSA projection on all ``docs`` and embed a sample of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Other values and labels without a matching document are
    ignored, and multiple labels for one document are averaged. Sampling is deterministic.
    """
    texts = select_texts(docs)
    projection = _fit_projection(texts, dimensions)
    valid_labels = labels.select(
        col("doc_id").cast("long").alias("doc_id"), "quality"
    ).filter(col("quality").isin(0, 1))
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    sample = sample_per_group(
        doc_labels.withColumn("labelled", lit(True)), "labelled", max_examples
    )

    def embed_examples(batches: Batches) -> Iterator[tuple]:
        for block in _iter_blocks(batches):
            yield block["doc_id"], block["label"], _to_list_array(
                embed_texts(block["text"], projection)
            )

    schema = "doc_id long, label double, vector array<float>"
    embedded = (
        map_batches(texts.join(broadcast(sample), "doc_id"), embed_examples, schema)
        .toArrow()
        .sort_by("doc_id")
    )
    examples = _to_matrix(embedded["vector"].combine_chunks(), projection.shape[1])
    return QualityModel(projection, examples, embedded["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return each document's ``doc_id`` and ``score``, the cosine-weighted mean label of its nearest examples.

    Examples tied with the k-th neighbour are included. Null, empty and blank texts, and any others with no similar
    example, get the mean of all labels, or 0.5 if there are none. Duplicate rows count once, rows without an id
    are dropped, and other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.projection, model.examples, model.labels)
    )
    return map_batches(
        select_texts(docs),
        partial(_score_batches, broadcast_model, neighbours),
        "doc_id long, score double",
    )


def embed_texts(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    """Embed each text as a unit vector, or as a zero vector if it has no words."""
    vectors = _extract_features(texts) @ projection
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def compute_knn_scores(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Compute the exact k-NN score of each vector in a block from its dot products with all examples."""
    if not len(labels):
        return np.full(len(vectors), 0.5)
    similarities = vectors @ examples.T
    kth_index = max(len(labels) - neighbours, 0)
    cutoffs = np.maximum(
        np.partition(similarities, kth_index, axis=1)[:, [kth_index]], _MIN_COSINE
    )
    rows, neighbour_indices = np.divmod(
        np.flatnonzero(similarities >= cutoffs), len(labels)
    )
    weights = similarities[rows, neighbour_indices].astype(float)
    total_weight, positive_weight = (
        np.bincount(rows, values, len(vectors))
        for values in (weights, weights * labels[neighbour_indices])
    )
    return np.divide(
        positive_weight,
        total_weight,
        out=np.full(len(vectors), labels.mean()),
        where=total_weight > 0,
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return square roots of relative word and shape frequencies, so that long and short texts have equal weight."""
    words = split_words(texts, NON_SPACE, lower=False)
    hashes = words.hashes()
    row_indices = words.owners()
    is_repeat = np.zeros(len(hashes), bool)
    for lag in range(1, _RECENT_WORDS + 1):
        is_repeat[lag:] |= (hashes[lag:] == hashes[:-lag]) & (
            row_indices[lag:] == row_indices[:-lag]
        )
    boundary_classes = (
        _BYTE_TO_CLASS[words.data[words.starts]],
        _BYTE_TO_CLASS[words.data[words.ends - 1]],
    )
    shapes = np.ravel_multi_index(
        (
            *boundary_classes,
            np.digitize(words.ends - words.starts, _LENGTH_BIN_EDGES),
            is_repeat,
        ),
        _SHAPE_FEATURE_DIMS,
    )
    flat_indices = (
        np.stack([(hashes % _WORD_FEATURES).astype(int), _WORD_FEATURES + shapes])
        + row_indices * _NUM_FEATURES
    )
    counts = np.bincount(
        flat_indices.ravel(), minlength=len(texts) * _NUM_FEATURES
    ).reshape(len(texts), _NUM_FEATURES)
    return np.sqrt(
        counts / np.maximum(np.diff(words.bounds), 1)[:, None], dtype=np.float32
    )


def _fit_projection(texts: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors of the corpus feature matrix, weighted by inverse document frequency.

    They are derived from the fixed-size Gram matrix. Each task computes a partial sum, and these are merged by
    row. Two extra rows hold the document frequencies and the document count.
    """

    def compute_partial_sums(batches: Batches) -> Iterator[tuple]:
        sums = np.zeros((_NUM_FEATURES + 2, _NUM_FEATURES))
        for block in _iter_blocks(batches):
            features = _extract_features(block["text"])
            sums[:-2] += features.T @ features
            sums[-2] += np.count_nonzero(features, axis=0)
            sums[-1] += len(features)
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield nonzero_rows, _to_list_array(sums[nonzero_rows])

    def merge_partial_sums(batches: Batches) -> Iterator[tuple]:
        sums = _sum_matrix_rows(batches)
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield nonzero_rows, _to_list_array(sums[nonzero_rows])

    partial_sums = map_batches(
        texts.select("text"), compute_partial_sums, _MATRIX_ROW_SCHEMA
    )
    sums = _sum_matrix_rows(
        map_batches(
            partial_sums.repartition("row"), merge_partial_sums, _MATRIX_ROW_SCHEMA
        )
        .toArrow()
        .to_batches()
    )
    idf = 1 + np.log((1 + sums[-1]) / (1 + sums[-2]))
    _, eigenvectors = np.linalg.eigh(sums[:-2] * np.outer(idf, idf))
    return (idf[:, None] * eigenvectors[:, -dimensions:]).astype(np.float32)


def _sum_matrix_rows(batches: Batches) -> np.ndarray:
    sums = np.zeros((_NUM_FEATURES + 2, _NUM_FEATURES))
    for batch in batches:
        np.add.at(
            sums, batch["row"].to_numpy(), _to_matrix(batch["values"], _NUM_FEATURES)
        )
    return sums


def _score_batches(
    shared: Broadcast, neighbours: int, batches: Batches
) -> Iterator[tuple]:
    projection, examples, labels = shared.value
    for block in _iter_blocks(batches):
        yield block["doc_id"], compute_knn_scores(
            embed_texts(block["text"], projection), examples, labels, neighbours
        )


def _iter_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        yield from (
            batch.slice(offset, _BLOCK_ROWS)
            for offset in range(0, batch.num_rows, _BLOCK_ROWS)
        )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return list_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _to_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, width)
