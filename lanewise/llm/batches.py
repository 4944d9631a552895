"""Helpers for running vectorised code on size-bounded Arrow batches inside Spark tasks."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Vectorised code needs about 20x the text size in memory, and is fastest when that roughly fits in the CPU cache.
SLICE_BYTES = 1 << 20

# Spark sends 64 MB Arrow batches by default and holds several copies of each outside the executor heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield Arrow, NumPy or list columns matching ``schema``.

    Sets the session's Arrow batch byte limit if it is not already configured.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    # Pickle this package by value so that it does not need to be installed on the executors.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to batches sliced by ``text`` size. It must return columns matching ``schema``."""
    return map_batches(
        df, lambda batches: map(func, slice_text_batches(batches)), schema
    )


def slice_text_batches(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``slice_bytes`` of ``text``, excluding each slice's last row."""
    for batch in batches:
        for start, end in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch.slice(start, end - start)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose total weight, excluding each range's last item, is below ``limit``."""
    prefix_sums = np.cumsum(weights, dtype=np.int64) - weights
    return pairwise(
        [
            *np.flatnonzero(np.diff(prefix_sums // limit, prepend=-1)).tolist(),
            len(weights),
        ]
    )


def split_batches_by_key(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches sorted by integer ``keys`` at key boundaries, yielding ``(key_values, slice)`` pairs."""
    for batch in batches:
        if batch.num_rows:
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows]):
                yield tuple(key_values[start].tolist()), batch.slice(start, end - start)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
