"""Working data in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from lanewise.session import get_shuffle_partitions
from lanewise.storage.location import Location

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_BYTES_PER_FIELD = 8
_VARIABLE_LENGTH_TYPES = StringType | BinaryType | ArrayType | MapType | StructType
# Partitions smaller than this aren't worth the task overhead.
_MIN_PARTITION_BYTES = 1 << 18


def _is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run as threads in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    path = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if not _is_local_mode(spark):
            raise ValueError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="lanewise-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return Location(spark, path)


def resolve_workspace(spark: SparkSession, out_dir: str | None = None) -> Location:
    """Return a job's output and state location: ``out_dir`` if given, or a unique path in the shared directory."""
    return (
        Location(spark, str(out_dir))
        if out_dir
        else get_shared_folder(spark).fresh("lanewise")
    )


@dataclass(frozen=True)
class Checkpoint:
    """A DataFrame checkpointed to the shared directory, with the metrics collected during the write."""

    rows: DataFrame
    count: int
    size_in_bytes: int
    measures: dict[str, Any]

    def narrowed(self, rows: DataFrame) -> Checkpoint:
        """Return a copy holding a subset of the rows or columns. The original size is kept as an upper bound."""
        return replace(self, rows=rows)


def checkpoint(rows: DataFrame, **measures: Column) -> Checkpoint:
    """Materialize ``rows`` and truncate its lineage so the data survives executor loss.

    ``measures`` are aggregate expressions evaluated in the same pass, without triggering an extra job.
    """
    get_shared_folder(rows.sparkSession)
    observation = Observation()
    metric_exprs = {
        "_count": F.count("*"),
        "_bytes": F.sum(_estimate_row_bytes(rows.schema)),
        **measures,
    }
    checkpointed_df = rows.observe(
        observation, *[expr.alias(name) for name, expr in metric_exprs.items()]
    ).checkpoint()
    metrics = dict(observation.get)
    count = metrics.pop("_count")
    size_in_bytes = metrics.pop("_bytes") or 0
    num_partitions = size_in_bytes // _MIN_PARTITION_BYTES + 1
    if num_partitions < get_shuffle_partitions(rows.sparkSession):
        checkpointed_df = checkpointed_df.coalesce(num_partitions)
    return Checkpoint(checkpointed_df, count, size_in_bytes, metrics)


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size: one fixed-width slot per field, plus any variable-length data."""
    columns = {
        field.name: col("`" + field.name.replace("`", "``") + "`") for field in schema
    }
    return _estimate_struct_bytes(columns, schema)


def _estimate_struct_bytes(
    record: Column | dict[str, Column], fields: StructType
) -> Column:
    fixed_bytes = lit(_BYTES_PER_FIELD * (len(fields) + 1)).cast("long")
    variable_fields = [
        field for field in fields if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    ]
    return sum(
        (
            _estimate_variable_length_bytes(record[field.name], field.dataType)
            for field in variable_fields
        ),
        fixed_bytes,
    )


def _estimate_variable_length_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return _estimate_struct_bytes(value, data_type)
    if isinstance(data_type, MapType):
        key_bytes = _estimate_variable_length_bytes(
            map_keys(value), ArrayType(data_type.keyType)
        )
        return key_bytes + _estimate_variable_length_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    if not isinstance(data_type, ArrayType):
        return coalesce(octet_length(value), lit(0))
    fixed_bytes = (
        coalesce(array_size(value), lit(0)).cast("long") + 2
    ) * _BYTES_PER_FIELD
    if not isinstance(data_type.elementType, _VARIABLE_LENGTH_TYPES):
        return fixed_bytes
    total_bytes = aggregate(
        value,
        fixed_bytes,
        lambda acc, x: acc + _estimate_variable_length_bytes(x, data_type.elementType),
    )
    return coalesce(total_bytes, fixed_bytes)
