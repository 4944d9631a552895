"""SparkSession setup and session-level utilities."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# None of these settings affect results, so the jobs can run in any session.
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A weekly run or a streaming micro-batch has more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``cores`` local threads, or on the ``spark-submit`` master if omitted."""
    builder = SparkSession.builder.appName("lanewise").config(map=_DEFAULT_SPARK_CONF)
    if cores:
        builder = (
            builder.master(f"local[{cores}]")
            .config("spark.sql.shuffle.partitions", cores)
            .config("spark.sql.files.openCostInBytes", "1m")
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as ``10m`` in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)i?b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


@contextmanager
def reading_at_most(spark: SparkSession, bytes_per_task: int) -> Iterator[None]:
    """Temporarily cap the partition size of file scans at ``bytes_per_task``."""
    key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(key)
    spark.conf.set(key, min(get_conf_bytes(spark, key), bytes_per_task))
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def create_small_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[Mapping[str, Any]] = ()
) -> DataFrame:
    """Create a small DataFrame from dictionaries, using Arrow to avoid Python worker overhead."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions run to completion even if one fails; the first failure is then re-raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
