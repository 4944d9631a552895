"""Delivery history stored in a SQLite file, with no database server required.

Executors open the file directly, so it must be on a shared mount that supports file locking. SQLite allows only
one writer at a time, so use the Parquet store for histories with billions of rows.
"""

import sqlite3
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise.schemas import DELIVERY_SCHEMA, DELIVERY_COLUMNS, RECORD_COLUMNS
from lanewise.sources.database import validate_table_name
from lanewise.storage.location import Location

_ROWS_PER_READ = 10_000
_LOCK_WAIT_SECONDS = 3_600

# Externally created tables use the published name for the channel column.
_PUBLISHED_CHANNEL = "IsFromSupplier"


class SqliteHistory:
    """A table with the eleven delivery columns, read by rowid range and written over multiple ``connections``.

    A metadata table, ``<table>_load``, stores the load number of the current data.
    """

    def __init__(
        self, file: Location, table: str = "delivery_history", connections: int = 8
    ):
        if urlparse(file.path).scheme not in ("", "file"):
            raise ValueError(
                f"SQLite cannot open {file.path}; give a mounted path or the JDBC URL of a database"
            )
        self._spark = file.spark
        self._path = Path(file.path.removeprefix("file:")).absolute()
        self._table = validate_table_name(table)
        self._connections = connections
        # Tasks capture this function instead of self, so executors don't need this package installed. mode=rw
        # never creates the file, so a task without the shared mount fails instead of writing somewhere else.
        self._connect = partial(
            sqlite3.connect,
            f"{self._path.as_uri()}?mode=rw",
            uri=True,
            timeout=_LOCK_WAIT_SECONDS,
            autocommit=True,
        )

    def exists(self) -> bool:
        """Return whether the table exists."""
        return bool(self._columns_of(self._table))

    def load_number(self) -> int | None:
        """Return the load number recorded by the last :meth:`replace`, or ``None`` if there is none."""
        if not self._columns_of(f"{self._table}_load"):
            return None
        with closing(self._connect()) as conn:
            return conn.execute(f"SELECT number FROM {self._table}_load").fetchone()[0]

    def read(self, columns: Sequence[str] = DELIVERY_COLUMNS) -> DataFrame:
        """Read all rows with the declared schema. Evaluating the result fails if the table has since been replaced."""
        spark_schema = StructType(
            [StructType.fromDDL(DELIVERY_SCHEMA)[column] for column in columns]
        )
        stored_columns = dict(zip(DELIVERY_COLUMNS, self._stored_columns().items()))
        select_list = ", ".join(
            "CAST({} AS {})".format(*stored_columns[column]) for column in columns
        )
        connect = self._connect
        table = self._table
        arrow_schema = to_arrow_schema(spark_schema)
        batch_size = _ROWS_PER_READ
        # The DDL includes the unique name of the original staging table, so it changes on every replacement.
        ddl_query = (
            f"SELECT sql FROM sqlite_master WHERE name = '{table}' COLLATE NOCASE"
        )
        with self._transaction("DEFERRED") as conn:
            expected_ddl = conn.execute(ddl_query).fetchone()
            (min_rowid,) = conn.execute(f"SELECT min(rowid) FROM {table}").fetchone()
            (max_rowid,) = conn.execute(f"SELECT max(rowid) FROM {table}").fetchone()

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query = f"SELECT {select_list} FROM {table} WHERE rowid >= ? AND rowid < ?"
            with closing(connect()) as conn:
                for start in (
                    start for batch in batches for start in batch["id"].to_pylist()
                ):
                    rows = conn.execute(query, (start, start + batch_size)).fetchall()
                    if conn.execute(ddl_query).fetchone() != expected_ddl:
                        raise RuntimeError(
                            f"{table} was replaced while it was being read"
                        )
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            list(zip(*rows)), schema=arrow_schema
                        )

        batch_starts = (
            self._spark.range(0)
            if min_rowid is None
            else self._spark.range(min_rowid, max_rowid + 1, batch_size)
        )
        return batch_starts.mapInArrow(read_partition, spark_schema)

    def replace(self, deliveries: DataFrame, load_number: int = 0) -> None:
        """Write to a staging table, then atomically swap it in for the existing table."""
        self._path.parent.mkdir(parents=True, exist_ok=True)
        self._path.touch()
        table = self._table
        staging_table = f"{self._table}_{uuid.uuid4().hex[:12]}"
        column_defs = ", ".join(
            f"{name} {sql_type}" for name, sql_type in self._stored_columns().items()
        )
        with self._transaction() as conn:
            conn.execute(
                f"CREATE TABLE {staging_table} ({column_defs} /* {staging_table} */)"
            )
            conn.execute(
                f"CREATE TABLE {staging_table}_parts (attempt TEXT, first INTEGER, last INTEGER)"
            )
        try:
            successful_attempts = self._fill(
                staging_table, deliveries.select(*DELIVERY_COLUMNS)
            )
            with self._transaction() as conn:
                ranges = conn.execute(
                    f"SELECT attempt, first, last FROM {staging_table}_parts"
                )
                orphaned_ranges = [
                    (first, last)
                    for attempt_id, first, last in ranges
                    if attempt_id not in successful_attempts
                ]
                conn.executemany(
                    f"DELETE FROM {staging_table} WHERE rowid BETWEEN ? AND ?",
                    orphaned_ranges,
                )
                conn.execute(f"DROP TABLE IF EXISTS {table}")
                conn.execute(f"ALTER TABLE {staging_table} RENAME TO {table}")
                conn.execute(f"DROP TABLE IF EXISTS {table}_load")
                conn.execute(
                    f"CREATE TABLE {table}_load AS SELECT {int(load_number)} AS number"
                )
        finally:
            with self._transaction() as conn:
                conn.execute(f"DROP TABLE IF EXISTS {staging_table}")
                conn.execute(f"DROP TABLE {staging_table}_parts")

    def _fill(self, staging_table: str, deliveries: DataFrame) -> set[str]:
        """Insert rows from the executors and return the IDs of the successful task attempts.

        Spark retries tasks that fail partway, so each attempt records the rowid ranges it wrote. Each batch is
        buffered in an in-memory temp table first, so the write lock is held only for the final copy.
        """
        connect = self._connect

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            attempt_id = uuid.uuid4().hex
            with closing(connect()) as conn:
                conn.execute("PRAGMA temp_store = MEMORY")
                conn.execute(
                    f"CREATE TEMP TABLE batch AS SELECT * FROM {staging_table} LIMIT 0"
                )
                for batch in batches:
                    rows = zip(
                        *[
                            column.to_numpy(zero_copy_only=False).tolist()
                            for column in batch.columns
                        ]
                    )
                    conn.execute("BEGIN")
                    conn.executemany(
                        f"INSERT INTO temp.batch VALUES ({', '.join('?' * batch.num_columns)})",
                        rows,
                    )
                    conn.execute("COMMIT")
                    conn.execute("BEGIN IMMEDIATE")
                    last_rowid = conn.execute(
                        f"INSERT INTO {staging_table} SELECT * FROM temp.batch"
                    ).lastrowid
                    attempt_range = (
                        attempt_id,
                        last_rowid - batch.num_rows + 1,
                        last_rowid,
                    )
                    conn.execute(
                        f"INSERT INTO {staging_table}_parts VALUES (?, ?, ?)",
                        attempt_range,
                    )
                    conn.execute("COMMIT")
                    conn.execute("DELETE FROM temp.batch")
            yield pa.RecordBatch.from_pydict({"attempt": [attempt_id]})

        attempts = deliveries.coalesce(self._connections).mapInArrow(
            write_partition, "attempt string"
        )
        return {row.attempt for row in attempts.collect()}

    def _stored_columns(self) -> dict[str, str]:
        """Return the SQLite names and types of the delivery columns."""
        uses_published_name = _PUBLISHED_CHANNEL in self._columns_of(self._table)
        return {
            **dict.fromkeys(RECORD_COLUMNS, "TEXT"),
            _PUBLISHED_CHANNEL if uses_published_name else "is_from_supplier": "INT",
        }

    def _columns_of(self, table: str) -> list[str]:
        if not self._path.exists():
            return []
        with closing(self._connect()) as conn:
            return [
                name
                for (name,) in conn.execute(
                    "SELECT name FROM pragma_table_info(?)", (table,)
                )
            ]

    @contextmanager
    def _transaction(
        self, lock_mode: str = "IMMEDIATE"
    ) -> Iterator[sqlite3.Connection]:
        """Yield a connection in a transaction that commits on success and rolls back on error."""
        with closing(self._connect()) as conn:
            # Some SQLite builds enable secure_delete by default, which overwrites every page of a dropped table.
            conn.execute("PRAGMA secure_delete = OFF")
            conn.execute(f"BEGIN {lock_mode}")
            yield conn
            conn.execute("COMMIT")
