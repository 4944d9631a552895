"""JDBC access to a delivery history stored in a relational database."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from lanewise.schemas import DELIVERY_SCHEMA, DELIVERY_COLUMNS

_MAX_WRITE_ATTEMPTS = 3


def validate_table_name(table: str) -> str:
    """Return ``table`` if it is safe to interpolate into SQL, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z]\w*", table, re.ASCII):
        raise ValueError(f"Not a plain table name: {table!r}")
    return table


class HistoryDatabase:
    """A database table of the eleven delivery columns, read and written over parallel ``connections``.

    Deliveries have no key to partition reads on, so the table has an extra ``shard`` column holding the ID of the
    partition that wrote each row. A ``load_number`` column identifies the latest load, so that a restarted job
    does not apply it twice. A table without these columns is read over one connection until it is replaced.

    Replacing the table requires transactional DDL (drop and rename), as in PostgreSQL or Derby.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str = "delivery_history",
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self._spark = spark
        self._url = url
        self._table = validate_table_name(table)
        self._properties = dict(properties or {})
        self._connections = connections

    def exists(self) -> bool:
        """Return whether the table exists."""
        with self._connect() as connection:
            return self._is_listed(connection)

    def load_number(self) -> int | None:
        """Return the load number of the table's current contents, or ``None`` if there is none."""
        df = self._reader().load()
        row = df.select("load_number").first() if "load_number" in df.columns else None
        return row.load_number if row else None

    def read(self, columns: Sequence[str] = DELIVERY_COLUMNS) -> DataFrame:
        """Read ``columns`` from the whole table, using the types declared in the delivery schema."""
        reader = self._reader().option("customSchema", DELIVERY_SCHEMA)
        if "shard" in reader.load().columns:
            shards = self._connections
            reader = reader.options(
                partitionColumn="shard",
                lowerBound=0,
                upperBound=shards,
                numPartitions=shards,
            )
        return reader.load().select(*columns)

    def replace(self, deliveries: DataFrame, load_number: int = 0) -> None:
        """Write to a staging table, verify its row count, then atomically swap it in for the current table.

        A task that fails just after committing is retried and writes duplicate rows. The row count check detects
        this, and the write is retried with a new staging table.
        """
        df = deliveries.coalesce(self._connections).select(
            *DELIVERY_COLUMNS,
            spark_partition_id().alias("shard"),
            lit(load_number).cast("long").alias("load_number"),
        )
        expected_count = deliveries.count()
        for _ in range(_MAX_WRITE_ATTEMPTS):
            staging = f"{self._table}_{uuid.uuid4().hex[:12]}"
            df.write.option("batchsize", 5_000).jdbc(
                self._url, staging, properties=self._properties
            )
            if self._adopt(staging, expected_count):
                return
        raise RuntimeError(
            f"No write gave exactly {expected_count} rows; {self._table} is unchanged"
        )

    def _adopt(self, staging: str, expected_count: int) -> bool:
        """Promote the staging table if its row count matches, otherwise drop it. Return whether it was promoted."""
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if self._url.startswith("jdbc:derby")
            else "ALTER TABLE {} RENAME TO {}"
        )
        with self._connect() as connection:
            if connection.getMetaData().dataDefinitionCausesTransactionCommit():
                raise RuntimeError(
                    f"This database cannot exchange {self._table} for {staging} in one step"
                )
            statement = connection.createStatement()
            count_matches = self._count(statement, staging) == expected_count
            if count_matches and self._is_listed(connection):
                statement.execute(f"DROP TABLE {self._table}")
            statement.execute(
                rename_sql.format(staging, self._table)
                if count_matches
                else f"DROP TABLE {staging}"
            )
            connection.commit()
        return count_matches

    def _reader(self):
        # Disable predicate pushdown, since databases have their own string comparison rules (e.g. space padding).
        options = {
            **self._properties,
            "url": self._url,
            "dbtable": self._table,
            "pushDownPredicate": "false",
        }
        return (
            self._spark.read.format("jdbc").options(fetchsize=5_000).options(**options)
        )

    def _is_listed(self, connection) -> bool:
        tables = connection.getMetaData().getTables(
            None, connection.getSchema(), None, None
        )
        try:
            while tables.next():
                if tables.getString("TABLE_NAME").lower() == self._table.lower():
                    return True
            return False
        finally:
            tables.close()

    @staticmethod
    def _count(statement, table: str) -> int:
        result = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
        try:
            result.next()
            return result.getLong(1)
        finally:
            result.close()

    @contextmanager
    def _connect(self) -> Iterator:
        """Yield a connection with autocommit disabled. Uncommitted changes are rolled back on exit."""
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()
