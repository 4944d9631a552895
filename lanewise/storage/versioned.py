"""Versioned Parquet tables with atomic commits."""

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, struct
from pyspark.sql.types import StructType

from lanewise.functions.times import month_index
from lanewise.session import create_small_dataframe, run_concurrently
from lanewise.storage.location import Location

# Folder count at which an append with a ``compact`` function compacts the table into one folder.
COMPACT_AT = 16
# Appends without ``compact`` merge folders in groups of this size, so each row is rewritten at most once.
JOIN_EVERY = 100

_JOINED = "data-joined"
_CHANGE_FIELDS = ", _deleted boolean, _sequence bigint"


@dataclass(frozen=True)
class Version:
    """Manifest of a table snapshot: its schema, data folders and commit metadata (``notes``)."""

    number: int
    label: str
    schema: str
    folders: list[str]
    notes: dict[str, Any]


class VersionedTable:
    """A Parquet table with atomic commits, so readers always see a consistent snapshot.

    Each write stages rows in a new folder, then commits a manifest in ``versions/`` listing the table's
    folders. An interrupted write leaves an unreferenced folder and does not change the table.

    A write may include a label, such as a batch ID, that acts as an idempotency key. Each label is committed
    only once, which makes jobs safe to restart. Concurrent writers are not supported.
    """

    def __init__(self, location: Location, schema: str):
        self.location = location
        self.schema = schema
        self._versions = location / "versions"

    def version(self, label: str | None = None) -> Version | None:
        """Return the version with this label (the latest by default), or ``None`` if it does not exist."""
        filename = self._versions.last_name(
            f"*.{_validate_label(label)}.json" if label else "*.json"
        )
        return _read_version(self._versions / filename) if filename else None

    def latest_of(self, prefix: str) -> Version | None:
        """Return the latest version whose label starts with ``prefix``."""
        filename = self._versions.last_name(f"*.{_validate_label(prefix)}*.json")
        return _read_version(self._versions / filename) if filename else None

    def before(self, version: Version) -> Version | None:
        """Return the version preceding ``version``."""
        filename = self._versions.last_name(f"{version.number - 1:010d}.*.json")
        return _read_version(self._versions / filename) if filename else None

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return label is not None and self.version(label) is not None

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the latest version, or only the given folders. A table with no commits reads as empty."""
        if folders is None:
            latest_version = self.version()
            folders = latest_version.folders if latest_version else []
        spark = self.location.spark
        if not folders:
            return create_small_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *[(self.location / folder).path for folder in folders]
        )

    def replace(
        self, rows: DataFrame, label: str | None = None, notes: dict | None = None
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        if not self.has(label):
            base_version = self.version()
            self.commit(base_version, self.stage(rows), label, notes)

    def append(
        self,
        rows: DataFrame,
        label: str | None = None,
        notes: dict | None = None,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append ``rows``, periodically calling ``compact`` to reduce all rows to a smaller, equivalent set."""
        if self.has(label):
            return
        if compact is None:
            self.append_staged(self.stage(rows), label, notes)
            return
        base_version = self.version()
        retained_folders = base_version.folders if base_version else []
        if len(retained_folders) >= COMPACT_AT:
            rows = compact(self.read(retained_folders).unionByName(rows))
            retained_folders = []
        self.commit(base_version, retained_folders + self.stage(rows), label, notes)

    def append_staged(
        self,
        staged_folders: Sequence[str],
        label: str | None = None,
        notes: dict | None = None,
    ) -> None:
        """Append previously staged folders to the table."""
        if self.has(label):
            return
        base_version = self.version()
        folders = [*(base_version.folders if base_version else []), *staged_folders]
        unmerged_folders = [
            folder for folder in folders if not folder.startswith(_JOINED)
        ]
        if len(unmerged_folders) >= JOIN_EVERY:
            merged_folder = self.location.fresh(_JOINED)
            self.read(unmerged_folders).write.parquet(merged_folder.path)
            folders = [
                folder for folder in folders if folder not in unmerged_folders
            ] + [merged_folder.name]
        self.commit(base_version, folders, label, notes)

    def stage(self, rows: DataFrame, partition_by: str | None = None) -> list[str]:
        """Write rows without exposing them to readers, and return the folders to pass to :meth:`commit`."""
        folder = self.location.fresh("data")
        if partition_by is None:
            rows.write.parquet(folder.path)
            return [folder.name]
        rows.write.partitionBy(partition_by).parquet(folder.path)
        return [f"{folder.name}/{name}" for name in folder.names(f"{partition_by}=*")]

    def stage_where(
        self, rows: DataFrame, condition: Column
    ) -> tuple[list[str], DataFrame]:
        """Stage rows partitioned by ``condition``, so an expensive input is evaluated only once.

        Returns the folders of the matching rows, and all staged rows read back with all input columns.
        """
        folders = self.stage(
            rows.withColumn("accepted", condition), partition_by="accepted"
        )
        staged_df = VersionedTable(self.location, _schema_ddl(rows)).read(folders)
        return [folder for folder in folders if folder.endswith("=true")], staged_df

    def commit(
        self,
        base_version: Version | None,
        folders: Sequence[str],
        label: str | None = None,
        notes: dict | None = None,
    ) -> Version:
        """Commit ``folders`` as the next version. Fails if another writer has committed since ``base_version``."""
        number = base_version.number + 1 if base_version else 1
        if self._versions.last_name(f"{number:010d}.*"):
            raise RuntimeError(f"Another writer changed {self.location.path} meanwhile")
        version = Version(
            number,
            _validate_label(label or uuid.uuid4().hex),
            self.schema,
            list(folders),
            notes or {},
        )
        self._versions.add_file(
            f"{number:010d}.{version.label}.json", json.dumps(asdict(version))
        )
        return version


class KeyedTable:
    """A merge-on-read table with one row per key that writes only changed rows.

    Writes append to a change log, and reads take the latest change for each key.
    """

    def __init__(self, location: Location, schema: str, keys: Sequence[str]):
        self.keys = list(keys)
        self._columns = StructType.fromDDL(schema).fieldNames()
        self._changes = VersionedTable(location, schema + _CHANGE_FIELDS)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._changes.has(label)

    def notes(self) -> dict[str, Any]:
        """Return the metadata of the latest commit."""
        latest_version = self._changes.version()
        return latest_version.notes if latest_version else {}

    def read(self) -> DataFrame:
        """Read the current rows. Keys are unique within a folder, so a single folder needs no shuffle."""
        latest_version = self._changes.version()
        folders = latest_version.folders if latest_version else []
        changes_df = self._changes.read(folders)
        current_df = (
            self._current(changes_df)
            if len(folders) > 1
            else changes_df.filter(~col("_deleted"))
        )
        return current_df.select(*self._columns)

    def upsert(
        self, rows: DataFrame, label: str | None = None, notes: dict | None = None
    ) -> None:
        """Insert or update ``rows`` by key. The input must have unique keys."""
        self._apply(rows.withColumn("_deleted", lit(False)), label, notes)

    def exchange(
        self,
        old: DataFrame,
        new: DataFrame,
        label: str | None = None,
        notes: dict | None = None,
    ) -> None:
        """Replace the stored rows ``old`` with ``new``: upsert added or changed rows and delete missing keys."""
        row_struct = struct(*self._columns)
        old_df = old.select(*self.keys, row_struct.alias("old"))
        new_df = new.select(*self.keys, row_struct.alias("new"))
        joined_df = old_df.join(new_df, self.keys, "full")
        changes_df = joined_df.filter(~col("old").eqNullSafe(col("new"))).select(
            coalesce("new", "old").alias("row"), isnull("new").alias("_deleted")
        )
        self._apply(changes_df.select("row.*", "_deleted"), label, notes)

    def _apply(
        self, changes_df: DataFrame, label: str | None, notes: dict | None
    ) -> None:
        latest_version = self._changes.version()
        sequence = (
            lit(latest_version.number if latest_version else 0)
            .cast("long")
            .alias("_sequence")
        )
        notes = {**(notes or {}), "_keys": self.keys}
        self._changes.append(
            changes_df.select(*self._columns, "_deleted", sequence),
            label,
            notes,
            self._current,
        )

    def _current(self, changes_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_sequence"))
        )
        return (
            changes_df.withColumn("_age", row_number)
            .filter((col("_age") == 1) & ~col("_deleted"))
            .drop("_age")
        )


class MonthPartitionedTable:
    """A versioned table partitioned by the month of a time column, so updates access only the affected partitions.

    Months are identified by :func:`~lanewise.functions.times.month_index`.
    """

    def __init__(self, location: Location, schema: str, time_column: str):
        self._table = VersionedTable(location, schema)
        self._columns = StructType.fromDDL(schema).fieldNames()
        self.month = month_index(time_column)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._table.has(label)

    def notes(self) -> dict[str, Any]:
        """Return the metadata of the latest commit."""
        latest_version = self._table.version()
        return latest_version.notes if latest_version else {}

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the given month partitions, or all partitions by default."""
        return self._table.read(
            None
            if months is None
            else _split_folders_by_month(self._table.version(), months)[0]
        )

    def replace(
        self,
        months: Collection[int],
        rows: DataFrame,
        label: str,
        notes: dict | None = None,
    ) -> None:
        """Overwrite the given month partitions with ``rows``."""
        if not self.has(label):
            base_version = self._table.version()
            self._table.commit(
                base_version,
                _split_folders_by_month(base_version, months)[1] + self._stage(rows),
                label,
                notes,
            )

    def append(
        self,
        months: Collection[int],
        rows: DataFrame,
        label: str,
        compact: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Append ``rows`` to the given month partitions, compacting those with at least ``COMPACT_AT`` folders."""
        folder_counts = Counter(
            map(
                _parse_partition_month,
                _split_folders_by_month(self._table.version(), months)[0],
            )
        )
        months_to_compact = [
            month for month, count in folder_counts.items() if count >= COMPACT_AT
        ]
        self.replace(
            months_to_compact,
            (
                compact(self.read(months_to_compact).unionByName(rows))
                if months_to_compact
                else rows
            ),
            label,
        )

    def _stage(self, rows: DataFrame) -> list[str]:
        with_month_df = rows.select(*self._columns, self.month.alias("month"))
        return self._table.stage(
            with_month_df.hint("rebalance", "month"), partition_by="month"
        )


@contextmanager
def new_export(location: Location) -> Iterator[Location]:
    """Yield a staging folder for files of any format, and commit it as the export at ``location`` on success."""
    table = VersionedTable(location, schema="")
    base_version = table.version()
    folder = location.fresh("data")
    yield folder
    table.commit(base_version, [folder.name])


def current_folders(location: Location) -> list[Location]:
    """Return the folders of the latest table version, or the single folder of the latest committed export."""
    return [location / folder for folder in _get_latest_version(location).folders]


def save_tables(tables: Mapping[str, DataFrame], location: Location) -> None:
    """Save named tables at ``location`` in one atomic commit, so readers always see a consistent set."""
    store = VersionedTable(location, schema="")
    base_version = store.version()
    staged_folders = run_concurrently(
        location.spark, *[partial(store.stage, df) for df in tables.values()]
    )
    notes = {
        name: {"folders": folders, "schema": _schema_ddl(tables[name])}
        for name, folders in zip(tables, staged_folders)
    }
    store.commit(
        base_version,
        [folder for folders in staged_folders for folder in folders],
        notes=notes,
    )


def load_tables(location: Location) -> dict[str, DataFrame]:
    """Load the tables from the latest :func:`save_tables` commit at ``location``."""
    notes = _get_latest_version(location).notes
    return {
        name: VersionedTable(location, metadata["schema"]).read(metadata["folders"])
        for name, metadata in notes.items()
    }


def save_table(rows: DataFrame, location: Location) -> DataFrame:
    """Save ``rows`` as the latest version of the table at ``location``, and read them back."""
    table = VersionedTable(location, _schema_ddl(rows))
    return table.read(table.commit(table.version(), table.stage(rows)).folders)


def load_table(location: Location) -> DataFrame:
    """Load the current rows of any versioned or keyed table at ``location``."""
    latest_version = _get_latest_version(location)
    if not latest_version.schema:
        raise ValueError(
            f"{location.path} holds an export or several tables; use current_folders or load_tables"
        )
    if "_keys" in latest_version.notes:
        return KeyedTable(
            location,
            latest_version.schema.removesuffix(_CHANGE_FIELDS),
            latest_version.notes["_keys"],
        ).read()
    return VersionedTable(location, latest_version.schema).read(latest_version.folders)


def find_unreferenced_folders(location: Location, keep: int) -> list[Location]:
    """Return the data folders not referenced by the last ``keep`` versions, for cleanup.

    Uncommitted writes also appear unreferenced, so call this only while no job is writing to the table.
    """
    if keep < 1:
        raise ValueError("At least the latest version has to be kept")
    versions = [
        _read_version(location / "versions" / name)
        for name in (location / "versions").names("*.json")[-keep:]
    ]
    if not versions:
        raise FileNotFoundError(f"No versioned table is stored at {location.path}")
    referenced = {folder for version in versions for folder in version.folders}
    partitions = {
        name: (location / name).names("*=*")
        for name in location.names("data-*")
        if name not in referenced
    }
    folders = [
        folder
        for name, parts in partitions.items()
        for folder in [f"{name}/{p}" for p in parts] or [name]
    ]
    return [location / folder for folder in folders if folder not in referenced]


def _get_latest_version(location: Location) -> Version:
    latest_version = VersionedTable(location, schema="").version()
    if latest_version is None:
        raise FileNotFoundError(f"Nothing complete is stored at {location.path}")
    return latest_version


def _parse_partition_month(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _split_folders_by_month(
    version: Version | None, months: Collection[int]
) -> tuple[list[str], list[str]]:
    """Split a version's partition folders into those in ``months`` and the rest."""
    matching, remaining = [], []
    for folder in version.folders if version else []:
        (matching if _parse_partition_month(folder) in months else remaining).append(
            folder
        )
    return matching, remaining


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{column}` {dtype}" for column, dtype in rows.dtypes)


def _read_version(manifest_file: Location) -> Version:
    return Version(**json.loads(manifest_file.read_text()))


def _validate_label(label: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
        raise ValueError(
            f"A label may hold only letters, digits, '-' and '_': {label!r}"
        )
    return label
