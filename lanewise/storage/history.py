"""Versioned storage for the typed delivery history, partitioned by receipt month."""

from collections.abc import Iterable
from contextlib import nullcontext
from datetime import datetime
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from lanewise.functions.times import format_time, format_year_month
from lanewise.operators.prepare import parse_times
from lanewise.operators.retention import ReceiptStats
from lanewise.operators.screening import find_invalid_deliveries, is_invalid_delivery
from lanewise.periods import Period
from lanewise.schemas import TYPED_DELIVERY_SCHEMA, TYPED_DELIVERY_COLUMNS
from lanewise.session import reading_at_most
from lanewise.storage.location import Location
from lanewise.storage.versioned import Version, VersionedTable

UNKNOWN_MONTH = "unknown"
SEED_LOAD_ID = "seed"

# Invalid rows are also written to this partition, which is then moved to the quarantine table.
_QUARANTINE_PARTITION = "faulty"

# Deliveries are much larger during a sort than in Parquet. Limit seed input per task so the sort fits in memory.
_SEED_BYTES_PER_TASK = 16 << 20


def receipt_month(default: str | None = UNKNOWN_MONTH) -> Column:
    """Return a typed delivery's month partition value, or ``default`` if its receipt date is null."""
    return coalesce(format_year_month("date_receipt"), lit(default)).alias(
        "receipt_month"
    )


class HistoryStore:
    """Typed deliveries under ``<state>/history``, partitioned by load and receipt month.

    Each file is sorted by receipt time, and each version records receipt stats per partition. A revision uses
    these stats to keep or drop whole partitions without scanning them, and rewrites only those that partially
    overlap the dropped period. Advancing the window by a week writes one week and part of one month, regardless
    of the length of the history.

    ``seed`` is an external history with string timestamps. Reads fall back to it until the first revision
    imports it. Each row's ``load_id`` is the label of the revision that added it. Invalid rows are copied to the
    quarantine table once, on ingestion.
    """

    def __init__(self, state: Location, seed: DataFrame | None = None):
        location = state / "history"
        self.spark = location.spark
        self._faults = VersionedTable(
            location / "quarantine", f"{TYPED_DELIVERY_SCHEMA}, load_id string"
        )
        self._table = VersionedTable(
            location / "deliveries", f"{TYPED_DELIVERY_SCHEMA}, load_id string"
        )
        self._seed_text = seed

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._table.version() is not None

    def outcome(self, label: str) -> dict[str, Any] | None:
        """Return the outcome metadata of the given revision, or ``None`` if it was never committed."""
        version = self._table.version(label)
        return version.notes["outcome"] if version else None

    def latest_label(self, prefix: str = "") -> str | None:
        """Return the most recent revision label that starts with ``prefix``."""
        version = self._table.latest_of(prefix) if prefix else self._table.version()
        return version.label if version else None

    def extent(self, label: str | None = None) -> ReceiptStats:
        """Return the receipt stats of the version with this label, defaulting to the latest."""
        version = self._version(label)
        return (
            ReceiptStats.spanning(_get_partition_stats(version).values())
            if version
            else self._seed_extent
        )

    def read(
        self, receipt_period: Period | None = None, label: str | None = None
    ) -> DataFrame:
        """Read the version with this label (default: latest), pruning partitions by ``receipt_period`` if given."""
        version = self._version(label)
        if receipt_period is None:
            return self._table.read(version.folders) if version else self._seed
        paths = [
            path
            for path, stats in _get_partition_stats(version).items()
            if _overlaps_period(stats, receipt_period)
        ]
        return (self._table.read(paths) if version else self._seed).filter(
            receipt_period.holds("date_receipt")
        )

    def quarantined(self) -> DataFrame:
        """Return every invalid row ever ingested with its ``reason``, including rows no longer in the history."""
        return find_invalid_deliveries(
            self._faults.read(_get_quarantine_folders(self._table.version()))
        )

    def difference(self, from_label: str, to_label: str) -> tuple[DataFrame, DataFrame]:
        """Return the rows added and the rows removed between two revisions.

        For consecutive revisions these are exactly the inserted and deleted rows. Across multiple revisions or a
        rollback, rows that were only rewritten appear in both results.
        """
        from_version = self._version(from_label)
        to_version = self._version(to_label)
        old_paths = set(from_version.folders)
        new_paths = set(to_version.folders)
        added_df = self._table.read(sorted(new_paths - old_paths))
        removed_df = self._table.read(sorted(old_paths - new_paths))
        if to_version.number == from_version.number + 1 and (
            dropped_period := _get_dropped_period(to_version)
        ):
            added_df = added_df.filter(col("load_id") == to_label)
            removed_df = removed_df.filter(
                dropped_period.holds("date_receipt") | isnull("date_receipt")
            )
        return added_df, removed_df

    def revise(
        self,
        label: str,
        *,
        add: DataFrame | None = None,
        add_extent: ReceiptStats | None = None,
        drop: Period | None = None,
        drop_undated: bool = False,
        outcome: dict[str, Any] | None = None,
    ) -> None:
        """Delete stored rows received in the ``drop`` period and append the typed deliveries in ``add``.

        The operation is atomic and idempotent per label. Pass precomputed stats for ``add`` as ``add_extent`` to
        avoid reading back the written data.
        """
        if self._table.has(label):
            return
        base = self._table.version()
        unchanged_stats, rewrite_paths = _classify_partitions(
            _get_partition_stats(base), drop, drop_undated
        )
        existing_df = self._table.read(rewrite_paths) if base else self._seed
        if drop:
            existing_df = existing_df.filter(~drop.holds("date_receipt"))
        df = _route_to_partitions(
            existing_df,
            receipt_month(None if drop_undated else UNKNOWN_MONTH),
            arriving=not base,
        )
        if add is not None:
            df = df.unionByName(
                _route_to_partitions(
                    _with_load_id(add, label), receipt_month(), arriving=True
                )
            )
        # Stats for the dropped period's boundary months aren't known in advance, so collect them during the write.
        boundary_months = _get_boundary_months(drop)
        observation = Observation()
        if boundary_months:
            df = df.observe(observation, *map(_month_stats_expr, boundary_months))

        # Each task sorts and writes its own rows. Avoiding a shuffle keeps a skewed month from overloading one task.
        with (
            nullcontext()
            if base
            else reading_at_most(df.sparkSession, _SEED_BYTES_PER_TASK)
        ):
            staged_paths = self._table.stage(
                df.sortWithinPartitions("receipt_month", "date_receipt"),
                "receipt_month",
            )
        quarantine_paths = [
            path
            for path in staged_paths
            if _parse_partition_month(path) == _QUARANTINE_PARTITION
        ]
        for path in quarantine_paths:
            (self._table.location / path).move_to(self._faults.location / path)
        known_stats = {}
        if add_extent and add_extent.parts:
            seed_stats, _ = _classify_partitions(
                {} if base else _merge_stats_by_month(self._seed_extent.parts),
                drop,
                drop_undated,
            )
            known_stats = _merge_stats_by_month(
                [*seed_stats.values(), *add_extent.parts]
            )
        if any(
            _parse_partition_month(path) in boundary_months for path in staged_paths
        ):
            known_stats |= {
                month: ReceiptStats.from_json(values)
                for month, values in observation.get.items()
            }
        staged_stats = self._measure(
            [path for path in staged_paths if path not in quarantine_paths], known_stats
        )
        serialized_stats = {
            path: stats.to_json()
            for path, stats in (unchanged_stats | staged_stats).items()
        }
        metadata = {
            "extents": serialized_stats,
            "quarantine": _get_quarantine_folders(base) + quarantine_paths,
            "outcome": outcome or {},
        }
        dropped_bounds = drop and [
            bound and bound.isoformat() for bound in (drop.start, drop.end)
        ]
        self._table.commit(
            base, list(serialized_stats), label, {**metadata, "dropped": dropped_bounds}
        )

    def take_in_seed(self) -> None:
        """Import the seed unchanged, unless the store already has a committed version."""
        if not self.exists():
            self.revise(SEED_LOAD_ID)

    def undo(self, label: str) -> bool:
        """Roll back a revision and return whether it has been rolled back, by this call or an earlier one.

        No data is rewritten. Only the latest revision can be rolled back, and only if it is not the first.
        """
        latest = self._table.version()
        undo_label = f"undo-{label}"
        if latest.label == label and (previous := self._table.before(latest)):
            self._table.commit(
                latest,
                previous.folders,
                undo_label,
                {**previous.notes, "outcome": {}, "dropped": None},
            )
        return self._table.has(undo_label)

    @cached_property
    def _seed_extent(self) -> ReceiptStats:
        return (
            ReceiptStats()
            if self._seed_text is None
            else ReceiptStats.of_text(self._seed_text)
        )

    @cached_property
    def _seed(self) -> DataFrame:
        return (
            self._table.read([])
            if self._seed_text is None
            else _with_load_id(parse_times(self._seed_text), SEED_LOAD_ID)
        )

    def _version(self, label: str | None) -> Version | None:
        version = self._table.version(label)
        if label and version is None:
            raise KeyError(f"The history has no revision {label!r}")
        return version

    def _measure(
        self, paths: list[str], known_stats: dict[str, ReceiptStats]
    ) -> dict[str, ReceiptStats]:
        """Return stats for partitions of distinct months, scanning only the months missing from ``known_stats``."""
        if paths_to_scan := [
            path for path in paths if _parse_partition_month(path) not in known_stats
        ]:
            known_stats = known_stats | _merge_stats_by_month(
                ReceiptStats.of(self._table.read(paths_to_scan)).parts
            )
        return {path: known_stats[_parse_partition_month(path)] for path in paths}


def _route_to_partitions(
    deliveries: DataFrame, month: Column, arriving: bool
) -> DataFrame:
    """Emit each row once per target partition: its month if not null, and quarantine if it is new and invalid."""
    partitions = when(
        lit(arriving) & is_invalid_delivery(), array(month, lit(_QUARANTINE_PARTITION))
    ).otherwise(array(month))
    return deliveries.withColumn("receipt_month", explode(partitions)).filter(
        isnotnull("receipt_month")
    )


def _parse_partition_month(path: str) -> str:
    return path.rpartition("=")[2]


def _format_month(timestamp: datetime | None) -> str:
    return timestamp.isoformat()[: len("yyyy-MM")] if timestamp else UNKNOWN_MONTH


def _merge_stats_by_month(
    partial_stats: Iterable[ReceiptStats],
) -> dict[str, ReceiptStats]:
    """Merge receipt stats by month. Each input must fall within a single month."""
    stats_by_month: dict[str, list[ReceiptStats]] = {}
    for stats in partial_stats:
        stats_by_month.setdefault(_format_month(stats.first), []).append(stats)
    return {
        month: ReceiptStats.spanning(month_stats)
        for month, month_stats in stats_by_month.items()
    }


def _get_boundary_months(period: Period | None) -> list[str]:
    return (
        sorted({_format_month(bound) for bound in (period.start, period.end) if bound})
        if period
        else []
    )


def _month_stats_expr(month: str) -> Column:
    """Build an aggregate of the count and formatted min and max receipt timestamps for a month partition."""
    receipt_time = when(col("receipt_month") == month, col("date_receipt"))
    return struct(
        count(receipt_time),
        format_time(F.min(receipt_time)),
        format_time(F.max(receipt_time)),
    ).alias(month)


def _get_dropped_period(version: Version) -> Period | None:
    bounds = version.notes.get("dropped")
    return (
        Period(*[bound and datetime.fromisoformat(bound) for bound in bounds])
        if bounds
        else None
    )


def _with_load_id(deliveries: DataFrame, label: str) -> DataFrame:
    return deliveries.select(*TYPED_DELIVERY_COLUMNS, lit(label).alias("load_id"))


def _get_partition_stats(version: Version | None) -> dict[str, ReceiptStats]:
    serialized_stats = version.notes["extents"] if version else {}
    return {
        path: ReceiptStats.from_json(values)
        for path, values in serialized_stats.items()
    }


def _classify_partitions(
    partition_stats: dict[str, ReceiptStats], drop: Period | None, drop_undated: bool
) -> tuple[dict[str, ReceiptStats], list[str]]:
    """Return the stats of unchanged partitions and the paths to rewrite. All other partitions are dropped."""
    unchanged_stats, rewrite_paths = {}, []
    for path, stats in partition_stats.items():
        if drop and _overlaps_period(stats, drop):
            if not drop.covers(stats.first, stats.last):
                rewrite_paths.append(path)
        elif stats.first or not drop_undated:
            unchanged_stats[path] = stats
    return unchanged_stats, rewrite_paths


def _get_quarantine_folders(version: Version | None) -> list[str]:
    return version.notes["quarantine"] if version else []


def _overlaps_period(stats: ReceiptStats, period: Period) -> bool:
    return stats.first is not None and period.overlaps(stats.first, stats.last)
