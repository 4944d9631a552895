"""Store reports and deliver them to their targets. Publishing can be resumed after any failure."""

import logging
from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull

from lanewise.session import run_concurrently
from lanewise.sinks.files import (
    DOCUMENT_SIZE,
    read_documents,
    pack_documents_from_shards,
    write_documents,
    write_shards,
)
from lanewise.sinks.targets import ACK_SCHEMA, Target, correction_name
from lanewise.storage.location import Location
from lanewise.storage.versioned import VersionedTable

log = logging.getLogger(__name__)


class PublicationError(RuntimeError):
    """Raised when an edition is not fully delivered. ``failures`` maps each failed target's name to the reason."""

    def __init__(self, edition: str, failures: dict[str, str]):
        reasons = "; ".join(
            f"target {name!r} {reason}" for name, reason in failures.items()
        )
        super().__init__(f"Edition {edition} is not fully delivered: {reasons}")
        self.failures = failures


class ReleaseStore:
    """Stores the named releases (editions) of a report, each as both a table and JSON arrays of records.

    Arrays stored only for delivery can be ``compressed``. Targets receive plain JSON either way.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        document_size: int | None = DOCUMENT_SIZE,
        compressed: bool = False,
    ):
        self.location = location
        self._table = VersionedTable(location / "editions", schema)
        self._document_size = document_size
        self._compressed = compressed

    def issue(
        self, edition: str, report: DataFrame, source_version: str | None = None
    ) -> None:
        """Compute and store ``report``. If the edition already exists, store it as a correction.

        ``source_version`` identifies the state of the input data that the report is built from.
        """
        previous = self._table.version(edition)
        base_version = self._table.version()
        observation = Observation()
        shards_dir = self._table.location.fresh("data")
        write_shards(
            report.observe(observation, count("*").alias("rows")),
            shards_dir,
            self._document_size,
        )
        folders = [shards_dir.name]
        row_count = observation.get["rows"]
        json_dir = (self.location / "documents").fresh(edition)
        documents = pack_documents_from_shards(
            self._table.read(folders), row_count, self._document_size
        )
        write_documents(documents, json_dir, compressed=self._compressed)
        corrections = previous.notes["corrections"] + 1 if previous else 0
        metadata = {
            "rows": row_count,
            "documents": json_dir.name,
            "source": source_version,
            "corrections": corrections,
        }
        self._table.commit(
            base_version, folders, edition, {**metadata, "compressed": self._compressed}
        )

    def is_issued(self, edition: str, source_version: str | None) -> bool:
        """Return whether the edition exists and was built from ``source_version``."""
        version = self._table.version(edition)
        return version is not None and version.notes["source"] == source_version

    def delivered_as(self, edition: str) -> str:
        """Return the name under which the latest version of an edition is delivered."""
        return correction_name(
            edition, self._table.version(edition).notes["corrections"]
        )

    def size(self, edition: str) -> int | None:
        """Return the row count of an edition, or ``None`` if it does not exist."""
        version = self._table.version(edition)
        return version.notes["rows"] if version else None

    def read(self, edition: str) -> DataFrame:
        """Read the rows of an edition."""
        return self._table.read(self._table.version(edition).folders)

    def documents(self, edition: str) -> DataFrame:
        """Read the documents of an edition, keeping each within a single partition."""
        metadata = self._table.version(edition).notes
        documents = read_documents(self.location / "documents" / metadata["documents"])
        return (
            documents
            if metadata.get("compressed")
            else documents.repartition("document_id")
        )


class Publisher:
    """Delivers the editions of a report and records each target's acknowledgements.

    An edition is computed once. Republishing it sends only the stored documents that a target has not yet
    accepted.
    """

    def __init__(self, editions: ReleaseStore, targets: Sequence[Target]):
        if len({target.name for target in targets}) < len(targets):
            raise ValueError(
                "Targets need different names, as their receipts are kept by name"
            )
        self.editions = editions
        self._targets = targets

    def publish(
        self, edition: str, report: DataFrame, source_version: str | None = None
    ) -> int:
        """Store ``report`` unless the edition exists for ``source_version``, deliver it, and return its row count.

        Every target is attempted even if others fail. :class:`PublicationError` then lists the failed targets.
        """
        if not self.editions.is_issued(edition, source_version):
            self.editions.issue(edition, report, source_version)
        tasks = [partial(self._deliver, edition, target) for target in self._targets]
        reasons = run_concurrently(self.editions.location.spark, *tasks)
        failures = {
            target.name: reason
            for target, reason in zip(self._targets, reasons)
            if reason
        }
        if failures:
            raise PublicationError(edition, failures)
        return self.editions.size(edition)

    def receipts(self, edition: str, target_name: str) -> VersionedTable:
        """Return the table of a target's acknowledgements for the latest version of an edition."""
        published_name = self.editions.delivered_as(edition)
        return VersionedTable(
            self.editions.location / "receipts" / published_name / target_name,
            ACK_SCHEMA,
        )

    def _deliver(self, edition: str, target: Target) -> str | None:
        """Send pending documents to the target. Return the failure reason, or ``None`` on success."""
        ack_table = self.receipts(edition, target.name)
        previous = ack_table.version()
        if previous and not previous.notes["rejected"]:
            return None
        pending = self.editions.documents(edition)
        if previous:
            accepted = ack_table.read().filter(isnull("error"))
            pending = pending.join(accepted, "document_id", "left_anti").repartition(
                "document_id"
            )
        observation = Observation()
        metrics = count("error").alias("rejected"), F.min("error").alias("example")
        try:
            acks = target.deliver(self.editions.delivered_as(edition), pending)
            folders = ack_table.stage(acks.observe(observation, *metrics))
        except (Py4JJavaError, PySparkException) as error:
            log.exception("Delivery of %s to %s broke off", edition, target.name)
            return f"could not be reached: {' '.join(str(error).splitlines()[:2])}"
        metadata = observation.get
        ack_table.commit(
            previous, (previous.folders if previous else []) + folders, notes=metadata
        )
        if metadata["rejected"]:
            return f"rejected {metadata['rejected']} documents: {metadata['example']}"
        log.info("Delivered %s to %s", edition, target.name)
        return None
