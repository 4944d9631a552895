"""Delivery targets for published reports."""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lanewise.endpoint import Endpoint, EndpointError, RequestRejectedError
from lanewise.sinks.files import (
    list_document_ids,
    parse_document_records,
    read_documents,
    write_documents,
)
from lanewise.storage.location import Location

# A target's acknowledgement of a document. A null ``error`` means the document was accepted.
ACK_SCHEMA = "document_id string, error string"


def correction_name(edition: str, correction_number: int) -> str:
    """Return an edition's published name for a correction number. A correction replaces the whole edition."""
    return (
        f"{edition}/correction-{correction_number:04d}"
        if correction_number
        else edition
    )


class Target(Protocol):
    """A consumer of report documents."""

    name: str

    def deliver(self, edition: str, documents: DataFrame) -> DataFrame:
        """Send an edition's ``documents``, each within a single partition, and return their acknowledgements."""


@dataclass(frozen=True)
class FolderTarget:
    """A consumer that reads ``.json`` files from ``<location>/<edition>/`` or its latest ``correction-*`` folder."""

    name: str
    location: Location

    def deliver(self, edition: str, documents: DataFrame) -> DataFrame:
        """See :class:`Target`. Documents already written by an interrupted delivery are skipped."""
        folder = self.location / edition
        if folder.exists():
            documents = documents.join(
                list_document_ids(folder), "document_id", "left_anti"
            ).repartition("document_id")
        write_documents(documents, folder)
        return _build_acks(list_document_ids(folder), error=None)

    def holdings(self, edition: str) -> DataFrame:
        """Read an edition's current documents, using the latest correction if there is one."""
        folder = self.location / edition
        correction = folder.last_name("correction-*")
        return read_documents(folder / correction if correction else folder)


@dataclass(frozen=True)
class HttpTarget:
    """A consumer that receives documents by HTTP POST from executors, over at most ``connections`` connections.

    A retried task may resend documents, so each request has an ``Idempotency-Key`` header that the consumer can
    deduplicate on. A task that finds the consumer unavailable skips its remaining documents.
    Each task buffers one request body in memory so that the request can be retried.
    """

    name: str
    endpoint: Endpoint
    connections: int = 8

    def deliver(self, edition: str, documents: DataFrame) -> DataFrame:
        """See :class:`Target`. Documents are sent lazily, when the returned DataFrame is evaluated."""
        endpoint = self.endpoint
        schema = pa.schema([("document_id", pa.string()), ("error", pa.string())])

        def post_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            outage_error = None
            lines = chain.from_iterable(
                zip(*batch.to_pydict().values()) for batch in batches
            )
            for document_id, document_lines in groupby(lines, key=itemgetter(0)):
                error = outage_error
                try:
                    if outage_error is None:
                        body = "".join(line for _, line in document_lines)
                        digest = hashlib.sha256(body.encode()).hexdigest()
                        endpoint.post(
                            body,
                            {"Idempotency-Key": f"{edition}-{document_id}-{digest}"},
                        )
                except RequestRejectedError as exc:
                    error = str(exc)
                except EndpointError as exc:
                    error = outage_error = str(exc)
                yield pa.RecordBatch.from_pylist(
                    [{"document_id": document_id, "error": error}], schema
                )

        partitioned = documents.select("document_id", "line").repartition(
            self.connections, "document_id"
        )
        return partitioned.sortWithinPartitions("document_id", "line").mapInArrow(
            post_documents, ACK_SCHEMA
        )


@dataclass(frozen=True)
class OfflineTarget:
    """A placeholder for a consumer known to be down. Its documents stay pending until a later run delivers them."""

    name: str

    def deliver(self, edition: str, documents: DataFrame) -> DataFrame:
        """See :class:`Target`."""
        return _build_acks(documents, error="the target is offline").distinct()


def build_folder_targets(out: Location, names: Sequence[str]) -> list[FolderTarget]:
    """Build one :class:`FolderTarget` under ``out`` for each name."""
    return [FolderTarget(name, out / "targets" / name) for name in names]


def read_published_records(
    targets: Sequence[FolderTarget], edition: str, schema: str
) -> DataFrame:
    """Read an edition's records from all targets, with ``target`` as the first column and ``document_id`` last."""
    target_dfs = [
        parse_document_records(target.holdings(edition), schema).select(
            lit(target.name).alias("target"), "*"
        )
        for target in targets
    ]
    return reduce(DataFrame.union, target_dfs)


def _build_acks(documents: DataFrame, error: str | None) -> DataFrame:
    return documents.select("document_id", lit(error).cast("string").alias("error"))
