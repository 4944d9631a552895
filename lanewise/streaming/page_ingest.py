"""Continuous ingestion of raw feed pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lanewise.operators.joins import lookup_join
from lanewise.sources import responses
from lanewise.storage.location import Location
from lanewise.storage.scratch import checkpoint
from lanewise.storage.versioned import VersionedTable

_PAGE_KEYS = ["response_id"]


class PageIngest:
    """Ingests each page's records exactly once, however often or late the page is redelivered.

    ``statuses`` tracks processed pages and is committed last. Retrying a partially written batch therefore
    selects the same new pages and completes the remaining writes.
    """

    def __init__(self, location: Location, requests_df: DataFrame):
        self.records = VersionedTable(
            location / "records", responses.PAGE_RECORDS_SCHEMA
        )
        self.quarantine = VersionedTable(
            location / "quarantine", responses.REJECTED_PAGES_SCHEMA
        )
        self.statuses = VersionedTable(
            location / "statuses", responses.PAGE_STATUS_SCHEMA
        )
        self._requests = requests_df

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Deduplicate, parse and store a micro-batch of responses."""
        if self.statuses.has(label):
            return
        if self.statuses.version():
            response_id = col("response_id")
            incoming_ids = checkpoint(
                batch_df.select(response_id).distinct(),
                least=F.min(response_id),
                greatest=F.max(response_id),
            )
            # IDs are mostly increasing, so the range predicate lets the scan skip nearly all stored data.
            candidates_df = self.statuses.read().filter(
                response_id.between(
                    incoming_ids.measures["least"], incoming_ids.measures["greatest"]
                )
            )
            processed_ids_df = lookup_join(
                candidates_df.select(response_id), incoming_ids, _PAGE_KEYS, "left_semi"
            )
            batch_df = lookup_join(batch_df, processed_ids_df, _PAGE_KEYS, "left_anti")
        parsed_df = responses.parse_pages(
            responses.deduplicate_pages(batch_df), self._requests
        )
        folders, staged_df = self.records.stage_where(parsed_df, responses.is_record())
        self.records.append_staged(folders, label)
        self.quarantine.append(responses.get_rejected_pages(staged_df), label)
        self.statuses.append(responses.get_page_statuses(staged_df), label)
