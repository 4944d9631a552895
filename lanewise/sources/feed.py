"""The delivery feed: a source queried by receipt period and delivery type."""

from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import reduce
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    floor,
    inline,
    isnull,
    least,
    lit,
    sequence,
    struct,
    to_json,
    unix_date,
)

from lanewise.endpoint import Endpoint
from lanewise.functions import with_pushdown_barrier, first_matching_label
from lanewise.functions.deliveries import channel_from_delivery_type
from lanewise.functions.text import json_records
from lanewise.functions.times import (
    truncate_to_day,
    format_period_bound,
    parse_period_bound,
    parse_time,
    seconds_between,
)
from lanewise.operators.joins import lookup_join
from lanewise.operators.prepare import parse_times
from lanewise.periods import DAY, SECOND, Period
from lanewise.rules import DELIVERY_TYPES
from lanewise.schemas import RECORD_COLUMNS
from lanewise.session import create_small_dataframe
from lanewise.sources.tables import read_table
from lanewise.storage.scratch import checkpoint

# Request field names defined by the feed's web service.
REQUEST_KEYS = {
    "period_start": "НачалоПериода",
    "period_end": "КонецПериода",
    "delivery_type": "ВидПоставкиТоваров",
}

VALIDATED_REQUEST_SCHEMA = (
    "request_id bigint, start timestamp_ntz, end timestamp_ntz, delivery_type string"
)


class FeedError(RuntimeError):
    """Raised when the feed returns a malformed response. This must never be treated as an empty result."""


class Feed(Protocol):
    """A source of delivery records that can be queried by period and delivery type."""

    def fetch(
        self, period: Period, delivery_type: str, posted_by: datetime | None = None
    ) -> DataFrame:
        """Fetch the records of one delivery type received in ``period``, as of ``posted_by``."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Fetch the records for each validated request, tagged with ``request_id`` and ``delivery_type``."""


class TableFeed:
    """A feed backed by a table of records with ``delivery_type`` and ``posted_at`` columns."""

    def __init__(self, rows: DataFrame):
        self._rows = rows

    def fetch(
        self, period: Period, delivery_type: str, posted_by: datetime | None = None
    ) -> DataFrame:
        """See :class:`Feed`. All three filters are pushed down to the file scan."""
        df = self._rows.filter(col("delivery_type") == delivery_type)
        if posted_by:
            df = df.filter(Period(end=posted_by).holds("posted_at"))
        in_period = (
            period.may_hold_text("date_receipt")
            & parse_time("date_receipt").isNotNull()
        )
        return df.filter(in_period).select(*RECORD_COLUMNS)

    def answer(self, requests: DataFrame) -> DataFrame:
        """See :class:`Feed`. The range join is binned by week, so records join only to requests covering their week."""
        weeks = requests.withColumn(
            "_week", explode(sequence(_week_number("start"), _week_number("end")))
        )
        records = self._rows.withColumn(
            "_received", with_pushdown_barrier(parse_time("date_receipt"))
        )
        candidates = lookup_join(
            records.withColumn("_week", _week_number("_received")),
            weeks,
            ["delivery_type", "_week"],
        )
        in_period = col("_received").between(col("start"), col("end"))
        return candidates.filter(in_period).select(
            "request_id", "delivery_type", *RECORD_COLUMNS
        )


class HttpFeed:
    """An HTTP feed client. Executors send one request per time slice, over at most ``connections`` connections.

    Responses are checkpointed so that downstream actions do not call the service again. A single response
    that is not a JSON array of records fails the whole fetch.
    """

    def __init__(
        self,
        spark: SparkSession,
        endpoint: Endpoint,
        slice_length: timedelta = DAY,
        connections: int = 8,
    ):
        self._spark = spark
        self._endpoint = endpoint
        self._slice_seconds = slice_length // SECOND
        self._connections = connections

    def fetch(
        self, period: Period, delivery_type: str, posted_by: datetime | None = None
    ) -> DataFrame:
        """See :class:`Feed`. The service exposes only its current state, so ``posted_by`` is ignored."""
        if period.start is None or period.end is None:
            raise ValueError(
                "The web feed needs both ends of a period; bootstrap the history from a start date"
            )
        request = {
            "request_id": 0,
            "start": period.start,
            "end": period.end,
            "delivery_type": delivery_type,
        }
        return self.answer(
            create_small_dataframe(self._spark, VALIDATED_REQUEST_SCHEMA, [request])
        ).select(*RECORD_COLUMNS)

    def answer(self, requests: DataFrame) -> DataFrame:
        """See :class:`Feed`."""
        endpoint = self._endpoint

        def post_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request in batch.to_pylist():
                    response_body = endpoint.post(request["body"]).decode("utf-8-sig")
                    yield pa.RecordBatch.from_pylist(
                        [{**request, "body": response_body}]
                    )

        slice_requests = self._questions(requests).repartition(
            self._connections, "body"
        )
        responses = slice_requests.mapInArrow(post_requests, slice_requests.schema)
        pages = checkpoint(
            responses.select(
                "request_id", "delivery_type", json_records("body").alias("records")
            ),
            malformed=count_if(isnull("records")),
        )
        if malformed_count := pages.measures["malformed"]:
            raise FeedError(
                f"{malformed_count} of {pages.count} answers of {endpoint.public_url} are malformed"
            )
        return pages.rows.select("request_id", "delivery_type", inline("records"))

    def _questions(self, requests: DataFrame) -> DataFrame:
        """Build one request body per slice. Bounds are inclusive, so a slice ends one second before the next starts."""
        offsets = sequence(
            lit(0), seconds_between("start", "end"), lit(self._slice_seconds)
        )
        slice_start = col("start") + col("_offset") * expr("INTERVAL 1 SECOND")
        slice_end = least(
            slice_start + expr(f"INTERVAL {self._slice_seconds - 1} SECOND"), col("end")
        )
        body = struct(
            format_period_bound(slice_start).alias(REQUEST_KEYS["period_start"]),
            format_period_bound(slice_end).alias(REQUEST_KEYS["period_end"]),
            col("delivery_type").alias(REQUEST_KEYS["delivery_type"]),
        )
        slices = requests.filter(col("start") <= col("end")).withColumn(
            "_offset", explode(offsets)
        )
        return slices.select("request_id", "delivery_type", to_json(body).alias("body"))


def read_feed(spark: SparkSession, data_dir: str, url: str | None = None) -> Feed:
    """Return an :class:`HttpFeed` if ``url`` is given, otherwise a feed backed by the ``feed_deliveries`` table."""
    if url:
        return HttpFeed(spark, Endpoint.from_environment(url))
    return TableFeed(read_table(spark, data_dir, "feed_deliveries"))


def fetch_batch(
    feed: Feed, period: Period, posted_by: datetime | None = None
) -> DataFrame:
    """Fetch a period once per channel and return typed deliveries tagged with their channel."""
    channel_dfs = [
        feed.fetch(period, delivery_type, posted_by).withColumn(
            "is_from_supplier", lit(channel)
        )
        for channel, delivery_type in DELIVERY_TYPES.items()
    ]
    return parse_times(reduce(DataFrame.unionByName, channel_dfs))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add parsed ``start`` and ``end`` columns to raw requests, and a ``problem`` column with any validation error."""
    parsed = requests.withColumns(
        {bound: parse_period_bound(f"period_{bound}") for bound in ("start", "end")}
    )
    validation_error = first_matching_label(
        bad_period_start=isnull("start"),
        bad_period_end=isnull("end"),
        unknown_delivery_type=channel_from_delivery_type("delivery_type").isNull(),
        reversed_period=col("start") > col("end"),
    )
    return parsed.withColumn("problem", validation_error)


def fetch_requested_deliveries(feed: Feed, validated_requests: DataFrame) -> DataFrame:
    """Fetch the deliveries for every valid request. Rows are not deduplicated across overlapping requests."""
    valid_requests = validated_requests.filter(isnull("problem")).select(
        "request_id", "start", "end", "delivery_type"
    )
    channel = channel_from_delivery_type("delivery_type").alias("is_from_supplier")
    return feed.answer(valid_requests).select("request_id", *RECORD_COLUMNS, channel)


def _week_number(timestamp_column: str) -> Column:
    return floor(unix_date(truncate_to_day(timestamp_column)) / 7)
