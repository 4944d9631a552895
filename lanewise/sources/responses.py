"""Parse raw feed pages: one JSON array of records per response, possibly malformed or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    posexplode_outer,
    when,
)

from lanewise.functions import first_matching_label
from lanewise.functions.deliveries import channel_from_delivery_type
from lanewise.functions.text import json_records
from lanewise.operators.joins import lookup_join
from lanewise.schemas import DELIVERY_SCHEMA

PAGE_RECORDS_SCHEMA = f"response_id bigint, position int, {DELIVERY_SCHEMA}"
PAGE_STATUS_SCHEMA = "response_id bigint, request_id bigint, status string, is_from_supplier int, stored_records bigint"
REJECTED_PAGES_SCHEMA = "response_id bigint, request_id bigint, fetched_at timestamp_ntz, status string, body string"

_REJECTED_STATUSES = ("unknown_request", "malformed")


def deduplicate_pages(responses: DataFrame) -> DataFrame:
    """Deduplicate pages by ``response_id``. Redelivered pages are exact duplicates, so any copy can be kept."""
    return responses.dropDuplicates(["response_id"])


def parse_pages(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Explode pages into one row per record, tagged with the page's channel and ``status``.

    Empty and rejected pages each produce a single row. Only rejected pages keep their ``body``.
    """
    channels = requests.select(
        "request_id",
        channel_from_delivery_type("delivery_type").alias("is_from_supplier"),
    )
    parsed = lookup_join(pages, channels, ["request_id"], "left").withColumn(
        "records", json_records("body")
    )
    status = first_matching_label(
        unknown_request=isnull("is_from_supplier"),
        malformed=isnull("records"),
        empty=array_size("records") == 0,
        otherwise="stored",
    )
    records = when(is_record(), col("records"))
    exploded = parsed.withColumn("status", status).select(
        "response_id",
        "request_id",
        "fetched_at",
        "status",
        "is_from_supplier",
        coalesce(array_size(records), lit(0)).cast("long").alias("stored_records"),
        when(col("status").isin(*_REJECTED_STATUSES), col("body")).alias("body"),
        posexplode_outer(records).alias("position", "record"),
    )
    return exploded.select("*", "record.*").drop("record")


def is_record() -> Column:
    """Return a predicate matching the records of accepted pages in :func:`parse_pages` output."""
    return col("status") == "stored"


def get_rejected_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the rejected pages in :func:`parse_pages` output, with their raw bodies."""
    rejected = parsed_pages.filter(col("status").isin(*_REJECTED_STATUSES))
    return rejected.select("response_id", "request_id", "fetched_at", "status", "body")


def get_page_statuses(parsed_pages: DataFrame) -> DataFrame:
    """Return one status row per page in :func:`parse_pages` output."""
    first_rows = parsed_pages.filter(isnull("position") | (col("position") == 0))
    return first_rows.select(
        "response_id", "request_id", "status", "is_from_supplier", "stored_records"
    )


def audit_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarise the responses to each request. Bodies are reduced to record counts first to avoid shuffling them."""
    sizes = responses.select(
        "response_id", "request_id", array_size(json_records("body")).alias("size")
    )
    pages = sizes.groupBy("response_id", "request_id", "size").agg(
        count("*").alias("copies")
    )
    metrics = {
        "responses": count("*"),
        "replays": F.sum(col("copies") - 1),
        "malformed": count_if(isnull("size")),
        "empty": count_if(col("size") == 0),
        "records": F.sum("size"),
    }
    request_stats = pages.groupBy("request_id").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    status = first_matching_label(
        unanswered=col("responses") == 0,
        failed=col("malformed") > 0,
        no_data=col("records") == 0,
        otherwise="ok",
    )
    audit = requests.select("request_id").join(request_stats, "request_id", "left")
    return audit.fillna(0, list(metrics)).withColumn("status", status)
