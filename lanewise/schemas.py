"""Input table schemas and the column groups shared across jobs."""

TIME_COLUMNS = ["date_receipt", "date_orders"]
ENDPOINT_COLUMNS = [
    "warehouse_id",
    "warehouse_guid",
    "fabricator_id",
    "fabricator_guid",
]
ITEM_COLUMNS = ["item_id", "item_guid", "item_charac_id", "item_charac_guid"]

# Fields of a feed record, all strings. The channel is only available from the request.
RECORD_COLUMNS = [*TIME_COLUMNS, *ENDPOINT_COLUMNS, *ITEM_COLUMNS]
DELIVERY_COLUMNS = [*RECORD_COLUMNS, "is_from_supplier"]

# Typed deliveries preserve malformed timestamp strings in these columns, so parsing is lossless.
UNPARSED_COLUMNS = {
    "date_receipt": "unparsed_receipt",
    "date_orders": "unparsed_orders",
}
TYPED_DELIVERY_COLUMNS = [*DELIVERY_COLUMNS, *UNPARSED_COLUMNS.values()]

LANE_COLUMNS = ["fabricator_guid", "warehouse_guid"]
LANE_CHANNEL_COLUMNS = [*LANE_COLUMNS, "is_from_supplier"]


def _to_ddl(columns, data_type: str) -> str:
    return ", ".join(f"{column} {data_type}" for column in columns)


_ENDPOINT_ITEM_FIELDS = _to_ddl([*ENDPOINT_COLUMNS, *ITEM_COLUMNS], "string")

RECORD_SCHEMA = _to_ddl(RECORD_COLUMNS, "string")
DELIVERY_SCHEMA = f"{RECORD_SCHEMA}, is_from_supplier int"
TYPED_DELIVERY_SCHEMA = (
    f"{_to_ddl(TIME_COLUMNS, 'timestamp_ntz')}, {_ENDPOINT_ITEM_FIELDS}, is_from_supplier int, "
    f"{_to_ddl(UNPARSED_COLUMNS.values(), 'string')}"
)
LANE_CHANNEL_FIELDS = f"{_to_ddl(LANE_COLUMNS, 'string')}, is_from_supplier int"

TABLE_SCHEMAS = {
    "delivery_history": DELIVERY_SCHEMA,
    "feed_deliveries": f"{RECORD_SCHEMA}, delivery_type string, posted_at timestamp_ntz",
    "feed_requests": "request_id bigint, period_start string, period_end string, delivery_type string",
    "feed_responses": "response_id bigint, request_id bigint, fetched_at timestamp_ntz, body string",
    "delivery_csv_lines": "line_id bigint, file_name string, line_no int, line string",
    "open_orders": f"order_line_id bigint, date_orders string, {_ENDPOINT_ITEM_FIELDS}, is_from_supplier int",
    "watched_lanes": f"watch_id bigint, {_to_ddl(LANE_COLUMNS, 'string')}",
}
