"""DuckDB reference queries for the jobs in :mod:`lanewise.plans.ingest`."""

from lanewise.plans.shared_sql import (
    CHANNEL_EXPR,
    CSV_LINES,
    FEED,
    PAGES,
    RECORD_COLUMNS,
    parse_warehouse_code_sql,
    typed_deliveries_sql,
)


def _parse_bound_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '\\d\\d\\.\\d\\d\\.\\d{{4}} \\d\\d?:\\d\\d:\\d\\d')
        THEN try_strptime({column}, '%d.%m.%Y %H:%M:%S') END"""


_RECORD_FIELDS = ", ".join(
    f"record ->> '{name}' AS {name}"
    for name in map(str.strip, RECORD_COLUMNS.split(","))
)

FEED_EXTRACT = f"""
SELECT request_id, {RECORD_COLUMNS}, is_from_supplier
FROM feed_requests JOIN {FEED} USING (delivery_type)
WHERE received BETWEEN {_parse_bound_sql("period_start")} AND {_parse_bound_sql("period_end")}
"""

FEED_JSON_INGEST = f"""
SELECT response_id, (place - 1)::INT AS position, {_RECORD_FIELDS}, is_from_supplier
FROM (
    SELECT response_id, {CHANNEL_EXPR} AS is_from_supplier,
        unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM {PAGES} JOIN feed_requests USING (request_id))
WHERE is_from_supplier IS NOT NULL
"""

FEED_RESPONSE_AUDIT = f"""
SELECT *, CASE WHEN responses = 0 THEN 'unanswered' WHEN malformed > 0 THEN 'failed'
    WHEN records = 0 THEN 'no_data' ELSE 'ok' END AS status
FROM (
    SELECT request_id, count(response_id) AS responses, coalesce(sum(copies - 1), 0)::BIGINT AS replays,
        count(response_id) FILTER (records IS NULL) AS malformed, count(*) FILTER (len(records) = 0) AS empty,
        coalesce(sum(len(records)), 0)::BIGINT AS records
    FROM feed_requests LEFT JOIN {PAGES} USING (request_id) GROUP BY request_id)
"""

CSV_TYPED_LOAD = f"""
WITH judged AS (
    SELECT *, {parse_warehouse_code_sql("warehouse_id")} AS code,
        CASE WHEN NOT well_formed THEN 'bad_shape'
            WHEN date_receipt IS NOT NULL AND received IS NULL OR date_orders IS NOT NULL AND ordered IS NULL
                THEN 'bad_time'
            WHEN warehouse_id IS NOT NULL AND code IS NULL THEN 'bad_code'
            WHEN coalesce(is_from_supplier, '') NOT IN ('0', '1') THEN 'bad_channel' ELSE 'ok' END AS status
    FROM {typed_deliveries_sql(CSV_LINES)})
SELECT line_id, status, received AS date_receipt, ordered AS date_orders, code AS warehouse_id, warehouse_guid,
    fabricator_id, fabricator_guid, item_id, item_guid, item_charac_id, item_charac_guid,
    is_from_supplier::INT AS is_from_supplier
FROM judged WHERE status = 'ok'
UNION ALL BY NAME SELECT line_id, status FROM judged WHERE status <> 'ok'
"""

CSV_TYPE_INFERENCE = f"""
WITH kinds AS (
    SELECT place, CASE WHEN field IS NULL THEN 'null'
        WHEN regexp_full_match(field, ' *[+-]?\\d{{1,18}} *') THEN 'integer'
        WHEN regexp_full_match(field, ' *[+-]?\\d+\\.\\d+ *') THEN 'decimal' ELSE 'other' END AS kind
    FROM (SELECT unnest(fields) AS field, generate_subscripts(fields, 1) AS place FROM {CSV_LINES} WHERE well_formed))
SELECT place::INT AS position, count(*) FILTER (kind = 'null') AS nulls, count(*) FILTER (kind = 'integer') AS integers,
    count(*) FILTER (kind = 'decimal') AS decimals, count(*) FILTER (kind = 'other') AS others,
    CASE WHEN others > 0 OR integers + decimals = 0 THEN 'string' WHEN decimals > 0 THEN 'double' ELSE 'bigint' END
        AS inferred_type
FROM range(1, 12) places(place) LEFT JOIN kinds USING (place) GROUP BY place
"""
