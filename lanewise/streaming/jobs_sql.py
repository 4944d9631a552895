"""DuckDB reference queries for the results of :mod:`lanewise.streaming.jobs` after all input is processed."""

from lanewise.plans.shared_sql import (
    CHANNEL_EXPR,
    DELIVERY_COLUMNS,
    FEED,
    HISTORY,
    LANE_KEYS,
    PAGES,
    ranges,
    parse_time_sql,
    typed_deliveries_sql,
    usable_deliveries_sql,
    elapsed_days_sql,
    join_promises_sql,
)

STREAM_HISTORY_REFRESH = f"""
WITH RECURSIVE posted AS MATERIALIZED (
    SELECT {DELIVERY_COLUMNS}, received, dense_rank() OVER (ORDER BY date_trunc('week', posted_at)) AS batch
    FROM {FEED} WHERE posted_at >= TIMESTAMP '2024-07-01' AND received IS NOT NULL
    UNION ALL SELECT {DELIVERY_COLUMNS}, received, 0 FROM {HISTORY}),
states AS (
    SELECT *, 0 AS applied FROM posted
    UNION ALL
    SELECT {DELIVERY_COLUMNS}, received, batch, applied + 1
    FROM (
        SELECT *, min(received) FILTER (batch <= applied) OVER () AS stored_first,
            max(received) FILTER (batch <= applied) OVER () AS stored_last,
            max(received) FILTER (batch = applied + 1) OVER () AS batch_last
        FROM states)
    WHERE batch_last IS NOT NULL AND (batch > applied
        OR received >= stored_first + to_days((abs(date_diff('second', stored_last, batch_last)) // 86400)::INT)))
SELECT {DELIVERY_COLUMNS} FROM states WHERE applied = (SELECT max(batch) FROM posted)
"""

STREAM_FEED_INGEST = f"""
SELECT response_id, request_id,
    CASE WHEN {CHANNEL_EXPR} IS NULL THEN 'unknown_request' WHEN records IS NULL THEN 'malformed'
        WHEN len(records) = 0 THEN 'empty' ELSE 'stored' END AS status,
    {CHANNEL_EXPR} AS is_from_supplier, if(status = 'stored', len(records), 0) AS stored_records
FROM {PAGES} LEFT JOIN feed_requests USING (request_id)
"""

STREAM_DELIVERY_RANGES = f"""SELECT * FROM {ranges(FEED, "(SELECT max(posted_at)::DATE FROM feed_deliveries)")}"""

STREAM_LATE_DELIVERY_ALERTS = f"""
SELECT {LANE_KEYS}, offer, ordered AS date_orders, received AS date_receipt, lead, basis, days_to
FROM {join_promises_sql(FEED)} WHERE received >= TIMESTAMP '2024-07-01' AND lead > days_to
"""

STREAM_LANE_WINDOWS = f"""
SELECT {LANE_KEYS}, date_trunc('week', received)::DATE - days_back AS window_start, count(*) AS deliveries,
    avg(lead) AS mean_lead, max(lead) AS max_lead
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM {usable_deliveries_sql(FEED)}) GROUP BY ALL
"""

STREAM_SMOOTHED_LEAD_TIMES = f"""
SELECT {LANE_KEYS}, count(*) AS deliveries, max(received) AS last_receipt, sum(weight) AS total_weight,
    sum(weight * lead) / sum(weight) AS smoothed_lead
FROM (
    SELECT *, pow(0.5, date_diff('second', received, max(received) OVER (PARTITION BY {LANE_KEYS})) / 86400 / 14) AS weight
    FROM {usable_deliveries_sql(FEED)})
GROUP BY ALL
"""

STREAM_ORDER_MATCHING = f"""
SELECT order_line_id, count(received) AS receipts, min(received) AS first_receipt,
    {elapsed_days_sql("ordered", "min(received)")} AS lead
FROM (SELECT *, {parse_time_sql("date_orders")} AS ordered FROM open_orders)
LEFT JOIN (SELECT * FROM {FEED} WHERE received >= TIMESTAMP '2024-07-01')
    USING (ordered, {LANE_KEYS}, item_guid, item_charac_guid)
GROUP BY order_line_id, ordered
"""

STREAM_RECEIVING_SESSIONS = f"""
WITH marked AS (
    SELECT *,
        received > lag(received) OVER (PARTITION BY warehouse_guid ORDER BY received) + INTERVAL 30 MINUTE AS opens
    FROM {typed_deliveries_sql("feed_deliveries")} WHERE received IS NOT NULL AND warehouse_guid IS NOT NULL)
SELECT warehouse_guid, min(received) AS session_start, max(received) AS session_end, count(*) AS deliveries,
    count(DISTINCT fabricator_guid) AS origins
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY warehouse_guid ORDER BY received) AS number FROM marked)
GROUP BY warehouse_guid, number
"""
