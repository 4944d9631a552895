"""DuckDB reference queries for the jobs in :mod:`lanewise.plans.audits`."""

from lanewise.plans.shared_sql import (
    DELIVERY_COLUMNS,
    FEED,
    HISTORY,
    LANE_KEYS,
    PLACEHOLDER_GUID,
    USABLE,
    typed_deliveries_sql,
)

RANGE_EXCLUSION_FUNNEL = f"""
SELECT is_from_supplier,
    CASE WHEN lead IS NULL THEN 'bad_time' WHEN lead <= 0 THEN 'under_one_day'
        WHEN received < TIMESTAMP '2024-05-31' THEN 'too_old'
        WHEN is_from_supplier NOT IN (0, 1) THEN 'unknown_channel'
        WHEN fabricator_guid IS NULL OR warehouse_guid IS NULL THEN 'null_end'
        WHEN fabricator_guid = {PLACEHOLDER_GUID} THEN 'placeholder_origin'
        WHEN fabricator_guid = warehouse_guid THEN 'self_lane'
        WHEN offer IS NULL THEN 'lane_only' ELSE 'used' END AS outcome,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY is_from_supplier) AS share
FROM {HISTORY} GROUP BY 1, 2
"""

REPEATED_DELIVERIES = f"""
SELECT {LANE_KEYS}, count(*) AS deliveries, count(*) FILTER (copy = 1) AS distinct_rows, max(copy) AS most_copies,
    median(lead) AS median_all, median(lead) FILTER (copy = 1) AS median_distinct
FROM (SELECT *, row_number() OVER (PARTITION BY {DELIVERY_COLUMNS}) AS copy FROM {USABLE})
GROUP BY ALL HAVING max(copy) > 1
"""

CODE_GUID_CONFLICTS = """
WITH pairs AS (
    SELECT 'warehouse' AS kind, warehouse_guid AS guid, warehouse_id AS code FROM delivery_history
    UNION ALL SELECT 'origin', fabricator_guid, fabricator_id FROM delivery_history
    UNION ALL SELECT 'item', item_guid, item_id FROM delivery_history),
counted AS (SELECT *, count(*) AS n FROM pairs WHERE guid IS NOT NULL AND code IS NOT NULL GROUP BY ALL)
SELECT kind, guid, count(*) AS codes, first(code ORDER BY n DESC, code) AS main_code, sum(n)::BIGINT AS row_count,
    (sum(n) - max(n))::BIGINT AS other_rows
FROM counted GROUP BY ALL HAVING count(*) > 1
"""

GUID_SPELLING_VARIANTS = """
WITH guids AS (
    SELECT 'warehouse' AS kind, warehouse_guid AS guid FROM delivery_history
    UNION ALL SELECT 'origin', fabricator_guid FROM delivery_history
    UNION ALL SELECT 'item', item_guid FROM delivery_history
    UNION ALL SELECT 'variant', item_charac_guid FROM delivery_history),
counted AS (SELECT *, lower(trim(guid)) AS plain, count(*) AS n FROM guids WHERE guid IS NOT NULL GROUP BY ALL),
main AS (SELECT kind, plain, first(guid ORDER BY n DESC, guid) AS guid, max(n) AS n FROM counted GROUP BY ALL)
SELECT kind, counted.guid, counted.n AS row_count, main.guid AS main_guid, main.n AS main_rows
FROM counted JOIN main USING (kind, plain) WHERE counted.guid <> main.guid
"""

_YEAR_FIRST = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\dZ?"
_DAY_FIRST = r"\d\d\.\d\d\.\d{4} \d\d?:\d\d:\d\d"
_MEANT_RECEIPT, _MEANT_ORDER = (
    f"""CASE WHEN regexp_full_match(trim({column}), '{_YEAR_FIRST}|{_DAY_FIRST}') AND NOT contains({column}, '0000')
        THEN try_strptime(replace(trim({column}, ' Z'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%d.%m.%Y %H:%M:%S']) END"""
    for column in ("date_receipt", "date_orders")
)

MALFORMED_TIME_REPAIRS = f"""
SELECT {DELIVERY_COLUMNS}, {_MEANT_RECEIPT} AS meant_receipt, {_MEANT_ORDER} AS meant_order,
    floor(date_diff('second', meant_order, meant_receipt) / 86400)::BIGINT AS lead
FROM {HISTORY} WHERE date_receipt IS NOT NULL AND received IS NULL OR date_orders IS NOT NULL AND ordered IS NULL
"""

RECEIPT_SHORTFALLS = f"""
WITH receipts AS (
    SELECT warehouse_guid, received::DATE AS receipt_day, date_trunc('week', received)::DATE AS monday,
        count(*) OVER (PARTITION BY warehouse_guid, monday) AS in_week
    FROM {HISTORY} WHERE received < TIMESTAMP '2024-07-01' AND warehouse_guid IS NOT NULL),
sound AS (FROM receipts QUALIFY in_week > median(in_week) OVER (PARTITION BY warehouse_guid) / 4),
calendar AS (
    SELECT warehouse_guid, unnest(range(min(receipt_day), DATE '2024-07-01', INTERVAL 1 DAY))::DATE AS receipt_day
    FROM sound GROUP BY warehouse_guid),
days AS (
    SELECT warehouse_guid, receipt_day, date_trunc('week', receipt_day)::DATE AS monday,
        isodow(receipt_day) AS weekday, count(in_week) AS deliveries
    FROM calendar LEFT JOIN receipts USING (warehouse_guid, receipt_day) GROUP BY 1, 2),
weekdays AS (
    SELECT warehouse_guid, weekday, median(deliveries) AS usual
    FROM days SEMI JOIN sound USING (warehouse_guid, monday) GROUP BY ALL)
SELECT warehouse_guid, receipt_day, deliveries, usual FROM days JOIN weekdays USING (warehouse_guid, weekday)
WHERE usual >= 10 AND deliveries <= usual / 4
"""

HISTORY_FEED_RECONCILIATION = f"""
WITH sides AS (
    SELECT {DELIVERY_COLUMNS}, received, true AS in_history FROM {HISTORY} WHERE is_from_supplier IN (0, 1)
    UNION ALL SELECT {DELIVERY_COLUMNS}, received, false FROM {FEED}),
counted AS (
    SELECT {DELIVERY_COLUMNS}, received, count(*) FILTER (in_history) AS h, count(*) FILTER (NOT in_history) AS f
    FROM sides WHERE received >= TIMESTAMP '2024-06-17' AND received < TIMESTAMP '2024-07-01' GROUP BY ALL)
SELECT received::DATE AS receipt_day, is_from_supplier, sum(least(h, f))::BIGINT AS matched,
    sum(greatest(h - f, 0))::BIGINT AS only_history, sum(greatest(f - h, 0))::BIGINT AS only_feed
FROM counted GROUP BY ALL
"""

SKIPPED_DELIVERIES = f"""
WITH RECURSIVE feed AS MATERIALIZED {FEED},
runs(run, mark) AS (
    SELECT TIMESTAMP '2024-07-08', max(received) FROM {HISTORY}
    UNION ALL
    SELECT run + INTERVAL 7 DAY, coalesce(
        (SELECT max(received) FROM feed WHERE received BETWEEN mark + INTERVAL 24 HOUR AND run AND posted_at <= run),
        mark)
    FROM runs WHERE run < TIMESTAMP '2024-08-26')
SELECT {DELIVERY_COLUMNS},
    if(EXISTS (FROM runs WHERE received BETWEEN mark + INTERVAL 24 HOUR AND run), 'late', 'gap') AS reason
FROM feed
WHERE received > (SELECT min(mark) FROM runs) AND received <= TIMESTAMP '2024-08-26'
    AND NOT EXISTS (FROM runs WHERE received BETWEEN mark + INTERVAL 24 HOUR AND run AND posted_at <= run)
"""

POSTING_DELAY_PROFILE = f"""
SELECT warehouse_guid, count(*) AS deliveries, count(*) FILTER (delay > 24) AS over_day,
    count(*) FILTER (delay > 168) AS over_week, median(delay) AS p50_hours, quantile_cont(delay, 0.99) AS p99_hours,
    max(delay) AS max_hours
FROM (SELECT *, date_diff('microsecond', received, posted_at) / 3600000000 AS delay FROM {typed_deliveries_sql("feed_deliveries")})
WHERE received IS NOT NULL AND warehouse_guid IS NOT NULL GROUP BY ALL
"""
