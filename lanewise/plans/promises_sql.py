"""DuckDB reference queries for :mod:`lanewise.plans.promises`."""

from lanewise.plans.shared_sql import (
    DAYS_FROM,
    DAYS_TO,
    LANE_KEYS,
    RANGES,
    ROUNDED_BOUNDS,
    USABLE,
    parse_time_sql,
    elapsed_days_sql,
    join_promises_sql,
)

_OPEN_ORDERS = f"""(
    SELECT *, item_guid || '#' || item_charac_guid AS offer, {parse_time_sql("date_orders")} AS ordered,
        {elapsed_days_sql("ordered", "TIMESTAMP '2024-07-01'")} AS age
    FROM open_orders)"""

OPEN_ORDER_PROMISES = f"""
SELECT order_line_id, basis, days_from, days_to, ordered::DATE + ceil(days_to)::INT AS due_date,
    due_date < DATE '2024-07-01' AS overdue
FROM {join_promises_sql(_OPEN_ORDERS)}
"""

FASTEST_SOURCES = f"""
SELECT PlacementToId, Offer,
    row_number() OVER (choice ORDER BY DaysTo, DaysFrom, PlacementFromId, IsFromSupplier)::INT AS source_rank,
    PlacementFromId, IsFromSupplier, DaysFrom, DaysTo, count(*) OVER choice AS sources
FROM (SELECT * REPLACE (round(DaysTo, 6) AS DaysTo, round(DaysFrom, 6) AS DaysFrom) FROM {RANGES} WHERE Offer <> '')
WINDOW choice AS (PARTITION BY PlacementToId, Offer) QUALIFY source_rank <= 3
"""

LAPSED_OFFERS = f"""
SELECT {LANE_KEYS}, offer, count(*) AS deliveries, max(received) AS last_receipt,
    max(lane_last) >= TIMESTAMP '2024-05-31' AS lane_has_range
FROM (SELECT *, max(received) OVER (PARTITION BY {LANE_KEYS}) AS lane_last FROM {USABLE})
WHERE offer IS NOT NULL GROUP BY ALL HAVING max(received) < TIMESTAMP '2024-05-31'
"""

SLOW_OFFERS = f"""
SELECT {LANE_KEYS}, offer, count(*) AS deliveries, median(lead) AS offer_median, lane_median
FROM (SELECT *, median(lead) OVER (PARTITION BY {LANE_KEYS}) AS lane_median FROM {USABLE})
WHERE offer IS NOT NULL GROUP BY ALL HAVING count(*) >= 5 AND median(lead) >= 1.25 * lane_median
"""

ROLLING_LANE_RANGES = f"""
WITH usable AS {USABLE}
SELECT {LANE_KEYS}, receipt_day, count(*) AS deliveries, {DAYS_FROM} AS days_from, {DAYS_TO} AS days_to
FROM (SELECT DISTINCT {LANE_KEYS}, received::DATE AS receipt_day FROM usable) JOIN usable USING ({LANE_KEYS})
WHERE received::DATE BETWEEN receipt_day - 30 AND receipt_day GROUP BY {LANE_KEYS}, receipt_day
"""

LANE_RANGE_VERSIONS = f"""
WITH weekly AS (
    SELECT {LANE_KEYS}, monday::DATE AS monday, {ROUNDED_BOUNDS}
    FROM generate_series(TIMESTAMP '2023-08-07', TIMESTAMP '2024-07-01', INTERVAL 7 DAY) mondays(monday)
    JOIN {USABLE} ON received >= monday - INTERVAL 31 DAY AND received < monday GROUP BY {LANE_KEYS}, monday),
runs AS (
    SELECT *, monday - 7 * row_number() OVER (PARTITION BY {LANE_KEYS}, days_from, days_to ORDER BY monday)::INT AS run
    FROM weekly)
SELECT {LANE_KEYS}, min(monday) AS valid_from, nullif(max(monday), DATE '2024-07-01') + 7 AS valid_to, days_from, days_to
FROM runs GROUP BY {LANE_KEYS}, days_from, days_to, run
"""

PROMISE_BACKTEST = f"""
WITH usable AS {USABLE},
placed AS (SELECT {LANE_KEYS}, lead, date_trunc('week', ordered) AS monday FROM usable),
promised AS (
    SELECT {LANE_KEYS}, monday, {ROUNDED_BOUNDS}
    FROM (SELECT DISTINCT {LANE_KEYS}, monday FROM placed) JOIN usable USING ({LANE_KEYS})
    WHERE received >= monday - INTERVAL 31 DAY AND received < monday GROUP BY {LANE_KEYS}, monday)
SELECT {LANE_KEYS}, count(*) FILTER (days_to IS NULL) AS unpromised, count(*) FILTER (lead < days_from) AS early,
    count(*) FILTER (lead BETWEEN days_from AND days_to) AS within, count(*) FILTER (lead > days_to) AS late,
    avg((lead > days_to)::INT) AS late_share
FROM placed LEFT JOIN promised USING ({LANE_KEYS}, monday) GROUP BY ALL
"""

LOOKBACK_COMPARISON = f"""
WITH usable AS (SELECT {LANE_KEYS}, lead, received, unnest([7, 14, 31, 62, 93]) AS lookback_days FROM {USABLE}),
promised AS (
    SELECT {LANE_KEYS}, lookback_days, {ROUNDED_BOUNDS} FROM usable
    WHERE received >= DATE '2024-06-01' - lookback_days AND received < DATE '2024-06-01' GROUP BY {LANE_KEYS}, lookback_days)
SELECT lookback_days, is_from_supplier, count(*) AS tests, count(days_to) AS covered,
    count(*) FILTER (lead > days_to) AS late, avg(days_to - days_from) AS mean_width
FROM usable LEFT JOIN promised USING ({LANE_KEYS}, lookback_days) WHERE received >= DATE '2024-06-01' GROUP BY ALL
"""

CENSORED_LANE_RANGES = f"""
WITH waits AS (
    SELECT {LANE_KEYS}, lead AS wait, true AS arrived FROM {USABLE}
    UNION ALL SELECT {LANE_KEYS}, age, false FROM {_OPEN_ORDERS} WHERE age > 0),
steps AS (
    SELECT {LANE_KEYS}, lead, 1 - count(*) FILTER (arrived AND wait = lead) / count(*) AS survival
    FROM (SELECT DISTINCT {LANE_KEYS}, wait AS lead FROM waits WHERE arrived) JOIN waits USING ({LANE_KEYS})
    WHERE wait >= lead GROUP BY ALL),
curve AS (SELECT *, 1 - product(survival) OVER (PARTITION BY {LANE_KEYS} ORDER BY lead) AS share FROM steps),
reached AS (
    SELECT {LANE_KEYS}, min(lead) FILTER (share >= if(is_from_supplier = 1, 0.5, 0.3) - 1e-9) AS days_from,
        min(lead) FILTER (share >= if(is_from_supplier = 1, 0.9, 0.7) - 1e-9) AS days_to
    FROM curve GROUP BY ALL)
SELECT {LANE_KEYS}, count(*) FILTER (arrived) AS received, count(*) FILTER (NOT arrived) AS outstanding, days_from, days_to
FROM waits JOIN reached USING ({LANE_KEYS}) GROUP BY ALL
"""

EXPECTED_ARRIVALS = f"""
SELECT warehouse_guid, days_ahead, sum(share) AS expected_lines
FROM (
    SELECT warehouse_guid, (lead - age)::INT AS days_ahead, 1 / count(*) OVER (PARTITION BY order_line_id) AS share
    FROM {_OPEN_ORDERS} JOIN {USABLE} USING ({LANE_KEYS}) WHERE age >= 0 AND lead >= age)
WHERE days_ahead <= 13 GROUP BY ALL
"""
