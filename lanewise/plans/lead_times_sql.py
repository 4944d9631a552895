"""DuckDB reference queries for :mod:`lanewise.plans.lead_times`."""

from lanewise.plans.shared_sql import LANE_KEYS, USABLE

_RECENT_PREDICATE = "received >= TIMESTAMP '2024-05-31'"

ITEM_PERCENTILE_LEVELS = f"""
SELECT item_guid, is_from_supplier, unnest([0, 2.5, 25, 50, 75, 97.5, 100])::DOUBLE AS level, count(*) AS deliveries,
    unnest(quantile_cont(lead, [0, 0.025, 0.25, 0.5, 0.75, 0.975, 1])) AS days
FROM {USABLE} WHERE item_guid IS NOT NULL GROUP BY 1, 2
"""

COMBINED_MEASURES = f"""
SELECT *, if(recent_p50 IS NULL, NULL, least(overall_p50, recent_p50)) AS lower_p50,
    if(recent_p50 IS NULL, NULL, greatest(overall_p50, recent_p50)) AS upper_p50
FROM (
    SELECT {LANE_KEYS}, median(lead) AS overall_p50, median(lead) FILTER ({_RECENT_PREDICATE}) AS recent_p50,
        avg(lead) FILTER ({_RECENT_PREDICATE}) AS recent_mean
    FROM {USABLE} GROUP BY ALL)
"""

LEAD_TIME_DISTRIBUTION = f"""
SELECT {LANE_KEYS}, lead, count(*) AS deliveries, max(share) AS share_within
FROM (SELECT *, cume_dist() OVER (PARTITION BY {LANE_KEYS} ORDER BY lead) AS share FROM {USABLE}) GROUP BY ALL
"""

LEAD_TIME_CUBE = f"""
SELECT is_from_supplier, warehouse_guid, receipt_month, count(*) AS deliveries, avg(lead) AS mean,
    median(lead) AS p50, quantile_cont(lead, 0.9) AS p90
FROM (SELECT *, date_trunc('month', received)::DATE AS receipt_month FROM {USABLE})
GROUP BY CUBE (is_from_supplier, warehouse_guid, receipt_month) HAVING count(*) > 0
"""

SUPPLIER_SCORECARD = f"""
WITH monthly AS (
    SELECT fabricator_guid, date_trunc('month', received)::DATE AS receipt_month, count(*) AS deliveries,
        count(DISTINCT warehouse_guid) AS destinations, round(median(lead), 6) AS p50,
        round(quantile_cont(lead, 0.9), 6) AS p90
    FROM {USABLE} WHERE is_from_supplier = 1 GROUP BY ALL)
SELECT m.*, m.p50 - p.p50 AS p50_change, rank() OVER (PARTITION BY m.receipt_month ORDER BY m.p90)::INT AS p90_rank
FROM monthly m
LEFT JOIN monthly p ON p.fabricator_guid = m.fabricator_guid AND p.receipt_month + INTERVAL 1 MONTH = m.receipt_month
"""

ORDER_WEEKDAY_PROFILE = f"""
SELECT fabricator_guid, is_from_supplier, isodow(ordered)::INT AS weekday, count(*) AS deliveries,
    avg(lead) AS mean_lead, avg(excess) AS mean_excess
FROM (SELECT *, lead - median(lead) OVER (PARTITION BY {LANE_KEYS}) AS excess FROM {USABLE}) GROUP BY ALL
"""

SEASONAL_DELAYS = f"""
SELECT is_from_supplier, order_week, count(*) AS deliveries, exp(avg(ln(lead / p50))) AS factor,
    avg((lead > p90)::INT) AS slow_share
FROM (
    SELECT *, date_trunc('week', ordered)::DATE AS order_week, min(received::DATE) OVER lane AS first_day,
        median(lead) OVER lane AS p50, round(quantile_cont(lead, 0.9) OVER lane, 6) AS p90
    FROM {USABLE} WINDOW lane AS (PARTITION BY {LANE_KEYS}))
WHERE order_week >= first_day AND DATE '2024-07-01' - (order_week + 7) >= p90 GROUP BY ALL
"""

ORDER_COMPLETION = f"""
SELECT {LANE_KEYS}, count(*) AS order_count, count(*) FILTER (receipt_days > 1) AS split_orders,
    median(quickest) AS p50_first, median(slowest) AS p50_last, quantile_cont(slowest, 0.9) AS p90_last
FROM (
    SELECT {LANE_KEYS}, ordered, min(lead) AS quickest, max(lead) AS slowest, count(DISTINCT received::DATE) AS receipt_days
    FROM {USABLE} GROUP BY ALL)
GROUP BY ALL
"""

DAILY_OUTSTANDING_LINES = f"""
SELECT warehouse_guid, ordered::DATE + age::INT AS day, count(*) AS outstanding,
    count(*) FILTER (is_from_supplier = 1) AS from_suppliers, avg(age) AS mean_age
FROM (SELECT *, unnest(range(received::DATE - ordered::DATE)) AS age FROM {USABLE}) GROUP BY ALL
"""

LEAD_TIME_OUTLIERS = f"""
SELECT {LANE_KEYS}, item_guid, ordered AS date_orders, received AS date_receipt, lead, q1, q3,
    if(lead < q1, 'fast', 'slow') AS side
FROM (
    SELECT *, quantile_cont(lead, 0.25) OVER lane AS q1, quantile_cont(lead, 0.75) OVER lane AS q3
    FROM {USABLE} WINDOW lane AS (PARTITION BY {LANE_KEYS}))
WHERE lead NOT BETWEEN q1 - 3 * greatest(q3 - q1, 1) AND q3 + 3 * greatest(q3 - q1, 1)
"""

LANE_DRIFT = f"""
SELECT {LANE_KEYS}, n AS recent_rows, m AS earlier_rows, max(abs(a / n - b / m)) AS distance,
    max(abs(a / n - b / m)) > 1.36 * sqrt((n + m) / (n * m)) AS drifted,
    median(lead) FILTER ({_RECENT_PREDICATE}) - median(lead) FILTER (NOT {_RECENT_PREDICATE}) AS median_shift
FROM (
    SELECT *, count(*) FILTER ({_RECENT_PREDICATE}) OVER lane AS n, count(*) FILTER (NOT {_RECENT_PREDICATE}) OVER lane AS m,
        count(*) FILTER ({_RECENT_PREDICATE}) OVER so_far AS a, count(*) FILTER (NOT {_RECENT_PREDICATE}) OVER so_far AS b
    FROM {USABLE} WINDOW lane AS (PARTITION BY {LANE_KEYS}), so_far AS (PARTITION BY {LANE_KEYS} ORDER BY lead))
WHERE n > 0 AND m > 0 GROUP BY {LANE_KEYS}, n, m
"""

LANE_TREND_FIT = f"""
SELECT {LANE_KEYS}, count(*) AS deliveries, regr_slope(lead, x) AS slope, regr_intercept(lead, x) AS projected_days
FROM (SELECT *, date_diff('second', TIMESTAMP '2024-07-01', received) / 86400 AS x FROM {USABLE})
GROUP BY ALL HAVING count(DISTINCT received::DATE) > 1
"""
