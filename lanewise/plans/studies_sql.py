"""DuckDB reference queries for the jobs in :mod:`lanewise.plans.studies`."""

from lanewise.plans.shared_sql import CSV_ROWS, FEED, parse_warehouse_code_sql

_DECILES = ", ".join(
    f"quantile_cont(lead, {percentile / 100}) AS p{percentile}"
    for percentile in range(10, 101, 10)
)

LANE_DECILES = f"""
SELECT warehouse_id, warehouse_guid, fabricator_guid, is_from_supplier AS IsFromSupplier, {_DECILES}
FROM {CSV_ROWS}
WHERE lead IS NOT NULL AND warehouse_id || warehouse_guid || fabricator_guid || is_from_supplier IS NOT NULL
GROUP BY ALL
"""

LANE_EXTRACT = f"""
SELECT received AS date_receipt, ordered AS date_orders, warehouse_id, warehouse_guid, fabricator_id, fabricator_guid,
    is_from_supplier AS IsFromSupplier, seconds AS difference_seconds
FROM {CSV_ROWS} SEMI JOIN watched_lanes USING (fabricator_guid, warehouse_guid)
"""

SELF_LANE_AUDIT = f"""
SELECT fabricator_guid AS PlacementFromId, warehouse_guid AS PlacementToId, is_from_supplier AS IsFromSupplier,
    count(*) AS deliveries, quantile_cont(lead, 0.9) AS DaysTo, median(lead) AS DaysFrom
FROM {FEED} WHERE fabricator_guid = warehouse_guid AND lead IS NOT NULL GROUP BY ALL
"""

RAW_SUPPLIER_GRID = f"""
SELECT fabricator_guid AS PlacementFromId, warehouse_guid AS PlacementToId, code AS warehouse_id,
    median(lead) AS p50, quantile_cont(lead, 0.9) AS p90, avg(lead) AS mean
FROM (SELECT *, {parse_warehouse_code_sql("warehouse_id")} AS code FROM {CSV_ROWS})
WHERE is_from_supplier = '1' AND lead IS NOT NULL AND code IS NOT NULL AND fabricator_guid || warehouse_guid IS NOT NULL
GROUP BY 1, 2, 3
"""

SUPPLIER_DRILLDOWN = f"""
SELECT fabricator_guid AS PlacementFromId, warehouse_guid AS PlacementToId, 1 AS IsFromSupplier,
    quantile_cont(lead, 0.9) AS DaysTo, median(lead) AS DaysFrom, avg(lead) AS mean,
    row_number() OVER (PARTITION BY fabricator_guid ORDER BY warehouse_guid) - 1 AS row_index
FROM {CSV_ROWS} SEMI JOIN watched_lanes USING (fabricator_guid)
WHERE is_from_supplier = '1' AND lead IS NOT NULL AND warehouse_guid IS NOT NULL
GROUP BY fabricator_guid, warehouse_guid
"""

SUPPLIER_DATASET_EXPORT = f"""
SELECT received AS date_receipt, ordered AS date_orders, warehouse_id, warehouse_guid AS PlacementToId,
    fabricator_guid AS PlacementFromId, 1 AS IsFromSupplier, offer AS OFFER_ID, seconds AS difference_seconds,
    lead AS delivery
FROM {CSV_ROWS} WHERE is_from_supplier = '1'
"""

LANE_STUDY_RUN = f"""
WITH watched_lanes AS (
    SELECT '35f59521-a547-41bc-a790-a4163572f398' AS fabricator_guid,
        unnest(['f00c02db-f5b0-46e3-ad23-f1bb6daa99d7', 'd5597516-073f-4e3a-ad03-fa16aba9bcdc']) AS warehouse_guid),
deciles AS (FROM ({LANE_DECILES}) SEMI JOIN watched_lanes USING (fabricator_guid, warehouse_guid))
SELECT 'extract' AS output, warehouse_guid, warehouse_id, IsFromSupplier, 'rows' AS measure, count(*)::DOUBLE AS value
FROM ({LANE_EXTRACT}) GROUP BY ALL
UNION ALL SELECT 'deciles', warehouse_guid, warehouse_id, IsFromSupplier, measure, value
FROM deciles UNPIVOT (value FOR measure IN (p10, p20, p30, p40, p50, p60, p70, p80, p90, p100))
UNION ALL SELECT 'drilldown', PlacementToId, NULL, '1', measure, value
FROM ({SUPPLIER_DRILLDOWN}) UNPIVOT (value FOR measure IN (DaysFrom, DaysTo, mean))
"""
