"""DuckDB reference queries for :mod:`lanewise.plans.network`."""

from lanewise.plans.shared_sql import LANE_KEYS, USABLE

# Both shortest-path queries find the fastest walk per leg count, up to the number of warehouses, then pick the best.
ITEM_REPLENISHMENT_ROUTES = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT item_guid, {LANE_KEYS}, median(lead) AS days,
        count(DISTINCT warehouse_guid) OVER (PARTITION BY item_guid) AS places
    FROM {USABLE} WHERE item_guid IS NOT NULL GROUP BY item_guid, {LANE_KEYS}),
walks(item_guid, warehouse_guid, total_days, legs, supplier_guid) AS (
    SELECT item_guid, warehouse_guid, days, 1, fabricator_guid FROM steps WHERE is_from_supplier = 1
    UNION ALL
    SELECT s.item_guid, s.warehouse_guid, min(total_days + days), legs + 1,
        first(supplier_guid ORDER BY total_days + days, supplier_guid)
    FROM walks w JOIN steps s ON s.item_guid = w.item_guid AND s.fabricator_guid = w.warehouse_guid
    WHERE s.is_from_supplier = 0 AND legs < places GROUP BY s.item_guid, s.warehouse_guid, legs)
SELECT * FROM walks
QUALIFY row_number() OVER (PARTITION BY item_guid, warehouse_guid ORDER BY total_days, legs, supplier_guid) = 1
"""

HUB_TRANSFER_ROUTES = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT fabricator_guid, warehouse_guid, median(lead) AS days, count(*) AS n
    FROM {USABLE} WHERE is_from_supplier = 0 GROUP BY ALL),
direct AS (
    SELECT * FROM steps
    WHERE fabricator_guid = (SELECT fabricator_guid FROM steps GROUP BY 1 ORDER BY sum(n) DESC, 1 LIMIT 1)),
walks(warehouse_guid, hub_guid, total_days, legs, previous_guid) AS (
    SELECT warehouse_guid, fabricator_guid, days, 1, fabricator_guid FROM direct
    UNION ALL
    SELECT s.warehouse_guid, hub_guid, min(total_days + days), legs + 1,
        first(s.fabricator_guid ORDER BY total_days + days, s.fabricator_guid)
    FROM walks w JOIN steps s ON s.fabricator_guid = w.warehouse_guid
    WHERE legs < (SELECT count(DISTINCT warehouse_guid) FROM steps) GROUP BY s.warehouse_guid, hub_guid, legs)
SELECT walks.*, direct.days AS direct_days FROM walks LEFT JOIN direct USING (warehouse_guid)
WHERE warehouse_guid <> hub_guid
QUALIFY row_number() OVER (PARTITION BY warehouse_guid ORDER BY total_days, legs) = 1
"""

TRANSFER_LOOPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT item_guid, fabricator_guid AS sender, warehouse_guid AS receiver
    FROM {USABLE} WHERE is_from_supplier = 0 AND item_guid IS NOT NULL),
reach AS (
    SELECT * FROM links
    UNION
    SELECT r.item_guid, r.sender, l.receiver
    FROM reach r JOIN links l ON l.item_guid = r.item_guid AND l.sender = r.receiver)
SELECT a.item_guid, a.sender AS warehouse_guid, min(a.receiver) AS loop_guid, count(*) AS loop_size
FROM reach a JOIN reach b ON b.item_guid = a.item_guid AND b.sender = a.receiver AND b.receiver = a.sender
GROUP BY ALL
"""

SUPPLIER_DELAY_EXPOSURE = f"""
WITH RECURSIVE shares AS MATERIALIZED (
    SELECT {LANE_KEYS}, count(*) / sum(count(*)) OVER (PARTITION BY warehouse_guid) AS share FROM {USABLE} GROUP BY {LANE_KEYS}),
walks(supplier_guid, warehouse_guid, exposure, legs) AS (
    SELECT fabricator_guid, warehouse_guid, share, 1 FROM shares SEMI JOIN watched_lanes USING (fabricator_guid)
    WHERE is_from_supplier = 1
    UNION ALL
    SELECT supplier_guid, s.warehouse_guid, sum(exposure * share), legs + 1
    FROM walks w JOIN shares s ON s.fabricator_guid = w.warehouse_guid
    WHERE s.is_from_supplier = 0 AND legs < 10 GROUP BY supplier_guid, s.warehouse_guid, legs)
SELECT supplier_guid, warehouse_guid, sum(exposure) AS exposure FROM walks GROUP BY ALL
"""
