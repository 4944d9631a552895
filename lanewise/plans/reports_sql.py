"""DuckDB reference queries for :mod:`lanewise.plans.reports`."""

from lanewise.plans.shared_sql import FIRST_REFRESH_CTES, HISTORY, RANGES, chart, ranges

DELIVERY_RANGES = f"SELECT * FROM {RANGES}"

CHART_STATISTICS = (
    f"""SELECT * EXCLUDE (deliveries) FROM {chart(HISTORY, "TIMESTAMP '2024-07-01'")}"""
)

LEAD_TIME_FACTS = f"""
SELECT received AS date_receipt, ordered AS date_orders, fabricator_guid AS PlacementFromId,
    warehouse_guid AS PlacementToId, warehouse_id, is_from_supplier AS IsFromSupplier, offer AS Offer,
    seconds AS difference_seconds, lead AS delivery
FROM {HISTORY} WHERE lead > 0
"""

RANGES_UPSERT = f"""
WITH known_then AS (SELECT * FROM {HISTORY} WHERE received < TIMESTAMP '2024-06-24')
SELECT PlacementFromId, PlacementToId, IsFromSupplier, Offer,
    round(coalesce(n.DaysTo, o.DaysTo), 6) AS DaysTo, round(coalesce(n.DaysFrom, o.DaysFrom), 6) AS DaysFrom,
    if(n.DaysTo IS NULL, DATE '2024-06-24', DATE '2024-07-01') AS report_date,
    CASE WHEN o.DaysTo IS NULL THEN 'inserted' WHEN n.DaysTo IS NULL THEN 'kept'
        WHEN round(n.DaysTo, 6) = round(o.DaysTo, 6) AND round(n.DaysFrom, 6) = round(o.DaysFrom, 6) THEN 'unchanged'
        ELSE 'updated' END AS change,
    round(o.DaysFrom, 6) AS previous_from, round(o.DaysTo, 6) AS previous_to
FROM {RANGES} n
FULL JOIN {ranges("known_then", "TIMESTAMP '2024-06-24'")} o
    USING (PlacementFromId, PlacementToId, IsFromSupplier, Offer)
"""

INCREMENTAL_CHART_UPDATE = f"""{FIRST_REFRESH_CTES} SELECT * FROM {chart("refreshed", "TIMESTAMP '2024-07-08'")}"""
