"""DuckDB reference queries for :mod:`lanewise.plans.inspection`. Sampling jobs have no single expected result."""

from lanewise.plans.shared_sql import DELIVERY_COLUMNS, HISTORY, RECORD_COLUMNS


def _endpoint_counts_sql(scope: str, predicate: str) -> str:
    return f"""
    SELECT '{scope}' AS scope, count(*) AS deliveries,
        count(DISTINCT fabricator_guid) AS origins, count(DISTINCT warehouse_guid) AS destinations,
        count(DISTINCT (fabricator_guid, warehouse_guid)) FILTER (fabricator_guid || warehouse_guid IS NOT NULL)
            AS lanes,
        count(DISTINCT (item_guid, item_charac_guid)) FILTER (item_guid || item_charac_guid IS NOT NULL) AS offers
    FROM delivery_history WHERE {predicate}"""


def _column_profile_sql(position: int, column: str) -> str:
    return f"""
    SELECT '{column}' AS column_name, {position} AS position,
        '{"int" if column == "is_from_supplier" else "string"}' AS data_type, count(*) AS row_count,
        count({column}) AS non_null, count(*) FILTER ({column}::VARCHAR = '') AS empty,
        max(length({column}::VARCHAR))::INT AS max_length
    FROM delivery_history"""


TABLE_PROFILE = " UNION ALL ".join(
    _column_profile_sql(position, name.strip())
    for position, name in enumerate(DELIVERY_COLUMNS.split(","), 1)
)

DISTINCT_ENDPOINT_COUNTS = f"""
{_endpoint_counts_sql("all", "true")}
UNION ALL {_endpoint_counts_sql("supplier", "is_from_supplier = 1")}
UNION ALL {_endpoint_counts_sql("transfer", "is_from_supplier = 0")}
"""

DISTINCT_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name}::VARCHAR AS value, count(*) AS row_count FROM delivery_history GROUP BY 2"
    for name in ("is_from_supplier", "fabricator_guid", "warehouse_guid")
)

EARLIEST_RECEIPTS = f"""
SELECT row_number() OVER (ORDER BY received, {RECORD_COLUMNS.replace(",", " NULLS FIRST,")} NULLS FIRST)::INT AS position,
    {DELIVERY_COLUMNS}
FROM {HISTORY} WHERE is_from_supplier = 1 AND received IS NOT NULL ORDER BY 1 LIMIT 10
"""
