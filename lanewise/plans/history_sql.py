"""DuckDB reference queries for the jobs in :mod:`lanewise.plans.history`."""

from lanewise.plans.shared_sql import (
    DELIVERY_COLUMNS,
    FEED,
    FIRST_REFRESH_CTES,
    HISTORY,
    chart,
    parse_warehouse_code_sql,
    fetch_batch_sql,
    ranges,
    slide_history_sql,
    typed_deliveries_sql,
)

_PERIOD_BOUND_FORMAT = "'%d.%m.%Y %H:%M:%S'"


def _report_date_sql(week: int) -> str:
    return f"(TIMESTAMP '2024-07-01' + INTERVAL {week} WEEK)"


def _refresh_ctes_sql(week: int) -> str:
    old_history = f"history_{week - 1}"
    batch = f"batch_{week}"
    return f"""{batch} AS MATERIALIZED {fetch_batch_sql(old_history, _report_date_sql(week))},
    history_{week} AS MATERIALIZED {slide_history_sql(old_history, batch)}"""


def _ledger_entry_sql(week: int) -> str:
    old_history = f"history_{week - 1}"
    batch = f"batch_{week}"
    new_history = f"history_{week}"
    report_date = _report_date_sql(week)
    return f"""
    SELECT {report_date}::DATE AS report_date,
        (SELECT strftime(max(received) + INTERVAL 24 HOUR, {_PERIOD_BOUND_FORMAT}) FROM {old_history}) AS period_start,
        strftime({report_date}, {_PERIOD_BOUND_FORMAT}) AS period_end,
        count(*) FILTER (added AND is_from_supplier = 1) AS supplier_rows,
        count(*) FILTER (added AND is_from_supplier = 0) AS transfer_rows,
        (SELECT count(*) FROM {old_history}) - count(*) FILTER (NOT added) AS removed_rows,
        count(*) AS history_rows, min(received) AS first_receipt, max(received) AS last_receipt,
        (SELECT count(*) FROM {ranges(new_history, report_date)} WHERE EXISTS (FROM {batch})) AS range_rows,
        (SELECT count(*) FROM {chart(new_history, report_date)} WHERE EXISTS (FROM {batch})) AS chart_rows
    FROM {new_history}"""


def _preview_sql(week: int) -> str:
    return f"""
    SELECT {_report_date_sql(week)}::DATE AS report_date,
        (SELECT min(received) FROM history) AS first_receipt, (SELECT max(received) FROM history) AS last_receipt,
        count(*) AS batch_rows, max(received) AS batch_end
    FROM {fetch_batch_sql("history", _report_date_sql(week))}"""


WEEKLY_SERVICE_RUN = f"""{FIRST_REFRESH_CTES}
SELECT * FROM (
    SELECT unnest(['site', 'erp']) AS target, PlacementFromId AS origin, PlacementToId AS destination,
        IsFromSupplier, Offer, DaysTo, DaysFrom
    FROM {ranges("refreshed", _report_date_sql(1))}
    UNION ALL BY NAME
    SELECT 'charts' AS target, guid_manufactorer AS origin, warehouseOuterId AS destination,
        warehouse_id, p10Dates, highDates, lowDates, date, isArrivalOnly
    FROM {chart("refreshed", _report_date_sql(1))})
WHERE EXISTS (FROM batch)
"""

WEEKLY_RUN_LEDGER = f"""
WITH history_0 AS MATERIALIZED {HISTORY}, feed AS MATERIALIZED {FEED}, {", ".join(map(_refresh_ctes_sql, range(1, 9)))}
{" UNION ALL ".join(map(_ledger_entry_sql, range(1, 9)))}
"""

NEW_DATA_GATE = f"""
WITH history AS {HISTORY}, feed AS {FEED}
SELECT report_date, first_receipt, last_receipt,
    strftime(last_receipt + INTERVAL 24 HOUR, {_PERIOD_BOUND_FORMAT}) AS period_start, strftime(report_date, {_PERIOD_BOUND_FORMAT}) AS period_end,
    batch_rows, batch_rows > 0 AS is_new_data,
    abs(date_diff('second', last_receipt, batch_end)) // 86400 AS shift_days,
    first_receipt + to_days(shift_days::INT) AS cutoff
FROM ({_preview_sql(0)} UNION ALL {_preview_sql(1)})
"""

HISTORY_REFRESH = f"{FIRST_REFRESH_CTES} SELECT {DELIVERY_COLUMNS} FROM refreshed"

HISTORY_DATABASE_REPLACE = HISTORY_REFRESH

OVERLAPPING_HISTORY_REFRESH = f"""
WITH history AS {HISTORY}, unknown AS (
    SELECT {DELIVERY_COLUMNS} FROM {FEED}
    WHERE posted_at <= TIMESTAMP '2024-07-08' AND received <= TIMESTAMP '2024-07-08'
        AND coalesce(received >= (SELECT max(received) FROM history) - INTERVAL 14 DAY, true)
    EXCEPT ALL SELECT {DELIVERY_COLUMNS} FROM history),
batch AS {typed_deliveries_sql("unknown")}
SELECT {DELIVERY_COLUMNS}, added FROM {slide_history_sql("history", "batch", forward_only=True)}
"""

HISTORY_BACKFILL = f"""
WITH history AS {HISTORY}, batch AS (
    SELECT * FROM {FEED}
    WHERE received <= TIMESTAMP '2024-07-15'
        AND coalesce(received >= (SELECT max(received) FROM history) + INTERVAL 8 DAY, true))
SELECT {DELIVERY_COLUMNS}, added FROM {slide_history_sql("history", "batch")}
"""

HISTORY_BOOTSTRAP = f"""
SELECT {DELIVERY_COLUMNS} FROM {FEED}
WHERE received BETWEEN TIMESTAMP '2024-06-17' AND TIMESTAMP '2024-08-26' AND posted_at <= TIMESTAMP '2024-08-26'
"""

LATE_ROWS_MERGE = f"""
SELECT {DELIVERY_COLUMNS}, false AS added FROM delivery_history
UNION ALL
SELECT *, true FROM (
    SELECT {DELIVERY_COLUMNS} FROM {FEED} WHERE received < TIMESTAMP '2024-07-01'
    EXCEPT ALL SELECT {DELIVERY_COLUMNS} FROM delivery_history)
"""

PERIOD_RELOAD = f"""
WITH served AS (SELECT * FROM {FEED} WHERE received >= TIMESTAMP '2024-06-17' AND received < TIMESTAMP '2024-07-01')
SELECT {DELIVERY_COLUMNS}, false AS reloaded FROM {HISTORY}
WHERE received IS NULL OR received < TIMESTAMP '2024-06-17' OR received >= TIMESTAMP '2024-07-01'
    OR NOT EXISTS (FROM served)
UNION ALL SELECT {DELIVERY_COLUMNS}, true FROM served
"""

HISTORY_MONTHLY_SNAPSHOT = f"""
SELECT coalesce(strftime(received, '%Y-%m'), 'unknown') AS receipt_month, count(*) AS row_count,
    count(*) FILTER (is_from_supplier = 1) AS supplier_rows, count(*) FILTER (ordered IS NULL) AS undated_orders,
    min(received) AS first_receipt, max(received) AS last_receipt
FROM {HISTORY} GROUP BY 1
"""

STRICT_SERVICE_RUN = f"""{FIRST_REFRESH_CTES},
    held AS (SELECT *, if(added, 'batch', 'history') AS source FROM refreshed)
SELECT source, column_name, value, count(*) AS row_count
FROM (
    SELECT 'history' AS source, 'date_receipt' AS column_name, date_receipt AS value
    FROM history WHERE date_receipt IS NOT NULL AND received IS NULL
    UNION ALL SELECT source, 'date_orders', date_orders FROM held WHERE date_orders IS NOT NULL AND ordered IS NULL
    UNION ALL SELECT source, 'warehouse_id', warehouse_id
    FROM held WHERE is_from_supplier = 1 AND ({parse_warehouse_code_sql("warehouse_id")}) IS NULL)
WHERE EXISTS (FROM batch) GROUP BY ALL
"""
