"""Shared SQL fragments for the DuckDB reference queries that the jobs are tested against.

The queries favor clarity over performance and hard-code the example arguments. They share no code or constants
with the Spark implementation, so a bug on either side shows up as a mismatch.
"""

RECORD_COLUMNS = """date_receipt, date_orders, warehouse_id, warehouse_guid, fabricator_id, fabricator_guid,
    item_id, item_guid, item_charac_id, item_charac_guid"""
DELIVERY_COLUMNS = f"{RECORD_COLUMNS}, is_from_supplier"
LANE_KEYS = "fabricator_guid, warehouse_guid, is_from_supplier"
CHANNEL_EXPR = "CASE delivery_type WHEN 'От поставщиков' THEN 1 WHEN 'Со свободных остатков' THEN 0 END"
PLACEHOLDER_GUID = "'00000000-0000-0000-0000-000000000000'"

DAYS_FROM = (
    "if(is_from_supplier = 1, quantile_cont(lead, 0.5), quantile_cont(lead, 0.3))"
)
DAYS_TO = "if(is_from_supplier = 1, quantile_cont(lead, 0.9), quantile_cont(lead, 0.7))"
ROUNDED_BOUNDS = f"round({DAYS_FROM}, 6) AS days_from, round({DAYS_TO}, 6) AS days_to"


def parse_time_sql(column: str) -> str:
    """Return SQL that parses a string column as a timestamp, yielding NULL if it is malformed."""
    return f"""CASE WHEN regexp_full_match({column}, '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d') AND {column} >= '0001'
        THEN try_strptime({column}, '%Y-%m-%dT%H:%M:%S') END"""


def elapsed_days_sql(start: str, end: str) -> str:
    """Return SQL for the number of days between two timestamps, rounded down."""
    return f"floor(date_diff('second', {start}, {end}) / 86400)::BIGINT"


def parse_warehouse_code_sql(column: str) -> str:
    """Return SQL that parses a warehouse code as an integer, yielding NULL if it is malformed."""
    return f"CASE WHEN regexp_full_match({column}, ' *\\d{{1,18}} *') THEN trim({column})::BIGINT END"


def typed_deliveries_sql(deliveries: str) -> str:
    """Return SQL that adds ``received``, ``ordered``, ``seconds``, ``lead`` and ``offer`` to deliveries."""
    return f"""(
    SELECT *, date_diff('second', ordered, received) AS seconds, {elapsed_days_sql("ordered", "received")} AS lead,
        item_guid || '#' || item_charac_guid AS offer
    FROM (SELECT *, {parse_time_sql("date_receipt")} AS received, {parse_time_sql("date_orders")} AS ordered FROM {deliveries}))"""


def usable_deliveries_sql(typed_deliveries: str) -> str:
    """Return SQL that filters the output of :func:`typed_deliveries_sql` to rows valid for reporting."""
    return f"""(
    SELECT * FROM {typed_deliveries}
    WHERE lead > 0 AND is_from_supplier IN (0, 1)
        AND fabricator_guid <> warehouse_guid AND fabricator_guid <> {PLACEHOLDER_GUID})"""


def ranges(typed_deliveries: str, report_date: str) -> str:
    """Return SQL for the range report."""
    return f"""(
    SELECT fabricator_guid AS PlacementFromId, warehouse_guid AS PlacementToId, is_from_supplier AS IsFromSupplier,
        grain AS Offer, {DAYS_TO} AS DaysTo, {DAYS_FROM} AS DaysFrom
    FROM (SELECT *, unnest([offer, '']) AS grain FROM {usable_deliveries_sql(typed_deliveries)})
    WHERE received >= {report_date} - INTERVAL 31 DAY AND grain IS NOT NULL
    GROUP BY {LANE_KEYS}, grain)"""


def chart(typed_deliveries: str, report_date: str) -> str:
    """Return SQL for the chart report, with a trailing ``deliveries`` count column."""
    return f"""(
    SELECT fabricator_guid AS guid_manufactorer, warehouse_guid AS warehouseOuterId, code AS warehouse_id,
        median(lead) AS p10Dates, greatest(quantile_cont(lead, 0.9), median(lead), avg(lead)) AS highDates,
        greatest(median(lead), avg(lead)) AS lowDates, epoch_ms({report_date}) AS date, true AS isArrivalOnly,
        count(*) AS deliveries
    FROM (SELECT *, {parse_warehouse_code_sql("warehouse_id")} AS code FROM {usable_deliveries_sql(typed_deliveries)})
    WHERE is_from_supplier = 1 AND code IS NOT NULL
    GROUP BY fabricator_guid, warehouse_guid, code)"""


def slide_history_sql(history: str, batch: str, forward_only: bool = False) -> str:
    """Return SQL that drops expired rows and appends a batch flagged ``added``. Both inputs name typed relations."""
    signed_diff = (
        f"date_diff('second', max(received), (SELECT max(received) FROM {batch}))"
    )
    shift_seconds = (
        f"greatest({signed_diff}, 0)" if forward_only else f"abs({signed_diff})"
    )
    cutoff = f"(SELECT min(received) + to_days(({shift_seconds} // 86400)::INT) FROM {history})"
    columns = f"{DELIVERY_COLUMNS}, received, ordered, lead, offer"
    return f"""(
    SELECT {columns}, false AS added FROM {history} WHERE received >= {cutoff} OR NOT EXISTS (FROM {batch})
    UNION ALL SELECT {columns}, true FROM {batch})"""


def fetch_batch_sql(history: str, report_date: str) -> str:
    """Return SQL for the typed batch that a refresh of ``history`` fetches from the ``feed`` relation."""
    return f"""(
    SELECT * FROM feed
    WHERE posted_at <= {report_date} AND received <= {report_date}
        AND coalesce(received >= (SELECT max(received) FROM {history}) + INTERVAL 24 HOUR, true))"""


HISTORY = typed_deliveries_sql("delivery_history")
USABLE = usable_deliveries_sql(HISTORY)
FEED = typed_deliveries_sql(
    f"(SELECT *, {CHANNEL_EXPR} AS is_from_supplier FROM feed_deliveries WHERE {CHANNEL_EXPR} IS NOT NULL)"
)
RANGES = ranges(HISTORY, "TIMESTAMP '2024-07-01'")

FIRST_REFRESH_CTES = f"""
WITH history AS {HISTORY}, feed AS {FEED}, batch AS {fetch_batch_sql("history", "TIMESTAMP '2024-07-08'")},
    refreshed AS {slide_history_sql("history", "batch")}"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_CSV_COLUMNS = ", ".join(
    f"fields[{index}] AS {name.strip()}"
    for index, name in enumerate(DELIVERY_COLUMNS.split(","), 1)
)

CSV_LINES = f"""(
    SELECT line_id, well_formed, fields, {_CSV_COLUMNS}
    FROM (
        SELECT line_id, coalesce(regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{10}}'), false) AS well_formed,
            [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] AS fields
        FROM delivery_csv_lines WHERE line_no > 1))"""
CSV_ROWS = typed_deliveries_sql(f"(SELECT * FROM {CSV_LINES} WHERE well_formed)")

PAGES = """(
    SELECT response_id, request_id, copies,
        CASE WHEN len([1 FOR e IN elements IF e IS NULL OR json_type(e) <> 'OBJECT']) = 0 THEN elements END AS records
    FROM (
        SELECT response_id, request_id, count(*) AS copies,
            CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body -> '$[*]' END END AS elements
        FROM feed_responses GROUP BY response_id, request_id, body))"""


def join_promises_sql(relation: str) -> str:
    """Return SQL that adds ``basis``, ``days_from`` and ``days_to`` by joining on lane, channel and ``offer``."""
    return f"""(
    WITH report AS {RANGES}
    SELECT r.*,
        CASE WHEN o.Offer IS NOT NULL THEN 'offer' WHEN l.Offer IS NOT NULL THEN 'lane' ELSE 'none' END AS basis,
        round(coalesce(o.DaysFrom, l.DaysFrom), 6) AS days_from, round(coalesce(o.DaysTo, l.DaysTo), 6) AS days_to
    FROM {relation} r
    LEFT JOIN report o ON o.PlacementFromId = r.fabricator_guid AND o.PlacementToId = r.warehouse_guid
        AND o.IsFromSupplier = r.is_from_supplier AND o.Offer = r.offer
    LEFT JOIN report l ON l.PlacementFromId = r.fabricator_guid AND l.PlacementToId = r.warehouse_guid
        AND l.IsFromSupplier = r.is_from_supplier AND l.Offer = '')"""
