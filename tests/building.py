"""Builders for small test tables. All rows are synthetic, including the malformed ones."""

import csv
import io
import json
import random
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise.operators.prepare import parse_times, filter_usable_deliveries
from lanewise.rules import DELIVERY_TYPES, PLACEHOLDER_GUID
from lanewise.schemas import (
    DELIVERY_SCHEMA,
    DELIVERY_COLUMNS,
    RECORD_COLUMNS,
    TABLE_SCHEMAS,
)
from lanewise.session import create_small_dataframe

MALFORMED_TIMES = [
    "",
    "2024-06-20",
    "20.06.2024 10:00:00",
    "2024-06-20 10:00:00",
    "2024-07-05T10:00:00Z",
    "2024-07-05T10:00:00.5",
    "2024-07-05T10:00:0Z",
    "2024-07-05T10:00:00\n",
    " 2024-07-05T10:00:00",
    "2024-7-5T10:00:00",
    "2024-02-30T10:00:00",
    "2024-07-05T24:00:00",
    "2024-07-05T25:00:00",
    "2024-07-05T10:00:60",
    "0000-01-01T00:00:00",
    "٢٠٢٤-07-05T10:00:00",
]
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    "склад 😀",
    "a/b=c%20",
    "long " * 3000,
]


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def delivery(
    received="2024-06-20T12:00:00",
    lead=3,
    origin="S1",
    destination="W1",
    item="A",
    channel=1,
    **others,
):
    """Build a history row. ``date_orders`` defaults to ``lead`` days before the receipt time."""
    if "date_orders" not in others:
        others["date_orders"] = (
            datetime.fromisoformat(received) - timedelta(days=lead)
        ).isoformat()
    return {
        "date_receipt": received,
        "warehouse_id": "001",
        "warehouse_guid": destination,
        "fabricator_id": "F",
        "fabricator_guid": origin,
        "item_id": "I",
        "item_guid": item,
        "item_charac_id": "V",
        "item_charac_guid": "x",
        "is_from_supplier": channel,
        **others,
    }


def posted(row, at=None):
    """Convert a history row to a feed row. The posting time ``at`` defaults to the receipt time."""
    delivery_type = DELIVERY_TYPES.get(row["is_from_supplier"], "some other type")
    return {
        **row,
        "delivery_type": delivery_type,
        "posted_at": datetime.fromisoformat(at or row["date_receipt"]),
    }


def as_tuples(rows):
    """Convert history rows to tuples in schema column order."""
    return [tuple(row[column] for column in DELIVERY_COLUMNS) for row in rows]


def text(spark, rows):
    """Create a DataFrame of raw history rows, with timestamps left as strings."""
    return create_small_dataframe(spark, DELIVERY_SCHEMA, rows)


def make_typed_deliveries(spark, rows):
    """Create a DataFrame of history rows with parsed timestamps."""
    return parse_times(text(spark, rows))


def make_usable_deliveries(spark, rows):
    """Create a typed DataFrame of history rows, filtered to usable deliveries."""
    return filter_usable_deliveries(make_typed_deliveries(spark, rows))


def write_tables(data_dir, **tables):
    """Append one Parquet file to each named table in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def csv_line(values, quoting=csv.QUOTE_MINIMAL):
    """Format values as one RFC 4180 CSV line."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def generate_edge_case_tables(seed=1):
    """Generate all tables with nulls, duplicates, malformed strings and timestamps exactly on the jobs' boundaries."""
    rng = random.Random(seed)
    history = _generate_deliveries(rng, 900, datetime(2024, 3, 1), days=122)
    history += [
        delivery("2024-07-01T10:00:00"),
        delivery("2024-05-31T00:00:00"),
        delivery("2024-05-30T23:59:59"),
    ]
    # 02:30 on 2024-03-10 falls in the daylight saving time gap in New York.
    history += [
        delivery("2024-03-11T02:30:00", lead=1),
        delivery("2024-03-10T02:30:00"),
    ]
    history += [delivery("2024-06-24T00:00:00")] * 400

    source_rows = _generate_deliveries(
        rng, 400, datetime(2024, 6, 14), days=32
    ) + rng.sample(history, 150)
    feed = [posted(row, _generate_posting_time(rng, row)) for row in source_rows]
    feed += [
        posted(delivery(timestamp))
        for timestamp in (
            "2024-07-02T09:59:59",
            "2024-07-02T10:00:00",
            "2024-07-08T00:00:00",
        )
    ]
    orders = [
        {**row, "order_line_id": line_id}
        for line_id, row in enumerate(rng.choices(source_rows, k=150))
    ]
    lanes = [
        ("S1", "W1"),
        ("S1", "W1"),
        ("S2", None),
        (None, "W2"),
        ("W1", "W1"),
        ("s1", "W2"),
        ("S1 ", "W1"),
    ]
    return {
        "delivery_history": history,
        "feed_deliveries": sorted(feed, key=lambda row: row["posted_at"]),
        "open_orders": orders,
        "feed_requests": _requests(),
        "feed_responses": _generate_responses(rng, source_rows),
        "delivery_csv_lines": _generate_csv_lines(rng, history),
        "watched_lanes": [
            {
                "watch_id": watch_id,
                "fabricator_guid": origin,
                "warehouse_guid": destination,
            }
            for watch_id, (origin, destination) in enumerate(lanes)
        ],
    }


def generate_patterned_tables(seed=1):
    """Generate six months of orders whose lead times depend on origin, destination, item and weekday.

    Edge-case rows are mixed in. Orders still open on 1 July 2024 arrive later in the feed.
    """
    rng = random.Random(seed)
    snapshot = datetime(2024, 7, 1)
    suppliers = {f"P{i}": rng.uniform(5, 40) for i in range(12)}
    warehouses = {f"D{i}": rng.uniform(0.7, 1.5) for i in range(9)}
    lanes = [
        (src, dst, 1, days * factor)
        for src, days in suppliers.items()
        for dst, factor in warehouses.items()
    ]
    lanes += [
        (src, dst, 0, rng.uniform(3, 15))
        for src in warehouses
        for dst in warehouses
        if src != dst
    ]
    rows = []
    for origin, destination, channel, days in rng.choices(lanes, k=8_000):
        ordered_at = snapshot - timedelta(hours=rng.randrange(1, 180 * 24))
        item = rng.choice("ABCDE")
        days *= (
            (1.5 if item == "E" else 1)
            * (1.3 if ordered_at.weekday() == 4 else 1)
            * rng.lognormvariate(0, 0.2)
        )
        lead = max(1, round(days))
        rows.append(
            delivery(
                (ordered_at + timedelta(lead)).isoformat(),
                lead,
                origin,
                destination,
                item,
                channel,
            )
        )
    edge_cases = _generate_deliveries(rng, 200, datetime(2024, 3, 1), days=122)
    open_orders = [row for row in rows if row["date_receipt"] >= snapshot.isoformat()]
    return {
        "delivery_history": [
            row for row in rows if row["date_receipt"] < snapshot.isoformat()
        ]
        + edge_cases,
        "open_orders": [
            {**row, "order_line_id": line_id}
            for line_id, row in enumerate(open_orders + edge_cases)
        ],
        "feed_deliveries": [posted(row) for row in open_orders],
    }


def _generate_deliveries(rng, count, start, days):
    def maybe_replace(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    warehouses = ["W1", "W1", "W2", "W3", "W4", "Ж5"]
    rows = []
    for _ in range(count):
        channel = maybe_replace(rng.randrange(2), 2, -1)
        received = start + timedelta(
            days=rng.randrange(days), minutes=rng.choice([0, 0, 30, 60, 91, 600, 1439])
        )
        lead_time = timedelta(
            days=maybe_replace(rng.randrange(1, 12), -2, 0, 60, 366),
            seconds=rng.choice([0, 0, 1, -1]),
        )
        origin = rng.choice(["S1", "S1", "S2", "S3"] if channel else warehouses)
        row = delivery(
            maybe_replace(received.isoformat(), None, None, *MALFORMED_TIMES),
            origin=maybe_replace(origin, None, "", "s1", "S1 ", "W2", PLACEHOLDER_GUID),
            destination=maybe_replace(
                rng.choice(warehouses), None, "", PLACEHOLDER_GUID
            ),
            item=maybe_replace(rng.choice("AABC"), None, "", "A#x"),
            channel=channel,
            date_orders=maybe_replace(
                (received - lead_time).isoformat(), None, None, *MALFORMED_TIMES
            ),
            warehouse_id=maybe_replace(
                rng.choice(["001", "1", " 2 "]),
                None,
                "",
                "1.0",
                "+1",
                "\t1",
                "٣",
                "9" * 19,
            ),
            fabricator_id=maybe_replace("F", None, *EDGE_CASE_STRINGS),
            item_id=maybe_replace("I", None, *EDGE_CASE_STRINGS),
            item_charac_id=maybe_replace("7", None, " -7.50 "),
            item_charac_guid=maybe_replace(rng.choice("xy"), None, ""),
        )
        rows += [row] * maybe_replace(1, 2, 3)
    return rows


def _generate_posting_time(rng, row):
    is_parseable = row["date_receipt"] not in (None, *MALFORMED_TIMES)
    received = (
        datetime.fromisoformat(row["date_receipt"])
        if is_parseable
        else datetime(2024, 7, 3)
    )
    delay = timedelta(
        hours=rng.choice([-3, 0, 0, 5, 24, 168]),
        microseconds=rng.choice([0, 0, 1, 987_654]),
    )
    return (received + delay).isoformat()


def _requests():
    supplier = DELIVERY_TYPES[1]
    transfer = DELIVERY_TYPES[0]
    request_params = [
        ("01.07.2024 00:00:00", "08.07.2024 00:00:00", supplier),
        ("01.07.2024 0:00:00", "08.07.2024 0:00:00", supplier),
        ("01.01.1990 00:00:00", "31.12.2050 23:59:59", transfer),
        ("02.07.2024 10:00:00", "02.07.2024 10:00:00", supplier),
        ("08.07.2024 00:00:00", "01.06.2024 00:00:00", transfer),
        ("31.06.2024 00:00:00", "08.07.2024 00:00:00", supplier),
        ("1.07.2024 00:00:00", "08.07.2024 00:00:00", supplier),
        ("2024-07-01 00:00:00", "08.07.2024 00:00:00", supplier),
        ("01.07.2024 00:00:00", None, transfer),
        ("01.07.2024 00:00:00", "08.07.2024 00:00:00", supplier.lower()),
        ("01.07.2024 00:00:00", "08.07.2024 00:00:00", None),
    ]
    columns = ("period_start", "period_end", "delivery_type")
    return [
        {"request_id": request_id, **dict(zip(columns, params))}
        for request_id, params in enumerate(request_params)
    ]


def _generate_responses(rng, rows):
    def generate_body():
        records = [
            {key: row[key] for key in rng.sample(RECORD_COLUMNS, 9)}
            for row in rng.sample(rows, 4)
        ]
        records += [
            {
                **records[0],
                "warehouse_id": 17,
                "extra": {"item_id": "nested"},
                "ITEM_ID": "other",
            },
            {},
        ]
        return json.dumps(
            records, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )

    malformed_bodies = [
        None,
        "",
        "<html></html>",
        '{"error": 1}',
        '["none"]',
        "[null]",
        "[{}, 1]",
        "[] []",
        generate_body()[:-1],
    ]
    payloads = [(rng.choice([0, 2, 9, 10, 99]), generate_body()) for _ in range(20)]
    payloads += [(2, body) for body in malformed_bodies] + [(3, "[]"), (3, " [ ]\n")]
    responses = [
        {
            "response_id": response_id,
            "request_id": request_id,
            "fetched_at": datetime(2024, 7, 8),
            "body": body,
        }
        for response_id, (request_id, body) in enumerate(payloads)
    ]
    return responses + rng.choices(responses, k=15)


def _generate_csv_lines(rng, rows):
    quoting = [csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
    valid_lines = [csv_line(values, rng.choice(quoting)) for values in as_tuples(rows)]
    base_line = csv_line(as_tuples([delivery()])[0])
    malformed_lines = [
        None,
        "",
        "," * 10,
        base_line + ",",
        base_line[:-2],
        base_line[:-1],
        base_line[:-1] + "yes",
        base_line.replace("S1", '"S1'),
    ]
    lines = ["\ufeff" + ",".join(DELIVERY_COLUMNS), *valid_lines, *malformed_lines]
    return [
        {
            "line_id": line_no,
            "file_name": "export.csv",
            "line_no": line_no,
            "line": line,
        }
        for line_no, line in enumerate(lines, 1)
    ]
