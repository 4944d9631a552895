"""Tests for column expressions, using Python's standard library parsers as a reference where available."""

import csv
import json
import random
from datetime import date, datetime
from functools import partial
from itertools import product

import pytest
from pyspark.sql.functions import array_size, col

from lanewise.functions import deliveries, text, times
from lanewise.periods import DAY, Period, to_epoch_millis, moved, weekly_date_range
from lanewise.schemas import RECORD_COLUMNS
from lanewise.session import create_small_dataframe
from tests.building import EDGE_CASE_STRINGS, MALFORMED_TIMES, csv_line


def evaluate_expression(spark, expr_fn, values):
    df = create_small_dataframe(
        spark, "value string", [{"value": value} for value in values]
    )
    return df.select(expr_fn(col("value"))).toArrow().column(0).to_pylist()


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    assert set(
        evaluate_expression(spark, times.parse_time, [None, *MALFORMED_TIMES])
    ) == {None}
    assert evaluate_expression(spark, times.parse_time, ["2024-02-29T23:59:59"]) == [
        datetime(2024, 2, 29, 23, 59, 59)
    ]


def test_parse_time_matches_strict_python_parser_on_fuzzed_input(spark):
    def parse_strict(value):
        try:
            parsed = datetime.fromisoformat(value)
        except ValueError:
            return None
        return parsed if len(value) == 19 and parsed.isoformat() == value else None

    # Synthetic timestamps: every combination of field widths and suffixes, plus random mutations of valid values.
    parts = [
        ["", " ", "+", "-"],
        ["024", "2024", "02024", "002024"],
        ["-7", "-07"],
        ["-5", "-05"],
        "T ",
        ["1", "01"],
    ]
    parts += [
        ["", ":2", ":02"],
        ["", ":3", ":03"],
        ["", " ", "\n", "Z", ".", ".5", "+3", "+3:00", ":0", ":00", "UT"],
    ]
    values = ["".join(combination) for combination in product(*parts)]
    rng = random.Random(0)
    for _ in range(50_000):
        value = rng.choice(
            ["2024-02-29T23:59:59", "0001-01-01T00:00:00", "1999-10-10T10:10:10"]
        )
        for _ in range(rng.randrange(1, 4)):
            pos = rng.randrange(len(value))
            value = (
                value[:pos]
                + rng.choice(["", *"0123456789-:.+TZ \t\x7fя"])
                + value[pos + rng.randrange(2) :]
            )
        values.append(value)
    actual = evaluate_expression(spark, times.parse_time, values)
    assert [
        value for value, parsed in zip(values, actual) if parsed != parse_strict(value)
    ] == []


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_timestamps_are_independent_of_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    dst_gap = "2021-03-14T02:30:00"
    date_line_gap = "2011-12-30T12:00:00"
    values = [dst_gap, date_line_gap, "0001-01-01T00:00:00", "9999-12-31T23:59:59"]
    assert (
        evaluate_expression(
            spark, lambda value: times.format_time(times.parse_time(value)), values
        )
        == values
    )

    def evaluate_in_dst_gap(expr_fn):
        return evaluate_expression(
            spark, lambda value: expr_fn(times.parse_time(value)), [dst_gap]
        )[0]

    next_day = times.time_literal(datetime(2021, 3, 15, 2, 30))
    assert (
        evaluate_in_dst_gap(
            lambda timestamp: times.seconds_between(timestamp, next_day)
        )
        == 86_400
    )
    assert evaluate_in_dst_gap(times.format_period_bound) == "14.03.2021 02:30:00"
    assert evaluate_in_dst_gap(times.monday_of) == date(2021, 3, 8)


def test_lead_time_is_elapsed_time_floored_to_days(spark):
    order_time = times.time_literal(datetime(2024, 1, 10, 20))
    receipt_times = [
        "2024-01-11T08:00:00",
        "2024-01-10T19:00:00",
        "2024-01-21T19:59:59",
        "2024-01-21T20:00:00",
    ]
    lead_times = evaluate_expression(
        spark,
        lambda value: times.whole_days_between(order_time, times.parse_time(value)),
        receipt_times,
    )
    assert lead_times == [0, -1, 10, 11]


def test_parse_period_bound_is_strict_except_for_single_digit_hours(spark):
    assert set(
        evaluate_expression(
            spark,
            times.parse_period_bound,
            ["10.01.2021 7:05:00", "10.01.2021 07:05:00"],
        )
    ) == {datetime(2021, 1, 10, 7, 5)}
    invalid_bounds = [
        None,
        "",
        "1.01.2021 07:05:00",
        "31.06.2021 07:05:00",
        "10.01.2021 24:00:00",
        "2021-01-10 07:05:00",
    ]
    assert set(
        evaluate_expression(spark, times.parse_period_bound, invalid_bounds)
    ) == {None}


def test_warehouse_number_parses_only_plain_digits(spark):
    assert evaluate_expression(
        spark, deliveries.warehouse_number, ["002", " 2  ", "9" * 18]
    ) == [2, 2, 10**18 - 1]
    invalid_codes = [
        None,
        "",
        " ",
        "12.0",
        "+2",
        "-2",
        "1 2",
        "\t2",
        "2\n",
        "٢",
        "1" * 19,
    ]
    assert set(
        evaluate_expression(spark, deliveries.warehouse_number, invalid_codes)
    ) == {None}


def test_parses_lines_from_python_csv_writer(spark):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('a", \\я😀', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(2_000)
    ]
    records += [
        EDGE_CASE_STRINGS[:4],
        EDGE_CASE_STRINGS[4:],
        ['"' * 50_000, "," * 50_000, "", ""],
    ]
    lines = [
        csv_line(record, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        for record in records
    ]
    assert evaluate_expression(spark, text.csv_fields, lines) == records
    for field_count in (3, 4, 5):
        assert set(
            evaluate_expression(
                spark, partial(text.is_csv_record, fields=field_count), lines
            )
        ) == {field_count == 4}


def test_rejects_csv_lines_with_invalid_quoting(spark):
    # The malformed input is synthetic.
    lines = [None, '"open,b', 'a"b,c', '"a"b,c', 'a, "b"']
    assert set(
        evaluate_expression(spark, partial(text.is_csv_record, fields=2), lines)
    ) == {False}


def test_pages_are_valid_iff_python_parses_an_array_of_objects(spark):
    def count_records(body):
        try:
            value = json.loads(body)
        except ValueError:
            return None
        return (
            len(value)
            if isinstance(value, list) and all(isinstance(item, dict) for item in value)
            else None
        )

    # Synthetic page bodies with random mutations.
    rng = random.Random(0)
    valid_bodies = [
        '[{"item_id": "a", "x": [1, {"y": null}]}, {"warehouse_id": 12}]',
        "[]",
        '[{}, {"item_id": true}]',
    ]
    bodies = [
        "[],[]",
        "[]]",
        "[]], [[]",
        "{}",
        "null",
        "[[]]",
        "[{'item_id': 'a'}]",
        '[{"item_id": "a"},]',
    ]
    for _ in range(5_000):
        body = rng.choice(valid_bodies)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(body) + 1)
            body = (
                body[:pos]
                + rng.choice(["", *'[]{}",:1 x\\\n'])
                + body[pos + rng.randrange(3) :]
            )
        bodies.append(body)
    counts = evaluate_expression(
        spark, lambda body: array_size(text.json_records(body)), bodies
    )
    assert [
        body for body, count in zip(bodies, counts) if count != count_records(body)
    ] == []


def test_page_values_are_decoded_and_matched_by_exact_key(spark):
    body = '[{"ITEM_ID": "no", "extra": {"item_guid": "no"}, "warehouse_id": 12, "item_id": "\\u044f \\"q\\" "}]'
    assert evaluate_expression(spark, text.json_records, [body]) == [
        [{**dict.fromkeys(RECORD_COLUMNS), "warehouse_id": "12", "item_id": 'я "q" '}]
    ]


def test_report_date_is_interpreted_in_given_time_zone():
    assert to_epoch_millis(datetime(2021, 2, 1), "UTC") == 1_612_137_600_000
    assert (
        to_epoch_millis(datetime(2021, 2, 1), "Asia/Yekaterinburg") == 1_612_119_600_000
    )


def test_period_boundaries_and_date_helpers():
    january, february, march = (datetime(2024, month, 1) for month in (1, 2, 3))
    assert Period(january, march).covers(january, march)
    assert not Period.before(march).covers(january, march)
    assert Period(february).overlaps(january, february)
    assert not Period(march, january).overlaps(january, march)
    assert not Period.before(datetime.min).overlaps(datetime.min, datetime.max)
    assert moved(datetime(9999, 12, 31), DAY) == datetime.max
    assert [day.day for day in weekly_date_range(january, february)] == [
        1,
        8,
        15,
        22,
        29,
    ]
