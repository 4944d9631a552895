"""Tests that captures are classified against the URL filter lists as of fetch time. All URLs are synthetic."""

import random
import re
from bisect import bisect_right
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, to_date

from lanewise.llm.url_filters import (
    ACTIONS,
    VERDICT_COLUMNS,
    classify_captures,
    build_validity_intervals,
)
from lanewise.session import create_small_dataframe
from tests.comparing import assert_same_rows


def day(day_num):
    return day_num and datetime(2024, 1, day_num)


def make_list_entries_df(spark, *rows):
    records = [
        dict(list_name=name, pattern=pattern, action=action, dated=day(day_num))
        for name, pattern, action, day_num in rows
    ]
    return create_small_dataframe(
        spark,
        "list_name string, pattern string, action string, dated timestamp_ntz",
        records,
    )


def make_captures_df(spark, *rows):
    records = [{"url": url, "fetched_at": day(fetch_day)} for url, fetch_day in rows]
    return create_small_dataframe(
        spark, "url string, fetched_at timestamp_ntz", records
    )


def test_builds_validity_intervals_from_list_entries(spark):
    entries = [
        ("block", 2),
        ("block", 3),
        ("allow", 5),
        ("remove", 7),
        ("remove", 8),
        ("remove", 9),
        ("block", 9),
    ]
    invalid_entries = [("a", "x.test", "remove", None), ("a", "x.test", "forget", 4)]
    invalid_entries += [("a", None, "block", 1), ("a", "/", "block", 1)]
    assert_same_rows(
        build_validity_intervals(
            make_list_entries_df(
                spark,
                *[("a", "HTTP://X.test./", *entry) for entry in entries],
                *invalid_entries,
            )
        ),
        [
            ("a", "x.test", "block", day(2), day(5)),
            ("a", "x.test", "allow", day(5), day(7)),
            ("a", "x.test", "block", day(9), None),
        ],
    )


def test_patterns_match_subdomains_and_full_path_segments_within_validity_interval(
    spark, plans_run
):
    entries = [
        ("a", "bad.test", "block", 5),
        ("a", "bad.test", "remove", 9),
        ("b", "bad.test/ok", "allow", 1),
    ]
    blocked_by_capture = {
        ("http://bad.test", 4): False,
        ("http://bad.test", 5): True,
        ("http://bad.test", 9): False,
        ("HTTPS://me@WWW.Bad.Test.:8080/x?y=/ok#z", 6): True,
        ("bad.test/okay", 6): True,
        ("http://www.bad.test/ok/deeper", 6): False,
        ("http://notbad.test/", 6): False,
        ("http://bad.test.example/", 6): False,
        ("http://bad.test@good.test/bad.test", 6): False,
        ("http://" + "sub." * 20_000 + "bad.test" + "/a" * 20_000, 6): True,
        ("http://[::1]:80/", 6): False,
    }
    expected = [
        (url, day(fetch_day), is_blocked)
        for (url, fetch_day), is_blocked in blocked_by_capture.items()
    ]

    def classify_and_verify():
        classified_df = classify_captures(
            make_captures_df(spark, *blocked_by_capture),
            make_list_entries_df(spark, *entries),
        )
        assert_same_rows(classified_df.select("url", "fetched_at", "blocked"), expected)

    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop", "".join(plans_run(classify_and_verify))
    )


def test_verdicts_match_changelog_replay_with_skewed_host(spark, no_broadcasts):
    rng = random.Random(0)
    hosts = ["test", "a.test", "b.test", "w.a.test"]
    paths = ["", "/p", "/p/q", "/r"]
    patterns = [host + path for host in hosts for path in paths]
    entries = [
        tuple(map(rng.choice, ("xy", patterns, ACTIONS, range(1, 21))))
        for _ in range(90)
    ]
    sorted_entries = sorted(
        entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
    )
    captures = [
        (rng.choice(patterns + ["w.a.test/p/q"] * 10), rng.randint(1, 21))
        for _ in range(1500)
    ]

    def replay_changelog(url, fetch_day):
        latest_actions = {
            (name, pattern): action
            for name, pattern, action, entry_day in sorted_entries
            if entry_day <= fetch_day
        }
        active_matches = [
            (pattern.count("."), pattern.count("/"), action == "block", name, pattern)
            for (name, pattern), action in latest_actions.items()
            if action != "remove" and f".{pattern}/" in f".{url}/"
        ]
        return max(active_matches)[2:] if active_matches else (False, None, None)

    classified_df = classify_captures(
        make_captures_df(spark, *captures), make_list_entries_df(spark, *entries)
    ).drop("valid_from", "valid_to")
    assert_same_rows(
        classified_df,
        [
            (url, day(fetch_day), *replay_changelog(url, fetch_day))
            for url, fetch_day in captures
        ],
    )


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp"])
def test_handles_long_history_with_intervals_from_microseconds_to_years(spark, kind):
    rng = random.Random(0)
    microsecond = timedelta(microseconds=1)
    gaps = [microsecond * round(10 ** rng.uniform(0, 14)) for _ in range(1000)]
    change_times = list(accumulate(gaps, initial=datetime(1950, 1, 1)))
    entries = [
        dict(list_name="a", pattern="x.test", action=ACTIONS[i % 3], dated=changed_at)
        for i, changed_at in enumerate(change_times, 1)
    ]
    fetch_times = [
        changed_at + offset * microsecond
        for changed_at in change_times
        for offset in (-1, 0, 1)
    ] + [datetime(2200, 1, 1)]
    captures = [
        {"number": i, "url": "x.test", "fetched_at": fetched_at}
        for i, fetched_at in enumerate(fetch_times)
    ]
    classified_df = classify_captures(
        create_small_dataframe(
            spark, f"number int, url string, fetched_at {kind}", captures
        ),
        create_small_dataframe(
            spark,
            f"list_name string, pattern string, action string, dated {kind}",
            entries,
        ),
    )
    actions = [
        ACTIONS[bisect_right(change_times, fetched_at) % 3]
        for fetched_at in fetch_times
    ]
    expected = [
        (i, action == "block", action != "remove") for i, action in enumerate(actions)
    ]
    assert_same_rows(
        classified_df.select("number", "blocked", isnotnull("pattern").alias("listed")),
        expected,
    )


def test_date_typed_entries_take_effect_at_midnight(spark):
    entries_df = make_list_entries_df(
        spark, ("a", "x.test", "block", 2), ("a", "x.test", "remove", 3)
    )
    captures_df = make_captures_df(
        spark, *[("x.test", fetch_day) for fetch_day in (1, 2, 3)]
    )
    end_of_day_df = captures_df.withColumn(
        "fetched_at", col("fetched_at") + timedelta(hours=23)
    )
    classified_df = classify_captures(
        end_of_day_df, entries_df.withColumn("dated", to_date("dated"))
    )
    assert_same_rows(
        classified_df.select(F.day("fetched_at").alias("day"), "blocked"),
        [(1, False), (2, True), (3, False)],
    )


def test_handles_nulls_duplicates_conflicting_columns_and_empty_tables(spark):
    captures_df = make_captures_df(
        spark, (None, 2), ("", 2), ("x.test", None), ("x.test", 2), ("x.test", 2)
    )
    input_df = captures_df.withColumns(
        {name: lit(name) for name in ("Pattern", "verdict", "capture", "_salt")}
    )
    entries_df = make_list_entries_df(spark, (None, "x.test", "block", 1))
    classified_df = classify_captures(input_df, entries_df)
    assert classified_df.columns == [
        "url",
        "fetched_at",
        "verdict",
        "capture",
        "_salt",
        *VERDICT_COLUMNS,
    ]
    assert_same_rows(
        classified_df.select("verdict", "blocked"),
        [("verdict", False)] * 3 + [("verdict", True)] * 2,
    )
    assert_same_rows(
        classify_captures(input_df, make_list_entries_df(spark)).select("blocked"),
        [(False,)] * 5,
    )
    assert classify_captures(make_captures_df(spark), entries_df).isEmpty()
