"""Tests that the scan ledger prevents rescanning any (blob, rule) pair. All credentials are synthetic."""

from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm import jobs
from lanewise.llm.__main__ import main
from lanewise.llm.secret_scans import BASE_RULES, RULES, SecretRule, scan_versions
from lanewise.session import create_small_dataframe
from lanewise.storage.versioned import load_table
from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import make_documents_df, write_corpus

ACCESS_KEY = "AKIA" + "X" * 16
FRAGMENTS = [
    "token",
    "PassWd",
    "api_key",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "abc12",
    "é",
    "AKIA",
    ACCESS_KEY,
    "0f" * 6,
]


def versions(spark, *rows):
    records = [dict(zip(("path", "blob", "text"), row)) for row in rows]
    return create_small_dataframe(spark, "path string, blob int, text string", records)


def explode_spans(scan):
    return scan.findings.selectExpr("path", "blob", "inline_outer(spans)")


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "token:", "Secret = '"]), max_size=10).map(
        "".join
    )
)
def test_base_rules_agree_with_reference_leftmost_matching(text):
    actual = [
        (rule.kind, match.span())
        for rule in BASE_RULES
        for _, match in rule.find(pa.array([text]))
    ]
    assert actual == [
        (kind, match.span())
        for kind, match in plain.find_matches(text, plain.SECRET_RULES)
    ]


@pytest.mark.parametrize(
    "kind, text",
    [
        ("private_key", "-----BEGIN RSA PRIVATE KEY-----\nXXXX\n"),
        ("web_token", ".".join(["eyJ" + "x" * 9] * 3)),
        ("url_password", "db://me:xxxx@host.test"),
        ("bearer", "Bearer " + "x" * 24),
        ("service_token", "ghp_" + "x" * 36),
    ],
)
def test_extended_rules_detect_expected_secret_kind(kind, text):
    assert [
        rule.kind
        for rule in RULES
        for _ in rule.find(pa.array([text, "https://host.test:80/a@b"]))
    ] == [kind]


def test_base_spans_match_reference_on_sample_documents(spark, sample_dir, sample_docs):
    actual_df = jobs.secret_spans(spark, sample_dir).drop("spans")
    assert_same_rows(
        actual_df, plain.find_base_spans(sample_docs, plain.SECRET_RULES, by_start=True)
    )


def test_scans_only_new_blob_rule_pairs_and_reports_findings_for_every_path(spark, out):
    history = [
        ("a", 1, f"é token={ACCESS_KEY}"),
        ("a", 2, "clean"),
        ("b", 2, None),
        (None, None, ""),
    ]

    def run_scan(rules):
        return scan_versions(versions(spark, *history), ["path", "blob"], out, rules)

    first_scan = run_scan(BASE_RULES)
    clean_rows = [(*version[:2], None, None, None) for version in history[1:]]
    assert (first_scan.scanned_blobs, first_scan.scanned_pairs) == (3, 9)
    assert_same_rows(
        explode_spans(first_scan),
        [("a", 1, "assign", 2, 28), ("a", 1, "access", 8, 28), *clean_rows],
    )

    history += [("moved", 3, history[0][2])] * 2
    failing_rules = [replace(rule, accepts=lambda match: 1 / 0) for rule in BASE_RULES]
    second_scan = run_scan(failing_rules)
    assert (
        second_scan.scanned_pairs == 0
        and explode_spans(second_scan).filter("path = 'moved'").count() == 4
    )

    revised_scan = run_scan(
        [
            failing_rules[1],
            SecretRule("assign", "token"),
            replace(BASE_RULES[2], revision=2),
        ]
    )
    assert revised_scan.scanned_pairs == 6
    assert_same_rows(
        explode_spans(revised_scan).filter("blob = 1"),
        [("a", 1, "assign", 2, 7), ("a", 1, "access", 8, 28)],
    )


def test_interrupted_scan_recovers_with_blob_shared_by_many_paths(
    spark, out, despite_stops, no_broadcasts
):
    versions_df = versions(
        spark,
        *[(f"copy {n}", n, ACCESS_KEY if n % 2 else f"text {n}") for n in range(2000)],
    )
    scan = despite_stops(lambda: scan_versions(versions_df, ["path", "blob"], out))
    assert_same_rows(
        explode_spans(scan).groupBy("kind").count(), [("access", 1000), (None, 1000)]
    )


def test_duplicate_rows_are_scanned_once_and_reported_per_row(spark, out):
    versions_df = versions(
        spark,
        *[(None, None, ACCESS_KEY)] * 500,
        (None, None, "clean"),
        ("a", 1, "other"),
    )
    scan = scan_versions(versions_df, ["path", "blob"], out)
    assert load_table(out).count() == scan.scanned_blobs == 3
    assert_same_rows(
        explode_spans(scan).groupBy("kind").count(), [("access", 500), (None, 2)]
    )


def test_cli_reuses_ledger_from_previous_run(spark, tmp_path, out):
    data_dir = write_corpus(
        tmp_path, documents=make_documents_df(spark, {1: ACCESS_KEY, 2: ACCESS_KEY})
    )
    for run_name in ("first", "second"):
        main(
            [
                "secret_spans",
                data_dir,
                "--out-dir",
                out.path,
                "--save",
                str(tmp_path / run_name),
            ]
        )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "second")).select("spans"),
        [("access:0:20",)] * 2,
    )
    assert load_table(out / "secret_ledger").count() == 1
