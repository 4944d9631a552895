"""Tests for masking PII and the terms that could reveal it. All names and numbers are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm import jobs
from lanewise.llm.patterns import Pattern
from lanewise.llm.personal_data import PII_PATTERNS, sanitise
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.corpus import make_documents_df, words, write_corpus

FRAGMENTS = [*"a@_.1 -+(é", "b.c", "255", "256", "007", "1.2", "4111 1111", "11111111"]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "x@y.z", "1.2.3.4", "4111111111111111"]),
        max_size=14,
    ).map("".join)
)
def test_pii_patterns_agree_with_reference_leftmost_matching(text):
    actual = [
        (pattern.kind, match.span())
        for pattern in PII_PATTERNS
        for _, match in pattern.find(pa.array([text]))
    ]
    assert actual == [
        (kind, match.span())
        for kind, match in plain.find_matches(text, plain.PII_RULES)
    ]


def test_long_character_runs_are_scanned_in_linear_time():
    text = f"{'a' * 1_000_000} {'1' * 1_000_000} x@y.zz {'0' * 5_000}1.2.3.4"
    assert [
        pattern.kind for pattern in PII_PATTERNS for _ in pattern.find(pa.array([text]))
    ] == ["email", "ip"]


def test_base_spans_match_reference_on_sample_documents(spark, sample_dir, sample_docs):
    actual_df = jobs.personal_data_spans(spark, sample_dir).drop("spans")
    assert_same_rows(actual_df, plain.find_base_spans(sample_docs, plain.PII_RULES))


def test_revealing_terms_are_generalised_or_removed(spark, tmp_path):
    docs = {doc_id: f"a zebu is no hen {doc_id}" for doc_id in range(20)}
    docs |= {
        doc_id: f"😀 Zebedee is qx or Quincy 10.0.0.{doc_id} zeb@mail.test"
        for doc_id in (21, 22, 23)
    }
    docs |= {doc_id: "Yolanda is +1 (555) 010-9999" for doc_id in (31, 32)}
    texts = dict(collect_rows(sanitise(make_documents_df(spark, docs)).drop("spans")))
    assert texts[21] == "[REMOVED] Zeb* is [REMOVED] [REMOVED] [REMOVED] [IP] [EMAIL]"
    assert texts[31] == "Yolanda is [PHONE]" and all(
        texts[doc_id] == docs[doc_id] for doc_id in range(20)
    )
    report_df = jobs.personal_data_spans(
        spark, write_corpus(tmp_path, documents=make_documents_df(spark, docs))
    )
    row = report_df.filter("doc_id = 21").first()
    assert (
        row.spans
        == "email:36:49,ip:26:35,generalised:2:9,removed:0:1,removed:13:15,removed:16:18,removed:19:25"
    )
    assert row.base_sha256 == plain.sha256("email:36:49,ip:26:35")


@pytest.mark.parametrize("most, broadcast_terms", [(0.98, 1000), (0.7, 1000), (0.7, 0)])
def test_revealing_terms_match_brute_force_cooccurrence_counts(
    spark, most, broadcast_terms
):
    rng = random.Random(0)
    vocabulary = words("vocabulary", 60)
    docs = {}
    for doc_id in range(400):
        person_id = rng.randrange(40)
        emails = (
            [f"p{person_id}@mail.test", f"alias{person_id}@mail.test"]
            if person_id < 12 and rng.random() < 0.85
            else []
        )
        docs[doc_id] = " ".join(
            [
                *rng.sample(vocabulary, 8),
                f"n{person_id}ick" * (rng.random() < 0.7),
                *emails,
            ]
        )
    revealing_terms = plain.find_revealing_terms(docs, most, support=3)
    expected = [
        (
            doc_id,
            "removed" if match[0][:3] + "*" in revealing_terms else "generalised",
            *match.span(),
        )
        for doc_id, text in docs.items()
        for match in re.finditer(plain.TERM_PATTERN, re.sub(r"\S+@\S+", "", text))
        if match[0] in revealing_terms
    ]
    spans_df = sanitise(
        make_documents_df(spark, docs), PII_PATTERNS, most, 3, broadcast_terms
    ).selectExpr("doc_id", "inline(spans)")
    assert len(expected) > 10
    assert_same_rows(spans_df.filter("kind != 'email'"), expected)


def test_custom_entity_in_every_document_is_masked_without_flagging_other_terms(spark):
    docs = dict.fromkeys(range(5), "Ada has measles")
    sanitised_df = sanitise(
        make_documents_df(spark, docs), [Pattern("illness", "measles|mumps")]
    )
    assert_same_rows(sanitised_df.select("text").distinct(), [("Ada has [ILLNESS]",)])
