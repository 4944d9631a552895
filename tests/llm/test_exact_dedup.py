"""Tests that block-based deduplication gives texts the same identity if and only if they are equal."""

import random

import pytest
from pyspark.sql.functions import col

from lanewise.llm import exact_dedup
from lanewise.llm.exact_dedup import find_exact_duplicates, assign_text_identities
from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df


def expected_duplicates(docs):
    return [row[:4] for row in plain.exact_copies(docs)]


@pytest.fixture(scope="module")
def lookalikes():
    """Generate texts from a few shared blocks, so most are prefixes or permutations of others.

    A third of the documents are duplicates of a single text.
    """
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab\0é", [6, 3, 1, 1], k=rng.randrange(12)))
        for _ in range(1500)
    ]
    return dict(enumerate(rng.sample(texts + ["abababaab"] * 750, 2250), -1000))


def test_deduplicates_skewed_data_with_tiny_blocks_without_python_udfs(
    spark, lookalikes, no_broadcasts, plans_run
):
    def deduplicate():
        assert_same_rows(
            find_exact_duplicates(make_documents_df(spark, lookalikes), block_bytes=2),
            expected_duplicates(lookalikes),
        )

    assert not any(
        operator in plan
        for plan in plans_run(deduplicate)
        for operator in ("Python", "InArrow", "InPandas")
    )


def test_deduplication_is_correct_despite_hash_collisions(
    spark, lookalikes, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_BUCKETS", 1)
    assert_same_rows(
        find_exact_duplicates(make_documents_df(spark, lookalikes), block_bytes=5),
        expected_duplicates(lookalikes),
    )


def test_identities_depend_only_on_text(spark, lookalikes):
    negated_ids_df = make_documents_df(
        spark, {-doc_id: text for doc_id, text in lookalikes.items()}, partitions=7
    )
    identities_df = assign_text_identities(negated_ids_df, block_bytes=8).withColumn(
        "doc_id", -col("doc_id")
    )
    assert_same_rows(
        identities_df,
        assign_text_identities(make_documents_df(spark, lookalikes), block_bytes=8),
    )


def test_handles_edge_cases_and_long_texts_differing_by_one_character(spark):
    long_text = "x" * 300_000
    docs = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                long_text + " ",
                long_text[:-1] + "y",
                long_text[:2048] + "y" + long_text[2049:],
            ]
        )
    )
    assert_same_rows(
        find_exact_duplicates(make_documents_df(spark, docs)), expected_duplicates(docs)
    )
