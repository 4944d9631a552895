"""Tests that benchmark n-gram matching agrees with a brute-force scan of every position."""

import random

import pytest

from lanewise.llm.decontamination import find_contamination
from lanewise.session import create_small_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, words


def make_benchmark_df(spark, items):
    return create_small_dataframe(
        spark,
        "item_id long, text string",
        [dict(zip(("item_id", "text"), item)) for item in items],
    )


def test_boundary_cases_match_hand_computed_results(spark):
    item_words = [f"w{i}" for i in range(15)]
    docs = {
        0: ", ".join(item_words[1:14]).upper() + " " + generate_text(0, 247),
        1: " ".join(item_words[1:14]) + " " + generate_text(1, 248),
        2: " ".join(item_words[:12]),
        3: " ".join(item_words[12:]),
        4: " ".join(["x", *item_words, "y", "short", "one"]),
    }
    benchmark_df = make_benchmark_df(
        spark, [(9, " ".join(item_words)), (10, "Short_one!")]
    )
    result_df = find_contamination(
        make_documents_df(spark, docs, partitions=1).sort("doc_id"), benchmark_df
    )
    assert sorted(collect_rows(result_df)) == [
        (0, 260, 13, [{"start": 0, "end": 13}], ["9"], True),
        (1, 261, 13, [{"start": 0, "end": 13}], ["9"], False),
        (2, 12, 0, [], [], False),
        (3, 3, 0, [], [], False),
        (
            4,
            19,
            17,
            [{"start": 1, "end": 16}, {"start": 17, "end": 19}],
            ["10", "9"],
            True,
        ),
    ]


@pytest.mark.parametrize("block_bytes", [1 << 22, 200_000])
def test_small_vocabulary_and_edge_cases_match_reference_across_block_sizes(
    spark, block_bytes
):
    rng = random.Random(0)
    vocabulary = words("few", 2)
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(40))) for _ in range(400)]
    items = [
        (rng.randrange(25), " ".join(rng.choices(vocabulary, k=rng.randint(7, 30))))
        for _ in range(40)
    ]
    items += [*enumerate(EDGE_CASE_TEXTS, 100), (None, "two"), items[0]]
    docs = dict(enumerate(texts + EDGE_CASE_TEXTS))
    rows = collect_rows(
        find_contamination(
            make_documents_df(spark, docs),
            make_benchmark_df(spark, items),
            block_bytes=block_bytes,
        )
    )
    assert_same_rows(
        [
            (*counts, len(ids), plain.sha256(",".join(ids)), contaminated)
            for *counts, _, ids, contaminated in rows
        ],
        plain.benchmark_overlap(docs, items),
    )


@pytest.mark.parametrize("items", [[], [(1, None), (2, "...")]])
def test_benchmark_without_words_has_no_matches(spark, items):
    result_df = find_contamination(
        make_documents_df(spark, {1: "some words", 2: None}),
        make_benchmark_df(spark, items),
    )
    assert_same_rows(result_df, [(1, 2, 0, [], [], False), (2, 0, 0, [], [], False)])
