"""Tests that the Jaccard similarity join finds the same components as a brute-force pairwise comparison."""

import random

import pytest

from lanewise.llm import near_dedup, tiles
from lanewise.llm.near_dedup import find_near_duplicates
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_documents_df,
    generate_text,
    words,
)


def test_matches_reference_for_threshold_boundaries_chains_and_edge_cases(spark):
    texts = []
    for quarter_size in range(1, 60):
        for extra_dropped in (0, 1):
            doc_words = words(quarter_size + 100 * extra_dropped, 4 * quarter_size + 4)
            texts += [
                " ".join(doc_words),
                " ".join(doc_words[quarter_size + extra_dropped :]),
            ]
    chain_words = words("story", 900)
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 790, 10)]
    docs = dict(
        enumerate(
            texts + random.Random(0).sample(chain, len(chain)) + EDGE_CASE_TEXTS * 2
        )
    )
    actual = sorted(collect_rows(find_near_duplicates(make_documents_df(spark, docs))))
    assert_same_rows(actual, plain.near_copies(docs))
    assert [component for *_, component in actual[:8]] == [0, 0, 2, 3, 4, 4, 6, 7]


@pytest.mark.parametrize("percent", [50, 75])
def test_loosely_connected_cluster_spanning_many_chunks_matches_reference(
    spark, no_broadcasts, percent
):
    original = generate_text("original", 120)
    texts = [replace_words(original, 1 + seed % 12, seed) for seed in range(240)] + [
        replace_words(original, 3, "copied")
    ] * 150
    docs = dict(enumerate(texts + [generate_text(seed, 100) for seed in range(50)]))
    actual_df = find_near_duplicates(
        make_documents_df(spark, docs), percent / 100, chunk_weight=20_000
    )
    assert_same_rows(actual_df, plain.near_copies(docs, percent))


def test_shared_boilerplate_generates_no_candidates(spark, monkeypatch):
    candidate_dfs = []
    original_fn = near_dedup.similar_components
    monkeypatch.setattr(
        near_dedup,
        "similar_components",
        lambda *args: candidate_dfs.append(args[0]) or original_fn(*args),
    )
    docs = {
        seed: f"{generate_text('boilerplate', 100)} {generate_text(seed, 80)}"
        for seed in range(600)
    }
    assert (
        find_near_duplicates(make_documents_df(spark, docs))
        .filter("doc_id != component_id")
        .isEmpty()
    )
    assert candidate_dfs[0].isEmpty()


def test_templated_documents_below_threshold_are_pruned_before_tiling(
    spark, monkeypatch
):
    tile_row_counts, original_links = [], tiles._links
    monkeypatch.setattr(
        tiles,
        "_links",
        lambda *args: tile_row_counts.append(args[0].count()) or original_links(*args),
    )
    docs = {
        seed: f"{generate_text('form', 104)} {generate_text(seed, 20 + seed % 10)}"
        for seed in range(1500)
    }
    assert (
        find_near_duplicates(make_documents_df(spark, docs))
        .filter("doc_id != component_id")
        .isEmpty()
    )
    assert tile_row_counts == [0]

    tile_row_counts.clear()
    with_template_df = find_near_duplicates(
        make_documents_df(spark, {**docs, -1: generate_text("form", 104)}),
        chunk_weight=100_000,
    )
    assert with_template_df.filter("component_id != -1").isEmpty() and sum(
        tile_row_counts
    ) < 3 * len(docs)


def test_common_shingle_broadcast_limit_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_COMMON_SHINGLES", 20)
    docs = {
        seed: f"{generate_text('boilerplate', 100)} {generate_text(seed, seed % 40)}"
        for seed in range(200)
    }
    assert (
        10
        < len(near_dedup._find_common_shingles(make_documents_df(spark, docs), 5))
        <= 20
    )
    assert_same_rows(
        find_near_duplicates(make_documents_df(spark, docs)), plain.near_copies(docs)
    )


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError):
        find_near_duplicates(make_documents_df(spark, {}), threshold=0)
