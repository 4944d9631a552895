"""Tests for word splitting, similarity tiles, shared keys and connected components against brute-force references."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from lanewise.llm import tiles
from lanewise.llm.documents import semi_join_docs, anti_join_docs
from lanewise.llm.grouping import (
    connected_components,
    sample_per_group,
    find_shared_postings,
)
from lanewise.llm.words import ALPHANUMERIC, NON_SPACE, shingle_sets, split_words
from lanewise.session import create_small_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import plain

deterministic_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
texts_strategy = st.lists(st.text("aaaAb1 \n\t.-é語😀\0", max_size=60), max_size=5)
sets_strategy = st.lists(
    st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=12
)


@deterministic_settings
@given(texts_strategy)
def test_words_and_offsets_match_regex_reference(texts):
    words = split_words(pa.array(["skipped", *texts])[1:], ALPHANUMERIC)
    expected = [
        word for text in texts for word in plain.words(text, plain.TERM_PATTERN)
    ]
    assert words.strings().to_pylist() == expected
    indices = np.arange(len(expected))
    substrings = [
        texts[row][start:end]
        for row, start, end in zip(*words.locate(indices, indices + 1))
    ]
    assert [word.replace("A", "a") for word in substrings] == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@deterministic_settings
@given(texts_strategy)
def test_shingle_set_sizes_match_reference(texts):
    words = split_words(pa.array(texts, pa.string()), NON_SPACE)
    sets = shingle_sets(words.hashes(), words.bounds[:-1], words.bounds[1:], 5)
    assert list(map(len, sets)) == [
        len(plain.shingles(plain.words(text))) for text in texts
    ]


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)] + [
        "a\0",
        "a",
        "a\0\0",
    ]
    assert len(set(split_words(pa.array(variants), NON_SPACE).hashes())) == len(
        variants
    )


@deterministic_settings
@given(sets_strategy, st.sampled_from([1, 32, 64]))
def test_bitmaps_upper_bound_overlap_and_tile_components_match_reference(sets, stride):
    arrays = [np.array(sorted(s)) * stride for s in sets]
    sizes = np.array(list(map(len, sets)))
    indices = np.arange(len(sets))
    assert all(
        tiles.overlap_upper_bounds(tiles.build_bitmaps(arrays), sizes, 0, indices)
        >= [len(sets[0] & s) for s in sets]
    )
    components = tiles.merge_similar(arrays, indices, Fraction(3, 4))
    assert dict(enumerate(components)) == plain.similar_components(
        dict(enumerate(sets))
    )


def test_bitmap_filter_skips_intersection_for_unrelated_sets(monkeypatch):
    monkeypatch.setattr(
        tiles, "_overlap", lambda *sets: pytest.fail("an intersection was computed")
    )
    sets = list(np.sort(np.random.default_rng(0).integers(-(2**62), 2**62, (200, 100))))
    assert tiles.merge_similar(sets, np.arange(200), Fraction(3, 4)).tolist() == list(
        range(200)
    )


def test_connected_components_on_long_chains_stars_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(1000, 1300), 300)
    edges = [*zip(range(300), range(1, 301)), *zip(shuffled, shuffled[1:])]
    edges += [(2999, leaf) for leaf in range(2000, 2400)]
    edges += [(-rng.randrange(1, 300), -rng.randrange(1, 300)) for _ in range(200)] + [
        (5000, 5000)
    ]
    edges_df = create_small_dataframe(
        spark, "member long, other long", [{"member": a, "other": b} for a, b in edges]
    )
    expected = plain.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        connected_components(edges_df),
        [pair for pair in expected.items() if pair[0] != pair[1]],
    )


def test_hot_key_is_fully_counted_and_spread_across_partitions(spark, no_broadcasts):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 3 = 1 AND id > 100 THEN -2 ELSE id DIV 6 END AS key"
    members_df = spark.range(0, 30_000, numPartitions=4)
    shared_df = find_shared_postings(
        members_df,
        lambda df: df.selectExpr(
            key_expr, "if(id % 3 = 1 AND id > 100, 7, id) AS member"
        ),
    )
    hot_key_df = shared_df.filter("key = -1")
    assert_same_rows(
        hot_key_df.groupBy("leader", "frequency").count(), [(0, 10_000, 10_000)]
    )
    assert (
        max(Counter(collect_rows(hot_key_df.select(spark_partition_id()))).values())
        < 2_500
    )
    assert shared_df.filter("key = -2").isEmpty()
    assert_same_rows(
        shared_df.filter("key = 100").select("member", "leader", "frequency"),
        [(602, 602, 2), (605, 602, 2)],
    )


def test_sample_per_group_caps_large_groups_and_keeps_all_rows_of_small_groups(spark):
    docs_df = spark.range(100_003).selectExpr("id AS doc_id", "id < 3 AS rare")
    sizes_df = (
        sample_per_group(docs_df, "rare", 50)
        .groupBy("rare")
        .agg(count_distinct("doc_id"), F.max("rank"))
    )
    assert_same_rows(sizes_df, [(False, 50, 50), (True, 3, 3)])


@pytest.mark.parametrize("most, broadcast", [(5, True), (4, False)])
def test_ids_are_broadcast_only_within_threshold(
    spark, configure, monkeypatch, capsys, most, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr("lanewise.llm.documents.BROADCAST_IDS", most)
    docs_df = spark.range(8).selectExpr("'some text' AS text", "id AS doc_id")
    semi_join_docs(docs_df, docs_df.filter("doc_id < 5")).explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcast
    assert_same_rows(
        anti_join_docs(docs_df, docs_df.filter("doc_id < 5")),
        docs_df.filter("doc_id >= 5"),
    )
