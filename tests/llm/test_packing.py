"""Tests that sequence packing preserves all tokens, respects capacity and leaves little unused space."""

import math
import os
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm import jobs, packing
from lanewise.llm.packing import (
    OpenSequences,
    assemble_sequences,
    pack_pieces,
    tokenize_pieces,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


def validate_and_count_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*pieces) for pieces in sequences.values()):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_search(lengths, max_open):
    sequences, free_capacities = OpenSequences(12, max_open), []
    for length in lengths:
        best_fit = min(
            (available for available in free_capacities if available >= length),
            default=12,
        )
        if best_fit < 12:
            free_capacities.remove(best_fit)
        elif len(free_capacities) == max_open and length < 12:
            free_capacities.remove(min(free_capacities))
        free_capacities += [best_fit - length] * (best_fit > length)
        assert (
            sequences.place(length)[1] == 12 - best_fit
            and sequences.open_count == len(free_capacities) <= max_open
        )


def test_sample_documents_pack_into_near_optimal_sequence_count(
    spark, sample_dir, sample_docs
):
    packed_df = jobs.packed_pieces(spark, sample_dir)
    expected_pieces = plain.pieces(sample_docs)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected_pieces)
    assert (
        validate_and_count_sequences(packed_df, 4096)
        <= math.ceil(sum(piece[3] for piece in expected_pieces) / 4096) + 1
    )


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_round_trip_through_packed_sequences(spark, monkeypatch, file_name):
    monkeypatch.setattr(packing, "_LOOKUP_BYTES", 500)
    monkeypatch.setattr(packing, "_REMEMBERED_BYTES", 5_000)
    rng = random.Random(0)
    fragments = [
        *"aB1'sΣİ語. \n\t\u0301\u00a0\u2003\x1c\x85",
        "'ll",
        "<|endoftext|>",
        " ",
        " Ab",
        "J\u030c",
        ", ",
    ]
    fuzzed_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    docs = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *fuzzed_texts,
                generate_text(0, 2_000),
                "a " * 63,
                "a " * 64,
            ]
        )
    )
    pieces_df = tokenize_pieces(
        make_documents_df(spark, docs),
        os.path.join(os.environ["TOKENIZER_DIR"], file_name),
        capacity=64,
    )
    packed_df = pack_pieces(pieces_df, capacity=64, open_sequences=8, shard_pieces=500)
    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    restored_ids = defaultdict(list)
    for doc_id, _, start, length, sequence_id, offset in sorted(
        collect_rows(packed_df.drop("ids"))
    ):
        assert start == len(restored_ids[doc_id]) and start % 64 == 0
        restored_ids[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[
            offset : offset + length
        ].tolist()
    assert restored_ids == plain.tokenize_documents(docs, file_name)


def test_sharded_packing_is_efficient_and_independent_of_partitioning(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + pmod(hash(id), 60) AS length"
    )
    pieces_df = pieces_df.withColumn("offset", pieces_df["length"])
    single_partition_df, multi_partition_df = (
        pack_pieces(
            pieces_df.repartition(num_partitions),
            100,
            open_sequences=256,
            shard_pieces=8_000,
        )
        for num_partitions in (1, 5)
    )
    assert_same_rows(single_partition_df, multi_partition_df)
    assert (
        validate_and_count_sequences(single_partition_df, 100)
        < 1.01 * pieces_df.groupBy().sum("length").first()[0] / 100
    )


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.sql(
                "SELECT 1 AS doc_id, 0 AS piece, explode(array(null, 0, 5, 6)) AS length"
            ),
            capacity=5,
        )
