"""Tests that duplicate paragraphs and passages are removed from all but the first document containing them."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lanewise.llm import paragraph_dedup
from lanewise.llm.paragraph_dedup import remove_duplicate_spans, tune_bands
from tests.comparing import collect_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_documents_df,
    generate_text,
    words,
)


@pytest.mark.parametrize(
    "threshold, recall", [(0.75, 0.99), (0.75, 0.9999), (0.9, 0.99), (0.5, 0.95)]
)
def test_tune_bands_returns_minimum_bands_for_target_recall(threshold, recall):
    bands, rows = tune_bands(threshold, recall)
    assert (
        (1 - threshold**rows) ** bands
        <= 1 - recall
        < (1 - threshold**rows) ** (bands - 1)
    )


def test_lsh_collision_rate_at_threshold_meets_target_recall():
    def get_band_keys(paragraph):
        return paragraph_dedup._band_keys(
            20,
            *tune_bands(0.75, 0.99),
            pa.record_batch({"text": [" ".join(paragraph)]}),
        )[0]

    paragraphs = [words(seed, 44) for seed in range(1000)]
    assert (
        np.mean(
            [
                any(get_band_keys(paragraph) == get_band_keys(paragraph[10:]))
                for paragraph in paragraphs
            ]
        )
        >= 0.985
    )


def test_keeps_only_first_paragraph_per_component(spark, no_broadcasts):
    rng = random.Random(0)
    paragraphs = [
        replace_words(
            generate_text(seed % 12, 90), seed % 5 * (seed % 5 - 1) // 2, seed
        )
        for seed in range(120)
    ]
    paragraphs += (
        [generate_text("hot", 20)] * 60 + [generate_text("heading", 19)] * 20 + [""] * 5
    )
    docs = {
        doc_id: "\n".join(
            [*rng.sample(paragraphs, 3), generate_text(f"own {doc_id}", 30)]
        )
        for doc_id in range(80)
    }
    duplicate_lines = plain.find_duplicate_lines(docs)
    assert len(duplicate_lines) > 100
    for doc_id, text, removed_spans in collect_rows(
        remove_duplicate_spans(
            make_documents_df(spark, docs), recall=0.999_999, passage_words=None
        )
    ):
        lines = enumerate(docs[doc_id].split("\n"))
        assert text == "\n".join(
            line
            for line_number, line in lines
            if (doc_id, line_number) not in duplicate_lines
        )
        assert len(text) + sum(
            span["end"] - span["start"] for span in removed_spans
        ) == len(docs[doc_id])


def test_detects_duplicate_fifty_word_passage_at_any_offset(spark):
    docs = {}
    for i in range(40):
        passage = words(f"passage {i}", 50)
        wrapped = "".join(
            word + ("\n" if position % 7 == 0 else "  ")
            for position, word in enumerate(passage)
        )
        docs[i] = (
            f"{generate_text(i, 100)} {' '.join(passage)} {generate_text(f'end {i}', 100)}"
        )
        docs[100 + i] = (
            f"{generate_text(100 + i, 3 * i)} {wrapped}{generate_text(f'tail {i}', i % 3 * 40)}"
        )
        docs[200 + i] = f"{generate_text(200 + i, 100)} {' '.join(passage[:25])}"
    for doc_id, text, removed_spans in collect_rows(
        remove_duplicate_spans(make_documents_df(spark, docs))
    ):
        assert len(removed_spans) == (doc_id // 100 == 1) and (
            removed_spans or text == docs[doc_id]
        )
        for span in removed_spans:
            removed_words = docs[doc_id][span["start"] : span["end"]].split()
            assert (
                len(removed_words) >= 50
                and " ".join(removed_words) in docs[doc_id - 100]
            )


def assert_only_duplicate_runs_removed(spark, docs, run_words):
    unreachable_min_words = 10**9
    deduped_df = remove_duplicate_spans(
        make_documents_df(spark, docs),
        min_words=unreachable_min_words,
        passage_words=run_words,
    )
    remaining_words = {
        doc_id: text.encode().split() for doc_id, text, _ in collect_rows(deduped_df)
    }
    assert remaining_words == plain.remove_duplicate_runs(docs, run_words)
    return remaining_words


def test_removes_entire_duplicate_passages_and_keeps_those_below_min_length(spark):
    rng = random.Random(1)
    source = words("source", 600)
    docs = {
        0: " ".join(source),
        1: " ".join(["é", *source[:49], "x"]),
        2: " ".join(["😀", *source[100:150], "y"]),
    }
    for doc_id in range(3, 150):
        earlier_doc_words = docs[rng.randrange(doc_id)].split()
        start = rng.randrange(60)
        excerpt = earlier_doc_words[start : start + rng.randint(30, 300)]
        docs[doc_id] = replace_words(
            " ".join([*words(doc_id, 30), *excerpt, *words(f"end {doc_id}", 9)]),
            doc_id % 3,
            doc_id,
        )
    remaining_words = assert_only_duplicate_runs_removed(
        spark, docs | dict(enumerate(2 * EDGE_CASE_TEXTS, 200)), 50
    )
    assert len(remaining_words[1]) == 51 and remaining_words[2] == ["😀".encode(), b"y"]


def test_removes_duplicate_runs_with_small_vocabulary_and_skewed_anchors(
    spark, no_broadcasts
):
    rng = random.Random(2)
    docs = {
        doc_id: " ".join(rng.choices("aaaab", k=rng.randrange(60)))
        for doc_id in range(-200, 600)
    }
    assert_only_duplicate_runs_removed(spark, docs, 14)
