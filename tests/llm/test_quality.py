"""Tests that quality scores are similarity-weighted k-NN votes and generalise to held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from lanewise.llm import jobs
from lanewise.llm.quality import (
    fit_quality_model,
    embed_texts,
    score_quality,
    compute_knn_scores,
)
from lanewise.session import create_small_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import make_documents_df, generate_text


def make_labels_df(spark, *rows):
    return create_small_dataframe(
        spark,
        "doc_id long, quality int",
        [dict(zip(("doc_id", "quality"), row)) for row in rows],
    )


def test_predicts_both_classes_on_held_out_documents(spark, sample_dir):
    labels_df = jobs.read_corpus_table(spark, sample_dir, "labels")
    labelled_df = jobs.quality_scores(spark, sample_dir).join(labels_df, "doc_id")
    positive_rates = dict(
        collect_rows(labelled_df.filter("held_out").groupBy("quality").avg("predicted"))
    )
    assert positive_rates[0] <= 0.15 and positive_rates[1] >= 0.98


def test_blockwise_scores_match_brute_force_knn(spark, sample_dir, sample_docs):
    docs_df = jobs.read_corpus_table(spark, sample_dir)
    model = fit_quality_model(
        docs_df, jobs.read_corpus_table(spark, sample_dir, "labels"), max_examples=150
    )
    assert len(model.examples) == 150
    scores = dict(collect_rows(score_quality(docs_df, model, neighbours=7)))
    for doc_id, embedding in zip(
        sample_docs, embed_texts(pa.array(sample_docs.values()), model.projection)
    ):
        similarities = model.examples.astype(float) @ embedding
        kth_similarity, next_similarity = sorted(similarities, reverse=True)[6:8]
        if kth_similarity - next_similarity > 1e-5:
            neighbour_mask = similarities >= kth_similarity
            assert scores[doc_id] == pytest.approx(
                np.average(
                    model.labels[neighbour_mask], weights=similarities[neighbour_mask]
                ),
                abs=1e-5,
            )


def test_knn_includes_ties_and_ignores_negative_similarities():
    examples = np.float32([[1, 0], [0.5, 0.5], [0.5, -0.5], [-1, 0]])
    labels = np.array([1.0, 1.0, 0.0, 0.0])
    assert compute_knn_scores(
        np.float32([[1, 0], [0, 0]]), examples, labels, 2
    ).tolist() == [0.75, 0.5]
    assert compute_knn_scores(np.float32([[1, 0]]), examples, labels, 9).tolist() == [
        0.75
    ]


def test_empty_text_score_defaults_to_mean_of_valid_labels_or_one_half(spark):
    docs_df = make_documents_df(
        spark, {1: generate_text(1, 30), 2: generate_text(2, 30), 3: None, 4: " "}
    )
    labels_df = make_labels_df(
        spark, (1, 1), (2, 1), (2, 0), (3, None), (4, 7), (9, 0), (None, 0)
    )
    assert_same_rows(
        score_quality(docs_df, fit_quality_model(docs_df, labels_df)).filter(
            "doc_id > 2"
        ),
        [(3, 0.75), (4, 0.75)],
    )
    assert_same_rows(
        score_quality(
            docs_df, fit_quality_model(docs_df, make_labels_df(spark))
        ).select("score"),
        [(0.5,)] * 4,
    )
