"""Tests for language identification: training on a bounded sample and rejecting low-confidence predictions."""

import random

import numpy as np
import pytest

from lanewise.llm import jobs
from lanewise.llm.language import fit_language_model, identify_languages
from lanewise.session import create_small_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import LANGUAGES, make_documents_df, generate_text

# The fourth language differs from the first by a single syllable, so short texts are often ambiguous.
SYLLABLES = {**LANGUAGES, "ab": [*LANGUAGES["aa"][1:], "wy"]}


def labelled(spark, languages, docs_per_language):
    texts = [
        (lang, generate_text(f"{lang} {seed}", 150, SYLLABLES[lang]))
        for lang in languages
        for seed in range(docs_per_language)
    ]
    rows = [
        {"doc_id": doc_id, "lang": lang, "text": text}
        for doc_id, (lang, text) in enumerate(texts)
    ]
    return create_small_dataframe(
        spark,
        "doc_id long, lang string, text string",
        [*rows, {"doc_id": -1, "lang": "zz"}],
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(labelled(spark, SYLLABLES, 200))


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    predictions_df = jobs.document_languages(spark, sample_dir).join(
        jobs.read_corpus_table(spark, sample_dir), "doc_id"
    )
    accuracy, rejection_rate = (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "avg(int(rejected))")
        .first()
    )
    assert accuracy >= 0.98 and rejection_rate <= 0.02


def test_scores_are_calibrated_and_rejection_improves_precision(spark, model):
    rng = random.Random(0)
    labels = rng.choices(list(SYLLABLES), k=3000)
    docs = {
        n: generate_text(n, rng.choice([2, 6, 20, 90]), SYLLABLES[lang])
        for n, lang in enumerate(labels)
    }
    _, predictions, scores, rejected = map(
        np.array,
        zip(
            *sorted(
                collect_rows(identify_languages(make_documents_df(spark, docs), model))
            )
        ),
    )
    correct = predictions == labels
    assert scores.mean() == pytest.approx(correct.mean(), abs=0.03)
    assert correct[rejected].mean() < 0.8 and correct[~rejected].mean() > 0.96


def test_handles_texts_without_letters_unknown_scripts_and_mixed_languages(
    spark, model
):
    prefix = generate_text(0, 100, SYLLABLES["bb"])
    body = generate_text(1, 50_000, SYLLABLES["cc"])
    docs = [
        None,
        "",
        "12 + 34 😀 ½",
        "ᚠᚢᚦ ᚨᚱᚲ",
        f"{prefix} {body}",
        prefix + " дора" * 5_000,
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, dict(enumerate(docs))), model
    )
    assert_same_rows(
        predictions_df.filter("doc_id < 3"),
        [(doc_id, "und", 0.0, True) for doc_id in range(3)],
    )
    assert (
        predictions_df.filter("doc_id = 3 AND rejected AND lang_pred != 'und'").count()
        == 1
    )
    assert_same_rows(
        predictions_df.filter("doc_id > 3").drop("score"),
        [(4, "cc", False), (5, "bb", False)],
    )


def test_bounded_sample_covers_all_languages_and_is_independent_of_partitioning(spark):
    docs_df = labelled(spark, LANGUAGES, 30)
    model_a, model_b = (
        fit_language_model(docs_df.repartition(num_partitions), max_examples=6)
        for num_partitions in (1, 5)
    )
    assert model_a.languages == tuple(LANGUAGES) and np.array_equal(
        model_a.embeddings, model_b.embeddings
    )


def test_model_without_languages_rejects_only_texts_without_letters(spark):
    predictions_df = identify_languages(
        make_documents_df(spark, {1: "word", 2: "42"}),
        fit_language_model(labelled(spark, [], 0)),
    )
    assert_same_rows(predictions_df, [(1, "und", 0.0, False), (2, "und", 0.0, True)])
