"""Tests that each pipeline stage drops exactly the documents designed to fail its filter."""

from pathlib import Path

import corpus_pipeline
from lanewise.session import create_small_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.corpus import LANGUAGES, replace_words, generate_text, write_corpus


def test_drops_bad_documents_at_expected_stage_and_packs_clean_ones(
    spark, tmp_path, out
):
    docs = {
        doc_id: (generate_text(doc_id, 200, LANGUAGES[lang]), lang)
        for doc_id, lang in enumerate(list(LANGUAGES) * 20)
    }
    question = generate_text("question", 20, LANGUAGES["aa"])
    docs |= {
        100: ("1234 !!", "aa"),
        101: docs[1],
        102: (replace_words(docs[2][0], 2, seed=0), "cc"),
        103: (f"{generate_text('leak', 100, LANGUAGES['aa'])} {question}", "aa"),
        104: (f"{generate_text('mention', 5_000, LANGUAGES['aa'])} {question}", None),
    }
    rows = [
        {"doc_id": doc_id, "text": text, "lang": lang}
        for doc_id, (text, lang) in docs.items()
    ]
    docs_df = create_small_dataframe(
        spark, "doc_id long, text string, lang string, source string", rows
    )
    benchmark_df = create_small_dataframe(
        spark, "item_id long, text string", [{"item_id": 0, "text": question}]
    )
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, documents=docs_df, benchmark=benchmark_df),
        out.path,
    )

    (run_dir,) = Path(out.path).iterdir()
    expected_rows = {row[0]: row for row in collect_rows(docs_df)}
    for (stage_name, _), dropped_id in zip(
        corpus_pipeline.PIPELINE_STAGES, [100, 1, 102, 103]
    ):
        del expected_rows[dropped_id]
        assert_same_rows(
            spark.read.parquet(str(run_dir / stage_name)), list(expected_rows.values())
        )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        plain.pieces({row[0]: row[1] for row in expected_rows.values()}),
    )
