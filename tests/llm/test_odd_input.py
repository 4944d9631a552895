"""Tests that all jobs and stages handle null IDs, duplicate rows, extra columns and empty tables consistently."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import create_map, lit

from corpus_pipeline import PIPELINE_STAGES
from lanewise.llm.jobs import JOBS, read_corpus_table
from lanewise.session import create_small_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import LANGUAGES, EDGE_CASE_TEXTS, generate_text, write_corpus

FILTER_STAGES = [name for name, _ in PIPELINE_STAGES[:-1]]
JOBS_AND_STAGES = [*JOBS, *dict(PIPELINE_STAGES)]
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
CONFLICTING_COLUMNS = "row key member size count value score spans kept rank start length offset listed_id component_id _salt"


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run every job and stage on clean input, the same input with dirty rows and extra columns, and empty input."""
    texts = [
        (generate_text(seed, 40, LANGUAGES[lang]), lang)
        for seed in range(12)
        for lang in ("aa", "bb")
    ]
    texts += [texts[0], *[(text, None) for text in EDGE_CASE_TEXTS]]
    clean_rows = [
        {"doc_id": doc_id, "text": text, "lang": lang}
        for doc_id, (text, lang) in enumerate(texts)
    ]
    dirty_rows = [
        *clean_rows,
        *clean_rows[::2],
        {**clean_rows[1], "text": None},
        {**clean_rows[3], "text": "a lesser text"},
        {"text": "no id"},
        {},
    ]
    extra_columns = {
        name: lit(None).cast("string") for name in CONFLICTING_COLUMNS.split()
    }
    tables = {
        "tidy": create_small_dataframe(spark, DOCUMENTS_SCHEMA, clean_rows),
        "odd": create_small_dataframe(spark, DOCUMENTS_SCHEMA, dirty_rows).withColumns(
            {**extra_columns, "a.b": create_map(lit(1), "lang")}
        ),
        "empty": create_small_dataframe(spark, DOCUMENTS_SCHEMA),
    }
    labels_df = spark.range(24).selectExpr("id AS doc_id", "int(id % 2) AS quality")
    benchmark_df = create_small_dataframe(
        spark, "item_id long, text string", [{"item_id": 1, "text": texts[5][0]}, {}]
    )
    data_dirs = {
        scenario: str(tmp_path_factory.mktemp(scenario)) for scenario in tables
    }
    for scenario, docs_df in tables.items():
        write_corpus(
            data_dirs[scenario],
            documents=docs_df.coalesce(2),
            labels=labels_df,
            benchmark=benchmark_df,
        )

    def run_job_or_stage(name, data_dir):
        if name in JOBS:
            return JOBS[name](spark, data_dir).toArrow()
        return dict(PIPELINE_STAGES)[name](
            spark, read_corpus_table(spark, data_dir), data_dir
        ).toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: {
                scenario: pool.submit(run_job_or_stage, name, data_dir)
                for scenario, data_dir in data_dirs.items()
            }
            for name in JOBS_AND_STAGES
        }


@pytest.mark.parametrize("name", JOBS_AND_STAGES)
def test_dirty_rows_and_extra_columns_do_not_change_result(results, name):
    clean_result, dirty_result = (
        results[name][scenario].result().sort_by("doc_id")
        for scenario in ("tidy", "odd")
    )
    if "score" in clean_result.column_names:
        assert dirty_result["score"].to_pylist() == pytest.approx(
            clean_result["score"].to_pylist(), abs=1e-3
        )
        clean_result = clean_result.drop_columns(
            ["score", "predicted"] if name == "quality_scores" else "score"
        )
    assert_same_rows(dirty_result.select(clean_result.column_names), clean_result)


@pytest.mark.parametrize("name", JOBS)
def test_every_document_has_a_result_without_nulls(results, name):
    result = results[name]["odd"].result()
    assert set(result["doc_id"].to_pylist()) == set(range(25 + len(EDGE_CASE_TEXTS)))
    assert not any(None in row for row in collect_rows(result))


@pytest.mark.parametrize("name", FILTER_STAGES)
def test_filter_stages_preserve_all_columns(results, name):
    assert results[name]["odd"].result().column_names == [
        "doc_id",
        "text",
        "lang",
        *CONFLICTING_COLUMNS.split(),
        "a.b",
    ]


@pytest.mark.parametrize("name", JOBS_AND_STAGES)
def test_empty_input_returns_empty_result_with_same_columns(results, name):
    clean_result, empty_result = (
        results[name][scenario].result() for scenario in ("tidy", "empty")
    )
    assert (
        empty_result.num_rows == 0
        and empty_result.column_names == clean_result.column_names
    )
