"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last are filters that preserve the input columns.
Edge cases are handled as described in :mod:`lanewise.llm`: null text is treated as empty, rows with a null id are
dropped, rows are deduplicated by id, other columns pass through regardless of name, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from lanewise.llm.decontamination import drop_contaminated
from lanewise.llm.exact_dedup import drop_exact_duplicates
from lanewise.llm.jobs import read_corpus_table
from lanewise.llm.language import drop_unidentified, fit_language_model
from lanewise.llm.near_dedup import drop_near_duplicates
from lanewise.llm.packing import plan_sequences
from lanewise.storage.scratch import resolve_workspace


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the ``lang`` column and drop documents it cannot identify with enough confidence."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return the position of each chunk in the training sequences."""
    return plan_sequences(docs)


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet to a new directory in ``out_dir`` or the shared workspace, then read back.
    """
    run_dir = resolve_workspace(spark, out_dir).fresh("corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet((run_dir / name).path)
        docs = spark.read.parquet((run_dir / name).path)
    return docs
