"""Jobs that run each corpus operator on the Parquet tables in a data directory and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_join, col, crc32, lit, sha2, size

from lanewise.llm.decontamination import find_contamination
from lanewise.llm.documents import select_texts
from lanewise.llm.exact_dedup import find_exact_duplicates
from lanewise.llm.language import fit_language_model, identify_languages
from lanewise.llm.near_dedup import find_near_duplicates
from lanewise.llm.packing import plan_sequences
from lanewise.llm.paragraph_dedup import remove_duplicate_spans
from lanewise.llm.patterns import span_summary
from lanewise.llm.personal_data import PII_PATTERNS, sanitise
from lanewise.llm.quality import fit_quality_model, score_quality
from lanewise.llm.secret_scans import BASE_RULES, scan_versions
from lanewise.storage.scratch import resolve_workspace


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which exact duplicate is kept for each document, with a text digest for later comparisons."""
    docs = read_corpus_table(spark, data_dir)
    digests = select_texts(docs).select(
        "doc_id", sha2("text", 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans in each document that contain PII or terms that could reveal it."""
    sanitised = sanitise(read_corpus_table(spark, data_dir))
    return sanitised.select(
        "doc_id",
        *span_summary(col("spans"), [pattern.kind for pattern in PII_PATTERNS]),
    )


def secret_spans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the credential spans in each document. Reruns with the same ``out_dir`` scan only new texts."""
    texts = select_texts(read_corpus_table(spark, data_dir))
    findings = scan_versions(
        texts, ["doc_id"], resolve_workspace(spark, out_dir) / "secret_ledger"
    ).findings
    return findings.select(
        "doc_id", *span_summary(col("spans"), [rule.kind for rule in BASE_RULES])
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on two thirds of the labels, holding out the rest for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _assign_fold(3) == 1
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen paragraphs and passages from each document and report how much was removed."""
    removed_chars = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_duplicate_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        size("removed").cast("long").alias("n_removed"),
        removed_chars.alias("removed_chars"),
        "removed",
        "text",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan sequence packing and return the placement of each document chunk, with a checksum of its token ids."""
    return plan_sequences(read_corpus_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, training on four fifths of the documents and holding out the rest."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _assign_fold(5) == 0
    languages = identify_languages(docs, fit_language_model(docs.filter(~is_held_out)))
    return languages.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and the number of items it matches."""
    matches = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components."""
    return find_near_duplicates(read_corpus_table(spark, data_dir))


def _assign_fold(num_folds: int) -> Column:
    """Assign each document a fold by hashing its ``doc_id``, independently of the other rows."""
    return crc32(col("doc_id").cast("string")) % num_folds


JOBS = {
    job.__name__: job
    for job in (
        exact_copies,
        near_copies,
        repeated_passages,
        benchmark_overlap,
        personal_data_spans,
        secret_spans,
        quality_scores,
        document_languages,
        packed_pieces,
    )
}
