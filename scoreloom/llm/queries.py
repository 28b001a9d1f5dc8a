"""Predefined queries over a directory with the ``documents``, ``labels`` and ``pages`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrays_overlap, col, crc32, lit

from scoreloom.llm.host_quality import evaluate_documents
from scoreloom.llm.licences import scan_licences
from scoreloom.llm.line_dedup import deduplicate_lines
from scoreloom.llm.main_text import extract_main_text
from scoreloom.llm.mixing import Mixture, compute_sampling_rates
from scoreloom.llm.order_minhash import cluster_near_duplicates
from scoreloom.llm.packing import pack_documents
from scoreloom.llm.paragraph_dedup import deduplicate_paragraphs
from scoreloom.llm.pitman_yor import score_documents
from scoreloom.llm.steps import hint_shuffle_hash

LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.19, "fr": 0.19, "es": 0.12}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor model trained on an 80% split of the corpus."""
    fold = crc32(col("doc_id").cast("string")) % 5
    return score_documents(read_corpus_table(spark, data_dir), held_out=fold == 1)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing host boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that appear in an earlier document."""
    return deduplicate_paragraphs(read_corpus_table(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag whether each document and its source pass the filters."""
    evaluated = evaluate_documents(read_corpus_table(spark, data_dir))
    base_failed = arrays_overlap("failures", lit(["short", "repeats"]))
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failures", ",").alias("failures"),
        "host_rate",
        "host_blocked",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document."""
    return scan_licences(read_corpus_table(spark, data_dir))


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that produce the target language mix."""
    docs = read_corpus_table(spark, data_dir)
    examples = select_training_examples(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return compute_sampling_rates(docs, examples, Mixture(LANGUAGE_WEIGHTS))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, allowing a one-word difference."""
    return deduplicate_lines(read_corpus_table(spark, data_dir))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, with a checksum of each piece's token ids."""
    return with_checksums(pack_documents(read_corpus_table(spark, data_dir))).drop(
        "ids"
    )


def select_training_examples(
    docs: DataFrame, labels: DataFrame, domain_col: str = "lang"
) -> DataFrame:
    """Return the ``text`` and ``domain`` of documents labelled high quality and non-toxic."""
    eligible_ids = labels.filter((col("quality") == 1) & (col("toxic") == 0)).select(
        "doc_id"
    )
    examples = docs.select("doc_id", "text", col(domain_col).alias("domain"))
    return examples.join(hint_shuffle_hash(eligible_ids), "doc_id", "left_semi")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed piece's token ids so readers can verify the data they load."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )
