"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Its result is checkpointed to the shared
scratch directory as Parquet and read back, so executor loss never recomputes an earlier stage.
All stages except the last preserve their input columns, regardless of name. No stage truncates
long texts on read, and all return an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from scoreloom.llm.host_quality import filter_by_quality
from scoreloom.llm.line_dedup import drop_repeated_lines
from scoreloom.llm.mixing import Mixture, mix_documents
from scoreloom.llm.order_minhash import drop_near_duplicates
from scoreloom.llm.packing import pack_documents
from scoreloom.llm.queries import (
    LANGUAGE_WEIGHTS,
    read_corpus_table,
    select_training_examples,
    with_checksums,
)
from scoreloom.session import build_session
from scoreloom.storage.scratch import create_scratch_folder, scratch_scope

# Downsample only: upsampling would reintroduce duplicates right after deduplication.
MIXTURE = Mixture(LANGUAGE_WEIGHTS, budget=0.7, max_rate=1.0)


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a blocked source.

    Null and empty texts are dropped as too short. A null source is never blocked, thresholds are
    inclusive, and rows with null or duplicate ids are evaluated individually.
    """
    return filter_by_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents made up of them, and recompute ``n_chars``.

    A null text is kept as an empty string. Null ids sort last, ties on id are broken by a hash,
    and rows with the same id and text keep the same lines.
    """
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the earliest document in each cluster of near-duplicates.

    Null and empty texts form one cluster. Null ids sort last, ties on id are broken by a hash,
    and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents to match the target proportions of the predicted languages.

    Null and empty texts have no tokens. A null language only excludes a row from the training
    examples. Rows with the same id (including null) and text are kept or dropped together.
    """
    examples = select_training_examples(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return mix_documents(docs, examples, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk, with its token ids, a position in a sequence.

    A null or empty text yields only the end token. Rows with null or duplicate ids are all packed,
    and chunks of equal length are ordered by id.
    """
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the packed chunks."""
    docs = read_corpus_table(spark, data_dir)
    for name, stage in STAGES:
        path = (create_scratch_folder(spark, name) / "output").path
        with scratch_scope(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session("scoreloom corpus pipeline"), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
