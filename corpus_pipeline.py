"""Convert raw documents to token ids: quality filtering, deduplication, decontamination, PII redaction and tokenization.

    spark-submit corpus_pipeline.py FOLDER TARGET

``FOLDER`` contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage processes the full output
of the previous stage and is materialized before the next starts. All stages but the last preserve their input columns,
regardless of name. Nulls in non-text columns pass through, texts are not truncated, and empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse import build_session
from tillhouse.llm import bpe, pii
from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.quality import OrdinalModel, grades_from_labels
from tillhouse.llm.workspace import dropping_shuffles
from tillhouse.sources.scratch import transient_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, blank, or more likely toxic or low quality than good.

    Duplicate rows are either all kept or all dropped.
    """
    ratings = grades_from_labels(read_table(spark, sf_dir, "labels"))
    return OrdinalModel.fit(read_table(spark, sf_dir, "documents"), ratings).select(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each cluster of exact and near duplicates. Texts without words are not clustered."""
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share ten consecutive words with a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    redacted_df = pii.redact(docs, pii.train_tagger(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", expr("length(text)").cast(docs.schema["n_chars"].dataType)
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``ids`` and ``n_tokens``. Null or empty texts produce no tokens."""
    return bpe.encode(docs).selectExpr(
        "doc_id", "ids", "CAST(size(ids) AS long) AS n_tokens"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage writes to a new subdirectory of ``output_dir`` named after the stage. ``output_dir`` defaults to a
    temporary directory under ``spark.checkpoint.dir`` that exists until the application ends.
    """
    output_dir = output_dir or transient_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_df = stage(spark, docs, sf_dir)
        with dropping_shuffles(spark):
            output_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="gets one new folder per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.folder, arguments.target)
